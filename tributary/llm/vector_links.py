"""Near-duplicate vectors by an exact range join in metric space.

On the unit sphere a cosine of at least ``c`` is a distance of at most
``r = sqrt(2 - 2c)``. Vectors that are equal after scaling are joined to one point
first. Sampled pivots, one for some thousand points, then cut each label's points into
cells: a point's home is its nearest pivot. A link between two cells crosses the plane
halfway between their pivots, so by the triangle inequality both its ends lie within
``r`` of that plane. The end in the later cell is copied to the earlier one, and every
cell can be joined alone. Large cells are cut into blocks, and each pair of blocks is a
group of its own, so no task holds more than two blocks.

Defined cases: vectors that are null, empty or zero, or hold a null or non-finite
number, and vectors without a label link with nothing; so do vectors of different
length. Rows that repeat an id count as vectors of their own. A row with a null id is
kept, and its component is the least id linked with it, if any.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.llm.columns import on_text, ready, table
from tributary.operators.graph import connected_components

COSINE = 0.98
PIVOTS = 1024
CELL_ROWS = 4096
BLOCK_ROWS = 2048
POINT = "struct<point:long,unit:binary,size:int>"


def _unit(vectors: pa.Array) -> pa.Array:
    """Vectors scaled to length 1 in double precision, as bytes, with a hash; null where a vector can't link."""
    rows = len(vectors)
    points, units, sizes = [None] * rows, [None] * rows, [None] * rows
    length = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    begin = np.cumsum(length) - length
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    for size in np.unique(length[length > 0]).tolist():
        at = np.flatnonzero(length == size)
        x = values[begin[at][:, None] + np.arange(size)]
        # The largest component is scaled out first, so very large or small vectors keep their direction.
        top = np.abs(x).max(1)
        usable = np.isfinite(top) & (top > 0)
        x = x[usable] / top[usable, None]
        x = x / np.sqrt((x * x).sum(1, keepdims=True)) + 0.0
        for row, unit in zip(at[usable].tolist(), x, strict=True):
            units[row] = unit.tobytes()
            points[row], sizes[row] = hash_bytes(units[row]), size
    fields = [pa.array(points, pa.int64()), pa.array(units, pa.binary()), pa.array(sizes, pa.int32())]
    return pa.StructArray.from_arrays(fields, ["point", "unit", "size"])


def hash_bytes(x: bytes) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(x) - (1 << 63)


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), float).reshape(len(units), -1)


def _spread(pivots: np.ndarray, least: float) -> np.ndarray:
    """Leave out pivots closer than ``least`` to an earlier one, as a dense group would be copied to all of them."""
    kept: list[int] = []
    for k, pivot in enumerate(pivots):
        if not kept or np.sqrt(np.maximum(2 - 2 * pivots[kept] @ pivot, 0)).min() >= least:
            kept.append(k)
    return pivots[kept]


def _cells(points: DataFrame, radius: float, pivots: int, cell_rows: int) -> DataFrame:
    """Points with every cell they belong to; ``home`` marks the cell of the nearest pivot."""
    drawn = points.where(F.pmod(F.xxhash64("point"), F.lit(cell_rows)) == 0)
    chosen = drawn.select("label", "size", "unit", "point").orderBy(F.xxhash64("point"), "label").limit(pivots).toPandas()
    by_kind = {kind: _spread(_matrix(group["unit"]), 3 * radius) for kind, group in chosen.groupby(["label", "size"])}

    def deal(label: pa.Array, size: pa.Array, unit: pa.Array) -> pa.Array:
        frame = pd.DataFrame({"label": label.to_numpy(False), "size": size.to_numpy(False), "unit": unit.to_pylist()})
        out: list[list[int]] = [[] for _ in range(len(frame))]
        for kind, group in frame.groupby(["label", "size"]):
            own = by_kind.get(kind)
            if own is None:  # No pivot was drawn for this label: one cell holds its points.
                for row in group.index:
                    out[row] = [0]
                continue
            cosine = _matrix(group["unit"]) @ own.T
            home = cosine.argmax(1)
            between = np.sqrt(np.maximum(2 - 2 * own @ own.T, 0))[home]
            near = cosine.max(1, keepdims=True) - cosine <= radius * between + 1e-9
            for row, first, others in zip(group.index, home.tolist(), near, strict=True):
                out[row] = [first, *np.flatnonzero(others[:first]).tolist()]
        return pa.array(out, pa.list_(pa.int32()))

    cells = on_text(deal, "array<int>", F.col("label"), F.col("size"), F.col("unit"))
    return points.select("*", F.posexplode(cells).alias("at", "cell")).withColumn("home", F.col("at") == 0).drop("at")


def _blocks(cells: DataFrame, block_rows: int) -> DataFrame:
    """Copies of the points for every pair (block of home points, block of all points) of their cell.

    A home point serves both sides of the pair of its block with itself.
    """
    key = ["label", "size", "cell"]
    sizes = cells.groupBy(*key).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = cells.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int"))
    each = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    as_home = each.where("home").select(*key, F.col("own").alias("block"), "other", F.lit(True).alias("asks"), "home", "point", "unit", "copies")
    as_member = each.where("not home or own != other").select(
        *key, F.col("other").alias("block"), F.col("own").alias("other"), F.lit(False).alias("asks"), "home", "point", "unit", "copies"
    )
    return as_home.unionByName(as_member)


def _join_block(cosine: float):
    """Within one pair of blocks: how many vectors each point links with, and a root it is connected to.

    Links between home points are counted in both orders of their blocks, those with
    points from other cells here only, for both ends.
    """

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("point")
        home = rows[rows["asks"]]
        member = rows if rows["block"].iloc[0] == rows["other"].iloc[0] else rows[~rows["asks"]]
        if home.empty or member.empty:
            return pd.DataFrame({"point": [], "links": [], "root": []}).astype("int64")
        close = _matrix(home["unit"]) @ _matrix(member["unit"]).T >= cosine
        ids, nobody = member["point"].to_numpy(), len(member)
        # Least member reachable, spread to and fro over the links until nothing changes.
        of_member = np.arange(nobody)
        while True:
            of_home = np.where(close, of_member, nobody).min(1)
            new = np.minimum(of_member, np.where(close, of_home[:, None], nobody).min(0))
            if (new == of_member).all():
                break
            of_member = new
        linked = of_home < nobody
        guest = ~member["home"].to_numpy()
        moved = (of_member != np.arange(nobody)) | guest & close.any(0)
        point = np.concatenate([home["point"].to_numpy()[linked], ids[moved]])
        links = np.concatenate([(close @ member["copies"].to_numpy())[linked], np.where(guest, home["copies"].to_numpy() @ close, 0)[moved]])
        return pd.DataFrame({"point": point, "links": links, "root": ids[np.concatenate([of_home[linked], of_member[moved]])]})

    return join


def vector_links(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    cosine: float = COSINE, pivots: int = PIVOTS, cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per vector: ``key``, how many others it links with, and the least key reachable by links."""
    spark = ready(vectors.sparkSession)
    session.shared_dir(spark)
    scaled = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), on_text(_unit, POINT, F.col(vector)).alias("p"))
    links = F.col("label").isNotNull() & F.col("p.point").isNotNull()
    rows = scaled.select("key", "label", "p.size", "p.unit", F.when(links, F.xxhash64("label", "p.size", "p.point")).alias("point"))
    rows = rows.checkpoint()
    points = rows.where("point is not null").groupBy("label", "size", "point").agg(
        F.any_value("unit").alias("unit"), F.count("*").alias("copies")
    ).checkpoint()
    blocks = _blocks(_cells(points, float(np.sqrt(2 - 2 * cosine)), pivots, cell_rows), block_rows)
    joined = blocks.groupBy("label", "size", "cell", "block", "other").applyInPandas(
        _join_block(cosine), "point long, links long, root long"
    ).checkpoint()
    counts = joined.groupBy("point").agg((F.sum("links") - 1).alias("n_links"))
    groups = connected_components(joined.select(F.col("point").alias("src"), F.col("root").alias("dst")))
    of_row = rows.select("key", "point").join(counts, "point", "left").join(groups, F.col("point") == F.col("node"), "left")
    least = of_row.where("component is not null").groupBy("component").agg(F.min("key").alias("least"))
    return of_row.join(least, "component", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("least", "key").alias("component_id"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; each group keeps the vector with the least id."""
    found = vector_links(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
