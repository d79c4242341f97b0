"""Documents whose word n-grams overlap by a Jaccard similarity of at least a threshold, exactly.

1. Each text becomes its set of shingle hashes. Texts with equal sets are one node.
   A partner lacks few of a node's shingles, so a node with more shingles that no other
   node holds has none. Counting within a fixed range of hashes settles that for most.
2. The rest are put in families by their rarest shingles: of two sets that reach the
   threshold, each holds a common one among so many of its rarest. No link leaves a
   family, and a passage that many texts share is rarely among the rarest.
3. Families are packed into blocks of bounded size, large ones into all pairs of blocks.
   A block sorts similar documents into small groups and keeps each group's union of
   tokens in a token-group matrix. A document's overlap with a union bounds its overlap
   with every member, so only groups that could hold a partner are opened and compared.
4. Blocks report each document's root instead of all pairs; connected components join them.

Defined cases: a text with fewer words than a shingle is one shingle; a null text, or
one without words, has none and links with nothing; repeated rows link with each other
(equal sets); a component without any id has a null id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary import session
from tributary.llm import textarrays as ta
from tributary.llm.columns import free_name, on_text, ready, release_memory, table
from tributary.operators.graph import connected_components

SHINGLE_WORDS = 3
PERCENT = 90
BLOCK_ROWS = 1000
GROUP_ROWS = 16
FILTER_BITS = 23
LAST = (1 << 63) - 1


def shingle_sets(text: pa.Array, n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``n`` words, upper-case A-Z folded."""
    found = ta.words(text, fold=ta.LOWER)
    at, hashes = ta.windows(found, n)
    begin = np.searchsorted(found.doc[at], np.arange(found.rows + 1)).tolist()
    count = np.diff(found.first)
    out = [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:], strict=True)]
    for short in range(1, n):
        at, hashes = ta.windows(found, short)
        whole = count[found.doc[at]] == short
        for row, value in zip(found.doc[at][whole].tolist(), hashes[whole], strict=True):
            out[row] = np.array([value])
    return out


def _digest(shingles: np.ndarray) -> int:
    return int(ta.mix(ta.mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _signatures(percent: int, n: int):
    """Size and digest of each text's set, and its shingles in a range of hashes.

    The range is twice the share that a partner may lack, so a node whose shingles are
    mostly its own shows more of them there than that.
    """
    top = np.uint64(min(100, max(10, 2 * (100 - percent))) * ((1 << 64) - 1) // 100)

    def sign(text: pa.Array) -> pa.Array:
        sizes, digests, samples, seen = [], [], [], set()
        for shingles in shingle_sets(text, n):
            sizes.append(len(shingles))
            digests.append(_digest(shingles) if len(shingles) else None)
            fresh = len(shingles) and digests[-1] not in seen
            seen.add(digests[-1])
            samples.append(shingles[: np.searchsorted(shingles, top, "right") if fresh else 0].view(np.int64))
        offsets = np.cumsum([0, *map(len, samples)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *samples])))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), lists], ["size", "node", "sample"])

    return sign


def set_digest(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """A hash of each text's shingle set; null where it is empty."""

    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([_digest(x) if len(x) else None for x in shingle_sets(texts, n)], pa.int64())

    return on_text(digest, "long", text)


def _candidates(signed: DataFrame, percent: int) -> DataFrame:
    """Nodes that don't hold too many shingles of their own to have a partner."""
    tokens = signed.select("node", F.explode("sample").alias("shingle"))
    own = tokens.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
    alone = own.groupBy("node").agg(F.count("*").alias("alone"))
    nodes = signed.where("node is not null").select("node", "size").distinct().join(alone, "node", "left")
    return nodes.where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("size")).select("node")


def _unpacked(shingles: pa.Array) -> pa.Array:
    rows = shingles.to_pylist()
    offsets = np.cumsum([0, *(len(x) // 8 for x in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int64)))


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of nodes that share one of their rarest shingles with another node.

    A partner lacks at most ``(100 - percent)`` percent of a set, so in any order that all
    sets follow, the first common shingle comes no later than one place after so many.
    """
    tokens = sets.select("node", (F.octet_length("shingles") / 8).cast("long").alias("size"), F.explode(on_text(_unpacked, "array<long>", F.col("shingles"))).alias("shingle"))
    held = tokens.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    # A node's own shingles are its rarest, so they need no row to take their places.
    by_node = Window.partitionBy("node")
    place = F.col("size") - F.count("*").over(by_node) + F.row_number().over(by_node.orderBy("holders", "shingle"))
    ranked = tokens.join(held, "shingle").withColumn("place", place)
    rarest = ranked.where(f"place <= {100 - percent} * size div 100 + 1").select("node", "shingle").checkpoint()
    leaders = rarest.groupBy("shingle").agg(F.min("node").alias("leader"))
    return connected_components(rarest.join(leaders, "shingle").where("leader != node").select(F.col("leader").alias("src"), F.col("node").alias("dst")))


def _sets_of(texts: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """``(node, shingles)`` of the given nodes, read from the texts.

    A bitmap of fixed size tells the scan which sets can't be wanted, so only the others
    are written out; a join settles the rest.
    """
    slot = F.shiftrightunsigned("node", 64 - FILTER_BITS)
    words = nodes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")
    ).toPandas()
    bitmap = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    bitmap[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for shingles in shingle_sets(batch["text"], n):
                if len(shingles):
                    node = _digest(shingles)
                    slot = (node & (1 << 64) - 1) >> 64 - FILTER_BITS
                    if int(bitmap[slot >> 5]) >> (slot & 31) & 1:
                        found[node] = shingles.tobytes()
            columns = [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "shingles"])
            release_memory()

    sets = texts.select("text").mapInArrow(read, "node long, shingles binary")
    return sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.any_value("shingles").alias("shingles"))


def _blocks(families: DataFrame, rows: int) -> DataFrame:
    """``(node, key, one, two)``: the pairs of blocks in which a node is compared."""
    packs = max(1, 2 * families.count() // rows)
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / rows).cast("int").alias("blocks"))
    own = families.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    small = own.where("blocks = 1").select("node", F.pmod(F.xxhash64("component"), F.lit(packs)).alias("key"), F.lit(-1).alias("one"), F.lit(-1).alias("two"))
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("block"))).alias("other")
    large = own.where("blocks > 1").select("node", F.col("component").alias("key"), "block", other)
    return small.unionByName(large.select("node", "key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")))


def compare_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the least position of a set that links lead to, found through a token-group matrix."""
    sets_order = np.array(sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i]))))
    size = np.array([len(sets[i]) for i in sets_order])
    token = np.unique(np.concatenate([sets[i] for i in sets_order]), return_inverse=True)[1]
    row = np.repeat(np.arange(len(sets)), size)
    shared = np.bincount(token)[token] > 1
    token, row = token[shared], row[shared]
    begin = np.searchsorted(row, np.arange(len(sets) + 1))
    groups = -(-len(sets) // GROUP_ROWS)
    # The matrix as its entries, by token: which groups' unions hold it.
    tokens = int(token.max(initial=0)) + 1
    entry = np.unique(token * groups + row // GROUP_ROWS)
    entry_token, entry_group = np.divmod(entry, groups)
    first = np.searchsorted(entry_token, np.arange(tokens + 1))
    least = -(-percent * size // 100)
    bound = np.zeros((len(sets), groups), np.int32)
    for at in range(0, len(sets), 64):
        part = token[begin[at] : begin[min(at + 64, len(sets))]]
        width = first[part + 1] - first[part]
        place = np.arange(width.sum()) + np.repeat(first[part] - np.cumsum(width) + width, width)
        query = np.repeat(row[begin[at] : begin[min(at + 64, len(sets))]] - at, width)
        rows = min(64, len(sets) - at)
        bound[at : at + rows] = np.bincount(query * groups + entry_group[place], minlength=rows * groups).reshape(rows, groups)
    one, two = [], []
    column = np.full(tokens, -1)
    for group in range(groups):
        a, b = group * GROUP_ROWS, min((group + 1) * GROUP_ROWS, len(sets))
        # Later documents have compared themselves with this group's members already.
        queries = np.flatnonzero(bound[a:, group] >= least[a:]) + a
        if len(queries) < 2:
            continue
        own = np.unique(token[begin[a] : begin[b]])
        column[own] = np.arange(len(own))
        members = np.zeros((len(own) + 1, b - a), np.int32)
        members[column[token[begin[a] : begin[b]]], row[begin[a] : begin[b]] - a] = 1
        for query in queries.tolist():
            both = members[column[token[begin[query] : begin[query + 1]]]].sum(0)
            hit = np.flatnonzero(100 * both >= percent * (size[query] + size[a:b] - both)) + a
            hit = hit[hit < query]
            one.append(np.full(len(hit), query))
            two.append(hit)
        column[own] = -1
    root = np.arange(len(sets))
    if one:
        one, two = np.concatenate(one), np.concatenate(two)
        while True:
            new = root.copy()
            np.minimum.at(new, one, root[two])
            np.minimum.at(new, two, root[one])
            if (new == root).all():
                break
            root = new[new]
    out = np.empty(len(sets), np.int64)
    out[sets_order] = sets_order[root]
    return out


def shingle_links(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Sizes and nodes of all documents, and the component of each linked node.

    The first table has ``doc_id``, ``text_hash``, ``size`` (of the shingle set) and ``node``
    (null without shingles), a row per document; the second ``node`` and ``component``.
    """
    spark = ready(docs.sparkSession)
    session.shared_dir(spark)
    signed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), on_text(_signatures(percent, n), "struct<size:long,node:long,sample:array<long>>", F.col("text")).alias("s"))
    signed = signed.select("doc_id", "text_hash", "s.*").checkpoint()
    sets = _sets_of(docs, _candidates(signed, percent).checkpoint(), n).checkpoint()
    compared = _blocks(_families(sets, percent), block_rows).join(sets, "node")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        root = compare_sets([np.frombuffer(x, np.uint64) for x in rows["shingles"]], percent)
        node = rows["node"].to_numpy()
        release_memory()
        return pd.DataFrame({"src": node, "dst": node[root]})[root != np.arange(len(node))]

    edges = compared.groupBy("key", "one", "two").applyInPandas(compare, "src long, dst long")
    return signed.drop("sample"), connected_components(edges)


def drop_similar(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of linked documents: that with the least id, null last.

    Documents without shingles all stay.
    """
    rows, links = shingle_links(docs, n, percent)
    rank, digest, group, copy = (free_name(docs, x) for x in ("rank", "text_hash", "group", "copy"))
    found = rows.join(links, "node", "left").withColumn("group", F.coalesce("component", "node"))
    ranked = found.withColumn("rank", F.coalesce("doc_id", F.lit(LAST)))
    first = ranked.where("group is not null").groupBy("group").agg(F.min(F.struct("rank", "text_hash")).alias("first"))
    alone = ranked.where("group is null").select("rank", "text_hash", "group").distinct()
    kept = first.select("first.rank", "first.text_hash", "group").unionByName(alone).toDF(rank, digest, group)
    keyed = docs.withColumn(rank, F.coalesce("doc_id", F.lit(LAST))).withColumn(digest, F.xxhash64("text"))
    # Rows equal in id and text are told apart by their order alone.
    numbered = keyed.join(kept, [rank, digest]).withColumn(copy, F.row_number().over(Window.partitionBy(rank, digest).orderBy(rank)))
    return numbered.where((F.col(copy) == 1) | F.col(group).isNull()).select(docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the least id that links lead to."""
    rows, links = shingle_links(table(spark, data_dir, "documents"))
    found = rows.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return found.join(least, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")
    )
