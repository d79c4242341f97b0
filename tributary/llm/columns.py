"""Small helpers for operators that run Arrow functions over text columns."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session

ROWS_PER_BATCH = 2000
BYTES_PER_BATCH = 4 << 20


def ready(spark: SparkSession) -> SparkSession:
    """Make this package importable on the workers and keep Arrow batches small.

    Texts can be long, so a batch ends after 2,000 rows or 4 MB, whichever comes first.
    """
    session.prepare(spark)
    session.ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))
    return spark


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ready(spark).read.parquet(f"{data_dir}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't use yet (names differ by more than case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def on_text(function: Callable[..., pa.Array], returns: str, *columns: Column) -> Column:
    """Apply an Arrow-to-Arrow function to columns, batch by batch.

    Spark uses its Python workers again for later stages, so each batch gives its memory back.
    """

    def apply(*arrays: pa.Array) -> pa.Array:
        try:
            return function(*arrays)
        finally:
            release_memory()

    return F.arrow_udf(apply, returns)(*columns)


def release_memory() -> None:
    """Return memory that is free, but held for later use, to the operating system."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):  # Only the GNU C library has this call.
        ctypes.CDLL(None).malloc_trim(0)


def struct_of(**fields) -> pa.StructArray:
    """A struct column from numpy or Arrow arrays."""
    arrays = [v if isinstance(v, (pa.Array, pa.ChunkedArray)) else pa.array(v) for v in fields.values()]
    return pa.StructArray.from_arrays(arrays, names=list(fields))


def fold_of(key: Column, folds: int) -> Column:
    """The row's fold: CRC-32 of the key's text, modulo ``folds``; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def sample_texts(texts: DataFrame, rows: int) -> list[str]:
    """At most ``rows`` distinct values of ``text``, those with the least hashes, in that order.

    Tasks send hashes to find the bound; texts are sent only once it is known.
    """
    hashed = texts.select("text", F.xxhash64("text").alias("hash"))
    bound = hashed.select("hash").distinct().orderBy("hash").limit(rows).agg(F.max("hash")).first()[0]
    if bound is None:
        return []
    chosen = hashed.where(F.col("hash") <= bound).distinct().collect()
    return [row["text"] for row in sorted(chosen, key=lambda row: (row["hash"], row["text"]))]
