"""Message topics on shared storage, read with Structured Streaming.

A *topic* is a folder of Parquet envelope files ``(event_id, data, attributes)``;
publishing appends files. A *subscription* is a checkpoint folder: Spark's file
source records which files each micro-batch consumed, and the batch counts as
acknowledged once its handler returned and the checkpoint committed. Two
subscriptions (two checkpoints) each see every message.

Any streaming DataFrame of envelopes (for example from a message broker connector)
can replace ``read_topic_stream``; the jobs downstream only see a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, MapType, StringType, StructField, StructType

PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

ENVELOPE_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("data", BinaryType()),
        StructField("attributes", MapType(StringType(), StringType())),
    ]
)


def envelopes(df: DataFrame, id_col: str, text_col: str, attributes: str | None = None) -> DataFrame:
    """Texts as message envelopes: id as text, the text's UTF-8 bytes, attributes (default empty)."""
    attrs = F.col(attributes) if attributes else F.create_map().cast("map<string,string>")
    return df.select(
        F.col(id_col).cast("string").alias("event_id"),
        F.encode(F.col(text_col), "UTF-8").alias("data"),
        attrs.alias("attributes"),
    )


def publish(df: DataFrame, topic: str, max_records_per_file: int = 10_000) -> None:
    """Append rows to a topic as new files of at most ``max_records_per_file`` rows each."""
    df.write.mode("append").option("maxRecordsPerFile", max_records_per_file).parquet(topic)


def read_topic(spark: SparkSession, topic: str, schema: StructType = ENVELOPE_SCHEMA) -> DataFrame:
    """Everything published to a topic so far, as a batch DataFrame."""
    return spark.read.schema(schema).parquet(topic)


def read_topic_stream(
    spark: SparkSession, topic: str, schema: StructType = ENVELOPE_SCHEMA, max_files_per_batch: int = 8
) -> DataFrame:
    """A topic as a stream; each micro-batch takes at most ``max_files_per_batch`` files."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_batch).parquet(topic)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_batch: int = 128 * 1024 * 1024
) -> DataFrame:
    """A table of a data folder as a stream of its files.

    Micro-batches are bounded by bytes: every one has its fixed cost in tasks and their reports
    to the driver, so a table of many small files must not take more of them than one of few.

    A table stored as one file ``<name>.parquet`` is picked out of its folder with a
    glob filter (the file source needs a folder); a table stored as a folder of
    files is streamed directly.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    schema = table.schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_batch)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def consume(
    stream: DataFrame,
    subscription: str,
    handler: Callable[[DataFrame, int], None],
    name: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Drain the backlog once: hand each bounded micro-batch to ``handler``, then commit.

    Runs with ``availableNow`` and returns when the backlog is handled. A batch whose
    handler fails is not committed and is handed over again on restart, so handlers
    must be idempotent per batch id (the sinks in this package are). A ``stateful`` stream
    keeps its state on the executors' disks, so a batch pays for the keys it touches only, and in
    a few partitions for each core at most: every one reports to the driver in every batch.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", subscription).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    conf = stream.sparkSession.conf
    settings = {}
    if stateful:
        partitions = min(int(conf.get(PARTITIONS)), 2 * stream.sparkSession.sparkContext.defaultParallelism)
        settings = {STATE_STORE: ROCKSDB, PARTITIONS: str(partitions)}
    before = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        query = writer.start()
    finally:
        # The query has its own copy of the settings from here on.
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()
    return query


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Idempotent per-batch append: each batch owns ``root/batch=<id>``; a replay overwrites it."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batches appended under ``root``, without the batch column."""
    return spark.read.option("basePath", root).parquet(root).drop("batch")


def on_days_of(batch: DataFrame, day: str = "day") -> Column:
    """Condition that a stored row's ``day`` is one of the batch's.

    The days are literals, few in a micro-batch, so only their partitions are read.
    """
    days = [row[0] for row in batch.select(day).distinct().collect()]
    same = F.col(day).isin([d for d in days if d is not None])
    return same | F.col(day).isNull() if None in days else same
