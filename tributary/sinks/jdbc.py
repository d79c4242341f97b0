"""Writes to relational tables over JDBC, in batched inserts per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Column types of the message log table.
MESSAGE_LOG_COLUMN_TYPES = "eventid VARCHAR(255), received TIMESTAMP, msg VARCHAR(255)"


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    recreate: bool = False,
    column_types: str | None = None,
    batch_size: int = 1000,
    properties: dict[str, str] | None = None,
) -> None:
    """Insert the rows; with ``recreate`` the table is dropped and created first.

    ``column_types`` fixes the created columns' database types (for example
    ``MESSAGE_LOG_COLUMN_TYPES``). Each partition inserts in batches of ``batch_size``.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if recreate:
        writer.mode("overwrite").option("truncate", False).save()
    else:
        writer.mode("append").save()
