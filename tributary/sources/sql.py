"""SQL over named tables, in Spark's SQL dialect."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tributary.sources.files import read_text_object


def sql_query(
    spark: SparkSession, sql: str, tables: dict[str, DataFrame] | None = None, args: dict[str, Any] | None = None
) -> DataFrame:
    """Run ``sql`` with the given DataFrames visible under their names.

    Values go in as named parameters (``:name`` in the text), never spliced into it.
    The tables are session-scoped temporary views.
    """
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or None)


def stored_sql_query(
    spark: SparkSession, text_object: str, tables: dict[str, DataFrame] | None = None, args: dict[str, Any] | None = None
) -> DataFrame:
    """Run the SQL text kept in a stored object over the given tables, like ``sql_query``."""
    return sql_query(spark, read_text_object(spark, text_object), tables, args)
