"""Table sinks: replace, append with a declared schema, day partitions, CSV export.

Tables are Parquet folders under a caller-given root (a shared folder on a cluster),
registered in the session catalog by name when a name is given.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column types of declared schemas, by the names schema files use. INTEGER is stored
# as 64 bits, FLOAT and FLOAT64 as double precision.
DECLARED_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "INT64": LongType(),
    "FLOAT": DoubleType(),
    "FLOAT64": DoubleType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
}


def declared_schema(spec: str | list | dict) -> StructType:
    """Schema from a JSON field list ``[{name, type, mode?}]``.

    Accepts the bare list, ``{"fields": [...]}``, or a single other key holding the list,
    as text or already parsed.
    """
    if isinstance(spec, str):
        spec = json.loads(spec)
    if isinstance(spec, dict):
        spec = spec["fields"] if "fields" in spec else next(iter(spec.values()))
    fields = []
    for f in spec:
        dtype = DECLARED_TYPES[str(f["type"]).upper()]
        nullable = str(f.get("mode", "NULLABLE")).upper() != "REQUIRED"
        fields.append(StructField(f["name"], dtype, nullable))
    return StructType(fields)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each declared field; text that does not cast becomes null (the row stays)."""
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_replace(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Replace a table's rows and schema; returns the table as read back.

    With a name, the table is also registered in the session catalog (as an external
    table at ``path``), replacing any earlier table of that name.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if name:
        writer.option("path", path).saveAsTable(name)
        return df.sparkSession.table(name)
    writer.save(path)
    return df.sparkSession.read.parquet(path)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table; a missing table is not an error. Data files stay in place."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_append_typed(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Cast records to a declared schema and append them; the table is created if missing.

    A rerun appends the same rows again. Returns the whole table as read back.
    """
    typed = cast_to_schema(df, schema)
    typed.write.mode("append").format("parquet").save(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def day_column(ts: Column) -> Column:
    """Calendar day (session zone, UTC) of a timestamp: the partition column of day tables."""
    return F.to_date(ts)


def write_partitioned_by_day(df: DataFrame, path: str, day: str = "day", mode: str = "append") -> None:
    """Write a table laid out in one folder per day; null days go to Spark's null partition."""
    df.write.mode(mode).partitionBy(day).format("parquet").save(path)


def read_days(
    spark: SparkSession, path: str, lo: str, hi: str, day: str = "day", schema: StructType | None = None
) -> DataFrame:
    """Rows of a day-partitioned table for days in [lo, hi]; only those folders are read."""
    df = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    return df.where(F.col(day).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def export_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """CSV folder with a header line per file, columns in the given order, no index column.

    Null cells are written empty and texts holding the delimiter or quotes are quoted;
    an empty string is written as ``""`` so it reads back as empty, not null.
    """
    (
        df.select(*columns)
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
