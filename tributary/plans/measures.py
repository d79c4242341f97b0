"""Landed CSV measures: typed load with a bad-record table, CSV export, dim frequencies.

The landed files arrive as a table of physical lines ``(file_name, line_no, line)``;
``lines_from_files`` gives the same shape for CSV files on storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tributary.functions.csv_lines import classify_csv_line, strip_line_end
from tributary.operators import relational
from tributary.session import prepare, run_dir
from tributary.sinks.tables import declared_schema, export_csv
from tributary.sources.files import name_under, read_table, read_text_object

MEASURE_SCHEMA = StructType(
    [StructField("dim", StringType()), StructField("amt", LongType()), StructField("msr", LongType())]
)
MEASURE_HEADER = "dim,amt,msr"


def lines_from_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Physical lines ``(file_name, line)`` of the files under a folder whose names match a glob pattern.

    Folders within it are read too; a file is named by its path below ``folder``.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
    name = name_under(folder, F.col("_metadata.file_path"))
    return reader.text(folder).select(name.alias("file_name"), F.col("value").alias("line"))


@contextmanager
def _classified(lines: DataFrame, schema: StructType, header: str | None, delimiter: str = ",") -> Iterator[DataFrame]:
    """Lines with their kind, typed record and error, kept (memory, spilling to disk) for several reads."""
    kind, record, error = classify_csv_line(F.col("line"), schema, header, delimiter)
    names = ["file_name"] if "file_name" in lines.columns else []
    classified = lines.select(
        *names, kind.alias("_kind"), record.alias("_rec"), strip_line_end(F.col("line")).alias("RawContent"), error.alias("ErrorMsg")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield classified
    finally:
        classified.unpersist()


def _append(classified: DataFrame, schema: StructType, table_path: str, error_path: str) -> None:
    good = classified.where(F.col("_kind") == "good").select(*[F.col("_rec")[f.name].alias(f.name) for f in schema.fields])
    good.write.mode("append").parquet(table_path)
    classified.where(F.col("_kind") == "bad").select("RawContent", "ErrorMsg").write.mode("append").parquet(error_path)


def load_csv_dead_letter(
    lines: DataFrame,
    schema: StructType,
    table_path: str,
    error_path: str,
    header: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Good lines to a typed table, bad lines to ``(RawContent, ErrorMsg)``; both appended.

    Header lines and empty lines are skipped. Returns both tables as read back.
    """
    with _classified(lines, schema, header) as classified:
        _append(classified, schema, table_path, error_path)
    spark = lines.sparkSession
    return spark.read.schema(schema).parquet(table_path), spark.read.parquet(error_path)


def load_landed_files(
    spark: SparkSession,
    folder: str,
    schema_file: str,
    table_path: str,
    error_path: str,
    pattern: str = "*",
    delimiter: str = ",",
    headers: bool = True,
) -> DataFrame:
    """Load the CSV files under ``folder`` that match ``pattern`` by a schema file, and account for every line of every file.

    The schema file is a JSON list of column names and types. Good lines are appended to the
    table, bad ones to the bad-record table. Returned is one row per file: lines found,
    loaded, rejected and skipped (headers and empty lines), and the exact total of each
    integer column over the loaded lines, null when there is nothing to add up. A file
    without any line has no row.
    """
    schema = declared_schema(read_text_object(prepare(spark), schema_file))
    header = delimiter.join(schema.names) if headers else None
    count = lambda kind: F.count_if(F.col("_kind") == kind)
    totals = [
        F.sum(F.when(F.col("_kind") == "good", F.col("_rec")[f.name]).cast("decimal(38,0)")).alias(f"{f.name}_total")
        for f in schema.fields
        if isinstance(f.dataType, LongType)
    ]
    accounts = run_dir(spark, "landing-accounts")
    with _classified(lines_from_files(spark, folder, pattern), schema, header, delimiter) as classified:
        _append(classified, schema, table_path, error_path)
        classified.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_lines"),
            count("good").alias("n_loaded"), count("bad").alias("n_rejected"), count("skip").alias("n_skipped"),
            *totals,
        ).write.parquet(accounts)
    return spark.read.parquet(accounts)


def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(prepare(spark), data_dir, "measure_lines")
    return load_csv_dead_letter(lines, MEASURE_SCHEMA, run_dir(spark, "measures"), run_dir(spark, "measure-errors"), MEASURE_HEADER)


def csv_load_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed measure table after the load (bad lines went to the bad-record table)."""
    return _load(spark, data_dir)[0]


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bad-record table of the measure load: (RawContent, ErrorMsg)."""
    return _load(spark, data_dir)[1]


def read_measures_csv(spark: SparkSession, path: str) -> DataFrame:
    """A measure CSV folder read back with the declared schema, header skipped.

    Only unquoted empty cells are null; a quoted empty cell is the empty string (the
    null marker is set to a character that never appears in the files).
    """
    return (
        spark.read.schema(MEASURE_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def csv_export_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the loaded measures as CSV (header, dim/amt/msr order, no index) and read it back."""
    good, _ = _load(spark, data_dir)
    path = run_dir(spark, "measures-csv")
    export_csv(good, path, ["dim", "amt", "msr"])
    return read_measures_csv(spark, path)


def measure_dim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each dim among the loaded rows, most frequent first."""
    good, _ = _load(spark, data_dir)
    return relational.value_counts(good, "dim", "n")


# Checking SQL (DuckDB). The bad-record table's messages are worded freely, so its
# SQL states only which raw lines are rejected.

_CLASSIFIED_LINES_CTE = r"""
lines AS (
    SELECT regexp_replace(line, '\r$', '') AS raw FROM measure_lines
),
cleaned AS (SELECT raw, regexp_replace(raw, '^\x{FEFF}', '') AS text FROM lines),
split AS (
    SELECT raw, text, regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f FROM cleaned
),
fields AS (
    SELECT raw, text, array_to_string(f, ',') = text AS clean, len(f) AS n,
           [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') WHEN x = '' THEN NULL ELSE x END
            FOR x IN f] AS v
    FROM split
),
typed AS (
    SELECT raw, text, clean, n, v[1] AS dim, v[2] AS amt_text, v[3] AS msr_text,
           CASE WHEN regexp_full_match(v[2], '-?[0-9]+') THEN TRY_CAST(v[2] AS BIGINT) END AS amt,
           CASE WHEN regexp_full_match(v[3], '-?[0-9]+') THEN TRY_CAST(v[3] AS BIGINT) END AS msr
    FROM fields
),
classified AS (
    SELECT *,
           CASE WHEN text = '' OR text = 'dim,amt,msr' THEN 'skip'
                WHEN NOT clean OR n <> 3 THEN 'bad'
                WHEN coalesce(amt_text, '') <> '' AND amt IS NULL THEN 'bad'
                WHEN coalesce(msr_text, '') <> '' AND msr IS NULL THEN 'bad'
                ELSE 'good' END AS kind
    FROM typed
)
"""

CSV_LOAD_WITH_REJECTS_SQL = f"""
WITH {_CLASSIFIED_LINES_CTE}
SELECT dim, amt, msr FROM classified WHERE kind = 'good'
"""

CSV_REJECTED_LINES_SQL = f"""
WITH {_CLASSIFIED_LINES_CTE}
SELECT raw AS RawContent FROM classified WHERE kind = 'bad'
"""

CSV_EXPORT_MEASURES_SQL = CSV_LOAD_WITH_REJECTS_SQL

MEASURE_DIM_COUNTS_SQL = f"""
WITH {_CLASSIFIED_LINES_CTE}
SELECT dim, count(*) AS n FROM classified WHERE kind = 'good' AND dim IS NOT NULL GROUP BY dim
"""

# What a load of the landed files accounts for, file by file.
LANDED_FILE_ACCOUNTS_SQL = f"""
WITH {_CLASSIFIED_LINES_CTE.replace("SELECT regexp_replace(line", "SELECT file_name, regexp_replace(line").replace("SELECT raw", "SELECT file_name, raw")}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE kind = 'good') AS n_loaded,
       count(*) FILTER (WHERE kind = 'bad') AS n_rejected, count(*) FILTER (WHERE kind = 'skip') AS n_skipped,
       CAST(sum(amt::HUGEINT) FILTER (WHERE kind = 'good') AS DECIMAL(38, 0)) AS amt_total,
       CAST(sum(msr::HUGEINT) FILTER (WHERE kind = 'good') AS DECIMAL(38, 0)) AS msr_total
FROM classified GROUP BY file_name
"""
