"""File sources: Parquet, CSV, whole text objects and JSON documents."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder of one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def files_signature(spark: SparkSession, path: str) -> str:
    """A value that changes when files under ``path`` are added, removed or rewritten.

    It comes from the listing alone (names, lengths and times); no file is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    one = F.xxhash64("path", "length", "modificationTime")
    number, mixed = files.agg(F.count(F.lit(1)), F.bit_xor(one)).first()
    return f"{path} {number} {mixed}"


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line; column types inferred from the values, empty cells null.

    Inference costs one extra pass over the files; use ``scan_csv_declared`` when the
    schema is known.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def scan_csv_declared(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    delimiter: str = ",",
    header: bool = True,
) -> DataFrame:
    """CSV files matching a glob pattern, typed by a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", delimiter)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(pattern)
    )


def decoded_path(path_col: Column) -> Column:
    """A file path as stored: Spark reports paths URL-encoded, but with a literal '+'."""
    return F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))


def decoded_file_name(path_col: Column) -> Column:
    """Base name of a file path as stored on disk."""
    return decoded_path(F.regexp_extract(path_col, r"([^/]*)$", 1))


def name_under(folder: str, path_col: Column) -> Column:
    """A file's path relative to the folder that was read."""
    root = re.sub(r"^\w+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    path = decoded_path(path_col)
    return F.substring(path, F.instr(path, root) + len(root), F.length(path))


def scan_text_objects(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Each object (file) as one UTF-8 string, with its base file name.

    Zero-byte files yield no row from Spark's file sources.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.text(path, wholetext=True)
    return df.select(
        decoded_file_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("value").alias("content"),
    )


def scan_binary_objects(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Each object as bytes with its file name and length.

    Spark's file sources skip zero-byte files, so those have no row here either.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    return df.select(
        decoded_file_name(F.col("path")).alias("file_name"),
        F.col("length"),
        F.col("content"),
    )


def scan_all_objects(spark: SparkSession, path: str, suffix: str = "") -> DataFrame:
    """``(file_name, size_bytes, content)`` of every file right under ``path``, zero-byte ones included.

    Spark's scans leave out files without bytes, though their listing has them, so those are
    added from there. The scan packs small files by their number, not only by size, so that many
    tasks share them. Names that begin with a dot or an underscore are hidden, as everywhere
    in Spark. A file must fit a task's memory.
    """
    files = spark.read.format("binaryFile").load(path)
    name = lambda full: F.substring_index(full, "/", -1).alias("file_name")
    found = files.select(name(F.col("path")), F.col("length").alias("size_bytes"), "content")
    listed = spark.createDataFrame([(file,) for file in files.inputFiles()], "file string").select(name(decoded_path(F.col("file"))))
    empty = listed.join(found.select("file_name"), "file_name", "left_anti").select(
        "file_name", F.lit(0).cast("bigint").alias("size_bytes"), F.lit(b"").alias("content")
    )
    every = found.unionByName(empty)
    return every.where(F.col("file_name").endswith(suffix)) if suffix else every


def read_text_object(spark: SparkSession, path: str) -> str:
    """One stored text object as a string; '' if it is empty."""
    row = spark.read.text(path, wholetext=True).first()
    return row["value"] if row else ""


def scan_json_documents(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """One JSON document per file: (file_name, content, doc) with ``doc`` a variant.

    ``doc`` is null when the file is not exactly one JSON object; see
    ``functions.json.parse_json_object``.
    """
    from tributary.functions.json import parse_json_object
    from tributary.functions.payloads import utf8_text

    files = scan_binary_objects(spark, path, glob)
    text = utf8_text(F.col("content"))
    return files.select(
        "file_name",
        text.alias("content"),
    ).withColumn("doc", parse_json_object(F.col("content")))
