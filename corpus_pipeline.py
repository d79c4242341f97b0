"""Turn a table of documents into packed training sequences.

The stages drop toxic documents, keep one document of each near-duplicate group, cut
passages that repeat earlier ones, mask personal data, and pack what is left. Each
stage's result is written as Parquet and read again as the next one's input, so a lost
executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.llm import packing, passages, personal_data, shingle_links, toxicity
from tributary.llm.columns import free_name, table
from tributary.llm.labelled import training_texts

NEAR_WORDS = 5
NEAR_PERCENT = 80


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The same columns with a new text, and its length where the table holds one."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else changed


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models, fitted to the labelled ones, find ordinary."""
    rows = training_texts(docs, table(spark, data_dir, "labels"), "toxic", F.lit(True), toxicity.TRAINING_ROWS)
    score = free_name(docs, "toxicity")
    scored = docs.withColumn(score, toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(rows)))
    return scored.where(F.col(score) < toxicity.THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 0.8 or more."""
    return shingle_links.drop_similar(docs, NEAR_WORDS, NEAR_PERCENT)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    return _with_text(passages.remove_repeats(docs).select(docs.columns), F.col("text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _with_text(docs, personal_data.redact(F.col("text"), personal_data.learn_field(docs)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of at most 4,096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = session.run_dir(spark, f"pipeline-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
