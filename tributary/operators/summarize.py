"""Extractive page summaries within a token budget, as windows and aggregates.

Sentences are scored by the mean in-page frequency of their content words (after
Luhn, 1958). The best sentences are taken until the budget of whitespace-separated
tokens is used (the first one cut when it alone is too long) and put back in page
order. Every step is per page, so the pages are dealt out once, before their texts are
taken apart, and a page's words and sentences stay in its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Common English function words, ignored when scoring sentences.
STOPWORDS = [
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from", "has", "have", "he", "her", "his",
    "i", "in", "is", "it", "its", "of", "on", "or", "our", "she", "that", "the", "their", "them", "they",
    "this", "to", "was", "we", "were", "will", "with", "you", "your", "not", "can", "all", "more", "one",
]

SENTENCE_SPLIT = r"(?<=[.!?])\s+|\n+"
# Characters of text in a task; its words take tens of megabytes when they are sorted.
CHARS_PER_TASK = 2_000_000


def _dealt_by(pages: DataFrame, key: str, text: str) -> DataFrame:
    """The pages with those of a key together, in as many tasks as their words need."""
    chars = pages.agg(F.sum(F.char_length(text))).first()[0] or 0
    cores = pages.sparkSession.sparkContext.defaultParallelism
    return pages.select(key, text).repartition(max(cores, -(-chars // CHARS_PER_TASK)), key)


def summarize(pages: DataFrame, key: str, text: str, max_tokens: int = 120) -> DataFrame:
    """``(key, summary)`` for each page; pages without text get ''."""
    dealt = _dealt_by(pages, key, text)
    sentences = dealt.select(key, F.posexplode(F.split(F.col(text), SENTENCE_SPLIT)).alias("pos", "sentence")).select(
        key, "pos", F.trim("sentence").alias("sentence")
    ).where(F.col("sentence") != "")
    content = F.filter(
        F.regexp_extract_all(F.lower("sentence"), F.lit(r"\p{L}[\p{L}'\-]*"), 0), lambda w: ~w.isin(STOPWORDS) & (F.length(w) > 2)
    )
    # One row for each content word, or one without a word; the first of a sentence carries its text.
    words = sentences.select("*", F.posexplode_outer(content).alias("nth", "w")).withColumn(
        "sentence", F.when(F.coalesce("nth", F.lit(0)) == 0, F.col("sentence"))
    )
    words = words.withColumn("f", F.when(F.col("w").isNotNull(), F.count("w").over(Window.partitionBy(key, "w"))))
    scored = words.withColumn("score", F.coalesce(F.avg("f").over(Window.partitionBy(key, "pos")), F.lit(0.0)))
    ranked = scored.where(F.col("sentence").isNotNull()).withColumn("n_tokens", F.size(F.split("sentence", r"\s+")))
    order = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("pos").asc())
    ranked = ranked.withColumn("rank", F.row_number().over(order)).withColumn(
        "used", F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    first_cut = F.array_join(F.slice(F.split("sentence", r"\s+"), 1, max_tokens), " ")
    chosen = ranked.where((F.col("used") <= max_tokens) | (F.col("rank") == 1)).select(
        key, "pos", F.when(F.col("n_tokens") > max_tokens, first_cut).otherwise(F.col("sentence")).alias("sentence")
    )
    # A later sentence can fit after an earlier, longer one was skipped; the running
    # sum above keeps the simple prefix rule so the budget is never exceeded.
    joined = chosen.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "sentence"))).alias("_s"))
    summary = joined.select(key, F.array_join(F.transform("_s", lambda s: s["sentence"]), " ").alias("summary"))
    return pages.select(key).distinct().join(summary, key, "left").select(key, F.coalesce("summary", F.lit("")).alias("summary"))
