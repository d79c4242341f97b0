"""Web-page jobs: summary requests, latest fetches, readable text, summaries, word count.

Requests carry a JSON body naming a URL; pages are stored fetches. A summary is
computed once per distinct page and joined to every request for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.json import with_json_value
from tributary.functions.markup import readable_text, strip_tags
from tributary.operators import relational
from tributary.operators.summarize import summarize
from tributary.session import prepare, shared_dir, ship_package
from tributary.sources.files import read_table

MAX_SUMMARY_TOKENS = 120


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """``requests`` plus ``url`` and ``status``: 400 unless the body is a JSON object with a
    usable 'url' (matched case-sensitively), else 200.

    A string url is returned as is (untrimmed); another non-null value as its JSON
    text. Each body is parsed once.
    """
    parsed = with_json_value(requests, F.col(body), "_doc", objects_only=True)
    staged = parsed.withColumn("_url", F.variant_get(F.col("_doc"), "$.url", "variant")).withColumn(
        "_kind", F.schema_of_variant(F.col("_url"))
    )
    text = F.when(F.col("_kind") == "STRING", F.variant_get(F.col("_url"), "$", "string")).when(
        F.col("_url").isNotNull() & (F.col("_kind") != "VOID"), F.coalesce(F.get_json_object(F.col(body), "$.url"), F.to_json(F.col("_url")))
    )
    usable = F.col("_text").isNotNull() & (F.col("_text") != "")
    return (
        staged.withColumn("_text", text)
        .withColumn("url", F.when(usable, F.col("_text")))
        .withColumn("status", F.when(usable, F.lit(200)).otherwise(F.lit(400)).cast("int"))
        .drop("_doc", "_url", "_kind", "_text")
    )


def summary_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with its url and status 200 or 400."""
    req = read_table(prepare(spark), data_dir, "summary_requests")
    return validate_requests(req).select("request_id", "url", "status")


def latest_page_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent fetch of every URL, with the URL's number of fetches."""
    pages = read_table(prepare(spark), data_dir, "web_pages")
    out = relational.latest_per_key(pages, ["url"], [F.col("fetched_at")], "n_fetches")
    return out.select("url", "fetched_at", "status_code", "content_type", "html", "n_fetches")


def page_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable text of every fetched page with html: (url, fetched_at, text)."""
    ship_package(prepare(spark))
    pages = read_table(spark, data_dir, "web_pages").where(F.col("html").isNotNull())
    return pages.select("url", "fetched_at", readable_text(F.col("html")).alias("text"))


def latest_good_pages(pages: DataFrame) -> DataFrame:
    """Latest fetch per URL among fetches with status 200 and html."""
    good = pages.where((F.col("status_code") == 200) & F.col("html").isNotNull()).select("url", "fetched_at", "html")
    return relational.latest_per_key(good, ["url"], [F.col("fetched_at")])


def summarize_requests(requests: DataFrame, pages: DataFrame, max_tokens: int = MAX_SUMMARY_TOKENS) -> DataFrame:
    """``(request_id, url, status, summary)``: 400 bad body, 404 unknown page, 200 with summary.

    Only pages some valid request names are summarised, each once.
    """
    # Checkpointed (to the shared checkpoint folder): the validated requests are used
    # twice, and filters on their status must not be pushed below the body parse.
    req = validate_requests(requests).select("request_id", "url", "status").checkpoint()
    wanted = req.where(F.col("status") == 200).select("url").distinct()
    latest = latest_good_pages(pages.join(wanted, "url", "left_semi"))
    # The readable text feeds several branches of the summary plan; it is
    # checkpointed once so the markup work is not repeated per branch.
    texts = latest.select("url", readable_text(F.col("html")).alias("text")).checkpoint()
    summaries = summarize(texts, "url", "text", max_tokens)
    joined = req.join(summaries, "url", "left")
    final_status = F.when((F.col("status") == 200) & F.col("summary").isNull(), F.lit(404)).otherwise(F.col("status"))
    return joined.select(
        "request_id", "url", final_status.cast("int").alias("status"),
        F.when(final_status == 200, F.col("summary")).alias("summary"),
    )


def page_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each summary request answered with an extractive summary or an error status."""
    ship_package(prepare(spark))
    shared_dir(spark)
    return summarize_requests(read_table(spark, data_dir, "summary_requests"), read_table(spark, data_dir, "web_pages"))


def word_count(texts: DataFrame, text: str) -> DataFrame:
    """Occurrences of each word (maximal run of Unicode letters, case kept)."""
    words = texts.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(r"\p{L}+"), 0)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def page_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over every fetched page's html with markup deleted."""
    pages = read_table(prepare(spark), data_dir, "web_pages").where(F.col("html").isNotNull())
    return word_count(pages.select(strip_tags(F.col("html")).alias("t")), "t")


# Checking SQL (DuckDB).

SUMMARY_REQUEST_VALIDATION_SQL = """
WITH r AS (
    SELECT request_id,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
    FROM summary_requests
), u AS (
    SELECT request_id,
           CASE WHEN json_type(doc, '$.url') = 'VARCHAR' THEN doc ->> '$.url'
                WHEN json_type(doc, '$.url') NOT IN ('NULL') THEN CAST(doc -> '$.url' AS VARCHAR) END AS url
    FROM r
)
SELECT request_id, CASE WHEN url <> '' THEN url END AS url,
       CAST(CASE WHEN url <> '' THEN 200 ELSE 400 END AS INTEGER) AS status
FROM u
"""

LATEST_PAGE_PER_URL_SQL = """
SELECT url, max(fetched_at) AS fetched_at, arg_max_null(status_code, fetched_at) AS status_code,
       arg_max_null(content_type, fetched_at) AS content_type, arg_max_null(html, fetched_at) AS html,
       count(*) AS n_fetches
FROM web_pages GROUP BY url
"""

PAGE_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(regexp_replace(html, '<[^>]*>', '', 'g'), '\p{L}+')) AS word
      FROM web_pages WHERE html IS NOT NULL)
GROUP BY word
"""
