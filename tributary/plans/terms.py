"""Search-term jobs: the daily top-terms report and the entity types of its terms.

Terms repeat once per market and week, so every job narrows to distinct
(refresh_date, term, rank) first; tagging then runs once per distinct term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators import entities
from tributary.operators.entities import Recognizer
from tributary.session import prepare
from tributary.sources.files import read_table

TOP_K = 5


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "search_terms")


def top_terms_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest refresh date and the record count of the top-terms table."""
    return search_terms(spark, data_dir).agg(
        F.min("refresh_date").alias("min_refresh_date"),
        F.max("refresh_date").alias("max_refresh_date"),
        F.count(F.lit(1)).alias("records"),
    )


def top_ranked_per_day(terms: DataFrame, k: int = TOP_K) -> DataFrame:
    """Distinct (refresh_date, term, rank <= k) as search_rank; newest day first, then rank, term."""
    return (
        terms.where(F.col("rank") <= k)
        .select("refresh_date", "term", F.col("rank").alias("search_rank"))
        .distinct()
        .orderBy(F.col("refresh_date").desc(), F.col("search_rank").asc(), F.col("term").asc())
    )


def top_terms_daily(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Distinct top-ranked search terms per refresh date, newest day first."""
    return top_ranked_per_day(search_terms(spark, data_dir), k)


def term_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refresh date and term: markets, weeks, mean score and best rank."""
    return search_terms(spark, data_dir).groupBy("refresh_date", "term").agg(
        F.count_distinct("dma_id").alias("n_markets"),
        F.count_distinct("week").alias("n_weeks"),
        F.avg("score").cast("double").alias("avg_score"),
        F.min("rank").alias("best_rank"),
    )


def term_rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How terms move between lists: rank, places gained since the list before, and when last listed."""
    listed = search_terms(spark, data_dir).groupBy("refresh_date", "term").agg(F.min("rank").alias("search_rank"))
    # One row per list, so this window stays small however many terms the lists hold.
    dates = listed.select("refresh_date").distinct().withColumn("previous_date", F.lag("refresh_date").over(Window.orderBy("refresh_date")))
    earlier = Window.partitionBy("term").orderBy("refresh_date")
    seen = listed.withColumn("last_listed", F.lag("refresh_date").over(earlier)).withColumn("last_rank", F.lag("search_rank").over(earlier))
    moved = seen.join(dates, "refresh_date").withColumn("previous_rank", F.when(F.col("last_listed") == F.col("previous_date"), F.col("last_rank")))
    change = F.col("previous_rank") - F.col("search_rank")
    return moved.select("refresh_date", "term", "search_rank", "previous_date", "previous_rank", change.alias("rank_change"), "last_listed")


def _gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.prepare_gazetteer(read_table(spark, data_dir, "entity_phrases"))


def term_entity_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct term with the label of its first gazetteer match, '' when none."""
    terms = search_terms(spark, data_dir).select("term")
    return entities.tag_with_gazetteer(terms, "term", _gazetteer(spark, data_dir))


def term_entity_tagging(spark: SparkSession, data_dir: str, recognizer: Recognizer | None = None) -> DataFrame:
    """Each distinct term with the first entity label a recognizer finds, '' when none.

    The default recognizer is the native rule set for dates, times, percentages,
    money, quantities, ordinals and cardinals; pass a model-backed one for names.
    """
    terms = search_terms(spark, data_dir).select("term")
    return entities.tag_with_model(terms, "term", recognizer)


def entity_trend_report(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Top daily terms with their entity label and the size of that label's group.

    Only the report's distinct terms are tagged. The report holds at most k terms per
    day (plus ties), so its size is bounded by the number of days, not by the table;
    the group size is a count over the label window of those rows, which keeps the
    scan and the tagging to one pass. Ordered by group size, then day, rank, term.
    """
    report = top_ranked_per_day(search_terms(spark, data_dir), k)
    tags = entities.tag_with_gazetteer(report.select("term"), "term", _gazetteer(spark, data_dir))
    tagged = report.join(tags, on="term", how="left").select(
        "refresh_date", "term", "search_rank", F.coalesce(F.col("ent"), F.lit("")).alias("ent")
    )
    ttl = F.count(F.lit(1)).over(Window.partitionBy("ent"))
    return tagged.select("refresh_date", "term", "search_rank", "ent", ttl.alias("ttl")).orderBy(
        F.col("ttl").desc(), F.col("refresh_date").desc(), F.col("search_rank"), F.col("term")
    )


def entity_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each entity label occurs among the report rows, most frequent first."""
    report = entity_trend_report(spark, data_dir)
    return report.groupBy("ent").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("ent"))


def term_entity_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refresh date and label: number of report rows and their share of the day."""
    report = entity_trend_report(spark, data_dir)
    per = report.groupBy("refresh_date", "ent").agg(F.count(F.lit(1)).alias("n"))
    day_total = F.sum("n").over(Window.partitionBy("refresh_date"))
    return per.select("refresh_date", "ent", "n", (F.col("n") / day_total).cast("double").alias("share"))


# Checking SQL (DuckDB) for the fully determined queries.

TOP_TERMS_EXTENT_SQL = """
SELECT min(refresh_date) AS min_refresh_date, max(refresh_date) AS max_refresh_date, count(*) AS records
FROM search_terms
"""

TOP_TERMS_DAILY_SQL = """
SELECT DISTINCT refresh_date, term, rank AS search_rank FROM search_terms WHERE rank <= 5
"""

TERM_MARKET_REACH_SQL = """
SELECT refresh_date, term, count(DISTINCT dma_id) AS n_markets, count(DISTINCT week) AS n_weeks,
       avg(score)::DOUBLE AS avg_score, min(rank) AS best_rank
FROM search_terms GROUP BY refresh_date, term
"""

_GAZETTEER_TAGS_CTE = r"""
gz AS (
    SELECT DISTINCT array_to_string(t, ' ') AS key, len(t) AS n, label
    FROM (SELECT regexp_extract_all(lower(phrase), '[\p{L}\p{Nd}]+') AS t, label
          FROM entity_phrases WHERE label IS NOT NULL)
    WHERE len(t) > 0
),
tt AS (SELECT term, regexp_extract_all(lower(term), '[\p{L}\p{Nd}]+') AS t FROM terms),
starts AS (SELECT term, t, unnest(range(0, len(t))) AS i FROM tt),
grams AS (SELECT term, t, i, unnest(range(1, (SELECT coalesce(max(n), 0) + 1 FROM gz))) AS n FROM starts),
hits AS (
    SELECT g.term, g.i, g.n, gz.label,
           list_position(['PERSON', 'NORP', 'FAC', 'ORG', 'GPE', 'LOC', 'PRODUCT', 'EVENT',
                          'WORK_OF_ART', 'LAW', 'LANGUAGE'], gz.label) AS r
    FROM grams g JOIN gz ON gz.n = g.n AND g.i + g.n <= len(g.t)
                         AND array_to_string(g.t[g.i + 1 : g.i + g.n], ' ') = gz.key
),
best AS (SELECT term, first(label ORDER BY i, n DESC, r) AS ent FROM hits GROUP BY term),
tags AS (SELECT terms.term, coalesce(best.ent, '') AS ent FROM terms LEFT JOIN best USING (term))
"""

TERM_ENTITY_GAZETTEER_SQL = f"""
WITH terms AS (SELECT DISTINCT term FROM search_terms),
{_GAZETTEER_TAGS_CTE}
SELECT term, ent FROM tags
"""

ENTITY_TREND_REPORT_SQL = f"""
WITH report AS ({TOP_TERMS_DAILY_SQL}),
terms AS (SELECT DISTINCT term FROM report),
{_GAZETTEER_TAGS_CTE},
tagged AS (SELECT r.refresh_date, r.term, r.search_rank, t.ent FROM report r JOIN tags t USING (term))
SELECT refresh_date, term, search_rank, ent, count(*) OVER (PARTITION BY ent) AS ttl FROM tagged
"""

ENTITY_LABEL_COUNTS_SQL = f"""
WITH rep AS ({ENTITY_TREND_REPORT_SQL})
SELECT ent, count(*) AS n FROM rep GROUP BY ent
"""

TERM_ENTITY_SHARE_BY_DAY_SQL = f"""
WITH rep AS ({ENTITY_TREND_REPORT_SQL}),
per AS (SELECT refresh_date, ent, count(*) AS n FROM rep GROUP BY ALL)
SELECT refresh_date, ent, n, (n / sum(n) OVER (PARTITION BY refresh_date))::DOUBLE AS share FROM per
"""

TERM_RANK_MOVEMENTS_SQL = """
WITH listed AS (SELECT refresh_date, term, min(rank) AS search_rank FROM search_terms GROUP BY ALL),
dated AS (
    SELECT l.*, (SELECT max(refresh_date) FROM search_terms s WHERE s.refresh_date < l.refresh_date) AS previous_date FROM listed l
)
SELECT d.refresh_date, d.term, d.search_rank, d.previous_date, p.search_rank AS previous_rank,
       p.search_rank - d.search_rank AS rank_change,
       (SELECT max(refresh_date) FROM listed e WHERE e.term = d.term AND e.refresh_date < d.refresh_date) AS last_listed
FROM dated d LEFT JOIN listed p ON p.term = d.term AND p.refresh_date = d.previous_date
"""
