import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tributary.functions.markup import readable_text
from tributary.operators.summarize import summarize
from tributary.plans import pages


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "query, sql, columns",
    [
        (pages.summary_request_validation, pages.SUMMARY_REQUEST_VALIDATION_SQL, ["request_id", "url", "status"]),
        (pages.latest_page_per_url, pages.LATEST_PAGE_PER_URL_SQL, None),
        (pages.page_word_count, pages.PAGE_WORD_COUNT_SQL, ["word", "n"]),
    ],
    ids=lambda x: getattr(x, "__name__", None) or "",
)
def test_matches_checking_sql(spark, sf001, con, query, sql, columns):
    assert_same(query(spark, sf001), con, sql, columns)


PAGE = """<html><head><title>T</title><style>p{color:red}</style></head><body>
<nav><a href="/">Home</a> menu</nav>
<script>var s = "</p> not text";</script>
<!-- a comment -->
<article><h1>Rivers of Spark</h1><p>Spark partitions rivers of data across many workers &amp; machines.
<p>Rivers of data flow into partitions. Workers read partitions in parallel.</p>
<p>Caf&eacute; &#233;t&#xE9; text.</p></article>
<footer>copyright</footer></body></html>"""


def test_readable_text_prefers_article(spark):
    df = spark.createDataFrame([(PAGE,)], "html string")
    text = df.select(readable_text(F.col("html")).alias("t")).first().t
    assert "Rivers of Spark" in text and "workers & machines" in text and "Café été" in text
    for junk in ("Home", "menu", "not text", "comment", "copyright", "color"):
        assert junk not in text


def test_summaries_statuses_and_budget(spark):
    # Made-up requests and pages for the test.
    long_page = "<html><body><p>" + " ".join(f"word{i}" for i in range(300)) + ".</p></body></html>"
    web = spark.createDataFrame(
        [
            ("http://a.example/", "2024-01-01 00:00:00", 200, PAGE),
            ("http://a.example/", "2023-01-01 00:00:00", 200, "<p>old copy</p>"),
            ("http://b.example/", "2024-01-01 00:00:00", 404, None),
            ("http://c.example/", "2024-01-01 00:00:00", 200, long_page),
        ],
        "url string, fetched_at string, status_code long, html string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    req = spark.createDataFrame(
        [(1, '{"url": "http://a.example/"}'), (2, '{"url": "http://b.example/"}'), (3, "{}"), (4, '{"url": ""}'),
         (5, "url=http://a.example/"), (6, '{"URL": "http://a.example/"}'), (7, None), (8, '{"url": "http://c.example/", "x": 1}'),
         (9, '{"url": " http://a.example/"}')],
        "request_id long, body string",
    )
    out = {r.request_id: r for r in pages.summarize_requests(req, web).collect()}
    assert {k: r.status for k, r in out.items()} == {1: 200, 2: 404, 3: 400, 4: 400, 5: 400, 6: 400, 7: 400, 8: 200, 9: 404}
    assert out[1].summary and "old copy" not in out[1].summary
    assert len(out[1].summary.split()) <= 120 and len(out[8].summary.split()) == 120
    assert all(out[k].summary is None for k in (2, 3, 4, 5, 6, 7, 9))
    # Sentences keep page order.
    s = out[1].summary
    picked = [x for x in ("Rivers of Spark", "Spark partitions", "Rivers of data flow", "Workers read") if x in s]
    assert picked == sorted(picked, key=s.index)


def test_summaries_shuffle_pages_and_not_their_words(spark):
    # Made-up pages: a repeated key, a missing one, and texts without sentences or content words.
    rows = [
        ("a", "Rivers carry boats. Rain fell. Boats love rivers, and rivers love boats!\n\n \nTo be of it."),
        ("b", "Lone words here. Other things there."), ("b", "Words again and words again. Other words."),
        (None, "A page without a key."), ("c", ""), ("d", None), ("e", ".. to . be"), ("f", "long " * 12 + "tail. Later."),
    ]
    out = summarize(spark.createDataFrame(rows, "url string, text string"), "url", "text", 10)
    # The texts, the list of keys and the finished summaries.
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
    assert {r.url: r.summary for r in out.collect()} == {
        "a": "Rivers carry boats. Boats love rivers, and rivers love boats!",
        "b": "Lone words here. Words again and words again.",
        None: "", "c": "", "d": "", "e": ".. to . be", "f": " ".join(["long"] * 10),
    }


def test_page_summaries_on_tables(spark, sf001):
    out = pages.page_summaries(spark, sf001)
    assert out.columns == ["request_id", "url", "status", "summary"]
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/summary_requests.parquet").count()
    assert all((r.summary is None) == (r.status != 200) for r in rows)
    assert all(len(r.summary.split()) <= 120 for r in rows if r.summary)
