"""Inputs whose length or broken structure must not change what a job does."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tributary import session
from tributary.functions.csv_lines import classify_csv_line
from tributary.functions.markup import readable_text
from tributary.plans.pages import validate_requests
from tributary.streaming.topics import consume, read_table_stream

SCHEMA = StructType([StructField("dim", StringType()), StructField("amt", LongType()), StructField("msr", LongType())])


def test_long_cells_and_stray_returns(spark):
    # Made-up lines: one very long quoted cell, doubled quotes, and carriage returns inside numbers.
    cell = 'x""y,' * 20_000
    lines = [f'"{cell}",1,2', "a,1,2\r", "a,1,2\r\r", "a,1\r,2"]
    kind, record, _ = classify_csv_line(F.col("line"), SCHEMA, None)
    rows = spark.createDataFrame(list(enumerate(lines)), "n int, line string").select("n", kind.alias("kind"), record.alias("r")).orderBy("n").collect()
    assert [r.kind for r in rows] == ["good", "good", "bad", "bad"]
    assert rows[0].r.dim == cell.replace('""', '"')


@pytest.mark.parametrize("html", ["<body><form><p>Hi.</p></body>", "<body><svg/><p>Hi.</p></body>", "<body><nav>x</nav><p>Hi.</p><script>y"])
def test_unclosed_elements_keep_the_text(spark, html):
    session.ship_package(spark)
    assert spark.createDataFrame([(html,)], "h string").select(readable_text(F.col("h"))).first()[0].strip() == "Hi."


def test_other_urls_keep_their_json_text(spark):
    bodies = ['{"url": 1.0}', '{"url": {"b": 1, "a": 2}}', '{"url": " x "}']
    got = validate_requests(spark.createDataFrame([(b,) for b in bodies], "body string")).select("url").collect()
    assert [r.url for r in got] == ["1.0", '{"b":1,"a":2}', " x "]


def test_one_file_read_table_streams_from_a_uri(spark, sf0001):
    seen = []
    stream = read_table_stream(spark, f"file://{sf0001}", "bus_messages")
    consume(stream, session.run_dir(spark, "subscription"), lambda batch, _: seen.append(batch.count()))
    assert sum(seen) == spark.read.parquet(f"{sf0001}/bus_messages.parquet").count()
