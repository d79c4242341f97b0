import base64
import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.oracle import duck
from tributary.streaming.topics import consume, publish, read_batches, read_topic, read_topic_stream, append_batch


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def expected_outcome(data):
    """(accepted, msg) for one base64 text payload, by the log's rules."""
    if data is None:
        return True, "None found"
    try:
        raw = base64.b64decode(data, validate=True)
    except Exception:
        return False, None
    if len(data) % 4:
        return False, None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return False, None
    if len(text) > 255:
        return False, None
    return True, text


@pytest.fixture(scope="module")
def expected(sf001):
    return [(r, *expected_outcome(r["data"])) for r in pq.read_table(f"{sf001}/bus_messages.parquet").to_pylist()]


def test_two_subscriptions_each_see_every_message(spark, sf0001, tmp_path):
    rides = spark.read.parquet(f"{sf0001}/ride_messages.parquet")
    topic = str(tmp_path / "topic")
    publish(rides.repartition(3), topic, max_records_per_file=100)
    for name in ("a", "b"):
        out = str(tmp_path / f"out-{name}")
        consume(read_topic_stream(spark, topic, rides.schema, 2), str(tmp_path / f"sub-{name}"),
                lambda b, i, out=out: append_batch(b, out, i))
        assert read_batches(spark, out).count() == rides.count()
    assert read_topic(spark, topic, rides.schema).count() == rides.count()
