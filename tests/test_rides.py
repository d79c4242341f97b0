import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tributary.functions.geo import great_circle_km
from tributary.streaming.topics import publish

LONGS = {"point_idx", "passenger_count"}
DOUBLES = {"latitude", "longitude", "meter_reading", "meter_increment"}
STRINGS = {"ride_id", "ride_status"}
FIELDS = ["ride_id", "point_idx", "latitude", "longitude", "timestamp", "meter_reading", "meter_increment", "ride_status", "passenger_count"]


def parse_ts(s):
    try:
        t = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def classify(data):
    """Expected outcome of one payload: ('stored', fields) | ('dropped', None) | ('error', (raw, cls))."""
    if data is None:
        return "error", (None, "Invalid JSON")
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "error", (None, "Invalid JSON")
    try:
        v = json.loads(text)
    except ValueError:
        return "error", (text, "Invalid JSON")
    if v is None:
        return "dropped", None
    if not isinstance(v, dict):
        return "error", (text, "Schema mismatch")
    out = {}
    for k in FIELDS:
        x = v.get(k)
        ok = True
        if x is None:
            out[k] = None
            continue
        if k in LONGS:
            ok = isinstance(x, int) and not isinstance(x, bool) and -(2**63) <= x < 2**63
        elif k in DOUBLES:
            ok = isinstance(x, (int, float)) and not isinstance(x, bool)
            x = float(x) if ok else x
        elif k in STRINGS:
            ok = isinstance(x, str)
        else:
            ok = isinstance(x, str) and parse_ts(x) is not None
            x = parse_ts(x) if ok else x
        if not ok:
            return "error", (text, "Schema mismatch")
        out[k] = x
    out["day"] = out["timestamp"].date() if out["timestamp"] else None
    return "stored", out


@pytest.fixture(scope="module")
def expected(sf001):
    rows = pq.read_table(f"{sf001}/ride_messages.parquet").to_pylist()
    return [(r, *classify(r["data"])) for r in rows]


def norm(v):
    return round(v, 6) if isinstance(v, float) else v


def _messages(spark, points):
    # Made-up positions; each row is (message id, ride, index, minute, latitude, longitude, status, meter).
    start = dt.datetime(2024, 6, 17, 10, 58)
    rows = []
    for message, ride, idx, minute, latitude, longitude, status, meter in points:
        at = None if minute is None else (start + dt.timedelta(minutes=minute)).isoformat() + "Z"
        payload = dict(ride_id=ride, point_idx=idx, latitude=latitude, longitude=longitude, timestamp=at, meter_reading=meter, meter_increment=1.5, ride_status=status)
        rows.append((message, start, json.dumps(payload).encode()))
    return spark.createDataFrame(rows, "message_id string, publish_time timestamp, data binary")


def test_opposite_places_are_half_the_globe_apart(spark):
    one = spark.range(1).select(
        great_circle_km(*(F.lit(float(x)) for x in (30, 20, -30, -160))).alias("half"), great_circle_km(F.lit(1.0), F.lit(None).cast("double"), F.lit(1.0), F.lit(1.0)).alias("none")
    ).first()
    assert abs(one.half - 6371 * 3.141592653589793) < 1e-3 and one.none is None


def _deliver(spark, points, topic, per_file=3):
    publish(_messages(spark, points).coalesce(1), topic, max_records_per_file=per_file)
