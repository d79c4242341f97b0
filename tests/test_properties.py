"""Property tests: native classifiers against Python's own parsers on generated input."""

import base64
import binascii
import csv
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.functions.payloads import decode_payloads, payload_problem
from tributary.plans import measures

PLAIN = st.text(alphabet=st.sampled_from(list("ab é-0123456789")), max_size=6)
QUOTED = st.text(alphabet=st.sampled_from(list('ab é",-0123456789')), max_size=6).map(
    lambda c: '"' + c.replace('"', '""') + '"'
)
LINE = st.one_of(
    st.lists(st.one_of(PLAIN, QUOTED), min_size=0, max_size=5).map(",".join),
    st.just("dim,amt,msr"),
).flatmap(lambda s: st.sampled_from([s, s + "\r", "\ufeff" + s]))


def expected_csv(lines):
    """Good records and bad raw lines by Python's csv reader and the declared schema."""
    good, bad = [], []
    for line in lines:
        raw = line[:-1] if line.endswith("\r") else line
        text = raw[1:] if raw.startswith("\ufeff") else raw
        if text in ("", "dim,amt,msr"):
            continue
        fields = next(csv.reader([text]))
        ok = len(fields) == 3 and all(
            v == "" or (re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63) for v in fields[1:]
        )
        if ok:
            dim = fields[0] if fields[0] != "" or text.startswith('""') else None
            good.append((dim, *[int(v) if v != "" else None for v in fields[1:]]))
        else:
            bad.append(raw)
    return sorted(good, key=repr), sorted(bad)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=30))
def test_csv_lines_match_python_reader(spark, tmp_path_factory, lines):
    out = tmp_path_factory.mktemp("csv")
    df = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    good, bad = measures.load_csv_dead_letter(df, measures.MEASURE_SCHEMA, str(out / "g"), str(out / "b"), measures.MEASURE_HEADER)
    got_good = sorted((tuple(r) for r in good.collect()), key=repr)
    got_bad = sorted(r.RawContent for r in bad.collect())
    assert (got_good, got_bad) == expected_csv(lines)


PAYLOAD = st.one_of(
    st.binary(max_size=12).map(lambda b: base64.b64encode(b).decode()),
    st.text(alphabet=st.sampled_from(list("ABCabc012+/= é!")), max_size=10),
    st.none(),
)


def expected_payload(data):
    if data is None:
        return "None found"
    if len(data) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data):
        return "reject"
    try:
        raw = base64.b64decode(data, validate=True)
        text = raw.decode("utf-8")
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return "reject"
    return text if len(text) <= 255 else "reject"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PAYLOAD, min_size=1, max_size=40))
def test_base64_payloads_match_python(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i long, data string")
    out = df.select("i", payload_problem(F.col("data"), 255).alias("reason"), decode_payloads(F.col("data"), base64=True).alias("msg"))
    got = {r.i: ("reject" if r.reason else r.msg) for r in out.collect()}
    assert got == {i: expected_payload(p) for i, p in enumerate(payloads)}
