import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql
from tributary.plans import measures


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "query, sql",
    [
        (measures.csv_load_with_rejects, measures.CSV_LOAD_WITH_REJECTS_SQL),
        (measures.csv_export_measures, measures.CSV_EXPORT_MEASURES_SQL),
        (measures.measure_dim_counts, measures.MEASURE_DIM_COUNTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", None) or "",
)
def test_matches_checking_sql(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


def test_rejects_keep_raw_text_and_account_for_every_line(spark, sf001, con):
    bad = measures.csv_rejects(spark, sf001)
    assert bad.columns == ["RawContent", "ErrorMsg"]
    assert bad.where(F.col("ErrorMsg").isNull() | (F.col("ErrorMsg") == "")).count() == 0
    assert rows_of_spark(bad.select("RawContent")) == rows_of_sql(con, measures.CSV_REJECTED_LINES_SQL)
    lines = spark.read.parquet(f"{sf001}/measure_lines.parquet")
    good = measures.csv_load_with_rejects(spark, sf001).count()
    skipped = lines.select(F.regexp_replace(F.regexp_replace("line", r"\r\z", ""), "^﻿", "").alias("t")).where(
        (F.col("t") == "") | (F.col("t") == "dim,amt,msr")
    ).count()
    assert good + bad.count() + skipped == lines.count()


def test_literal_lines(spark, tmp_path):
    lines = [
        "﻿dim,amt,msr\r", "a,1,2", ",8,", '"e,f",9,10', '"say ""hi""",-3,4\r', "",  # header, good, skipped
        "b,x,3", "c,4", "d,5,6,7", "a,99999999999999999999,1", 'a"b,1,2', "a,+5,1", "a, 5,1", "a,1.5,2",  # bad
        "dim,amt,msr", 'é,,""',
    ]
    df = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no long, line string")
    good, bad = measures.load_csv_dead_letter(
        df, measures.MEASURE_SCHEMA, str(tmp_path / "good"), str(tmp_path / "bad"), measures.MEASURE_HEADER
    )
    assert sorted(good.collect(), key=repr) == sorted(
        [("a", 1, 2), (None, 8, None), ("e,f", 9, 10), ('say "hi"', -3, 4), ("é", None, None)], key=repr
    )
    assert sorted(r.RawContent for r in bad.collect()) == sorted(
        ["b,x,3", "c,4", "d,5,6,7", "a,99999999999999999999,1", 'a"b,1,2', "a,+5,1", "a, 5,1", "a,1.5,2"]
    )


def test_classification_agrees_with_python_csv_reader(spark, sf001):
    import csv
    import re
    from collections import Counter

    import pyarrow.parquet as pq

    want_good, want_bad = Counter(), Counter()
    for r in pq.read_table(f"{sf001}/measure_lines.parquet").to_pylist():
        raw = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        text = raw[1:] if raw.startswith("﻿") else raw
        if text in ("", "dim,amt,msr"):
            continue
        fields = next(csv.reader([text]))
        ok = len(fields) == 3
        vals = []
        if ok:
            vals.append(fields[0] if fields[0] != "" or text.startswith('""') else None)
            for v in fields[1:]:
                if v == "":
                    vals.append(None)
                elif re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63:
                    vals.append(int(v))
                else:
                    ok = False
        if ok:
            want_good[tuple(vals)] += 1
        else:
            want_bad[raw] += 1
    assert Counter(tuple(r) for r in measures.csv_load_with_rejects(spark, sf001).collect()) == want_good
    assert Counter(r.RawContent for r in measures.csv_rejects(spark, sf001).collect()) == want_bad


def test_landed_files_are_accounted_for_line_by_line(spark, tmp_path):
    folder, big = tmp_path / "landing", 2**62
    (folder / "day 1+").mkdir(parents=True)
    (folder / "day 1+" / "a.csv").write_bytes(f"﻿name;n;m\r\n\"x;y\";{big};1\n{'z'};{big};\nq;{big};-3\n\nbad;x;1\nname;n;m\n".encode())
    (folder / "b.csv").write_text("only;bad")
    (folder / "c.txt").write_text("not;2;3\n")
    (tmp_path / "schema.json").write_text('[{"name": "name", "type": "STRING"},\n {"name": "n", "type": "INTEGER"}, {"name": "m", "type": "INT64"}]')
    where = [str(tmp_path / x) for x in ("schema.json", "table", "errors")]
    found = measures.load_landed_files(spark, str(folder), *where, pattern="*.csv", delimiter=";")
    rows = {r.file_name: tuple(r)[1:] for r in found.collect()}
    assert rows == {"day 1+/a.csv": (7, 3, 1, 3, 3 * big, -2), "b.csv": (1, 0, 1, 0, None, None)}
    assert sorted(r.name for r in spark.read.parquet(where[1]).collect()) == ["q", "x;y", "z"]
    assert {r.RawContent for r in spark.read.parquet(where[2]).collect()} == {"bad;x;1", "only;bad"}
    measures.load_landed_files(spark, str(folder / "b.csv"), *where, delimiter=";", headers=False)
    assert spark.read.parquet(where[1]).count() == 3 and spark.read.parquet(where[2]).count() == 3
