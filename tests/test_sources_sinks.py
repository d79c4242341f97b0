import datetime as dt
import json

from pyspark.sql import functions as F

from tributary.operators import relational
from tributary.plans import measures
from tributary.sinks import tables
from tributary.sources import files
from tributary.sources.sql import sql_query, stored_sql_query


def test_declared_schema_spellings():
    fields = [{"name": "dim", "type": "STRING"}, {"name": "amt", "type": "INTEGER", "mode": "REQUIRED"}, {"name": "x", "type": "FLOAT64"}]
    for spec in (fields, {"fields": fields}, {"columns": fields}, json.dumps(fields)):
        s = tables.declared_schema(spec)
        assert [(f.name, f.dataType.simpleString(), f.nullable) for f in s.fields] == [
            ("dim", "string", True), ("amt", "bigint", False), ("x", "double", True)]


def test_csv_declared_and_export_round_trip(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('dim;amt;msr\n"x;y";1;2\n;3;\n')
    schema = tables.declared_schema([{"name": "dim", "type": "STRING"}, {"name": "amt", "type": "INTEGER"}, {"name": "msr", "type": "INTEGER"}])
    df = files.scan_csv_declared(spark, str(tmp_path / "in" / "*.csv"), schema, delimiter=";")
    assert sorted(df.collect(), key=repr) == sorted([("x;y", 1, 2), (None, 3, None)], key=repr)
    rows = [("a,b", 1, None), ('say "x"', None, 2), ("", 3, 4), (None, 5, 6), ("é ", 7, 8)]
    src = spark.createDataFrame(rows, "dim string, amt long, msr long")
    tables.export_csv(src, str(tmp_path / "out"), ["dim", "amt", "msr"])
    back = measures.read_measures_csv(spark, str(tmp_path / "out"))
    assert sorted(back.collect(), key=repr) == sorted(src.collect(), key=repr)
    header = [p for p in (tmp_path / "out").iterdir() if p.name.endswith(".csv")][0].read_text().splitlines()[0]
    assert header == "dim,amt,msr"


def test_replace_append_partition_and_drop(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    out = tables.table_replace(df, str(tmp_path / "t"), "replace_test")
    assert out.count() == 1
    out = tables.table_replace(spark.createDataFrame([(2,), (3,)], "id long"), str(tmp_path / "t"), "replace_test")
    assert out.columns == ["id"] and out.count() == 2
    tables.drop_table(spark, "replace_test")
    tables.drop_table(spark, "replace_test")
    assert not spark.catalog.tableExists("replace_test")
    schema = tables.declared_schema([{"name": "ride_id", "type": "STRING"}, {"name": "distance", "type": "FLOAT"}, {"name": "timestamp", "type": "TIMESTAMP"}])
    # Two made-up ride records; one distance does not cast and stays null.
    recs = spark.createDataFrame([("north-1", "0.75", "2023-02-03T04:05:06Z"), ("south-2", "far", "2023-02-03T04:05:06-04:00")], "ride_id string, distance string, timestamp string")
    tables.table_append_typed(recs, str(tmp_path / "rides"), schema)
    back = tables.table_append_typed(recs, str(tmp_path / "rides"), schema)
    got = sorted((r.ride_id, r.distance, r.timestamp) for r in back.collect())
    assert got == sorted([("north-1", 0.75, dt.datetime(2023, 2, 3, 4, 5, 6)), ("south-2", None, dt.datetime(2023, 2, 3, 8, 5, 6))] * 2)
    events = spark.createDataFrame([(dt.datetime(2024, 6, d, 12), d) for d in (17, 18, 19, 20)] + [(None, 0)], "ts timestamp, n long")
    tables.write_partitioned_by_day(events.withColumn("day", tables.day_column(F.col("ts"))), str(tmp_path / "days"))
    sel = tables.read_days(spark, str(tmp_path / "days"), "2024-06-18", "2024-06-19")
    assert sorted(r.n for r in sel.collect()) == [18, 19]


def test_text_and_json_objects(spark, tmp_path):
    (tmp_path / "a b+c.json").write_text('{"x": 1}')
    (tmp_path / "bad.json").write_text('{"x": ')
    (tmp_path / "note.txt").write_text("not json,\n\nin three lines\n")
    docs = {r.file_name: r.doc is not None for r in files.scan_json_documents(spark, str(tmp_path)).collect()}
    assert docs == {"a b+c.json": True, "bad.json": False}
    texts = {r.file_name: r.content for r in files.scan_text_objects(spark, str(tmp_path), "*.txt").collect()}
    assert texts == {"note.txt": "not json,\n\nin three lines\n"}
    assert files.read_text_object(spark, str(tmp_path / "note.txt")) == texts["note.txt"]


def test_small_relational_helpers(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (2, float("nan"), "a"), (3, None, "b"), (3, 2.0, "b")], "k long, x double, s string")
    assert [r.k for r in relational.filter_not_null(df, "x").collect()] == [1, 3]
    assert sorted(r.k for r in relational.filter_range(df, "k", 2, None).collect()) == [2, 3, 3]
    assert sorted(tuple(r) for r in relational.distinct_rows(df, ["k", "s"]).collect()) == [(1, "a"), (2, "a"), (3, "b")]
    out = relational.project_derive(df, ["k", F.col("s").alias("label")], twice=F.col("k") * 2)
    assert out.columns == ["k", "label", "twice"]
    shape = relational.table_shape(df).first()
    assert (shape.n_rows, shape.n_columns, shape.column_names) == (4, 3, ["k", "x", "s"])
    sizes = {r.k: r.ttl for r in relational.with_group_size(df, "s").collect()}
    assert sizes == {1: 2, 2: 2, 3: 2}
    tot = {r.ttl_records for r in relational.with_total_count(df).collect()}
    assert tot == {4}
    ht = relational.head_tail(df.select("k", "s"), ["k", "s"], 2).collect()
    assert [(r.position, r.k) for r in ht] == [("head", 1), ("head", 2), ("tail", 3), ("tail", 3)]
    res = sql_query(spark, "SELECT s, count(*) AS n FROM t WHERE k >= :lo GROUP BY s", {"t": df}, {"lo": 2})
    assert sorted(tuple(r) for r in res.collect()) == [("a", 1), ("b", 2)]
    assert relational.union_all(df, df).count() == 8


def test_stored_sql_runs_over_the_callers_tables(spark, tmp_path):
    (tmp_path / "report.sql").write_text("-- Rows by key.\nSELECT k, count(*) AS n\nFROM given\nWHERE k > :low GROUP BY k;\n")
    given = spark.createDataFrame([(1,), (2,), (2,)], "k long")
    assert sorted(map(tuple, stored_sql_query(spark, str(tmp_path / "report.sql"), {"given": given}, {"low": 0}).collect())) == [(1, 1), (2, 2)]


def test_signature_follows_the_files(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.range(5).write.parquet(table)
    before = files.files_signature(spark, table)
    assert files.files_signature(spark, table) == before
    spark.range(1).write.mode("append").parquet(table)
    assert files.files_signature(spark, table) != before


def test_many_small_files_are_read_by_several_tasks(spark, tmp_path):
    for k in range(100):
        (tmp_path / f"{k} +%20é.txt").write_bytes(b"x" * (k % 3))
    found = files.scan_all_objects(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    assert {r.file_name: (r.size_bytes, bytes(r.content)) for r in found} == {f"{k} +%20é.txt": (k % 3, b"x" * (k % 3)) for k in range(100)}
    assert len({r.task for r in found if r.size_bytes}) > 1
