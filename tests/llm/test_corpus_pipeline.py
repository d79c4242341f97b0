"""All pipeline stages in sequence, over odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, toxicity string, removed string, digest string, rank int"
# Made up for this test. The last columns have names that the stages might use themselves.
SHARED = " ".join(f"Part {i} of a passage that several of these texts hold." for i in range(12))
TEXTS = {
    1: f"A first text with its own beginning. {SHARED}", 2: f"Another text altogether, about rivers and hills.\n{SHARED}\nIts end.",
    3: "Call +44 20 5550 0100 or write to ann.lee@example.com", 4: "", 5: None, 6: " \n\t ", 7: "long " * 60_000, 8: "é 日本語 😀",
    9: "one text that is here two times and so has a near duplicate", 10: "one text that is here two times and so has a near duplicate",
}


@pytest.fixture
def folder(spark, tmp_path):
    def write(rows):
        extra = ("en", 5, "old", "old", "old", 1)
        spark.createDataFrame([(key, text, *extra) for key, text in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(3, 0), (8, 0), (None, 1), (4, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_stages_bear_odd_rows(spark, folder):
    path = folder([*TEXTS.items(), (3, TEXTS[3]), (None, "without a key")])
    docs = spark.read.parquet(f"{path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, path)
        assert out.columns == docs.columns
        docs = out.checkpoint()
        seen[name] = {row.doc_id: row.text for row in docs.collect()}
        assert docs.where("n_chars != char_length(text)").count() == 0 or name in ("toxicity", "near_duplicates")
    assert set(seen["toxicity"]) == {*TEXTS, None}
    assert set(seen["near_duplicates"]) == {*TEXTS, None} - {10}
    assert SHARED in seen["repeated_passages"][1] and "Part 5" not in seen["repeated_passages"][2]
    assert seen["personal_data"][3] == "Call <phone> or write to <email>" and seen["personal_data"][5] is None
    packed = corpus_pipeline.pack(spark, docs, path)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == set(seen["personal_data"])
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_an_empty_table_gives_an_empty_result(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
