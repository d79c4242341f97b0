"""Remove passages that repeat an earlier one, by hashing lines and the sentences within them.

Each text is cut into units: lines, and sentences within a line. Because a pasted
passage may begin in the middle of a sentence, a capitalised word after a lower-case
one begins a unit too. Units are normalised (white space, case of A-Z) and hashed; a
global minimum by digest finds each unit's earliest occurrence in the order of
documents and positions. Later occurrences are removed where they form a run of at
least MIN_WORDS words, so common short sentences stay. Offsets of what was removed
refer to the original text, in code points.

Defined cases: a null text stays null and an empty one empty; rows equal in id and text
count as one document and are cut alike; a null id ranks last; a text that only repeats
others becomes empty, but its row stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.llm import textarrays as ta
from tributary.llm.columns import free_name, on_text, ready, table

MIN_WORDS = 25
COMMON_DIGESTS = 10_000
_END = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))
UNITS = "array<struct<digest:long,start:int,end:int,words:int>>"


def _capital(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether words begin with a capital of the Latin alphabet, accents included."""
    first, second = data[start], data[np.minimum(start + 1, len(data) - 1)]
    return (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)


def units(text: pa.Array) -> pa.Array:
    """Units of each text: digest, code-point offsets and number of words."""
    found = ta.words(text, fold=ta.LOWER)
    if not len(found.hash):
        return pa.array([[] for _ in range(found.rows)], pa.list_(_UNIT))
    data, start, end = found.data, found.start, found.end
    breaks = np.zeros(len(data) + 1, np.int32)
    np.cumsum(data == 10, out=breaks[1:])
    capital = _capital(data, start)
    begins = np.ones(len(start), bool)
    begins[1:] = (
        (found.doc[1:] != found.doc[:-1]) | (breaks[start[1:]] > breaks[end[:-1]]) | _END[data[end[:-1] - 1]] | (capital[1:] & ~capital[:-1])
    )
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(start)) - 1
    within = np.arange(len(start)) - np.repeat(first, last - first + 1)
    factor = ta.mix(np.arange(within.max() + 1, dtype=np.uint64) + np.uint64(1)) | np.uint64(1)
    digest = ta.mix(np.add.reduceat(found.hash * factor[within], first))
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    row = found.doc[first]
    base = points[found.offsets[row]]
    fields = [digest.view(np.int64), points[start[first]] - base, points[end[last]] - base, last - first + 1]
    arrays = [pa.array(x.astype(t)) for x, t in zip(fields, (np.int64, np.int32, np.int32, np.int32), strict=True)]
    offsets = np.searchsorted(row, np.arange(found.rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(arrays, fields=list(_UNIT)))


_UNIT = pa.struct([("digest", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())])


def _runs(min_words: int):
    """Spans of adjacent repeated units that hold at least ``min_words`` words."""

    def join(repeats: pa.Array) -> pa.Array:
        out = []
        for row in repeats.to_pylist():
            spans, before = [], None
            for unit in sorted(row, key=lambda unit: unit["pos"]):
                if before is not None and unit["pos"] == before:
                    continue
                if before is not None and unit["pos"] == before + 1:
                    spans[-1]["end"] = unit["end"]
                    spans[-1]["words"] += unit["words"]
                else:
                    spans.append({"start": unit["start"], "end": unit["end"], "words": unit["words"]})
                before = unit["pos"]
            out.append([{"start": s["start"], "end": s["end"]} for s in spans if s["words"] >= min_words])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return join


def repeated_passages(docs: DataFrame, key: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """``(rank, digest, removed)``: the spans to remove, for documents that have some.

    ``rank`` is the key with null last, ``digest`` the XXH64 hash of the text.
    """
    spark = ready(docs.sparkSession)
    session.shared_dir(spark)
    rank = F.coalesce(F.col(key), F.lit((1 << 63) - 1))
    marked = docs.select(rank.alias("rank"), F.xxhash64("text").alias("text_hash"), on_text(units, UNITS, F.col("text")).alias("units"))
    each = marked.checkpoint().select("rank", "text_hash", F.posexplode("units").alias("pos", "unit")).select("rank", "text_hash", "pos", "unit.*")
    here = F.struct("rank", "text_hash", "pos")
    counted = each.groupBy("digest").agg(F.min(here).alias("first"), F.max(here).alias("last"), F.count("*").alias("n"))
    earliest = counted.where("first != last").drop("last").checkpoint()
    # At most COMMON_DIGESTS digests can hold such a share of all repeats, so they are safe to broadcast.
    least = (earliest.agg(F.sum("n")).first()[0] or 0) / COMMON_DIGESTS
    common, rare = earliest.where(F.col("n") >= least).drop("n"), earliest.where(F.col("n") < least).drop("n")
    known = each.join(F.broadcast(common.withColumnRenamed("first", "common")), "digest", "left")
    often = known.where(F.col("common").isNotNull() & (here != F.col("common"))).drop("common")
    seldom = known.where("common is null").drop("common").join(rare, "digest").where(here != F.col("first")).drop("first")
    repeats = often.unionByName(seldom)
    by_doc = repeats.groupBy("rank", "text_hash").agg(F.collect_list(F.struct("pos", "start", "end", "words")).alias("units"))
    spans = by_doc.select("rank", F.col("text_hash").alias("digest"), on_text(_runs(min_words), "array<struct<start:int,end:int>>", F.col("units")).alias("removed"))
    return spans.where(F.size("removed") > 0)


def _without(text: Column, removed: Column) -> Column:
    """The text between the removed spans."""
    ends = F.concat(F.array(F.lit(0)), F.transform(removed, lambda s: s["end"]))
    starts = F.concat(F.transform(removed, lambda s: s["start"]), F.array(F.char_length(text)))
    kept = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda s: F.substring(text, s["a"] + 1, s["b"] - s["a"]))
    return F.array_join(kept, "")


def remove_repeats(docs: DataFrame, key: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs`` with repeats cut from ``text``, and the removed spans in a new last column ``removed``.

    If ``docs`` has a column of that name already, the new one gets a leading underscore.
    """
    spans = repeated_passages(docs, key, min_words)
    removed, rank, digest = (free_name(docs, x) for x in ("removed", "rank", "digest"))
    spans = spans.toDF(rank, digest, removed)
    keyed = docs.withColumn(rank, F.coalesce(F.col(key), F.lit((1 << 63) - 1))).withColumn(digest, F.xxhash64("text"))
    text = F.when(F.col(removed).isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col(removed)))
    joined = keyed.join(spans, [rank, digest], "left")
    return joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns), F.coalesce(removed, F.array()).alias(removed))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the offsets of what was removed."""
    return remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
