"""Reversible removal of lines that many documents share, kept up to date batch by batch.

A ``LineIndex`` holds three tables in a folder that all executors share:

* ``references``: how often each line digest is added or taken away per document;
* ``repeated``: the exact number of documents of every line that has reached, or left,
  the limit, and the largest id among them;
* ``filters``: one cuckoo filter per shard of digests, holding the lines at or above the
  limit. A line that reaches the limit is inserted; one that falls below it, because
  documents were removed, is deleted.

Removing lines asks the filters first, so that only lines that are probably repeated go
to the exact table, which alone decides. A batch counts once its row is in ``batches``:
a batch that failed halfway leaves files that nothing reads.

Defined cases: a null text counts as empty and is one empty line; equal rows of a document
count as often as they were added, so one removal undoes one of them; rows without an id
are not counted and keep all their lines; a document that was never added keeps the lines
that only it repeats, and loses those that other documents hold; an empty table adds nothing.
"""

from __future__ import annotations

import hashlib
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.llm.columns import free_name, on_text, ready, table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SPACE = " \t\n\v\f\r"
DIGEST_BYTES = 16
# A shard's filter holds so many lines on average; the number of shards follows from the lines.
LINES_PER_SHARD = 50_000
# Filters are sent to all tasks up to this size; beyond it every line goes to the exact table.
FILTER_BYTES = 64 << 20

SLOTS = 4
_SPREAD = 0x5BD1E995


class CuckooFilter:
    """16-bit fingerprints of digests in buckets of four; supports deletion."""

    def __init__(self, data: bytes):
        self.table = np.frombuffer(data, np.uint16).reshape(-1, SLOTS)

    @classmethod
    def of(cls, digests: list[bytes]) -> CuckooFilter:
        """A filter of the digests, with room for as many again."""
        buckets = 1 << max(2, (len(digests) // 2).bit_length())
        while True:
            made = cls(bytes(2 * SLOTS * buckets))
            if made.change(digests, []):
                return made
            buckets *= 2

    def _places(self, digests: list[bytes]) -> np.ndarray:
        """Fingerprint and both buckets of each digest."""
        raw = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST_BYTES)
        mark = np.maximum(np.ascontiguousarray(raw[:, 4:6]).view("<u2")[:, 0].astype(np.int64), 1)
        first = np.ascontiguousarray(raw[:, 8:12]).view("<u4")[:, 0].astype(np.int64) & len(self.table) - 1
        return np.stack([mark, first, self._other(first, mark)], 1)

    def _other(self, place, mark):
        return (place ^ mark * _SPREAD) & len(self.table) - 1

    def change(self, inserted: list[bytes], deleted: list[bytes]) -> bool:
        """Delete digests that are in the filter and insert others; False if it is too full, which leaves it unfit for use."""
        self.table = self.table.copy()
        for mark, *places in self._places(deleted).tolist():
            place = places[0] if mark in self.table[places[0]] else places[1]
            self.table[place, self.table[place].tolist().index(mark)] = 0
        return all(self._insert(*row) for row in self._places(inserted).tolist())

    def _insert(self, mark: int, first: int, second: int) -> bool:
        place = first if 0 in self.table[first] else second
        for turn in range(500):
            held = self.table[place].tolist()
            slot = held.index(0) if 0 in held else turn % SLOTS
            self.table[place, slot] = mark
            if not held[slot]:
                return True
            mark = held[slot]
            place = self._other(place, mark)
        return False

    def may_hold(self, digests: list[bytes]) -> np.ndarray:
        mark, first, second = self._places(digests).T
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(1)


def _key(line: str) -> bytes | None:
    """Digest of a line without outer blanks and the case of A-Z; None if it is too short to count."""
    line = line.strip(SPACE)
    if len(line) < MIN_CHARS:
        return None
    return hashlib.blake2b(line.encode().lower(), digest_size=DIGEST_BYTES).digest()


def _line_digests(text: Column, filters: Broadcast | None = None) -> Column:
    """Distinct digests of a text's lines; with filters by shard, only those that may be repeated."""

    def digests(texts: pa.Array) -> pa.Array:
        found = [list({_key(line) for line in (text.as_py() or "").split("\n")} - {None}) for text in texts]
        flat = [digest for row in found for digest in row]
        size = np.array([len(row) for row in found], np.int64)
        if filters is not None and flat:
            shard = np.frombuffer(b"".join(flat), ">u4")[:: DIGEST_BYTES // 4] % len(filters.value)
            stays = np.zeros(len(flat), bool)
            for k in np.unique(shard).tolist():
                here = np.flatnonzero(shard == k)
                stays[here] = CuckooFilter(filters.value[k]).may_hold([flat[x] for x in here.tolist()])
            size = np.bincount(np.repeat(np.arange(len(size)), size), stays, len(size)).astype(np.int64)
            flat = [flat[x] for x in np.flatnonzero(stays).tolist()]
        offsets = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(flat, pa.binary()))

    return on_text(digests, "array<binary>", text)


def _drop_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines of the given digests, and their numbers of lines before and dropped."""
    kept, before, gone = [], [], []
    for text, digests in zip(texts, dropped, strict=True):
        text, digests = text.as_py() or "", set(digests.as_py() or ())
        lines = text.split("\n")
        stay = [line for line in lines if _key(line) not in digests] if digests else lines
        kept.append("\n".join(stay) if digests else text)
        before.append(len(lines))
        gone.append(len(lines) - len(stay))
    arrays = [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())]
    return pa.StructArray.from_arrays(arrays, ["text", "n_lines", "n_dropped"])


class LineIndex:
    """Counts of documents per line under ``path``; documents can be added and removed."""

    def __init__(self, spark: SparkSession, path: str, min_documents: int = MIN_DOCUMENTS):
        self._spark = ready(spark)
        self._path = path.rstrip("/")
        self._min = min_documents

    def _batches(self) -> list:
        """Finished batches in order: (number, token, shards)."""
        try:
            found = self._spark.read.parquet(f"{self._path}/batches")
        except AnalysisException:  # Nothing was added yet.
            return []
        return found.orderBy("number").collect()

    def _read(self, kind: str, batches: list) -> DataFrame:
        return self._spark.read.parquet(*(f"{self._path}/{kind}/{batch['token']}" for batch in batches))

    def add(self, docs: DataFrame) -> None:
        """Count the lines of documents (``doc_id``, ``text``)."""
        self._change(docs, 1)

    def remove(self, docs: DataFrame) -> None:
        """Undo an earlier ``add`` of the same rows."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, by: int) -> None:
        done, token = self._batches(), uuid.uuid4().hex
        rows = docs.where("doc_id is not null").select("doc_id", F.explode(_line_digests(F.col("text"))).alias("digest"))
        written = f"{self._path}/references/{token}"
        rows.select("digest", "doc_id", F.lit(by).alias("change")).write.parquet(written)
        new = self._spark.read.parquet(written).withColumn("was", F.lit(0))
        if done:
            old = self._read("references", done).join(new.select("digest").distinct(), "digest", "left_semi")
            new = new.unionByName(old.withColumn("was", F.col("change")))
        per_document = new.groupBy("digest", "doc_id").agg(F.sum("was").alias("was"), F.sum("change").alias("now"))
        holds = F.col("now") > 0
        counts = per_document.groupBy("digest").agg(
            F.count_if(F.col("was") > 0).alias("before"), F.count_if(holds).alias("n_docs"), F.max(F.when(holds, F.col("doc_id"))).alias("last")
        )
        touched = counts.where((F.col("before") >= self._min) | (F.col("n_docs") >= self._min))
        touched.withColumn("number", F.lit(len(done))).write.parquet(f"{self._path}/repeated/{token}")
        shards = self._update_filters(done, token)
        entry = self._spark.createDataFrame([(len(done), token, shards)], "number int, token string, shards int")
        entry.coalesce(1).write.mode("append").parquet(f"{self._path}/batches")

    def _repeated(self, batches: list) -> DataFrame:
        """Latest exact counts of the lines at or above the limit."""
        found = self._read("repeated", batches)
        if len(batches) > 1:
            latest = F.max_by(F.struct("n_docs", "last"), "number").alias("latest")
            found = found.groupBy("digest").agg(latest).select("digest", "latest.*").checkpoint()
        return found.where(F.col("n_docs") >= self._min).select("digest", "last")

    def _update_filters(self, done: list, token: str) -> int:
        """Write the filters as they are after a batch; the number of shards they have."""
        batch = self._spark.read.parquet(f"{self._path}/repeated/{token}")
        everything = self._repeated([*done, {"token": token}])
        shards = 1 << max(0, (everything.count() // LINES_PER_SHARD).bit_length())
        bucket = F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(shards)).cast("int")
        target = f"{self._path}/filters/{token}"
        every = self._spark.range(shards, numPartitions=min(shards, 64)).select(F.col("id").cast("int").alias("shard"))
        if not done or shards != done[-1]["shards"]:
            # A new number of shards: the exact table holds all that is needed to build the filters again.
            changes, filters = everything.select("digest", F.lit(1).alias("change")), every.withColumn("filter", F.lit(None).cast("binary"))
        else:
            now, before = F.col("n_docs") >= self._min, F.col("before") >= self._min
            changes = batch.where(now != before).select("digest", F.when(now, 1).otherwise(-1).alias("change"))
            filters = self._read("filters", done[-1:])

        def update(old: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
            data = old["filter"].iloc[0]
            inserted, deleted = (changed["digest"][changed["change"] == by].tolist() for by in (1, -1))
            if data is None:
                held, fits = CuckooFilter.of(inserted), True
            else:
                held = CuckooFilter(data)
                fits = held.change(inserted, deleted)
            return pd.DataFrame({"shard": old["shard"].iloc[:1], "filter": [held.table.tobytes()], "full": [not fits]})

        grouped = filters.select("shard", "filter").groupBy("shard").cogroup(changes.withColumn("shard", bucket).groupBy("shard"))
        updated = grouped.applyInPandas(update, "shard int, filter binary, full boolean").checkpoint()
        if updated.where("full").isEmpty():
            updated.select("shard", "filter").write.parquet(target)
        else:
            fresh = everything.select("digest", F.lit(1).alias("change")).withColumn("shard", bucket).groupBy("shard")
            empty = every.withColumn("filter", F.lit(None).cast("binary")).groupBy("shard")
            empty.cogroup(fresh).applyInPandas(update, "shard int, filter binary, full boolean").drop("full").write.parquet(target)
        return shards

    def _filters(self, batches: list) -> Broadcast | None:
        """All filters by shard, sent to the tasks, or None if they are too large for that."""
        found = self._read("filters", batches[-1:])
        if (found.agg(F.sum(F.length("filter"))).first()[0] or 0) > FILTER_BYTES:
            return None
        return self._spark.sparkContext.broadcast({row["shard"]: bytes(row["filter"]) for row in found.collect()})

    def drop_repeats(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the lines that enough documents hold, except in the document of the largest id.

        ``text`` is replaced; new last columns ``n_lines`` and ``n_dropped`` count a text's
        lines before and the dropped ones (with leading underscores where names are taken).
        """
        batches = self._batches()
        key, dropped, result = (free_name(docs, x) for x in ("key", "dropped", "result"))
        if batches:
            maybe = docs.where("doc_id is not null").select("doc_id", F.explode(_line_digests(F.col("text"), self._filters(batches))).alias("digest"))
            gone = maybe.join(self._repeated(batches), "digest").where(F.col("doc_id") != F.col("last"))
            # Written, so that Spark knows the size of this side of the join.
            written = session.run_dir(self._spark, "dropped-lines")
            gone.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("digest").alias(dropped)).write.parquet(written)
            lines = self._spark.read.parquet(written)
            docs_with = docs.join(lines, docs["doc_id"] == lines[key], "left")
        else:
            docs_with = docs.withColumn(dropped, F.lit(None).cast("array<binary>"))
        found = on_text(_drop_lines, "struct<text:string,n_lines:long,n_dropped:long>", F.col("text"), F.col(dropped))
        split = docs_with.select(*(F.col(c) for c in docs.columns), found.alias(result))
        kept = [F.col(f"{result}.text").alias(c) if c == "text" else F.col(c) for c in docs.columns]
        counts = [F.col(f"{result}.{name}").alias(free_name(docs, name)) for name in ("n_lines", "n_dropped")]
        return split.select(*kept, *counts)


def unshared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines of every document, how many are dropped, and a digest of the text that stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark, session.run_dir(spark, "line-index"))
    index.add(docs)
    return index.drop_repeats(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
