"""Pack tokenised documents into as few training sequences of fixed length as possible.

A sequence's fill depends on lengths alone, so the plan is made from the histogram of
piece lengths: at most one row per length up to the capacity, whatever the corpus
size. The plan takes lengths from the longest down and looks for one, two or three
other lengths that fill the gap exactly, in indexes of available lengths and of their
pair sums; each combination is used as often as its counts allow. Where no exact
complement is left, the longest length that fits goes in and the search goes on with
the smaller gap. Each piece then finds its place from its rank among pieces of equal
length.

Defined cases: a null or empty text is one piece that holds only the end token;
repeated rows are packed as often as they occur; an empty table gives no sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary import session
from tributary.llm import textarrays as ta
from tributary.llm.columns import free_name, on_text, release_memory, table

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# A task remembers the ids of so many words, at about 40 bytes each.
REMEMBERED_WORDS = 500_000
WORDS_PER_CALL = 100
PORTION_BYTES = 1 << 22
PIECES_PER_RANKING = 500_000

_SIGN = np.isin(np.arange(256), np.frombuffer(b".,;:!?#$%&*+-/<=>@|~\"()[]{}", np.uint8))
_LETTER = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


def _plain_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to letters of A-Z or of U+00C0 to U+00FF, whose lower case is one letter too."""
    plain = _LETTER[data]
    if len(data) > 1:
        accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0xBF) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        plain[:-1] |= accented
        plain[1:] |= accented
    return plain


def _parts(words: ta.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds and hashes of the words; words of plain letters before signs are cut in two, letters and signs.

    Hashes of plain letters don't depend on case.
    """
    data, start, end = words.data, words.start, words.end
    others, capitals = np.zeros((2, len(data) + 1), np.int32)
    np.cumsum(~_plain_letters(data), out=others[1:])
    np.cumsum(data != ta.LOWER[data], out=capitals[1:])
    last = np.where(_SIGN[data], -1, np.arange(len(data)))
    np.maximum.accumulate(last, out=last)
    stem = np.maximum(last[end - 1] + 1, start) if len(end) else start
    plain = (stem > start) & (others[stem] == others[start])
    cut = np.flatnonzero(plain & (stem < end))
    again = plain & ((stem < end) | (capitals[end] > capitals[start]))
    start, end = np.insert(start, cut + 1, stem[cut]), np.insert(end, cut, stem[cut])
    hashes, again = np.insert(words.hash, cut, 0), np.flatnonzero(np.insert(again, cut, True))
    hashes[again] = ta.hash_in_pieces(data, start[again], end[again], ta.LOWER)
    return start, end, hashes


class WordTokenizer:
    """Token ids by a lower-casing tokenizer that encodes words alone, and letters and signs within them.

    Each distinct word is encoded once and remembered by its hash. A word of letters followed by
    signs has the ids of the letters, then those of the signs, so forms that differ by
    case or punctuation are encoded once.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._mark = self._tokenizer.encode("\0", add_special_tokens=False).ids
        self._forget()

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and how many each has; many words go into one call, a mark between them."""
        alone = [k for k, word in enumerate(words) if b"\0" in word]
        if alone or len(self._mark) != 1:
            found = [e.ids for e in self._tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
            return np.array([x for ids in found for x in ids], np.uint32), np.fromiter(map(len, found), np.int64, len(found))
        joined = [b" \0 ".join([*words[k : k + WORDS_PER_CALL], b""]).decode() for k in range(0, len(words), WORDS_PER_CALL)]
        found = self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in found])
        marks = np.flatnonzero(ids == self._mark[0])
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        """Encode words that are not in the table yet and add them by their hashes."""
        hashes, first = np.unique(hashes, return_index=True)
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
        ids, length = self._encode_words(words)
        begin = len(self._ids) + np.cumsum(length) - length
        self._ids = np.concatenate([self._ids, ids])
        keys = np.concatenate([self._known.keys, hashes])
        order = np.argsort(keys, kind="stable")
        self._entry = np.concatenate([self._entry, len(self._start) + np.arange(len(hashes))])[order]
        self._known = ta.Lookup(keys[order])
        self._start = np.concatenate([self._start, begin])
        self._length = np.concatenate([self._length, length])

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Entries of words by their hashes, -1 for unknown ones; later words don't move them."""
        at = self._known.find(hashes)
        return np.where(at < 0, -1, self._entry[at]) if len(self._entry) else at

    def _forget(self) -> None:
        self._known = ta.Lookup(np.zeros(0, np.uint64))
        self._entry = self._start = self._length = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one entry more than texts)."""
        if len(self._known.keys) > REMEMBERED_WORDS:
            self._forget()
        words = ta.words(texts)
        start, end, hashes = _parts(words)
        at = self._find(hashes)
        unknown = np.flatnonzero(at < 0)
        if len(unknown):
            self._learn(words.data, start[unknown], end[unknown], hashes[unknown])
            at[unknown] = self._find(hashes[unknown])
        length = self._length[at]
        before = np.zeros(len(at) + 1, np.int64)
        np.cumsum(length, out=before[1:])
        ids = self._ids[np.arange(before[-1]) + np.repeat(self._start[at] - before[:-1], length)]
        return ids, before[np.searchsorted(start, words.offsets)]


def _cut(ids: np.ndarray, first: np.ndarray, capacity: int, end: bytes) -> pa.Array:
    """Pieces of each text's ids and the end id."""
    offsets, rows = [0], []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = ids[a:b].astype("<u4").tobytes() + end
        for piece, start in enumerate(range(0, len(own) // 4, capacity)):
            part = own[4 * start : 4 * (start + capacity)]
            rows.append((piece, start, len(part) // 4, zlib.crc32(part)))
        offsets.append(len(rows))
    values = np.array(rows, np.int64).reshape(-1, 4)
    fields = [pa.array(values[:, 0].astype(np.int32)), *(pa.array(values[:, k]) for k in (1, 2, 3))]
    pieces = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids_crc32"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces)


def token_pieces(text: Column, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> Column:
    """Array of (piece, start, length, ids_crc32) of a text's ids and the end id, cut only where longer than ``capacity``.

    Known words are remembered for the length of a task.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer(definition)
        for texts in batches:
            parts = [_cut(*tokenizer.encode(portion), capacity, end) for portion in ta.portions(texts, PORTION_BYTES)]
            yield pa.concat_arrays(parts)
        del tokenizer
        release_memory()

    returns = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
    return F.arrow_udf(cut, returns)(text)


class _Lengths:
    """Available lengths with their counts, and an index of pair sums kept as the bits of an integer."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.count = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.count[length] = n
        self._index_pairs()

    def _index_pairs(self) -> None:
        bits = sum(1 << int(a) for a in np.flatnonzero(self.count))
        self._pairs = 0
        for a in np.flatnonzero(self.count):
            self._pairs |= bits << int(a)

    def pair(self, gap: int) -> list[int]:
        """Two available lengths that sum to ``gap``, the longest first part possible."""
        if gap < 2 or not self._pairs >> gap & 1:
            return []
        a = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = (self.count[a] > 0) & (self.count[gap - a] > 0) & ((a != gap - a) | (self.count[a] > 1))
        hit = int(fits.argmax())
        return [int(a[hit]), gap - int(a[hit])] if fits[hit] else []

    def exactly(self, gap: int) -> list[int]:
        """One, two or three available lengths that fill ``gap``, or nothing."""
        if self.count[gap]:
            return [gap]
        if found := self.pair(gap):
            return found
        stale = 0
        for a in np.flatnonzero(self.count[: gap - 1])[::-1].tolist():
            if 3 * a < gap:
                break
            if self._pairs >> (gap - a) & 1:
                self.count[a] -= 1
                found = self.pair(gap - a)
                self.count[a] += 1
                if found:
                    return [a, *found]
                stale += 1
                if stale == 64:
                    self._index_pairs()
        return []

    def longest(self, gap: int) -> int:
        """The longest available length of at most ``gap``, or 0."""
        found = np.flatnonzero(self.count[1 : gap + 1])
        return int(found[-1]) + 1 if len(found) else 0


def plan_fills(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Sequence patterns as (piece lengths, number of such sequences) that use up all ``counts``."""
    left = _Lengths(counts, capacity)
    plan = []
    while first := left.longest(capacity):
        pattern, gap = [first], capacity - first
        left.count[first] -= 1
        while gap:
            found = left.exactly(gap) or [x for x in [left.longest(gap)] if x]
            if not found:
                break
            for length in found:
                left.count[length] -= 1
            pattern += found
            gap -= sum(found)
        used = np.unique(pattern, return_counts=True)
        more = int((left.count[used[0]] // used[1]).min())
        left.count[used[0]] -= more * used[1]
        plan.append((pattern, more + 1))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, offset) of the places it takes, by rank."""
    taken: dict[int, int] = {}
    places: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            rank = taken.get(length, 0)
            places.setdefault(length, []).append((rank, sequence, offset))
            taken[length] = rank + times
            offset += length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``order`` names columns that rank pieces of equal length; rows equal in all of them
    must be interchangeable. ``pieces`` is read three times, so give a stored table.
    Lengths that many pieces share are ranked in parts, then the parts are put in line.
    """
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    places = _places(plan_fills(histogram, capacity))
    part, rank, ahead, place = (free_name(pieces, x) for x in ("part", "rank", "ahead", "place"))
    parts = max(1, sum(histogram.values()) // PIECES_PER_RANKING)
    split = pieces.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = split.groupBy(length, part).count().withColumn(
        ahead, F.sum("count").over(Window.partitionBy(length).orderBy(part)) - F.col("count")
    ).drop("count")
    ranked = split.withColumn(rank, F.row_number().over(Window.partitionBy(length, part).orderBy(*order)) - 1)

    def find(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(False), ranks.to_numpy(False)
        out = np.zeros((2, len(lengths)), np.int64)
        for value in np.unique(lengths):
            here = np.flatnonzero(lengths == value)
            rows = places[int(value)]
            at = rows[np.searchsorted(rows[:, 0], ranks[here], "right") - 1]
            out[0, here] = at[:, 1] + ranks[here] - at[:, 0]
            out[1, here] = at[:, 2]
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["sequence_id", "offset"])

    placed = ranked.join(sizes, [length, part]).withColumn(
        place, on_text(find, "struct<sequence_id:long,offset:long>", F.col(length), F.col(rank) + F.col(ahead))
    )
    return placed.select(*(F.col(c) for c in pieces.columns), f"{place}.sequence_id", f"{place}.offset")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition; the default lies in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents and pack them: one row per piece with its sequence and place."""
    spark = docs.sparkSession
    cut = docs.select("doc_id", F.explode(token_pieces(F.col("text"), read_tokenizer(), capacity)).alias("p"))
    stored = session.run_dir(spark, "token-pieces")
    cut.select("doc_id", "p.*").write.parquet(stored)
    return pack(spark.read.parquet(stored), ["doc_id", "piece", "ids_crc32"], capacity=capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))
