"""Find and collapse periodic runs: stretches of words that repeat with a fixed period.

A run is a stretch whose words equal those ``period`` words further on, with the smallest
such period, at least two periods long and extended by no neighbouring word. Whole Arrow
batches are searched at once as one row of word hashes:

* A run of period p covers a point of every grid of spacing p, so comparing the words p
  apart on that grid, for every p, meets every run; the grids of all periods together
  have n log n points.
* Where words agree, longest common extensions to the right and to the left give the
  run's ends. Only suffixes at positions of a difference cover are sorted: any two
  positions reach such suffixes after the same few words, which are compared one by
  one. The rest follows from the least common prefix between them in sorted order, found
  in a sparse table.

Defined cases: a null or empty text has no words and no runs, and its collapsed text is
empty; repeated rows get equal results; rows are judged alone, so an empty table gives
an empty result and nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm import textarrays as ta
from tributary.llm.columns import free_name, on_text, ready

MIN_LENGTH = 12
PORTION_BYTES = 1 << 23
# Any two residues modulo STEP meet COVER after one common shift.
STEP = 13
COVER = (0, 1, 3, 9)
RUNS = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"

_PLACE = np.full(STEP, -1)
_PLACE[list(COVER)] = np.arange(len(COVER))
_SHIFT = np.array([[next(d for d in range(STEP) if _PLACE[(i + d) % STEP] >= 0 <= _PLACE[(j + d) % STEP]) for j in range(STEP)] for i in range(STEP)])


def _matches(codes: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many words from ``i`` and ``j`` on agree, up to ``most``."""
    count = np.zeros(len(i), np.int64)
    left = np.arange(len(i))
    most = np.broadcast_to(most, len(i))
    for k in range(int(most.max(initial=0))):
        left = left[most[left] > k]
        left = left[codes[i[left] + k] == codes[j[left] + k]]
        count[left] += 1
        if not len(left):
            break
    return count


class CommonExtension:
    """Longest common extensions of suffixes, from the sorted suffixes of a difference cover."""

    def __init__(self, codes: np.ndarray):
        # Words that occur once end every extension at the end of the array.
        ends = ta.mix(np.arange(1, 3 * STEP + 1, dtype=np.uint64)) ^ np.uint64(0xA5A5A5A5A5A5A5A5)
        self._codes = np.concatenate([codes, ends])
        blocks = (len(codes) + 2 * STEP - 1) // STEP
        at = (np.arange(blocks)[:, None] * STEP + np.array(COVER)).ravel()
        block = np.full(len(at), STEP, np.uint64)
        for k in range(STEP):
            block *= np.uint64(0xD6E8FEB86659FD93)
            block += self._codes[at + k]
        levels = [np.unique(ta.mix(block), return_inverse=True)[1].astype(np.int32)]
        total, width = len(at), len(COVER)
        while levels[-1].max() + 1 < total:
            ahead = np.zeros(total, np.int64)
            ahead[:-width] = levels[-1][width:] + 1
            levels.append(np.unique(levels[-1] * np.int64(total + 1) + ahead, return_inverse=True)[1].astype(np.int32))
            width *= 2
        self._rank = levels[-1]
        order = np.empty(total, np.int64)
        order[self._rank] = np.arange(total)
        self._least = [self._neighbours(levels, order)]
        while 2 ** len(self._least) < total:
            last, half = self._least[-1], 2 ** (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _neighbours(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """Common whole blocks of each sampled suffix and the next one in sorted order."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        for k in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < len(order))
            equal = inside[levels[k][a[inside]] == levels[k][b[inside]]]
            common[equal] += 2**k
            a[equal] += len(COVER) * 2**k
            b[equal] += len(COVER) * 2**k
        return common

    def _blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self._rank[a], self._rank[b]), np.maximum(self._rank[a], self._rank[b])
        level = np.frexp(high - low)[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            here = np.flatnonzero(level == k)
            table = self._least[k]
            out[here] = np.minimum(table[low[here]], table[high[here] - 2**k])
        return out

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Number of equal words from different positions ``i`` and ``j`` on."""
        shift = _SHIFT[i % STEP, j % STEP]
        length = _matches(self._codes, i, j, shift)
        on = np.flatnonzero(length == shift)
        a, b = i[on] + length[on], j[on] + length[on]
        sampled = [x // STEP * len(COVER) + _PLACE[x % STEP] for x in (a, b)]
        whole = STEP * self._blocks(*sampled)
        length[on] += whole + _matches(self._codes, a + whole, b + whole, STEP)
        return length


def _grid_hits(codes: np.ndarray, longest: int, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid positions and periods at which words a period apart agree, with enough agreeing neighbours."""
    at, period = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    padded = np.concatenate([codes, ~codes[-1:]])
    for p in range(1, longest // 2 + 1):
        # So many words in a row agree with those a period on, in every run of this period.
        agreeing = max(p, min_length - p)
        hits = np.flatnonzero(codes[:-p:agreeing] == codes[p::agreeing]) * agreeing
        if not len(hits):
            continue
        need = min(agreeing, 6)
        ahead = _matches(padded, hits, hits + p, need)
        short = np.flatnonzero(ahead < need)
        for k in range(1, need):
            back = hits[short] - k
            short = short[(back >= 0) & (codes[back] == codes[back + p])]
            ahead[short] += 1
        hits = hits[ahead >= need]
        at.append(hits)
        period.append(np.full(len(hits), p))
    return np.concatenate(at), np.concatenate(period)


def find_runs(codes: np.ndarray, first: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, ...]:
    """Start, length and period of all runs, by start, then period.

    ``codes`` holds the words of several texts one after another, ``first`` where each
    text begins (one entry more than texts); words of different texts must differ.
    """
    longest = int(np.diff(first).max(initial=0))
    at, period = _grid_hits(codes, longest, min_length) if longest > 1 else (np.zeros(0, np.int64),) * 2
    if not len(at):
        return at, at, at
    # Suffixes are sorted only for texts that may hold a run.
    text = np.searchsorted(first, at, "right") - 1
    chosen, place = np.unique(text, return_inverse=True)
    size = first[chosen + 1] - first[chosen]
    begin = np.cumsum(size) - size
    part = codes[np.arange(size.sum()) + np.repeat(first[chosen] - begin, size)]
    i = at - first[text] + begin[place]
    ahead = CommonExtension(part)(i, i + period)
    back = CommonExtension(part[::-1])(len(part) - i, len(part) - i - period)
    enough = ahead + back >= np.maximum(period, min_length - period)
    start, length, period = (x[enough] for x in (at - back, ahead + back + period, period))
    # A multiple of the smallest period marks the same stretch; periods come in rising order.
    _, once = np.unique(np.stack([start, length]), axis=1, return_index=True)
    once = once[np.lexsort([period[once], start[once]])]
    return start[once], length[once], period[once]


def _collapse(texts: pa.Array, min_length: int) -> tuple[list[np.ndarray], np.ndarray, list[bytes]]:
    words = ta.words(texts)
    salt = words.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    start, length, period = find_runs(ta.mix(words.hash + salt), words.first, min_length)
    change = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    bounds = np.searchsorted(start, words.first)
    data, collapsed = words.data.tobytes(), []
    for row in range(words.rows):
        found = data[words.offsets[row] : words.offsets[row + 1]].split()
        if bounds[row] < bounds[row + 1]:
            found = [found[k] for k in np.flatnonzero(kept[words.first[row] : words.first[row + 1]]).tolist()]
        collapsed.append(b" ".join(found))
    text = np.repeat(np.arange(words.rows), np.diff(bounds))
    return [start - words.first[text], length, period], np.diff(bounds), collapsed


def periodic_runs(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """Struct of a text's ``runs`` and its ``collapsed`` words, which keep the first period of each run."""

    def search(texts: pa.Array) -> pa.Array:
        parts = [_collapse(portion, min_length) for portion in ta.portions(texts, PORTION_BYTES)]
        fields = [np.concatenate([part[0][k] for part in parts] or [np.zeros(0)]).astype(np.int64) for k in range(3)]
        offsets = np.concatenate([[0], *(part[1] for part in parts)]).cumsum().astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(x) for x in fields], ["start", "length", "period"])
        collapsed = pa.array([row for part in parts for row in part[2]], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), runs), collapsed], ["runs", "collapsed"])

    return on_text(search, RUNS, text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest run, and digests of all runs and of the collapsed text."""
    ready(docs.sparkSession)
    found = free_name(docs, "found")
    runs = F.col(f"{found}.runs")
    ranked = F.transform(
        runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))
    )
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = free_name(docs, "longest")
    marked = docs.select("doc_id", periodic_runs(F.col("text")).alias(found)).withColumn(best, F.array_max(ranked))
    length, period = F.col(f"{best}.length"), -F.col(f"{best}.shorter")
    return marked.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        (-F.col(f"{best}.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col(f"{found}.collapsed"), 256).alias("collapsed_sha256"),
    )
