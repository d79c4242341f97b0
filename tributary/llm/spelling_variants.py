"""Group spelling variants: words of the vocabulary one edit apart, each led to its most frequent form.

The words of all texts are counted first; only the vocabulary is compared. Two words one
edit apart agree outside one third of the shorter one, so each word is filed under what
is left when a third is cut out, and only words filed together are compared, by their
cut-out parts. The filed parts are sorted, and the edit-distance matrix runs down this
sorted list in a band three cells wide: neighbours share the rows of their common prefix,
so a row is computed once for a whole range of neighbours, and a range is skipped as
soon as its row exceeds one edit. All words of a task are looked up at once.

Defined cases: a null or empty text has no words; repeated rows count as often as they
occur; a word without neighbours is its own root; an empty table gives no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary import session
from tributary.llm.columns import on_text, ready, struct_of

MIN_CHARS = 5
MIN_COUNT = 3
THIRDS = 3
LETTERS = "A-Za-zÀ-ÿ"
WORD = f"[{LETTERS}]+"
BETWEEN_WORDS = f"[^{LETTERS}]+"
# Rows held at once by a task, besides its largest group, and words looked up at once.
ROWS_AT_ONCE = 50_000
QUERIES_AT_ONCE = 20_000


def words_of_batch(texts: pa.Array, min_chars: int = MIN_CHARS) -> pa.Array:
    """The long enough words of a batch with their counts, all in its first row, so that each comes once."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS).flatten()
    # A text that begins or ends between words gives an empty one there.
    found = words.filter(pc.greater_equal(pc.utf8_length(words), max(min_chars, 1))).value_counts()
    ends = pa.array([0] + [len(found)] * len(texts), pa.int32())
    return pa.ListArray.from_arrays(ends, struct_of(word=found.field("values"), n=found.field("counts")))


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words in ``text``, with A-Z in lower case, that are long and frequent enough."""
    found = on_text(lambda texts: words_of_batch(texts, min_chars), "array<struct<word:string,n:long>>", F.col("text"))
    counted = docs.select(F.explode(found).alias("w"))
    return counted.groupBy("w.word").agg(F.sum("w.n").alias("n")).where(F.col("n") >= min_count)


def filed(words: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every word without its first, second and last third: ``head``, the cut ``part`` and ``tail``.

    Thirds follow from ``size``, the length of the shorter word of a pair, so each word is
    filed for its own length and for one less.
    """
    length = F.char_length("word")
    sizes = F.filter(F.array(length, length - 1), lambda size: size >= min_chars)
    rows = words.select("word", "n", F.explode(sizes).alias("size")).select("*", F.explode(F.array(*map(F.lit, range(THIRDS)))).alias("third"))
    cut = (F.col("size") * F.col("third") / THIRDS).cast("int")
    rest = F.col("size") - (F.col("size") * (F.col("third") + 1) / THIRDS).cast("int")
    return rows.select(
        "size", "third",
        F.substring("word", F.lit(1), cut).alias("head"),
        F.substring("word", length - rest + 1, rest).alias("tail"),
        F.substring("word", cut + 1, length - cut - rest).alias("part"),
        "n",
    )


class SortedParts:
    """Sorted strings in groups, as code points, with the prefix that each shares with the one before."""

    def __init__(self, parts: list[str], group: np.ndarray):
        self.length = np.fromiter(map(len, parts), np.int64, len(parts))
        self.first = np.cumsum(self.length) - self.length
        # One more code point, so that looking one ahead of a string stays inside.
        self.codes = np.frombuffer("".join([*parts, "\0"]).encode("utf-32-le"), np.uint32)
        self.low = np.searchsorted(group, group)
        self.high = np.searchsorted(group, group, "right")
        self.shared = np.zeros(len(parts), np.int64)
        at, depth = np.flatnonzero(group[1:] == group[:-1]) + 1, 0
        while len(at):
            at = at[np.minimum(self.length[at], self.length[at - 1]) > depth]
            at = at[self.char(at, depth) == self.char(at - 1, depth)]
            self.shared[at] += 1
            depth += 1

    def char(self, at: np.ndarray, depth: int) -> np.ndarray:
        return self.codes[np.minimum(self.first[at] + depth, len(self.codes) - 1)]

    def one_edit(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a wanted string and one of its group that is exactly one edit away."""
        query, low, high = wanted, self.low[wanted], self.high[wanted]
        # Distances between the first ``depth`` letters of a range and depth - 1, depth and depth + 1 of the query.
        row = np.tile(np.array([2, 0, 1], np.int8), (len(query), 1))
        found, depth = [(query[:0], query[:0])], 0
        while len(query):
            # The first string of a range is the only one that can end here.
            cell = self.length[query] - depth + 1
            ends = np.flatnonzero((self.length[low] == depth) & (cell >= 0) & (cell <= 2))
            ends = ends[row[ends, cell[ends]] == 1]
            found.append((query[ends], low[ends]))
            starts = np.flatnonzero((self.length > depth) & (self.shared <= depth))
            begin, end = np.searchsorted(starts, low), np.searchsorted(starts, high)
            count = end - begin
            above = np.repeat(np.arange(len(query)), count)
            child = np.arange(len(above)) + np.repeat(begin - np.cumsum(count) + count, count)
            query, low, old = query[above], starts[child], row[above]
            high = np.minimum(np.append(starts, len(self.length))[child + 1], high[above])
            letter = self.char(low, depth)
            row = np.empty_like(old)
            left = np.full(len(query), 2, np.int8)
            for k in range(3):
                at = depth + k
                cell = left + 1
                if at:
                    cell = np.minimum(cell, old[:, k] + (self.char(query, at - 1) != letter))
                if k < 2:
                    cell = np.minimum(cell, old[:, k + 1] + 1)
                left = row[:, k] = np.where(at <= self.length[query], np.minimum(cell, 2), 2)
            near = np.flatnonzero(row.min(1) <= 1)
            query, low, high, row = query[near], low[near], high[near], row[near]
            depth += 1
        return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of some whole groups: how many words are near it there, and the most frequent of them."""
    keys = rows[["size", "third", "head", "tail"]]
    group = (keys != keys.shift()).any(axis=1).to_numpy().cumsum()
    parts = SortedParts(rows["part"].tolist(), group)
    own = rows["head"].str.len().to_numpy() + rows["tail"].str.len().to_numpy() + parts.length
    short = np.flatnonzero(own == rows["size"].to_numpy())
    pairs = [parts.one_edit(short[k : k + QUERIES_AT_ONCE]) for k in range(0, len(short), QUERIES_AT_ONCE)]
    a, b = (np.concatenate([pair[k] for pair in pairs] or [short]) for k in (0, 1))
    longer = parts.length[b] > parts.length[a]
    # An added letter may fit in two thirds; the pair counts in the one where the words first differ.
    inside = longer & (rows["third"].to_numpy()[a] < THIRDS - 1)
    for depth in range(int(parts.length[a[inside]].max(initial=0))):
        inside &= (parts.length[a] <= depth) | (parts.char(a, depth) == parts.char(b, depth))
    a, b, longer = a[~inside], b[~inside], longer[~inside]
    a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    some = rows.iloc[used]
    words = (some["head"] + some["part"] + some["tail"]).to_numpy(object)
    table = pd.DataFrame({"word": words[place[: len(a)]], "less": -some["n"].to_numpy()[place[len(a) :]], "form": words[place[len(a) :]]})
    best = table.sort_values(["word", "less", "form"]).drop_duplicates("word")
    return best.assign(n_near=best["word"].map(table["word"].value_counts()))[["word", "n_near", "less", "form"]]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search sorted rows some whole groups at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size < ROWS_AT_ONCE:
            continue
        rows = pd.concat(held, ignore_index=True)
        keys = rows[["size", "third", "head", "tail"]]
        whole = int((keys != keys.iloc[-1]).any(axis=1).sum())
        if whole:
            yield _near_words(rows.iloc[:whole])
        held, size = [rows.iloc[whole:]], 0
    if held:
        yield _near_words(pd.concat(held, ignore_index=True))


def near_words(words: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(word, n_near, form, form_n)`` for words with others one edit away; the form is the most frequent of those."""
    ready(words.sparkSession)
    group = ["size", "third", "head", "tail"]
    rows = filed(words, min_chars).repartition(*group).sortWithinPartitions(*group, "part")
    found = rows.mapInPandas(_scan, "word string, n_near long, less long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
    return best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form reached from each word of ``(word, form)``, in rounds that double the steps taken.

    Forms are ever more frequent, so no chain comes back to a word.
    """
    known = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = known.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        known = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return known


def spelling_variants(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """The vocabulary of ``docs`` with each word's more frequent form, if one is at least twice as frequent, and its root."""
    spark = ready(docs.sparkSession)
    session.shared_dir(spark)
    words = word_counts(docs, min_chars, min_count).checkpoint()
    near = words.join(near_words(words, min_chars), "word", "left").withColumn("led", F.col("form_n") >= 2 * F.col("n"))
    led = near.select(
        "word", F.when(F.col("led"), F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("led"), F.col("form_n")).alias("form_n")
    ).checkpoint()
    rooted = led.join(_roots(led.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
