"""A hidden Markov language model of the corpus, beside smoothed word frequencies.

Counting covers every training token. The most frequent words, a bounded number, are
emitted by name; all others form one class, within which a word's share follows its
count. States are trained by Baum-Welch: tasks add up expected counts over their texts,
Spark sums them, and new parameters come from the sums. A text's likelihood is exact:
the scaled forward recursion runs over the whole text. Counts of words too rare to be
sent to every task are joined by word instead.

The passes over the corpus start from a model fitted to a small sample, as plain random
parameters would need many more of them.

Defined cases: a null or empty text is the end token alone; a word never seen in
training counts as one unseen word of the rare class; repeated rows get equal scores;
without training rows all frequencies are those of unseen words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import session
from tributary.llm import textarrays as ta
from tributary.llm.columns import fold_of, on_text, ready, sample_texts, struct_of, table

STATES = 8
EMITTED_WORDS = 1 << 15
SENT_WORDS = 1 << 18
PASSES = 2
SAMPLE_TEXTS = 1000
SAMPLE_SWEEPS = 15
SEGMENT = 256  # Baum-Welch counts over stretches of this many tokens; scoring doesn't cut texts.
END = np.uint64(0x656E64)
_SUMS = ", ".join(f"s{k} double" for k in range(STATES))


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, each text closed by the end token, and where each text begins."""
    found = ta.words(text, fold=ta.LOWER)
    begin = found.first + np.arange(found.rows + 1)
    out = np.full(begin[-1], END)
    out[np.arange(len(found.hash)) + found.doc] = found.hash
    return out, begin


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, n = np.unique(_tokens(batch["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


@dataclass
class Vocabulary:
    """Counts of the words sent to every task, and which of them the model emits by name."""

    words: ta.Lookup
    count: np.ndarray
    emitted: np.ndarray  # number of each word, or that of the rare class
    tokens: int
    distinct: int

    @property
    def rare(self) -> int:
        return int(self.emitted.max())

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Emission numbers of tokens, and their places in ``count`` (-1: not sent)."""
        at = self.words.find(hashes)
        return np.append(self.emitted, self.rare)[at], at


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """Choose the words to send by a histogram of counts, so their number is bounded before they are read."""
    scale = F.floor(F.log2("n") * 8)
    steps = counts.groupBy(scale.alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).toPandas()
    steps = steps.sort_values("step", ascending=False)
    fitting = steps[steps["words"].cumsum() <= SENT_WORDS]
    least = int(fitting["step"].min()) if len(fitting) else 1 << 20
    frequent = counts.where((scale >= least) | (F.col("word") == int(END))).toPandas()
    order = np.argsort(frequent["word"].to_numpy(np.int64).view(np.uint64))
    count = frequent["n"].to_numpy(np.int64)[order]
    keys = frequent["word"].to_numpy(np.int64).view(np.uint64)[order]
    named = np.lexsort((keys, -count, keys != END))[:EMITTED_WORDS]
    emitted = np.full(len(keys), len(named))
    emitted[named] = np.arange(len(named))
    if len(named) == len(keys):  # The rare class needs its number even if no sent word is in it.
        keys, count, emitted = np.append(keys, ~np.uint64(0)), np.append(count, 0), np.append(emitted, len(named))
    return Vocabulary(ta.Lookup(keys), count, emitted, int(steps["n"].sum()), int(steps["words"].sum()))


@dataclass
class HiddenMarkov:
    """Start, entry (for later stretches of a text) and transition shares; emission shares by word, then state."""

    start: np.ndarray
    entry: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def likelihood(self, numbers: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Log10 likelihood of every text by the forward recursion, all texts side by side."""
        length = np.diff(begin)
        order = np.argsort(-length, kind="stable")
        length, first = length[order], begin[:-1][order]
        padded = np.append(numbers, len(self.emit))
        emit = np.concatenate([self.emit, np.ones((1, len(self.start)))])
        out = np.zeros(len(order))
        alpha = np.repeat(self.start[None], len(order), 0)
        at = 0
        while len(order) and at < length[0]:
            alive = int(np.searchsorted(-length, -at, "left"))
            alpha = alpha[:alive]
            # A text that ends within these steps is padded with a sign that all states emit for certain.
            steps = at + np.arange(16)[:, None]
            given = emit[padded[np.where(steps < length[:alive], np.minimum(first[:alive] + steps, len(numbers)), len(numbers))]]
            for k in range(16):
                if at + k:
                    alpha = alpha @ self.move
                alpha = alpha * given[k]
            total = alpha.sum(1, keepdims=True)
            out[order[:alive]] += np.log10(total[:, 0])
            alpha = alpha / total
            at += 16
        return out

    def expect(self, numbers: np.ndarray, begin: np.ndarray, sums: np.ndarray) -> None:
        """Add expected counts to ``sums``: emissions by word, then transitions, then starts."""
        words, states = self.emit.shape
        length = np.diff(begin)
        pieces = -(-length // SEGMENT)
        text = np.repeat(np.arange(len(length)), pieces)
        piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first = begin[text] + piece * SEGMENT
        size = np.minimum(begin[text + 1] - first, SEGMENT)
        order = np.argsort(-size, kind="stable")
        emit = np.concatenate([self.emit, np.ones((1, states))]).astype(np.float32)
        move = self.move.astype(np.float32)
        for at in range(0, len(order), 1024):
            own = order[at : at + 1024]
            steps = np.arange(size[own[0]])[:, None]
            inside = steps < size[own]
            seen = np.where(inside, numbers[np.minimum(first[own] + steps, len(numbers) - 1)], words)
            given = emit[seen]
            alpha, scale = np.empty_like(given), np.empty(seen.shape, np.float32)
            now = np.where((piece[own] == 0)[:, None], self.start, self.entry).astype(np.float32)
            for t in range(len(steps)):
                now = (now @ move if t else now) * given[t]
                scale[t] = now.sum(1)
                now = now / scale[t][:, None]
                alpha[t] = now
            beta = np.ones_like(now)
            moves = np.zeros((states, states))
            for t in range(len(steps) - 1, 0, -1):
                ahead = given[t] * beta / scale[t][:, None]
                moves += (alpha[t - 1] * inside[t][:, None]).T @ ahead
                alpha[t] *= beta
                beta = ahead @ move.T
            alpha[0] *= beta
            flat = seen.ravel()
            for k in range(states):
                sums[:words, k] += np.bincount(flat, alpha[:, :, k].ravel(), words + 1)[:words]
            sums[words : words + states] += moves * self.move
            sums[words + states] += alpha[0][piece[own] == 0].sum(0)

    def refitted(self, sums: np.ndarray, weight: np.ndarray) -> HiddenMarkov:
        """Parameters from expected counts. ``weight``: overall share of each word, the prior of every state."""
        words, states = self.emit.shape
        emit = sums[:words] + 50 * weight[:, None]
        move = sums[words : words + states] + 0.1
        start, entry = sums[words + states] + 0.1, sums[:words].sum(0) + 0.1
        return HiddenMarkov(start / start.sum(), entry / entry.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def _zeros(words: int) -> np.ndarray:
    return np.zeros((words + STATES + 1, STATES))


def _seeded(texts: list[str], vocabulary: Vocabulary, weight: np.ndarray) -> HiddenMarkov:
    """Fit a first model to a few texts: states begin as single texts that differ much from each other."""
    numbers, begin = _tokens(pa.array(texts, pa.string()))
    numbers = vocabulary.numbers(numbers)[0]
    words = len(weight)
    shares = [np.bincount(numbers[a:b], minlength=words) / (b - a) for a, b in zip(begin[:400], begin[1:401], strict=False)]
    seeds = [shares[0]] if shares else [weight]
    while len(seeds) < STATES and shares:
        near = np.max([[np.minimum(x, seed).sum() for x in shares] for seed in seeds], 0)
        seeds.append(shares[int(near.argmin())])
    seeds += [weight] * (STATES - len(seeds))
    emit = np.stack(seeds, 1) * 0.5 + weight[:, None] * 0.5
    even = np.full(STATES, 1 / STATES)
    model = HiddenMarkov(even, even, np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1)), emit / emit.sum(0))
    for _ in range(SAMPLE_SWEEPS if len(numbers) else 0):
        sums = _zeros(words)
        model.expect(numbers, begin, sums)
        model = model.refitted(sums, weight)
    return model


def _sum_up(model: HiddenMarkov, vocabulary: Vocabulary):
    """Expected counts of a partition, a row for each word, then for each state, then the starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _zeros(len(model.emit))
        for batch in batches:
            numbers, begin = _tokens(batch["text"])
            model.expect(vocabulary.numbers(numbers)[0], begin, sums)
        used = np.flatnonzero(sums.any(1))
        columns = [pa.array(used), *(pa.array(sums[used, k]) for k in range(STATES))]
        yield pa.RecordBatch.from_arrays(columns, ["row", *(f"s{k}" for k in range(STATES))])

    return run


def fit_language_model(texts: DataFrame, passes: int = PASSES) -> tuple[HiddenMarkov, Vocabulary, DataFrame]:
    """Fit on all of ``text``; returns the model, the frequent words and the table of all word counts."""
    spark = ready(texts.sparkSession)
    session.shared_dir(spark)
    texts = texts.select("text")
    counts = texts.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    vocabulary = _vocabulary(counts)
    weight = np.bincount(vocabulary.emitted, vocabulary.count + 1.0)
    weight[-1] += max(vocabulary.tokens - vocabulary.count.sum(), 0)
    weight /= weight.sum()
    sample = texts.where(F.char_length("text").between(1, 20_000))
    model = _seeded(sample_texts(sample, SAMPLE_TEXTS), vocabulary, weight)
    for _ in range(passes if vocabulary.tokens else 0):
        rows = texts.mapInArrow(_sum_up(model, vocabulary), f"row long, {_SUMS}").groupBy("row").agg(*(F.sum(f"s{k}") for k in range(STATES)))
        found = rows.toPandas().to_numpy(float)
        sums = _zeros(len(weight))
        sums[found[:, 0].astype(int)] = found[:, 1:]
        model = model.refitted(sums, weight)
    return model, vocabulary, counts


def score_texts(docs: DataFrame, model: HiddenMarkov, vocabulary: Vocabulary, counts: DataFrame) -> DataFrame:
    """``docs`` columns but ``text``, with token counts and the log10 scores of both models."""
    mass = vocabulary.tokens + vocabulary.distinct + 1
    named = vocabulary.emitted < vocabulary.rare
    rare_mass = max(mass - int((vocabulary.count[named] + 1).sum()), 1)

    def score(text: pa.Array) -> pa.Array:
        hashes, begin = _tokens(text)
        numbers, at = vocabulary.numbers(hashes)
        row = np.repeat(np.arange(len(text)), np.diff(begin))
        sent, rare = at >= 0, numbers == vocabulary.rare
        log = np.where(sent, np.log10(np.append(vocabulary.count, 0)[at] + 1.0), 0.0)
        known = sent & (np.append(vocabulary.count, 0)[at] > 0)
        other = hashes[~sent].view(np.int64)
        offsets = np.searchsorted(row[~sent], np.arange(len(text) + 1)).astype(np.int32)

        def per_text(weights: np.ndarray) -> np.ndarray:
            return np.bincount(row, weights, len(text))

        return struct_of(
            n_tokens=np.diff(begin), known=per_text(known).astype(np.int64), base=per_text(log),
            hidden=model.likelihood(numbers, begin) + per_text(log * rare) - per_text(rare) * np.log10(rare_mass),
            others=pa.ListArray.from_arrays(pa.array(offsets), pa.array(other)),
        )

    fields = "struct<n_tokens:long,known:long,base:double,hidden:double,others:array<long>>"
    kept = [F.col(c) for c in docs.columns if c != "text"]
    scored = docs.select(F.struct(*kept).alias("doc"), F.monotonically_increasing_id().alias("row"), on_text(score, fields, F.col("text")).alias("s")).checkpoint()
    # Words that weren't sent are too rare to make a hot key.
    rest = scored.select("row", F.explode("s.others").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("log")
    )
    known, log = F.coalesce(rest["known"], F.lit(0)), F.coalesce("log", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc.*", "s.n_tokens", (F.col("s.known") + known).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("s.base") + log - F.col("s.n_tokens") * float(np.log10(mass))).alias("base_score"), (F.col("s.hidden") + log).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; learns from all documents outside the held-out seventh."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    fold = fold_of(F.col("doc_id"), 7)
    model = fit_language_model(docs.where(fold != 2))
    return score_texts(docs.select("doc_id", (fold == 2).alias("held_out"), "text"), *model)
