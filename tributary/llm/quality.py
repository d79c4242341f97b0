"""Text quality by a support vector machine on naive Bayes features.

Features say which n-grams a text holds: words, and word shapes (upper case, lower
case, digits, signs) in runs of up to three. Each indicator is scaled by the log ratio
of its smoothed share in the two classes, rows are brought to unit length, and a
linear model with hinge loss is fitted by dual coordinate descent. N-grams are hashed
into a fixed number of features, so the model's size doesn't depend on the corpus.

Defined cases: null and empty texts hold no n-grams and get the score of the model's
bias; without training rows of both classes all texts get the same score; repeated
rows get equal scores; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import textarrays as ta
from tributary.llm.columns import fold_of, on_text, ready, table
from tributary.llm.labelled import fit_sigmoid, probability, training_texts

TRAINING_ROWS = 12_000
FEATURES = 1 << 18
THRESHOLD = 0.7
PENALTY = 1.0
PASSES = 20

# Byte classes of a word's shape: lower case and non-ASCII letters, upper case, digits, signs.
SHAPE = np.full(256, ord("."), np.uint8)
SHAPE[ord("a") : ord("z") + 1] = SHAPE[128:] = ord("a")
SHAPE[ord("A") : ord("Z") + 1] = ord("A")
SHAPE[ord("0") : ord("9") + 1] = ord("0")


def _features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, repeats included, and where each text's begin."""
    found = ta.words(text, fold=ta.LOWER)
    # A word's shape: its first two bytes, its last two, and whether it is long.
    length = found.end - found.start
    last = max(len(found.data) - 1, 0)
    shape = np.minimum(length, 12).astype(np.uint64) // np.uint64(4)
    for at in (found.start, np.minimum(found.start + 1, last), np.maximum(found.end - 2, 0), found.end - 1):
        shape = shape * np.uint64(257) + SHAPE[found.data[at]] if len(shape) else shape
    shapes = ta.Words(found.data, found.offsets, found.start, found.end, ta.mix(shape + np.uint64(99)), found.doc, found.first)
    parts = [(found.doc, found.hash)]
    for words, n in ((found, 2), (shapes, 1), (shapes, 2), (shapes, 3)):
        at, hashes = ta.windows(words, n)
        parts.append((found.doc[at], hashes))
    starts = [np.searchsorted(doc, np.arange(found.rows + 1)) for doc, _ in parts]
    begin = np.sum(starts, 0)
    out = np.empty(begin[-1], np.int32)
    offset = begin[:-1].copy()
    for (doc, hashes), start in zip(parts, starts, strict=True):
        out[offset[doc] + np.arange(len(doc)) - start[doc]] = hashes >> np.uint64(64 - 18)
        offset += np.diff(start)
    return out, begin


def _distinct(text: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    features, begin = _features(text)
    latest = np.zeros(FEATURES, np.int64)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
        own, place = features[a:b], np.arange(a, b)
        latest[own] = place
        yield own[latest[own] == place]


@dataclass
class QualityModel:
    """Weight and naive Bayes ratio of every feature."""

    weight: np.ndarray
    ratio: np.ndarray
    bias: float
    scale: tuple[float, float] = (1.0, 0.0)

    def raw(self, text: pa.Array) -> np.ndarray:
        """Signed distance from the separating plane."""
        product, square = self.weight * self.ratio, self.ratio**2
        return np.array([product[x].sum() / np.sqrt(square[x].sum() + 1e-9) for x in _distinct(text)]) + self.bias


def _descend(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear model with squared hinge loss by dual coordinate descent; rows have unit length plus a constant 1."""
    weight, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    # Both classes weigh the same in total.
    share = np.where(sign > 0, (sign > 0).mean(), (sign < 0).mean())
    slack = share / PENALTY
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        largest = 0.0
        for i in order.permutation(len(rows)):
            x, v = rows[i], values[i]
            gradient = sign[i] * (weight[x] @ v + bias) - 1 + slack[i] * alpha[i]
            new = max(alpha[i] - gradient / (2 + slack[i]), 0.0)
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weight[x] += step * v
                bias += step
                largest = max(largest, abs(step))
                alpha[i] = new
        if largest < 1e-3:
            break
    return weight, bias


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the model on all rows it gets; a fifth only sets the probability scale."""
    rows, labels, held, texts, held_labels = [], [], [], [], []
    for batch in batches:
        label, aside = batch["label"].to_numpy(), batch["aside"].to_numpy(False)
        fit = np.flatnonzero(~aside)
        rows += list(_distinct(batch["text"].take(pa.array(fit))))
        labels.append(label[fit])
        held = np.flatnonzero(aside)
        texts.append(batch["text"].take(pa.array(held)))
        held_labels.append(label[held])
    label = np.concatenate(labels) if labels else np.zeros(0, int)
    if not len(label) or label.min() == label.max():
        return
    counts = np.ones((2, FEATURES))
    for x, y in zip(rows, label, strict=True):
        counts[y, x] += 1
    share = counts / counts.sum(1, keepdims=True)
    ratio = np.log(share[1] / share[0])
    values = [ratio[x] / np.sqrt((ratio[x] ** 2).sum() + 1e-9) for x in rows]
    weight, bias = _descend(rows, values, np.where(label == 1, 1.0, -1.0))
    model = QualityModel(weight.astype(np.float32), ratio.astype(np.float32), bias)
    slope, shift = fit_sigmoid(np.concatenate([model.raw(t) for t in texts]), np.concatenate(held_labels))
    columns = [pa.array([x.tobytes()], pa.binary()) for x in (model.weight, model.ratio)]
    columns += [pa.array([float(x)]) for x in (bias, slope, shift)]
    yield pa.RecordBatch.from_arrays(columns, ["weight", "ratio", "bias", "slope", "shift"])


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit the model on a bounded sample of ``text`` and ``label`` in one task; two numbers a feature come back."""
    ready(rows.sparkSession)
    aside = rows.select("text", "label", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("aside"))
    schema = "weight binary, ratio binary, bias double, slope double, shift double"
    fitted = aside.repartition(1).sortWithinPartitions(F.xxhash64("text")).mapInArrow(_train, schema).collect()
    if not fitted:
        return QualityModel(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), 0.0)
    weight, ratio, bias, slope, shift = fitted[0]
    return QualityModel(np.frombuffer(weight, np.float32), np.frombuffer(ratio, np.float32), bias, (slope, shift))


def quality(text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(probability(model.raw(texts), model.scale))

    return on_text(score, "double", text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; learns from labelled documents outside the held-out quarter."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    fold = fold_of(F.col("doc_id"), 4)
    model = fit_quality(training_texts(docs, labels, "quality", fold != 2, TRAINING_ROWS))
    scored = docs.select("doc_id", (fold == 2).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
