"""Toxicity by two class-conditional Kneser-Ney language models.

One model is estimated from toxic texts and one from ordinary ones. Both spell a word
as a path of ever longer beginnings that ends in the whole word, so inflected forms
share the counts of their stem. At each step a model discounts its counts and gives
the freed mass to a distribution that both classes share: how many different words
follow each branch. An expression without clear support in one class looks equally likely to
both models, so rare words add no noise. The score is the difference of the two
log-likelihoods, normalised by length and scaled to a probability on rows kept out of
the counts.

Defined cases: null and empty texts have no words and get the probability of a text
without evidence; without training rows of both classes all texts score almost 0;
repeated rows get equal scores; an empty table gives an empty result.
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

TRAINING_ROWS = 16_000
DISCOUNT = 1.0
SPREADS = 4.0
THRESHOLD = 0.5
NOTHING_LEARNED = (0.0, -20.0)
UNSCALED = (1.0, -2.0)  # Where the rows for the scale lack a class, a text without evidence is ordinary.
BEGINNINGS = (3, 4, 5, 6, 7, 8, 10)  # bytes
_NOT_LETTER = ~ta.LETTERS


def _beginnings(found: ta.Words, at: np.ndarray) -> np.ndarray:
    """Hashes of the beginnings of the words ``at``, one column a length; 0 where a word isn't longer."""
    start, length = found.start[at], found.end[at] - found.start[at]
    return ta.prefix_hashes(found.data, start, length, BEGINNINGS, ta.LOWER)


@dataclass
class ToxicityModel:
    """Log-likelihood differences of paths up to each node; beyond the known nodes both models agree."""

    nodes: ta.Lookup
    ratio: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def raw(self, text: pa.Array) -> np.ndarray:
        """Log-likelihood difference, toxic minus ordinary, over the square root of the number of words.

        That keeps the spread of chance differences the same for texts of any length.
        """
        found = ta.words(text, _NOT_LETTER, ta.LOWER)
        node = self.nodes.find(found.hash)
        out = np.where(node >= 0, np.append(self.ratio, 0.0)[node], 0.0)
        left = np.flatnonzero(node < 0)
        paths = _beginnings(found, left)
        for level in range(len(BEGINNINGS) - 1, -1, -1):
            node = self.nodes.find(paths[:, level])
            hit = node >= 0
            out[left[hit]] = self.ratio[node[hit]]
            left, paths = left[~hit], paths[~hit]
        return np.bincount(found.doc, out, found.rows) / np.sqrt(np.maximum(np.diff(found.first), 1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their paths and the number of texts of each class that hold them, summed within each batch."""
    for batch in batches:
        found = ta.words(batch["text"], _NOT_LETTER, ta.LOWER)
        if not len(found.hash):
            continue
        words, first, group = np.unique(found.hash, return_index=True, return_inverse=True)
        row, group = np.divmod(np.unique(found.doc.astype(np.int64) * len(words) + group), len(words))
        label = batch["label"].to_numpy()[row]
        path = np.concatenate([_beginnings(found, first), words[:, None]], 1)
        offsets = np.arange(len(words) + 1, dtype=np.int32) * path.shape[1]
        counts = [pa.array(np.bincount(group, label == k, len(words)).astype(np.int64)) for k in (1, 0)]
        columns = [pa.array(words.view(np.int64)), pa.ListArray.from_arrays(offsets, path.ravel().view(np.int64)), *counts]
        yield pa.RecordBatch.from_arrays(columns, ["word", "path", "toxic", "ordinary"])


def _estimate(parent: np.ndarray, node: np.ndarray, count: np.ndarray, types: np.ndarray, totals: np.ndarray, n_types: int) -> ToxicityModel:
    """Kneser-Ney estimates for every branch, summed along the paths. ``count``: toxic and ordinary, by node.

    A branch that both classes take equally often, within SPREADS standard deviations,
    uses their shared counts and so says nothing.
    """
    order = np.argsort(node)
    parent, node, count, types = parent[order], node[order], count[:, order].astype(float), types[order]
    nodes, root = ta.Lookup(node), len(node)
    above = nodes.find(parent)
    above[above < 0] = root
    size = np.concatenate([count, totals[:, None]], 1)[:, above].astype(float)
    both, share = count.sum(0), size[0] / np.maximum(size.sum(0), 1)
    telling = np.abs(count[0] - both * share) > SPREADS * np.sqrt(both * share * (1 - share) + 1)
    kept = np.maximum(count - DISCOUNT, 0.0)
    freed = np.stack([np.bincount(above, kept[k], root + 1)[above] for k in (0, 1)])
    freed = np.maximum(1 - freed / np.maximum(size, 1), 1e-2)
    shared = types / np.maximum(np.append(types, n_types)[above], 1)
    branch = kept / np.maximum(size, 1) + freed * shared
    ratio = np.append(np.where(telling, np.log(branch[0]) - np.log(branch[1]), 0.0), 0.0)
    # Every path has at most one node a level, so that many steps reach the root.
    up = np.append(above, root)
    total, at = ratio.copy(), up
    for _ in BEGINNINGS:
        total, at = total + ratio[at], up[at]
    # A word that isn't found takes the sum of its longest known beginning, so nodes that add nothing can go.
    adds = ratio[:-1] != 0
    return ToxicityModel(ta.Lookup(node[adds]), total[:-1][adds])


def fit_toxicity(rows: DataFrame) -> ToxicityModel:
    """Fit both models on ``text`` and ``label``; a fifth of the rows only sets the probability scale.

    All branches that keep a count after the discount reach the driver; the limit on the
    number of labelled texts bounds them.
    """
    ready(rows.sparkSession)
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    schema = "word long, path array<long>, toxic long, ordinary long"
    words = rows.where(~held).mapInArrow(_count_words, schema).groupBy("word").agg(
        F.any_value("path").alias("path"), F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    ).checkpoint()
    toxic, ordinary, n_types = words.agg(F.sum("toxic"), F.sum("ordinary"), F.count("*")).first()
    totals = np.array([toxic or 0, ordinary or 0])
    steps = F.filter("path", lambda node: node != 0)
    branches = words.select("toxic", "ordinary", F.explode(F.arrays_zip(
        F.concat(F.array(F.lit(0).cast("long")), steps).alias("parent"), steps.alias("node")
    )).alias("b")).where("b.node is not null")
    nodes = branches.groupBy("b.parent", "b.node").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count("*").alias("types")
    ).where(F.col("toxic") + F.col("ordinary") > F.lit(DISCOUNT))
    parent, node, *count, types = nodes.toPandas().to_numpy(np.int64).T.copy()
    model = _estimate(parent.view(np.uint64), node.view(np.uint64), np.array(count), types, totals, n_types)
    if totals.min() == 0:
        model.scale = NOTHING_LEARNED
        return model

    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.raw(text))

    scored = rows.where(held).select(on_text(score, "double", F.col("text")).alias("raw"), "label").toPandas()
    model.scale = fit_sigmoid(scored["raw"].to_numpy(), scored["label"].to_numpy()) if scored["label"].nunique() == 2 else UNSCALED
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(probability(model.raw(texts), model.scale))

    return on_text(score, "double", text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; learns from labelled documents outside the held-out fifth."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    fold = fold_of(F.col("doc_id"), 5)
    model = fit_toxicity(training_texts(docs, labels, "toxic", fold != 0, TRAINING_ROWS))
    scored = docs.select("doc_id", (fold == 0).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
