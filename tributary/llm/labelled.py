"""Training rows and probability scales shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_texts(docs: DataFrame, labels: DataFrame, label: str, chosen: Column, rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents, for fitting.

    ``chosen`` tells by ``doc_id`` which documents may be learnt from. The sample takes
    ids in the order of their hash, so it doesn't depend on partitions. A document
    labelled twice counts as 1 if any label is 1; null ids and labels are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & chosen)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most ``rows`` pairs of numbers, so this side may be broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return texts.select(F.coalesce("text", F.lit("")).alias("text"), "label")


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept that turn raw scores into probabilities of label 1.

    Logistic regression on one standardised feature by Newton's method; the slope is
    kept positive so a higher score always means a likelier label 1. Without examples
    of both labels the result is the prior with slope 1.
    """
    if not len(labels) or labels.min() == labels.max():
        return 1.0, 0.0 if not len(labels) else (2.0 if labels[0] else -2.0)
    centre, spread = float(scores.mean()), float(scores.std()) or 1.0
    x = np.stack([(scores - centre) / spread, np.ones(len(scores))], 1)
    weights = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - labels) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(2), gradient)
        weights = weights - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    slope = max(float(weights[0]), 1e-3) / spread
    return slope, float(weights[1]) - slope * centre


def probability(raw: np.ndarray, scale: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw * scale[0] + scale[1], -30, 30)))
