"""Labelled documents for training classifiers, and scores as probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

# One document in this many is held out from training.
HOLD_OUT = 5


def held_out(id_col: str | Column, folds: int = HOLD_OUT, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    text = F.coalesce(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col, F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, label`` of at most ``limit`` labelled training documents.

    The rows are those whose hashed ids come first, so the sample is even over
    the table and the same on every run. Labels other than 0 and 1, and labels
    of held-out documents, are not used. A document labelled twice counts with
    its higher label.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.select(F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("label"))
              .filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(order, "doc_id").limit(limit))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities, by Newton's method.

    Targets are drawn in from 0 and 1, so that separable scores stay finite.
    """
    positive, total = labels.sum(), len(labels)
    if positive in (0, total):
        return 0.0, float(np.log((positive + 1) / (total - positive + 1)))
    centre, spread = scores.mean(), scores.std() or 1.0
    x = np.stack([(scores - centre) / spread, np.ones(total)], 1)
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (total - positive + 2))
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - target) + 1e-3 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
        weights -= np.clip(step, -2, 2)
    return float(weights[0] / spread), float(weights[1] - weights[0] * centre / spread)


def probability(score: np.ndarray | float, slope: float, offset: float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(slope * score + offset, -30, 30)))
