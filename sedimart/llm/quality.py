"""Quality classifier: naive Bayes ratios as features of a linear SVM.

A text is the set of its byte n-grams, case kept, plus marks for a word said
twice or three times in a row. Each feature is scaled by the log ratio of its
frequency in good and bad texts, and a linear hinge-loss model is fitted on
the scaled features by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from sedimart.llm.labelled import fit_sigmoid, held_out, labelled_sample, probability
from sedimart.llm.storage import written
from sedimart.llm.text import text_slices, word_hashes

# Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 8_000
FEATURES = 1 << 18
GRAM_SIZES = (2, 3, 4)
# A document that is good with at least this probability is kept.
KEEP_FROM = 0.3


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features present in each text; a null text is an empty one."""
    words, bounds = word_hashes(texts)
    twice = np.flatnonzero(words[1:] == words[:-1])
    thrice = twice[1:][np.diff(twice) == 1] - 1
    for i, text in enumerate(texts.to_pylist()):
        data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
        grams = []
        for size in GRAM_SIZES:
            rolled = np.full(max(0, len(data) - size + 1), size, np.uint32)
            for k in range(size):
                rolled = rolled * np.uint32(0x01000193) ^ data[k:k + len(rolled)]
            rolled *= np.uint32(0x9E3779B1)
            grams.append((rolled >> np.uint32(14)).astype(np.int32))
        for mark, places, length in ((0, twice, 2), (1, thrice, 3)):
            if np.searchsorted(places, bounds[i]) < np.searchsorted(places, bounds[i + 1] - length + 1):
                grams.append(np.array([FEATURES + mark], np.int32))
        yield np.concatenate(grams)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            yield pa.record_batch({
                "label": part.column("label"),
                "features": pa.array([np.unique(f).tobytes() for f in text_features(part.column("text"))],
                                     pa.binary())})


class NaiveBayesSvm:
    """A linear model over the ratio-scaled features, with calibrated scores."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray, rounds: int = 15, cost: float = 1.0):
        order = np.random.default_rng(5).permutation(len(rows))
        tenth = order[:len(order) // 4], order[len(order) // 4:]
        held, rest = tenth
        self._fit([rows[i] for i in rest], labels[rest], rounds, cost)
        margins = np.array([self.margin(rows[i]) for i in held])
        self.slope, self.offset = fit_sigmoid(margins, labels[held]) if len(held) else (0.0, 0.0)

    def _fit(self, rows, labels, rounds, cost):
        counts = np.ones((2, FEATURES + 2))
        for row, label in zip(rows, labels):
            counts[label, row] += 1
        ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
        signs = np.where(labels == 1, 1.0, -1.0)
        # Both classes weigh the same, however rare one is.
        limits = np.where(labels == 1, 1 / max(1, labels.sum()), 1 / max(1, (1 - labels).sum())) * cost * len(rows) / 2
        # Scaled again at each use, as all rows together take much memory.
        scaled = lambda row: ratios[row] / np.sqrt(max(1, len(row)))
        norms = [float((scaled(row) ** 2).sum()) + 1 for row in rows]
        weights, self.bias = np.zeros(FEATURES + 2), 0.0
        alphas = np.zeros(len(rows))
        random = np.random.default_rng(11)
        for _ in range(rounds):
            for i in random.permutation(len(rows)).tolist():
                row, x = rows[i], scaled(rows[i])
                slack = signs[i] * (weights[row] @ x + self.bias) - 1
                alpha = min(max(alphas[i] - slack / norms[i], 0.0), limits[i])
                if alpha != alphas[i]:
                    step = (alpha - alphas[i]) * signs[i]
                    weights[row] += step * x
                    self.bias += step
                    alphas[i] = alpha
        self.weights = (weights * ratios).astype(np.float32)

    def margin(self, features: np.ndarray) -> float:
        """``features`` are distinct."""
        return float(self.weights[features].sum() / np.sqrt(max(1, len(features))) + self.bias)


def _score(model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        fitted = model.value
        seen = np.zeros(FEATURES + 2, bool)
        for batch in batches:
            for part in text_slices(batch, "text"):
                margins = np.empty(part.num_rows)
                for i, found in enumerate(text_features(part.column("text"))):
                    # Each feature counts once: the first place to clear its mark keeps it.
                    seen[found] = True
                    if len(found) > 20_000:
                        found = np.flatnonzero(seen)
                    else:
                        found = np.unique(found)
                    seen[found] = False
                    margins[i] = fitted.margin(found)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "score": probability(margins, fitted.slope, fitted.offset)})
    return run


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                   text_col: str = "text", training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The probability that each text is a good one.

    Learns from at most ``training_documents`` labelled documents outside the
    held-out fold. Without labels of both kinds every score is the same.
    Returns a row per input row with the id, ``held_out`` and ``score``. A null
    text counts as empty.
    """
    sample = written(labelled_sample(docs, labels, label, training_documents, id_col, text_col)
                     .mapInArrow(_training_rows, "label int, features binary"), "training-rows")
    # Fetched in parts, as all rows at once would take several times their size on Spark's driver.
    rows = [(r["label"], np.frombuffer(r["features"], np.int32)) for r in sample.coalesce(16).toLocalIterator()]
    model = NaiveBayesSvm([features for _, features in rows], np.array([found for found, _ in rows], np.int64))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return (texts.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), f"doc_id {kind}, score double")
            .select(F.col("doc_id").alias(id_col), held_out("doc_id").alias("held_out"), "score"))


def good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM,
                   id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that score at least ``keep_from``; rows sharing an id stay or go together."""
    rejected = (quality_scores(docs, labels, id_col=id_col, **options)
                .filter(F.col("score") < keep_from).select(id_col).distinct())
    return docs.join(rejected, id_col, "left_anti").select(docs.columns)


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of every document of the documents table."""
    scores = quality_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/labels.parquet"))
    return scores.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
