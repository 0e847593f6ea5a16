"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Terms are words and the beginnings of words, which also meets compounds. The
index holds labelled examples by term, in blocks. Each block keeps the largest
weight of each term, so a query sees from the block maxima which blocks could
still hold a nearer example, and skips the others without losing exactness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from sedimart.llm.labelled import fit_sigmoid, held_out, labelled_sample, probability
from sedimart.llm.text import LETTERS, text_slices, word_hashes

# Labelled documents in the index, at most, and terms that tell them apart.
EXAMPLES = 6_000
TERMS = 1_024
NEIGHBOURS = 15
# Weaker differences than this are taken for chance.
LEAST_CHI_SQUARE = 15
BLOCK = 128
# Bytes taken from the beginning of a word; None takes the word.
BEGINNINGS = (None, 6, 7, 8)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of all texts and the number of the text that each is in."""
    found, owners = [], []
    for salt, first in enumerate(BEGINNINGS):
        hashes, bounds = word_hashes(texts, LETTERS, first)
        found.append(hashes ^ np.uint64(salt))
        owners.append(np.repeat(np.arange(len(texts)), np.diff(bounds)))
    return np.concatenate(found), np.concatenate(owners)


def _known(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term number and count of the vocabulary's terms in each text."""
    terms, owners = _terms(texts)
    place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    hit = vocabulary[place] == terms
    keys, counts = np.unique(owners[hit] * len(vocabulary) + place[hit], return_counts=True)
    return keys // len(vocabulary), keys % len(vocabulary), counts


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            terms, owners = _terms(part.column("text"))
            ends = np.arange(part.num_rows)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "label": part.column("label"),
                "terms": pa.array([np.unique(terms[owners == i], return_counts=False).tobytes() for i in ends],
                                  pa.binary()),
                "text": part.column("text")})


def telling_terms(rows: list[np.ndarray], labels: np.ndarray, limit: int) -> np.ndarray:
    """The terms whose presence differs most between the labels, by chi-square."""
    every, counts = np.unique(np.concatenate([*rows, np.empty(0, np.uint64)]), return_counts=True)
    toxic, toxic_counts = np.unique(
        np.concatenate([*(r for r, y in zip(rows, labels) if y), np.empty(0, np.uint64)]), return_counts=True)
    observed = np.zeros(len(every))
    observed[np.searchsorted(every, toxic)] = toxic_counts
    total, positive = max(1, len(rows)), labels.sum()
    expected = counts * positive / total
    spread = expected * (1 - positive / total) * (1 - counts / total) * total / max(1, total - 1)
    strength = np.where(spread > 0, (np.abs(observed - expected) - 0.5).clip(0) ** 2 / np.maximum(spread, 1e-9), 0)
    strongest = np.lexsort((every, -strength))[:limit]
    return np.sort(every[strongest[strength[strongest] >= LEAST_CHI_SQUARE]])


def _document_counts(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        known = vocabulary.value
        counts, documents = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts += np.bincount(_known(part.column("text"), known)[1], minlength=len(known))
                documents += part.num_rows
        yield pa.record_batch({"term": np.arange(-1, len(known), dtype=np.int32),
                               "documents": np.concatenate([[documents], counts])})
    return run


class ExampleIndex:
    """Examples by term, in blocks with the largest weight of each term."""

    def __init__(self, vocabulary: np.ndarray, idf: np.ndarray, ids: np.ndarray,
                 texts: pa.Array, labels: np.ndarray):
        self.vocabulary, self.idf, self.labels, self.ids = vocabulary, idf, labels, ids
        vectors = np.zeros((len(ids), len(vocabulary)), np.float32)
        first = 0
        for part in text_slices(pa.record_batch({"text": texts}), "text"):
            for owner, terms, weights in self.vectors(part.column("text")):
                vectors[first + owner, terms] = weights
            first += part.num_rows
        # Examples with the same strongest term share blocks, which keeps the maxima telling.
        order = np.lexsort((ids, vectors.argmax(1)))
        self.labels, self.ids = labels[order], ids[order]
        padded = np.zeros((-(-len(ids) // BLOCK) * BLOCK, len(vocabulary)), np.float32)
        padded[:len(ids)] = vectors[order]
        self.blocks = np.ascontiguousarray(padded.reshape(-1, BLOCK, len(vocabulary)).transpose(2, 0, 1))
        self.largest = self.blocks.max(2)
        self.slope, self.offset = self._calibrate(vectors[order])

    def vectors(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Term numbers and unit-length TF-IDF weights of every text that has any."""
        owners, terms, counts = _known(texts, self.vocabulary)
        weights = (1 + np.log(counts)) * self.idf[terms]
        cuts = np.searchsorted(owners, np.arange(len(texts) + 1))
        for owner, (start, end) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            length = np.sqrt((weights[start:end] ** 2).sum())
            if length:
                yield owner, terms[start:end], (weights[start:end] / length).astype(np.float32)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples and their cosines, exactly."""
        bounds = weights @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        best = np.empty(0, np.int64), np.empty(0, np.float32)
        step = 4
        while len(order):
            if len(best[1]) == k:
                order = order[bounds[order] >= best[1][-1]]
                if not len(order):
                    break
            now, order, step = order[:step], order[step:], 2 * step
            cosines = np.tensordot(weights, self.blocks[terms[:, None], now], 1).ravel()
            places = (now[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            real = (places < len(self.ids)) & (places != skip)
            places, cosines = np.concatenate([best[0], places[real]]), np.concatenate([best[1], cosines[real]])
            chosen = np.lexsort((places, -cosines))[:k]
            best = places[chosen], cosines[chosen]
        return best

    def vote(self, nearest: tuple[np.ndarray, np.ndarray]) -> float:
        """Share of toxic examples, nearer ones counting for more."""
        places, cosines = nearest
        pull = np.append(cosines / (1.05 - cosines), 0.05)
        toxic = np.append(self.labels[places], self.labels.mean() if len(self.labels) else 0)
        return float((pull * toxic).sum() / pull.sum())

    def _calibrate(self, vectors: np.ndarray) -> tuple[float, float]:
        votes = np.full(len(vectors), self.vote((np.empty(0, np.int64), np.empty(0, np.float32))))
        for i, row in enumerate(vectors):
            terms = np.flatnonzero(row)
            if len(terms):
                votes[i] = self.vote(self.nearest(terms, row[terms], NEIGHBOURS, i))
        return fit_sigmoid(votes, self.labels)


def _score(index: Broadcast, evidence: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        found = index.value
        alone = found.vote((np.empty(0, np.int64), np.empty(0, np.float32)))
        for batch in batches:
            for part in text_slices(batch, "text"):
                votes, near = np.full(part.num_rows, alone), [[] for _ in range(part.num_rows)]
                for owner, terms, weights in found.vectors(part.column("text")):
                    nearest = found.nearest(terms, weights, NEIGHBOURS)
                    votes[owner] = found.vote(nearest)
                    near[owner] = found.ids[nearest[0][:evidence]]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "score": probability(votes, found.slope, found.offset),
                    "evidence": pa.array(near, pa.list_(pa.int64()))})
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
                    text_col: str = "text", examples: int = EXAMPLES, terms: int = TERMS,
                    evidence: int = 3) -> DataFrame:
    """The probability that each text is toxic, with the examples that say so.

    Indexes at most ``examples`` labelled documents outside the held-out fold;
    document frequencies are counted over all texts. Returns a row per input row
    with the id, ``held_out``, ``score`` and ``evidence``, the ids of the nearest
    examples. A text that shares no term with the index, such as an empty or
    null one, scores as the examples do on average and has no evidence. Ids are
    integers.
    """
    context = docs.sparkSession.sparkContext
    rows = (labelled_sample(docs, labels, label, examples, id_col, text_col)
            .mapInArrow(_training_rows, "doc_id long, label int, terms binary, text string").collect())
    rows.sort(key=lambda r: r["doc_id"])
    targets = np.array([r["label"] for r in rows], np.int64)
    vocabulary = telling_terms([np.frombuffer(r["terms"], np.uint64) for r in rows], targets, terms)
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counted = dict(texts.mapInArrow(_document_counts(context.broadcast(vocabulary)), "term int, documents long")
                   .groupBy("term").agg(F.sum("documents")).collect())
    total = counted.pop(-1, 0)
    idf = np.log((total + 1) / (np.array([counted.get(i, 0) for i in range(len(vocabulary))]) + 1)) + 0.1
    index = ExampleIndex(vocabulary, idf, np.array([r["doc_id"] for r in rows], np.int64),
                         pa.array([r["text"] for r in rows], pa.string()), targets)
    return (texts.mapInArrow(_score(context.broadcast(index), evidence),
                             "doc_id long, score double, evidence array<long>")
            .select(F.col("doc_id").alias(id_col), held_out("doc_id").alias("held_out"), "score", "evidence"))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document of the documents table."""
    scores = toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/labels.parquet"))
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "evidence")
