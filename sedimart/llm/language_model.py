"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class given the words before it, times
the word's share of its class. Classes come from how words begin, so unseen
words have one too. The first factor is a log-linear model: the previous word,
the previous two, and the words two and three places back are hashed, and each
contributes how much more often every class follows it than usual. Those
contributions are counted over the whole training corpus; their weights, by kind
and by how often a context was seen, are trained by gradient updates that are
summed over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, functions as F

from sedimart.llm.labelled import held_out
from sedimart.llm.storage import written
from sedimart.llm.text import mix, text_slices, word_hashes

CLASSES = 32
CONTEXT_KINDS = 4
CONTEXT_BITS = 14
# Contexts seen fewer times than each of these share a weight.
SEEN_STEPS = (10, 100, 1_000, 10_000)
# Each update sees another part of the training documents.
UPDATES = 4
# Words with at least this share of all tokens are sent to every task, which
# bounds them to a million. Counts of the others are joined.
COMMON_SHARE = 1e-6

_END = np.uint64(0x5851F42D4C957F2D)
_SALTS = np.arange(1, CONTEXT_KINDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_BLOCK = CLASSES << 7


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, their classes, and each text's bounds."""
    words, bounds = word_hashes(texts)
    begins, _ = word_hashes(texts, first=2)
    classes = 1 + (begins % np.uint64(CLASSES - 1)).astype(np.int64)
    return (np.insert(words, bounds[1:], _END), np.insert(classes, bounds[1:], 0),
            bounds + np.arange(len(bounds)))


def _contexts(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hashed context of each kind for every token."""
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    back = []
    for distance in (1, 2, 3):
        shifted = np.zeros(len(tokens), np.uint64)
        shifted[distance:] = tokens[:-distance]
        back.append(np.where(place >= distance, shifted, np.uint64(distance)))
    kinds = np.stack([back[0], mix(back[0]) + back[1], back[1], back[2]])
    rows = (mix(kinds ^ _SALTS[:, None]) >> np.uint64(64 - CONTEXT_BITS)).astype(np.int64)
    return rows + (np.arange(CONTEXT_KINDS) << CONTEXT_BITS)[:, None]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def summed():
        tokens, classes = (np.concatenate(c) for c in zip(*held))
        words, first, counts = np.unique(tokens, return_index=True, return_counts=True)
        return pa.record_batch({"token": words.view(np.int64), "class": classes[first].astype(np.int32),
                                "n": counts.astype(np.int64)})

    for batch in batches:
        for part in text_slices(batch, "text"):
            held.append(_tokens(part.column("text"))[:2])
            size += len(held[-1][0])
            if size > 4_000_000:
                yield summed()
                held, size = [], 0
    if held:
        yield summed()


def _context_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each class follows each hashed context, as blocks of one large table."""
    counts = np.zeros(CONTEXT_KINDS * CLASSES << CONTEXT_BITS, np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            tokens, classes, bounds = _tokens(part.column("text"))
            for rows in _contexts(tokens, bounds):
                low = rows.min(initial=0) >> CONTEXT_BITS << CONTEXT_BITS
                found = np.bincount((rows - low) * CLASSES + classes)
                counts[low * CLASSES:low * CLASSES + len(found)] += found
    blocks = counts.reshape(-1, _BLOCK)
    filled = np.flatnonzero(blocks.any(1))
    yield pa.record_batch({"block": filled.astype(np.int32),
                           "counts": pa.array([b.tobytes() for b in blocks[filled]], pa.binary())})


def _summed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
    yield pa.record_batch({"block": pa.array(sums, pa.int32()),
                           "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})


class ClassModel:
    """Log-linear probabilities of the next word's class."""

    def __init__(self, counts: np.ndarray):
        counts = counts.reshape(-1, CLASSES).astype(np.float64)
        overall = counts[:1 << CONTEXT_BITS].sum(0) + 1
        usual = overall / overall.sum()
        seen = counts.sum(1)
        self.prior = np.log(usual).astype(np.float32)
        # Smoothing with ten usual followers keeps rare contexts near zero.
        self.lift = (np.log((counts + 10 * usual) / (seen + 10)[:, None]) - np.log(usual)).astype(np.float32)
        # What one sighting adds; taken off again where the sighting itself is judged.
        self.own = np.log((counts + 10 * usual) / np.maximum(counts - 1 + 10 * usual, 10 * usual)).astype(np.float32)
        kinds = np.arange(len(seen)) >> CONTEXT_BITS
        self.group = kinds * (len(SEEN_STEPS) + 1) + np.searchsorted(SEEN_STEPS, seen, "right")
        self.weights = np.full(CONTEXT_KINDS * (len(SEEN_STEPS) + 1), 0.4, np.float32)

    def log_probabilities(self, contexts: np.ndarray) -> np.ndarray:
        return self._normalised(contexts, [self.lift[rows] for rows in contexts])

    def _normalised(self, contexts: np.ndarray, lifts: list[np.ndarray]) -> np.ndarray:
        scores = np.broadcast_to(self.prior, (contexts.shape[1], CLASSES)).copy()
        for rows, lift in zip(contexts, lifts):
            scores += lift * self.weights[self.group[rows]][:, None]
        scores -= scores.max(1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(1, keepdims=True))
        return scores

    def gradient(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Slope and curvature of the log likelihood in every weight."""
        places = np.arange(len(classes))
        lifts = [self.lift[rows] for rows in contexts]
        for rows, lift in zip(contexts, lifts):
            lift[places, classes] -= self.own[rows, classes]
        chances = np.exp(self._normalised(contexts, lifts))
        sums = np.zeros((2, len(self.weights)))
        for rows, lift in zip(contexts, lifts):
            mean = (chances * lift).sum(1)
            spread = (chances * lift * lift).sum(1) - mean ** 2
            for out, values in zip(sums, (lift[places, classes] - mean, spread)):
                out += np.bincount(self.group[rows], values, len(self.weights))
        return sums


def _gradients(model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        sums = np.zeros((2, len(model.value.weights)))
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens, classes, bounds = _tokens(part.column("text"))
                sums += model.value.gradient(_contexts(tokens, bounds), classes)
        yield pa.record_batch({"weight": np.arange(sums.shape[1], dtype=np.int32),
                               "slope": sums[0], "curve": sums[1]})
    return run


def _score(model: Broadcast, common: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        words, logs, class_sizes = common.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens, classes, bounds = _tokens(part.column("text"))
                chances = model.value.log_probabilities(_contexts(tokens, bounds))[np.arange(len(tokens)), classes]
                place = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
                known = words[place] == tokens
                texts, rows = part.num_rows, row + np.arange(part.num_rows)
                row += texts
                total = lambda values: np.add.reduceat(values, bounds[:-1])
                rare = np.flatnonzero(~known)
                owner = np.searchsorted(bounds, rare, "right") - 1
                ids = part.column("doc_id")
                none = np.zeros(len(rare))
                # A row for each text, and one for each word whose count is still to be joined.
                yield pa.record_batch({
                    "row": np.concatenate([rows, rows[owner]]),
                    "doc_id": pa.concat_arrays([ids, ids.take(pa.array(owner))]),
                    "token": np.concatenate([mix(rows.astype(np.uint64)), tokens[rare]]).view(np.int64),
                    "rare": np.arange(texts + len(rare)) >= texts,
                    "n_tokens": np.concatenate([np.diff(bounds), none.astype(np.int64)]),
                    "n_known": np.concatenate([total(known.astype(np.int64)), none.astype(np.int64)]),
                    "counts": np.concatenate([total(np.where(known, logs[place], 0.0)), none]),
                    "classes": np.concatenate([total(chances / np.log(10) - class_sizes[classes]), none])})
    return run


def language_model_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          folds: int = 7, fold: int = 2) -> DataFrame:
    """The log10 probability of every text under a model of the others.

    Words stand between white space, with A-Z counted as a-z, and an end counts
    as one more token; a null text has the end alone. Documents of one fold are
    held out from all counts and training. ``base_score`` is that of single-word
    counts plus one. Returns a row per input row: id, ``held_out``, ``n_tokens``,
    ``n_known`` (those met in training), ``train_tokens``, ``base_score``, ``score``.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    training = texts.filter(~held_out("doc_id", folds, fold))
    counts = written(training.select("text").mapInArrow(_word_counts, "token long, class int, n long")
                     .groupBy("token").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "word-counts")
    sizes = {r["class"]: (r["n"], r["v"]) for r in
             counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    total, distinct = (sum(s[i] for s in sizes.values()) for i in (0, 1))
    class_sizes = np.log10([sum(sizes.get(k, (0, 0))) + 1 for k in range(CLASSES)])
    is_common = F.col("n") >= COMMON_SHARE * total
    common = counts.filter(is_common).select("token", "n").toPandas()
    words = common["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    lookup = (np.append(words[order], np.uint64(0)) if not len(words) else words[order],
              np.log10(np.append(common["n"].to_numpy(np.float64)[order], [0.0] * (not len(words))) + 1), class_sizes)

    blocks = (training.select("text").mapInArrow(_context_counts, "block int, counts binary")
              .repartition("block").mapInArrow(_summed_blocks, "block int, counts binary").collect())
    table = np.zeros((CONTEXT_KINDS * CLASSES << CONTEXT_BITS) // _BLOCK * _BLOCK, np.int64).reshape(-1, _BLOCK)
    for r in blocks:
        table[r["block"]] = np.frombuffer(r["counts"], np.int64)
    model = ClassModel(table)
    part = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(UPDATES))
    for update in range(UPDATES):
        sums = (training.filter(part == update).select("text")
                .mapInArrow(_gradients(context.broadcast(model)), "weight int, slope double, curve double")
                .groupBy("weight").agg(F.sum("slope").alias("slope"), F.sum("curve").alias("curve")).collect())
        for r in sums:
            # Half a Newton step per weight, as the kinds of context overlap.
            model.weights[r["weight"]] += np.clip(0.5 * r["slope"] / (r["curve"] + 10), -0.3, 0.3)

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(
        _score(context.broadcast(model), context.broadcast(lookup)),
        f"row long, doc_id {kind}, token long, rare boolean, n_tokens long, n_known long, counts double, classes double")
    met = F.col("rare") & F.col("n").isNotNull()
    return (scored.join(counts.filter(~is_common).select("token", "n"), "token", "left")
            .groupBy("row", "doc_id").agg(
                F.sum("n_tokens").alias("n_tokens"),
                (F.sum("n_known") + F.sum(met.cast("long"))).alias("n_known"),
                F.sum(F.col("counts") + F.when(met, F.log10(F.col("n") + 1)).otherwise(0.0)).alias("counts"),
                F.sum("classes").alias("classes"))
            .select(F.col("doc_id").alias(id_col), held_out("doc_id", folds, fold).alias("held_out"),
                    "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("counts") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
                    (F.col("counts") + F.col("classes")).alias("score")))


def document_language_scores(spark, folder: str) -> DataFrame:
    """Language-model scores of every document of the documents table."""
    return language_model_scores(spark.read.parquet(f"{folder}/documents.parquet"))
