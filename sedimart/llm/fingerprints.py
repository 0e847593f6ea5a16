"""I-Match fingerprints over nested random lexicons.

Only terms within a band of document frequency count. A fingerprint has one
part per randomisation of the lexicon: each orders the terms into ever smaller
nested subsets, and the part hashes the text's sorted terms in the smallest
subset that still holds any. A small edit changes few of those terms, so the
share of equal parts tells how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from sedimart.llm.text import LETTERS, mix, text_slices, word_hashes

# Share of documents that a term of the lexicon occurs in. The lower bound also
# bounds the lexicon: to a thousand times a document's mean number of terms.
BAND = (0.001, 0.2)
PARTS = 64
# A text with fewer terms in the band is fingerprinted by all its terms.
LEAST_TERMS = 8

_SEEDS = np.random.default_rng(3).integers(0, 2**63, PARTS, dtype=np.uint64)
_HELD_COUNTS = 500_000


def _document_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    words, bounds = word_hashes(texts, LETTERS)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield np.unique(words[start:end])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def summed():
        terms, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch({"term": terms.view(np.int64), "documents": counts.astype(np.int64)})

    for batch in batches:
        for part in text_slices(batch, "text"):
            held.extend(_document_terms(part.column("text")))
            size += sum(map(len, held[-part.num_rows:]))
            if size >= 16 * _HELD_COUNTS:
                yield summed()
                held, size = [], 0
    if held:
        yield summed()


def band_lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> np.ndarray:
    """Hashes of the terms that occur in at least two documents and within the band."""
    total = docs.count()
    counted = (docs.select(F.col(text_col).alias("text"))
               .mapInArrow(_term_counts, "term long, documents long")
               .groupBy("term").agg(F.sum("documents").alias("documents"))
               .filter(F.col("documents").between(max(2, band[0] * total), max(2, band[1] * total))))
    return np.sort(counted.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprints(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A row of 16-bit parts per text; texts without terms have zeros."""
    parts = np.zeros((len(texts), PARTS), np.uint16)
    for i, terms in enumerate(_document_terms(texts)):
        if len(lexicon):
            known = terms[lexicon[np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)] == terms]
            if len(known) >= LEAST_TERMS:
                terms = known
        if not len(terms):
            continue
        ranks = mix(terms[:, None] ^ _SEEDS)
        # The exponent and three more bits: eight nested subsets per halving.
        subsets = ranks.astype(np.float64).view(np.int64) >> 49
        smallest = subsets == subsets.min(0)
        parts[i] = mix(np.where(smallest, ranks, np.uint64(0)).sum(0, dtype=np.uint64)) >> np.uint64(48)
    return parts


def _fingerprint_neighbours(lexicon: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        last = None
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = list(zip(part.column("bucket").to_pylist(), part.column("copied").to_pylist(),
                                part.column("doc_id").to_pylist(), texts,
                                fingerprints(pa.array(texts, pa.string()), lexicon.value)))
                if last:
                    rows.insert(0, last)
                last = rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
                edits = []
                for (*_, text, _), (*_, following, _) in pairs:
                    changed = len(text) // 4
                    edits.append(text[:len(text) - changed] + following[:changed])
                if not pairs:
                    continue
                own = np.stack([a[4] for a, _ in pairs])
                edited = fingerprints(pa.array(edits, pa.string()), lexicon.value)
                following = np.stack([b[4] for _, b in pairs])
                yield pa.record_batch({
                    "doc_id": pa.array([a[2] for a, _ in pairs], pa.int64()),
                    "n_chars": pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                    "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edits],
                    "fingerprint": [f.astype(">u2").tobytes().hex() for f in own],
                    "edited_fingerprint": [f.astype(">u2").tobytes().hex() for f in edited],
                    "near_edited": (own == edited).mean(1), "near_next": (own == following).mean(1)})
    return run


def edit_robustness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprint each text, and the same text with its last quarter overwritten.

    The quarter is overwritten with the beginning of the next document's text,
    in order of id; the last document is followed by the first. ``near_edited``
    and ``near_next`` are the shares of equal parts with the edited text's and
    the next document's fingerprint. Ids are integers; a null id comes before
    all others, rows that repeat an id are ordered by text, and a null text is
    empty. Returns a row per input row.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("key"))
    # Ids that cut the table into even ranges. Each range also gets the first
    # document of the next one, so that every document meets its follower.
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    low, cuts = rows.agg(F.min("key"), F.percentile_approx(
        "key", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()
    starts = np.unique(np.array([low, *(cuts or [])] if low is not None else [0], np.int64))

    @F.pandas_udf("long")
    def bucket(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, key.to_numpy(), "right") - 1)

    @F.pandas_udf("boolean")
    def begins(key: pd.Series) -> pd.Series:
        return pd.Series(np.isin(key.to_numpy(), starts))

    places = F.array(F.struct(F.col("own").alias("bucket"), F.lit(False).alias("copied")),
                     F.when(F.col("begins"), F.struct(
                         F.pmod(F.col("own") - 1, F.lit(len(starts))).alias("bucket"), F.lit(True).alias("copied"))))
    spread = (rows.withColumns({"own": bucket("key"), "begins": begins("key")})
              .select("doc_id", "text", "key", F.explode(places).alias("place")).filter("place is not null")
              .select("doc_id", "text", "key", "place.*")
              .repartition("bucket").sortWithinPartitions("bucket", "copied", "key", "text"))
    lexicon = spark.sparkContext.broadcast(band_lexicon(docs, text_col, band))
    return spread.mapInArrow(
        _fingerprint_neighbours(lexicon),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double").withColumnRenamed("doc_id", id_col)


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprints of every document of the documents table."""
    return edit_robustness(spark.read.parquet(f"{folder}/documents.parquet"))
