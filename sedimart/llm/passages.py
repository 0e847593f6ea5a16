"""Remove passages that repeat across documents, keeping the first of each.

Paragraphs that are alike are found by MinHash banding: those that collide with
another in a band go through the exact n-gram Jaccard join, which groups them. Passages copied into the middle of other text have no
paragraph of their own. For them, every stretch of running text is represented
by the smallest hash among its windows, so that equal passages collide wherever
they stand. All windows near a collision are then compared, which finds where
each passage begins and ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from sedimart.llm.hash_filter import hash_filter, passes
from sedimart.llm.ngram_join import jaccard_components
from sedimart.llm.storage import written
from sedimart.llm.text import line_bounds, mix, text_slices, window_hashes, word_hashes

# Any repeated passage of WINDOW + STRETCH - 1 words is found, as is any repeated
# line of WINDOW words; a passage of fewer than WINDOW words never is.
WINDOW, STRETCH = 32, 20
SHINGLE = 5
# Windows near a match that a task compares with each other before they are dealt out.
SETTLED_WINDOWS = 1 << 20
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tuned_bands(similarity: float, recall: float = 0.98, rows: int = 3) -> int:
    """The fewest bands of ``rows`` that let similar pairs collide with this recall."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def _selected_windows(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts begin, a hash per window, and the windows that are smallest in some stretch of their text."""
    words, bounds = word_hashes(part.column("text"))
    hashes = window_hashes(words, WINDOW)
    if not len(hashes):
        return bounds, hashes, np.empty(0, np.int64)
    places = np.arange(len(hashes))
    owner = np.searchsorted(bounds, places, "right") - 1
    # Windows that reach into the next text count as largest. There are
    # more of them between two texts than a stretch is long.
    none = np.uint64(2**64 - 1)
    hashes[places + WINDOW > bounds[owner + 1]] = none
    edge = np.full(STRETCH - 1, none)
    padded = np.concatenate([edge, hashes, edge])
    smallest = np.lib.stride_tricks.sliding_window_view(padded, STRETCH).argmin(1)
    chosen = np.unique(smallest + np.arange(len(smallest))) - (STRETCH - 1)
    chosen = chosen[(chosen >= 0) & (chosen < len(hashes))]
    return bounds, hashes, chosen[hashes[chosen] != none]


def _window_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            _, hashes, chosen = _selected_windows(part)
            yield pa.record_batch({"key": hashes[chosen].view(np.int64)})


def _windows_near(part: pa.RecordBatch, met: Broadcast) -> np.ndarray:
    """Key, document and start of all windows less than a stretch away from one that is met elsewhere."""
    bounds, hashes, chosen = _selected_windows(part)
    chosen = chosen[passes(hashes[chosen], met)]
    owner = np.searchsorted(bounds, chosen, "right") - 1
    around = chosen[:, None] + np.arange(1 - STRETCH, STRETCH)
    inside = (around >= bounds[owner][:, None]) & (around + WINDOW <= bounds[owner + 1][:, None])
    near = np.unique(around[inside])
    owner = np.searchsorted(bounds, near, "right") - 1
    return np.stack([hashes[near].view(np.int64), part.column("doc_id").to_numpy()[owner], near - bounds[owner]])


def _first_and_copied(windows: np.ndarray) -> pa.RecordBatch:
    """The first window of each key, and the ranges that the others cover.

    A range has an ``end``, and a key that only spreads it over the tasks.
    """
    key, doc, start = windows[:, np.lexsort(windows[::-1])]
    new = np.append(True, key[1:] != key[:-1])[:len(key)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    # A window may overlap its own first occurrence, which stays whole.
    begin = np.where(doc == doc[first], np.maximum(start, start[first] + WINDOW), start)[~new]
    copied_doc, end = doc[~new], start[~new] + WINDOW
    order = np.lexsort([end, copied_doc])
    begin, copied_doc, end = begin[order], copied_doc[order], end[order]
    apart = np.flatnonzero(np.append(True, (copied_doc[1:] != copied_doc[:-1]) | (begin[1:] > end[:-1]))[:len(end)])
    if len(apart):
        begin, copied_doc, end = np.minimum.reduceat(begin, apart), copied_doc[apart], np.maximum.reduceat(end, apart)
    spread = mix(copied_doc.view(np.uint64) + mix(begin.view(np.uint64))).view(np.int64)
    return pa.record_batch({
        "key": np.concatenate([key[new], spread]), "doc_id": np.concatenate([doc[new], copied_doc]),
        "start": np.concatenate([start[new], begin]),
        "end": pa.array(np.concatenate([np.zeros(new.sum(), np.int64), end]),
                        mask=np.arange(new.sum() + len(end)) < new.sum())})


def _compared_windows(met: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows near a match. Copies that meet in a task are settled there, so a common passage is dealt out once."""
    def run(batches):
        held, size = [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                held.append(_windows_near(part, met))
                size += held[-1].shape[1]
                if size >= SETTLED_WINDOWS:
                    yield _first_and_copied(np.concatenate(held, 1))
                    held, size = [], 0
        if size:
            yield _first_and_copied(np.concatenate(held, 1))
    return run


class _Lines:
    """The lines of at least WINDOW words in some texts, as word ranges, with a hash of their content."""

    def __init__(self, part: pa.RecordBatch):
        words, self.bounds = word_hashes(part.column("text"))
        lines = line_bounds(part.column("text"))
        long = np.flatnonzero(np.diff(lines) >= WINDOW)
        self.starts, self.ends = lines[long], lines[long + 1]
        self.owner = np.searchsorted(self.bounds, self.starts, "right") - 1
        self.shingles = np.append(window_hashes(words, SHINGLE), np.uint64(0))
        self.inner = np.stack([self.starts, self.ends - SHINGLE + 1], 1).ravel()
        self.content = self.reduced(np.add, self.shingles)

    def reduced(self, how: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One value per line from those of its shingles."""
        return how.reduceat(values, self.inner)[::2] if len(self.inner) else values[:0]


def _paragraphs(bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Paragraphs of at least WINDOW words, with a content hash and a key per band."""
    factors = np.random.default_rng(13).integers(0, 2**63, bands * rows, dtype=np.uint64) | np.uint64(1)
    salts = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                lines = _Lines(part)
                if not len(lines.starts):
                    continue
                minima = np.stack([lines.reduced(np.minimum, lines.shingles * f) for f in factors], 1)
                keys = mix(mix(minima.reshape(-1, bands, rows)).sum(2, dtype=np.uint64) ^ salts)
                yield pa.record_batch({
                    "paragraph": lines.content.view(np.int64),
                    "doc_id": part.column("doc_id").take(pa.array(lines.owner)),
                    "start": lines.starts - lines.bounds[lines.owner], "end": lines.ends - lines.bounds[lines.owner],
                    "keys": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))})
    return run


def _paragraph_texts(wanted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The texts of wanted paragraphs, each once per task."""
    def run(batches):
        seen = set()
        for batch in batches:
            for part in text_slices(batch, "text"):
                lines, found, split = _Lines(part), {}, (None, [])
                for i in np.flatnonzero(passes(lines.content, wanted)).tolist():
                    key, owner = int(lines.content[i].view(np.int64)), int(lines.owner[i])
                    if key not in seen:
                        seen.add(key)
                        if split[0] != owner:
                            split = owner, _WORD.findall(part.column("text")[owner].as_py())
                        begin = lines.bounds[owner]
                        found[key] = " ".join(split[1][lines.starts[i] - begin:lines.ends[i] - begin])
                yield pa.record_batch({"paragraph": pa.array(list(found), pa.int64()),
                                       "text": pa.array(list(found.values()), pa.string())})
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = 80, rows: int = 3) -> DataFrame:
    """Where documents repeat a passage that stands elsewhere before.

    Returns ``doc_id, start, end`` in words between white space; the ranges of a
    document do not meet. The first occurrence, by id and then position, is not
    listed.
    Rows with a null id or text take no part. Ids are integers.
    """
    texts = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
             .dropna())
    met = written(texts.mapInArrow(_window_keys, "key long").groupBy("key").count()
                  .filter("count > 1").select("key"), "passage-keys")
    # Equal passages collide at least once in every stretch, so this reaches their ends.
    near = texts.mapInArrow(_compared_windows(hash_filter(met)), "key long, doc_id long, start long, end long")
    place = F.struct("doc_id", "start")
    first = F.min(F.when(F.col("end").isNull(), place)).over(Window.partitionBy("key"))
    kept_until = F.when(F.col("first.doc_id") == F.col("doc_id"), F.col("first.start") + WINDOW)
    copied = (near.withColumn("first", first).filter(F.col("end").isNotNull() | (place != F.col("first")))
              .select("doc_id", F.when(F.col("end").isNull(), F.greatest("start", kept_until))
                      .otherwise(F.col("start")).alias("start"),
                      F.coalesce("end", F.col("start") + WINDOW).alias("end")))

    # Paragraphs by content. One that is alone in all its bands is like no other.
    paragraphs = written(texts.mapInArrow(
        _paragraphs(tuned_bands(percent / 100, rows=rows), rows),
        "paragraph long, doc_id long, start long, end long, keys array<long>"), "paragraphs")
    bands = paragraphs.select("paragraph", F.explode("keys").alias("key"))
    shared = (bands.groupBy("key").agg(F.min("paragraph").alias("low"), F.max("paragraph").alias("high"))
              .filter("low < high").select("key"))
    colliding = written(bands.join(shared, "key").select("paragraph").distinct(), "paragraph-keys")
    compared = written(texts.mapInArrow(_paragraph_texts(hash_filter(colliding)), "paragraph long, text string")
                       .dropDuplicates(["paragraph"]), "paragraph-texts")
    groups = (jaccard_components(compared, "paragraph", "text", SHINGLE, percent)
              .select("paragraph", F.col("component_id").alias("component")))
    grouped = (paragraphs.drop("keys").join(groups, "paragraph", "left")
               .withColumn("component", F.coalesce("component", "paragraph")))
    kept = (grouped.groupBy("component").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
            .filter("n > 1").select("component", "first"))
    alike = (grouped.join(kept, "component").filter(F.struct("doc_id", "start") != F.col("first"))
             .select("doc_id", "start", "end"))

    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (copied.union(alike)
            .withColumn("apart", F.when(F.col("start") <= reached, 0).otherwise(1))
            .withColumn("range", F.sum("apart").over(in_order))
            .groupBy("doc_id", "range").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("range"))


def _cut(text: str | None, spans: list[dict] | None) -> tuple[str | None, int]:
    """The text without the words of the spans, and how many words went."""
    if not text or not spans:
        return text, 0
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, words, done = [], 0, 0
    for span in spans:
        start, end = max(span["start"], done), min(span["end"], len(starts) - 1)
        if start < end:
            kept.append(text[starts[done] if done else 0:starts[start]])
            words += end - start
            done = end
    return "".join(kept) + text[starts[done]:], words


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            cut = [_cut(t, s) for t, s in zip(part.column("text").to_pylist(), part.column("spans").to_pylist())]
            at = part.schema.get_field_index("text")
            part = part.set_column(at, "text", pa.array([t for t, _ in cut], pa.string()))
            yield part.set_column(part.schema.get_field_index("spans"), "removed_words",
                                  pa.array([n for _, n in cut], pa.int64()))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """All documents, with repeated passages cut out of their texts.

    Adds ``removed_words``. A document that only repeats others keeps its row
    with what is left of its text, possibly nothing. Rows that share an id are
    cut at the same places.
    """
    spans = (repeated_passages(docs, id_col, text_col, **options).groupBy("doc_id")
             .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    rest = [c for c in docs.columns if c != text_col]
    joined = (docs.select(F.struct(*rest).alias("rest"), F.col(text_col).alias("text"),
                          F.col(id_col).cast("long").alias("doc_id"))
              .join(spans, "doc_id", "left").select("rest", "text", "spans"))
    schema = joined.select("rest", "text", F.lit(0).cast("long").alias("removed_words")).schema
    cleaned = joined.mapInArrow(_clean, schema)
    return cleaned.select(*(F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c)
                            for c in docs.columns), "removed_words")


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """The documents table without passages that repeat across documents."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
