"""Find phrases whose words keep company more often than chance, per language.

Texts are parsed without a prefix: a word whose hash falls in a chosen class begins a
new chunk, so equal passages are cut at equal places wherever they stand. Each chunk
also holds the few words after it, for phrases that reach across its end, and a phrase
belongs to the chunk that holds its first word. Distinct chunks are counted once for
all, and phrases are then counted inside distinct chunks, weighted by how often a chunk
occurs. Text that is copied a thousand times costs no more than text that occurs once.

A phrase is frequent only if the phrases inside it are. Phrases are therefore counted
by length, shortest first, and a longer one is looked at only where both phrases of one
word less passed. Those are told by their bits in a bitmap of fixed size; a bit that
two phrases share lets a rare one through, whose count then drops it. Phrases are
counted by hashes of 64 bits. Each count names one chunk that holds the phrase, and
the text of a frequent phrase is taken from there, once, however often it occurs.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from sedimart.llm.hash_filter import hash_filter, passes
from sedimart.llm.storage import written
from sedimart.llm.text import mix, text_slices, window_hashes, word_hashes

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
# One word in this many begins a chunk.
CHUNK_WORDS = 32
# The bitmap of frequent phrases has 2**FILTER_BITS bits, 16 MB.
FILTER_BITS = 27
# Bytes of chunks counted together.
COUNTED_BYTES = 1 << 23

_SPACE, _WORD, _BREAK = 0, 1, 2
_KIND = np.full(256, _WORD, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes of words in chunks, where one space stands between words.
_INSIDE = np.ones(256, bool)
_INSIDE[0x20] = False


def chunks(text: bytes, longest: int = LONGEST, chunk_words: int = CHUNK_WORDS) -> Iterator[tuple[bytes, int]]:
    """Chunks of one or more texts, which end in a break, and how many phrases begin in each.

    A-Z are lower-cased. Phrases do not cross punctuation marks or line ends.
    """
    data = _LOWER[np.frombuffer(text, np.uint8)]
    kind = _KIND[data]
    inside = kind == _WORD
    last = np.flatnonzero(inside & ~np.append(inside[1:], False))
    if not len(last):
        return
    # Keep the words and one byte after each, as a space.
    keep = inside.copy()
    keep[last + 1] = True
    data[last + 1] = 0x20
    words = data[keep].tobytes()
    ends = np.flatnonzero(~inside[keep])
    starts = np.concatenate([[0], ends[:-1] + 1])
    breaks = np.searchsorted(np.flatnonzero(kind == _BREAK), last)
    hashes, _ = word_hashes(pa.array([words], pa.large_binary()), _INSIDE)
    new_piece = np.concatenate([[True], breaks[1:] != breaks[:-1]])
    first = np.flatnonzero(new_piece | (hashes % np.uint64(chunk_words) == 0))
    piece_end = np.append(np.flatnonzero(new_piece), len(ends))
    piece_end = piece_end[np.searchsorted(piece_end, first, "right")]
    after = np.append(first[1:], len(ends))
    until = np.minimum(after + longest - 1, piece_end)
    for start, end, own in zip(starts[first].tolist(), ends[until - 1].tolist(), (after - first).tolist()):
        yield words[start:end], own


def _parse(longest: int, chunk_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts: dict[str, list[bytes]] = {}
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    if text:
                        texts.setdefault(lang, []).append(text.encode())
                for lang, found in texts.items():
                    counts = Counter(chunks(b"\n".join(found) + b"\n", longest, chunk_words))
                    if counts:
                        yield pa.record_batch([
                            pa.array([lang] * len(counts), pa.string()),
                            pa.array([chunk for chunk, _ in counts], pa.binary()).cast(pa.string()),
                            pa.array([own for _, own in counts], pa.int32()),
                            pa.array(list(counts.values()), pa.int64())], ["lang", "chunk", "own", "n"])
    return run


def chunk_dictionary(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST,
                     chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Distinct chunks of all texts per language, with their frequencies in the parse.

    Returns ``lang, chunk, own, n``; phrases of up to ``longest`` words beginning at
    one of the chunk's first ``own`` words belong to it. A null language is ``und``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text"))
    return (texts.mapInArrow(_parse(longest, chunk_words), "lang string, chunk string, own int, n long")
            .groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n")))


class _ChunkPhrases:
    """Hashes of the phrases that belong to a batch of chunks; the language is part of each."""

    def __init__(self, batch: pa.RecordBatch, bits: np.ndarray | None):
        self.batch, self.bits = batch, bits
        self.words, bounds = word_hashes(batch.column("chunk"), _INSIDE)
        lengths = np.diff(bounds)
        self.rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        self.begins = np.arange(len(self.words), dtype=np.int32) - bounds.astype(np.int32)[self.rows]
        self.left = lengths.astype(np.int32)[self.rows] - self.begins
        self.own = self.begins < batch.column("own").to_numpy()[self.rows]
        self.times, self.places = batch.column("n").to_numpy(), batch.column("place").to_numpy()
        langs = batch.column("lang").dictionary_encode()
        seeds = [zlib.crc32(lang.encode()) for lang in langs.dictionary.to_pylist()]
        self.seeds = np.array(seeds, np.uint32)[langs.indices.to_numpy()][self.rows]

    def hashes(self, size: int) -> np.ndarray:
        found = window_hashes(self.words, size)
        return mix(found ^ self.seeds[:len(found)])

    def passed(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - FILTER_BITS)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def counted(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct phrases of ``size`` words: their hashes, the place of a chunk with each, and how often they occur.

        Only those whose phrases of one word less passed.
        """
        hashes = self.hashes(size)
        valid = (self.own & (self.left >= size))[:len(hashes)]
        if size > 1:
            shorter = self.passed(self.hashes(size - 1))
            valid &= shorter[:len(hashes)] & shorter[1:len(hashes) + 1]
        rows = self.rows[:len(hashes)][valid]
        found, where, which = np.unique(hashes[valid], return_index=True, return_inverse=True)
        return found, self.places[rows[where]], np.bincount(which, self.times[rows], len(found)).astype(np.int64)

    def wanted(self, size: int, wanted: Broadcast) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and positions of the phrases of ``size`` words whose text is wanted from their chunk."""
        hashes = self.hashes(size)
        at = np.flatnonzero((self.own & (self.left >= size))[:len(hashes)] & self.passed(hashes))
        keys = hashes[at].view(np.int64) ^ self.places[self.rows[at]]
        hit = passes(keys, wanted)
        at = at[hit][np.unique(keys[hit], return_index=True)[1]]
        return hashes[at], at


def _gathered(batches: Iterator[pa.RecordBatch], passed: Broadcast | None) -> Iterator[_ChunkPhrases]:
    bits = None if passed is None else np.frombuffer(passed.value, np.uint8)
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= COUNTED_BYTES:
            yield _ChunkPhrases(pa.concat_batches(held), bits)
            held, size = [], 0
    if size:
        yield _ChunkPhrases(pa.concat_batches(held), bits)


def _hash_counts(size: int, passed: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for phrases in _gathered(batches, passed):
            found, places, times = phrases.counted(size)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(places), pa.array(times)],
                                  ["hash", "place", "n"])
    return run


def _texts(longest: int, passed: Broadcast,
           wanted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for phrases in _gathered(batches, passed):
            chunk_words: dict[int, list[str]] = {}
            texts, langs = phrases.batch.column("chunk"), phrases.batch.column("lang")
            for size in range(1, longest + 1):
                hashes, at = phrases.wanted(size, wanted)
                rows, found = phrases.rows[at], []
                for row, begin in zip(rows.tolist(), phrases.begins[at].tolist()):
                    if row not in chunk_words:
                        chunk_words[row] = texts[row].as_py().split(" ")
                    found.append(" ".join(chunk_words[row][begin:begin + size]))
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(phrases.places[rows]),
                                       langs.take(pa.array(rows)), pa.array(found, pa.string())],
                                      ["hash", "place", "lang", "phrase"])
    return run


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """The bits of all phrases' hashes; at most 2**FILTER_BITS / 64 rows reach Spark's driver."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 AS int))")
    words = (phrases.select(F.shiftright(place, 6).cast("int").alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits"))).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, "<i8")
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out


def frequent_phrases(dictionary: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases that occur ``min_count`` times or more, single words included.

    ``dictionary`` is a stored :func:`chunk_dictionary` with a ``place``, a different
    integer for every chunk.
    """
    context, passed, frequent = dictionary.sparkSession.sparkContext, None, []
    bits = np.zeros(1 << FILTER_BITS - 6, "<i8")
    for size in range(1, longest + 1):
        counts = (dictionary.mapInArrow(_hash_counts(size, passed), "hash long, place long, n long")
                  .groupBy("hash").agg(F.min("place").alias("place"), F.sum("n").alias("n")))
        frequent.append(written(counts.filter(F.col("n") >= min_count).withColumn("words", F.lit(size)), "counts"))
        bits |= _bitmap(frequent[-1])
        passed = context.broadcast(bits.tobytes())
    found = reduce(DataFrame.unionByName, frequent)
    wanted = hash_filter(found.select(F.col("hash").bitwiseXOR(F.col("place"))))
    # A few more texts pass the filter; they match no count.
    texts = dictionary.mapInArrow(_texts(longest, passed, wanted), "hash long, place long, lang string, phrase string")
    return found.join(texts, ["hash", "place"]).select("lang", "phrase", "words", "n")


def _part(first: int | Column, size: Column) -> Column:
    return F.array_join(F.slice("tokens", first, size), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, longest: int = LONGEST,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words by how far they exceed chance.

    Cutting a phrase that occurs ``a`` times into parts that occur ``l`` and ``r``
    times among ``n`` words gives ``floor(1000 * a * n / (l * r))``; its weakest cut
    counts, ties to the shortest first part. A phrase that never occurs outside some
    longer frequent phrase is left out. Null and empty texts hold no phrases, and
    repeated rows count each time. Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    dictionary = written(chunk_dictionary(docs, text_col, lang_col, longest)
                         .withColumn("place", F.monotonically_increasing_id()), "chunks")
    phrases = written(frequent_phrases(dictionary, min_count, longest), "frequent")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("n") * F.col("own")).alias("n"))
    found = (phrases.filter("words > 1")
             .select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("tokens")))

    # Phrases inside longer ones, with the longer one's count.
    size, begin = F.col("inner"), F.col("begin")
    inside = (found.filter("words > 2")
              .withColumn("inner", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
              .withColumn("begin", F.explode(F.sequence(F.lit(1), F.col("words") - size + 1)))
              .groupBy("lang", _part(begin, size).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = found.join(inside, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < a")

    cut = F.col("cut")
    parts = phrases.select("lang", "phrase", "n")
    cuts = (kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", "a", "cut", _part(1, cut).alias("left"),
                    _part(cut + 1, F.col("words") - cut).alias("right"))
            .join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(totals, "lang"))
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("(CAST(a * 1000 AS DECIMAL(18,0)) * CAST(n AS DECIMAL(19,0)))"
                   " DIV (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    weakest = (cuts.withColumn("score", score)
               .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", "phrase", "a", "n", "weakest.*")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def language_phrases(spark, folder: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
