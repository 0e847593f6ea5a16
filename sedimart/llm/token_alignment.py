"""Align the tokens that two tokenizers cut the same texts into.

Both tokenise the whole text. Every stretch of bytes between neighbouring token ends, of
either tokenizer, links one token of each. A text is stored with its distinct pairs of
linked ids and how often each occurs, so counts over the corpus never see single links.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, functions as F

from sedimart.llm.packing import TokenCoder, vocabulary
from sedimart.llm.storage import written
from sedimart.llm.text import text_slices

PIECES = "piece_bpe_32k.model"
# Pairs holding at least this share of all links are looked up in a broadcast table, which
# therefore has at most 1 / share rows.
FREQUENT_SHARE = 1 / (1 << 20)

_PARSED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "a array<int>, b array<int>, times array<int>")


class Vocabulary:
    """Bytes of every id, and the id as text with what follows it."""

    def __init__(self, tokens: list[bytes], group_end: str):
        self.tokens = tokens
        self.lengths = np.array([len(token) for token in tokens])
        # The second half is for the last token of a side of a group.
        self.names = np.array([f"{i}{mark}" for mark in (",", group_end) for i in range(len(tokens))], object)


@dataclass
class Alignment:
    """Groups and links of token lists ``a`` and ``b`` that cover the same bytes.

    Texts may follow each other: ``a_texts`` and ``b_texts`` hold the places at which
    each ends. Two tokens are linked if their bytes overlap, and every stretch between
    neighbouring token ends, of either side, belongs to one token of each: to one link.
    """

    groups: list[str]  # per text
    n_groups: np.ndarray
    links: tuple[np.ndarray, np.ndarray]  # ids of both sides
    link_texts: np.ndarray  # links up to the end of each text

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray, a_texts: np.ndarray, b_texts: np.ndarray,
           a_side: Vocabulary, b_side: Vocabulary) -> Alignment:
        a_ends, b_ends = np.cumsum(a_side.lengths[a]), np.cumsum(b_side.lengths[b])
        is_end = np.zeros(a_ends[-1] + 1, bool)
        is_end[a_ends] = is_end[b_ends] = True
        ends = np.flatnonzero(is_end)
        links = a[np.searchsorted(a_ends, ends)], b[np.searchsorted(b_ends, ends)]

        # Groups end where a token of each does.
        at = np.searchsorted(b_ends, a_ends)
        a_last = np.flatnonzero(b_ends[at] == a_ends)
        b_last = at[a_last]
        group_ends, text_ends = a_ends[a_last], a_ends[a_texts - 1]
        a_group, b_group = np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))
        names = np.empty(len(a) + len(b), object)
        a_code, b_code = a.astype(np.int64), b.astype(np.int64)
        a_code[a_last] += len(a_side.tokens)
        b_code[b_last] += len(b_side.tokens)
        names[np.arange(len(a)) + np.append(0, b_last + 1)[a_group]] = a_side.names[a_code]
        names[np.arange(len(b)) + a_last[b_group] + 1] = b_side.names[b_code]
        bounds = [0, *(a_texts + b_texts).tolist()]
        groups = ["".join(names[start:end].tolist())[:-1] for start, end in zip(bounds, bounds[1:])]

        n_groups = np.diff(np.searchsorted(group_ends, text_ends) + 1, prepend=0)
        return cls(groups, n_groups, links, np.searchsorted(ends, text_ends) + 1)

    def pairs(self, b_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct linked ids below ``b_size`` on the second side, text by text, and how often each
        pair occurs in its text; last, how many pairs each text has."""
        per_text = np.diff(self.link_texts, prepend=0)
        a_size = int(self.links[0].max()) + 1
        keys = (np.repeat(np.arange(len(per_text)), per_text) * a_size + self.links[0]) * b_size + self.links[1]
        keys, times = np.unique(keys, return_counts=True)
        rest, b = np.divmod(keys, b_size)
        text, a = np.divmod(rest, a_size)
        return a, b, times, np.bincount(text, minlength=len(per_text))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                    pa.array(values.astype(np.int32)))


def _parse(ranks: Broadcast, model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [column.split()[0] for column in _PARSED.split(", ")]

    def run(batches):
        coder = TokenCoder(ranks.value)
        a_side = Vocabulary(sorted(ranks.value, key=ranks.value.get), "|")
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        b_side = Vocabulary([
            bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))], ";")
        row = TaskContext.get().partitionId() << 40

        def aligned(rows: np.ndarray, ids: list, a_ids: list[bytes], b_ids: list[list[int]]) -> pa.RecordBatch:
            a = np.frombuffer(b"".join(a_ids), "<u4").astype(np.int64)
            b = np.fromiter(chain.from_iterable(b_ids), np.int64)
            n_a, n_b = np.array([len(x) // 4 for x in a_ids]), np.array([len(x) for x in b_ids])
            found = Alignment.of(a, b, np.cumsum(n_a), np.cumsum(n_b), a_side, b_side)
            *columns, sizes = found.pairs(len(b_side.tokens))
            hashes = [hashlib.sha256(text.encode()).hexdigest() for text in found.groups]
            return pa.record_batch([
                pa.array(rows), pa.array(ids, pa.int64()), pa.array(n_a), pa.array(n_b), pa.array(found.n_groups),
                pa.array(np.diff(found.link_texts, prepend=0)), pa.array(hashes),
                *(_lists(column, sizes) for column in columns)], names)

        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [text or "" for text in part.column("text").to_pylist()]
                doc_ids = part.column("doc_id").to_pylist()
                b_ids = pieces.encode(texts, num_threads=1)
                # The second tokenizer may not keep a text's bytes.
                kept = [i for i, text in enumerate(texts) if text and b"".join(
                    map(b_side.tokens.__getitem__, b_ids[i])) == b" " + text.encode()]
                if kept:
                    yield aligned(row + np.array(kept), [doc_ids[i] for i in kept],
                                  [coder.encode(" " + texts[i]) for i in kept], [b_ids[i] for i in kept])
                rest = sorted(set(range(len(texts))) - set(kept))
                if rest:
                    none = pa.array(np.zeros(len(rest), np.int64))
                    no_pairs = _lists(np.empty(0), np.zeros(len(rest), np.int64))
                    yield pa.record_batch([
                        pa.array(row + np.array(rest)), pa.array([doc_ids[i] for i in rest], pa.int64()), *[none] * 4,
                        pa.array([""] * len(rest)), *[no_pairs] * 3], names)
                row += len(texts)
    return run


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Token groups and links of every text under a byte-level and a piece vocabulary.

    The first tokenizer sees a space before the text, which the second adds itself.
    Strings of special tokens are plain text. A text has no tokens, and zeros
    throughout, if it is null or empty or if the second tokenizer does not keep its
    bytes. Repeated rows count each time. Returns, per row: its id, ``n_a`` and
    ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is
    the most frequent one of its second id), ``count_sum`` (over the links, how often
    their pair is linked in the corpus) and ``groups_sha256`` of the groups in order.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECES), "rb") as model:
        pieces = spark.sparkContext.broadcast(model.read())
    ranks = spark.sparkContext.broadcast(vocabulary(folder)[0])
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parsed = written(texts.mapInArrow(_parse(ranks, pieces), _PARSED), "aligned")

    used = parsed.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("used")).select("row", "used.*")
    pairs = used.groupBy("a", "b").agg(F.sum("times").alias("n"))
    best = pairs.groupBy("b").agg(F.max("n").alias("most"))
    rated = written(pairs.join(best, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")

    # Frequent pairs are few, whatever the corpus, and rare ones cannot crowd one task.
    total = rated.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") >= total * FREQUENT_SHARE
    frequent = F.broadcast(rated.filter(is_frequent))
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    scored = (used.join(frequent, ["a", "b"]).groupBy("row").agg(*sums)
              .union(used.join(frequent.select("a", "b"), ["a", "b"], "left_anti")
                     .join(rated.filter(~is_frequent), ["a", "b"]).groupBy("row").agg(*sums))
              .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    none = F.lit(0).cast("long")
    return (parsed.join(scored, "row", "left")
            .select(F.col("doc_id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
                    F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"),
                    "groups_sha256"))


def aligned_documents(spark, folder: str) -> DataFrame:
    """Token alignment of every document."""
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
