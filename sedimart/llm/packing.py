"""Tokenise documents and pack them into training sequences of fixed length."""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, functions as F

from sedimart.llm.text import text_slices

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
# Lists the tokens that are added to the vocabulary and stand for a whole string.
DESCRIPTION = "byte_bpe_50k.json"
# How the vocabulary's byte-level BPE splits text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Bins held open by one task, and pieces it sorts by length before placing them.
OPEN_BINS = 1 << 16
LOOKAHEAD = 1 << 16
# Distinct words whose ids a task remembers.
REMEMBERED_WORDS = 1 << 18


class TokenCoder(dict):
    """Token ids, as little-endian 32-bit numbers, of texts and of words after a space."""

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int] | None = None):
        super().__init__()
        self.coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added or {})
        # Without added tokens of letters, the split leaves a word of letters whole.
        self.whole_words = not any(token.strip().isalpha() for token in added or {})

    def _whole(self, text: str) -> bytes:
        # A long run of white space would exhaust the stack of the coder's pattern.
        # Its last character begins a match of its own where a word follows, and no
        # vocabulary entry is as long as the parts cut here, which are merged alone.
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text):
            stop = run.end() - (run.end() < len(text))
            ids += self.coder.encode(text[start:run.start()], allowed_special="all")
            ids += self._space(text[run.start():stop])
            start = stop
        ids += self.coder.encode(text[start:], allowed_special="all")
        return np.array(ids, "<u4").tobytes()

    def _space(self, run: str) -> list[int]:
        return self.coder._encode_single_piece(run)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if self.whole_words and word.isascii() and word.isalpha():
            ids = self[word] = array("I", self.coder._encode_single_piece(" " + word)).tobytes()
        else:
            ids = self[word] = self._whole(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        # The pattern starts a new match at every space before a non-space, so
        # words can be merged one by one unless white space meets white space.
        if _SPACES_MEET.search(text) or text.endswith(" "):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))


_SPACES_MEET = regex.compile(r" \s")
_LONG_SPACE = regex.compile(r"\s{65536,}")


def vocabulary(tokenizer_dir: str | None = None) -> tuple[dict[bytes, int], dict[str, int]]:
    """Merge ranks and added tokens, read from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, DESCRIPTION), encoding="utf-8") as description:
        return ranks, {token["content"]: token["id"] for token in json.load(description)["added_tokens"]}


def _tokenise(words: Broadcast, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        coder = TokenCoder(*words.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = coder.encode(text or "") + end
                    total = len(ids) // 4
                    start, stop = 0, total if total <= capacity else total % capacity or capacity
                    piece = 0
                    while start < total:
                        rows.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                        start, stop, piece = stop, stop + capacity, piece + 1
                columns = zip(*rows)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Token ids of whole texts, each ending in ``end_id``, cut to ``capacity``.

    Only a document longer than ``capacity`` is cut; its first piece takes the
    remainder. A null text counts as empty and still has its end id. Returns
    ``doc_id, piece, start, length, ids`` with ids as little-endian unsigned
    32-bit numbers. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR`` and is
    read on Spark's driver only.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_tokenise(spark.sparkContext.broadcast(vocabulary(tokenizer_dir)), capacity, end_id),
                            "doc_id long, piece int, start long, length long, ids binary")


class BestFit:
    """Online best fit over a fixed number of open bins.

    Open bins are stacked by their free space, and one integer holds a bit per
    free space that occurs. The lowest bit at or above a length is the best fit.
    """

    def __init__(self, capacity: int, open_bins: int = OPEN_BINS):
        self.capacity, self.open_bins = capacity, open_bins
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = self.open = self.made = 0

    def _take(self, free: int) -> int:
        stack = self.by_free[free]
        found = stack.pop()
        if not stack:
            self.bits ^= 1 << free
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for a piece of ``length``."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(free)
        else:
            free, chosen = self.capacity, self.made
            self.made += 1
        left = free - length
        if left:
            if self.open == self.open_bins:  # the fullest bin closes
                self._take((self.bits & -self.bits).bit_length() - 1)
            self.by_free[left].append(chosen)
            self.bits |= 1 << left
            self.open += 1
        return chosen, self.capacity - free


def _place(capacity: int, open_bins: int, lookahead: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        bins = BestFit(capacity, open_bins)
        first = TaskContext.get().partitionId() << 40

        def packed(held):
            lengths = np.concatenate([b.column("length").to_numpy() for b in held])
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for i in np.argsort(-lengths, kind="stable").tolist():
                sequence[i], offset[i] = bins.place(int(lengths[i]))
            done = 0
            for b in held:
                until = done + b.num_rows
                yield (b.append_column("sequence_id", pa.array(first + sequence[done:until]))
                       .append_column("offset", pa.array(offset[done:until])))
                done = until

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= lookahead:
                yield from packed(held)
                held, rows = [], 0
        if rows:
            yield from packed(held)
    return run


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                  open_bins: int = OPEN_BINS, lookahead: int = LOOKAHEAD) -> DataFrame:
    """Give every piece a sequence and an offset in it.

    ``pieces`` has a ``length`` from 1 to ``capacity``, ``doc_id`` and
    ``piece``; other columns are carried along. Pieces are spread over tasks by
    hash, and each task packs its own, longest first within ``lookahead`` pieces.
    The order within a task is fixed, so a repeated task gives the same result.
    Adds ``sequence_id`` (unique, not consecutive) and ``offset``.
    """
    spread = F.xxhash64("doc_id", "piece")
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema
    return (pieces.repartition(spread)
            .sortWithinPartitions(spread, "doc_id", "piece", *(
                c for c in pieces.columns if c not in ("doc_id", "piece")))
            .mapInArrow(_place(capacity, open_bins, lookahead), schema))


def packed_documents(spark, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = token_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
    return pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
