"""Pack instruction examples into training sequences under several limits at once.

A sequence has room for so many tokens, so many segments (pieces of examples, each
with its own attention mask) and so many loss-bearing tokens. Packing under
several limits is vector bin packing. Here one sequence is filled at a time: of the
examples that fit, the one whose demands have the greatest dot product with the
room left goes in, so that a scarce resource is spent on examples that need it.
When none fits, one is cut to fill the tokens left.

Sequences are padded to full length by the trainer, unless their length is a power
of two. A sequence that meets another limit before it is full is therefore cut back
to a power of two, and what was cut off is packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, functions as F

from sedimart.llm.packing import TokenCoder, vocabulary
from sedimart.llm.text import text_slices

END_ID = 0
# Examples, at least, that a task holds before it packs them.
LOOKAHEAD = 1 << 14


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024


@dataclass(slots=True)
class Example:
    """An example, or what is left of it: tokens ``start`` to ``end``, with loss from ``loss_start`` on."""

    key: object
    start: int
    end: int
    loss_start: int = 0

    @property
    def tokens(self) -> int:
        return self.end - self.start

    @property
    def loss(self) -> int:
        return self.end - min(self.end, max(self.start, self.loss_start))

    def cut(self, tokens: int) -> tuple[Example, Example]:
        """The first ``tokens`` tokens, and the rest."""
        middle = self.start + tokens
        return (Example(self.key, self.start, middle, self.loss_start),
                Example(self.key, middle, self.end, self.loss_start))


class ExamplePool:
    """Examples waiting for a place, stacked by their demands.

    Examples that need the same tokens and the same loss-bearing tokens are
    alike to the heuristic, so it weighs each such kind once.
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self.kinds: dict[tuple[int, int], int] = {}
        self.stacks: list[list[Example]] = []
        # Demands of each kind; infinitely many tokens where no example waits.
        self.tokens, self.loss = np.full(64, np.inf), np.zeros(64)
        self.size = 0

    def add(self, example: Example) -> None:
        tokens, loss = example.tokens, example.loss
        kind = self.kinds.setdefault((tokens, loss), len(self.kinds))
        if kind == len(self.stacks):
            self.stacks.append([])
            if kind == len(self.tokens):
                self.tokens = np.concatenate([self.tokens, np.full(kind, np.inf)])
                self.loss = np.concatenate([self.loss, np.zeros(kind)])
            self.loss[kind] = loss
        self.stacks[kind].append(example)
        self.tokens[kind] = tokens
        self.size += 1

    def take(self, tokens: int, loss: int, whole: bool = True) -> Example | None:
        """The waiting example that matches the room left best, of those that fit or, if not ``whole``, of all.

        Every example takes one segment, so segments do not tell examples apart.
        """
        match = self.tokens * (tokens / self.limits.tokens ** 2)
        match += self.loss * (loss / self.limits.loss_tokens ** 2)
        if whole:
            np.putmask(match, (self.tokens > tokens) | (self.loss > loss), -1)
        else:
            np.putmask(match, np.isinf(self.tokens), -1)
        kind = int(match.argmax())
        if match[kind] < 0:
            return None
        stack = self.stacks[kind]
        found = stack.pop()
        if not stack:
            self.tokens[kind] = np.inf
        self.size -= 1
        return found


def fill_sequence(pool: ExamplePool) -> list[Example]:
    """Take examples from the pool, which must not be empty, for one sequence."""
    limits = pool.limits
    tokens, loss, chosen = limits.tokens, limits.loss_tokens, []
    while tokens and pool.size and len(chosen) < limits.segments:
        example = pool.take(tokens, loss)
        if example is None:
            example = pool.take(tokens, loss, whole=False)
            # Tokens without loss come first in an example.
            room = min(tokens, example.tokens - example.loss + loss)
            if not room:
                pool.add(example)
                break
            example, rest = example.cut(room)
            pool.add(rest)
        chosen.append(example)
        tokens, loss = tokens - example.tokens, loss - example.loss
    length = limits.tokens - tokens
    if tokens:
        excess = length - (1 << length.bit_length() - 1)
        while excess:
            last = chosen.pop()
            if last.tokens > excess:
                kept, last = last.cut(last.tokens - excess)
                chosen.append(kept)
            pool.add(last)
            excess -= last.tokens
    return chosen


def _pack(broadcast: Broadcast, limits: Limits, end_id: int,
          lookahead: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        coder = TokenCoder(*broadcast.value)
        end = np.array([end_id], "<u4").tobytes()
        pool, made = ExamplePool(limits), TaskContext.get().partitionId() << 40

        def placed(chosen: Iterator[list[Example]]):
            nonlocal made
            rows = []
            for pieces in chosen:
                offset = 0
                for piece in pieces:
                    doc_id, ids = piece.key
                    rows.append((doc_id, piece.start, piece.tokens, zlib.crc32(ids[4 * piece.start:4 * piece.end]),
                                 len(ids) // 4, made, offset, piece.loss))
                    offset += piece.tokens
                made += 1
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                      ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                       "offset", "loss_tokens"])

        def fill(keep: int):
            while pool.size > keep:
                yield fill_sequence(pool)

        def admitted(example: Example):
            # What fills a sequence alone matches an empty one best.
            while example.tokens >= limits.tokens:
                full, rest = example.cut(limits.tokens)
                if full.loss > limits.loss_tokens:
                    break
                yield [full]
                example = rest
            if example.tokens:
                pool.add(example)

        for batch in batches:
            for part in text_slices(batch, "text"):
                full = []
                for doc_id, prompt, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "prompt", "text"))):
                    before = coder.encode(prompt) if prompt else b""
                    ids = before + coder.encode(text or "") + end
                    full += admitted(Example((doc_id, ids), 0, len(ids) // 4, len(before) // 4))
                yield from placed(full)
                if pool.size >= 2 * lookahead:
                    yield from placed(fill(lookahead))
        yield from placed(fill(0))
    return run


def pack_examples(examples: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text",
                  prompt_col: str | None = None, tokenizer_dir: str | None = None, end_id: int = END_ID,
                  lookahead: int = LOOKAHEAD) -> DataFrame:
    """Tokenise examples and give every piece of them a place in a sequence.

    An example is its prompt, which bears no loss, its text and ``end_id``. Null
    prompts and texts count as empty, so every row has at least one token; repeated
    rows are examples of their own, and an empty table gives no rows. Each task packs
    the rows it reads, without a shuffle, and a repeated task gives the same result.
    Returns per piece ``doc_id, start, length, ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` (unique,
    not consecutive), ``offset`` and ``loss_tokens``.
    """
    prompt = F.col(prompt_col) if prompt_col else F.lit(None)
    rows = examples.select(F.col(id_col).cast("long").alias("doc_id"), prompt.cast("string").alias("prompt"),
                           F.col(text_col).alias("text"))
    words = examples.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_dir))
    return rows.mapInArrow(_pack(words, limits, end_id, lookahead),
                           "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                           "sequence_id long, offset long, loss_tokens long")


def packed_examples(spark, folder: str) -> DataFrame:
    """Where each piece of each document lies when all documents are packed with little padding."""
    return pack_examples(spark.read.parquet(f"{folder}/documents.parquet"))
