"""Word hashing over Arrow text columns, vectorised over the UTF-8 bytes.

All separators used here are ASCII, so words can be found on the bytes. A word
is hashed as a polynomial in its bytes modulo 2**64, with A-Z counted as a-z.
Prefix sums give the hash of every word of a slice of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; a longer text is hashed alone.
SLICE_BYTES = 1 << 20

_ODD = 0xD6E8FEB86659FD93
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]

# Bytes inside a word when words are whatever stands between white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
# The same when words are runs of digits, letters and anything beyond ASCII.
LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def text_slices(batch: pa.RecordBatch, column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


@lru_cache(maxsize=2)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 2**64)
    tables = []
    for factor in (_BASE, inverse):
        table = np.full(size, factor, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _power_table(max(2 * SLICE_BYTES, 1 << int(size).bit_length()))


def _word_places(texts: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """The bytes of all texts, where each text begins, and where words begin and end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64), none, none
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    word = inside[data]
    before = np.empty(size, bool)
    before[0], before[1:] = False, word[:-1]
    before[offsets[offsets < size]] = False
    after = np.empty(size, bool)
    after[-1], after[:-1] = False, word[1:]
    after[offsets[offsets > 0] - 1] = False
    return data, offsets, np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1


def line_bounds(texts: pa.Array, inside: np.ndarray = SPACED) -> np.ndarray:
    """Word numbers, over all texts, at which a line or a text begins or ends."""
    data, offsets, starts, _ = _word_places(texts, inside)
    return np.unique(np.searchsorted(starts, np.concatenate([offsets, np.flatnonzero(data == 10)])))


def word_hashes(texts: pa.Array, inside: np.ndarray = SPACED,
                first: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text.

    ``inside`` says for each byte whether it belongs to a word. With ``first``,
    only so many bytes of each word are hashed. Returns the
    hashes in text order and, for text ``i``, its share ``bounds[i]:bounds[i+1]``.
    Null texts have no words.
    """
    data, offsets, starts, ends = _word_places(texts, inside)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    if first:
        ends = np.minimum(ends, starts + first)
    hashes = np.empty(len(starts), np.uint64)
    # The words of about SLICE_BYTES at a time, as every byte takes 24 here.
    blocks = np.append(np.flatnonzero(np.diff(starts // SLICE_BYTES, prepend=-1)), len(starts)).tolist()
    for i, j in zip(blocks, blocks[1:]):
        begin, end = int(starts[i]), int(ends[j - 1])
        powers, inverses = _powers(end - begin)
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(_VALUES[data[begin:end]] * powers[:end - begin], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - begin] - sums[starts[i:j] - begin]) * inverses[starts[i:j] - begin]
    return mix(hashes), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, across texts too."""
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled *= np.uint64(_ODD)
        rolled += words[k:k + len(rolled)]
    return mix(rolled)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted hashes.

    A text with fewer words, but not none, has its whole sequence as its one
    shingle; a text without words has none.
    """
    odd = np.uint64(_ODD)
    rolled = window_hashes(words, width)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            out.append(np.unique(rolled[start:end - width + 1]))
        elif end > start:
            whole = np.uint64(end - start)
            with np.errstate(over="ignore"):
                for word in words[start:end]:
                    whole = whole * odd + word
            out.append(mix(np.array([whole ^ odd])))
        else:
            out.append(rolled[:0])
    return out
