"""Tell every task which hashes are wanted, in a broadcast of bounded size.

The hashes are marked in a Bloom filter. A few others pass it too, so what passes
has to be judged in full, or must do no harm. No wanted hash is ever missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from sedimart.llm.text import mix

# Bits per hash, while the filter is below its largest size of 2**LARGEST bits, 32 MB.
BITS_PER_HASH, SMALLEST, LARGEST = 16, 10, 28
_SALTS = mix(np.arange(1, 4, dtype=np.uint64))


def _places(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for salt in _SALTS:
        yield mix(hashes.view(np.uint64) ^ salt) >> np.uint64(64 - size)


def _marks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            places = np.concatenate(list(_places(batch.column(0).to_numpy(), size)))
            bits = np.uint64(1) << (places & np.uint64(63))
            yield pa.record_batch({"word": (places >> np.uint64(6)).astype(np.int32), "bits": bits.view(np.int64)})
    return run


def hash_filter(hashes: DataFrame) -> Broadcast:
    """A filter of the only column of ``hashes``, 64-bit integers without nulls.

    The frame is evaluated twice. Only the filter's bits reach Spark's driver.
    """
    size = min(max((BITS_PER_HASH * hashes.count()).bit_length(), SMALLEST), LARGEST)
    words = (hashes.mapInArrow(_marks(size), "word int, bits long")
             .groupBy("word").agg(F.bit_or("bits").alias("bits"))).toArrow()
    marked = np.zeros(1 << size - 6, "<i8")
    marked[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(marked.tobytes())


def passes(hashes: np.ndarray, wanted: Broadcast) -> np.ndarray:
    """Which of the hashes pass the filter."""
    marked = np.frombuffer(wanted.value, np.uint8)
    found = np.ones(len(hashes), bool)
    for place in _places(hashes, (8 * len(marked)).bit_length() - 1):
        found &= (marked[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found
