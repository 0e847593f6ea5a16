import tracemalloc

import pyarrow as pa

from sedimart.llm.text import word_hashes


def test_hashing_a_long_text_takes_little_memory():
    words = [f"{i}".rjust(50, "x") for i in range(400_000)] + ["y" * 3_000_000, "z"]
    text = pa.array([" ".join(words)])
    word_hashes(pa.array(["y" * 3_000_000]))
    tracemalloc.start()
    hashes, bounds = word_hashes(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bounds.tolist() == [0, len(words)] and peak < 10 * text.nbytes
    for i in (0, 20_559, 399_999, 400_000, 400_001):
        assert word_hashes(pa.array([words[i]]))[0] == hashes[i]
