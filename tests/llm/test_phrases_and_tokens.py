"""Vector packing, token alignment and phrase mining against brute-force versions."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sedimart.llm import collocations as mining
from sedimart.llm import storage, token_alignment
from sedimart.llm.collocations import collocations
from sedimart.llm.token_alignment import align_tokens
from sedimart.llm.vector_packing import Example, ExamplePool, Limits, fill_sequence, pack_examples

SCHEMA = "doc_id long, text string, lang string, n long, hash string"

# Made up for the test: odd texts, some of them repeated.
TEXTS = [None, "", " ", "a", "The cat sat. The cat ran, the cat\tsat", "two  spaces and a ▁ mark", "\n\n\tx 中文 \U0001F600",
         "<|endoftext|> </s> <0x41>", "word " * 3000, "a" + " " * 70_000 + "b", *["the quick brown fox jumps over it"] * 9]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, text, "en" if i % 5 else None, 1, "x") for i, text in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def byte_coder():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_rebuild_every_text_within_all_limits(texts, byte_coder):
    limits = Limits(tokens=64, segments=3, loss_tokens=40)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pack_examples(texts, limits, prompt_col="hash").collect():
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert docs.keys() == set(range(len(TEXTS)))
    for doc_id, pieces in docs.items():
        ids = [byte_coder.encode(t or "", add_special_tokens=False).ids for t in ("x", TEXTS[doc_id])]
        ids = np.array([*ids[0], *ids[1], 0], "<u4")
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        length = sum(r.length for r in pieces)
        assert len(pieces) <= 3 and sum(r.loss_tokens for r in pieces) <= 40
        assert length == 64 or length & (length - 1) == 0


def test_scarce_room_goes_to_examples_that_need_it():
    pool = ExamplePool(Limits(tokens=10, segments=4, loss_tokens=5))
    for key, tokens, loss in (("long prompt", 6, 1), ("all loss", 4, 4), ("short", 1, 1)):
        pool.add(Example(key, 0, tokens, tokens - loss))
    assert {e.key for e in fill_sequence(pool)} == {"long prompt", "all loss"}
    assert pool.size == 1


def test_packing_and_mining_an_empty_table(texts):
    none = texts.limit(0)
    assert pack_examples(none).isEmpty() and align_tokens(none).isEmpty() and collocations(none, 1).isEmpty()


def _aligned_by_hand(rows, coder, pieces):
    marks = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in marks}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in marks)}
    piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
    found, counts = {}, Counter()
    for row, text in rows:
        found[row] = None
        sides = (coder.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or ""))
        tokens = ([bytes(letters[c] for c in coder.id_to_token(i)) for i in sides[0]],
                  [piece(pieces.id_to_piece(i)) for i in sides[1]])
        if not text or b"".join(tokens[1]) != b" " + text.encode():
            continue
        owner = [np.repeat(np.arange(len(t)), [len(x) for x in t]) for t in tokens]  # the token of every byte
        links = sorted(set(zip(*map(np.ndarray.tolist, owner))))
        ends = [set(np.cumsum([len(x) for x in t]).tolist()) for t in tokens]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(ids[i]) for i in dict.fromkeys(own[start:end].tolist()))
                                   for ids, own in zip(sides, owner)))
            start = end
        links = [(sides[0][i], sides[1][j]) for i, j in links]
        counts.update(links)
        found[row] = sides, groups, links
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for row, r in found.items():
        if r is None:
            yield row, 0, 0, 0, 0, 0, 0, ""
        else:
            (a, b), groups, links = r
            yield (row, len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
                   sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest())


def test_alignment_equals_overlap_of_bytes(texts, byte_coder):
    byte_coder.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = sorted(_aligned_by_hand(enumerate(TEXTS), byte_coder, pieces))
    byte_coder.encode_special_tokens = False
    assert sorted(map(tuple, align_tokens(texts).collect())) == expected


def test_alignment_stores_one_row_per_text(texts, monkeypatch):
    stored = {}

    def written(frame, purpose):
        stored[purpose] = storage.written(frame, purpose)
        return stored[purpose]

    monkeypatch.setattr(token_alignment, "written", written)
    align_tokens(texts)
    assert stored["aligned"].count() == len(TEXTS)


def _mined_by_hand(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for words in (re.findall("[^ \t]+", piece) for piece in re.split("[.,;:!?\n-\r]", lower)):
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if a >= f[p[i:i + k]]}
        scored = []
        for p in found.keys() - inner:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("least", [1, 3])
def test_phrases_equal_counting_them_all(texts, least):
    expected = sorted(_mined_by_hand([("en" if i % 5 else None, t) for i, t in enumerate(TEXTS)], least, 30))
    assert expected and sorted(map(tuple, collocations(texts, least, 30).collect())) == expected


def test_text_of_a_frequent_phrase_is_taken_once(spark, monkeypatch):
    # Made up for the test: chunks that all hold the same few phrases, counted in many batches.
    monkeypatch.setattr(mining, "_texts", lambda *args, make=mining._texts: made.append(make(*args)) or made[-1])
    made = []
    chunks = spark.createDataFrame([("en", f"a b c w{i}", 4, 1, i) for i in range(400)],
                                   "lang string, chunk string, own int, n long, place long").repartition(20).localCheckpoint()
    found = mining.frequent_phrases(chunks, 100)
    assert sorted(map(tuple, found.collect())) == sorted(
        ("en", phrase, phrase.count(" ") + 1, 400) for phrase in ("a", "b", "c", "a b", "b c", "a b c"))
    assert chunks.mapInArrow(made[0], "hash long, place long, lang string, phrase string").count() < 2 * 6
