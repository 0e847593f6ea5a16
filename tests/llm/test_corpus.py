import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sedimart.llm import (components, decontamination, fingerprints, html_text, language_model, ngram_join, packing,
                          passages, quality, toxicity, url_filter)

WORDS = "amber birch cedar dune ember fjord grove heath inlet knoll larch marsh north ocean pine quarry ridge".split()


def prose(seed, count):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(count))


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(100, 160)] + [(None, 1, 1), (101, None, None)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture
def labelled_docs(make_docs):
    # Made up for the test: bad texts shout, toxic ones hold an insult.
    return make_docs([(i, prose(i, 40) + (" vilewretch" if i % 2 else " !!$$ !!$$")) for i in range(100, 160)])


def test_components_join_chains_and_ignore_null_ends(spark):
    links = spark.createDataFrame([(9, 8), (8, 7), (7, 2), (5, 5), (4, 3), (4, 3), (None, 1)], "left long, right long")
    assert {tuple(r) for r in components.connected_components(links).collect()} == {
        (9, 2), (8, 2), (7, 2), (2, 2), (5, 5), (4, 3), (3, 3)}
    assert components.connected_components(links.limit(0)).count() == 0


def test_jaccard_components_equal_brute_force(make_docs):
    chosen, rows = random.Random(1), []
    for group in range(6):
        base = prose(group, 60).split()
        for _ in range(12):
            words = list(base)
            for _ in range(chosen.randrange(5)):
                words[chosen.randrange(60)] = "edit" + str(chosen.randrange(3))
            rows.append((len(rows), " ".join(words)))
    sets = {}
    for i, text in rows:
        w = text.split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)}
    label = {i: i for i in sets}
    for _ in rows:
        for a, b in itertools.combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    found = ngram_join.jaccard_components(make_docs(rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == label
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)


def test_jaccard_components_of_odd_rows(odd_docs):
    found = sorted(map(tuple, ngram_join.jaccard_components(odd_docs).collect()), key=str)
    assert (1, 0, 1) in found and (2, 0, 2) in found and (3, 0, 3) in found
    assert found.count((4, 1, 4)) == 2 and (5, 1, 4) in found and (7, 59_996, 6) in found
    assert (None, 1, None) in found
    assert ngram_join.jaccard_components(odd_docs.limit(0)).count() == 0


def test_best_fit_takes_the_fullest_bin_and_closes_it_first():
    bins = packing.BestFit(10, open_bins=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    bins = packing.BestFit(10, open_bins=2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_packed_ids_round_trip(odd_docs):
    from tokenizers import Tokenizer
    import os
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_best_fit(packing.token_pieces(odd_docs)).collect()
    texts = dict(odd_docs.select("doc_id", "text").collect())
    for doc_id in (1, 2, 3, 6, 8, None):
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4").tolist()
        assert ids == coder.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert all(r["length"] == 1024 for r in pieces[1:])
    for _, held in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        end = 0
        for r in held:
            assert r["offset"] == end
            end += r["length"]
        assert end <= 1024
    assert packing.pack_best_fit(packing.token_pieces(odd_docs.limit(0))).count() == 0


def test_long_white_space_is_encoded_like_short():
    coder = packing.TokenCoder(*packing.vocabulary())
    count = lambda text: len(coder.encode(text)) // 4
    for end in ("", "x", "\n\nfoo"):
        assert count("a" + " " * 1_000_000 + end) - count("a" + " " * 1_000 + end) == 999_000


def test_added_tokens_keep_their_ids(make_docs):
    from tokenizers import Tokenizer
    import os
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|><|endoftext|>b c", "a  <|endoftext|>\n b ",
             "<|endoftext|", "x <|ENDOFTEXT|> y"]
    for r in packing.token_pieces(make_docs(enumerate(texts))).collect():
        ids = np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        assert ids == coder.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [2]


def test_words_merge_alone_only_where_the_split_allows(odd_docs):
    with open(__import__("os").environ["TOKENIZER_DIR"] + "/" + packing.VOCABULARY, "rb") as lines:
        import base64
        words = packing.TokenCoder({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})
    for text in ("a  b", " a", "a ", "a \n b", "a\n\nb c", "it's 12 o'clock", "x\u00a0 y", "", " "):
        assert words.encode(text) == words._whole(text)


def test_contamination_by_window_and_share(spark, make_docs):
    item = " ".join(f"w{i}" for i in range(15))
    benchmark = spark.createDataFrame([(1, item), (2, "Short ITEM"), (3, None), (4, "--")], "item_id long, text string")
    docs = make_docs([(1, "x " + item.upper().replace(" ", ", ") + " y"), (2, " ".join(item.split()[:12])),
                      (3, "a short item!"), (4, None), (5, "short item " + "z " * 50), (5, "short item " + "z " * 50)])
    found = {tuple(r) for r in decontamination.contamination(docs, benchmark)
             .withColumn("items", F.array_join("items", ",")).collect()}
    assert found == {(1, 17, 15, "1", True), (2, 12, 0, "", False), (3, 3, 2, "2", True), (4, 0, 0, "", False),
                     (5, 52, 2, "2", False)}
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 5, 5]
    assert decontamination.contamination(docs, benchmark.limit(0)).filter("n_hit > 0").isEmpty()


def test_repeated_passage_is_cut_from_later_documents(make_docs, odd_docs):
    passage = prose(99, 55)
    docs = make_docs([(1, prose(1, 30) + " " + passage), (2, prose(2, 20) + " " + passage + " " + prose(3, 20)),
                      (3, prose(4, 60)), (4, None), (5, "")])
    texts = {r["doc_id"]: r for r in passages.without_repeats(docs).collect()}
    assert passage in texts[1]["text"] and texts[1]["removed_words"] == 0
    assert texts[2]["removed_words"] >= 32 and texts[2]["text"].startswith(prose(2, 20))
    assert texts[3]["text"] == prose(4, 60) and texts[4]["text"] is None and texts[5]["text"] == ""
    assert passages.without_repeats(odd_docs).count() == odd_docs.count()


def test_repeated_passage_goes_whole(make_docs):
    rows, left = [], {}
    for i in range(12):
        passage = prose(500 + i, 51 + 9 * i)
        rows += [(i, f"{prose(i, 30)} {passage} {prose(50 + i, 30)}"),
                 (100 + i, f"{prose(100 + i, 25)} {passage} {prose(150 + i, 25)}")]
        left[100 + i] = f"{prose(100 + i, 25)} {prose(150 + i, 25)}"
    # Lines are found from 32 words on, and a text that repeats itself keeps the first time.
    for i in range(12):
        line = prose(700 + i, 32 + i)
        rows += [(200 + i, f"{prose(200 + i, 40)}\n{line}\n{prose(250 + i, 40)}"),
                 (300 + i, f"{prose(300 + i, 40)}\n{line}\n{prose(350 + i, 40)}")]
        left[300 + i] = f"{prose(300 + i, 40)}\n{prose(350 + i, 40)}"
    rows.append((400, " ".join([prose(900, 40)] * 3)))
    left[400] = prose(900, 40)
    texts = {r["doc_id"]: r["text"] for r in passages.without_repeats(make_docs(rows)).collect()}
    assert {i: texts[i].split() for i, _ in rows} == {i: left.get(i, text).split() for i, text in rows}


def test_near_copies_of_a_template_are_all_found(make_docs):
    # Texts on one template are alike, but only each one's near copy is alike enough.
    rows = []
    for i in range(150):
        text = prose(1000, 100) + " " + prose(1100 + i, 15)
        rows += [(i, text + " first"), (1000 + i, text + " second")]
    spans = passages.repeated_passages(make_docs(rows)).collect()
    assert {r["doc_id"] for r in spans if (r["start"], r["end"]) == (0, 116)} == set(range(1000, 1150))


def test_fingerprints_follow_text(odd_docs):
    rows = fingerprints.edit_robustness(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[6]["fingerprint"] == by_id[7]["fingerprint"] and by_id[6]["near_next"] == 1
    assert by_id[1]["fingerprint"] == by_id[2]["fingerprint"] and by_id[7]["near_edited"] > 0.3
    assert fingerprints.edit_robustness(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("scores, label", [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_classifiers_separate_held_out_documents(labelled_docs, labels, odd_docs, scores, label):
    rows = scores(labelled_docs, labels).collect()
    held = [r for r in rows if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert held and all(r["held_out"] for r in held)
    assert all((r["score"] > 0.5) == bool(r["doc_id"] % 2) for r in held)
    assert all(0 <= r["score"] <= 1 for r in scores(odd_docs.union(labelled_docs), labels).collect())
    assert len({r["score"] for r in scores(odd_docs, labels.limit(0)).collect()}) == 1


def test_language_model_base_score_and_odd_rows(odd_docs):
    rows = language_model.language_model_scores(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["n_tokens"] == 1 and r["n_known"] == 1 for r in rows if r["doc_id"] in (1, 2, 3))
    assert all(r["score"] < 0 and r["base_score"] < 0 for r in rows)
    assert language_model.language_model_scores(odd_docs.limit(0)).count() == 0


def test_url_rules_and_parsing(spark):
    urls = ["http://EXAMPLE.com/en/a?b", "http://www.example.com/en/", "http://notexample.com", "x://a.net/es/#f",
            "no scheme", None, "http://a.org/en/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = sorted(url_filter.judged_urls(pages, F.lit("example words")).collect())
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [
        ("example.com", "/en/a", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("notexample.com", "", None), ("a.net", "/es/", "net/es/"), ("", "", None), ("", "", None), ("a.org", "/en/x", None)]
    assert [r["verdict"] for r in rows][:2] == ["block", "allow"]
    assert rows[0]["words"] == ["a"]  # names that stand in a rule are left out
    assert (rows[4]["verdict"], rows[4]["block_score"]) == ("allow", 0)
    assert url_filter.Segmenter({"cheap": 5, "pills": 5, "che": 1}).split("cheappills") == ("cheap", "pills")


@pytest.mark.parametrize("page, text", [
    ("<p>a<p hidden>b<p>c &amp; d", "a\n\nc & d"),
    ("<ul><li>one<li>two<ol start=3><li>x</ol></ul>after", "- one\n- two\n  3. x\n\nafter"),
    ("<table><tr><th>Name<th>N<tr><td>long name<td>1</table>z", "Name       N\nlong name  1\n\nz"),
    ("a<script>x<p></script><!-- c -->b", "ab"), ("", ""), (None, None), ("<td>lone", "lone"), ("3 < 4", "3 < 4"),
    ('<p title="a hidden gem" href="/x">a<p alt=\'display:none\'>b<p data-x=hidden>c', "a\n\nb\n\nc"),
    ('<p class=x HIDDEN>a<p hidden="">b<p style="color:red; Display : none">c<p style=visibility:hidden>d<p>e', "e"),
    ('<ol title="start=5"><li>a</ol>', "1. a"),
    ("<head><title>T</title><p>Hello", "Hello"), ("<head><meta x>\n<title>T</title>Hello", "Hello"),
    ("<p>a<table><td>b</p>c</table>", "a\n\nbc"),
    ("<table><tr><th colspan=2>a long heading<th>N<tr><td rowspan=2>x<td>y<td>1<tr><td>z<td>2</table>",
     "a long heading  N\nx  y  1\n   z  2"),
    ("<table><tr><td colspan=0>a<td rowspan=x>b</table>", "a  b"), ("a<p>b<!-- c <i>d</i> e", "a\n\nb"),
    ("<table>" + "<tr><td colspan=1000 rowspan=1000>x" * 3_000 + "</table>", "\n".join("x" * 3_000)),
    ("<table><td>" + "<b>x</i>" * 30_000 + "</table>", "x" * 30_000)])
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text
