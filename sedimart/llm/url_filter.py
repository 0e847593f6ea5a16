"""Allow or block URLs by rules, and by the words in their names otherwise.

Host and path names are often words written together. A Viterbi search splits
them into the likeliest words of a unigram lexicon, and a multinomial naive
Bayes model, learned from the URLs that the rules decide, scores the words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from sedimart.llm.storage import written

# Host and path of a rule with its verdict. The longest fitting rule decides.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# A word of the lexicon makes up at least this share of all words, which bounds
# the lexicon to a million words.
LEAST_SHARE = 1e-6
LONGEST_WORD = 24
NUMBER = "0"
_NAME = re.compile(r"\d+|[^\W\d_]+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null URL and for one without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule for the host or a parent domain and a path prefix, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        domain, _, prefix = text.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + prefix))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


class Segmenter:
    """Split a name into the likeliest sequence of lexicon words."""

    def __init__(self, counts: dict[str, int], ignored: frozenset[str] = frozenset()):
        self.ignored = ignored
        total = sum(counts.values()) + 1
        self.costs = {word: math.log(total / count) for word, count in counts.items()}
        self.unknown = math.log(total) + 5
        self.split = lru_cache(maxsize=100_000)(self._split)

    def _split(self, name: str) -> tuple[str, ...]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min((best[start][0] + self.costs.get(
                name[start:end], self.unknown if end - start == 1 else math.inf), start)
                for start in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return tuple(reversed(words))

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of host and path, without ignored names; they are kept apart by a mark, numbers are one token."""
        found = []
        for mark, text in (("@", host), ("/", path.lower())):
            for name in _NAME.findall(text):
                if name in self.ignored:
                    continue
                found += [mark + w for w in ((NUMBER,) if name.isdecimal() else self.split(name))]
        return found


def _tokenise(lexicon: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        segmenter = Segmenter(*lexicon.value)
        for batch in batches:
            tokens = [segmenter.tokens(h, p) for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            yield pa.record_batch({"verdict": batch["verdict"], "tokens": pa.array(tokens, pa.list_(pa.string()))})
    return run


def _judge(lexicon: Broadcast, model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        segmenter = Segmenter(*lexicon.value)
        weights = model.value
        for batch in batches:
            scores, words = [], []
            for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist()):
                tokens = segmenter.tokens(host, path)
                scores.append(sum((weights.get(t, 0.0) for t in tokens), 0.0))
                words.append([t[1:] for t in tokens])
            batch = batch.append_column("block_score", pa.array(scores, pa.float64()))
            yield batch.append_column("words", pa.array(words, pa.list_(pa.string())))
    return run


def judged_urls(pages: DataFrame, lexicon_text: Column, id_col: str = "page_id", url_col: str = "url",
                rules=RULES) -> DataFrame:
    """The verdict on every URL.

    ``lexicon_text`` is a text column of ``pages`` whose word counts become the
    lexicon. ``block_score`` is the model's log odds for blocking; it decides
    where no rule fits. Both verdicts are equally likely beforehand, as the share of
    URLs that rules block says nothing about the others, and a URL without host or
    known words is allowed. Names that stand in a rule play no part in it.

    Returns a row per input row with the id, ``host``, ``path``, ``rule``,
    ``verdict``, ``block_score`` and ``words``.
    """
    context = pages.sparkSession.sparkContext
    words = F.explode(F.split(F.lower(lexicon_text), r"[^\p{L}]+")).alias("word")
    counted = written(pages.select(words).filter("word != ''").groupBy("word").count(), "word-counts")
    total = counted.agg(F.sum("count")).first()[0] or 0
    known = {r["word"]: r["count"] for r in counted.filter(
        (F.col("count") >= LEAST_SHARE * total) & (F.length("word") <= LONGEST_WORD)).collect()}
    # The rules gave the verdicts to learn from, so their own names would only repeat them.
    named = frozenset(name for text, _ in rules for name in _NAME.findall(text.lower()))
    lexicon = context.broadcast((known, named))

    host, path = host_and_path(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.withColumns({"rule": rule, "verdict": verdict})
    # The tokens are lexicon words and single letters, so their counts are bounded too.
    seen = (parsed.filter("verdict is not null").select("host", "path", "verdict")
            .mapInArrow(_tokenise(lexicon), "verdict string, tokens array<string>"))
    blocked, allowed = {}, {}
    for row in (seen.select("verdict", F.explode("tokens").alias("token"))
                .groupBy("token").pivot("verdict", ["block", "allow"]).count().fillna(0).collect()):
        blocked[row["token"]], allowed[row["token"]] = row["block"], row["allow"]
    sizes = [sum(c.values()) + len(blocked) + 1 for c in (blocked, allowed)]
    weights = {t: math.log((blocked[t] + 1) / sizes[0]) - math.log((allowed[t] + 1) / sizes[1]) for t in blocked}
    kind = parsed.schema["page_id"].dataType.simpleString()
    return (parsed.mapInArrow(_judge(lexicon, context.broadcast(weights)),
                              f"page_id {kind}, host string, path string, rule string, verdict string, "
                              "block_score double, words array<string>")
            .withColumn("verdict", F.coalesce("verdict", F.when(F.col("block_score") > 0, "block").otherwise("allow")))
            .withColumnRenamed("page_id", id_col))


def page_verdicts(spark, folder: str) -> DataFrame:
    """Verdicts on the URLs of the pages table, with the words of all pages as the lexicon."""
    text = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return judged_urls(spark.read.parquet(f"{folder}/pages.parquet"), text)
