"""Find and remove documents that contain passages of a benchmark.

Every window of consecutive benchmark words is stored once, under its longest
word. Documents are scanned word by word against the broadcast table of those
words, and only where one is met is the window around it compared in full.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Everything in ASCII that is neither a digit nor a letter parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A larger benchmark is joined by shuffle instead of being sent to every executor.
BROADCAST_WINDOWS = 500_000

# Stands for the document itself among its words; no word holds a space.
_SELF = " "


def _words(text: Column) -> Column:
    """Words in order; the first and last entry may be empty."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATORS)


def benchmark_windows(benchmark: DataFrame, width: int = 13, item_col: str = "item_id",
                      text_col: str = "text") -> DataFrame:
    """Each distinct window of ``width`` item words with the items that hold it.

    An item of fewer words is one window, an item without words has none.
    ``anchor`` is the window's longest word and ``place`` its position there.
    """
    words = F.array_remove(_words(F.translate(F.col(text_col), UPPER, LOWER)), "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    window = F.col("window")
    longest = F.array_max(F.transform(window, lambda w, i: F.struct(F.length(w).alias("size"), w.alias("word"), i.alias("place"))))
    return (benchmark.select(F.col(item_col).cast("string").alias("item"), words.alias("words"))
            .filter(F.size("words") > 0)
            .select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start"), width).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .select("items", F.size(window).alias("length"), F.array_join(window, " ").alias("wanted"),
                    longest.alias("longest"))
            .select("items", "length", "wanted", F.lower("longest.word").alias("anchor"),
                    F.col("longest.place").alias("place")))


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, share: int = 20,
                  id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Count the words of each document that lie in a benchmark window.

    A document is ``contaminated`` if at least one in ``share`` of its words is
    hit. Returns a row per input row: id, ``n_words``, ``n_hit``, ``items``
    (sorted texts of the item ids met) and ``contaminated``. A null or empty
    text has no words, and an empty benchmark hits nothing. Items without an id
    hit words but are not listed.
    """
    windows = benchmark_windows(benchmark, width, item_col, item_text_col)
    marker = windows.sparkSession.range(1).select(
        F.array().cast("array<string>").alias("items"), F.lit(0).alias("length"), F.lit("").alias("wanted"),
        F.lit(_SELF).alias("anchor"), F.lit(0).alias("place"))
    wanted = windows.union(marker)
    if windows.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)

    words = F.col("words")
    empty = ((F.element_at(words, 1) == "").cast("long")
             + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("long"))
    scanned = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc"),
                           _words(F.col(text_col)).alias("words"))
               .select("row", "doc", "words", F.posexplode(F.concat(F.array(F.lit(_SELF)), words)).alias("at", "word")))
    start = F.col("at") - F.col("place")
    around = F.slice(words, F.greatest(start, F.lit(1)), F.col("length"))
    same = F.translate(F.array_join(around, " "), UPPER, LOWER) == F.col("wanted")
    met = (scanned.join(wanted, (F.lower("word") == F.col("anchor"))
                        & ((F.col("length") == 0) | ((start >= 1) & same)))
           .select("row", "doc", "items", start.alias("start"), (start + F.col("length")).alias("end"),
                   F.when(F.col("length") == 0, F.size(words) - empty).alias("n_words")))

    spans = F.array_sort(F.collect_set(F.when(F.col("end") > F.col("start"), F.struct("start", "end"))))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("reach")),
        lambda so_far, span: F.struct(
            (so_far["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], so_far["reach"]))).alias("hit"),
            F.greatest(so_far["reach"], span["end"]).alias("reach")),
        lambda so_far: so_far["hit"])
    return (met.groupBy("row", "doc")
            .agg(F.max("n_words").alias("n_words"), spans.alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select(F.col("doc").alias(id_col), "n_words", covered.alias("n_hit"), "items")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that are not contaminated; rows sharing an id stay or go together."""
    found = (contamination(docs, benchmark, id_col=id_col, **options)
             .filter("contaminated").select(id_col).distinct())
    return docs.join(found, id_col, "left_anti").select(docs.columns)


def benchmark_contamination(spark, folder: str) -> DataFrame:
    """Benchmark words found in each document of the documents table."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
