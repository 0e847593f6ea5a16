"""Exact n-gram Jaccard join: which texts share most of their word shingles.

The overlap of two documents is an entry of the product of the sparse
document-by-shingle incidence with its transpose. The product is never formed
whole. Bounds that follow from the set sizes alone discard documents and pairs
first, and what is left is accumulated in blocks:

1. Documents with the same shingle set are one class from here on.
2. Two sets that are similar enough share several of their smallest shingle
   hashes. Classes that share too few of them with anybody are alone.
3. Among the rest, shingles are ordered from rare to frequent. A linked pair
   shares a shingle within a short prefix of that order. The classes meeting
   in a prefix shingle form a block.
4. Every class of a block is compared with the block's most central class.
   That links large groups of near copies through few comparisons.
5. Only pairs that meet in a block and are still in different components are
   then compared with each other, if their sizes allow a link at all.

No candidate is dropped otherwise, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from sedimart.llm.components import connected_components
from sedimart.llm.hash_filter import hash_filter, passes
from sedimart.llm.storage import written
from sedimart.llm.text import mix, shingle_hashes, text_slices, word_hashes


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets."""
    salted = mix(shingles ^ np.uint64(0xA24BAED4963EE407))
    return shingles.sum(dtype=np.uint64).tobytes() + salted.sum(dtype=np.uint64).tobytes()


def _least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` shares with any set linked to it."""
    return -(-size * percent // 100)


def _spare(size: int) -> int:
    """Smallest hashes beyond the first that a linked pair must share too."""
    return size // 20


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = shingle_hashes(*word_hashes(part.column("text")), width)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([_set_key(s) for s in sets], pa.binary()),
                })
    return run


def _smallest(width: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        seen = set()
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, firsts = [], []
                for doc_id, found in zip(part.column("doc_id").to_pylist(),
                                         shingle_hashes(*word_hashes(part.column("text")), width)):
                    key = _set_key(found)
                    if len(found) and key not in seen:
                        seen.add(key)
                        size = len(found)
                        ids.append(doc_id)
                        firsts.append(found[:size - _least_overlap(size, percent) + 1 + _spare(size)])
                if ids:
                    yield pa.record_batch({
                        "doc_id": np.repeat(np.array(ids, np.int64), [len(f) for f in firsts]),
                        "shingle": np.concatenate(firsts).view(np.int64),
                    })
    return run


def _whole(width: int, wanted: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(passes(batch.column("doc_id").to_numpy(), wanted)))
            for part in text_slices(batch, "text"):
                sets = shingle_hashes(*word_hashes(part.column("text")), width)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                })
    return run


def _similar(overlap: Column, left: Column, right: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (left + right - overlap)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int = 80) -> DataFrame:
    """The ``left``, ``right`` pairs of sets (``doc_id``, ``shingles``) that are similar enough."""
    one = sets.select(F.col("doc_id").alias("left"), F.col("shingles").alias("ours"))
    two = sets.select(F.col("doc_id").alias("right"), F.col("shingles").alias("theirs"))
    overlap = F.size(F.array_intersect("ours", "theirs"))
    return (pairs.join(one, "left").join(two, "right")
            .filter(_similar(overlap, F.size("ours"), F.size("theirs"), percent))
            .select("left", "right"))


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or not, by similar shingle sets.

    Words stand between white space, with A-Z counted as a-z. Two documents
    link when their sets of distinct ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. A text with fewer words is
    one shingle; an empty or null text has none and links with nothing.

    Returns a row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id reachable. Ids are integers. Rows repeating an id are
    taken as one document, which should have one text; rows with a null id link with nothing and
    have a null component. Other columns of the input play no part.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    members = written(texts.mapInArrow(
        _sets(width), "doc_id long, n_shingles long, set_key binary"), "shingle-sets")
    filled = members.filter("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("class_id"))

    # Classes that share enough of their smallest hashes with another document.
    smallest = texts.filter("doc_id is not null").mapInArrow(
        _smallest(width, percent), "doc_id long, shingle long")
    shared = (smallest.groupBy("shingle")
              .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .filter("low < high").select("shingle"))
    met = smallest.join(shared, "shingle").groupBy("doc_id").agg(F.count("*").alias("met"))
    alive = written(filled.join(met, "doc_id")
             # As many as the smallest set that could be linked would share.
             .filter(F.col("met") > F.floor(F.ceil(F.col("n_shingles") * percent / 100) / 20))
             .select("set_key").distinct()
             .join(classes, "set_key").select(F.col("class_id").alias("doc_id")), "shared-documents")
    # The few others that pass the filter are compared like these, which changes no group.
    sets = texts.filter("doc_id is not null").mapInArrow(
        _whole(width, hash_filter(alive)), "doc_id long, shingles array<long>")
    if not filled.groupBy("doc_id").count().filter("count > 1").isEmpty():
        sets = sets.dropDuplicates(["doc_id"])
    sets = written(sets, "shared-sets")

    # Prefixes of the rare-to-frequent order, without shingles that nobody shares.
    incidence = sets.select("doc_id", F.size("shingles").cast("long").alias("n"),
                            F.explode("shingles").alias("shingle"))
    frequency = (incidence.groupBy("shingle").agg(F.count("*").alias("df")).filter("df > 1"))
    of_doc = Window.partitionBy("doc_id")
    prefix = written(
        incidence.join(frequency, "shingle")
        .withColumn("own", F.col("n") - F.count("*").over(of_doc))
        .withColumn("place", F.row_number().over(of_doc.orderBy("df", "shingle")))
        .filter(F.col("own") + F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
        .select("shingle", "doc_id", "n", "own", "place"), "prefixes")

    # Each block's most central class: the one with the smallest share of own shingles.
    centres = (prefix.groupBy("shingle")
               .agg(F.min(F.struct((F.col("own") / F.col("n")).alias("far"), "doc_id", "n")).alias("c"))
               .select("shingle", F.col("c.doc_id").alias("right"), F.col("c.n").alias("m")))
    fits = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    spokes = (prefix.join(centres, "shingle").filter(fits & (F.col("doc_id") != F.col("right")))
              .select(F.col("doc_id").alias("left"), "right").distinct())
    links = written(similar_pairs(spokes, sets, percent), "links")
    grouped = connected_components(links)

    # What a block still holds in several components, compared across them.
    placed = (prefix.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id"))
              .withColumn("rest", F.col("n") - F.col("own") - F.col("place") + 1))
    main = (placed.join(centres, (placed["shingle"] == centres["shingle"]) & (placed["doc_id"] == centres["right"]))
            .select(placed["shingle"], F.col("component").alias("main")))
    placed = placed.join(main, "shingle")
    unsettled = placed.filter("component != main").select("shingle").distinct()
    # The shared shingles that come before this one: a pair counts where it has none.
    placed = placed.join(unsettled, "shingle", "left_semi").withColumn(
        "before", F.collect_list("shingle").over(of_doc.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)))
    apart = placed.filter("component != main").select(
        "shingle", *(F.col(c).alias(f"x_{c}") for c in ("doc_id", "component", "n", "rest", "before")))
    # From the first shared shingle on, the overlap is at most what either prefix order has left.
    most = F.least("rest", "x_rest")
    possible = _similar(most, F.col("n"), F.col("x_n"), percent)
    once = (F.col("component") == F.col("main")) | (F.col("doc_id") < F.col("x_doc_id"))
    across = (placed.join(apart, (placed["shingle"] == apart["shingle"]) & possible & once
                          & (F.col("component") != F.col("x_component"))
                          & ~F.arrays_overlap("before", "x_before"))
              .select(F.least("doc_id", "x_doc_id").alias("left"),
                      F.greatest("doc_id", "x_doc_id").alias("right")))
    bridges = similar_pairs(across, sets, percent)
    final = connected_components(links.union(bridges)).withColumnRenamed("node", "class_id")

    copies = filled.join(classes, ["set_key", "n_shingles"]).select("doc_id", "class_id")
    reached = (copies.join(final, "class_id", "left")
               .groupBy("doc_id").agg(F.min(F.coalesce("component", "class_id")).alias("component")))
    return (members.join(reached, "doc_id", "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id")))


def one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those linked to a document of smaller id."""
    surplus = (jaccard_components(docs, id_col, text_col, width, percent)
               .filter(F.col("component_id") < F.col(id_col)).select(id_col).distinct())
    return docs.join(surplus, id_col, "left_anti").select(docs.columns)


def jaccard_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"))
