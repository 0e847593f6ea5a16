"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sedimart.llm.storage import written


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Every linked node with the smallest node it can reach.

    Each round gives a node the smallest label among its neighbours and then
    the label of that label, so labels travel twice as far each time. Only
    counts reach Spark's driver. Returns ``node`` and ``component``; an empty
    link table gives an empty result, links to oneself and repeated links are
    allowed, links with a null end are ignored.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    both = written(ends.union(ends.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        step = (labels.join(near, "node")
                .select("node", F.col("component").alias("old"),
                        F.least("component", "near").alias("component")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = written(step.join(jump, "component", "left")
                        .select("node", "old", F.least("component", "further").alias("component")),
                        "labels")
        labels = moved.select("node", "component")
        if moved.filter("old != component").isEmpty():
            return labels
