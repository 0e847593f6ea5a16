"""Declarative data-quality rules evaluated as Spark aggregates.

A suite is a list of ``(rule, column)`` pairs for one dataset. Rules carry no
tolerance: one offending row fails them, and an empty input passes.

- ``not_null``: missing and unexpected are both the null rows.
- ``unique``: missing is the null rows; unexpected is every row whose
  non-null value occurs more than once (nulls are never repeats).

All not-null rules of a dataset share one aggregation pass; each unique rule
needs its own shuffle on the column, with map-side partial counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"

RESULT_COLUMNS = ["dataset", "rule", "column_name", "element_count", "missing_count",
                  "unexpected_count", "success"]


class QualityGateFailed(RuntimeError):
    """Raised after all results are stored when a dataset failed its suite."""


@dataclass(frozen=True)
class Rule:
    rule: str
    column: str

    def __post_init__(self):
        if self.rule not in (NOT_NULL, UNIQUE):
            raise ValueError(f"unknown rule {self.rule!r}")


def _lit_counts(df: DataFrame, by: list[str], rows, missing, unexpected, rule: Rule,
                dataset: str) -> DataFrame:
    return df.select(
        *by,
        F.lit(dataset).alias("dataset"), F.lit(rule.rule).alias("rule"),
        F.lit(rule.column).alias("column_name"),
        F.coalesce(rows, F.lit(0)).cast("long").alias("element_count"),
        F.coalesce(missing, F.lit(0)).cast("long").alias("missing_count"),
        F.coalesce(unexpected, F.lit(0)).cast("long").alias("unexpected_count"),
    ).withColumn("success", F.col("unexpected_count") == 0)


def not_null_counts(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Per group: rows, null rows (missing = unexpected), success."""
    by = by or []
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                              F.count_if(F.col(column).isNull()).alias("nulls"))
    return _lit_counts(agg, by, F.col("n"), F.col("nulls"), F.col("nulls"),
                       Rule(NOT_NULL, column), "")


def unique_counts(df: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Per group: rows, null rows, rows whose non-null value repeats, success."""
    by = by or []
    # Most values occur once. Counted before the shuffle too, a task would hold all of its own in memory.
    per_value = df.select(*by, column).repartition(*by, column).groupBy(*by, column).agg(F.count(F.lit(1)).alias("n"))
    v = F.col(column)
    agg = per_value.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(v.isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(v.isNotNull() & (F.col("n") > 1), F.col("n"))).alias("repeats"))
    return _lit_counts(agg, by, F.col("n"), F.col("nulls"), F.col("repeats"),
                       Rule(UNIQUE, column), "")


def evaluate_suite(df: DataFrame, dataset: str, rules: list[Rule],
                   by: list[str] | None = None) -> DataFrame:
    """Results of every rule of one dataset's suite, one row per rule (and group)."""
    by = by or []
    parts = []
    nn = [r for r in rules if r.rule == NOT_NULL]
    if nn:
        aggs = [F.count(F.lit(1)).alias("__n")]
        aggs += [F.count_if(F.col(r.column).isNull()).alias(f"__null_{i}") for i, r in enumerate(nn)]
        agg = df.groupBy(*by).agg(*aggs)
        for i, r in enumerate(nn):
            parts.append(_lit_counts(agg, by, F.col("__n"), F.col(f"__null_{i}"),
                                     F.col(f"__null_{i}"), r, dataset))
    for r in rules:
        if r.rule == UNIQUE:
            parts.append(unique_counts(df, r.column, by).withColumn("dataset", F.lit(dataset)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*by, *RESULT_COLUMNS)


def verdicts(results: DataFrame) -> DataFrame:
    """One row per dataset: success when all its rules passed."""
    return results.groupBy("dataset").agg(F.bool_and("success").alias("success"))


def gate(results: DataFrame) -> list:
    """Reduce stored results to verdicts; raise naming a failed dataset.

    Only the per-dataset verdict rows (one per dataset) reach the driver.
    """
    rows = sorted(verdicts(results).collect(), key=lambda r: r.dataset)
    failed = [r.dataset for r in rows if not r.success]
    if failed:
        raise QualityGateFailed(f"quality suite failed for dataset {failed[0]!r}"
                                + (f" (and {', '.join(failed[1:])})" if failed[1:] else ""))
    return rows


def summary(results: DataFrame) -> DataFrame:
    """Stored results by (run_id, dataset).

    A result stored more than once for the same run, dataset, rule and column
    counts once, the latest ``validated_at`` winning.
    """
    latest = (results.groupBy("run_id", "dataset", "rule", "column_name")
              .agg(F.max_by(F.struct("success", "unexpected_count"), "validated_at").alias("r")))
    return latest.groupBy("run_id", "dataset").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(~F.col("r.success")).alias("failed"),
        F.bool_and("r.success").alias("success"),
        F.coalesce(F.sum("r.unexpected_count"), F.lit(0)).cast("long").alias("unexpected_total"))


def peek(results: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` stored results in a repeatable order (a top-n report)."""
    return results.orderBy("run_id", "dataset", "rule", "column_name").limit(n)


def stamp_results(spark: SparkSession, results: DataFrame, run_id: str, layer: str) -> DataFrame:
    """Attach run id, layer and evaluation time to evaluated results."""
    return results.select(
        F.lit(run_id).alias("run_id"), F.lit(layer).alias("layer"), *RESULT_COLUMNS,
        F.current_timestamp().alias("validated_at"))


# Expected-result SQL (DuckDB dialect) for the per-run rules over the extracts.

EXPECT_NOT_NULL_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS element_count,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS missing_count,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS unexpected_count,
       count(*) FILTER (WHERE id IS NULL) = 0 AS success
FROM customer_feed GROUP BY run_id
"""

EXPECT_UNIQUE_SQL = """
WITH per AS (SELECT run_id, order_id, count(*) AS n FROM order_feed GROUP BY run_id, order_id)
SELECT run_id, CAST(sum(n) AS BIGINT) AS element_count,
       CAST(coalesce(sum(n) FILTER (WHERE order_id IS NULL), 0) AS BIGINT) AS missing_count,
       CAST(coalesce(sum(n) FILTER (WHERE order_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS unexpected_count,
       coalesce(sum(n) FILTER (WHERE order_id IS NOT NULL AND n > 1), 0) = 0 AS success
FROM per GROUP BY run_id
"""
