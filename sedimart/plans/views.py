"""Newest-run selection and table inventories over run-partitioned tables.

"Newest" is the greatest run id in plain string order, which is time order
only for well-formed ``YYYY-MM-DD-HH-MM`` ids (see
:func:`sedimart.operators.reports.malformed_run_ids`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_partition(table: DataFrame, column: str = "partition") -> DataFrame:
    """Rows of the greatest run id; the maximum is a scalar subquery of the same scan."""
    newest = table.select(F.max(column)).scalar()
    return table.where(F.col(column) == newest)


def consumer_columns(gold: DataFrame) -> DataFrame:
    """Gold columns a consumer sees, under consumer names."""
    return gold.select("state_id", F.col("deliver_date").alias("delivery_date"), "num_orders")


def max_partition(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Greatest run id per table, in string order: ``{name: (df, run column)}``."""
    parts = [df.agg(F.max(col).alias("newest_run")).select(F.lit(name).alias("table_name"), "newest_run")
             for name, (df, col) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_partitions(table: DataFrame, column: str = "partition") -> DataFrame:
    """Distinct run ids with their row counts; ids stay text."""
    return (table.groupBy(F.col(column).cast("string").alias("partition"))
            .agg(F.count(F.lit(1)).cast("long").alias("num_rows")))


def stored_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and run partition; a partition without rows gives none."""
    parts = [list_partitions(df).select(F.lit(name).alias("table_name"), "partition",
                                        F.col("num_rows").alias("row_count")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def table_counts(named: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table or view, all counted in one union of aggregates."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("name"), "row_count") for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Expected-result SQL (DuckDB dialect) over the stored gold history.

PROJECT_RENAME_SQL = """
SELECT state_id, deliver_date AS delivery_date, num_orders FROM mart_history
"""

LATEST_PARTITION_SQL = """
SELECT * FROM mart_history WHERE "partition" = (SELECT max("partition") FROM mart_history)
"""

INTERFACE_VIEW_SQL = """
SELECT state_id, deliver_date AS delivery_date, num_orders FROM mart_history
WHERE "partition" = (SELECT max("partition") FROM mart_history)
"""

LIST_PARTITIONS_SQL = """
SELECT "partition", CAST(count(*) AS BIGINT) AS num_rows FROM mart_history GROUP BY "partition"
"""

MAX_PARTITION_SQL = """
SELECT 'customer_feed' AS table_name, max(run_id) AS newest_run FROM customer_feed
UNION ALL SELECT 'order_feed', max(run_id) FROM order_feed
UNION ALL SELECT 'dim_customer_base', max("partition") FROM dim_customer_base
UNION ALL SELECT 'mart_history', max("partition") FROM mart_history
"""

TABLE_COUNTS_SQL = """
SELECT 'interface_view' AS name, CAST(count(*) AS BIGINT) AS row_count FROM mart_history
  WHERE "partition" = (SELECT max("partition") FROM mart_history)
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer_base
UNION ALL SELECT 'dim_customer_current', count(*) FROM dim_customer_base WHERE "current"
UNION ALL SELECT 'order_feed', count(*) FROM order_feed
"""
