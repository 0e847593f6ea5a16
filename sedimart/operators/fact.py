"""Fact building and the sales mart.

Orders take the surrogate key of their customer's version that is current
when the run is processed; the mart counts a run's fact rows per delivery
date and the state of that current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sedimart.functions.keys import delivery_date
from sedimart.sources import schemas as S


def key_lookup(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Each order with the key of every current version of its customer.

    An order whose customer is null or unknown keeps one row with a null key,
    so the fact never has fewer rows than the orders. The join is a plain
    equi-join; adaptive execution splits the partition of a customer that
    owns a large share of the orders.
    """
    cur = dim.where(F.col("current")).select(F.col("id").alias("__cid"), "customer_sur_id")
    j = orders.join(cur, orders["customer_id"] == cur["__cid"], "left")
    return j.select(S.names(S.FACT))


def enrich(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with ``state_id`` of the current version holding their key.

    A key whose version has since been closed, or a null key, gets a null state.
    """
    cur = dim.where(F.col("current")).select(
        F.col("customer_sur_id").alias("__k"), "state_id")
    j = fact.join(cur, fact["customer_sur_id"] == cur["__k"], "left")
    return j.select("order_id", "customer_sur_id", "delivered_on", "state_id")


def count_by_date_state(rows: DataFrame, weight: str | None = None,
                        by: list[str] | None = None) -> DataFrame:
    """Rows (or summed ``weight``) per (deliver_date, state_id); nulls form groups."""
    by = by or []
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (rows.groupBy(*by, "deliver_date", "state_id")
            .agg(n.cast("long").alias("num_orders")))


def sales_mart(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Orders of one run per delivery date and current customer state.

    Orders are first counted per (customer, delivery date) — map-side, before
    any shuffle — so a customer owning a large share of the orders reaches
    the join as a handful of rows. Each count then meets the customer's
    current versions (the same version that gives the fact its key, keys
    being unique in the dimension) and is summed per (date, state). An order
    whose customer has two current versions counts twice, like its two fact
    rows; an order with no current customer counts under a null state.
    """
    per_customer = (orders.groupBy("customer_id", delivery_date("delivered_on").alias("deliver_date"))
                    .agg(F.count(F.lit(1)).alias("n")))
    cur = dim.where(F.col("current")).select(F.col("id").alias("__cid"), "state_id")
    j = per_customer.join(cur, per_customer["customer_id"] == cur["__cid"], "left")
    return count_by_date_state(j, weight="n")


def mart_from_fact(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The mart of stored fact rows, states looked up by surrogate key.

    Fact rows are counted per (key, delivery date) before the join.
    """
    per_key = (fact.groupBy("customer_sur_id", delivery_date("delivered_on").alias("deliver_date"))
               .agg(F.count(F.lit(1)).alias("n")))
    cur = dim.where(F.col("current")).select(F.col("customer_sur_id").alias("__k"), "state_id")
    j = per_key.join(cur, per_key["customer_sur_id"] == cur["__k"], "left")
    return count_by_date_state(j, weight="n")


def grouped_count(df: DataFrame, keys: list[str], name: str = "num_rows") -> DataFrame:
    """Rows per distinct key tuple, a null value forming its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(name))


# Expected-result SQL (DuckDB dialect).

GROUPED_COUNT_SQL = """
SELECT run_id, item_name, CAST(count(*) AS BIGINT) AS num_rows FROM order_feed GROUP BY run_id, item_name
"""

FIRST_RUN_ORDERS_SQL = """
SELECT order_id, customer_id, item_id, item_name, delivered_on, datetime_order_placed
FROM order_feed WHERE run_id = '2025-01-06-02-00'
"""


def _with_merged(select: str) -> str:
    from sedimart.operators.scd2 import MERGED_DIMENSION_SQL
    return f"WITH dim AS ({MERGED_DIMENSION_SQL}), o AS ({FIRST_RUN_ORDERS_SQL}) {select}"


FACT_KEY_LOOKUP_SQL = _with_merged("""
SELECT o.*, c.customer_sur_id FROM o LEFT JOIN dim c ON c."current" AND o.customer_id = c.id
""")

DIMENSION_ENRICH_SQL = _with_merged("""
, f AS (SELECT o.*, c.customer_sur_id FROM o LEFT JOIN dim c ON c."current" AND o.customer_id = c.id)
SELECT f.order_id, f.customer_sur_id, f.delivered_on, c.state_id
FROM f LEFT JOIN dim c ON c."current" AND f.customer_sur_id = c.customer_sur_id
""".replace("\n, f AS", ", f AS", 1))

SALES_MART_SQL = _with_merged("""
, f AS (SELECT o.*, c.customer_sur_id FROM o LEFT JOIN dim c ON c."current" AND o.customer_id = c.id),
e AS (SELECT f.delivered_on, c.state_id
      FROM f LEFT JOIN dim c ON c."current" AND f.customer_sur_id = c.customer_sur_id)
SELECT CAST(delivered_on AS DATE) AS deliver_date, state_id, CAST(count(*) AS BIGINT) AS num_orders
FROM e GROUP BY 1, 2
""")
