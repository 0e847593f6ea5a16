"""Readers for the raw extracts and stored history, bound to fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimart.sources import schemas as S

CUSTOMER_FEED = "customer_feed"
ORDER_FEED = "order_feed"
DIM_CUSTOMER_BASE = "dim_customer_base"
MART_HISTORY = "mart_history"

_SCHEMAS = {
    CUSTOMER_FEED: S.CUSTOMER_FEED,
    ORDER_FEED: S.ORDER_FEED,
    DIM_CUSTOMER_BASE: S.DIMENSION,
    MART_HISTORY: S.StructType(S.SALES_MART.fields),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; known tables are bound to their schema."""
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    schema = _SCHEMAS.get(name)
    if schema is None:
        return df
    if name == MART_HISTORY:
        # Stored load times are kept as written (no time zone attached).
        return df.select([F.col(f.name) for f in schema.fields])
    return S.bind(df, schema)


def customer_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CUSTOMER_FEED)


def order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_FEED)


def dim_customer_base(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DIM_CUSTOMER_BASE)


def mart_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MART_HISTORY)


def customer_batch(feed: DataFrame, run_id: str) -> DataFrame:
    """One run's customer rows, as the six source columns, values untouched."""
    return feed.where(F.col("run_id") == F.lit(run_id)).select(S.names(S.CUSTOMER_SOURCE))


def order_batch(feed: DataFrame, run_id: str) -> DataFrame:
    """One run's order rows, as the six source columns, values untouched."""
    return feed.where(F.col("run_id") == F.lit(run_id)).select(S.names(S.ORDER_SOURCE))


def run_ids(*feeds: DataFrame, column: str = "run_id") -> list[str]:
    """Distinct non-null run ids of the feeds, ascending in string order.

    Only the distinct ids reach the driver: one per scheduled run.
    """
    ids = None
    for feed in feeds:
        part = feed.select(F.col(column).alias("run_id")).where(F.col("run_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return sorted(r.run_id for r in ids.distinct().collect())
