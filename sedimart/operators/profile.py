"""Profile the columns of each run's extracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sedimart.sources import schemas as S


def column_profile(feeds: dict[str, DataFrame], by: str = "run_id") -> DataFrame:
    """Rows, nulls, exact distinct values and the least and greatest value of every source column per run.

    Every row is unpivoted to one value per column. Equal values are counted first,
    partly before the shuffle, so the second step sees each value of a run once. Values
    compare in their own type (text by code point) and are returned as text.
    """
    return reduce(DataFrame.unionByName, (_profile(name, feed, by) for name, feed in feeds.items()))


def _profile(name: str, feed: DataFrame, by: str) -> DataFrame:
    landing = S.names(S.LANDING)
    columns = [f for f in feed.schema.fields if f.name not in landing]

    def cell(field):
        """A value as text, and as the number by which it compares unless it is text."""
        c, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, StringType):
            number = F.lit(None)
        elif isinstance(kind, NumericType):
            number = c
        else:
            # Times compare by the microseconds since 1970, without a time zone.
            number = (F.unix_micros(F.to_utc_timestamp(c.cast("timestamp"), F.current_timezone())))
        return F.struct(F.lit(field.name).alias("column_name"), number.cast("decimal(38,6)").alias("number"),
                        c.cast("string").alias("value"))

    values = (feed.select(by, F.explode(F.array(*map(cell, columns))).alias("cell")).select(by, "cell.*")
              .groupBy(by, "column_name", "number", "value").agg(F.count(F.lit(1)).alias("n")))
    ordered = F.when(F.col("value").isNotNull(), F.struct("number", "value"))
    return values.groupBy(by, "column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(ordered)["value"].alias("least"), F.max(ordered)["value"].alias("greatest"),
    ).select(F.lit(name).alias("table_name"), by, "column_name", "row_count", "null_count", "distinct_count",
             "least", "greatest")


# Expected-result SQL (DuckDB dialect).


def _column_sql(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, run_id, '{column}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count, "
            f"CAST(min({column}) AS VARCHAR) AS least, CAST(max({column}) AS VARCHAR) AS greatest "
            f"FROM {table} GROUP BY run_id")


EXTRACT_PROFILE_SQL = " UNION ALL ".join(
    _column_sql(table, column) for table, schema in (("customer_feed", S.CUSTOMER_SOURCE), ("order_feed", S.ORDER_SOURCE))
    for column in S.names(schema))
