"""Reports that count every order once, in its newest state.

An order is delivered again when its state changes: first in transit, then with its
delivery time. The newest row wins, and it meets the state that its customer has now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sedimart.functions.keys import delivery_date, elapsed_micros
from sedimart.operators.fact import count_by_date_state

HOUR = 3_600_000_000


def newest_orders(order_feed: DataFrame) -> DataFrame:
    """One row per non-null order id: the greatest ``landed_at``, then run, delivery time, customer, placing time.

    A null counts below any value. The greatest row is found by partial
    aggregation, so repeated deliveries of an order are combined before the shuffle.
    """
    newest = F.struct("landed_at", "run_id", "delivered_on", "customer_id", "datetime_order_placed")
    return (order_feed.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.max(newest).alias("newest")).select("order_id", "newest.*"))


def current_states(dim: DataFrame) -> DataFrame:
    """``id, state_id`` of each customer's current version; of several, the newest, then the greatest key."""
    version = F.struct("datetime_updated", "customer_sur_id", "state_id")
    return dim.where("current").groupBy("id").agg(F.max(version).alias("v")).select("id", "v.state_id")


def report_to_date(order_feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Orders per delivery date and current customer state; nulls form groups.

    Orders are counted per customer and day before they meet the customers.
    """
    counted = (newest_orders(order_feed)
               .groupBy("customer_id", delivery_date("delivered_on").alias("deliver_date"))
               .agg(F.count(F.lit(1)).alias("n")))
    states = current_states(dim)
    return count_by_date_state(counted.join(states, counted["customer_id"] == states["id"], "left"), weight="n")


def order_statistics(values: DataFrame, by: list[str], value: str, shares: dict[str, tuple[int, int]],
                     bucket: int = HOUR) -> DataFrame:
    """Exact order statistics per group: the least value that a share of the group does not exceed.

    ``shares`` names each statistic and gives its share as a fraction. ``value`` is a
    whole number of 0 or more, and nulls form groups. Counts per ``bucket`` of values tell which
    bucket holds the answer, and only that bucket's values are ranked, so no task has to
    sort a large group.
    """
    level = F.floor(F.col(value) / F.lit(bucket)).cast("long")
    counts = values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n")).withColumn("__bucket", level)
    group = Window.partitionBy(*by)
    buckets = (counts.groupBy(*by, "__bucket").agg(F.sum("n").alias("n"))
               .withColumn("upto", F.sum("n").over(group.orderBy("__bucket")))
               .withColumn("total", F.sum("n").over(group)))
    wanted = F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), ((F.col("total") * over + under - 1) / under).cast("long").alias("rank"))
        for name, (over, under) in shares.items()]))
    held = (buckets.withColumn("wanted", wanted)
            .where("wanted.rank <= upto AND wanted.rank > upto - n")
            .select(*by, "__bucket", "wanted.name", (F.col("wanted.rank") - F.col("upto") + F.col("n")).alias("rank")))
    c, h = counts.alias("c"), held.alias("h")
    same = F.col("c.__bucket") == F.col("h.__bucket")
    for key in by:
        same = same & F.col(f"c.{key}").eqNullSafe(F.col(f"h.{key}"))
    inside = c.join(h, same).select(*[f"c.{k}" for k in by], "name", "rank", value, "c.n")
    ranked = inside.withColumn("upto", F.sum("n").over(Window.partitionBy(*by, "name").orderBy(value)))
    return (ranked.where("upto >= rank").groupBy(*by)
            .agg(*[F.min(F.when(F.col("name") == name, F.col(value))).alias(name) for name in shares]))


def delivery_times(order_feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Per month placed and current customer state: orders, undelivered and impossible ones, hours to deliver.

    A delivery before its order is impossible and has no part in the median and the
    90th percentile. A day always has 24 hours.
    """
    orders, states = newest_orders(order_feed), current_states(dim)
    lag = elapsed_micros("datetime_order_placed", "delivered_on")
    by = ["placed_month", "state_id"]
    rows = (orders.join(states, orders["customer_id"] == states["id"], "left")
            .select(F.trunc(F.col("datetime_order_placed").cast("date"), "month").alias("placed_month"), "state_id",
                    F.col("delivered_on").isNull().alias("undelivered"), lag.alias("lag")))
    counts = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("num_orders"), F.count_if("undelivered").alias("undelivered"),
        F.count_if(F.col("lag") < 0).alias("impossible"))
    hours = order_statistics(rows.where("lag >= 0"), by, "lag", {"median": (1, 2), "p90": (9, 10)})
    o, h = counts.alias("o"), hours.alias("h")
    match = F.col("o.placed_month").eqNullSafe(F.col("h.placed_month")) & F.col("o.state_id").eqNullSafe(F.col("h.state_id"))

    def in_hours(name: str) -> Column:
        return (F.col(f"h.{name}") / F.lit(float(HOUR))).alias(f"{name}_hours")

    return o.join(h, match, "left").select("o.*", in_hours("median"), in_hours("p90"))


# Expected-result SQL (DuckDB dialect) over ``final_dimension``, the dimension after every run.

_NEWEST_ORDERS = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC NULLS LAST,
             run_id DESC NULLS LAST, delivered_on DESC NULLS LAST, customer_id DESC NULLS LAST,
             datetime_order_placed DESC NULLS LAST) AS rn
           FROM order_feed WHERE order_id IS NOT NULL),
c AS (SELECT id, state_id, row_number() OVER (PARTITION BY id ORDER BY datetime_updated DESC, customer_sur_id DESC) AS rn
      FROM final_dimension WHERE "current"),
j AS (SELECT o.*, c.state_id FROM o LEFT JOIN c ON o.customer_id = c.id AND c.rn = 1 WHERE o.rn = 1)
"""

ORDER_REPORT_TO_DATE_SQL = _NEWEST_ORDERS + """
SELECT CAST(delivered_on AS DATE) AS deliver_date, state_id, count(*) AS num_orders FROM j GROUP BY 1, 2
"""

DELIVERY_TIME_REPORT_SQL = _NEWEST_ORDERS + """
, l AS (SELECT *, epoch_us(delivered_on) - epoch_us(datetime_order_placed) AS lag FROM j)
SELECT CAST(date_trunc('month', datetime_order_placed) AS DATE) AS placed_month, state_id, count(*) AS num_orders,
       count(*) FILTER (WHERE delivered_on IS NULL) AS undelivered, count(*) FILTER (WHERE lag < 0) AS impossible,
       quantile_disc(lag, 0.5) FILTER (WHERE lag >= 0) / 3600000000.0 AS median_hours,
       quantile_disc(lag, 0.9) FILTER (WHERE lag >= 0) / 3600000000.0 AS p90_hours
FROM l GROUP BY 1, 2
"""
