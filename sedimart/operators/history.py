"""The customer dimension after every run, computed in one set-based pass.

Replaying weekly customer batches one merge at a time rewrites the whole
dimension once per run. For reporting across all runs this module computes
the same result with a single shuffle on the customer id, because the merge
rules act on each id independently and reduce to a running maximum:

* A batch is applied or skipped on its own content alone (null ids, null
  update times, repeated ids), so the applied runs are known up front.
* Within an id, let ``M`` be the greatest update time among its current
  rows. Every applied batch row ``s`` (at most one per run) compares with the
  ``M`` left by the runs before it: no ``M`` makes a new id, a later time a
  new version, an equal time an in-place overwrite, an earlier time a stale
  row. Afterwards ``M`` is ``max(M, s.datetime_updated)`` in every case, so
  ``M`` before each row is a window maximum over the id's earlier rows.
* New versions have strictly increasing times, so the version that closes a
  row is the first new version after it, again a window aggregate.

From the labelled timeline we derive the final dimension, per-run
statistics, stale rows, and *segments*: the runs during which each version,
with given attributes, is current. A fact for run ``R`` joins orders to the
segments covering ``R``, which is the dimension as it stood after ``R``
without materialising one snapshot per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sedimart.functions.keys import delivery_date, far_future, surrogate_key
from sedimart.operators.scd2 import batch_quality
from sedimart.sources import schemas as S

NEW_ID, NEW_VERSION, OVERWRITE, STALE, BASE = "new_id", "new_version", "overwrite", "stale", "base"


def run_verdicts(feed: DataFrame) -> DataFrame:
    """Per customer run: batch size, defect counts, whether it is applied, and why not."""
    q = batch_quality(feed, by=["run_id"])
    applied = (F.col("null_ids") == 0) & (F.col("null_updated") == 0) & (F.col("repeated_id_rows") == 0)
    reason = F.concat_ws(",", F.array_compact(F.array(
        F.when(F.col("null_ids") > 0, F.lit("null_id")),
        F.when(F.col("null_updated") > 0, F.lit("null_updated")),
        F.when(F.col("repeated_id_rows") > 0, F.lit("repeated_id")))))
    return q.select("run_id", F.col("rows").alias("batch_rows"), "null_ids", "null_updated",
                    "repeated_id_rows", applied.alias("applied"),
                    F.when(~applied, reason).alias("reason"))


def timeline(feed: DataFrame, dim: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Current base rows and applied batch rows, labelled, one shuffle on ``id``.

    Columns: origin, kind, id, customer_sur_id (the version key), attributes,
    datetime_updated, valid_from, run_id (null for base rows), base_partition,
    prev_max (``M`` before the row), next_new_run / next_new_ts (the first later new version), next_writer_run
    (the next run that sets the attributes of the same version).
    """
    verdicts = verdicts if verdicts is not None else run_verdicts(feed)
    # One row per run: bounded by the number of scheduled runs, safe to broadcast.
    applied = F.broadcast(verdicts.where("applied").select("run_id"))
    attrs = ["first_name", "last_name", "state_id", "datetime_created"]
    events = (feed.join(applied, "run_id", "left_semi")
              .select(F.lit("event").alias("origin"), "id",
                      surrogate_key("id", "datetime_updated").alias("customer_sur_id"),
                      *attrs, "datetime_updated", F.col("datetime_updated").alias("valid_from"),
                      "run_id", F.lit(None).cast("string").alias("base_partition")))
    base = (dim.where(F.col("current"))
            .select(F.lit(BASE).alias("origin"), "id", "customer_sur_id", *attrs, "datetime_updated",
                    "valid_from", F.lit(None).cast("string").alias("run_id"),
                    F.col("partition").alias("base_partition")))
    u = base.unionByName(events)
    by_id = Window.partitionBy("id")
    ordered = by_id.orderBy(F.asc_nulls_first("run_id"))
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    ts = F.col("datetime_updated")
    u = u.withColumn("prev_max", F.max(ts).over(before))
    kind = (F.when(F.col("origin") == BASE, F.lit(BASE))
            .when(F.col("prev_max").isNull(), F.lit(NEW_ID))
            .when(ts > F.col("prev_max"), F.lit(NEW_VERSION))
            .when(ts == F.col("prev_max"), F.lit(OVERWRITE))
            .otherwise(F.lit(STALE)))
    u = u.withColumn("kind", kind)
    is_new = F.col("kind").isin(NEW_ID, NEW_VERSION)
    # Stale rows write nothing, so they are kept apart within a version.
    per_key = (Window.partitionBy("id", "customer_sur_id", F.col("kind") == STALE)
               .orderBy(F.asc_nulls_first("run_id")))
    return u.withColumns({
        "next_writer_run": F.lead("run_id").over(per_key),
        "next_new_run": F.min(F.when(is_new, F.col("run_id"))).over(after),
        "next_new_ts": F.min(F.when(is_new, ts)).over(after),
    })


def writers(tl: DataFrame) -> DataFrame:
    """Rows that set a version's attributes, with the run the next write or close happens."""
    return tl.where(F.col("kind") != STALE)


def segments(tl: DataFrame) -> DataFrame:
    """Per version and attribute state: the runs ``[seg_from, seg_to)`` it is current.

    A null ``seg_from`` means current from before the first run; a null
    ``seg_to`` means still current after the last.
    """
    return writers(tl).select(
        "id", "customer_sur_id", "state_id",
        F.col("run_id").alias("seg_from"),
        F.coalesce("next_writer_run", "next_new_run").alias("seg_to"))


def known_states(tl: DataFrame) -> DataFrame:
    """Per customer, when it has a state: the runs ``[known_from, known_to)`` and the ``state_id``.

    Of several current versions the newest counts, then the one with the greatest key.
    A run in ``[asked_from, known_to)`` finds this state at once or, before
    ``known_from``, as the next one known. These ranges do not overlap and leave no gap.
    """
    by_run = Window.partitionBy("id").orderBy(F.asc_nulls_first("run_id"))
    version = F.struct("datetime_updated", "customer_sur_id")
    leading = (writers(tl).withColumn("leads", version.eqNullSafe(F.max(version).over(by_run))).where("leads")
               .groupBy("id", "run_id").agg(F.max("state_id").alias("state_id")))
    return (leading.withColumn("known_to", F.lead("run_id").over(by_run)).where(F.col("state_id").isNotNull())
            .select("id", "state_id", F.lag("known_to").over(by_run).alias("asked_from"),
                    F.col("run_id").alias("known_from"), "known_to"))


def versions(tl: DataFrame) -> DataFrame:
    """Every version that was current before the first run or written by one, as the last run left it.

    Each version's last writer gives its attributes; the first new version
    after it closes it (``datetime_updated`` and ``valid_to`` set to the new
    time). ``partition`` is the run that last wrote the row, or its stored
    value if no run touched it.
    """
    last = writers(tl).where(F.col("next_writer_run").isNull())
    closed_at = F.col("next_new_ts")
    return last.select(
        "id", "customer_sur_id", "first_name", "last_name", "state_id", "datetime_created",
        F.coalesce(closed_at, F.col("datetime_updated")).alias("datetime_updated"),
        closed_at.isNull().alias("current"),
        "valid_from",
        F.coalesce(closed_at, far_future()).alias("valid_to"),
        F.coalesce("next_new_run", "run_id", "base_partition").alias("partition"))


def delivered_keys(tl: DataFrame) -> DataFrame:
    """Version keys that the runs write, each with the first run to do so."""
    return (writers(tl).where(F.col("origin") == "event")
            .groupBy("customer_sur_id").agg(F.min("run_id").alias("run_id")))


def snapshots(tl: DataFrame, runs: list[str]) -> DataFrame:
    """The current versions after each of ``runs``, with the values they held then.

    A version repeats for every run during which it stays as it is, so its row is
    copied once per such run; nothing is merged or joined.
    """
    until = F.coalesce("next_writer_run", "next_new_run")
    held = F.filter(F.array(*map(F.lit, runs)).cast("array<string>"), lambda run: (
        (F.col("run_id").isNull() | (run >= F.col("run_id"))) & (until.isNull() | (run < until))))
    return writers(tl).select(
        F.explode(held).alias("run_id"), "id", "customer_sur_id", "first_name", "last_name", "state_id",
        "datetime_created", "valid_from")


def rebuilt_dimension(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """The dimension with every version in source time order, however late it was delivered.

    An id and a version time make one version. Its values come from the last run
    that delivered it, else from the stored row (of several, the one with the
    greatest key). Each version ends where the next begins, and the last is current.
    Batches that a merge would reject take no part.
    """
    applied = F.broadcast(run_verdicts(feed).where("applied").select("run_id"))  # one row per run
    values = ["first_name", "last_name", "state_id", "datetime_created"]
    delivered = feed.join(applied, "run_id", "left_semi").select(
        "id", F.col("datetime_updated").alias("valid_from"), F.struct(
            F.lit(True).alias("delivered"), F.col("run_id").alias("partition"), F.lit("").alias("key"), *values).alias("v"))
    stored = dim.select(
        "id", "valid_from", F.struct(F.lit(False).alias("delivered"), F.lit("").alias("partition"),
                                     F.col("customer_sur_id").alias("key"), *values).alias("v"),
        F.col("partition").alias("stored_partition"))
    newest = (delivered.withColumn("stored_partition", F.lit(None).cast("string")).unionByName(stored)
              .groupBy("id", "valid_from")
              .agg(F.max_by(F.struct("v", "stored_partition"), F.struct("v.delivered", "v.partition", "v.key")).alias("r")))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    rows = newest.select("id", "valid_from", "r.v.*", "r.stored_partition", following.alias("next_from"))
    current = F.col("next_from").isNull()
    return rows.select(
        "id", surrogate_key("id", "valid_from").alias("customer_sur_id"), *values,
        F.coalesce("next_from", "valid_from").alias("datetime_updated"), current.alias("current"), "valid_from",
        F.coalesce("next_from", far_future()).alias("valid_to"),
        F.when(F.col("delivered"), F.col("partition")).otherwise(F.col("stored_partition")).alias("partition"))


def final_dimension(feed: DataFrame, dim: DataFrame, tl: DataFrame | None = None) -> DataFrame:
    """The dimension after every customer run, rejected batches skipped.

    Closed base rows pass through, unless a run brings their version key back:
    the merge then overwrites them.
    """
    tl = tl if tl is not None else timeline(feed, dim)
    untouched = (dim.where(~F.col("current")).join(delivered_keys(tl), "customer_sur_id", "left_anti")
                 .select(S.names(S.DIMENSION)))
    return untouched.unionByName(versions(tl))


def dimension_as_of(dim: DataFrame, instant: str) -> DataFrame:
    """Versions valid at ``instant`` (half-open ``[valid_from, valid_to)``)."""
    t = F.lit(instant).cast("timestamp_ntz")
    return (dim.where((F.col("valid_from") <= t) & (t < F.col("valid_to")))
            .select("id", "customer_sur_id", "first_name", "last_name", "state_id",
                    "valid_from", "valid_to"))


def run_stats(feed: DataFrame, dim: DataFrame, tl: DataFrame | None = None) -> DataFrame:
    """Per customer run: applied or skipped, and how its rows were treated."""
    verdicts = run_verdicts(feed)
    tl = tl if tl is not None else timeline(feed, dim, verdicts)
    ev = tl.where(F.col("origin") == "event")
    kinds = ev.groupBy("run_id").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in (NEW_ID, NEW_VERSION, OVERWRITE, STALE)])
    closed = (writers(tl).where(F.col("next_writer_run").isNull() & F.col("next_new_run").isNotNull())
              .groupBy(F.col("next_new_run").alias("run_id")).agg(F.count(F.lit(1)).alias("closed")))
    out = verdicts.join(kinds, "run_id", "left").join(closed, "run_id", "left")
    zero = F.lit(0).cast("long")

    def n(c):
        return F.when(F.col("applied"), F.coalesce(F.col(c).cast("long"), zero)).otherwise(zero)

    return out.select("run_id", "applied", F.col("batch_rows").cast("long"),
                      n(NEW_ID).alias("new_ids"), n(NEW_VERSION).alias("new_versions"),
                      n("closed").alias("closed"), n(OVERWRITE).alias("overwritten"),
                      n(STALE).alias("stale"))


def stale_rows(feed: DataFrame, dim: DataFrame) -> DataFrame:
    """Applied batch rows older than the newest current version of their id.

    Where an id has two current versions, a row between their times, or as old
    as the older one, is stale too: the merge ignores it.
    """
    return timeline(feed, dim).where(F.col("kind") == STALE).select(
        "run_id", "id", "datetime_updated", F.col("prev_max").alias("current_updated"))


def _covering(orders: DataFrame, seg: DataFrame, how: str, *also: str) -> DataFrame:
    """Orders joined to their customer's segments that cover their run, equal in the columns ``also``."""
    o = orders.alias("o")
    s = seg.alias("s")
    cond = ((F.col("o.customer_id") == F.col("s.id"))
            & (F.col("s.seg_from").isNull() | (F.col("s.seg_from") <= F.col("o.run_id")))
            & (F.col("s.seg_to").isNull() | (F.col("o.run_id") < F.col("s.seg_to"))))
    for column in also:
        cond = cond & (F.col(f"o.{column}") == F.col(f"s.{column}"))
    return o.join(s, cond, how)


def shared_out(orders: DataFrame, seg: DataFrame, most: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Orders and segments with a ``share``, so that about ``most`` orders have the same customer and share.

    The segments of a customer with more orders are repeated for each of its shares.
    Orders without a customer match nothing and are spread as well.
    """
    # At most one row per ``most`` orders.
    heavy = F.broadcast(orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
                        .select(F.col("customer_id").alias("__heavy"), F.ceil(F.col("n") / most).alias("__shares")))
    shares = F.when(F.col("customer_id").isNull(), F.lit(1024)).otherwise(F.coalesce("__shares", F.lit(1)))
    dealt = F.pmod(F.xxhash64(*S.names(S.ORDER_SOURCE)), shares)
    o = orders.join(heavy, orders["customer_id"] == F.col("__heavy"), "left").withColumn("share", dealt)
    s = seg.join(heavy, seg["id"] == F.col("__heavy"), "left").withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("__shares", F.lit(1)) - 1)))
    return o.drop("__heavy", "__shares"), s.drop("__heavy", "__shares")


def facts_all_runs(orders_feed: DataFrame, seg: DataFrame, most: int = 100_000) -> DataFrame:
    """Every order row with the key current after its own run (null when none).

    Row-level output: an equi-join on the customer with the run range as a
    residual. A customer with more than ``most`` orders is joined in several shares,
    so that no task has to sort all of them.
    """
    j = _covering(*shared_out(orders_feed, seg, most), "left", "share")
    return j.select(*[F.col(f"o.{c}") for c in S.names(S.ORDER_SOURCE)],
                    F.col("s.customer_sur_id"), F.col("s.state_id"),
                    F.col("o.run_id").alias("partition"))


def fact_counts(orders_feed: DataFrame, seg: DataFrame) -> DataFrame:
    """Fact rows ``n`` per run (``partition``), version key and delivery date.

    Orders are counted per customer and day before the join, so a customer
    with many orders reaches it as a few rows.
    """
    per_customer = (orders_feed.groupBy("run_id", "customer_id",
                                        delivery_date("delivered_on").alias("deliver_date"))
                    .agg(F.count(F.lit(1)).alias("n")))
    return (_covering(per_customer, seg, "left")
            .groupBy(F.col("o.run_id").alias("partition"), F.col("s.customer_sur_id"), F.col("o.deliver_date"))
            .agg(F.sum("o.n").alias("n")))


def orphans(orders_feed: DataFrame, seg: DataFrame) -> DataFrame:
    """Order rows with no current customer after their run."""
    j = _covering(orders_feed, seg, "left_anti")
    reason = F.when(F.col("customer_id").isNull(), F.lit("null_customer")).otherwise(F.lit("unknown_customer"))
    return j.select("run_id", "order_id", "customer_id", reason.alias("reason"))


def marts_all_runs(orders_feed: DataFrame, seg: DataFrame) -> DataFrame:
    """Per run, orders counted per delivery date and the state current after that run.

    Orders are first counted per (run, customer, delivery date), map-side,
    so the join sees at most one row per customer and day of a run however
    many orders a customer places.
    """
    per_customer = (orders_feed.groupBy("run_id", "customer_id",
                                        delivery_date("delivered_on").alias("deliver_date"))
                    .agg(F.count(F.lit(1)).alias("n")))
    j = _covering(per_customer, seg, "left")
    return (j.groupBy(F.col("o.run_id").alias("partition"), F.col("o.deliver_date"),
                      F.col("s.state_id"))
            .agg(F.sum("o.n").cast("long").alias("num_orders")))


def reconciliation(orders_feed: DataFrame, seg: DataFrame) -> DataFrame:
    """Per order run: orders, fact rows, mart total and null-state orders.

    The fact is counted as the orders meet their customers, the mart as the
    fact's version keys meet the versions, so that a key shared by different
    versions shows as a difference.
    """
    order_rows = orders_feed.groupBy("run_id").agg(F.count(F.lit(1)).alias("order_rows"))
    fact = fact_counts(orders_feed, seg)
    fact_rows = fact.groupBy(F.col("partition").alias("run_id")).agg(F.sum("n").alias("fact_rows"))
    versions = seg.select("customer_sur_id", "state_id", "seg_from", "seg_to").distinct()
    f, v = fact.alias("f"), versions.alias("v")
    mart = f.join(v, (F.col("f.customer_sur_id") == F.col("v.customer_sur_id"))
                  & (F.col("v.seg_from").isNull() | (F.col("v.seg_from") <= F.col("f.partition")))
                  & (F.col("v.seg_to").isNull() | (F.col("f.partition") < F.col("v.seg_to"))), "left")
    per_run = mart.groupBy(F.col("f.partition").alias("run_id")).agg(
        F.sum("f.n").alias("mart_orders"),
        F.coalesce(F.sum(F.when(F.col("v.state_id").isNull(), F.col("f.n"))), F.lit(0))
        .alias("null_state_orders"))
    return (order_rows.join(fact_rows, "run_id").join(per_run, "run_id")
            .select("run_id", "order_rows", "fact_rows", "mart_orders", "null_state_orders"))


# Expected-result SQL (DuckDB dialect).

REBUILT_DIMENSION_SQL = """
WITH per AS (SELECT run_id, id, count(*) AS n, count(*) FILTER (WHERE datetime_updated IS NULL) AS nulls
             FROM customer_feed GROUP BY run_id, id),
bad AS (SELECT DISTINCT run_id FROM per WHERE id IS NULL OR n > 1 OR nulls > 0),
v AS (SELECT id, datetime_updated AS valid_from, first_name, last_name, state_id, datetime_created,
             run_id AS "partition", 1 AS delivered, run_id AS r, '' AS k
      FROM customer_feed WHERE run_id NOT IN (SELECT run_id FROM bad)
      UNION ALL SELECT id, valid_from, first_name, last_name, state_id, datetime_created, "partition", 0, '', customer_sur_id
      FROM dim_customer_base),
one AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id, valid_from ORDER BY delivered DESC, r DESC, k DESC) = 1),
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS nxt FROM one)
SELECT id, md5(CAST(id AS VARCHAR) || CAST(valid_from AS VARCHAR)) AS customer_sur_id, first_name, last_name, state_id,
       datetime_created, coalesce(nxt, valid_from) AS datetime_updated, nxt IS NULL AS "current", valid_from,
       coalesce(nxt, TIMESTAMP '2099-01-01 12:00:00') AS valid_to, "partition"
FROM n
"""
