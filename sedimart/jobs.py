"""Ready-to-run jobs over a folder of extracts.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds
``customer_feed``, ``order_feed``, ``dim_customer_base`` and ``mart_history``
as Parquet, and returns a DataFrame. Jobs that publish tables create a fresh
warehouse below the shared ``spark.checkpoint.dir`` and return what they read
back through the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimart.operators import fact as FACT
from sedimart.operators import history as H
from sedimart.operators import order_state as OS
from sedimart.operators import quality as Q
from sedimart.operators import reports as REP
from sedimart.operators import scd2
from sedimart.operators.profile import column_profile
from sedimart.plans import catalog as C
from sedimart.plans import views as V
from sedimart.plans.layers import (SKIP, UPSERT, Dataset, MissingInput, SalesMartJob,
                                   replay_customer_runs)
from sedimart.plans.publish import audit_stamp, merge_into, overwrite_present_partitions, replace_partition
from sedimart.plans.quarantine import QuarantineJob
from sedimart.session import new_storage_root
from sedimart.sources import feeds
from sedimart.sources import schemas as S

FIRST_RUN = "2025-01-06-02-00"
SECOND_RUN = "2025-01-13-02-00"
STOP = "2025-04-14-02-00"
AS_OF = "2025-04-01 00:00:00"


# --- inputs -----------------------------------------------------------------

def _inputs(spark: SparkSession, d: str):
    return (feeds.customer_feed(spark, d), feeds.order_feed(spark, d),
            feeds.dim_customer_base(spark, d))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame used several times as a table in the shared checkpoint folder.

    One write and a read back: it cuts lineage like ``checkpoint()`` without
    evaluating the plan a second time to write it.
    """
    path = new_storage_root(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dimension_after_run(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    """The stored dimension with one run's customer batch merged (not written)."""
    cf, _, dim = _inputs(spark, d)
    return scd2.apply_batch(dim, feeds.customer_batch(cf, run_id), run_id)


def _history(spark: SparkSession, d: str):
    cf, of, dim = _inputs(spark, d)
    tl = _checkpoint(H.timeline(cf, dim))
    return cf, of, dim, tl


# --- single-run building blocks ---------------------------------------------

def surrogate_keys(spark: SparkSession, d: str) -> DataFrame:
    cf, _, _ = _inputs(spark, d)
    return REP.surrogate_keys(cf)


def delivery_dates(spark: SparkSession, d: str) -> DataFrame:
    return REP.delivery_dates(feeds.order_feed(spark, d))


def current_dimension_rows(spark: SparkSession, d: str) -> DataFrame:
    return scd2.current_rows(feeds.dim_customer_base(spark, d))


def open_versions(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    return scd2.open_version(feeds.customer_batch(feeds.customer_feed(spark, d), run_id))


def unmatched_rows(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    cf, _, dim = _inputs(spark, d)
    return scd2.unmatched(feeds.customer_batch(cf, run_id), dim)


def new_versions(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    cf, _, dim = _inputs(spark, d)
    return scd2.new_versions(feeds.customer_batch(cf, run_id), dim)


def expired_rows(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    cf, _, dim = _inputs(spark, d)
    return scd2.expired(dim, feeds.customer_batch(cf, run_id))


def change_set(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    cf, _, dim = _inputs(spark, d)
    return scd2.change_set(feeds.customer_batch(cf, run_id), dim)


def batch_rejects(spark: SparkSession, d: str) -> DataFrame:
    return scd2.batch_rejects(feeds.customer_feed(spark, d))


def fact_for_run(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    """One run's orders with the key of the customer version current after its merge."""
    _, of, _ = _inputs(spark, d)
    dim = dimension_after_run(spark, d, run_id)
    return FACT.key_lookup(feeds.order_batch(of, run_id), dim)


def enriched_fact_for_run(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    _, of, _ = _inputs(spark, d)
    dim = _checkpoint(dimension_after_run(spark, d, run_id))
    return FACT.enrich(FACT.key_lookup(feeds.order_batch(of, run_id), dim), dim)


def sales_mart(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    """Flagship: one run's orders per delivery date and current customer state."""
    _, of, _ = _inputs(spark, d)
    dim = dimension_after_run(spark, d, run_id)
    return FACT.sales_mart(feeds.order_batch(of, run_id), dim)


def orders_per_run_and_item(spark: SparkSession, d: str) -> DataFrame:
    return FACT.grouped_count(feeds.order_feed(spark, d), ["run_id", "item_name"])


def consumer_columns(spark: SparkSession, d: str) -> DataFrame:
    return V.consumer_columns(feeds.mart_history(spark, d))


def audit_stamped_orders(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    load_time = dt.datetime.now(dt.timezone.utc)
    return audit_stamp(feeds.order_batch(feeds.order_feed(spark, d), run_id), run_id, load_time)


# --- quality -----------------------------------------------------------------

def not_null_per_run(spark: SparkSession, d: str) -> DataFrame:
    r = Q.not_null_counts(feeds.customer_feed(spark, d), "id", by=["run_id"])
    return r.select("run_id", "element_count", "missing_count", "unexpected_count", "success")


def unique_per_run(spark: SparkSession, d: str) -> DataFrame:
    r = Q.unique_counts(feeds.order_feed(spark, d), "order_id", by=["run_id"])
    return r.select("run_id", "element_count", "missing_count", "unexpected_count", "success")


def suites_for_run(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    """Every dataset's suite for one run: bronze batches, merged dimension, fact, mart.

    A batch that is unfit for the merge leaves the dimension as it was, and the
    rules of the later datasets are evaluated against that.
    """
    cf, of, stored = _inputs(spark, d)
    customers = feeds.customer_batch(cf, run_id)
    orders = feeds.order_batch(of, run_id)
    fit = scd2.check_batch(customers).fit
    dim = _checkpoint(dimension_after_run(spark, d, run_id)) if fit else stored
    fct = FACT.key_lookup(orders, dim)
    mart = FACT.sales_mart(orders, dim)
    parts = [Q.evaluate_suite(customers, C.CUSTOMER, [Q.Rule(Q.NOT_NULL, "id")]),
             Q.evaluate_suite(orders, C.ORDERS, [Q.Rule(Q.UNIQUE, "order_id")]),
             Q.evaluate_suite(dim, C.DIM_CUSTOMER, [Q.Rule(Q.NOT_NULL, "id")]),
             Q.evaluate_suite(fct, C.FCT_ORDERS, [Q.Rule(Q.UNIQUE, "order_id")]),
             Q.evaluate_suite(mart, C.SALES_MART, [Q.Rule(Q.NOT_NULL, "state_id")])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gate_for_run(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    """Verdict per dataset; stores every result, then raises if any dataset failed.

    A batch that passes its suite but is unfit for the merge raises as well.
    """
    results = _checkpoint(suites_for_run(spark, d, run_id))
    wh = C.Warehouse(spark, new_storage_root(spark, "gate"))
    wh.create_tables([C.VALIDATION_RESULTS])
    stamped = Q.stamp_results(spark, results, run_id, "all")
    stamped.select(S.names(S.VALIDATION_RESULT)).write.insertInto(wh.table(C.VALIDATION_RESULTS))
    rows = Q.gate(wh.read(C.VALIDATION_RESULTS))
    check = scd2.check_batch(feeds.customer_batch(feeds.customer_feed(spark, d), run_id))
    if not check.fit:
        raise scd2.BatchRejected(f"customer batch of run {run_id!r} rejected: {', '.join(check.reasons())}")
    return spark.createDataFrame([(r.dataset, r.success) for r in rows], "dataset string, success boolean")


def _bronze_results(spark: SparkSession, d: str) -> DataFrame:
    """Bronze suite results of every run of either feed, in one pass per suite."""
    cf, of, _ = _inputs(spark, d)
    runs = (cf.select("run_id").unionByName(of.select("run_id")).where(F.col("run_id").isNotNull())
            .distinct())
    c = Q.evaluate_suite(cf, C.CUSTOMER, [Q.Rule(Q.NOT_NULL, "id")], by=["run_id"])
    o = Q.evaluate_suite(of, C.ORDERS, [Q.Rule(Q.UNIQUE, "order_id")], by=["run_id"])
    z = F.lit(0).cast("long")

    def complete(res: DataFrame, dataset: str, rule: str, column: str) -> DataFrame:
        j = runs.join(res, "run_id", "left")
        return j.select("run_id", F.lit("bronze").alias("layer"), F.lit(dataset).alias("dataset"),
                        F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                        *[F.coalesce(F.col(k), z).alias(k)
                          for k in ("element_count", "missing_count", "unexpected_count")],
                        F.coalesce(F.col("success"), F.lit(True)).alias("success"),
                        F.current_timestamp().alias("validated_at"))

    return (complete(c, C.CUSTOMER, Q.NOT_NULL, "id")
            .unionByName(complete(o, C.ORDERS, Q.UNIQUE, "order_id")))


def stored_validation_results(spark: SparkSession, d: str) -> DataFrame:
    """Bronze results of every run appended to a results table, read back."""
    wh = C.Warehouse(spark, new_storage_root(spark, "results"))
    wh.create_tables([C.VALIDATION_RESULTS])
    _bronze_results(spark, d).write.insertInto(wh.table(C.VALIDATION_RESULTS))
    return wh.read(C.VALIDATION_RESULTS).drop("layer")


def validation_summary(spark: SparkSession, d: str) -> DataFrame:
    return Q.summary(stored_validation_results(spark, d))


def validation_peek(spark: SparkSession, d: str, n: int = 5) -> DataFrame:
    return Q.peek(stored_validation_results(spark, d), n)


# --- publishing and the catalog ------------------------------------------------

def stored_dimension_scan(spark: SparkSession, d: str) -> DataFrame:
    """The dimension stored as a catalog table and read back by name."""
    wh = C.Warehouse(spark, new_storage_root(spark, "scan"))
    wh.create_tables([C.DIM_CUSTOMER])
    wh.load_dimension(feeds.dim_customer_base(spark, d))
    return wh.read(C.DIM_CUSTOMER)


def replaced_partitions(spark: SparkSession, d: str) -> DataFrame:
    """Write run A, run B, run B again, then an empty run A; read the table back."""
    of = feeds.order_feed(spark, d)
    wh = C.Warehouse(spark, new_storage_root(spark, "replace"))
    wh.create_tables([C.ORDERS])
    table = wh.table(C.ORDERS)
    for run_id, empty in ((FIRST_RUN, False), (SECOND_RUN, False), (SECOND_RUN, False), (FIRST_RUN, True)):
        batch = feeds.order_batch(of, run_id)
        if empty:
            batch = batch.limit(0)
        replace_partition(spark, table, audit_stamp(batch, run_id, dt.datetime.now(dt.timezone.utc)), run_id)
    return wh.read(C.ORDERS).select(*S.names(S.ORDER_SOURCE), "partition")


def upserted_current_customers(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    """Current stored customers upserted on id with one run's batch."""
    cf, _, dim = _inputs(spark, d)
    cols = ["id", "first_name", "last_name", "state_id", "datetime_updated"]
    root = new_storage_root(spark, "upsert")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS upsert_{root[-12:]} LOCATION '{root}'")
    table = f"`upsert_{root[-12:]}`.`customers`"
    spark.sql(f"CREATE TABLE {table} (id bigint, first_name string, last_name string, "
              f"state_id string, datetime_updated timestamp_ntz) USING parquet "
              f"LOCATION '{root}/customers/v-initial'")
    scd2.current_rows(dim).select(cols).write.insertInto(table)
    merge_into(spark, table, feeds.customer_batch(cf, run_id).select(cols), ["id"], f"{root}/customers")
    return spark.table(table).select(cols)


def published_layer(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    """Publish the bronze batches (replace), the dimension change set (upsert) and skip the read-back."""
    cf, of, dim = _inputs(spark, d)
    wh = C.new_warehouse(spark, new_storage_root(spark, "publish"), dim_base=dim)
    job = SalesMartJob(spark, wh, cf, of)
    stored = wh.read(C.DIM_CUSTOMER)
    changes = scd2.change_set(feeds.customer_batch(cf, run_id), stored)
    datasets = [*job.build_bronze(run_id),
                Dataset("dim_customer_changes", changes, UPSERT, keys=["customer_sur_id"], table=C.DIM_CUSTOMER),
                Dataset(C.DIM_CUSTOMER, stored, SKIP)]
    written = job.publish(datasets, run_id, {})
    return spark.createDataFrame([(s.name, s.mode, written[s.name]) for s in datasets],
                                 "dataset string, mode string, rows_written bigint")


def _seeded(spark: SparkSession, d: str, purpose: str, gold_history: bool = True):
    cf, of, dim = _inputs(spark, d)
    mh = feeds.mart_history(spark, d) if gold_history else None
    wh = C.new_warehouse(spark, new_storage_root(spark, purpose), dim_base=dim, mart_history=mh)
    return wh, SalesMartJob(spark, wh, cf, of)


def bronze_layer(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    wh, job = _seeded(spark, d, "bronze", gold_history=False)
    out = job.run_layer("bronze", run_id)
    return spark.createDataFrame(
        [(name, run_id, out.rows_written[name]) for name in (C.CUSTOMER, C.ORDERS)],
        "dataset string, partition string, rows_written bigint")


def silver_layer(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    wh, job = _seeded(spark, d, "silver", gold_history=False)
    job.run(run_id, ("bronze", "silver"))
    return (wh.read(C.FCT_ORDERS).where(F.col("partition") == run_id).select(S.names(S.FACT)))


def gold_layer(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    wh, job = _seeded(spark, d, "gold")
    job.run(run_id)
    return wh.read(C.SALES_MART).where(F.col("partition") == run_id)


def layered_run(spark: SparkSession, d: str) -> DataFrame:
    wh, job = _seeded(spark, d, "layered")
    wh.create_interface_view()
    return _checkpoint(job.run_all())


def layered_run_incremental(spark: SparkSession, d: str, stop: str = STOP) -> DataFrame:
    """Every run, stopped before the gold layer of run ``stop`` and then resumed."""
    wh, job = _seeded(spark, d, "resumed")
    job.run_all([r for r in feeds.run_ids(job.customer_feed, job.order_feed) if r < stop])
    _run_until_failure(job, stop, ("bronze", "silver"))
    # A job that knows nothing but what is stored.
    return _checkpoint(SalesMartJob(spark, wh, job.customer_feed, job.order_feed).resume())


def run_without_id(spark: SparkSession, d: str, source_run: str = FIRST_RUN) -> DataFrame:
    """One batch through all layers under an id that the job makes; its rows per table."""
    wh, job = _seeded(spark, d, "unnamed")
    job.source_run = source_run
    started = job.run()["bronze"].run_id
    names = (C.CUSTOMER, C.ORDERS, C.DIM_CUSTOMER, C.FCT_ORDERS, C.SALES_MART)
    return (V.stored_rows({name: wh.read(name) for name in names}).where(F.col("partition") == started)
            .withColumnRenamed("table_name", "dataset"))


def quarantined_run(spark: SparkSession, d: str) -> DataFrame:
    """Every run with its unfit rows set aside and orders of unknown customers held back."""
    cf, of, dim = _inputs(spark, d)
    wh = C.new_warehouse(spark, new_storage_root(spark, "quarantine"), dim_base=dim)
    return QuarantineJob(spark, wh, cf, of).run_all()


def warehouse_reopen(spark: SparkSession, d: str) -> DataFrame:
    """Every run, then the catalog is lost; row counts per partition as a new session reads them."""
    wh, job = _seeded(spark, d, "reopened")
    wh.create_interface_view()
    job.run_all()
    wh.drop_interface_view()
    wh.drop_tables()
    reopened = C.open_warehouse(spark.newSession(), wh.root)
    counts = V.stored_rows({name: reopened.read(name) for name in
                            (C.CUSTOMER, C.ORDERS, C.DIM_CUSTOMER, C.FCT_ORDERS, C.SALES_MART)}
                           | {"interface_view": reopened.shown_run()})
    path = f"{wh.root}/stored_rows"
    counts.write.parquet(path)
    return spark.read.parquet(path)


def dimension_split_storage(spark: SparkSession, d: str) -> DataFrame:
    """The stored closed and current versions after every customer run."""
    cf, _, dim = _inputs(spark, d)
    wh = C.Warehouse(spark, new_storage_root(spark, "split"))
    wh.create_tables([C.DIM_CUSTOMER])
    wh.load_dimension(dim)
    log = replay_customer_runs(spark, wh, cf)
    return wh.dimension.growth(log.select("run_id"))


def layered_validation_log(spark: SparkSession, d: str) -> DataFrame:
    wh, job = _seeded(spark, d, "vlog")
    job.run_all()
    return wh.read(C.VALIDATION_RESULTS).drop("validated_at")


def _run_until_failure(job: SalesMartJob, run_id: str, layers: tuple[str, ...]) -> str:
    """Run layers in order; a failed gate ends the run (its results stored, nothing written)."""
    for layer in layers:
        try:
            job.run_layer(layer, run_id)
        except (Q.QualityGateFailed, scd2.BatchRejected, MissingInput):
            return f"{layer}_failed"
    return "published"


def backfill_run(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    """Every run, then ``run_id`` again: its fact relinked to the versions current now."""
    wh, job = _seeded(spark, d, "backfill")
    job.run_all()
    _run_until_failure(job, run_id, job.LAYERS)
    return wh.read(C.FCT_ORDERS).where(F.col("partition") == run_id).select(S.names(S.FACT))


def restart_after_stop(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    """A run stopped after silver, rerun whole under the same id; the dimension after it."""
    wh, job = _seeded(spark, d, "restart")
    job.run(run_id, ("bronze", "silver"))  # first attempt stops before gold
    job.run(run_id)
    return wh.read(C.DIM_CUSTOMER)


def merged_dimension(spark: SparkSession, d: str, run_id: str = FIRST_RUN) -> DataFrame:
    """One batch merged into the stored dimension, switched in, read back and checked."""
    cf, _, dim = _inputs(spark, d)
    wh = C.Warehouse(spark, new_storage_root(spark, "scd2"))
    wh.create_tables([C.DIM_CUSTOMER])
    wh.load_dimension(dim)
    batch = feeds.customer_batch(cf, run_id)
    # Raises BatchRejected, leaving the stored dimension as it was.
    wh.dimension.commit(wh.dimension.merge(batch, run_id), run_id)
    merged = wh.read(C.DIM_CUSTOMER)
    check = Q.evaluate_suite(merged, C.DIM_CUSTOMER, [Q.Rule(Q.NOT_NULL, "id")]).collect()
    if not all(r.success for r in check):
        raise Q.QualityGateFailed("merged dimension has null ids")
    return merged


def full_history_replay(spark: SparkSession, d: str) -> DataFrame:
    """Every customer run merged in order, the dimension table switched after each.

    The table ``replay_log`` beside the dimension tells which runs were skipped and why.
    """
    cf, _, dim = _inputs(spark, d)
    wh = C.Warehouse(spark, new_storage_root(spark, "replay"))
    wh.create_tables([C.DIM_CUSTOMER])
    wh.load_dimension(dim)
    replay_customer_runs(spark, wh, cf).write.saveAsTable(wh.table("replay_log"))
    return wh.read(C.DIM_CUSTOMER)


# --- consumer view and inventories -------------------------------------------------

def _gold_from_history(spark: SparkSession, d: str, purpose: str) -> C.Warehouse:
    wh = C.Warehouse(spark, new_storage_root(spark, purpose))
    wh.create_tables([C.SALES_MART])
    wh.load_gold_history(feeds.mart_history(spark, d))
    wh.create_interface_view()
    return wh


def interface_view(spark: SparkSession, d: str) -> DataFrame:
    wh = _gold_from_history(spark, d, "view")
    return spark.table(wh.view)


def latest_partition(spark: SparkSession, d: str) -> DataFrame:
    return V.latest_partition(feeds.mart_history(spark, d))


def newest_runs(spark: SparkSession, d: str) -> DataFrame:
    cf, of, dim = _inputs(spark, d)
    return V.max_partition({"customer_feed": (cf, "run_id"), "order_feed": (of, "run_id"),
                            "dim_customer_base": (dim, "partition"),
                            "mart_history": (feeds.mart_history(spark, d), "partition")})


def gold_partitions(spark: SparkSession, d: str) -> DataFrame:
    return V.list_partitions(feeds.mart_history(spark, d))


def table_counts(spark: SparkSession, d: str) -> DataFrame:
    _, of, dim = _inputs(spark, d)
    wh = _gold_from_history(spark, d, "counts")
    return V.table_counts({"interface_view": spark.table(wh.view), "dim_customer": dim,
                           "dim_customer_current": scd2.current_rows(dim), "order_feed": of})


def malformed_run_ids(spark: SparkSession, d: str) -> DataFrame:
    cf, of, dim = _inputs(spark, d)
    return REP.malformed_run_ids({"customer_feed": (cf, "run_id"), "order_feed": (of, "run_id"),
                                  "dim_customer_base": (dim, "partition"),
                                  "mart_history": (feeds.mart_history(spark, d), "partition")})


# --- reports over the feeds and the stored tables ----------------------------------

def run_inventory(spark: SparkSession, d: str) -> DataFrame:
    cf, of, _ = _inputs(spark, d)
    return REP.run_inventory(cf, of)


def order_duplicates(spark: SparkSession, d: str) -> DataFrame:
    return REP.exact_duplicates(feeds.order_feed(spark, d))


def late_order_rows(spark: SparkSession, d: str) -> DataFrame:
    return REP.late_rows(feeds.order_feed(spark, d), 7)


def cross_run_duplicate_orders(spark: SparkSession, d: str) -> DataFrame:
    return REP.cross_run_duplicates(feeds.order_feed(spark, d))


def dim_integrity_report(spark: SparkSession, d: str) -> DataFrame:
    return REP.dim_integrity(feeds.dim_customer_base(spark, d))


def customer_change_history(spark: SparkSession, d: str) -> DataFrame:
    return REP.change_history(feeds.dim_customer_base(spark, d))


def current_customers_per_state(spark: SparkSession, d: str) -> DataFrame:
    return REP.current_per_state(feeds.dim_customer_base(spark, d))


def mart_totals_by_state(spark: SparkSession, d: str) -> DataFrame:
    return REP.totals_by_state(feeds.mart_history(spark, d))


def approx_distinct_customers(spark: SparkSession, d: str) -> DataFrame:
    return REP.approx_distinct_customers(feeds.order_feed(spark, d))


# --- every run at once (set-based replay) -------------------------------------------

def replayed_dimension(spark: SparkSession, d: str) -> DataFrame:
    """The dimension after every customer run, computed in one pass."""
    cf, _, dim, tl = _history(spark, d)
    return H.final_dimension(cf, dim, tl)


def dimension_snapshots(spark: SparkSession, d: str) -> DataFrame:
    """The current customer versions as of every run of either feed."""
    cf, of, _, tl = _history(spark, d)
    return H.snapshots(tl, feeds.run_ids(cf, of))


def late_version_rebuild(spark: SparkSession, d: str) -> DataFrame:
    """The stored dimension replaced by one with late versions in their places."""
    cf, _, dim = _inputs(spark, d)
    wh = C.Warehouse(spark, new_storage_root(spark, "rebuild"))
    wh.create_tables([C.DIM_CUSTOMER])
    wh.load_dimension(dim)
    wh.load_dimension(H.rebuilt_dimension(cf, wh.read(C.DIM_CUSTOMER)))
    return wh.read(C.DIM_CUSTOMER)


def order_report_to_date(spark: SparkSession, d: str) -> DataFrame:
    """Orders of all runs per delivery date and state, each counted once."""
    return OS.report_to_date(feeds.order_feed(spark, d), replayed_dimension(spark, d))


def delivery_time_report(spark: SparkSession, d: str) -> DataFrame:
    """How long deliveries take per month and state."""
    return OS.delivery_times(feeds.order_feed(spark, d), replayed_dimension(spark, d))


def extract_profile(spark: SparkSession, d: str) -> DataFrame:
    """Every source column of both feeds, run by run."""
    return column_profile({"customer_feed": feeds.customer_feed(spark, d), "order_feed": feeds.order_feed(spark, d)})


def scd2_run_stats(spark: SparkSession, d: str) -> DataFrame:
    cf, _, dim, tl = _history(spark, d)
    return H.run_stats(cf, dim, tl)


def scd2_stale_rows(spark: SparkSession, d: str) -> DataFrame:
    cf, _, dim = _inputs(spark, d)
    return H.stale_rows(cf, dim)


def _stored_partitions(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replace the run partitions that ``rows`` hold in a table, and read it back."""
    wh = C.Warehouse(spark, new_storage_root(spark, name))
    wh.create_tables([name])
    load_time = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    overwrite_present_partitions(spark, wh.table(name), rows.withColumn("etl_inserted", load_time))
    return wh.read(name)


def facts_all_runs(spark: SparkSession, d: str) -> DataFrame:
    """The fact table with one partition per run, as each run left it."""
    _, of, _, tl = _history(spark, d)
    stored = _stored_partitions(spark, C.FCT_ORDERS, H.facts_all_runs(of, H.segments(tl)))
    return stored.select(*S.names(S.FACT), "partition")


def orphan_orders(spark: SparkSession, d: str) -> DataFrame:
    _, of, _, tl = _history(spark, d)
    return H.orphans(of, H.segments(tl))


def sales_mart_all_runs(spark: SparkSession, d: str) -> DataFrame:
    _, of, _, tl = _history(spark, d)
    return H.marts_all_runs(of, H.segments(tl))


def run_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    _, of, _, tl = _history(spark, d)
    return H.reconciliation(of, H.segments(tl))


def stale_fact_keys(spark: SparkSession, d: str) -> DataFrame:
    """Stored fact rows whose version is no longer current after the last run."""
    cf, of, dim, tl = _history(spark, d)
    final_current = H.final_dimension(cf, dim, tl).where("current").select(
        F.col("customer_sur_id").alias("__k"))
    f = H.facts_all_runs(of, H.segments(tl)).where(F.col("customer_sur_id").isNotNull())
    stale = f.join(final_current, f["customer_sur_id"] == final_current["__k"], "left_anti")
    return stale.select("partition", "order_id", "customer_id", "customer_sur_id")


def gold_rebuild_all_runs(spark: SparkSession, d: str) -> DataFrame:
    """Every run's fact recounted against today's dimension, per run, date and state.

    Fact rows are counted per (run, key, delivery date) before the state
    lookup, so the join carries one row per customer version and day.
    """
    cf, of, dim, tl = _history(spark, d)
    per_key = H.fact_counts(of, H.segments(tl))
    cur = H.final_dimension(cf, dim, tl).where("current").select(
        F.col("customer_sur_id").alias("__k"), "state_id")
    j = per_key.join(cur, per_key["customer_sur_id"] == cur["__k"], "left")
    stored = _stored_partitions(spark, C.SALES_MART, FACT.count_by_date_state(j, weight="n", by=["partition"]))
    return stored.select("partition", "deliver_date", "state_id", "num_orders")


def point_in_time_fact_lookup(spark: SparkSession, d: str) -> DataFrame:
    """Each order with the version valid when it was placed (half-open ranges)."""
    cf, of, dim, tl = _history(spark, d)
    versions = H.final_dimension(cf, dim, tl).select(
        F.col("id").alias("__id"), "customer_sur_id", "state_id", "valid_from", "valid_to")
    cond = ((of["customer_id"] == versions["__id"])
            & (versions["valid_from"] <= of["datetime_order_placed"])
            & (of["datetime_order_placed"] < versions["valid_to"]))
    j = of.join(versions, cond, "left")
    return j.select("order_id", "run_id", "customer_id", "datetime_order_placed",
                    "customer_sur_id", "state_id")


def dimension_as_of(spark: SparkSession, d: str, instant: str = AS_OF) -> DataFrame:
    return H.dimension_as_of(replayed_dimension(spark, d), instant)



# --- streaming ------------------------------------------------------------------------

def _landing(spark: SparkSession, d: str, purpose: str, *names: str):
    """A landing zone with the extracts ``names``, those that the job streams."""
    from sedimart.streaming import jobs as SJ
    root = new_storage_root(spark, purpose)
    for name in names:
        SJ.stage_by_run(feeds.read_table(spark, d, name), f"{root}/landing/{name}")
    return SJ, root


def streaming_order_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Order extracts streamed into run partitions, exactly once."""
    SJ, root = _landing(spark, d, "ingest", "order_feed")
    stream = SJ.read_stream(spark, f"{root}/landing/order_feed", S.ORDER_FEED)
    return SJ.ingest_orders(spark, stream, f"{root}/bronze/orders", f"{root}/chk/ingest")


def streaming_latest_orders(spark: SparkSession, d: str) -> DataFrame:
    """Latest state of every order, upserted from the order stream."""
    SJ, root = _landing(spark, d, "latest", "order_feed")
    stream = SJ.read_stream(spark, f"{root}/landing/order_feed", S.ORDER_FEED)
    return SJ.latest_orders(spark, stream, root, f"{root}/chk/latest")


def streaming_customer_scd2(spark: SparkSession, d: str) -> DataFrame:
    """Customer extracts streamed run by run into the type-2 dimension."""
    SJ, root = _landing(spark, d, "scd2stream", "customer_feed")
    wh = C.Warehouse(spark, f"{root}/warehouse")
    wh.create_tables([C.DIM_CUSTOMER])
    wh.load_dimension(feeds.dim_customer_base(spark, d))
    log = SJ.create_run_log(spark, wh)
    stream = SJ.read_stream(spark, f"{root}/landing/customer_feed", S.CUSTOMER_FEED)
    return SJ.customer_scd2(spark, stream, wh, f"{root}/chk/scd2", log)


def streaming_sales_mart(spark: SparkSession, d: str) -> DataFrame:
    """Gold rows per run maintained from the customer and order streams."""
    SJ, root = _landing(spark, d, "martstream", "customer_feed", "order_feed")
    orders = SJ.read_stream(spark, f"{root}/landing/order_feed", S.ORDER_FEED)
    SJ.ingest_orders(spark, orders, f"{root}/bronze/orders", f"{root}/chk/ingest")
    wh = C.Warehouse(spark, f"{root}/warehouse")
    wh.create_tables([C.DIM_CUSTOMER, C.SALES_MART])
    wh.load_dimension(feeds.dim_customer_base(spark, d))
    log = SJ.create_run_log(spark, wh)
    customers = SJ.read_stream(spark, f"{root}/landing/customer_feed", S.CUSTOMER_FEED)
    return SJ.sales_mart_runs(spark, customers, f"{root}/bronze/orders", wh, f"{root}/chk/mart", log)
