"""Layered runs: build, validate and publish bronze, silver and gold in turn.

:class:`LayeredJob` is the reusable frame: a subclass supplies the three
build steps, each returning the datasets of one layer with their quality
suites and publish modes. For every layer the frame evaluates all suites,
appends every result to the results table, and only then gates: a failed
suite raises and nothing of that layer is written. Earlier layers of the
run stay published.

:class:`SalesMartJob` is the customer/order job built on it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sedimart.operators import history as H
from sedimart.operators import quality as Q
from sedimart.operators.fact import key_lookup, mart_from_fact
from sedimart.operators.scd2 import BatchCheck, BatchRejected
from sedimart.plans import catalog as C
from sedimart.plans.dimension import CURRENT
from sedimart.plans.publish import (AmbiguousMerge, ambiguous_matches, append_rows, audit_stamp, checked_run_id,
                                    merge_into, overwrite_present_partitions, replace_partition)
from sedimart.session import new_storage_root
from sedimart.sources import feeds
from sedimart.sources import schemas as S

REPLACE, UPSERT, COMMIT, SKIP = "replace", "upsert", "commit", "skip"

SUITES: dict[str, list[Q.Rule]] = {
    C.CUSTOMER: [Q.Rule(Q.NOT_NULL, "id")],
    C.ORDERS: [Q.Rule(Q.UNIQUE, "order_id")],
    C.DIM_CUSTOMER: [Q.Rule(Q.NOT_NULL, "id")],
    C.FCT_ORDERS: [Q.Rule(Q.UNIQUE, "order_id")],
    C.SALES_MART: [Q.Rule(Q.NOT_NULL, "state_id")],
}


class MissingInput(ValueError):
    """A layer's required input dataset is missing."""


@dataclass
class Dataset:
    """One dataset of a layer: rows, where and how they are published, and their suite."""

    name: str
    df: DataFrame
    mode: str
    rules: list[Q.Rule] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    commit: int | None = None  # of the dimension, written and not yet visible
    table: str | None = None  # where it is published, if not under its own name


RUN_STATUS = "run_id string, status string, order_rows bigint, fact_rows bigint, mart_rows bigint"


@dataclass
class LayerOutcome:
    run_id: str
    layer: str
    passed: bool
    results: list
    rows_written: dict[str, int]


def _result(run_id: str, layer: str, dataset: str, counts) -> tuple:
    """A dataset's result for one run; without counts, for an empty dataset."""
    rule = SUITES[dataset][0]
    n, missing, unexpected = (counts.element_count, counts.missing_count, counts.unexpected_count) if counts else (0, 0, 0)
    return run_id, layer, dataset, rule.rule, rule.column, n, missing, unexpected, unexpected == 0, now_utc()


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class LayeredJob:
    """Frame of a bronze → silver → gold run; subclasses supply the build steps."""

    LAYERS = ("bronze", "silver", "gold")

    def __init__(self, spark: SparkSession, warehouse: C.Warehouse):
        self.spark = spark
        self.wh = warehouse
        self.unstored: list[tuple] = []  # results to be stored with the next ones

    # build steps, supplied by subclasses
    def build_bronze(self, run_id: str) -> list[Dataset]:
        raise NotImplementedError

    def build_silver(self, run_id: str) -> list[Dataset]:
        raise NotImplementedError

    def build_gold(self, run_id: str) -> list[Dataset]:
        raise NotImplementedError

    # frame
    def validate(self, datasets: list[Dataset], run_id: str, layer: str) -> list:
        """Evaluate every suite, store every result, then gate (raise on failure)."""
        parts = [Q.evaluate_suite(d.df, d.name, d.rules) for d in datasets if d.rules]
        if not parts:
            return []
        results = parts[0]
        for p in parts[1:]:
            results = results.unionByName(p)
        # A handful of rows (one per rule) reach the driver and are stored.
        rows = results.collect()
        self.unstored += [(run_id, layer, r.dataset, r.rule, r.column_name, r.element_count, r.missing_count,
                           r.unexpected_count, r.success, now_utc()) for r in rows]
        self.store_results()
        failed = sorted({r.dataset for r in rows if not r.success})
        if failed:
            raise Q.QualityGateFailed(f"{layer} quality suite failed for dataset {failed[0]!r}")
        return rows

    def store_results(self) -> None:
        """Append the results not yet stored to the results table."""
        if self.unstored:
            append_rows(self.spark, self.wh.table(C.VALIDATION_RESULTS),
                        self.spark.createDataFrame(self.unstored, S.VALIDATION_RESULT))
            self.unstored = []

    def publish(self, datasets: list[Dataset], run_id: str, counts: dict[str, int]) -> dict[str, int]:
        """Publish each dataset by its own mode; each table commits on its own."""
        written = {}
        for d in datasets:
            if d.mode == SKIP:
                written[d.name] = 0
                continue
            target = d.table or d.name
            if d.mode == REPLACE:
                stamped = audit_stamp(d.df, run_id, now_utc())
                replace_partition(self.spark, self.wh.table(target), stamped, run_id)
            elif d.mode == COMMIT:
                self.wh.dimension.commit(d.commit, run_id)
            elif d.mode == UPSERT and target == C.DIM_CUSTOMER:
                counts[d.name] = self._upsert_dimension(d.df.withColumn("partition", F.lit(checked_run_id(run_id))), run_id)
            elif d.mode == UPSERT:
                target_cols = self.spark.table(self.wh.table(target)).columns
                stamped = audit_stamp(d.df, run_id, now_utc()).select(target_cols)
                counts[d.name] = merge_into(self.spark, self.wh.table(target), stamped, d.keys,
                                            self.wh.location(target))
            else:
                raise ValueError(f"unknown publish mode {d.mode!r}")
            written[d.name] = counts.get(d.name) if d.name in counts else d.df.count()
        return written

    def _upsert_dimension(self, changes: DataFrame, run_id: str) -> int:
        store, key = self.wh.dimension, "customer_sur_id"
        changes = changes.select(S.names(S.DIMENSION)).persist()
        try:
            n = changes.count()
            if not ambiguous_matches(store.rows(), changes, [key]).isEmpty():
                raise AmbiguousMerge(f"several source rows match one row of {store.view}")
            known = store.rows(None, CURRENT).select(key, F.lit(False).alias("__new"))
            flagged = changes.join(known, key, "left").withColumn("__insert", F.col("__new").isNull()).drop("__new")
            store.commit(store.upsert(flagged), run_id)
            return n
        finally:
            changes.unpersist()

    def run_layer(self, layer: str, run_id: str) -> LayerOutcome:
        datasets = getattr(self, f"build_{layer}")(run_id)
        for d in datasets:
            if d.mode not in (COMMIT, SKIP):  # those are stored tables already
                d.df = d.df.persist()
        try:
            rows = self.validate(datasets, run_id, layer)
            counts = {r.dataset: r.element_count for r in rows}
            written = self.publish(datasets, run_id, counts)
            return LayerOutcome(run_id, layer, True, rows, written)
        finally:
            for d in datasets:
                d.df.unpersist()

    def run(self, run_id: str | None = None, layers: tuple[str, ...] | None = None) -> dict[str, LayerOutcome]:
        """Run the layers in order; a failure raises after storing its results.

        Without a run id the job makes one, once: the present second in UTC, as
        ``YYYY-MM-DD-HH-MM-SS``. It sorts after the well-formed id of any earlier
        minute.
        """
        run_id = run_id or now_utc().strftime("%Y-%m-%d-%H-%M-%S")
        out = {}
        for layer in layers or self.LAYERS:
            out[layer] = self.run_layer(layer, run_id)
        return out


class SalesMartJob(LayeredJob):
    """Customers and orders → type-2 dimension and fact → orders per date and state."""

    def __init__(self, spark: SparkSession, warehouse: C.Warehouse,
                 customer_feed: DataFrame, order_feed: DataFrame, source_run: str | None = None):
        """``source_run`` names the rows of the feeds to load, if they bear another id than the run."""
        super().__init__(spark, warehouse)
        self.source_run = source_run
        self.customer_feed = customer_feed
        self.order_feed = order_feed

    def _partition(self, name: str, run_id: str, required: bool = True) -> DataFrame:
        table = self.wh.table(name)
        # Partition specs come from the catalog, one short row per run.
        present = f"partition={run_id}" in {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        if not present and required:
            raise MissingInput(f"{name} has no partition for run {run_id!r}")
        return self.wh.read(name).where(F.col("partition") == F.lit(run_id))

    def build_bronze(self, run_id: str) -> list[Dataset]:
        source = self.source_run or run_id
        return [
            Dataset(C.CUSTOMER, feeds.customer_batch(self.customer_feed, source), REPLACE,
                    SUITES[C.CUSTOMER], ["id", "partition"]),
            Dataset(C.ORDERS, feeds.order_batch(self.order_feed, source), REPLACE,
                    SUITES[C.ORDERS], ["order_id", "partition"]),
        ]

    def build_silver(self, run_id: str) -> list[Dataset]:
        customers = self._partition(C.CUSTOMER, run_id).select(S.names(S.CUSTOMER_SOURCE))
        orders = self._partition(C.ORDERS, run_id).select(S.names(S.ORDER_SOURCE))
        # The merged dimension is complete in storage before its suite is evaluated, and
        # readers see it only once the layer is published.
        store = self.wh.dimension
        commit = store.merge(customers, run_id)
        fact = key_lookup(orders, store.rows(commit, CURRENT))
        return [
            Dataset(C.DIM_CUSTOMER, store.rows(commit), COMMIT, SUITES[C.DIM_CUSTOMER], ["customer_sur_id"],
                    commit=commit),
            Dataset(C.FCT_ORDERS, fact, REPLACE, SUITES[C.FCT_ORDERS], ["order_id"]),
        ]

    def build_gold(self, run_id: str) -> list[Dataset]:
        fact = self._partition(C.FCT_ORDERS, run_id)
        dim = self.wh.dimension.rows(None, CURRENT)
        return [Dataset(C.SALES_MART, mart_from_fact(fact, dim), REPLACE, SUITES[C.SALES_MART],
                        ["deliver_date", "state_id", "partition"])]

    def bronze_all(self, runs: list[str]) -> dict[str, tuple[list[tuple], bool]]:
        """Bronze of many runs in one pass: same suites, results and partitions as run by run.

        Bronze depends on nothing but its own run's extracts, so the suites are
        evaluated grouped by run (one aggregation per rule), and the partitions of
        the passing runs are replaced in one dynamic-overwrite write per table.
        Returns, per run, its results, which are stored when the run's turn comes,
        and whether they passed.
        """
        run_col = F.col("run_id")
        feeds_by_name = {C.CUSTOMER: (self.customer_feed, S.CUSTOMER_SOURCE),
                         C.ORDERS: (self.order_feed, S.ORDER_SOURCE)}
        parts = [Q.evaluate_suite(feed.where(run_col.isin(runs)), name, SUITES[name], by=["run_id"])
                 for name, (feed, _) in feeds_by_name.items()]
        found = {(r.run_id, r.dataset): r for r in parts[0].unionByName(parts[1]).collect()}
        outcome, passing = {}, []
        for run_id in runs:
            rows = [_result(run_id, "bronze", name, found.get((run_id, name))) for name in feeds_by_name]
            passed = all(row[-2] for row in rows)
            outcome[run_id] = rows, passed
            if passed:
                passing.append(run_id)
        for name, (feed, schema) in feeds_by_name.items():
            # A run that only the other feed has is present here too, without rows.
            self._replace_runs(name, feed.where(run_col.isin(passing)).select(*S.names(schema), run_col.alias("partition")),
                               {r: (r, name) in found for r in passing})
        return outcome

    def run_all(self, run_ids: list[str] | None = None) -> DataFrame:
        """Every run of the feeds; one status row per run.

        The tables end up as if each run had gone through the layers in ascending
        order (:meth:`run`): a failed layer ends its run, with its results stored and
        nothing of it written, and the next run still proceeds. All runs are computed
        together, since a customer's versions after every run follow from one pass
        over the batches (see :mod:`sedimart.operators.history`).
        """
        runs = feeds.run_ids(self.customer_feed, self.order_feed) if run_ids is None else run_ids
        return self.spark.createDataFrame(self._run_together(runs), RUN_STATUS)

    def _order_rows(self, runs: list[str]) -> dict[str, int]:
        counted = self.order_feed.where(F.col("run_id").isin(runs)).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
        return dict.fromkeys(runs, 0) | {r.run_id: r.n for r in counted.collect()}

    def _run_together(self, runs: list[str]) -> list[tuple]:
        if not runs:
            return []
        order_rows = self._order_rows(runs)
        unfit = {r.run_id for r in H.run_verdicts(self.customer_feed.where(F.col("run_id").isin(runs)))
                 .where("NOT applied").collect()}
        bronze = self.bronze_all(runs)
        results = [row for rows, _ in bronze.values() for row in rows]
        merged = [r for r in runs if bronze[r][1] and r not in unfit]
        status = {r: "silver_failed" if bronze[r][1] else "bronze_failed" for r in runs}

        history, silver = self._silver_history(merged)
        results += [row for run_id in silver for row in silver[run_id]]
        merged = [r for r in merged if all(row[-2] for row in silver[r])]
        orders = self.order_feed.where(F.col("run_id").isin(merged))
        segments = H.segments(history)
        mart = H.marts_all_runs(orders, segments).persist()
        try:
            gold = {r.partition: r for r in Q.evaluate_suite(mart, C.SALES_MART, SUITES[C.SALES_MART], ["partition"])
                    .collect()}
            results += [_result(r, "gold", C.SALES_MART, gold.get(r)) for r in merged]
            for r in merged:
                status[r] = "published" if r not in gold or gold[r].success else "gold_failed"
            # Gold is written before the dimension's commit and the results after it, so
            # that a job stopped in between finds these runs unfinished.
            commit = self.wh.dimension.replay(history)
            self._replace_runs(C.FCT_ORDERS, H.facts_all_runs(orders, segments),
                               {r: order_rows[r] for r in merged})
            published = [r for r in merged if status[r] == "published"]
            self._replace_runs(C.SALES_MART, mart.where(F.col("partition").isin(published)),
                               {r: gold[r].element_count if r in gold else 0 for r in published})
            self.wh.dimension.commit(commit, runs[-1])
        finally:
            mart.unpersist()
        self.unstored = results
        self.store_results()
        fact_rows = {r: silver[r][1][5] for r in merged}
        return [(r, status[r], order_rows[r], fact_rows.get(r),
                 (gold[r].element_count if r in gold else 0) if status[r] == "published" else None) for r in runs]

    def _silver_history(self, merged: list[str]) -> tuple[DataFrame, dict[str, list[tuple]]]:
        """The customers' timeline over the runs whose silver suites pass, and all silver results.

        A run that fails is not merged, which changes the runs after it, so those
        are evaluated again without it; what was found of earlier ones stands. That
        takes a customer with several current versions, as only damaged data has.
        """
        store, results = self.wh.dimension, {}
        counts = store.rows().agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("id").isNull()).alias("nulls")).first()
        pending = merged
        while True:
            customers = self.customer_feed.where(F.col("run_id").isin(merged))
            path = new_storage_root(self.spark, "timeline")
            H.timeline(customers, store.rows(None, CURRENT)).write.parquet(path)
            history = self.spark.read.parquet(path)
            facts = H.facts_all_runs(self.order_feed.where(F.col("run_id").isin(pending)), H.segments(history))
            fact = {r.partition: r for r in Q.evaluate_suite(facts, C.FCT_ORDERS, SUITES[C.FCT_ORDERS], ["partition"])
                    .collect()}
            added = {r.run_id: r.n for r in H.delivered_keys(history).join(
                store.rows().select("customer_sur_id"), "customer_sur_id", "left_anti")
                .groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
            rows = counts.n
            for run_id in merged:
                rows += added.get(run_id, 0)
                if run_id not in pending:
                    continue
                results[run_id] = [
                    _result(run_id, "silver", C.DIM_CUSTOMER, Row(
                        element_count=rows, missing_count=counts.nulls, unexpected_count=counts.nulls)),
                    _result(run_id, "silver", C.FCT_ORDERS, fact.get(run_id))]
                if not all(row[-2] for row in results[run_id]):
                    merged = [r for r in merged if r != run_id]
                    pending = pending[pending.index(run_id) + 1:]
                    break
            else:
                return history, results

    def _replace_runs(self, name: str, rows: DataFrame, sizes: dict[str, int]) -> None:
        """Replace the run partitions of a table named in ``sizes``, those without rows too."""
        table = self.wh.table(name)
        stamped = rows.withColumn("etl_inserted", F.lit(now_utc()).cast("timestamp"))
        overwrite_present_partitions(self.spark, table, stamped)
        for run_id in (r for r, n in sizes.items() if not n):
            replace_partition(self.spark, table, stamped.limit(0), run_id)

    def _partition_rows(self, name: str) -> dict[str, int]:
        """Row counts of a table's run partitions, empty ones included."""
        present = self.spark.sql(f"SHOW PARTITIONS {self.wh.table(name)}").collect()
        counted = self.wh.read(name).groupBy("partition").agg(F.count(F.lit(1)).alias("n")).collect()
        return {r[0].partition("=")[2]: 0 for r in present} | {r["partition"]: r.n for r in counted}

    def ended_runs(self, runs: list[str]) -> dict[str, tuple]:
        """Status rows of the runs that ended, by what is stored of them.

        A run has ended if its gold partition exists, one of its results failed, or
        results of a later run are stored; the last covers runs without either, whose
        customer batch was rejected.
        """
        # Gold written together with later runs counts once their dimension is committed.
        merged = self.wh.dimension.newest_run()
        gold = {r: n for r, n in self._partition_rows(C.SALES_MART).items() if r <= merged}
        fact = self._partition_rows(C.FCT_ORDERS)
        # One row per run and layer.
        log = (self.wh.read(C.VALIDATION_RESULTS).groupBy("run_id", "layer")
               .agg(F.bool_and("success").alias("passed")).collect())
        last = max((r.run_id for r in log), default="")
        failed = {r.run_id: r.layer for r in log if not r.passed}
        order_rows, ended = self._order_rows(runs), {}
        for run_id in runs:
            if run_id in gold:
                status = "published"
            elif run_id in failed:
                status = f"{failed[run_id]}_failed"
            elif run_id < last:
                status = "silver_failed"
            else:
                continue
            in_silver = status in ("published", "gold_failed")
            ended[run_id] = (run_id, status, order_rows[run_id], fact.get(run_id) if in_silver else None,
                             gold.get(run_id))
        return ended

    def resume(self) -> DataFrame:
        """Go on with the first run that has not ended, and do every run from there on.

        Where to start is read from the stored gold partitions and validation
        results, so a job that was stopped anywhere can be started again in a new
        process. Runs that ended are not repeated and their partitions stay as they
        are. Returns the status rows of all runs, with ``resumed`` for those done now.
        """
        runs = feeds.run_ids(self.customer_feed, self.order_feed)
        ended = self.ended_runs(runs)
        first = next((i for i, run_id in enumerate(runs) if run_id not in ended), len(runs))
        rows = ([(*ended[run_id], False) for run_id in runs[:first]]
                + [(*row, True) for row in self._run_together(runs[first:])])
        return self.spark.createDataFrame(rows, f"{RUN_STATUS}, resumed boolean")


def replay_customer_runs(spark: SparkSession, wh: C.Warehouse, customer_feed: DataFrame,
                         run_ids: list[str] | None = None) -> DataFrame:
    """Apply every customer run in order to the stored dimension, one commit per run.

    A rejected batch is skipped whole and recorded with its reason. Returns the
    replay log: run_id, applied, reason.
    """
    runs = feeds.run_ids(customer_feed) if run_ids is None else run_ids
    # Every batch's check in one aggregation (one row per run).
    checks = {r.run_id: BatchCheck(r.batch_rows, r.null_ids, r.null_updated, r.repeated_id_rows)
              for r in H.run_verdicts(customer_feed.where(F.col("run_id").isin(runs))).collect()}
    log = []
    for run_id in runs:
        check = checks[run_id]
        if check.fit:
            batch = feeds.customer_batch(customer_feed, run_id).persist()
            try:
                batch.count()  # read once, and of known size in the joins
                wh.dimension.commit(wh.dimension.merge(batch, run_id, check), run_id)
            finally:
                batch.unpersist()
        log.append((run_id, check.fit, None if check.fit else ",".join(check.reasons())))
    return spark.createDataFrame(log, "run_id string, applied boolean, reason string")
