"""Split dimension storage: what a merge writes, when readers see it, and what is found again."""

import os

from pyspark.sql import functions as F

from sedimart import jobs
from sedimart.operators import history as H
from sedimart.operators.scd2 import apply_batch
from sedimart.plans import catalog as C
from sedimart.plans.layers import replay_customer_runs
from sedimart.plans.dimension import CLOSED, CURRENT, SplitDimension
from sedimart.session import new_storage_root
from sedimart.sources import feeds

from helpers import T, customers, dimension, rows_of

T0, T1, T2 = (T(f"2024-0{m}-01 00:00:00") for m in (1, 2, 3))


def _stored(spark, dim):
    wh = C.Warehouse(spark, new_storage_root(spark, "test-split"))
    wh.create_tables([C.DIM_CUSTOMER])
    wh.load_dimension(dim)
    return wh


def _files(wh, part):
    # The tests' storage is a local folder.
    root = wh.dimension.location.removeprefix("file:")
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, files in os.walk(root) if f"part={part}" in folder for f in files}


def _base(spark):
    return apply_batch(apply_batch(dimension(spark, []), customers(spark, [(1, "CA", T0), (2, "NY", T0)]), "r0"),
                       customers(spark, [(1, "TX", T1)]), "r1")


def test_merge_leaves_closed_files_alone_and_shows_only_committed_rows(spark):
    base = _base(spark)
    wh = _stored(spark, base)
    closed, before = _files(wh, CLOSED), rows_of(wh.read(C.DIM_CUSTOMER))
    batch = customers(spark, [(2, "WA", T1), (3, "OR", T1)])
    commit = wh.dimension.merge(batch, "r2")
    assert rows_of(wh.read(C.DIM_CUSTOMER)) == before
    # A stopped attempt is overwritten by the next one.
    assert wh.dimension.merge(batch, "r2") == commit
    wh.dimension.commit(commit, "r2")
    assert rows_of(wh.read(C.DIM_CUSTOMER)) == rows_of(apply_batch(base, batch, "r2"))
    now = _files(wh, CLOSED)
    assert closed and closed.items() <= now.items()
    assert all(f"commit_id={commit}/" in f for f in _files(wh, CURRENT))


def test_closed_version_delivered_anew_is_shown_once(spark):
    # Id 1 has closed versions only, so its old version time makes a new id.
    base = _base(spark).where("id <> 1 OR NOT current")
    wh = _stored(spark, base)
    expected = base
    for run, rows in (("r2", [(1, "AZ", T0)]), ("r3", [(1, "NV", T2)])):
        batch = customers(spark, rows)
        expected = apply_batch(expected, batch, run)
        wh.dimension.commit(wh.dimension.merge(batch, run), run)
        assert rows_of(wh.read(C.DIM_CUSTOMER)) == rows_of(expected)
    assert wh.read(C.DIM_CUSTOMER).where("id = 1").count() == 2


def test_dimension_is_found_again_without_unfinished_commits(spark):
    wh = _stored(spark, _base(spark))
    seen = rows_of(wh.read(C.DIM_CUSTOMER))
    wh.dimension.merge(customers(spark, [(9, "CA", T0)]), "r9")  # never committed
    assert wh.drop_tables([C.DIM_CUSTOMER]) == []
    reopened = C.open_warehouse(spark.newSession(), wh.root)
    assert rows_of(reopened.read(C.DIM_CUSTOMER)) == seen
    assert isinstance(reopened.dimension, SplitDimension) and reopened.dimension.newest() == 1


def test_stored_parts_grow_by_what_each_run_closes(spark, tiny):
    base, feed = feeds.dim_customer_base(spark, tiny), feeds.customer_feed(spark, tiny)
    feed = feed.where(F.col("run_id").isin(feeds.run_ids(feed)[8:11]))  # one of them is rejected
    wh = _stored(spark, base)
    log = replay_customer_runs(spark, wh, feed)
    assert not log.where("applied").isEmpty() and not log.where("NOT applied").isEmpty()
    growth = {r.run_id: r for r in wh.dimension.growth(log.select("run_id")).collect()}
    stats = {r.run_id: r.closed for r in H.run_stats(feed, base).collect()}
    assert {k: r.closed_added for k, r in growth.items()} == stats
    closed = base.where(~F.col("current")).count()
    for run in sorted(growth):
        closed += growth[run].closed_added
        assert growth[run].closed_rows == closed
    final = H.final_dimension(feed, base)
    assert rows_of(wh.read(C.DIM_CUSTOMER)) == rows_of(final)
    assert growth[max(growth)].current_rows == final.where("current").count()


def test_reopened_warehouse_holds_what_the_runs_stored(spark, tiny):
    # The layered jobs take every run together, so two of them are affordable here.
    found = {(r.table_name, r.partition): r.row_count for r in jobs.warehouse_reopen(spark, tiny).collect()}
    status = jobs.layered_run(spark, tiny).collect()
    for table, column in (("fct_orders", "fact_rows"), ("sales_mart", "mart_rows")):
        for r in status:
            assert found.get((table, r.run_id), 0) == (r[column] or 0)
    published = max(r.run_id for r in status if r.status == "published")
    shown = {k: n for k, n in found.items() if k[0] == "interface_view"}
    assert shown == {("interface_view", published): found["sales_mart", published]}
    dim = jobs.feeds.dim_customer_base(spark, tiny).count()
    assert sum(n for (table, _), n in found.items() if table == "dim_customer") >= dim


def test_resumed_runs_equal_those_never_stopped(spark, tiny):
    resumed = jobs.layered_run_incremental(spark, tiny)
    assert rows_of(resumed.drop("resumed")) == rows_of(jobs.layered_run(spark, tiny))
    assert {r.run_id for r in resumed.where("resumed").collect()} == {
        r.run_id for r in resumed.collect() if r.run_id >= jobs.STOP}
