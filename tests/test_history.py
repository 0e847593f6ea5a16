"""The one-pass replay against the run-by-run merge it replaces."""

import pytest
from pyspark.sql import functions as F

from sedimart.operators import history as H
from sedimart.plans import catalog as C
from sedimart.plans.layers import replay_customer_runs
from sedimart.session import new_storage_root
from sedimart.sources import feeds

from helpers import rows_of


def sequential(spark, d):
    cf, dim = feeds.customer_feed(spark, d), feeds.dim_customer_base(spark, d)
    wh = C.Warehouse(spark, new_storage_root(spark, "test-replay"))
    wh.create_tables([C.DIM_CUSTOMER])
    wh.load_dimension(dim)
    log = replay_customer_runs(spark, wh, cf).collect()
    return wh.read(C.DIM_CUSTOMER), log


@pytest.fixture(scope="module", params=["tiny", "odd"])
def replayed(request, spark):
    d = request.getfixturevalue(request.param)
    seq, log = sequential(spark, d)
    cf, dim = feeds.customer_feed(spark, d), feeds.dim_customer_base(spark, d)
    return d, rows_of(seq), log, H.final_dimension(cf, dim).checkpoint()


def test_one_pass_equals_run_by_run(replayed):
    _, seq, _, fast = replayed
    assert rows_of(fast) == seq


def test_skipped_runs_match_verdicts(spark, replayed):
    d, _, log, _ = replayed
    v = H.run_verdicts(feeds.customer_feed(spark, d))
    assert sorted((r.run_id, r.applied) for r in v.collect()) == sorted((r.run_id, r.applied) for r in log)


def test_no_new_second_current_row(spark, replayed):
    d, _, _, fast = replayed
    before = (feeds.dim_customer_base(spark, d).where("current").groupBy("id").count()
              .where("count > 1").select("id"))
    many = fast.where("current").groupBy("id").count().where("count > 1").select("id")
    assert many.join(before, "id", "left_anti").count() == 0


def test_one_row_per_key(replayed):
    _, _, _, fast = replayed
    assert fast.count() == fast.select("customer_sur_id").distinct().count()


def test_run_stats_law(spark, replayed):
    d = replayed[0]
    stats = H.run_stats(feeds.customer_feed(spark, d), feeds.dim_customer_base(spark, d))
    bad = stats.where("applied AND new_ids + new_versions + overwritten + stale <> batch_rows")
    assert bad.count() == 0


def test_replay_twice_changes_nothing(spark, tiny):
    cf, dim = feeds.customer_feed(spark, tiny), feeds.dim_customer_base(spark, tiny)
    once = H.final_dimension(cf, dim).checkpoint()
    twice = H.final_dimension(cf, once)
    assert rows_of(twice) == rows_of(once)


def test_per_run_marts_sum_to_orders(spark, tiny):
    cf, of, dim = (feeds.customer_feed(spark, tiny), feeds.order_feed(spark, tiny),
                   feeds.dim_customer_base(spark, tiny))
    seg = H.segments(H.timeline(cf, dim))
    rec = H.reconciliation(of, seg)
    assert rec.where("mart_orders <> fact_rows OR fact_rows < order_rows").count() == 0
    marts = H.marts_all_runs(of, seg).groupBy("partition").agg(F.sum("num_orders").alias("n"))
    facts = H.facts_all_runs(of, seg).groupBy("partition").count()
    assert rows_of(marts) == rows_of(facts)


def test_facts_of_a_customer_with_many_orders_are_joined_in_shares(spark, tiny):
    of = feeds.order_feed(spark, tiny)
    seg = H.segments(H.timeline(feeds.customer_feed(spark, tiny), feeds.dim_customer_base(spark, tiny)))
    orders, shared = H.shared_out(of, seg, 50)
    assert orders.where("customer_id IS NOT NULL").groupBy("customer_id", "share").count().agg({"count": "max"}).first()[0] < 100
    assert rows_of(H.facts_all_runs(of, seg, 50)) == rows_of(H.facts_all_runs(of, seg))
    assert shared.select(seg.columns).distinct().count() == seg.distinct().count()
