"""The layered job: batched bronze against the plain run-by-run frame."""

import pytest
from pyspark.sql import functions as F

from sedimart.operators import history as H
from sedimart.operators import quality as Q
from sedimart.operators.scd2 import BatchRejected
from sedimart.plans import catalog as C
from sedimart.plans.layers import MissingInput, SalesMartJob
from sedimart.session import new_storage_root
from sedimart.sources import feeds
from sedimart.sources import schemas as S

from helpers import T, dimension, rows_of


def _job(spark, d, purpose):
    cf, of = feeds.customer_feed(spark, d), feeds.order_feed(spark, d)
    wh = C.new_warehouse(spark, new_storage_root(spark, purpose), dim_base=feeds.dim_customer_base(spark, d),
                         mart_history=feeds.mart_history(spark, d))
    return wh, SalesMartJob(spark, wh, cf, of)


def _tables(wh):
    out = {}
    for name in (C.CUSTOMER, C.ORDERS, C.FCT_ORDERS, C.SALES_MART, C.DIM_CUSTOMER):
        df = wh.read(name)
        out[name] = rows_of(df.drop("etl_inserted") if "etl_inserted" in df.columns else df)
    results = wh.read(C.VALIDATION_RESULTS).drop("validated_at")
    out["results"] = rows_of(results)
    return out


def test_run_all_equals_layer_by_layer(spark, tiny):
    wh_a, job_a = _job(spark, tiny, "test-layers-a")
    runs = feeds.run_ids(job_a.customer_feed, job_a.order_feed)[8:12]
    statuses = {r.run_id: r.status for r in job_a.run_all(runs).collect()}
    assert len(set(statuses.values())) > 1
    wh_b, job_b = _job(spark, tiny, "test-layers-b")
    expected = {}
    for run_id in runs:
        expected[run_id] = "published"
        for layer in job_b.LAYERS:
            try:
                job_b.run_layer(layer, run_id)
            except (Q.QualityGateFailed, BatchRejected, MissingInput):
                expected[run_id] = f"{layer}_failed"
                break
    assert statuses == expected
    assert _tables(wh_a) == _tables(wh_b)


def test_missing_bronze_raises(spark, tiny):
    _, job = _job(spark, tiny, "test-layers-missing")
    with pytest.raises(MissingInput):
        job.run_layer("silver", "2025-01-06-02-00")


def test_failed_gate_stores_results_and_writes_nothing(spark, odd):
    wh, job = _job(spark, odd, "test-layers-gate")
    failing = [r.run_id for r in Q.not_null_counts(job.customer_feed, "id", ["run_id"])
               .where(~F.col("success")).collect()]
    run_id = sorted(failing)[0]
    with pytest.raises(Q.QualityGateFailed):
        job.run_layer("bronze", run_id)
    assert wh.read(C.VALIDATION_RESULTS).where(F.col("run_id") == run_id).count() == 2
    assert wh.read(C.CUSTOMER).count() == 0 and wh.read(C.ORDERS).count() == 0


def test_run_found_in_the_order_feed_only_is_published(spark, tiny):
    wh, full = _job(spark, tiny, "test-layers-orders-only")
    first, second = feeds.run_ids(full.order_feed)[:2]
    job = SalesMartJob(spark, wh, full.customer_feed.where(F.col("run_id") == first),
                       full.order_feed.where(F.col("run_id").isin(first, second)))
    together = {r.run_id: r.status for r in job.run_all().collect()}
    _, alone = _job(spark, tiny, "test-layers-orders-only-b")
    alone.customer_feed, alone.order_feed = job.customer_feed, job.order_feed
    for run_id in (first, second):
        try:
            for layer in alone.LAYERS:
                alone.run_layer(layer, run_id)
            expected = "published"
        except Q.QualityGateFailed:
            expected = f"{layer}_failed"
        assert together[run_id] == expected


def test_failed_run_leaves_the_results_of_earlier_runs_as_they_are(spark, monkeypatch):
    # Made up for the test: customer 1 has two current versions, so its order in run r2 gives two fact rows.
    at, far = T("2024-01-01 00:00:00"), T("2099-01-01 12:00:00")
    dim = dimension(spark, [(i, key, "first", "last", "CA", at, at, True, at, far, "r0")
                            for i, key in ((1, "a"), (1, "b"), (2, "c"))])
    orders = spark.createDataFrame([(f"order{n}", customer, "item", "name", at, at, f"r{n}", at)
                                    for n, customer in ((1, 2), (2, 1), (3, 2))], S.ORDER_FEED)
    wh = C.new_warehouse(spark, new_storage_root(spark, "test-layers-again"), dim_base=dim)
    job = SalesMartJob(spark, wh, spark.createDataFrame([], S.CUSTOMER_FEED), orders)
    joined, facts_all_runs = [], H.facts_all_runs

    def recorded(feed, *args):
        joined.append(feeds.run_ids(feed))
        return facts_all_runs(feed, *args)

    monkeypatch.setattr(H, "facts_all_runs", recorded)
    _, results = job._silver_history(["r1", "r2", "r3"])
    assert {r: all(row[-2] for row in rows) for r, rows in results.items()} == {"r1": True, "r2": False, "r3": True}
    assert joined == [["r1", "r2", "r3"], ["r3"]]
