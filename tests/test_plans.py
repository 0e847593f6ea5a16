"""Plan shape: pruning, pushdown, no Python in the hot path, no cartesian products."""

from sedimart import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only(spark, tiny):
    p = plan(jobs.sales_mart(spark, tiny))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_batch_filter_reaches_the_scan(spark, tiny):
    p = jobs.fact_for_run(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "2025-01-06-02-00" in p
    executed = plan(jobs.fact_for_run(spark, tiny))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,2025-01-06-02-00)]" in executed


def test_all_runs_mart_pre_aggregates_before_the_join(spark, tiny):
    p = plan(jobs.sales_mart_all_runs(spark, tiny))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert p.count("HashAggregate") >= 2


def test_interface_view_prunes_to_one_partition(spark, tiny):
    df = jobs.interface_view(spark, tiny)
    p = plan(df)
    assert "PartitionFilters" in p and "partition" in p
