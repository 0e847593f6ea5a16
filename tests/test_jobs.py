"""Jobs that publish, gate or repeat runs, against what their inputs say."""

from collections import Counter

import pytest

from sedimart import jobs
from sedimart.operators import quality as Q
from sedimart.operators.scd2 import BatchRejected
from sedimart.sources import feeds

from helpers import rows_of


def test_published_layer_counts_what_each_mode_wrote(spark, tiny):
    orders = feeds.order_batch(feeds.order_feed(spark, tiny), jobs.FIRST_RUN).count()
    customers = feeds.customer_batch(feeds.customer_feed(spark, tiny), jobs.FIRST_RUN).count()
    changes = jobs.change_set(spark, tiny).count()
    assert rows_of(jobs.published_layer(spark, tiny)) == [
        ("customer", "replace", customers), ("dim_customer", "skip", 0),
        ("dim_customer_changes", "upsert", changes), ("orders", "replace", orders)]


def test_repeated_run_leaves_the_dimension_of_one_run(spark, tiny):
    assert rows_of(jobs.restart_after_stop(spark, tiny)) == rows_of(jobs.merged_dimension(spark, tiny))


def test_every_suite_is_evaluated_for_an_unfit_batch(spark, odd):
    with pytest.raises(BatchRejected):
        jobs.dimension_after_run(spark, odd)
    assert jobs.suites_for_run(spark, odd).count() == 5
    with pytest.raises((Q.QualityGateFailed, BatchRejected)):
        jobs.gate_for_run(spark, odd)


def test_rebuilt_gold_and_stale_keys_follow_from_the_stored_fact(spark, tiny):
    state = {r.customer_sur_id: r.state_id for r in jobs.replayed_dimension(spark, tiny).where("current").collect()}
    facts = jobs.facts_all_runs(spark, tiny).collect()
    counts = Counter((f.partition, f.delivered_on and f.delivered_on.date(), state.get(f.customer_sur_id))
                     for f in facts)
    rebuilt = {(r.partition, r.deliver_date, r.state_id): r.num_orders
               for r in jobs.gold_rebuild_all_runs(spark, tiny).collect()}
    assert rebuilt == counts
    stale = Counter((f.partition, f.order_id, f.customer_id, f.customer_sur_id) for f in facts
                    if f.customer_sur_id and f.customer_sur_id not in state)
    assert Counter(map(tuple, jobs.stale_fact_keys(spark, tiny).collect())) == stale
