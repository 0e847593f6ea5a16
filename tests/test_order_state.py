"""Reports over all runs, against expected-result SQL and the facts of each run."""

import os

import duckdb
import pytest

from sedimart import jobs
from sedimart.operators import history, order_state, profile

from helpers import bag, rows_of

CASES = [
    (jobs.order_report_to_date, order_state.ORDER_REPORT_TO_DATE_SQL),
    (jobs.delivery_time_report, order_state.DELIVERY_TIME_REPORT_SQL),
    (jobs.extract_profile, profile.EXTRACT_PROFILE_SQL),
    (jobs.late_version_rebuild, history.REBUILT_DIMENSION_SQL),
]


@pytest.fixture(scope="module", params=["tiny", "odd"])
def tables(request, spark):
    folder = request.getfixturevalue(request.param)
    con = duckdb.connect()
    for t in ("customer_feed", "order_feed", "dim_customer_base"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    con.register("final_dimension", jobs.replayed_dimension(spark, folder).toArrow())
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, tables, job, sql):
    folder, con = tables
    assert rows_of(job(spark, folder)) == bag(con.sql(sql).fetchall())


def test_snapshots_give_each_runs_fact_its_keys(spark, tables):
    folder, _ = tables
    snapshots = jobs.dimension_snapshots(spark, folder).select("run_id", "id", "customer_sur_id")
    orders = jobs.feeds.order_feed(spark, folder)
    joined = orders.join(snapshots, (orders.run_id == snapshots.run_id) & (orders.customer_id == snapshots.id), "left")
    facts = jobs.facts_all_runs(spark, folder)
    assert rows_of(joined.select(orders.run_id, "order_id", "customer_sur_id")) == rows_of(
        facts.select("partition", "order_id", "customer_sur_id"))


def test_order_statistics_of_small_groups(spark):
    rows = spark.createDataFrame(
        [("a", v) for v in (5, 1, 1, 9)] + [(None, 7)] + [("b", v) for v in range(1, 12)], "g string, v long")
    shares = {"half": (1, 2), "most": (9, 10)}
    for bucket in (1, 3, 100):
        found = order_state.order_statistics(rows, ["g"], "v", shares, bucket)
        assert {tuple(r) for r in found.collect()} == {("a", 1, 9), (None, 7, 7), ("b", 6, 10)}
