"""Streaming jobs: restart without loss or repeats, and equality with batch results."""

from pyspark.sql import functions as F

from sedimart import jobs
from sedimart.operators import history as H
from sedimart.plans import catalog as C
from sedimart.session import new_storage_root
from sedimart.sources import feeds
from sedimart.sources import schemas as S
from sedimart.streaming import jobs as SJ

from helpers import rows_of


def _land(feed, location, runs):
    SJ.stage_by_run(feed.where(F.col("run_id").isin(runs)), location)


def test_customer_stream_resumes_after_stop(spark, tiny):
    cf, dim = feeds.customer_feed(spark, tiny), feeds.dim_customer_base(spark, tiny)
    runs = feeds.run_ids(cf)
    root = new_storage_root(spark, "test-stream-scd2")
    wh = C.Warehouse(spark, f"{root}/warehouse")
    wh.create_tables([C.DIM_CUSTOMER])
    wh.load_dimension(dim)
    log = SJ.create_run_log(spark, wh)
    half = len(runs) // 2
    _land(cf, f"{root}/landing", runs[:half])
    stream = SJ.read_stream(spark, f"{root}/landing", S.CUSTOMER_FEED)
    SJ.customer_scd2(spark, stream, wh, f"{root}/chk", log)
    assert spark.table(log).count() == half
    _land(cf, f"{root}/landing", runs[half:])
    stream = SJ.read_stream(spark, f"{root}/landing", S.CUSTOMER_FEED)
    out = SJ.customer_scd2(spark, stream, wh, f"{root}/chk", log)
    assert sorted(r.run_id for r in spark.table(log).collect()) == runs
    assert rows_of(out) == rows_of(H.final_dimension(cf, dim))


def test_order_ingest_exactly_once_across_restart(spark, tiny):
    of = feeds.order_feed(spark, tiny)
    runs = feeds.run_ids(of)
    root = new_storage_root(spark, "test-stream-ingest")
    _land(of, f"{root}/landing", runs[:10])
    SJ.ingest_orders(spark, SJ.read_stream(spark, f"{root}/landing", S.ORDER_FEED, 2),
                     f"{root}/bronze", f"{root}/chk")
    _land(of, f"{root}/landing", runs[10:])
    out = SJ.ingest_orders(spark, SJ.read_stream(spark, f"{root}/landing", S.ORDER_FEED, 2),
                           f"{root}/bronze", f"{root}/chk")
    expected = of.select(*S.names(S.ORDER_SOURCE), F.col("run_id").alias("partition"))
    assert rows_of(out) == rows_of(expected)


def test_latest_orders_independent_of_batch_size(spark, tiny):
    of = feeds.order_feed(spark, tiny)
    results = []
    for per_trigger in (None, 3):
        root = new_storage_root(spark, "test-stream-latest")
        SJ.stage_by_run(of, f"{root}/landing")
        stream = SJ.read_stream(spark, f"{root}/landing", S.ORDER_FEED, per_trigger)
        results.append(rows_of(SJ.latest_orders(spark, stream, root, f"{root}/chk")))
    assert results[0] == results[1]
    assert len(results[0]) == of.where("order_id IS NOT NULL").select("order_id").distinct().count()


def test_latest_orders_survive_a_restart(spark, tiny):
    of = feeds.order_feed(spark, tiny)
    runs = feeds.run_ids(of)
    root = new_storage_root(spark, "test-stream-latest-restart")
    for part in (runs[:10], runs[10:]):
        _land(of, f"{root}/landing", part)
        out = SJ.latest_orders(spark, SJ.read_stream(spark, f"{root}/landing", S.ORDER_FEED), root, f"{root}/chk")
    assert out.count() == of.where("order_id IS NOT NULL").select("order_id").distinct().count()


def test_stored_micro_batches_are_read_without_a_shuffle_of_their_rows(spark, tiny):
    root = new_storage_root(spark, "test-stream-kept")
    SJ.stage_by_run(feeds.order_feed(spark, tiny), f"{root}/landing")
    stream = SJ.read_stream(spark, f"{root}/landing", S.ORDER_FEED)
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as if the stored rows were too many for Spark to guess the join
    try:
        kept = SJ._kept_batches(stream, f"{root}/kept", f"{root}/chk")
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert kept.count() == feeds.order_feed(spark, tiny).count()
    finally:
        spark.conf.set(key, previous)


def test_late_parts_of_a_run_and_order_only_runs_reach_the_mart(spark, tiny):
    # Made up for the test: one run landing in two parts and one without customers.
    first, second = "2030-01-07-02-00", "2030-01-14-02-00"
    day = "timestamp_ntz'2030-01-01 00:00:00'"
    customers = spark.range(1, 3).selectExpr(
        "id", "'A' first_name", "'B' last_name", "'CA' state_id", f"{day} datetime_created",
        f"{day} datetime_updated", f"'{first}' run_id", f"{day} landed_at")
    orders = spark.range(1, 5).selectExpr(
        "cast(id as string) order_id", "1 + id % 2 customer_id", "'i' item_id", "'n' item_name",
        f"{day} delivered_on", f"{day} datetime_order_placed",
        f"if(id = 4, '{second}', '{first}') run_id", f"{day} landed_at")
    root = new_storage_root(spark, "test-stream-late")
    wh = C.Warehouse(spark, f"{root}/warehouse")
    wh.create_tables([C.DIM_CUSTOMER, C.SALES_MART])
    wh.load_dimension(feeds.dim_customer_base(spark, tiny).limit(0))
    log = SJ.create_run_log(spark, wh)
    for customer, placed in (("id = 1", "order_id = '1'"), ("id = 2", "order_id <> '1'")):
        SJ.stage_by_run(S.bind(customers.where(customer), S.CUSTOMER_FEED), f"{root}/landing/customers")
        SJ.stage_by_run(S.bind(orders.where(placed), S.ORDER_FEED), f"{root}/landing/orders")
        SJ.ingest_orders(spark, SJ.read_stream(spark, f"{root}/landing/orders", S.ORDER_FEED),
                         f"{root}/bronze", f"{root}/chk/orders")
        mart = SJ.sales_mart_runs(spark, SJ.read_stream(spark, f"{root}/landing/customers", S.CUSTOMER_FEED),
                                  f"{root}/bronze", wh, f"{root}/chk/mart", log)
    assert {r.id for r in wh.read(C.DIM_CUSTOMER).collect()} == {1, 2}
    assert {(r.partition, r.state_id, r.num_orders) for r in mart.collect()} == {(first, "CA", 3), (second, "CA", 1)}


def test_late_rows_count_as_if_they_had_come_in_time(spark, tiny):
    # Made up for the test: customer 1 moves in the second run, and the first run is
    # completed only after it, once by a good row and once by a row that makes it unfit.
    first, second = "2030-01-07-02-00", "2030-01-14-02-00"
    time = "timestamp_ntz'2030-01-0{} 00:00:00'"

    def customer(id, state, day, run):
        return spark.sql(f"SELECT {id} id, 'A' first_name, 'B' last_name, '{state}' state_id, {time.format(1)} "
                         f"datetime_created, {time.format(day)} datetime_updated, '{run}' run_id, {time.format(9)} landed_at")

    def order(id, customer_id, run):
        return spark.sql(f"SELECT '{id}' order_id, {customer_id} customer_id, 'i' item_id, 'n' item_name, {time.format(1)} "
                         f"delivered_on, {time.format(1)} datetime_order_placed, '{run}' run_id, {time.format(9)} landed_at")

    deliveries = [
        (customer(1, "CA", 1, first).union(customer(1, "NY", 2, second)), order("a", 1, first).union(order("b", 1, second))),
        (customer(2, "TX", 1, first), order("c", 1, first).union(order("d", 2, second))),
        (customer(2, "WA", 2, first), order("e", 2, first)),
    ]
    root = new_storage_root(spark, "test-stream-late-rows")
    wh = C.Warehouse(spark, f"{root}/warehouse")
    wh.create_tables([C.DIM_CUSTOMER, C.SALES_MART])
    base = feeds.dim_customer_base(spark, tiny).limit(0)
    wh.load_dimension(base)
    log = SJ.create_run_log(spark, wh)
    customers, orders = None, None
    for more_customers, more_orders in deliveries:
        more_customers, more_orders = S.bind(more_customers, S.CUSTOMER_FEED), S.bind(more_orders, S.ORDER_FEED)
        customers = more_customers if customers is None else customers.union(more_customers)
        orders = more_orders if orders is None else orders.union(more_orders)
        SJ.stage_by_run(more_customers, f"{root}/landing/customers")
        SJ.stage_by_run(more_orders, f"{root}/landing/orders")
        SJ.ingest_orders(spark, SJ.read_stream(spark, f"{root}/landing/orders", S.ORDER_FEED),
                         f"{root}/bronze", f"{root}/chk/orders")
        mart = SJ.sales_mart_runs(spark, SJ.read_stream(spark, f"{root}/landing/customers", S.CUSTOMER_FEED),
                                  f"{root}/bronze", wh, f"{root}/chk/mart", log)
        held = H.segments(H.timeline(customers, base))
        assert rows_of(mart) == rows_of(H.marts_all_runs(orders, held).select(mart.columns))
        assert rows_of(wh.read(C.DIM_CUSTOMER)) == rows_of(H.final_dimension(customers, base))
    assert {r.state_id for r in mart.where(F.col("partition") == first).collect()} == {None}


def test_customer_stream_needs_no_orders(spark, tiny, tmp_path):
    feed, base = feeds.customer_feed(spark, tiny), feeds.dim_customer_base(spark, tiny)
    feed = feed.where(F.col("run_id") == feeds.run_ids(feed)[0])
    feed.write.parquet(f"{tmp_path}/customer_feed.parquet")
    base.write.parquet(f"{tmp_path}/dim_customer_base.parquet")
    assert rows_of(jobs.streaming_customer_scd2(spark, str(tmp_path))) == rows_of(H.final_dimension(feed, base))
