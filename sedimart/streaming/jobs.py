"""Structured Streaming versions of the ingest, latest-state and run-by-run jobs.

The extracts are read as file streams of run-partitioned Parquet. Every
micro-batch is stored under its number, so repeating one changes nothing,
and progress lives in the stream checkpoint plus a run log table, so a query
stopped at any point and restarted with the same checkpoint resumes without
loss or repeats.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sedimart.operators import history as H
from sedimart.operators.fact import sales_mart
from sedimart.operators.scd2 import check_batch
from sedimart.plans import catalog as C
from sedimart.plans.dimension import CURRENT
from sedimart.plans.publish import replace_partition
from sedimart.sources import feeds
from sedimart.sources import schemas as S


def stage_by_run(feed: DataFrame, location: str) -> str:
    """Add a feed's rows to a landing zone laid out as one Parquet folder per run id.

    Every task writes its own files into the run folders, so a large run is
    spread over many files rather than funnelled through one task.
    """
    feed.write.mode("append").partitionBy("run_id").parquet(location)
    return location


def read_stream(spark: SparkSession, location: str, schema: S.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(location)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# --- ingest: append each row once into its run partition -------------------------

BRONZE_ORDER_STREAM = S.StructType(S.ORDER_SOURCE.fields + [S.PARTITION])


def ingest_orders(spark: SparkSession, stream: DataFrame, location: str, checkpoint: str) -> DataFrame:
    """Append streamed order rows under ``partition = run_id`` exactly once.

    Spark's file sink commits each micro-batch in its metadata log, so a
    restart with the same checkpoint neither loses nor repeats rows, and
    readers of ``location`` see committed files only.
    """
    rows = stream.select(*S.names(S.ORDER_SOURCE), F.col("run_id").alias("partition"))
    _run(rows.writeStream.format("parquet").partitionBy("partition").option("path", location),
         checkpoint)
    return read_ingested(spark, location)


def read_ingested(spark: SparkSession, location: str) -> DataFrame:
    """Committed ingested rows; the partition column is read as text, never as a date."""
    return spark.read.schema(BRONZE_ORDER_STREAM).parquet(location)


# --- latest state per order ----------------------------------------------------------

LATEST_ORDER_COLUMNS = S.names(S.ORDER_SOURCE) + ["run_id", "landed_at"]


def _rank_latest(rows: DataFrame) -> DataFrame:
    """One row per order id: greatest landed_at, then run id, then a delivered row."""
    w = Window.partitionBy("order_id").orderBy(
        F.desc_nulls_last("landed_at"), F.desc_nulls_last("run_id"),
        F.col("delivered_on").isNull().asc(), *[F.asc_nulls_last(c) for c in S.names(S.ORDER_SOURCE)[1:]])
    return rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def _kept_batches(stream: DataFrame, location: str, checkpoint: str, reduce=lambda rows: rows) -> DataFrame:
    """Store every micro-batch under its number and return all rows stored so far.

    A micro-batch repeated after a stop is written as a further attempt, and
    only the last attempt of each counts, so nothing is lost or doubled. The
    rows carry ``batch_id``.
    """
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.parquet(f"{location}/batch_id={batch_id}/attempt={time.time_ns():020d}")

    _run(stream.writeStream.foreachBatch(write), checkpoint)
    stored = _stored(spark, location, S.StructType([
        *stream.schema.fields, S.StructField("batch_id", S.LongType()), S.StructField("attempt", S.LongType())]))
    # One row per micro-batch. Joined by a shuffle, all rows of a micro-batch would meet in one task.
    last = F.broadcast(stored.groupBy("batch_id").agg(F.max("attempt").alias("attempt")))
    return stored.join(last, ["batch_id", "attempt"]).drop("attempt")


def _stored(spark: SparkSession, location: str, schema: S.StructType | str) -> DataFrame:
    """The Parquet rows below ``location``; none while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_orders(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """The latest delivery of every order streamed so far.

    Each micro-batch is reduced to one row per order and stored below ``root``.
    Once per call, the new ones are upserted into the stored state: a new folder,
    which counts from the moment that its row is added to the list of states. A
    call that finds nothing new reads the state as it is. The choice of row
    does not depend on their order, so any micro-batch sizes, and any stops
    and restarts with the same ``root`` and ``checkpoint``, give one result.
    """
    reduced = lambda rows: _rank_latest(rows.where(F.col("order_id").isNotNull()))
    batches = _kept_batches(stream, f"{root}/latest_orders", checkpoint, reduced)
    states = "last_batch bigint, state bigint"
    newest = _stored(spark, f"{root}/latest_order_states", states).agg(F.max(F.struct("last_batch", "state"))).first()[0]
    folder = f"{root}/latest_order_state"
    if newest:
        state = spark.read.parquet(f"{folder}/{newest.state}")
        batches = batches.where(F.col("batch_id") > newest.last_batch)
    else:
        state = batches.select(LATEST_ORDER_COLUMNS).limit(0)
    last_batch = batches.agg(F.max("batch_id")).first()[0]
    if last_batch is None:
        return state
    number = time.time_ns()
    _rank_latest(state.unionByName(batches.select(LATEST_ORDER_COLUMNS))).write.parquet(f"{folder}/{number}")
    (spark.createDataFrame([(last_batch, number)], states).coalesce(1)
     .write.mode("append").parquet(f"{root}/latest_order_states"))
    return spark.read.parquet(f"{folder}/{number}")


# --- run by run: dimension merge and gold rows -----------------------------------------

RUN_LOG = "run_id string, applied boolean, reason string, batch_id bigint, order_rows bigint"


def create_run_log(spark: SparkSession, wh: C.Warehouse, name: str = "run_log") -> str:
    """One row each time a run was processed: up to which micro-batch and order count."""
    table = wh.table(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({RUN_LOG}) USING parquet LOCATION '{wh.location(name)}'")
    return table


def _progress(spark: SparkSession, log_table: str) -> dict[str, tuple[int, int]]:
    """Per run, the last micro-batch merged and the orders counted; a row per run."""
    done = spark.table(log_table).groupBy("run_id").agg(F.max("batch_id").alias("b"), F.max("order_rows").alias("n"))
    return {r.run_id: (r.b, r.n) for r in done.collect()}


def _log_run(spark: SparkSession, log_table: str, run_id: str, reason: str | None, batch_id: int,
             order_rows: int) -> None:
    spark.createDataFrame([(run_id, reason is None, reason, batch_id, order_rows)], RUN_LOG).write.insertInto(log_table)


def _before_runs(spark: SparkSession, wh: C.Warehouse) -> DataFrame:
    """The dimension as it stood before the first run, from where late rows are judged."""
    location = wh.location("dimension_before_runs")
    if not wh.dimension.newest_run():
        wh.read(C.DIM_CUSTOMER).write.mode("overwrite").parquet(location)
    return spark.read.schema(S.DIMENSION).parquet(location)


def _merge_run(landed: DataFrame, wh: C.Warehouse, run_id: str) -> str | None:
    """Merge a run's customers; returns why the run is skipped, if it is."""
    rows = feeds.customer_batch(landed, run_id).persist()
    try:
        check = check_batch(rows)
        if not check.fit:
            return ",".join(check.reasons())
        wh.dimension.commit(wh.dimension.merge(rows, run_id, check), run_id)
    finally:
        rows.unpersist()


def _last_batches(landed: DataFrame) -> dict[str, int]:
    found = landed.groupBy("run_id").agg(F.max("batch_id").alias("b")).where("run_id is not null")
    return {r.run_id: r.b for r in found.collect()}


def _merge_late(landed: DataFrame, before: DataFrame, wh: C.Warehouse, last: str) -> dict[str, str | None]:
    """Store the dimension that the runs up to ``last`` give with all rows known by now.

    Returns for each of these runs why it is skipped, if it is.
    """
    known = landed.where(F.col("run_id") <= last)
    wh.dimension.load(H.final_dimension(known, before), last)
    return {r.run_id: r.reason for r in H.run_verdicts(known).select("run_id", "reason").collect()}


def customer_scd2(spark: SparkSession, stream: DataFrame, wh: C.Warehouse, checkpoint: str,
                  log_table: str) -> DataFrame:
    """Apply streamed customer rows to the dimension, one merge per run, in run order.

    Everything that has arrived is stored first. A run is then merged whole,
    from however many micro-batches it came in, and logged (applied, or skipped
    with its reason). Rows of a run that come after it, or after a later run, was
    merged change what followed: the runs so far are then replayed in one pass,
    each judged by all of its rows. A restart resumes at the first run not yet logged.
    """
    landed = _kept_batches(stream, f"{wh.location('customer_landing')}", checkpoint)
    before, done, batches = _before_runs(spark, wh), _progress(spark, log_table), _last_batches(landed)
    last = max(done, default="")
    late = sorted(r for r, batch in batches.items() if r <= last and batch > done.get(r, (-1, 0))[0])
    if late:
        reasons = _merge_late(landed, before, wh, last)
        for run_id in late:
            _log_run(spark, log_table, run_id, reasons[run_id], batches[run_id], 0)
    for run_id in sorted(r for r in batches if r > last):
        _log_run(spark, log_table, run_id, _merge_run(landed, wh, run_id), batches[run_id], 0)
    return wh.read(C.DIM_CUSTOMER)


def sales_mart_runs(spark: SparkSession, customer_stream: DataFrame, orders_location: str,
                    wh: C.Warehouse, checkpoint: str, log_table: str) -> DataFrame:
    """Per run, in run order: merge the run's customers, then replace gold partition R.

    A run of either feed gets its partition. Its orders come from the ingested
    order stream (pruned to partition R). Orders that arrive late are counted by
    the customers current after their own run, not by today's. Customers that
    arrive late are treated as in :func:`customer_scd2`, and the partitions of
    their run and all later ones are counted again.
    """
    landed = _kept_batches(customer_stream, f"{wh.location('customer_landing')}", checkpoint)
    customers = _last_batches(landed)
    ingested = read_ingested(spark, orders_location)
    orders = {r["partition"]: r["count"] for r in ingested.groupBy("partition").count().collect()}
    before, done = _before_runs(spark, wh), _progress(spark, log_table)
    last, runs = max(done, default=""), sorted(customers.keys() | orders.keys())

    def publish(run_id: str, mart: DataFrame, reason: str | None) -> None:
        replace_partition(spark, wh.table(C.SALES_MART), mart.withColumn("etl_inserted", F.current_timestamp()), run_id)
        _log_run(spark, log_table, run_id, reason, customers.get(run_id, -1), orders.get(run_id, 0))

    past = [r for r in runs if r <= last]
    late = [r for r in past if customers.get(r, -1) > done.get(r, (-1, 0))[0]]
    changed = [r for r in past if (late and r >= late[0]) or orders.get(r, 0) != done.get(r, (-1, -1))[1]]
    if changed:
        reasons = _merge_late(landed, before, wh, last) if late else {}
        held = H.segments(H.timeline(landed.where(F.col("run_id") <= last), before))
        marts = H.marts_all_runs(ingested.where(F.col("partition").isin(changed))
                                 .withColumnRenamed("partition", "run_id"), held).persist()
        for run_id in changed:
            publish(run_id, marts.where(F.col("partition") == run_id).drop("partition"), reasons.get(run_id))
        marts.unpersist()
    for run_id in runs[len(past):]:
        reason = _merge_run(landed, wh, run_id) if run_id in customers else None
        rows = ingested.where(F.col("partition") == run_id).select(S.names(S.ORDER_SOURCE))
        publish(run_id, sales_mart(rows, wh.dimension.rows(None, CURRENT)), reason)
    return wh.read(C.SALES_MART).select("partition", "deliver_date", "state_id", "num_orders")
