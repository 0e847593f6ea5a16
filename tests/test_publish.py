import datetime as dt

import pytest
from pyspark.sql import functions as F

from sedimart.plans import catalog as C
from sedimart.plans.publish import (AmbiguousMerge, audit_stamp, merge_into, overwrite_present_partitions,
                                    replace_partition)
from sedimart.session import new_storage_root
from sedimart.sources import schemas as S


def orders(spark, ids):
    return spark.createDataFrame([(i, 1, "item", "name", None, None) for i in ids], S.ORDER_SOURCE)


def write(spark, wh, ids, run):
    replace_partition(spark, wh.table(C.ORDERS), audit_stamp(orders(spark, ids), run, dt.datetime.now()), run)


def stored(wh):
    return sorted((r.order_id, r.partition) for r in wh.read(C.ORDERS).collect())


def test_replace_rerun_and_empty_batch(spark):
    wh = C.Warehouse(spark, new_storage_root(spark, "test-replace"))
    wh.create_tables([C.ORDERS])
    write(spark, wh, ["a", "b"], "2024-01-01-00-00")
    write(spark, wh, ["c"], "2024-02-01-00-00")
    write(spark, wh, ["c"], "2024-02-01-00-00")
    assert stored(wh) == [("a", "2024-01-01-00-00"), ("b", "2024-01-01-00-00"), ("c", "2024-02-01-00-00")]
    write(spark, wh, [], "2024-02-01-00-00")
    assert stored(wh) == [("a", "2024-01-01-00-00"), ("b", "2024-01-01-00-00")]


def test_date_like_run_id_reads_back_as_text(spark):
    wh = C.Warehouse(spark, new_storage_root(spark, "test-datelike"))
    wh.create_tables([C.ORDERS])
    write(spark, wh, ["a"], "2024-01-01")
    got = wh.read(C.ORDERS).select("partition").first()
    assert got.partition == "2024-01-01" and dict(wh.read(C.ORDERS).dtypes)["partition"] == "string"


def test_view_follows_newest_gold_partition(spark):
    wh = C.Warehouse(spark, new_storage_root(spark, "test-view"))
    wh.create_tables([C.SALES_MART])
    wh.create_interface_view()

    def gold(state, run):
        rows = spark.createDataFrame([(dt.date(2024, 1, 1), state, 1)], S.MART)
        replace_partition(spark, wh.table(C.SALES_MART), rows.withColumn("etl_inserted", F.current_timestamp()), run)

    gold("CA", "2024-01-01-00-00")
    assert [r.state_id for r in spark.table(wh.view).collect()] == ["CA"]
    gold("NY", "2024-02-01-00-00")
    assert [r.state_id for r in spark.table(wh.view).collect()] == ["NY"]
    replace_partition(spark, wh.table(C.SALES_MART),
                      spark.createDataFrame([], S.MART).withColumn("etl_inserted", F.current_timestamp()),
                      "2024-02-01-00-00")
    assert [r.state_id for r in spark.table(wh.view).collect()] == ["CA"]


def _kv_table(spark, rows):
    root = new_storage_root(spark, "test-upsert")
    db = "t_" + root[-12:]
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}'")
    spark.sql(f"CREATE TABLE {db}.kv (k string, v string) USING parquet LOCATION '{root}/kv/v0'")
    if rows:
        spark.createDataFrame(rows, "k string, v string").write.insertInto(f"{db}.kv")
    return f"{db}.kv", f"{root}/kv"


@pytest.mark.parametrize("broadcast", [True, False])
def test_upsert_null_key_never_matches(spark, broadcast):
    table, root = _kv_table(spark, [("a", "1")])
    src = spark.createDataFrame([(None, "x")], "k string, v string")
    merge_into(spark, table, src, ["k"], root, broadcast)
    merge_into(spark, table, src, ["k"], root, broadcast)
    assert sorted(spark.table(table).collect(), key=str) == sorted(
        [("a", "1"), (None, "x"), (None, "x")], key=str)


@pytest.mark.parametrize("broadcast", [True, False])
def test_upsert_updates_and_inserts(spark, broadcast):
    table, root = _kv_table(spark, [("a", "1"), ("b", "2")])
    src = spark.createDataFrame([("a", "9"), ("c", "3")], "k string, v string")
    merge_into(spark, table, src, ["k"], root, broadcast)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("a", "9"), ("b", "2"), ("c", "3")]


def test_upsert_ambiguous_leaves_target_unchanged(spark):
    table, root = _kv_table(spark, [("a", "1")])
    src = spark.createDataFrame([("a", "8"), ("a", "9")], "k string, v string")
    with pytest.raises(AmbiguousMerge):
        merge_into(spark, table, src, ["k"], root)
    assert [tuple(r) for r in spark.table(table).collect()] == [("a", "1")]


def test_overwrite_present_partitions_leaves_others(spark):
    from sedimart.plans.publish import overwrite_present_partitions
    wh = C.Warehouse(spark, new_storage_root(spark, "test-dynamic"))
    wh.create_tables([C.ORDERS])
    write(spark, wh, ["a"], "2024-01-01-00-00")
    write(spark, wh, ["b"], "2024-02-01-00-00")
    rows = audit_stamp(orders(spark, ["c", "d"]), "2024-02-01-00-00", dt.datetime.now())
    overwrite_present_partitions(spark, wh.table(C.ORDERS), rows)
    assert stored(wh) == [("a", "2024-01-01-00-00"), ("c", "2024-02-01-00-00"), ("d", "2024-02-01-00-00")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "static"


def test_partitions_are_written_without_sorting_by_them(spark):
    spark.range(1).createOrReplaceTempView("partitions_target")
    key, seen = "spark.sql.maxConcurrentOutputFileWriters", []

    class Rows:
        write = property(lambda self: self)

        def select(self, columns):
            return self

        def insertInto(self, table, overwrite):
            seen.append(int(spark.conf.get(key)))

    before = spark.conf.get(key)
    overwrite_present_partitions(spark, "partitions_target", Rows())
    assert seen[0] > 0 and spark.conf.get(key) == before
