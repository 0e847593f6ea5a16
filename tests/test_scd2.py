"""Hand-sized edge cases of the type-2 merge."""

import pytest

from sedimart.functions.keys import FAR_FUTURE_TEXT
from sedimart.operators import scd2
from sedimart.sources import schemas as S

from helpers import T, customers, dimension, rows_of

T0, T1, T2 = T("2024-01-01 00:00:00"), T("2024-02-01 00:00:00"), T("2024-03-01 00:00:00")
FAR = T(FAR_FUTURE_TEXT)
KEY_1_T1 = "key-1-t1"


def base(spark):
    from pyspark.sql import functions as F
    from sedimart.functions.keys import surrogate_key
    d = dimension(spark, [(1, KEY_1_T1, "first1", "last1", "CA", T("2020-01-01 00:00:00"), T1, True, T1, FAR,
                           "run-0")])
    return d.withColumn("customer_sur_id", surrogate_key("id", "valid_from")).select(S.names(S.DIMENSION))


def merged(spark, rows, run="run-1", dim=None):
    dim = dim if dim is not None else base(spark)
    return scd2.apply_batch(dim, customers(spark, rows), run)


def test_new_key(spark):
    out = merged(spark, [(2, "NY", T1)]).collect()
    assert len(out) == 2 and all(r.current for r in out)


def test_newer_closes_old_version(spark):
    out = {r.state_id: r for r in merged(spark, [(1, "NY", T2)]).collect()}
    assert not out["CA"].current and out["CA"].valid_to == T2 and out["CA"].datetime_updated == T2
    assert out["CA"].partition == "run-1" and out["CA"].valid_from == T1
    assert out["NY"].current and out["NY"].valid_from == T2 and out["NY"].valid_to == FAR


def test_newer_with_same_attributes_is_still_a_version(spark):
    assert len(merged(spark, [(1, "CA", T2)]).collect()) == 2


def test_same_time_overwrites_in_place(spark):
    before = base(spark).first().customer_sur_id
    out = merged(spark, [(1, "NY", T1)]).collect()
    assert len(out) == 1 and out[0].state_id == "NY" and out[0].customer_sur_id == before
    assert out[0].partition == "run-1"


def test_stale_row_is_ignored(spark):
    assert rows_of(merged(spark, [(1, "NY", T0)])) == rows_of(base(spark))


def test_replay_of_closed_version_is_ignored(spark):
    first = merged(spark, [(1, "NY", T2)]).checkpoint()
    again = scd2.apply_batch(first, customers(spark, [(1, "CA", T1)]), "run-2")
    assert rows_of(again) == rows_of(first)


@pytest.mark.parametrize("rows", [[(1, "NY", T2), (1, "TX", T2)], [(None, "NY", T2)], [(1, "NY", None)]])
def test_unusable_batch_is_rejected(spark, rows):
    with pytest.raises(scd2.BatchRejected):
        merged(spark, rows)


def test_empty_batch_changes_nothing(spark):
    assert rows_of(merged(spark, [])) == rows_of(base(spark))


def test_change_set_parts(spark):
    batch = customers(spark, [(1, "NY", T2), (2, "TX", T1), (1, "NY", T0)])
    dim = base(spark)
    cs = scd2.change_set(batch, dim)
    assert cs.count() == (scd2.unmatched(batch, dim).count() + scd2.new_versions(batch, dim).count()
                          + scd2.expired(dim, batch).count())
    assert rows_of(cs.where("not current")) == rows_of(scd2.expired(dim, batch))
    assert dict(cs.dtypes)["valid_to"] == "timestamp_ntz"


def test_batch_rejects_reasons(spark):
    from pyspark.sql import functions as F
    feed = customers(spark, [(1, "NY", T2), (1, "NY", T2), (None, "TX", None), (3, "CA", T1)]).withColumn(
        "run_id", F.lit("r"))
    got = sorted((str(r.id), r.reason) for r in scd2.batch_rejects(feed).collect())
    assert got == sorted([("1", "repeated_id"), ("1", "repeated_id"), ("None", "null_id"),
                          ("None", "null_updated")])


def test_merge_joins_the_stored_rows_with_changed_keys_only(spark):
    stored = scd2.apply_batch(dimension(spark, []), customers(spark, [(i, "CA", T("2024-01-01 00:00:00")) for i in range(500)]), "r0")
    batch = customers(spark, [(i, "NY", T("2024-02-01 00:00:00")) for i in range(300)])
    changes = scd2.dimension_changes(batch, stored, "r1").persist()
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:
        assert changes.count() == 600
        # Whole change rows are too large to broadcast, their keys are not.
        size = changes._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        spark.conf.set(limit, str(int(size) // 2))
        merged = scd2.replace_changed(stored, changes)
        assert "LeftAnti, BuildRight" in merged._jdf.queryExecution().sparkPlan().toString()
        assert merged.count() == 800
    finally:
        spark.conf.set(limit, before)
        changes.unpersist()
