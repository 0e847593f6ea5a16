"""Reports on hand-built inputs where every kind of finding occurs."""

from sedimart.functions.keys import FAR_FUTURE_TEXT

from helpers import T, dimension

FAR = T(FAR_FUTURE_TEXT)
T0, T1, T2, T3 = (T(f"2024-0{m}-01 00:00:00") for m in (1, 2, 3, 4))


def _key(spark, i, t):
    from sedimart.functions.keys import surrogate_key
    return spark.createDataFrame([(i, t)], "id bigint, t timestamp_ntz").select(surrogate_key("id", "t")).first()[0]


def test_stale_rows_lie_below_the_newest_of_two_current_versions(spark):
    from sedimart.operators import history
    from sedimart.sources import schemas as S

    c0 = T("2020-01-01 00:00:00")
    dim = dimension(spark, [(1, _key(spark, 1, t), "a", "b", "CA", c0, t, True, t, FAR, "r") for t in (T0, T2)])
    feed = spark.createDataFrame([(1, "a", "b", "NY", c0, t, run, t) for run, t in (("r1", T0), ("r2", T1), ("r3", T3))],
                                 S.CUSTOMER_FEED)
    found = {(r.run_id, r.current_updated) for r in history.stale_rows(feed, dim).collect()}
    assert found == {("r1", T2), ("r2", T2)}
