import pytest

from sedimart.operators import quality as Q


def _one(df):
    r = df.collect()
    assert len(r) == 1
    r = r[0]
    return r.element_count, r.missing_count, r.unexpected_count, r.success


def test_not_null_rule(spark):
    df = spark.createDataFrame([("a",), (None,), (None,)], "v string")
    assert _one(Q.evaluate_suite(df, "d", [Q.Rule(Q.NOT_NULL, "v")])) == (3, 2, 2, False)


def test_unique_rule(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "v string")
    assert _one(Q.evaluate_suite(df, "d", [Q.Rule(Q.UNIQUE, "v")])) == (5, 2, 2, False)


@pytest.mark.parametrize("rule", [Q.NOT_NULL, Q.UNIQUE])
def test_empty_input_passes(spark, rule):
    df = spark.createDataFrame([], "v string")
    assert _one(Q.evaluate_suite(df, "d", [Q.Rule(rule, "v")])) == (0, 0, 0, True)


def test_gate_raises_naming_dataset(spark):
    ok = spark.createDataFrame([("a",)], "v string")
    bad = spark.createDataFrame([(None,)], "v string")
    results = (Q.evaluate_suite(ok, "good", [Q.Rule(Q.NOT_NULL, "v")])
               .unionByName(Q.evaluate_suite(bad, "broken", [Q.Rule(Q.NOT_NULL, "v")])))
    with pytest.raises(Q.QualityGateFailed, match="broken"):
        Q.gate(results)


def test_summary_counts_latest_result_once(spark):
    import datetime as dt
    rows = [("r1", "orders", "unique", "order_id", 3, 0, 2, False, dt.datetime(2025, 1, 1)),
            ("r1", "orders", "unique", "order_id", 3, 0, 0, True, dt.datetime(2025, 1, 2)),
            ("r1", "customer", "not_null", "id", 3, 1, 1, False, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "run_id string, dataset string, rule string, column_name string, "
                                     "element_count bigint, missing_count bigint, unexpected_count bigint, "
                                     "success boolean, validated_at timestamp")
    got = {(r.dataset): (r.rules, r.failed, r.success, r.unexpected_total) for r in Q.summary(df).collect()}
    assert got == {"orders": (1, 0, True, 0), "customer": (1, 1, False, 1)}


def test_distinct_values_are_not_gathered_before_the_shuffle(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", None), ("b", "x")], "run_id string, v string")
    counts = Q.unique_counts(rows, "v", ["run_id"])
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning")
    assert {(r.run_id, r.element_count, r.missing_count, r.unexpected_count) for r in counts.collect()} == {
        ("a", 3, 1, 2), ("b", 1, 0, 0)}
