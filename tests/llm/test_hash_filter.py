import numpy as np

from sedimart.llm.hash_filter import hash_filter, passes


def test_every_wanted_hash_passes_and_few_others(spark):
    wanted = np.random.default_rng(1).integers(-2**63, 2**63, 5_000)
    marked = hash_filter(spark.createDataFrame([(int(h),) for h in wanted], "hash long"))
    assert passes(wanted, marked).all()
    assert passes(np.arange(100_000), marked).mean() < 0.02
    assert passes(np.empty(0, np.int64), marked).tolist() == []


def test_nothing_passes_an_empty_filter(spark):
    assert not passes(np.arange(1_000), hash_filter(spark.createDataFrame([], "hash long"))).any()
