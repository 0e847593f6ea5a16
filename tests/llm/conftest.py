import pytest

SCHEMA = "doc_id long, text string, score string, length int"


@pytest.fixture
def make_docs(spark):
    """Documents with columns whose names the operators also use inside."""
    return lambda rows: spark.createDataFrame([(i, t, "own", 1) for i, t in rows], SCHEMA)


@pytest.fixture
def odd_docs(make_docs):
    # Made up for the tests: null, empty, blank, repeated, and very long texts.
    long = " ".join(f"word{i % 997}x{i}" for i in range(60_000))
    return make_docs([(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (4, "one two"), (5, "one two"),
                      (6, long), (7, long), (None, "no id here"), (8, "Ünï ÇØdé 日本語 テキスト 😀")])
