import datetime as dt
import decimal

from pyspark.sql import DataFrame

from sedimart.sources import schemas as S


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def bag(rows) -> list:
    """Rows as a sorted list of tuples: compares as a multiset."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def rows_of(df: DataFrame) -> list:
    return bag(df.collect())


def T(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def customers(spark, rows):
    """A customer batch from (id, state, updated) tuples; names are made up for the test."""
    full = [(i, f"first{i}", f"last{i}", st, T("2020-01-01 00:00:00"), ts) for i, st, ts in rows]
    return spark.createDataFrame(full, S.CUSTOMER_SOURCE)


def dimension(spark, rows):
    return spark.createDataFrame(rows, S.DIMENSION)
