import datetime as dt

from pyspark.sql import functions as F

from sedimart.functions.keys import delivery_date, is_well_formed_run_id, surrogate_key


def test_surrogate_key_examples(spark):
    df = spark.createDataFrame(
        [(7, dt.datetime(2024, 1, 1, 0, 0, 0)), (7, dt.datetime(2024, 1, 1, 0, 0, 0, 120000)),
         (None, dt.datetime(2024, 1, 1)), (7, None)],
        "id bigint, ts timestamp_ntz")
    keys = [r.k for r in df.select(surrogate_key("id", "ts").alias("k")).collect()]
    assert keys == ["65336b42ed9cc19a47276fd11d188871", "348dd957ebcfd6bdeae0a4bc2dd96972", None, None]


def test_surrogate_key_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(7, dt.datetime(2024, 1, 1, 0, 0, 0, 120000))], "id bigint, ts timestamp_ntz")
    before = df.select(surrogate_key("id", "ts")).first()[0]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        after = df.select(surrogate_key("id", "ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after == "348dd957ebcfd6bdeae0a4bc2dd96972"


def test_delivery_date_is_the_date_part(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 5, 23, 59, 59, 900000),), (None,)], "t timestamp_ntz")
    assert [r.d for r in df.select(delivery_date("t").alias("d")).collect()] == [dt.date(2025, 3, 5), None]


def test_run_id_forms(spark):
    ids = ["2025-01-06-02-00", "2024-9-30-02-00", "2024-08-15", " 2025-01-06-02-00", "2025-02-29-02-00",
           "2024-02-29-02-00", "2025-13-01-00-00", "2025-01-01-24-00", "2025-01-01-00-60", "2025-04-31-00-00"]
    df = spark.createDataFrame([(i,) for i in ids], "r string")
    got = dict(df.select("r", is_well_formed_run_id(F.col("r")).alias("ok")).collect())
    assert got == {"2025-01-06-02-00": True, "2024-9-30-02-00": False, "2024-08-15": False,
                   " 2025-01-06-02-00": False, "2025-02-29-02-00": False, "2024-02-29-02-00": True,
                   "2025-13-01-00-00": False, "2025-01-01-24-00": False, "2025-01-01-00-60": False,
                   "2025-04-31-00-00": False}
