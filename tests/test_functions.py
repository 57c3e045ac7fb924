"""Column functions on small hand-built rows."""

import datetime as dt

from tripkit.functions import (
    base_id,
    duration_hours,
    hour_start,
    integral,
    month_start,
    parse_timestamp,
    payment_description,
)
from tripkit.functions.columns import trip_key


def test_trip_key_example(spark):
    df = spark.createDataFrame([("2", dt.datetime(2019, 1, 1, 0, 10))], "v string, t timestamp_ntz")
    assert df.select(trip_key("v", "t")).first()[0] == "296c02d40d36c2fc4b670a3c7964b577"


def test_trip_key_null_part_is_empty_text(spark):
    df = spark.createDataFrame([(None, None)], "v string, t timestamp_ntz")
    import hashlib

    assert df.select(trip_key("v", "t")).first()[0] == hashlib.md5(b"-").hexdigest()


def test_payment_description(spark):
    df = spark.createDataFrame([(1,), (6,), (9,), (None,), (0,)], "p bigint")
    got = [r[0] for r in df.select(payment_description("p")).collect()]
    assert got == ["Credit card", "Voided trip", None, None, None]


def test_duration_hours(spark):
    t0 = dt.datetime(2021, 6, 1, 10, 0)
    t1 = dt.datetime(2021, 6, 1, 11, 30)
    df = spark.createDataFrame([(t0, t1), (t1, t0), (t0, None)], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(duration_hours("a", "b")).collect()] == [1.5, -1.5, None]


def test_integral_text(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("",), ("1.5",), ("  48",), ("NA",), (None,), ("48.9999999999",), ("-3.",)], "x string")
    got = [r[0] for r in df.select(integral("x")).collect()]
    assert got == [1, 1, None, None, 48, None, None, None, -3]
    assert spark.createDataFrame([(2e7,)], "x double").select(integral("x")).first()[0] == 20_000_000


def test_parse_timestamp_rejects_impossible_and_malformed(spark):
    df = spark.createDataFrame([("2021-02-30 08:15:00",), ("not recorded",), ("2021-06-15 08:15:00",), ("2021-6-15 8:15:00",)], "x string")
    got = [r[0] for r in df.select(parse_timestamp("x")).collect()]
    assert got == [None, None, dt.datetime(2021, 6, 15, 8, 15), None]


def test_duration_and_key_ignore_session_zone(spark):
    # clocks in New York went forward at 02:00 on this day
    df = spark.createDataFrame([("1", dt.datetime(2019, 3, 10, 1, 30), dt.datetime(2019, 3, 10, 2, 30)), ("1", dt.datetime(2019, 3, 9, 23), dt.datetime(2019, 3, 10, 3, 30))], "v string, a timestamp_ntz, b timestamp_ntz")
    both = lambda: [tuple(r) for r in df.select(duration_hours("a", "b"), trip_key("v", "b")).collect()]
    expected = both()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert both() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in expected] == [1.0, 4.5]


def test_month_and_hour_start_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2021, 3, 14, 2, 30, 5),)], "t timestamp_ntz")
        r = df.select(month_start("t"), hour_start("t")).first()
        assert r[0] == dt.datetime(2021, 3, 1) and r[1] == dt.datetime(2021, 3, 14, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_functions_stay_native(spark):
    df = spark.createDataFrame([("B02884", dt.datetime(2021, 1, 1))], "code string, t timestamp_ntz")
    plan = df.select(base_id("code"), duration_hours("t", "t"), month_start("t"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
