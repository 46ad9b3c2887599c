"""Scalar functions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tunestar.functions import (
    blank_to_null, calendar_names, int_text, iso_week, millis_to_second,
    sunday_week, truncate_utf8, user_id_of, weekday_number,
)


def test_calendar_edges(spark):
    # ts, second, Sunday week, ISO week, weekday number, weekday name
    cases = [
        (1541289599999, dt.datetime(2018, 11, 3, 23, 59, 59), 43, 44, 6, "Saturday"),
        (1541289600000, dt.datetime(2018, 11, 4, 0, 0, 0), 44, 44, 0, "Sunday"),
        (1546214400500, dt.datetime(2018, 12, 31, 0, 0, 0), 52, 1, 1, "Monday"),
        (1609459200000, dt.datetime(2021, 1, 1, 0, 0, 0), 0, 53, 5, "Friday"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ts bigint")
    t = millis_to_second("ts")
    _, name = calendar_names(t)
    got = df.select(
        t.alias("t"), sunday_week(t), iso_week(t), weekday_number(t), name
    ).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in cases]


def test_month_names_are_full(spark):
    df = spark.createDataFrame([(1541289600000,)], "ts bigint")
    month, weekday = calendar_names(millis_to_second("ts"))
    assert tuple(df.select(month, weekday).first()) == ("November", "Sunday")


def test_blank_to_null_keeps_padding(spark):
    df = spark.createDataFrame([("",), ("  ",), (" a ",), (None,)], "v string")
    assert [r[0] for r in df.select(blank_to_null("v")).collect()] == [None, None, " a ", None]


def test_truncate_to_bytes_on_character_boundary(spark):
    df = spark.createDataFrame([("a" * 300,), ("€" * 100,), ("short",)], "v string")
    got = [r[0] for r in df.select(truncate_utf8("v", 256)).collect()]
    assert got[0] == "a" * 256
    assert got[1] == "€" * 85 and len(got[1].encode()) == 255
    assert got[2] == "short"


def test_strict_integer_text(spark):
    values = [" 7 ", "+5", "-3", "1.0", "n/a", "12a", "", "2147483648", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(int_text("v")).collect()]
    assert got == [7, 5, -3, None, None, None, None, None, None]


def test_user_id_text(spark):
    df = spark.createDataFrame([("",), (" 8",), ("9",)], "v string")
    assert [r[0] for r in df.select(user_id_of("v")).collect()] == [None, 8, 9]


def test_half_away_from_zero_rounding(spark):
    df = spark.createDataFrame([(200.5,), (-200.5,), (200.4999,)], "v double")
    got = [r[0] for r in df.select(F.col("v").cast("decimal(18,0)")).collect()]
    assert [int(x) for x in got] == [201, -201, 200]
