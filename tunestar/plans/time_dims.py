"""Time dimensions: one row per distinct second, with calendar parts derived after the dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import (
    calendar_names,
    epoch_seconds,
    iso_week,
    millis_to_second,
    millis_to_timestamp,
    start_time_text,
    sunday_week,
    weekday_number,
)
from tunestar.plans.events import plays
from tunestar.session import prepare
from tunestar.sources import read_named


def distinct_seconds(events: DataFrame) -> DataFrame:
    """Distinct start seconds (epoch ms truncated to the second) of the given events."""
    return events.select(millis_to_second("ts").alias("start_time")).distinct()


def time_named(seconds: DataFrame) -> DataFrame:
    """Calendar rows with a Sunday-based week and English month and weekday names."""
    t = F.col("start_time")
    month_name, weekday_name = calendar_names(t)
    return seconds.select(
        t,
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        sunday_week(t).alias("week"),
        month_name.alias("month"),
        F.year(t).alias("year"),
        weekday_name.alias("weekday"),
    )


def time_iso_named(seconds: DataFrame) -> DataFrame:
    """Calendar rows with the ISO week, month number and English weekday name."""
    t = F.col("start_time")
    _, weekday_name = calendar_names(t)
    return seconds.select(
        t,
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        iso_week(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_name.alias("weekday"),
    )


def time_numeric(seconds: DataFrame) -> DataFrame:
    """Numeric calendar rows: ISO week and weekday 0 (Sunday) to 6."""
    t = F.col("start_time")
    return seconds.select(
        t,
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        iso_week(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_number(t).alias("weekday"),
    )


def events_time_parts(events: DataFrame) -> DataFrame:
    """Every representation of each distinct event time used across the loads."""
    ts = F.col("ts")
    start = millis_to_second(ts)
    return events.select("ts").distinct().select(
        ts,
        millis_to_timestamp(ts).alias("event_time"),
        start.alias("start_time"),
        epoch_seconds(ts).alias("epoch_seconds"),
        F.hour(start).alias("hour"),
        F.dayofmonth(start).alias("day"),
        F.month(start).alias("month"),
        F.year(start).alias("year"),
        start_time_text(start).alias("start_text"),
        ts.cast("string").alias("ts_text"),
    )


def _events(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_named(spark, root, "log_events")


def run_dim_time_named(spark: SparkSession, root: str) -> DataFrame:
    return time_named(distinct_seconds(plays(_events(spark, root))))


def run_dim_time_iso_named(spark: SparkSession, root: str) -> DataFrame:
    return time_iso_named(distinct_seconds(plays(_events(spark, root))))


def run_dim_time_numeric_events(spark: SparkSession, root: str) -> DataFrame:
    return time_numeric(distinct_seconds(_events(spark, root)))


def run_dim_time_numeric_fact(spark: SparkSession, root: str) -> DataFrame:
    # Every play yields at least one fact row and fact rows carry the play's
    # second, so the fact's distinct start times are the plays' distinct seconds;
    # reading them from the plays skips the catalog join.
    return time_numeric(distinct_seconds(plays(_events(spark, root))))


def run_events_time_parts(spark: SparkSession, root: str) -> DataFrame:
    return events_time_parts(_events(spark, root))


_SECONDS = "make_timestamp((ts // 1000) * 1000000)"

DIM_TIME_NAMED_SQL = f"""
WITH s AS (SELECT DISTINCT {_SECONDS} AS start_time FROM log_events WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST((dayofyear(start_time) + 6 - dayofweek(start_time)) // 7 AS INT) AS week,
       monthname(start_time) AS month, CAST(year(start_time) AS INT) AS year,
       dayname(start_time) AS weekday
FROM s
"""

DIM_TIME_ISO_NAMED_SQL = f"""
WITH s AS (SELECT DISTINCT {_SECONDS} AS start_time FROM log_events WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year, dayname(start_time) AS weekday
FROM s
"""

_NUMERIC = """
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS INT) AS weekday
FROM s
"""

DIM_TIME_NUMERIC_EVENTS_SQL = f"WITH s AS (SELECT DISTINCT {_SECONDS} AS start_time FROM log_events)" + _NUMERIC

DIM_TIME_NUMERIC_FACT_SQL = (
    f"WITH s AS (SELECT DISTINCT {_SECONDS} AS start_time FROM log_events WHERE page = 'NextSong')"
    + _NUMERIC
)

EVENTS_TIME_PARTS_SQL = f"""
WITH d AS (SELECT DISTINCT ts FROM log_events)
SELECT ts, make_timestamp(ts * 1000) AS event_time, {_SECONDS} AS start_time,
       ts // 1000 AS epoch_seconds,
       CAST(hour({_SECONDS}) AS INT) AS hour, CAST(day({_SECONDS}) AS INT) AS day,
       CAST(month({_SECONDS}) AS INT) AS month, CAST(year({_SECONDS}) AS INT) AS year,
       strftime({_SECONDS}, '%Y-%m-%d %H:%M:%S') AS start_text, CAST(ts AS VARCHAR) AS ts_text
FROM d
"""
