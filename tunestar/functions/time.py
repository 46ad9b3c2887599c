"""Epoch-millisecond conversions and calendar parts, all evaluated in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_SECOND = 1000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(ts) -> Column:
    """Timestamp of epoch milliseconds, keeping the milliseconds."""
    return F.timestamp_millis(_col(ts))


def millis_to_second(ts) -> Column:
    """Timestamp of epoch milliseconds with the fraction of a second dropped."""
    return F.date_trunc("second", F.timestamp_millis(_col(ts)))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of epoch milliseconds."""
    return F.unix_seconds(F.timestamp_millis(_col(ts)))


def iso_week(t) -> Column:
    """ISO 8601 week number, 1-53, weeks starting on Monday."""
    return F.weekofyear(_col(t))


def sunday_week(t) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0."""
    t = _col(t)
    return F.floor((F.dayofyear(t) + 7 - F.dayofweek(t)) / 7).cast("int")


def weekday_number(t) -> Column:
    """Day of the week as 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(_col(t)) - 1).cast("int")


def calendar_names(t) -> tuple[Column, Column]:
    """Full English month and weekday names."""
    t = _col(t)
    return F.date_format(t, "MMMM"), F.date_format(t, "EEEE")


def start_time_text(t) -> Column:
    """A timestamp rendered as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(t), "yyyy-MM-dd HH:mm:ss")
