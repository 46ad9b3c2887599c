"""Conformed views of activity-log events shared by every builder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions import millis_to_second, user_id_of

PLAY_PAGE = "NextSong"
# Columns that identify one event; rows equal in them are copies of one event.
EVENT_KEY = ["sessionId", "itemInSession"]
# Total event order.
EVENT_ORDER = ["ts", "sessionId", "itemInSession"]


def plays(events: DataFrame) -> DataFrame:
    """Song plays: events whose page is exactly ``NextSong`` (case-sensitive; null excluded)."""
    return events.filter(F.col("page") == PLAY_PAGE)


def with_user_id(events: DataFrame, name: str = "user_id") -> DataFrame:
    return events.withColumn(name, user_id_of("userId"))


def with_start_time(events: DataFrame, name: str = "start_time") -> DataFrame:
    return events.withColumn(name, millis_to_second("ts"))


def one_per_event(events: DataFrame, columns=None) -> DataFrame:
    """One row per (sessionId, itemInSession); copies of an event collapse.

    Rows sharing the event key are copies of one event (equal in every column),
    so a plain ``distinct`` over a projection that keeps the key is the same as
    deduplicating on the key. Grouping on all columns needs no aggregation
    buffer, so Spark plans a hash aggregate with map-side combining instead of
    the sort-based aggregate that ``first()`` of text columns would need.
    """
    if columns:
        missing = [k for k in EVENT_KEY if k not in columns]
        events = events.select(*columns, *missing)
    return events.distinct()
