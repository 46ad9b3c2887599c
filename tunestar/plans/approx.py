"""Approximate activity statistics with bounded, mergeable state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import millis_to_timestamp, user_id_of
from tunestar.operators.sketches import heavy_hitters
from tunestar.plans.events import PLAY_PAGE, one_per_event, plays
from tunestar.session import prepare
from tunestar.sources import read_named

# HLL sketch size: 2^14 registers, about 0.8% relative standard error, 16 KiB per sketch.
HLL_LG_K = 14
PERCENTILES = [0.5, 0.9, 0.99]
# percentile_approx accuracy: rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Per UTC day, HLL sketches of all listeners and of listeners with a play.

    The binary sketches can be stored and merged with ``hll_union_agg`` into
    weekly or monthly estimates without rereading the log.
    """
    user = user_id_of("userId")
    return events.groupBy(F.to_date(millis_to_timestamp("ts")).alias("event_date")).agg(
        F.hll_sketch_agg(user, HLL_LG_K).alias("listeners_sketch"),
        F.hll_sketch_agg(F.when(F.col("page") == PLAY_PAGE, user), HLL_LG_K).alias("plays_sketch"),
    )


def approx_daily_listeners(events: DataFrame) -> DataFrame:
    """Estimated distinct listeners per day, overall and with a play."""
    return daily_listener_sketches(events).select(
        "event_date",
        F.hll_sketch_estimate("listeners_sketch").cast("double").alias("listeners"),
        F.hll_sketch_estimate("plays_sketch").cast("double").alias("plays_listeners"),
    )


def approx_weekly_listeners(events: DataFrame) -> DataFrame:
    """Estimated distinct listeners per week (weeks start on Monday), merged from the daily
    sketches rather than recounted from events."""
    daily = daily_listener_sketches(events)
    week = F.date_trunc("week", F.col("event_date")).cast("date").alias("week_start")
    return daily.groupBy(week).agg(
        F.hll_sketch_estimate(F.hll_union_agg("listeners_sketch")).cast("double").alias("listeners"),
        F.hll_sketch_estimate(F.hll_union_agg("plays_sketch")).cast("double").alias("plays_listeners"),
    )


def approx_play_length_percentiles(events: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of played length from a quantile summary."""
    p = one_per_event(plays(events), ["sessionId", "itemInSession", "length"])
    q = p.agg(
        F.percentile_approx("length", PERCENTILES, PERCENTILE_ACCURACY).alias("v")
    )
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(x) for x in PERCENTILES]).alias("percentile"),
                              F.col("v").alias("length")))
    )


def approx_top_songs(events: DataFrame, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """(song, artist) pairs taking at least ``support`` of all plays, with estimated counts."""
    p = one_per_event(plays(events), ["sessionId", "itemInSession", "song", "artist"])
    hits = heavy_hitters(p, ["song", "artist"], support, error)
    return hits.select("song", "artist", F.col("count").cast("double").alias("plays"))


def _events(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_named(spark, root, "log_events")


def run_approx_daily_listeners(spark, root):
    return approx_daily_listeners(_events(spark, root))


def run_approx_weekly_listeners(spark, root):
    return approx_weekly_listeners(_events(spark, root))


def run_approx_play_length_percentiles(spark, root):
    return approx_play_length_percentiles(_events(spark, root))


def run_approx_top_songs(spark, root):
    return approx_top_songs(_events(spark, root))
