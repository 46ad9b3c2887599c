"""Listeners who are likely to stop playing songs, learned from how earlier activity went on."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import millis_to_timestamp, user_id_of
from tunestar.plans.events import PLAY_PAGE, one_per_event
from tunestar.session import materialise, prepare
from tunestar.sources import read_named

#: Days of activity that a prediction looks at, and days without a play that make a listener lost.
ACTIVE_DAYS, LOST_DAYS = 28, 14
FEATURES = ["plays_last_week", "plays", "days_played", "sessions", "idle_days", "known_days", "adverts", "dislikes", "cancellations", "paid"]


def listener_snapshots(events: DataFrame) -> DataFrame:
    """Listeners' activity as it looked at the end of the log and every 7 days before: user_id, weeks_ago, ``FEATURES`` and lost.

    A snapshot holds everyone with a play in the ``ACTIVE_DAYS`` days before it; ``lost`` tells whether they played nothing in the
    ``LOST_DAYS`` days after it, and is null where the log ends earlier. Copies of an event count once; events without a numeric
    listener id are left out.
    """
    day = F.to_date(millis_to_timestamp("ts"))
    e = one_per_event(events.select("ts", "page", "level", user_id_of("userId").alias("user_id"), "sessionId", "itemInSession"))

    def times(page: str) -> Column:
        return F.count_if(F.col("page") == page)

    # One row per listener and day; the busiest listener has no more of them than the log has days.
    daily = materialise(e.filter(F.col("user_id").isNotNull()).groupBy("user_id", day.alias("day")).agg(
        times(PLAY_PAGE).alias("plays"), F.count_distinct("sessionId").alias("sessions"), times("Roll Advert").alias("adverts"),
        times("Thumbs Down").alias("dislikes"), times("Cancel").alias("cancellations"), F.max_by("level", F.struct("ts", "sessionId", "itemInSession")).alias("level"),
    ), "listener-days")
    before_end = F.date_diff(F.date_add(daily.agg(F.max("day")).scalar(), 1), "day")
    first, last = F.greatest(F.lit(0), F.ceil((F.col("_end") - ACTIVE_DAYS) / 7)), F.ceil((F.col("_end") + LOST_DAYS) / 7) - 1
    seen = daily.withColumn("_end", before_end).withColumn("weeks_ago", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    seen = seen.withColumn("age", F.col("_end") - 7 * F.col("weeks_ago"))  # 1 is the day before the snapshot, 0 the day after
    past, played = F.col("age") > 0, F.col("plays") > 0

    def total(column: str, when: Column = past) -> Column:
        return F.sum(F.when(when, F.col(column)).otherwise(0))

    snapshots = seen.groupBy("user_id", "weeks_ago").agg(
        total("plays", past & (F.col("age") <= 7)).alias("plays_last_week"), total("plays").alias("plays"),
        F.count_if(past & played).alias("days_played"), total("sessions").alias("sessions"),
        F.min(F.when(past & played, F.col("age"))).alias("idle_days"), F.max(F.when(past, F.col("age"))).alias("known_days"),
        total("adverts").alias("adverts"), total("dislikes").alias("dislikes"), total("cancellations").alias("cancellations"),
        F.max_by(F.when(F.col("level") == "paid", 1).otherwise(0), F.when(past, -F.col("age"))).alias("paid"),
        (F.count_if(~past & played) == 0).alias("lost"))
    known = F.col("weeks_ago") * 7 >= LOST_DAYS
    return snapshots.filter(F.col("plays") > 0).withColumn("lost", F.when(known, F.col("lost").cast("int")))


def listener_churn_prediction(events: DataFrame) -> DataFrame:
    """For each recently active listener the probability of playing nothing in the ``LOST_DAYS`` days after the log: user_id, lost_probability,
    and last week's plays and the days since the last one, to choose whom to win back first.

    A logistic regression learns from all earlier snapshots whose outcome the log holds. Where all of these ended alike,
    that outcome is the prediction; without any, the probability is null.
    """
    snapshots = materialise(listener_snapshots(events), "listener-snapshots")
    counts = [F.log1p(c).alias(c) for c in FEATURES]
    scaled = snapshots.select("user_id", "weeks_ago", "lost", F.col("plays_last_week").alias("_plays"), F.col("idle_days").alias("_idle"), *counts)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(scaled)
    known, now = rows.filter(F.col("lost").isNotNull()), rows.filter(F.col("weeks_ago") == 0)
    share = known.agg(F.avg("lost")).first()[0]
    if share in (None, 0.0, 1.0):
        probability = F.lit(share).cast("double")
    else:
        now = LogisticRegression(labelCol="lost", regParam=0.01).fit(known).transform(now)
        probability = vector_to_array("probability")[1]
    return now.select("user_id", probability.alias("lost_probability"), F.col("_plays").alias("plays_last_week"), F.col("_idle").alias("idle_days"))


def run_listener_churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return listener_churn_prediction(read_named(spark, tables_dir, "log_events"))
