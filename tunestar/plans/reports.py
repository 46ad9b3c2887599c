"""Activity reports over the log: listeners, sessions, levels, files and catalog gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions import millis_to_timestamp, user_id_of
from tunestar.operators.joins import not_in
from tunestar.operators.ordered import hour_bucket, previous_in_order, running_max_in_order
from tunestar.plans.catalog import dim_artists_first, dim_songs_first, tracks
from tunestar.plans.events import EVENT_KEY, EVENT_ORDER, PLAY_PAGE, one_per_event, plays
from tunestar.plans.facts import file_date, resolved_plays
from tunestar.session import ensure_checkpoint_dir, prepare
from tunestar.sources import read_named

SESSION_GAP_MS = 30 * 60 * 1000


def _event_date():
    return F.to_date(millis_to_timestamp("ts"))


def daily_active_listeners(events: DataFrame) -> DataFrame:
    """Listeners, paying listeners, plays and sessions per UTC day.

    Copies of an event (same session and item) must count once; all four
    measures are distinct counts, so Spark plans them as one expand-and-merge
    aggregation that only shuffles per-day distinct values, never whole rows.
    """
    user = user_id_of("userId")
    is_play = F.col("page") == PLAY_PAGE
    return (
        events.select(
            _event_date().alias("event_date"),
            user.alias("user_id"),
            F.when(F.col("level") == "paid", user).alias("paid_user"),
            F.when(is_play, F.struct(*EVENT_KEY)).alias("play_key"),
            "sessionId",
        )
        .groupBy("event_date")
        .agg(
            F.count_distinct("user_id").alias("listeners"),
            F.count_distinct("paid_user").alias("paid_listeners"),
            F.count_distinct("play_key").alias("plays"),
            F.count_distinct("sessionId").alias("sessions"),
        )
    )


def plays_by_hour_and_level(events: DataFrame) -> DataFrame:
    """Distinct plays per UTC hour of day and subscription level."""
    p = one_per_event(plays(events), ["sessionId", "itemInSession", "ts", "level"])
    return (
        p.groupBy(F.hour(millis_to_timestamp("ts")).alias("hour"), "level")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def _per_listener_events(events: DataFrame) -> DataFrame:
    """One row per event with a listener id and its event hour, hash-spread on
    (listener, hour): the deduplication and the per-(listener, hour) windows
    then share this one shuffle, and a hot listener is split across hours."""
    extra = [c for c in events.columns if c.startswith("_")]
    e = events.select(user_id_of("userId").alias("user_id"), *EVENT_ORDER, *extra).filter(
        F.col("user_id").isNotNull()
    )
    return e.withColumn("_hour", hour_bucket("ts")).repartition("user_id", "_hour")


def user_level_transitions(events: DataFrame) -> DataFrame:
    """Every change of a listener's level between consecutive events, in event order."""
    e = one_per_event(
        _per_listener_events(events.withColumn("_level", F.col("level")))
    )
    with_prev = previous_in_order(e, "user_id", F.col("_hour"), EVENT_ORDER, ["_level"])
    changed = with_prev.filter(
        F.col("prev__level").isNotNull() & (F.col("prev__level") != F.col("_level"))
    )
    return changed.select(
        "user_id",
        F.col("ts").alias("changed_at"),
        F.col("prev__level").alias("from_level"),
        F.col("_level").alias("to_level"),
    )


def session_summaries(events: DataFrame) -> DataFrame:
    """Listener, time span, events, plays, distinct songs and last item of each app session."""
    e = one_per_event(
        events.select(
            "sessionId", "itemInSession", "ts", "page", "song",
            user_id_of("userId").alias("user_id"),
        )
    )
    is_play = F.col("page") == PLAY_PAGE
    return e.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        F.count_distinct(F.when(is_play, F.col("song"))).alias("distinct_songs"),
        F.max("itemInSession").alias("max_item"),
    )


def ingest_file_counts(events: DataFrame) -> DataFrame:
    """Rows, plays, time range and arrival time contributed by each log file."""
    return events.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.max("file_modified").alias("file_modified"),
    )


def late_events_by_file(events: DataFrame) -> DataFrame:
    """Per log file, events from earlier days than the file's day and how late the file arrived."""
    day = file_date()
    lateness = F.datediff(F.col("file_date"), _event_date())
    end_of_day_micros = F.unix_micros(F.date_add(F.col("file_date"), 1).cast("timestamp"))
    per_file = (
        events.select("file_path", "ts", "file_modified", day.alias("file_date"))
        .groupBy("file_path", "file_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(lateness > 0).alias("late_events"),
            F.greatest(F.max(lateness), F.lit(0)).alias("max_lateness_days"),
            F.max("file_modified").alias("_modified"),
        )
    )
    delay = (F.unix_micros("_modified") - end_of_day_micros) / F.lit(3_600_000_000.0)
    return per_file.select(
        "file_path", "file_date", "events", "late_events",
        F.col("max_lateness_days").cast("int").alias("max_lateness_days"),
        delay.alias("arrival_delay_hours"),
    )


def unmatched_plays_report(events: DataFrame, records: DataFrame) -> DataFrame:
    """Reported (song, artist) pairs of plays the catalog lacks, by play count."""
    catalog = records.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a")).distinct()
    # Grouped first, a hit song is a single row of the join.
    pairs = plays(events).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.trim("userId")).alias("listeners"),
        F.min("ts").alias("first_ts"),
    )
    return pairs.join(catalog, (pairs["song"] == catalog["_t"]) & (pairs["artist"] == catalog["_a"]), "left_anti")


def batch_users_not_in_stored(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Listener ids of the log passing ``NOT IN (stored user ids)`` under three-valued logic."""
    keys = events.select(user_id_of("userId").alias("user_id")).distinct()
    return not_in(keys, stored, "user_id")


def listening_sessions_by_gap(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Listening sessions per listener: runs of plays at most ``gap_ms`` apart."""
    p = one_per_event(_per_listener_events(plays(events)))
    order = EVENT_ORDER
    hour = F.col("_hour")
    with_prev = previous_in_order(p, "user_id", hour, order, ["ts"])
    starts = with_prev.withColumn(
        "_start_ts",
        F.when(
            F.col("prev_ts").isNull() | (F.col("ts") - F.col("prev_ts") > gap_ms), F.col("ts")
        ),
    )
    tagged = running_max_in_order(starts, "user_id", hour, order, "_start_ts", "_session_ts")
    return tagged.groupBy("user_id", "_session_ts").agg(
        F.max("ts").alias("_end"), F.count(F.lit(1)).alias("plays")
    ).select(
        "user_id",
        millis_to_timestamp("_session_ts").alias("session_start"),
        millis_to_timestamp("_end").alias("session_end"),
        "plays",
    )


def _per_song(events: DataFrame, records: DataFrame) -> DataFrame:
    r = resolved_plays(events, tracks(records), ["ts", "userId"]).filter(F.col("song_id").isNotNull())
    return r.withColumn("user_id", user_id_of("userId"))


def artist_play_counts(events: DataFrame, records: DataFrame) -> DataFrame:
    """Resolved plays, listeners and distinct songs per catalog artist."""
    r = _per_song(events, records).filter(F.col("artist_id").isNotNull())
    return r.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
    )


def daily_song_plays(events: DataFrame, records: DataFrame) -> DataFrame:
    """Resolved plays and distinct listeners per catalog song and UTC day, the input of
    popularity trends; partial aggregation keeps a hit song's day from landing whole in one task."""
    r = _per_song(events, records)
    return r.groupBy(_event_date().alias("event_date"), "song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


def song_play_streaks(events: DataFrame, records: DataFrame) -> DataFrame:
    """Per catalog song, its longest run of consecutive UTC days with a resolved play.

    Runs are found on the distinct (song, day) pairs: days minus their rank
    within the song is constant along a run. The window holds one row per day
    a song was played, so even the most played song sorts only its active days.
    """
    days = _per_song(events, records).select("song_id", _event_date().alias("day")).distinct()
    ranked = days.withColumn(
        "_run", F.date_sub("day", F.row_number().over(Window.partitionBy("song_id").orderBy("day")))
    )
    runs = ranked.groupBy("song_id", "_run").agg(
        F.count(F.lit(1)).alias("streak_days"), F.min("day").alias("streak_start"),
        F.max("day").alias("streak_end"),
    )
    best = runs.groupBy("song_id").agg(
        F.max_by(F.struct("streak_days", "streak_start", "streak_end"),
                 F.struct("streak_days", F.negative(F.unix_date("streak_start")))).alias("_best"),
        F.sum("streak_days").alias("active_days"),
    )
    return best.select(
        "song_id", "_best.streak_days", "_best.streak_start", "_best.streak_end", "active_days"
    )


def top_songs_by_plays(events: DataFrame, records: DataFrame, k: int = 10) -> DataFrame:
    """The most played catalog songs with competition ranks; ties at rank k are all kept.

    A song's rank depends only on its play count, so the ranks are computed on
    the (at most k) largest distinct play counts fetched to the driver, and the
    per-song table is then filtered by a broadcast of those k rows. No global
    window runs over all songs.
    """
    spark = events.sparkSession
    # One row per played song, materialised once: both the rank step and the
    # result read it, and recomputing it would repeat the catalog resolution.
    ensure_checkpoint_dir(spark)
    counts = _per_song(events, records).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    ).checkpoint(eager=True)
    levels = (
        counts.groupBy("plays").agg(F.count(F.lit(1)).alias("songs"))
        .orderBy(F.col("plays").desc()).limit(k).collect()
    )
    ranks, above = [], 0
    for row in levels:
        if above + 1 > k:
            break
        ranks.append((row["plays"], above + 1))
        above += row["songs"]
    rank_table = spark.createDataFrame(ranks, "plays bigint, rank int")
    top = counts.join(F.broadcast(rank_table), "plays")
    titles = dim_songs_first(records.join(top.select("song_id"), "song_id", "left_semi"))
    names = dim_artists_first(
        records.join(titles.select("artist_id").distinct(), "artist_id", "left_semi")
    ).select("artist_id", F.col("name").alias("artist_name"))
    return (
        top.join(titles.select("song_id", "title", "artist_id"), "song_id", "left")
        .join(names, "artist_id", "left")
        .select("song_id", "title", "artist_name", "plays", "listeners", "rank")
    )


def _events(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_named(spark, root, "log_events")


def run_daily_active_listeners(spark, root):
    return daily_active_listeners(_events(spark, root))


def run_plays_by_hour_and_level(spark, root):
    return plays_by_hour_and_level(_events(spark, root))


def run_user_level_transitions(spark, root):
    return user_level_transitions(_events(spark, root))


def run_session_summaries(spark, root):
    return session_summaries(_events(spark, root))


def run_ingest_file_counts(spark, root):
    return ingest_file_counts(_events(spark, root))


def run_late_events_by_file(spark, root):
    return late_events_by_file(_events(spark, root))


def run_unmatched_plays_report(spark, root):
    return unmatched_plays_report(_events(spark, root), read_named(spark, root, "song_records"))


def run_batch_users_not_in_stored(spark, root):
    return batch_users_not_in_stored(_events(spark, root), read_named(spark, root, "stored_users"))


def run_listening_sessions_by_gap(spark, root):
    return listening_sessions_by_gap(_events(spark, root))


def run_artist_play_counts(spark, root):
    return artist_play_counts(_events(spark, root), read_named(spark, root, "song_records"))


def run_daily_song_plays(spark, root):
    return daily_song_plays(_events(spark, root), read_named(spark, root, "song_records"))


def run_song_play_streaks(spark, root):
    return song_play_streaks(_events(spark, root), read_named(spark, root, "song_records"))


def run_top_songs_by_plays(spark, root):
    return top_songs_by_plays(_events(spark, root), read_named(spark, root, "song_records"))


_USER = "TRY_CAST(trim(userId) AS INT)"
_DATE = "CAST(make_timestamp(ts * 1000) AS DATE)"
_DEDUP = "(SELECT * FROM log_events QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession) = 1)"

DAILY_ACTIVE_LISTENERS_SQL = f"""
SELECT {_DATE} AS event_date,
       count(DISTINCT {_USER}) AS listeners,
       count(DISTINCT CASE WHEN level = 'paid' THEN {_USER} END) AS paid_listeners,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS sessions
FROM {_DEDUP} GROUP BY 1
"""

PLAYS_BY_HOUR_AND_LEVEL_SQL = f"""
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INT) AS hour, level, count(*) AS plays
FROM {_DEDUP} WHERE page = 'NextSong' GROUP BY 1, 2
"""

USER_LEVEL_TRANSITIONS_SQL = f"""
WITH e AS (
  SELECT {_USER} AS user_id, ts, level,
         lag(level) OVER (PARTITION BY {_USER} ORDER BY ts, sessionId, itemInSession) AS prev
  FROM {_DEDUP} WHERE {_USER} IS NOT NULL)
SELECT user_id, ts AS changed_at, prev AS from_level, level AS to_level
FROM e WHERE prev IS NOT NULL AND prev <> level
"""

SESSION_SUMMARIES_SQL = f"""
SELECT sessionId AS session_id, min({_USER}) AS user_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN song END) AS distinct_songs,
       max(itemInSession) AS max_item
FROM {_DEDUP} GROUP BY sessionId
"""

INGEST_FILE_COUNTS_SQL = """
SELECT file_path, count(*) AS rows, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       min(ts) AS min_ts, max(ts) AS max_ts, max(file_modified) AS file_modified
FROM log_events GROUP BY file_path
"""

LATE_EVENTS_BY_FILE_SQL = f"""
WITH e AS (
  SELECT file_path, file_modified, {_DATE} AS d,
         CAST(regexp_extract(file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS fd
  FROM log_events)
SELECT file_path, fd AS file_date, count(*) AS events, count(*) FILTER (WHERE d < fd) AS late_events,
       CAST(greatest(max(fd - d), 0) AS INT) AS max_lateness_days,
       (epoch_us(max(file_modified)) - epoch_us(CAST(fd + 1 AS TIMESTAMP))) / 3600000000.0 AS arrival_delay_hours
FROM e GROUP BY file_path, fd
"""

UNMATCHED_PLAYS_REPORT_SQL = """
SELECT song, artist, count(*) AS plays, count(DISTINCT trim(userId)) AS listeners, min(ts) AS first_ts
FROM log_events e
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_records s WHERE s.title = e.song AND s.artist_name = e.artist)
GROUP BY song, artist
"""

BATCH_USERS_NOT_IN_STORED_SQL = f"""
SELECT DISTINCT {_USER} AS user_id FROM log_events
WHERE {_USER} NOT IN (SELECT user_id FROM stored_users)
"""

LISTENING_SESSIONS_BY_GAP_SQL = f"""
WITH p AS (
  SELECT {_USER} AS user_id, ts, sessionId, itemInSession FROM {_DEDUP}
  WHERE page = 'NextSong' AND {_USER} IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS s
  FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)),
n AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp(max(ts) * 1000) AS session_end, count(*) AS plays
FROM n GROUP BY user_id, k
"""

#: One row per play event.
PLAYS_SQL = f"(SELECT * FROM {_DEDUP} WHERE page = 'NextSong')"
#: Songs, artists and plays ``r`` with the catalog ids of the keyed load.
RESOLVED_SQL = f"""
songs AS (
  SELECT song_id, title, artist_id, duration FROM song_records WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) = 1),
artists AS (
  SELECT artist_id, artist_name AS name FROM song_records
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, file_path, record_no) = 1),
tracks AS (SELECT s.*, a.name FROM songs s LEFT JOIN artists a USING (artist_id)),
best AS (
  SELECT title, name, duration, song_id, artist_id FROM tracks
  QUALIFY row_number() OVER (PARTITION BY title, name, duration ORDER BY song_id) = 1),
r AS (
  SELECT p.*, {_USER} AS user_id, b.song_id, b.artist_id
  FROM {PLAYS_SQL} p
  LEFT JOIN best b ON b.title = p.song AND b.name = p.artist AND b.duration = p.length)
"""

ARTIST_PLAY_COUNTS_SQL = f"""
WITH {RESOLVED_SQL}
SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT song_id) AS songs
FROM r WHERE artist_id IS NOT NULL AND song_id IS NOT NULL GROUP BY artist_id
"""

DAILY_SONG_PLAYS_SQL = f"""
WITH {RESOLVED_SQL}
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, song_id, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM r WHERE song_id IS NOT NULL GROUP BY ALL
"""

SONG_PLAY_STREAKS_SQL = f"""
WITH {RESOLVED_SQL},
d AS (SELECT DISTINCT song_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM r WHERE song_id IS NOT NULL),
g AS (SELECT song_id, day, day - CAST(row_number() OVER (PARTITION BY song_id ORDER BY day) AS INT) AS run FROM d),
runs AS (SELECT song_id, run, count(*) AS streak_days, min(day) AS streak_start, max(day) AS streak_end
         FROM g GROUP BY song_id, run)
SELECT song_id, streak_days, streak_start, streak_end, sum(streak_days) OVER (PARTITION BY song_id) AS active_days
FROM runs
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY streak_days DESC, streak_start) = 1
"""

TOP_SONGS_BY_PLAYS_SQL = f"""
WITH {RESOLVED_SQL},
c AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM r WHERE song_id IS NOT NULL GROUP BY song_id),
k AS (SELECT *, CAST(rank() OVER (ORDER BY plays DESC) AS INT) AS rank FROM c)
SELECT k.song_id, s.title, a.name AS artist_name, k.plays, k.listeners, k.rank
FROM k LEFT JOIN songs s USING (song_id) LEFT JOIN artists a ON a.artist_id = s.artist_id
WHERE k.rank <= 10
"""
