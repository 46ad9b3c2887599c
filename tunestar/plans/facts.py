"""Play facts: every play matched to the catalog under the rules of each load style."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import millis_to_second, play_hash_id, user_id_of, weekday_number
from tunestar.operators.dedup import distinct_rows
from tunestar.operators.joins import derived_key, exclude_loaded, join_on_title, join_on_track, resolve_first_match
from tunestar.plans.catalog import SONG_COLUMNS, dim_artists_first, dim_songs_first
from tunestar.plans.events import one_per_event, plays
from tunestar.plans.users import dim_users_latest
from tunestar.schemas import EVENT_COLUMNS
from tunestar.session import prepare
from tunestar.sources import read_named

FACT_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]
KEYED_FACT_COLUMNS = [c for c in FACT_COLUMNS if c != "songplay_id"] + ["ts"]


def _fact_projection(df: DataFrame) -> list:
    return [
        millis_to_second("ts").alias("start_time"),
        user_id_of("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ]


def fact_plays_hashed(events: DataFrame, records: DataFrame, scale: int | None = 0) -> DataFrame:
    """Every play left-joined to catalog records on title, artist and duration, with an MD5 id.

    With ``scale=0`` durations are compared in whole seconds (rounded half away
    from zero). Repeated log rows, and plays matching several records, give
    repeated rows; unmatched plays keep null catalog ids.
    """
    p = plays(events).select("song", "artist", "length", "ts", "userId", "level", "sessionId",
                             "location", "userAgent")
    matched = join_on_track(p, records, scale=scale)
    return matched.select(*_fact_projection(matched)).select(
        play_hash_id("session_id", "start_time").alias("songplay_id"), *FACT_COLUMNS[1:]
    )


def plays_track_matches_exact(events: DataFrame, records: DataFrame) -> DataFrame:
    """Plays left-joined to every record with exactly equal title, artist name and duration."""
    p = plays(events).select("sessionId", "itemInSession", "ts", "song", "artist", "length")
    return join_on_track(p, records)


def resolved_plays(events: DataFrame, catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct play with the lowest exactly matching song's ids (or nulls).

    ``catalog`` holds songs with their artist's name, as ``tracks`` builds them; ``columns`` are
    those of the play that the caller needs besides its song, artist and length.
    """
    p = one_per_event(plays(events), [*columns, "song", "artist", "length"])
    return resolve_first_match(p, catalog)


def relational_fact_rows(events: DataFrame, catalog: DataFrame, copies: bool = False) -> DataFrame:
    """Fact rows of the keyed load before ids: one per distinct play, with its epoch ms ``ts``.

    With ``copies`` repeated log rows give repeated rows, for a caller that drops them in a later shuffle.
    """
    columns = ["ts", "userId", "level", "sessionId", "itemInSession", "location", "userAgent"]
    if copies:
        r = resolve_first_match(plays(events).select(*columns, "song", "artist", "length"), catalog)
    else:
        r = resolved_plays(events, catalog, columns)
    return r.select(*_fact_projection(r), "ts", "itemInSession")


def warehouse_fact_rows(events: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct projections of plays joined to records by title alone (unmatched plays drop out).

    A short title can belong to hundreds of songs, so there can be many more rows than plays. Both sides are made distinct
    before they are joined. Then rows can only repeat where a listener played several songs in one millisecond.
    """
    play = [
        "ts", user_id_of("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"),
    ]
    p = plays(events).select("song", *play)
    heard = p.groupBy([c for c in p.columns if c != "song"]).agg(F.collect_set("song").alias("_songs"))
    songs = distinct_rows(records, ["title", "song_id", "artist_id"])

    def rows(which: Column) -> DataFrame:
        titles = heard.filter(which).select("*", F.explode("_songs").alias("song"))
        return join_on_title(titles, songs).select(millis_to_second("ts").alias("start_time"), *KEYED_FACT_COLUMNS[1:])

    return rows(F.size("_songs") == 1).unionByName(distinct_rows(rows(F.size("_songs") > 1)))


def lake_fact_rows(events: DataFrame, records: DataFrame) -> DataFrame:
    """Plays of distinct events joined by title to distinct song rows, with event year and month."""
    distinct_events = distinct_rows(events, EVENT_COLUMNS)
    p = plays(distinct_events)
    songs = distinct_rows(records, SONG_COLUMNS).select("title", "song_id", "artist_id")
    joined = join_on_title(p, songs)
    return joined.select(*_fact_projection(joined), "ts").select(
        "*", F.year("start_time").alias("year"), F.month("start_time").alias("month")
    )


def plays_wide_view(events: DataFrame, records: DataFrame) -> DataFrame:
    """The hashed fact with listener names, song title, artist name, hour and weekday attached."""
    fact = fact_plays_hashed(events, records)
    users, songs, artists = dim_users_latest(events), dim_songs_first(records), dim_artists_first(records)
    # A few listeners, songs and artists, or none at all, can make up much of the fact.
    users = users.select(F.col("user_id").cast("long").alias("_user"), "first_name", "last_name")
    songs = songs.select(derived_key(songs, "song_id").alias("_song"), "title")
    artists = artists.select(derived_key(artists, "artist_id").alias("_artist"), F.col("name").alias("artist_name"))
    # The time dimension holds every fact second, so its hour and weekday are
    # those of start_time itself; deriving them in place saves a join.
    return (
        fact.join(users, F.col("user_id").cast("long") == F.col("_user"), "left")
        .join(songs, F.col("song_id") == F.col("_song"), "left")
        .join(artists, F.col("artist_id") == F.col("_artist"), "left")
        .select(
            *FACT_COLUMNS, "first_name", "last_name", "title", "artist_name",
            F.hour("start_time").alias("hour"), weekday_number("start_time").alias("weekday"),
        )
    )


def file_date(path_col: str = "file_path"):
    """The YYYY-MM-DD day named in a log file path."""
    return F.to_date(F.regexp_extract(F.col(path_col), r"(\d{4}-\d{2}-\d{2})", 1))


def plays_not_loaded(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Plays from files dated on/after ``cutoff`` not already loaded (files before it) under
    the same user, second and session, nulls comparing equal."""
    keyed = plays(events).withColumn("_user", user_id_of("userId")).withColumn(
        "_start", millis_to_second("ts")
    )
    day = file_date()
    loaded = keyed.filter(day < F.lit(cutoff))
    batch = keyed.filter(day >= F.lit(cutoff))
    kept = exclude_loaded(batch, loaded, ["_user", "_start", "sessionId"])
    return kept.drop("_user", "_start")


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_named(spark, root, "log_events"), read_named(spark, root, "song_records")


def run_fact_plays_hashed(spark: SparkSession, root: str) -> DataFrame:
    return fact_plays_hashed(*_inputs(spark, root))


def run_plays_track_matches_exact(spark: SparkSession, root: str) -> DataFrame:
    return plays_track_matches_exact(*_inputs(spark, root))


def run_plays_wide_view(spark: SparkSession, root: str) -> DataFrame:
    return plays_wide_view(*_inputs(spark, root))


def run_next_song_plays(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return plays(read_named(spark, root, "log_events"))


def run_plays_not_loaded(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2026, 4, 1)) -> DataFrame:
    prepare(spark)
    return plays_not_loaded(read_named(spark, root, "log_events"), cutoff)


_USER = "TRY_CAST(trim(userId) AS INT)"
_START = "make_timestamp((ts // 1000) * 1000000)"

FACT_PLAYS_HASHED_SQL = f"""
SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime({_START}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       {_START} AS start_time, {_USER} AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM log_events e
LEFT JOIN song_records s
  ON s.title = e.song AND s.artist_name = e.artist AND round(s.duration, 0) = round(e.length, 0)
WHERE e.page = 'NextSong'
"""

PLAYS_TRACK_MATCHES_EXACT_SQL = """
SELECT e.sessionId, e.itemInSession, e.ts, e.song, e.artist, e.length, s.song_id, s.artist_id
FROM log_events e
LEFT JOIN song_records s ON s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length
WHERE e.page = 'NextSong'
"""

NEXT_SONG_PLAYS_SQL = "SELECT * FROM log_events WHERE page = 'NextSong'"

PLAYS_NOT_LOADED_SQL = f"""
WITH p AS (
  SELECT *, {_USER} AS _user, {_START} AS _start,
         CAST(regexp_extract(file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS _day
  FROM log_events WHERE page = 'NextSong')
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
       page, registration, sessionId, song, status, ts, userAgent, userId, file_path, file_modified
FROM p b
WHERE b._day >= DATE '2026-04-01'
  AND NOT EXISTS (SELECT 1 FROM p l WHERE l._day < DATE '2026-04-01'
                  AND l._user IS NOT DISTINCT FROM b._user AND l._start = b._start
                  AND l.sessionId IS NOT DISTINCT FROM b.sessionId)
"""

PLAYS_WIDE_VIEW_SQL = f"""
WITH f AS ({FACT_PLAYS_HASHED_SQL}),
u AS (
  SELECT {_USER} AS user_id, firstName AS first_name, lastName AS last_name
  FROM log_events WHERE page = 'NextSong' AND {_USER} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_USER} ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1),
s AS (
  SELECT song_id, title FROM song_records WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) = 1),
a AS (
  SELECT artist_id, artist_name FROM song_records
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, file_path, record_no) = 1)
SELECT f.*, u.first_name, u.last_name, s.title, a.artist_name,
       CAST(hour(f.start_time) AS INT) AS hour, CAST(dayofweek(f.start_time) AS INT) AS weekday
FROM f LEFT JOIN u USING (user_id) LEFT JOIN s USING (song_id) LEFT JOIN a USING (artist_id)
"""


def run_slice_events(events: DataFrame, run_date: dt.date) -> DataFrame:
    """Rows of the log files named for ``run_date``, as one scheduled run loads them.

    The day text filter is pushed into the Parquet scan (row groups of other
    days are skipped); the exact file-name day test then drops look-alikes.
    """
    day = run_date.isoformat()
    return events.filter(F.col("file_path").contains(day)).filter(file_date() == F.lit(run_date))


def run_run_slice_events(spark: SparkSession, root: str, run_date: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    prepare(spark)
    return run_slice_events(read_named(spark, root, "log_events"), run_date)


RUN_SLICE_EVENTS_SQL = """
SELECT * FROM log_events
WHERE CAST(regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) = DATE '2026-03-15'
"""
