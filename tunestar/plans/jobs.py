"""End-to-end star loads. Each is a plain function over input DataFrames and an output location.

* ``load_relational``: keyed star; first record per song/artist, last play per
  user, named time rows, one fact row per distinct play with resolved ids.
* ``load_warehouse``: staged inputs, then insert-only-new into every table,
  plays matched to songs by title.
* ``load_lake``: five Parquet tables, partitioned, replaced on every run.
* ``refresh_hourly``: catalog tables created if absent, staging, fact append
  guarded by play id, dimensions reloaded, then the non-empty gate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.functions import millis_to_second, play_hash_id
from tunestar.operators.dedup import distinct_rows
from tunestar.operators.ids import assign_ids
from tunestar.operators.joins import exclude_loaded
from tunestar.operators.loads import (
    add_rows, append_rows, distinct_new_rows, first_new_rows, load_with_policy, read_or_empty, upsert,
)
from tunestar.operators.quality import check_constraints, check_not_empty
from tunestar.operators.tables import create_namespace, create_tables, replace_load
from tunestar.plans.catalog import (
    SONG_COLUMNS, dim_artists_distinct, dim_artists_first, dim_songs_distinct,
    dim_songs_first,
)
from tunestar.plans.events import EVENT_ORDER, plays
from tunestar.plans.facts import (
    FACT_COLUMNS, fact_plays_hashed, lake_fact_rows, relational_fact_rows, warehouse_fact_rows,
)
from tunestar.plans.staging import events_staging
from tunestar.plans.time_dims import distinct_seconds, time_iso_named, time_named, time_numeric
from tunestar.plans.users import dim_users_distinct, listener_rows
from tunestar.schemas import (
    ARTISTS_DDL, EVENT_COLUMNS, SONG_FIELDS, SONGPLAYS_DDL, SONGS_DDL, TIME_NUMERIC_DDL, USERS_DDL,
)
from tunestar.session import materialise, prepare, run_dir
from tunestar.sinks.writers import write_in_place, write_partitioned
from tunestar.sources import read_named

RELATIONAL_FACT_DDL = (
    "songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string, ts bigint"
)
KEYED_FACT_DDL = RELATIONAL_FACT_DDL + ", item_in_session int"
TIME_NAMED_DDL = (
    "start_time timestamp, hour int, day int, week int, month string, year int, weekday string"
)
RELATIONAL_FACT_DDL_COLUMNS = [c.split()[0] for c in RELATIONAL_FACT_DDL.split(", ")]
FACT_GUARD = ["session_id", "item_in_session"]


def stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The table at ``path``, or an empty table of that schema when nothing is stored yet."""
    return read_or_empty(spark, path, ddl)


def _next_id(table: DataFrame, column: str, first: int) -> int:
    top = table.agg(F.max(column)).first()[0]
    return first if top is None else top + 1


def load_relational(spark: SparkSession, events: DataFrame, records: DataFrame, out: str) -> DataFrame:
    """Keyed star: stored rows win for songs, artists and time; users are upserted; the fact
    gets every distinct play not stored yet, numbered on from the stored maximum.

    Plays are matched to the stored catalog, so songs may be loaded before or with the plays."""
    songs_path, artists_path = f"{out}/songs", f"{out}/artists"
    users_path, time_path, fact_path = f"{out}/users", f"{out}/time", f"{out}/songplays"

    songs = dim_songs_first(records).withColumn("_o", F.lit(0))
    add_rows(spark, songs_path, SONGS_DDL, lambda held: first_new_rows(held, songs, ["song_id"], ["_o"]))
    artists = dim_artists_first(records).withColumn("_o", F.lit(0))
    add_rows(spark, artists_path, ARTISTS_DDL, lambda held: first_new_rows(held, artists, ["artist_id"], ["_o"]))

    batch = listener_rows(events).filter(F.col("user_id").isNotNull())
    load_with_policy(spark, users_path, USERS_DDL,
                     lambda held: upsert(held, batch, ["user_id"], EVENT_ORDER))

    times = time_named(distinct_seconds(plays(events)))
    add_rows(spark, time_path, TIME_NAMED_DDL, lambda held: distinct_new_rows(held, times, ["start_time"]))

    names = spark.read.parquet(artists_path).select("artist_id", "name")
    catalog = spark.read.parquet(songs_path).join(names, "artist_id", "left")
    loaded = stored(spark, fact_path, KEYED_FACT_DDL)
    # Numbering brings the copies of a play together, and drops them there.
    batch_rows = relational_fact_rows(events, catalog, copies=True).withColumnRenamed("itemInSession", "item_in_session")
    rows = exclude_loaded(batch_rows, loaded, FACT_GUARD)
    numbered = assign_ids(
        rows, ["ts", "session_id", "item_in_session"], start=_next_id(loaded, "songplay_id", 1),
        name="songplay_id", distinct=True,
    )
    append_rows(numbered.select(*RELATIONAL_FACT_DDL_COLUMNS, "item_in_session"), fact_path)
    return spark.read.parquet(fact_path).drop("item_in_session")


def load_warehouse(spark: SparkSession, events: DataFrame, records: DataFrame, out: str) -> DataFrame:
    """Stage both inputs, then insert only rows whose keys are not stored into all five tables."""
    events.write.mode("overwrite").parquet(f"{out}/staging_events")
    records.write.mode("overwrite").parquet(f"{out}/staging_songs")
    staged_events = spark.read.parquet(f"{out}/staging_events")
    staged_songs = spark.read.parquet(f"{out}/staging_songs")

    fact_path = f"{out}/songplays"
    loaded = stored(spark, fact_path, RELATIONAL_FACT_DDL)
    rows = exclude_loaded(
        warehouse_fact_rows(staged_events, staged_songs), loaded, ["user_id", "start_time", "session_id"]
    )
    numbered = assign_ids(rows, start=_next_id(loaded, "songplay_id", 0), name="songplay_id")
    append_rows(numbered.select(*RELATIONAL_FACT_DDL_COLUMNS), fact_path)

    targets = [
        ("users", USERS_DDL, dim_users_distinct(staged_events), ["user_id"]),
        ("songs", SONGS_DDL, dim_songs_distinct(staged_songs), ["song_id"]),
        ("artists", ARTISTS_DDL, dim_artists_distinct(staged_songs).filter(F.col("artist_id").isNotNull()), ["artist_id"]),
        ("time", TIME_NUMERIC_DDL, time_numeric(distinct_seconds(staged_events)), ["start_time"]),
    ]
    for name, ddl, batch, key in targets:
        add_rows(spark, f"{out}/{name}", ddl, lambda held, batch=batch, key=key: distinct_new_rows(held, batch, key))
    return spark.read.parquet(fact_path)


LAKE_FACT_SCHEMA = (
    "start_time timestamp, user_id int, level string, song_id string, artist_id string, "
    "session_id bigint, location string, user_agent string, ts bigint, year int, month int"
)


def load_lake(spark: SparkSession, events: DataFrame, records: DataFrame, out: str) -> DataFrame:
    """Five Parquet tables under ``out``, each replaced: songs by (year, artist_id), artists and
    users unpartitioned, time and the fact by (year, month)."""
    write_partitioned(
        distinct_rows(records, SONG_COLUMNS), f"{out}/songs", ["year", "artist_id"], many_values=True
    )
    dim_artists_distinct(records).write.mode("overwrite").parquet(f"{out}/artists")
    unique_events = distinct_rows(events, EVENT_COLUMNS)
    dim_users_distinct(unique_events).write.mode("overwrite").parquet(f"{out}/users")
    write_partitioned(time_iso_named(distinct_seconds(plays(unique_events))), f"{out}/time", ["year", "month"])
    # Songs share titles, so the fact can have far more rows than there are plays.
    write_in_place(lake_fact_rows(events, records), f"{out}/songplays", ["year", "month"])
    return spark.read.schema(LAKE_FACT_SCHEMA).parquet(f"{out}/songplays")


def hashed_fact_from_staging(staged_events: DataFrame, staged_songs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The hourly refresh's fact from staged rows: numeric(18,0) durations compare in whole seconds.

    ``keep`` names further columns of the events to carry along.
    """
    p = staged_events.filter(F.col("page") == "NextSong")
    s = staged_songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
        F.col("duration").cast("decimal(18,0)").alias("_duration"), "song_id", "artist_id",
    )
    cond = [p["song"] == s["_title"], p["artist"] == s["_artist"], p["length"] == s["_duration"]]
    joined = p.join(s, cond, "left")
    start = millis_to_second("ts")
    return joined.select(
        play_hash_id("sessionid", start).alias("songplay_id"),
        start.alias("start_time"),
        F.col("userid").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
        *keep,
    )


def refresh_dimensions(staged_events: DataFrame, staged_songs: DataFrame, fact: DataFrame) -> dict:
    """The four dimensions as the hourly refresh reloads them."""
    p = staged_events.filter((F.col("page") == "NextSong") & F.col("userid").isNotNull())
    users = p.select(
        F.col("userid").alias("user_id"), F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"), "gender", "level",
    ).distinct()
    songs = dim_songs_distinct(staged_songs)
    artists = dim_artists_distinct(staged_songs)
    times = time_numeric(fact.select("start_time").distinct())
    return {"users": users, "songs": songs, "artists": artists, "time": times}


STAR_ORDER = ["songplays", "users", "songs", "artists", "time"]


def create_star_tables(spark: SparkSession, db: str, events: DataFrame, records: DataFrame,
                       reset: bool = False, location: str | None = None) -> list[tuple[str, str]]:
    """Create the star and staging tables (empty, typed) in database ``db``.

    With ``reset`` the database is dropped with its tables and created again.
    Staging schemas follow the inputs' schemas; no input row is read.
    """
    create_namespace(spark, db, reset=reset, location=location)
    song_types = {f.name: f.dataType.simpleString() for f in records.schema.fields}
    song_ddl = ", ".join(f"{n} {song_types[n]}" for n, _ in SONG_FIELDS)
    staging_ddl = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in events_staging(events).schema.fields
    )
    tables = [
        ("songplays", SONGPLAYS_DDL), ("users", USERS_DDL), ("songs", SONGS_DDL),
        ("artists", ARTISTS_DDL), ("time", TIME_NUMERIC_DDL),
        ("staging_events", staging_ddl), ("staging_songs", song_ddl),
    ]
    create_tables(spark, db, tables, replace=reset, nested=["songplays", "staging_events", "staging_songs"])
    return tables


def list_columns(spark: SparkSession, db: str, tables: list[tuple[str, str]]) -> DataFrame:
    rows = []
    for name, _ in tables:
        for i, f in enumerate(spark.table(f"{db}.{name}").schema.fields):
            rows.append((name, f.name, i + 1, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")


def new_log_rows(events: DataFrame, loaded: DataFrame) -> DataFrame:
    """The events whose log file is not in ``loaded``.

    Many events share a log file. So of all files loaded, only the few that occur in ``events`` are brought to them.
    """
    logs = loaded.join(events.select("file_path").distinct(), "file_path", "left_semi")
    return events.join(materialise(logs, "loaded-logs"), "file_path", "left_anti")


def refresh_hourly(spark: SparkSession, events: DataFrame, records: DataFrame, db: str,
                   location: str | None = None) -> DataFrame:
    """One hourly refresh run: create tables if absent, stage the files not loaded before, append
    their plays to the fact, reload the dimensions from all that was ever staged, gate.

    Staged rows and plays of a run are kept under its load number, and its files are marked as loaded, all at
    once, when they are complete. A run that follows a stopped one has the same number and replaces what that one left, so
    no play is lost or stored twice. Files must be complete when they are handed in: later additions to a loaded file are not seen.
    """
    create_star_tables(spark, db, events, records, location=location)
    create_tables(spark, db, [("loaded_files", "file_path string, load int")], replace=False)
    loaded = spark.table(f"{db}.loaded_files")
    load = 1 + (loaded.agg(F.max("load")).first()[0] or 0)
    events, records = new_log_rows(events, loaded), records.join(loaded, "file_path", "left_anti")
    files = events.select("file_path").union(records.select("file_path")).distinct()
    if not files.isEmpty():
        new_events = replace_load(spark, f"{db}.staging_events", events_staging(events), load)
        replace_load(spark, f"{db}.staging_songs", records, load)
        fact = hashed_fact_from_staging(new_events, spark.table(f"{db}.staging_songs"))
        replace_load(spark, f"{db}.songplays", fact, load)
        # One file, which is either there or not.
        files.select("file_path", F.lit(load)).coalesce(1).write.insertInto(f"{db}.loaded_files")

    dimensions = refresh_dimensions(*(spark.table(f"{db}.{t}") for t in ("staging_events", "staging_songs", "songplays")))
    for name, df in dimensions.items():
        # The dimensions read staging, not themselves; replacing them in place is safe.
        df.write.insertInto(f"{db}.{name}", overwrite=True)
    check_not_empty(spark, [(t, spark.table(f"{db}.{t}")) for t in STAR_ORDER])
    return spark.table(f"{db}.songplays")


def refresh_slices(spark: SparkSession, events: DataFrame, records: DataFrame, db: str, location: str | None = None) -> DataFrame:
    """Run the hourly refresh once per month of log files, oldest first, and report each table's row count after each run.

    Log files carry their month in their name. Columns: slice, table_name, row_count.
    """
    month = F.regexp_extract("file_path", r"(\d{4}-\d{2})-\d{2}", 1)
    counts = []
    for (name,) in events.select(month.alias("slice")).distinct().orderBy("slice").collect():
        refresh_hourly(spark, events.filter(month == name), records, db, location)
        counts += [(name, t, spark.table(f"{db}.{t}").count()) for t in STAR_ORDER]
    return spark.createDataFrame(counts, "slice string, table_name string, row_count bigint")


def star_gate_report(spark: SparkSession, events: DataFrame, records: DataFrame) -> DataFrame:
    """Counts of the five star tables as the hourly refresh builds them; fails on an empty one."""
    staged_events = events_staging(events)
    staged_songs = records.select(*[n for n, _ in SONG_FIELDS])
    fact = hashed_fact_from_staging(staged_events, staged_songs)
    dims = refresh_dimensions(staged_events, staged_songs, fact)
    return check_not_empty(spark, [("songplays", fact)] + [(t, dims[t]) for t in STAR_ORDER[1:]])


def constraint_report(spark: SparkSession, events: DataFrame, records: DataFrame, out: str) -> DataFrame:
    """Violations of the star's intended keys; tables are materialised once, then checked."""
    built = {
        "songplays": fact_plays_hashed(events, records),
        "users": dim_users_distinct(events),
        "songs": dim_songs_distinct(records),
        "artists": dim_artists_distinct(records),
        "time": time_numeric(distinct_seconds(plays(events))),
    }
    tables = {}
    for name, df in built.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        tables[name] = spark.read.parquet(f"{out}/{name}")
    return check_constraints(
        tables,
        not_null=[("songplays", "songplay_id"), ("songplays", "start_time"), ("songplays", "user_id")],
        unique=[
            ("songplays", "songplay_id"), ("users", "user_id"), ("songs", "song_id"),
            ("artists", "artist_id"), ("time", "start_time"),
        ],
        references=[
            ("songplays", "user_id", "users", "user_id"),
            ("songplays", "song_id", "songs", "song_id"),
            ("songplays", "artist_id", "artists", "artist_id"),
            ("songplays", "start_time", "time", "start_time"),
        ],
    )


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_named(spark, root, "log_events"), read_named(spark, root, "song_records")


def run_star_relational_load(spark, root):
    return load_relational(spark, *_inputs(spark, root), run_dir(spark, "star-relational"))


def run_star_warehouse_load(spark, root):
    return load_warehouse(spark, *_inputs(spark, root), run_dir(spark, "star-warehouse"))


def run_star_lake_load(spark, root):
    return load_lake(spark, *_inputs(spark, root), run_dir(spark, "star-lake"))


def _database(label: str) -> str:
    import uuid

    return f"{label}_{uuid.uuid4().hex[:10]}"


def run_star_hourly_refresh(spark, root):
    events, records = _inputs(spark, root)
    return refresh_hourly(spark, events, records, _database("star"), run_dir(spark, "star-refresh"))


def run_star_refresh_successive_slices(spark, root):
    return refresh_slices(spark, *_inputs(spark, root), _database("star"), run_dir(spark, "star-slices"))


def run_star_tables_create(spark, root):
    events, records = _inputs(spark, root)
    db = "star_tables"  # the same one each time: what an earlier run left is dropped
    tables = create_star_tables(spark, db, events, records, reset=True, location=run_dir(spark, "star-create"))
    return list_columns(spark, db, tables)


def run_star_not_empty_gate(spark, root):
    return star_gate_report(spark, *_inputs(spark, root))


def run_star_constraint_violations(spark, root):
    return constraint_report(spark, *_inputs(spark, root), run_dir(spark, "star-constraints"))


def append_fact(spark: SparkSession, fact: DataFrame, path: str, times: int) -> DataFrame:
    """Append ``fact`` to the table at ``path`` ``times`` times; return stored rows with copy counts.

    The rows are computed once and kept on the executors' disks until all copies are stored.
    """
    fact = fact.persist(StorageLevel.DISK_ONLY)
    for _ in range(times):
        append_rows(fact, path)
    fact.unpersist()
    stored_rows = spark.read.parquet(path)
    return stored_rows.groupBy(*stored_rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def run_plays_fact_append(spark, root, k: int = 2):
    events, records = _inputs(spark, root)
    path = run_dir(spark, "fact-append") + "/songplays"
    spark.createDataFrame([], SONGPLAYS_DDL).write.parquet(path)
    return append_fact(spark, fact_plays_hashed(events, records), path, k)


SONGS_READ_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()), T.StructField("year", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
])


def songs_partitioned_round_trip(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Write the songs dimension partitioned by (year, artist_id), replacing earlier output,
    and read it back with the partition columns typed (year int, artist_id string)."""
    write_partitioned(dim_songs_first(records), path, ["year", "artist_id"], many_values=True)
    return spark.read.schema(SONGS_READ_SCHEMA).parquet(path).select(*SONG_COLUMNS)


def run_songs_partitioned_round_trip(spark, root):
    prepare(spark)
    return songs_partitioned_round_trip(
        spark, read_named(spark, root, "song_records"), run_dir(spark, "songs-partitioned") + "/songs"
    )


_USER = "TRY_CAST(trim(userId) AS INT)"
_START = "make_timestamp((ts // 1000) * 1000000)"

STAR_RELATIONAL_LOAD_SQL = f"""
WITH songs AS (
  SELECT song_id, title, artist_id, duration FROM song_records WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) = 1),
artists AS (
  SELECT artist_id, artist_name AS name FROM song_records
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, file_path, record_no) = 1),
tracks AS (SELECT s.*, a.name FROM songs s LEFT JOIN artists a USING (artist_id)),
best AS (
  SELECT title, name, duration, song_id, artist_id FROM tracks
  QUALIFY row_number() OVER (PARTITION BY title, name, duration ORDER BY song_id) = 1),
p AS (
  SELECT * FROM log_events WHERE page = 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession) = 1)
SELECT row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession) AS songplay_id,
       {_START} AS start_time, {_USER} AS user_id, p.level, b.song_id, b.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent, p.ts
FROM p LEFT JOIN best b ON b.title = p.song AND b.name = p.artist AND b.duration = p.length
"""

STAR_LAKE_LOAD_SQL = f"""
WITH e AS (
  SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
         method, page, registration, sessionId, song, status, ts, userAgent, userId FROM log_events),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records)
SELECT {_START} AS start_time, {_USER} AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent, e.ts,
       CAST(year({_START}) AS INT) AS year, CAST(month({_START}) AS INT) AS month
FROM e JOIN s ON s.title = e.song
WHERE e.page = 'NextSong'
"""

PLAYS_FACT_APPEND_SQL = """
WITH f AS (
  SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
         make_timestamp((ts // 1000) * 1000000) AS start_time, TRY_CAST(trim(userId) AS INT) AS user_id,
         e.level, s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM log_events e
  LEFT JOIN song_records s
    ON s.title = e.song AND s.artist_name = e.artist AND round(s.duration, 0) = round(e.length, 0)
  WHERE e.page = 'NextSong')
SELECT *, 2 * count(*) AS copies FROM f GROUP BY ALL
"""

SONGS_PARTITIONED_ROUND_TRIP_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_records
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) = 1
"""

STAR_WAREHOUSE_FACT_ROWS_SQL = f"""
SELECT DISTINCT {_START} AS start_time, {_USER} AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent, e.ts
FROM log_events e JOIN song_records s ON s.title = e.song
WHERE e.page = 'NextSong'
"""

_TEXT_EVENT = ["artist", "level", "location", "song", "userAgent"]


def _staged(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR NOT regexp_matches({col}, '\\S') THEN NULL "
            f"WHEN octet_length(encode({col})) <= 256 THEN {col} ELSE utf8_prefix({col}) END")


# DuckDB has no byte-prefix function; utf8_prefix is registered by the test as a Python function.
STAR_HOURLY_REFRESH_SQL = f"""
WITH e AS (
  SELECT {', '.join(f'{_staged(c)} AS {c}' for c in _TEXT_EVENT)}, page, sessionId, ts,
         CAST(length AS DECIMAL(18,0)) AS length,
         CASE WHEN regexp_matches(userId, '\\S') THEN TRY_CAST(trim(userId) AS INT) END AS user_id
  FROM log_events WHERE page = 'NextSong')
SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime({_START}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       {_START} AS start_time, e.user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM e LEFT JOIN song_records s
  ON s.title = e.song AND s.artist_name = e.artist AND CAST(s.duration AS DECIMAL(18,0)) = e.length
"""

_FACT = f"""
SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime({_START}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       {_START} AS start_time, {_USER} AS user_id, s.song_id, s.artist_id
FROM log_events e
LEFT JOIN song_records s
  ON s.title = e.song AND s.artist_name = e.artist AND round(s.duration, 0) = round(e.length, 0)
WHERE e.page = 'NextSong'
"""

STAR_CONSTRAINT_VIOLATIONS_SQL = f"""
WITH f AS ({_FACT}),
u AS (SELECT DISTINCT {_USER} AS user_id, firstName, lastName, gender, level FROM log_events
      WHERE page = 'NextSong' AND {_USER} IS NOT NULL),
s AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL),
a AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records),
t AS (SELECT DISTINCT {_START} AS start_time FROM log_events WHERE page = 'NextSong'),
dup AS (
  SELECT 'songplays' AS tn, 'songplay_id' AS cn, count(*) AS n FROM f GROUP BY songplay_id
  UNION ALL SELECT 'users', 'user_id', count(*) FROM u GROUP BY user_id
  UNION ALL SELECT 'songs', 'song_id', count(*) FROM s GROUP BY song_id
  UNION ALL SELECT 'artists', 'artist_id', count(*) FROM a WHERE artist_id IS NOT NULL GROUP BY artist_id
  UNION ALL SELECT 'time', 'start_time', count(*) FROM t GROUP BY start_time)
SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, 'not_null' AS "check",
       count(*) FILTER (WHERE songplay_id IS NULL) AS violations FROM f
UNION ALL SELECT 'songplays', 'start_time', 'not_null', count(*) FILTER (WHERE start_time IS NULL) FROM f
UNION ALL SELECT 'songplays', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM f
UNION ALL SELECT tn, cn, 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT 'songplays' AS tn, 'songplay_id' AS cn UNION ALL SELECT 'users', 'user_id'
        UNION ALL SELECT 'songs', 'song_id' UNION ALL SELECT 'artists', 'artist_id'
        UNION ALL SELECT 'time', 'start_time') k LEFT JOIN dup USING (tn, cn) GROUP BY tn, cn
UNION ALL SELECT 'songplays', 'user_id', 'references',
  count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u)) FROM f
UNION ALL SELECT 'songplays', 'song_id', 'references',
  count(*) FILTER (WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM s)) FROM f
UNION ALL SELECT 'songplays', 'artist_id', 'references',
  count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a WHERE artist_id IS NOT NULL)) FROM f
UNION ALL SELECT 'songplays', 'start_time', 'references',
  count(*) FILTER (WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM t)) FROM f
"""
