"""Compact event rows and the three lookup tables keyed for session and listener queries.

Each lookup table holds one row per key; among rows sharing a key the one with
the largest event time wins (ties: greatest song, artist, length as text), the
net effect of replaying the rows as upserts in time order. Rows whose key
fields do not convert are set aside with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import decimal_text_ok, int_text, int_text_ok
from tunestar.operators.dedup import last_per_key
from tunestar.operators.quality import row_counts, split_rejects
from tunestar.schemas import COMPACT_COLUMNS, COMPACT_SCHEMA
from tunestar.session import prepare, run_dir
from tunestar.sinks.writers import write_csv_quoted, write_lookup
from tunestar.sources import read_named
from tunestar.sources.files import read_csv_events

# Arrival order used to pick the surviving row of a key: event time, then the
# row's text fields (song, artist and length first) as a deterministic tie-break.
_ORDER_TEXT = ["song", "artist", "length", "firstName", "lastName", "userId", "sessionId",
               "itemInSession", "level", "gender", "location"]
_LATEST = ["_ts"] + [f"_o_{c}" for c in _ORDER_TEXT]


def with_artist(rows: DataFrame) -> DataFrame:
    """Rows whose artist is neither null nor ''; blank-only artists stay."""
    return rows.filter(F.col("artist").isNotNull() & (F.col("artist") != ""))


def compact_events(rows: DataFrame) -> DataFrame:
    """The eleven compact columns of rows with an artist, text unchanged, repeats kept."""
    return with_artist(rows).select(*COMPACT_COLUMNS)


def rejection_reason(checks: list[tuple[str, Column]]) -> Column:
    """The first failing check's reason, or null; a null check result counts as failing."""
    reason = F.lit(None).cast("string")
    for label, ok in reversed(checks):
        reason = F.when(F.coalesce(ok, F.lit(False)), reason).otherwise(F.lit(label))
    return reason


def csv_events_rejects(compact: DataFrame) -> DataFrame:
    """Every compact row with the reason it cannot load (null when it can)."""
    reason = rejection_reason([
        ("bad sessionId", int_text_ok("sessionId")),
        ("bad itemInSession", int_text_ok("itemInSession")),
        ("bad userId", int_text_ok("userId")),
        ("bad length", decimal_text_ok("length")),
    ])
    return compact.select(*COMPACT_COLUMNS, reason.alias("reason"))


def _keyed(rows: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    kept = with_artist(rows)
    return kept.withColumn("reason", rejection_reason(checks)).withColumn(
        "_ts", int_text("ts", "bigint")
    ).withColumns({f"_o_{c}": F.col(c) for c in _ORDER_TEXT})


def _rejects(keyed: DataFrame) -> DataFrame:
    return keyed.filter(F.col("reason").isNotNull()).drop(*_LATEST)


def plays_by_session(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lookup rows keyed by (session_id, item_in_session), and the rejected rows."""
    keyed = _keyed(rows, [
        ("bad sessionId", int_text_ok("sessionId")),
        ("bad itemInSession", int_text_ok("itemInSession")),
        ("bad length", decimal_text_ok("length")),
    ])
    good = keyed.filter(F.col("reason").isNull()).select(
        int_text("sessionId").alias("session_id"),
        int_text("itemInSession").alias("item_in_session"),
        "artist", "song", "length", *_LATEST,
    )
    latest = last_per_key(good, ["session_id", "item_in_session"], _LATEST)
    table = latest.select(
        "session_id", "item_in_session", "artist", F.col("song").alias("song_title"),
        F.trim("length").try_cast("float").alias("length"),
    )
    return table, _rejects(keyed)


def plays_by_user_session(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lookup rows keyed by (user_id, session_id), clustered by item_in_session; and rejects."""
    keyed = _keyed(rows, [
        ("bad userId", int_text_ok("userId")),
        ("bad sessionId", int_text_ok("sessionId")),
        ("bad itemInSession", int_text_ok("itemInSession")),
    ])
    good = keyed.filter(F.col("reason").isNull()).select(
        int_text("userId").alias("user_id"),
        int_text("sessionId").alias("session_id"),
        int_text("itemInSession").alias("item_in_session"),
        "artist", "song", "firstName", "lastName", *_LATEST,
    )
    latest = last_per_key(good, ["user_id", "session_id", "item_in_session"], _LATEST)
    table = latest.select(
        "user_id", "session_id", "item_in_session", "artist",
        F.col("song").alias("song_title"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )
    return table, _rejects(keyed)


def listeners_by_song(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lookup rows keyed by song title, clustered by user_id (repeat listens collapse); and rejects."""
    keyed = _keyed(rows, [
        ("bad userId", int_text_ok("userId")),
        ("missing song", F.col("song").isNotNull()),
    ])
    good = keyed.filter(F.col("reason").isNull()).select(
        "song", int_text("userId").alias("user_id"), "firstName", "lastName", *_LATEST,
    )
    latest = last_per_key(good, ["song", "user_id"], _LATEST)
    table = latest.select(
        "song", "user_id", F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
    )
    return table, _rejects(keyed)


def session_item(table: DataFrame, session_id: int, item: int) -> DataFrame:
    """Artist, title and length at one item of one session: at most one row."""
    return table.filter(
        (F.col("session_id") == F.lit(session_id)) & (F.col("item_in_session") == F.lit(item))
    ).select("artist", "song_title", "length")


def session_playlist(table: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """Songs one listener played in one session, in item order, with the listener's name."""
    return (
        table.filter((F.col("user_id") == F.lit(user_id)) & (F.col("session_id") == F.lit(session_id)))
        .select("item_in_session", "artist", "song_title", "first_name", "last_name")
        .orderBy("item_in_session")
    )


def song_listeners(table: DataFrame, song: str) -> DataFrame:
    """Names of every listener of one song title, by listener id."""
    return (
        table.filter(F.col("song") == F.lit(song))
        .select("user_id", "first_name", "last_name")
        .orderBy("user_id")
    )


LOOKUPS = {
    "plays_by_session": (plays_by_session, ["session_id"], ["item_in_session"]),
    "plays_by_user_session": (plays_by_user_session, ["user_id", "session_id"], ["item_in_session"]),
    "listeners_by_song": (listeners_by_song, ["song"], ["user_id"]),
}


def build_lookup(spark: SparkSession, rows: DataFrame, name: str, out: str) -> DataFrame:
    """Write lookup ``name`` (bucketed by its key) and its rejects under ``out``; return the table."""
    build, pk, ck = LOOKUPS[name]
    table, rejects = build(rows)
    rejects.write.mode("overwrite").parquet(f"{out}/{name}_rejects")
    return write_lookup(table, f"{out}/{name}", pk, ck)


def load_lookup_tables(spark: SparkSession, rows: DataFrame, out: str) -> DataFrame:
    """Write the compact CSV and the three lookup tables; return each table's row count."""
    write_csv_quoted(compact_events(rows), f"{out}/compact_events")
    return row_counts(spark, [(name, build_lookup(spark, rows, name, out)) for name in LOOKUPS]).drop("_order")


def _rows(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_named(spark, root, "event_csv_lines")


def run_compact_events(spark, root):
    rows = _rows(spark, root)
    write_csv_quoted(compact_events(rows), run_dir(spark, "compact-events") + "/csv")
    return compact_events(rows)


def run_compact_events_csv(spark, root):
    rows = _rows(spark, root)
    out = run_dir(spark, "compact-events-csv")
    write_csv_quoted(compact_events(rows), out)
    return read_csv_events(spark, out, COMPACT_SCHEMA, with_path=False)


def run_csv_events_rejects(spark, root):
    rows = _rows(spark, root)
    tagged = csv_events_rejects(compact_events(rows))
    out = run_dir(spark, "csv-events-rejects")
    accepted, rejected = split_rejects(tagged)
    accepted.write.parquet(out + "/accepted")
    rejected.write.parquet(out + "/rejected")
    return tagged


def _run_lookup(spark, root, name):
    return build_lookup(spark, _rows(spark, root), name, run_dir(spark, name.replace("_", "-")))


def run_plays_by_session(spark, root):
    return _run_lookup(spark, root, "plays_by_session")


def run_plays_by_user_session(spark, root):
    return _run_lookup(spark, root, "plays_by_user_session")


def run_listeners_by_song(spark, root):
    return _run_lookup(spark, root, "listeners_by_song")


def run_lookup_tables_load(spark, root):
    return load_lookup_tables(spark, _rows(spark, root), run_dir(spark, "lookup-tables"))


def run_session_item(spark, root, session_id: int | None = None, item: int | None = None):
    table = _run_lookup(spark, root, "plays_by_session")
    if session_id is None or item is None:
        first = table.orderBy("session_id", "item_in_session").select("session_id", "item_in_session").first()
        session_id, item = (first[0], first[1]) if first else (0, 0)
    return session_item(table, session_id, item)


def run_session_playlist(spark, root, user_id: int | None = None, session_id: int | None = None):
    table = _run_lookup(spark, root, "plays_by_user_session")
    if user_id is None or session_id is None:
        # The listener session with the most items, smallest key on ties.
        best = (
            table.groupBy("user_id", "session_id").count()
            .orderBy(F.col("count").desc(), "user_id", "session_id").first()
        )
        user_id, session_id = (best[0], best[1]) if best else (0, 0)
    return session_playlist(table, user_id, session_id)


def run_song_listeners(spark, root, song: str | None = None):
    table = _run_lookup(spark, root, "listeners_by_song")
    if song is None:
        # The song with the most listeners, smallest title on ties.
        best = table.groupBy("song").count().orderBy(F.col("count").desc(), "song").first()
        song = best[0] if best else ""
    return song_listeners(table, song)


_INT = "CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({c}) AS INT) END"
_DEC = "regexp_matches({c}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*$')"
_ARTIST = "artist IS NOT NULL AND artist <> ''"
_TS = "CASE WHEN regexp_matches(ts, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(ts) AS BIGINT) END"
_LATEST_SQL = f"{_TS} DESC NULLS LAST, " + ", ".join(f"{c} DESC NULLS LAST" for c in _ORDER_TEXT)


def _i(c: str) -> str:
    return _INT.format(c=c)


COMPACT_EVENTS_SQL = f"SELECT {', '.join(COMPACT_COLUMNS)} FROM event_csv_lines WHERE {_ARTIST}"

COMPACT_EVENTS_CSV_SQL = (
    "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in COMPACT_COLUMNS)
    + f" FROM event_csv_lines WHERE {_ARTIST}"
)

CSV_EVENTS_REJECTS_SQL = f"""
SELECT {', '.join(COMPACT_COLUMNS)},
  CASE WHEN {_i('sessionId')} IS NULL THEN 'bad sessionId'
       WHEN {_i('itemInSession')} IS NULL THEN 'bad itemInSession'
       WHEN {_i('userId')} IS NULL THEN 'bad userId'
       WHEN NOT coalesce({_DEC.format(c='length')}, false) THEN 'bad length' END AS reason
FROM event_csv_lines WHERE {_ARTIST}
"""

PLAYS_BY_SESSION_SQL = f"""
SELECT {_i('sessionId')} AS session_id, {_i('itemInSession')} AS item_in_session, artist,
       song AS song_title, CAST(trim(length) AS FLOAT) AS length
FROM event_csv_lines
WHERE {_ARTIST} AND {_i('sessionId')} IS NOT NULL AND {_i('itemInSession')} IS NOT NULL
  AND coalesce({_DEC.format(c='length')}, false)
QUALIFY row_number() OVER (PARTITION BY {_i('sessionId')}, {_i('itemInSession')} ORDER BY {_LATEST_SQL}) = 1
"""

PLAYS_BY_USER_SESSION_SQL = f"""
SELECT {_i('userId')} AS user_id, {_i('sessionId')} AS session_id, {_i('itemInSession')} AS item_in_session,
       artist, song AS song_title, firstName AS first_name, lastName AS last_name
FROM event_csv_lines
WHERE {_ARTIST} AND {_i('userId')} IS NOT NULL AND {_i('sessionId')} IS NOT NULL
  AND {_i('itemInSession')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_i('userId')}, {_i('sessionId')}, {_i('itemInSession')}
                           ORDER BY {_LATEST_SQL}) = 1
"""

LISTENERS_BY_SONG_SQL = f"""
SELECT song, {_i('userId')} AS user_id, firstName AS first_name, lastName AS last_name
FROM event_csv_lines
WHERE {_ARTIST} AND {_i('userId')} IS NOT NULL AND song IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song, {_i('userId')} ORDER BY {_LATEST_SQL}) = 1
"""

LOOKUP_TABLES_LOAD_SQL = f"""
SELECT 'plays_by_session' AS table_name, count(*) AS row_count FROM ({PLAYS_BY_SESSION_SQL})
UNION ALL SELECT 'plays_by_user_session', count(*) FROM ({PLAYS_BY_USER_SESSION_SQL})
UNION ALL SELECT 'listeners_by_song', count(*) FROM ({LISTENERS_BY_SONG_SQL})
"""
