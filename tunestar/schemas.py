"""Declared schemas of the raw inputs and of the star and lookup tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one song record in a catalog JSON file.
SONG_FIELDS = [
    ("num_songs", T.IntegerType()),
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_name", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.DoubleType()),
    ("year", T.IntegerType()),
]
SONG_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SONG_FIELDS])

# The 18 fields of one activity-log event, in log file order.
EVENT_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.LongType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])
EVENT_TEXT_COLUMNS = [n for n, t in EVENT_FIELDS if isinstance(t, T.StringType)]

# Event CSV files carry 17 fields (no userAgent), every one read as text.
CSV_EVENT_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
]
CSV_EVENT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in CSV_EVENT_COLUMNS])

# The eleven columns kept in the compact event CSV.
COMPACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]
COMPACT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in COMPACT_COLUMNS])

# Star tables as the hourly refresh creates them.
SONGPLAYS_DDL = (
    "songplay_id string, start_time timestamp, user_id int, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string"
)
USERS_DDL = "user_id int, first_name string, last_name string, gender string, level string"
SONGS_DDL = "song_id string, title string, artist_id string, year int, duration double"
ARTISTS_DDL = "artist_id string, name string, location string, latitude double, longitude double"
TIME_NUMERIC_DDL = (
    "start_time timestamp, hour int, day int, week int, month int, year int, weekday int"
)
STAGING_EVENTS_DDL = (
    "artist string, auth string, firstname string, gender string, iteminsession int, "
    "lastname string, length decimal(18,0), level string, location string, method string, "
    "page string, registration decimal(18,0), sessionid bigint, song string, status int, "
    "ts bigint, useragent string, userid int"
)
STAGING_SONGS_DDL = ", ".join(f"{n} {t.simpleString()}" for n, t in SONG_FIELDS)

# Star and staging tables in creation order.
STAR_TABLES = [
    ("songplays", SONGPLAYS_DDL),
    ("users", USERS_DDL),
    ("songs", SONGS_DDL),
    ("artists", ARTISTS_DDL),
    ("time", TIME_NUMERIC_DDL),
    ("staging_events", STAGING_EVENTS_DDL),
    ("staging_songs", STAGING_SONGS_DDL),
]

# Text columns of staged events and their width in bytes.
STAGING_TEXT_WIDTH = 256
