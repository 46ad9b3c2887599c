"""Song and artist dimensions and catalog diagnostics built from song records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.dedup import distinct_rows, first_per_key
from tunestar.operators.joins import find_song
from tunestar.session import prepare
from tunestar.sources import read_named

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_SOURCE = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
RECORD_FIELDS = [
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
]


def _artists(records: DataFrame) -> DataFrame:
    return records.select(*[F.col(s).alias(t) for s, t in zip(ARTIST_SOURCE, ARTIST_COLUMNS)])


def dim_songs_first(records: DataFrame) -> DataFrame:
    """One row per song id from its first published record in (file_path, record_no) order."""
    rows = records.filter(F.col("song_id").isNotNull()).select(*SONG_COLUMNS, "file_path", "record_no")
    first = first_per_key(rows, ["song_id"], ["file_path", "record_no"])
    return first.select(*SONG_COLUMNS)


def dim_songs_distinct(records: DataFrame) -> DataFrame:
    """Distinct song tuples with a song id; a republished song with changed values gives several rows."""
    return distinct_rows(records.filter(F.col("song_id").isNotNull()), SONG_COLUMNS)


def dim_artists_first(records: DataFrame) -> DataFrame:
    """One row per artist id from its record first by song_id (nulls last), file_path, record_no."""
    rows = records.select(*ARTIST_SOURCE, "song_id", "file_path", "record_no")
    first = first_per_key(
        rows, ["artist_id"], ["song_id", "file_path", "record_no"], nulls_last=["song_id"]
    )
    return _artists(first)


def dim_artists_distinct(records: DataFrame) -> DataFrame:
    """Distinct artist tuples, the artist's name in ``name``; each name variant gives a row."""
    return distinct_rows(_artists(records))


def song_first_records(records: DataFrame) -> DataFrame:
    """The first record of each song file, as a row-at-a-time loader reading one record per file sees it."""
    rows = records.select(*RECORD_FIELDS, "file_path", "record_no")
    first = first_per_key(rows, ["file_path"], ["record_no"])
    return first.select(*RECORD_FIELDS, "file_path")


def catalog_conflicts(records: DataFrame) -> DataFrame:
    """Songs published in more than one record, with how many files, variants and titles they span."""
    variant = F.struct(
        "title", "artist_id", "artist_name", "artist_location", "artist_latitude",
        "artist_longitude", "duration", "year",
    )
    per_song = (
        records.filter(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("file_path").alias("files"),
            F.count_distinct(variant).alias("variants"),
            F.count_distinct("title").alias("titles"),
        )
    )
    return per_song.filter(F.col("records") >= 2)


def tracks(records: DataFrame) -> DataFrame:
    """Songs (first record per id) with their artist's name (first record per artist)."""
    songs = dim_songs_first(records)
    artists = dim_artists_first(records).select("artist_id", "name")
    return songs.join(artists, "artist_id", "left").select(*SONG_COLUMNS, "name")


def song_lookup_by_track(records: DataFrame, title, name, duration) -> DataFrame:
    """Catalog ids of the track with exactly this title, artist name and duration.

    Only songs that have some record with the title, and their artists, are
    deduplicated, so the lookup reads the catalog once with the title filter
    pushed into the scan and aggregates a handful of keys.
    """
    if title is None or name is None or duration is None:
        return records.sparkSession.createDataFrame([], "song_id string, artist_id string")
    candidates = records.filter(F.col("title") == F.lit(title)).select("song_id").distinct()
    songs = dim_songs_first(records.join(candidates, "song_id", "left_semi")).filter(
        (F.col("title") == F.lit(title)) & (F.col("duration") == F.lit(float(duration)))
    )
    artist_ids = songs.select("artist_id").distinct()
    artists = dim_artists_first(records.join(artist_ids, "artist_id", "left_semi"))
    joined = songs.join(artists.select("artist_id", "name"), "artist_id")
    return find_song(joined, title, name, duration).select("song_id", "artist_id")


def _records(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_named(spark, root, "song_records")


def run_dim_songs_first(spark: SparkSession, root: str) -> DataFrame:
    return dim_songs_first(_records(spark, root))


def run_dim_songs_distinct(spark: SparkSession, root: str) -> DataFrame:
    return dim_songs_distinct(_records(spark, root))


def run_dim_artists_first(spark: SparkSession, root: str) -> DataFrame:
    return dim_artists_first(_records(spark, root))


def run_dim_artists_distinct(spark: SparkSession, root: str) -> DataFrame:
    return dim_artists_distinct(_records(spark, root))


def run_song_first_records(spark: SparkSession, root: str) -> DataFrame:
    return song_first_records(_records(spark, root))


def run_catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return catalog_conflicts(_records(spark, root))


def default_track(records: DataFrame) -> tuple:
    """A track known to exist: the one with the smallest song id."""
    row = tracks(records).filter(F.col("name").isNotNull() & F.col("title").isNotNull()) \
        .orderBy("song_id").select("title", "name", "duration").first()
    return (row["title"], row["name"], row["duration"]) if row else (None, None, None)


def run_song_lookup_by_track(spark: SparkSession, root: str, title=None, name=None, duration=None) -> DataFrame:
    records = _records(spark, root)
    if title is None and name is None and duration is None:
        title, name, duration = default_track(records)
    return song_lookup_by_track(records, title, name, duration)


# DuckDB statements stating the same results over tables registered as views.
DIM_SONGS_FIRST_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_records
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) = 1
"""

DIM_SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL
"""

DIM_ARTISTS_FIRST_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, file_path, record_no) = 1
"""

DIM_ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records
"""

SONG_FIRST_RECORDS_SQL = """
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year, file_path
FROM song_records
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY record_no) = 1
"""

CATALOG_CONFLICTS_SQL = """
WITH v AS (
  SELECT song_id, count(*) AS n FROM (
    SELECT DISTINCT song_id, title, artist_id, artist_name, artist_location, artist_latitude,
           artist_longitude, duration, year
    FROM song_records WHERE song_id IS NOT NULL) GROUP BY song_id)
SELECT r.song_id, count(*) AS records, count(DISTINCT file_path) AS files,
       any_value(v.n) AS variants, count(DISTINCT title) AS titles
FROM song_records r JOIN v USING (song_id)
GROUP BY r.song_id HAVING count(*) >= 2
"""
