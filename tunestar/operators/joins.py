"""Equi-joins between plays and the song catalog, and key-guarded anti joins.

No join forces a broadcast: the catalog grows with the data, so the planner
(with adaptive execution) chooses broadcast only when the runtime size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merges, splitting
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.operators.dedup import first_per_key


def derived_key(df: DataFrame, column: str) -> Column:
    """The text column ``column`` of an aggregate, as a key to join it on.

    Spark reuses an aggregate's shuffle for a join on its own keys, and then can't split the
    rows that meet a frequent one. Under an equal but computed key the aggregate, one row
    a key, is shuffled anew, and skewed partitions of the other side are split.
    """
    return F.concat(df[column], F.lit(""))


def _rounded(c: Column, scale: int | None) -> Column:
    if scale is None:
        return c
    return F.round(c, scale)


def join_on_track(
    plays: DataFrame,
    songs: DataFrame,
    scale: int | None = None,
    song_columns: Sequence[str] = ("song_id", "artist_id"),
) -> DataFrame:
    """Left-join plays to catalog records on title, artist name and duration.

    Unmatched plays keep null catalog columns and duplicate records fan out.
    With ``scale`` both durations are rounded half away from zero first.
    Nulls never match.
    """
    s = songs.select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist_name"),
        _rounded(F.col("duration"), scale).alias("_duration"),
        *song_columns,
    )
    cond = [
        F.col("song") == F.col("_title"),
        F.col("artist") == F.col("_artist_name"),
        _rounded(F.col("length"), scale) == F.col("_duration"),
    ]
    return plays.join(s, cond, "left").drop("_title", "_artist_name", "_duration")


def join_on_title(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Inner join of plays to songs on title alone: unmatched plays drop out, shared titles fan out."""
    s = songs.withColumnRenamed("title", "_title")
    return plays.join(s, plays["song"] == s["_title"], "inner").drop("_title")


def find_song(tracks: DataFrame, title, name, duration) -> DataFrame:
    """Catalog tracks with exactly this title, artist name and duration; null parameters match nothing."""
    cond = (
        (F.col("title") == F.lit(title))
        & (F.col("name") == F.lit(name))
        & (F.col("duration") == F.lit(duration).cast("double"))
    )
    return tracks.filter(cond)


def resolve_first_match(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Attach one catalog match per play: the lowest song_id among exact matches, else nulls.

    ``tracks`` has song_id, title, name (artist name), duration and artist_id.
    The row count of ``plays`` never changes.
    """
    best = first_per_key(
        tracks.filter(F.col("song_id").isNotNull()).select(
            "title", "name", "duration", "song_id", "artist_id"
        ),
        ["title", "name", "duration"],
        ["song_id"],
    )
    best = best.select(
        derived_key(best, "title").alias("_title"),
        F.col("name").alias("_name"),
        F.col("duration").alias("_duration"),
        "song_id",
        "artist_id",
    )
    cond = [
        F.col("song") == F.col("_title"),
        F.col("artist") == F.col("_name"),
        F.col("length") == F.col("_duration"),
    ]
    return plays.join(best, cond, "left").drop("_title", "_name", "_duration")


def exclude_loaded(batch: DataFrame, loaded: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key tuple (nulls equal) is not among ``loaded``'s."""
    right = loaded.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]).distinct()
    cond = [batch[k].eqNullSafe(right[f"_k{i}"]) for i, k in enumerate(key)]
    return batch.join(right, cond, "left_anti")


def not_in(batch: DataFrame, target: DataFrame, key: str, target_key: str | None = None) -> DataFrame:
    """Rows of ``batch`` passing ``key NOT IN (SELECT target_key FROM target)``.

    Three-valued logic: a non-null key passes when it is absent and the target
    holds no null; a null key passes only when the target is empty. Two target
    statistics (rows, null keys) decide the case on the driver; the common case
    is then a plain shuffle-able left anti join instead of Spark's null-aware
    anti join, which must broadcast the whole target.
    """
    target_key = target_key or key
    stats = target.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(target_key).isNull()).alias("nulls")
    ).first()
    if stats["n"] == 0:
        return batch
    if stats["nulls"] > 0:
        return batch.filter(F.lit(False))
    keys = target.select(F.col(target_key).alias("_tk"))
    return batch.filter(F.col(key).isNotNull()).join(
        keys, batch[key] == keys["_tk"], "left_anti"
    )
