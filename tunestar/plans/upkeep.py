"""Changes to stored tables after their load: catalog ids that arrive late, and the erasure of a listener."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions import int_text
from tunestar.operators.joins import resolve_first_match
from tunestar.operators.loads import read_table, rewrite
from tunestar.plans.events import plays
from tunestar.plans.facts import file_date
from tunestar.plans.jobs import load_relational
from tunestar.plans.lookups import LOOKUPS, build_lookup
from tunestar.session import materialise, prepare, run_dir
from tunestar.sinks.writers import write_lookup
from tunestar.sources import read_named

#: The keyed star's fact names a play by these columns.
PLAY_KEY = ["session_id", "item_in_session"]


def load_in_turns(spark: SparkSession, events: DataFrame, records: DataFrame, out: str, catalog_split: str = "song_data/I", log_split: str = "2026-04-01") -> DataFrame:
    """Four loads into one keyed star: the first catalog files, the older logs, then the other catalog files and logs.

    Catalog files are split by path, log files by the day in their name.
    """
    first, older = F.col("file_path") < catalog_split, file_date() < log_split
    no_events, no_records = events.limit(0), records.limit(0)
    load_relational(spark, no_events, records.filter(first), out)
    load_relational(spark, events.filter(older), no_records, out)
    load_relational(spark, no_events, records.filter(~first), out)
    return load_relational(spark, events.filter(F.coalesce(~older, F.lit(True))), no_records, out)


def backfill_catalog_ids(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Give stored plays without a song the ids of songs that were stored after them: songplay_id, song_id, artist_id of each.

    Song, artist and length are those of the play in ``events``. Plays that have ids keep them, and the fact is only written anew if a play gains some.
    """
    fact = read_table(spark, f"{out}/songplays")
    names = spark.read.parquet(f"{out}/artists").select("artist_id", "name")
    catalog = spark.read.parquet(f"{out}/songs").join(names, "artist_id", "left")
    heard = plays(events).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "song", "artist", "length")
    missing = fact.filter(F.col("song_id").isNull()).select("songplay_id", *PLAY_KEY)
    found = resolve_first_match(missing.join(heard, PLAY_KEY).distinct(), catalog).filter(F.col("song_id").isNotNull())
    gained = materialise(found.select("songplay_id", "song_id", "artist_id"), "gained-ids")
    if not gained.isEmpty():
        new = gained.select("songplay_id", F.struct("song_id", "artist_id").alias("_new"))
        updated = fact.join(new, "songplay_id", "left")
        ids = {c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col("_new")[c]) for c in ("song_id", "artist_id")}
        rewrite(updated.withColumns(ids).select(fact.columns), f"{out}/songplays")
    return gained


def erase_listener(spark: SparkSession, rows: DataFrame, star: str, lookups: str, user_id: int) -> DataFrame:
    """Remove a listener and their plays from the keyed star and the three lookup tables: table_name, rows_before, rows_after.

    ``rows`` are the event rows the lookup tables were built from. Where a play of the listener had taken the place of another
    listener's play with the same key, that one returns. Tables without rows of the listener are not written again.
    """
    own, other = int_text("userId") == user_id, ~F.col("user_id").eqNullSafe(user_id)
    counts = []

    def erase(name: str, path: str, kept: DataFrame, write, changed: bool = False) -> None:
        before, after = read_table(spark, path).count(), kept.count()
        if changed or after != before:
            write(materialise(kept, "kept"), path)
        counts.append((name, before, after))

    for name in ("songplays", "users"):
        erase(name, f"{star}/{name}", read_table(spark, f"{star}/{name}").filter(other), lambda df, path: df.write.mode("overwrite").parquet(path))

    others = rows.filter(~F.coalesce(own, F.lit(False)))
    for name, (build, partition_key, clustering) in LOOKUPS.items():
        key = list(dict.fromkeys([*partition_key, *clustering]))
        table = read_table(spark, f"{lookups}/{name}")
        kept, changed = table.filter(other) if "user_id" in key else table, False
        if "user_id" not in key:  # other listeners can have plays with the same key
            touched = materialise(build(rows.filter(own))[0].select(key), "touched")
            near = others.join(touched.select(F.col("session_id").alias("_session"), F.col("item_in_session").alias("_item")), [
                int_text("sessionId") == F.col("_session"), int_text("itemInSession") == F.col("_item")], "left_semi")
            returning = materialise(build(near)[0].select(table.columns), "returning")
            # Rows can return for those removed, so equal numbers alone don't tell that nothing changed.
            changed = not table.join(touched, key, "left_semi").select(table.columns).exceptAll(returning).isEmpty()
            kept = table.join(touched, key, "left_anti").select(table.columns).unionByName(returning)
        erase(name, f"{lookups}/{name}", kept, lambda df, path, p=partition_key, c=clustering: write_lookup(df, path, p, c), changed)
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_named(spark, root, "log_events"), read_named(spark, root, "song_records")


def run_star_relational_successive_loads(spark: SparkSession, root: str) -> DataFrame:
    return load_in_turns(spark, *_inputs(spark, root), run_dir(spark, "star-turns"))


def run_star_catalog_backfill(spark: SparkSession, root: str) -> DataFrame:
    events, records = _inputs(spark, root)
    out = run_dir(spark, "star-backfill")
    load_in_turns(spark, events, records, out)
    return backfill_catalog_ids(spark, events, out)


def run_listener_erasure(spark: SparkSession, root: str, user_id: int = 77) -> DataFrame:
    events, records = _inputs(spark, root)
    rows, out = read_named(spark, root, "event_csv_lines"), run_dir(spark, "erasure")
    load_relational(spark, events, records, f"{out}/star")
    for name in LOOKUPS:
        build_lookup(spark, rows, name, f"{out}/lookups")
    return erase_listener(spark, rows, f"{out}/star", f"{out}/lookups", user_id)
