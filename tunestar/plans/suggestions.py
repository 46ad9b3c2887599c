"""What listeners probably meant, and what they may like: song suggestions and recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions import user_id_of
from tunestar.operators.ids import assign_ids
from tunestar.plans.catalog import tracks
from tunestar.plans.events import EVENT_KEY
from tunestar.plans.facts import resolved_plays
from tunestar.plans.identity import normalise_name
from tunestar.plans.reports import unmatched_plays_report
from tunestar.session import materialise, prepare, ship_package
from tunestar.sources import read_named

#: Plays of a session that count as played together: each with so many before and after it.
NEAR_PLAYS = 5
#: Songs kept as companions of a song.
COMPANIONS = 50


def _piece(text: Column, length: Column, number: int, pieces: int, shift: int = 0) -> Column:
    """Piece ``number`` of a text of ``length`` characters cut into nearly equal pieces, taken ``shift`` characters further on."""
    start, end = F.floor(length * number / pieces), F.floor(length * (number + 1) / pieces)
    inside = (start + shift >= 0) & (end + shift <= F.char_length(text))
    return F.when(inside, F.struct(length.cast("int").alias("length"), F.lit(number).alias("number"), F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int")).alias("piece")))


def near_titles(wanted: DataFrame, titles: DataFrame, edits: int = 2) -> DataFrame:
    """All (group, text, title, edits) with a title of the text's group at most ``edits`` edits away.

    ``wanted`` has group and text, ``titles`` group and title. Cut into ``edits`` + 1 pieces, a title within reach keeps one of them
    unchanged, moved by at most ``edits`` characters. So only texts that hold a piece of a title are compared with it.
    """
    pieces = edits + 1
    length = F.char_length("title")
    held = titles.select("group", "title", F.inline(F.array(*(_piece(F.col("title"), length, i, pieces) for i in range(pieces)))))
    sought = F.array(*(
        _piece(F.col("text"), F.char_length("text") + more, i, pieces, shift)
        for more in range(-edits, edits + 1) for i in range(pieces) for shift in range(-edits, edits + 1)))
    sought = F.array_distinct(F.filter(sought, lambda p: p.isNotNull() & (p["length"] > 0)))
    pairs = wanted.select("group", "text", F.inline(sought)).join(held, ["group", "length", "number", "piece"])
    distance = F.levenshtein("text", "title", edits)
    return pairs.select("group", "text", "title").distinct().withColumn("edits", distance).filter(F.col("edits") >= 0)


def unmatched_song_suggestions(events: DataFrame, records: DataFrame, edits: int = 2) -> DataFrame:
    """For each reported song and artist that the catalog lacks, the song of that artist with the most similar title.

    Texts are compared in normal form, lower case and without surplus blanks. At most ``edits`` characters
    may differ; of equally similar songs the lowest id is suggested.
    """
    ship_package(events.sparkSession)
    missing = unmatched_plays_report(events, records).filter(F.col("song").isNotNull() & F.col("artist").isNotNull())
    missing = materialise(missing.select(
        "song", "artist", "plays", normalise_name("artist").alias("group"), normalise_name("song").alias("text")), "missing-songs")
    catalog = records.filter(F.col("song_id").isNotNull()).select(
        "song_id", normalise_name("artist_name").alias("group"), normalise_name("title").alias("title"))
    catalog = catalog.filter((F.col("group") != "") & (F.col("title") != "")).groupBy("group", "title").agg(F.min("song_id").alias("song_id"))
    found = near_titles(missing.select("group", "text").filter(F.col("text") != "").distinct(), catalog, edits)
    best = found.join(catalog, ["group", "title"]).groupBy("group", "text").agg(F.min(F.struct("edits", "song_id")).alias("best"))
    return missing.join(best, ["group", "text"]).select("song", "artist", F.col("best.song_id").alias("song_id"), F.col("best.edits").alias("edits"), "plays")


def song_companions(heard: DataFrame) -> DataFrame:
    """Which songs are played near a song: song_id, other and share, the part of the song's plays with the other one near.

    ``heard`` has sessionId, itemInSession and song_id. A play meets the few before and after it in its session, so the work grows with the
    plays, also for a listener who plays very much. The ``COMPANIONS`` largest shares of a song are kept.
    """
    order = Window.partitionBy("sessionId").orderBy("itemInSession", "song_id")
    after = F.array(*(F.lead("song_id", i).over(order) for i in range(1, NEAR_PLAYS + 1)))
    near = heard.select("song_id", after.alias("after")).select("song_id", F.explode(F.array_distinct(F.array_compact("after"))).alias("other"))
    near = near.filter(F.col("song_id") != F.col("other"))
    # Two songs are counted once, whichever came first, and then listed for each other.
    pairs = near.groupBy(F.least("song_id", "other").alias("a"), F.greatest("song_id", "other").alias("b")).agg(F.count(F.lit(1)).alias("together"))
    ways = F.array(*(F.struct(F.col(x).alias("song_id"), F.col(y).alias("other")) for x, y in ("ab", "ba")))
    counts = pairs.select(F.inline(ways), "together")
    plays = heard.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    best = F.row_number().over(Window.partitionBy("song_id").orderBy(F.col("together").desc(), "other"))
    kept = counts.withColumn("place", best).filter(F.col("place") <= COMPANIONS)
    return kept.join(plays, "song_id").select("song_id", "other", (F.col("together") / F.col("plays")).alias("share"))


def recommend_songs(heard: DataFrame, count: int = 10) -> DataFrame:
    """``count`` songs for each listener that they have not played: user_id, rank, song_id, score.

    ``heard`` has one row per play: user_id, song_id, sessionId, itemInSession. Companions of the listener's songs come first, by
    the sum of their shares; where they are too few, the most played songs follow, with scores below zero. A listener gets fewer songs only
    if there are no more.
    """
    # Numbers in order of the song ids stand for them up to the end: they take less room where companions are shuffled.
    songs = materialise(assign_ids(heard.select("song_id").distinct(), ["song_id"], name="number").select("song_id", "number"), "song-numbers")
    heard = heard.join(songs, "song_id").drop("song_id").withColumnRenamed("number", "song_id")
    heard = materialise(heard, "numbered-plays")
    played = materialise(heard.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("times")), "played-songs")
    near = played.join(song_companions(heard), "song_id").select("user_id", F.col("other").alias("song_id"), "share")
    popular = played.groupBy("song_id").agg(F.sum("times").alias("plays")).withColumn("fewer", -F.col("plays"))
    popular = materialise(assign_ids(popular, ["fewer", "song_id"], name="place").select("song_id", "place"), "popular-songs")
    # Among the first n + count songs, a listener who played n songs has not played at least ``count``.
    places = F.sequence(F.lit(1), F.col("songs") + count)
    fill = (
        played.groupBy("user_id").agg(F.count(F.lit(1)).alias("songs")).select("user_id", F.explode(places).alias("place"))
        .join(popular, "place").select("user_id", "song_id", (-F.col("place")).cast("double").alias("below"))
    )
    # Companions, popular songs and those already played meet in one aggregate, so the many companions are shuffled once.
    known = played.select("user_id", "song_id", F.lit(True).alias("known"))
    met = near.unionByName(fill, allowMissingColumns=True).unionByName(known, allowMissingColumns=True).groupBy("user_id", "song_id").agg(
        F.coalesce(F.sum("share"), F.max("below")).alias("score"), F.max("known").alias("known"))
    new = met.filter(F.col("known").isNull())
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("score").desc(), "song_id"))
    best = new.select("user_id", rank.alias("rank"), F.col("song_id").alias("number"), "score").filter(F.col("rank") <= count)
    return best.join(songs, "number").select("user_id", "rank", "song_id", "score")


def listener_song_recommendations(events: DataFrame, records: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Ten catalog songs for each listener, learned from the plays before ``cutoff`` (UTC)."""
    before = events.filter(F.col("ts") < int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
    heard = resolved_plays(before, tracks(records), ["userId", *EVENT_KEY]).withColumn("user_id", user_id_of("userId"))
    heard = heard.filter(F.col("song_id").isNotNull() & F.col("user_id").isNotNull()).select("user_id", "song_id", *EVENT_KEY)
    return recommend_songs(materialise(heard, "heard-songs"))


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_named(spark, root, "log_events"), read_named(spark, root, "song_records")


def run_unmatched_song_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_song_suggestions(*_inputs(spark, root))


def run_listener_song_recommendations(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2026, 4, 15)) -> DataFrame:
    return listener_song_recommendations(*_inputs(spark, root), cutoff)
