"""Similar titles against a search over all pairs; recommendations against random picks."""

from __future__ import annotations

import collections
import itertools
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, sf_dir
from tunestar.plans import reports, suggestions
from tunestar.plans.catalog import tracks
from tunestar.plans.facts import resolved_plays
from tunestar.plans.identity import normalise_name_text
from tunestar.sources import read_named


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_near_titles_match_all_pairs(spark, edits):
    texts = ["", *("".join(t) for n in (1, 2, 3) for t in itertools.product("ab", repeat=n)), "love song", "lovesongs", "a love song", "é日本語", "日本", "song love"]
    wanted = spark.createDataFrame([("g", t) for t in texts if t], "group string, text string")
    titles = spark.createDataFrame([("g", t) for t in texts if t] + [("other", "a")], "group string, title string")
    got = {(r.text, r.title): r.edits for r in suggestions.near_titles(wanted, titles, edits).collect()}
    assert got == {(a, b): d for a in texts for b in texts if a and b and (d := edit_distance(a, b)) <= edits}


def test_suggestions_match_a_search_over_each_artist(spark):
    root = os.path.join(data_dir(), "odd")
    events, records = read_named(spark, root, "log_events"), read_named(spark, root, "song_records")
    by_artist = collections.defaultdict(set)
    for r in records.filter("song_id IS NOT NULL").collect():
        if (artist := normalise_name_text(r.artist_name)) and (title := normalise_name_text(r.title)):
            by_artist[artist].add((title, r.song_id))
    want = {}
    for r in reports.unmatched_plays_report(events, records).filter("song IS NOT NULL AND artist IS NOT NULL").collect():
        text = normalise_name_text(r.song)
        found = [(edit_distance(text, title), song_id) for title, song_id in by_artist.get(normalise_name_text(r.artist), ()) if text and abs(len(text) - len(title)) < 3]
        if found and min(found)[0] <= 2:
            want[r.song, r.artist] = (min(found)[1], min(found)[0], r.plays)
    got = {(r.song, r.artist): (r.song_id, r.edits, r.plays) for r in suggestions.unmatched_song_suggestions(events, records).collect()}
    assert got == want and want


def test_recommendations_fill_up_and_skip_what_was_played(spark):
    plays = [(1, "a", 1, 0), (1, "b", 1, 1), (2, "a", 2, 0), (2, "b", 2, 1), (2, "c", 2, 2), (3, "d", 3, 0), (3, "d", 3, 1)]
    heard = spark.createDataFrame(plays, "user_id int, song_id string, sessionId long, itemInSession int")
    got = collections.defaultdict(list)
    for r in suggestions.recommend_songs(heard).orderBy("user_id", "rank").collect():
        got[r.user_id].append(r.song_id)
    assert got == {1: ["c", "d"], 2: ["d"], 3: ["a", "b", "c"]}
    assert suggestions.recommend_songs(heard.limit(0)).count() == 0


def test_companions_are_found_among_song_numbers(spark, monkeypatch):
    heard = spark.createDataFrame([(1, "b", 1, 0), (1, "a", 1, 1)], "user_id int, song_id string, sessionId long, itemInSession int")
    types, companions = [], suggestions.song_companions
    monkeypatch.setattr(suggestions, "song_companions", lambda df: types.append(dict(df.dtypes)["song_id"]) or companions(df))
    assert dict(suggestions.recommend_songs(heard).dtypes)["song_id"] == "string" and types == ["bigint"]


def test_recommendations_beat_random_picks(spark):
    root = sf_dir("sf0.01")
    picks = suggestions.run_listener_song_recommendations(spark, root).collect()
    events, records = read_named(spark, root, "log_events"), read_named(spark, root, "song_records")
    cutoff = F.timestamp_millis("ts") >= F.lit("2026-04-15").cast("timestamp")
    rows = resolved_plays(events, tracks(records), ["ts", "userId"]).filter("song_id IS NOT NULL").select(
        F.trim("userId").try_cast("int").alias("user_id"), "song_id", cutoff.alias("later")).distinct().collect()
    early, late = (collections.defaultdict(set) for _ in range(2))
    for r in rows:
        (late if r.later else early)[r.user_id].add(r.song_id)
    songs = set().union(*early.values())
    given = collections.defaultdict(list)
    for r in sorted(picks, key=lambda r: (r.user_id, r["rank"])):
        given[r.user_id].append((r["rank"], r.song_id, r.score))
    hits = total = chance = 0
    for user, own in given.items():
        assert [r for r, _, _ in own] == list(range(1, min(10, len(songs - early[user])) + 1))
        assert {s for _, s, _ in own} <= songs - early[user] and [s for _, _, s in own] == sorted((s for _, _, s in own), reverse=True)
        if late[user]:
            hits, total = hits + sum(s in late[user] for _, s, _ in own), total + len(own)
            chance += len(own) * len((songs - early[user]) & late[user]) / len(songs - early[user])
    assert set(given) == {u for u in early if u is not None}
    print(hits, total, chance)
    assert hits > 1.3 * chance
