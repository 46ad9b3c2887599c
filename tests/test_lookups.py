"""Lookup tables on hand-made event rows: key collapse, ordering, rejects and lookups."""

from __future__ import annotations

import os

import pytest

from tunestar.plans import lookups
from tunestar.schemas import CSV_EVENT_COLUMNS


def _row(**values):
    base = {c: None for c in CSV_EVENT_COLUMNS}
    base.update(auth="Logged In", level="free", method="PUT", page="NextSong", status="200")
    base.update(values)
    return tuple(base[c] for c in CSV_EVENT_COLUMNS) + ("event_data/2026-03-01-events-c000.csv",)


@pytest.fixture()
def rows(spark):
    data = [
        _row(artist="Ann", song="Alpha", length="200.25", sessionId="7", itemInSession="0", userId="10",
             firstName="Ida", lastName="Lund", ts="1000"),
        # Same key, later time: replaces the row above.
        _row(artist="Ann", song="Beta", length="240.0", sessionId="7", itemInSession="0", userId="10",
             firstName="Ida", lastName="Lund", ts="2000"),
        _row(artist="Bo", song="Alpha", length="180.5", sessionId="7", itemInSession="2", userId="10",
             firstName="Ida", lastName="Lund", ts="3000"),
        # Two listeners with one name; the second listens twice.
        _row(artist="Bo", song="Alpha", length="180.5", sessionId="8", itemInSession="0", userId="11",
             firstName="Ida", lastName="Lund", ts="4000"),
        _row(artist="Bo", song="Alpha", length="180.5", sessionId="8", itemInSession="1", userId="11",
             firstName="Ida", lastName="Lund", ts="5000"),
        # Made-up malformed rows: a session id that is not a number, an empty artist, a blank artist.
        _row(artist="Cy", song="Gamma", length="99.0", sessionId="x", itemInSession="0", userId="12", ts="6000"),
        _row(artist="", song="Gamma", length="99.0", sessionId="9", itemInSession="0", userId="12", ts="7000"),
        _row(artist="  ", song="Gamma", length="n/a", sessionId=" 9 ", itemInSession="1", userId="12", ts="8000"),
    ]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in CSV_EVENT_COLUMNS) + ", file_path string")


def test_latest_row_wins_and_rejects_keep_reasons(rows):
    table, rejects = lookups.plays_by_session(rows)
    got = sorted(tuple(r)[:4] for r in table.collect())
    assert got == [(7, 0, "Ann", "Beta"), (7, 2, "Bo", "Alpha"), (8, 0, "Bo", "Alpha"), (8, 1, "Bo", "Alpha")]
    reasons = sorted((r["sessionId"], r["reason"]) for r in rejects.collect())
    assert reasons == [(" 9 ", "bad length"), ("x", "bad sessionId")]


def test_rejects_account_for_every_compact_row(rows):
    tagged = lookups.csv_events_rejects(lookups.compact_events(rows))
    assert tagged.count() == lookups.compact_events(rows).count() == 7


def test_same_name_listeners_give_two_rows(rows):
    table, _ = lookups.listeners_by_song(rows)
    got = [tuple(r) for r in lookups.song_listeners(table, "Alpha").collect()]
    assert got == [(10, "Ida", "Lund"), (11, "Ida", "Lund")]


def test_playlist_in_item_order(rows):
    table, _ = lookups.plays_by_user_session(rows)
    got = [r["item_in_session"] for r in lookups.session_playlist(table, 10, 7).collect()]
    assert got == [0, 2]
    assert lookups.session_item(lookups.plays_by_session(rows)[0], 7, 5).count() == 0


def test_written_lookup_is_clustered(spark, rows, scratch):
    out = os.path.join(scratch, "lookups")
    counts = {r["table_name"]: r["row_count"] for r in lookups.load_lookup_tables(spark, rows, out).collect()}
    # The blank-artist row stays where its fields convert (user-session and song-listener tables).
    assert counts == {"plays_by_session": 4, "plays_by_user_session": 5, "listeners_by_song": 4}
    stored = spark.read.parquet(os.path.join(out, "plays_by_session"))
    assert stored.count() == 4
    assert os.path.isdir(os.path.join(out, "plays_by_session_rejects"))
