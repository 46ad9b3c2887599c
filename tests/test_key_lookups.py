"""Key lookups with explicit parameters against DuckDB, and the inferred log schema
against the keys actually present in the lines."""

from __future__ import annotations

import json
import os

import pandas as pd

from tests.conftest import sf_dir
from tests.oracle import assert_same, duck
from tunestar.plans import catalog, lookups


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def test_song_lookup_by_track(spark):
    root = sf_dir("sf0.01")
    con = duck(root)
    title, name, duration = con.execute(
        "SELECT title, artist_name, duration FROM song_records WHERE song_id IS NOT NULL "
        "AND title IS NOT NULL AND artist_name IS NOT NULL ORDER BY song_id DESC LIMIT 1"
    ).fetchone()
    got = catalog.run_song_lookup_by_track(spark, root, title, name, duration)
    sql = f"""
    WITH s AS (SELECT song_id, title, artist_id, duration FROM song_records WHERE song_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) = 1),
    a AS (SELECT artist_id, artist_name AS name FROM song_records
          QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY song_id NULLS LAST, file_path, record_no) = 1)
    SELECT s.song_id, s.artist_id FROM s JOIN a USING (artist_id)
    WHERE s.title = {_quote(title)} AND a.name = {_quote(name)} AND s.duration = CAST({duration!r} AS DOUBLE)
    """
    assert_same(got, con, sql)
    assert got.count() >= 1
    assert catalog.run_song_lookup_by_track(spark, root, title, None, duration).count() == 0


def test_session_queries_with_parameters(spark):
    root = sf_dir("sf0.01")
    con = duck(root)
    table = lookups.run_plays_by_session(spark, root)
    session, item = table.select("session_id", "item_in_session").orderBy("session_id", "item_in_session").first()
    got = lookups.session_item(table, session, item)
    assert_same(got, con, f"SELECT artist, song_title, length FROM ({lookups.PLAYS_BY_SESSION_SQL}) "
                          f"WHERE session_id = {session} AND item_in_session = {item}")
    by_user = lookups.run_plays_by_user_session(spark, root)
    user, session = by_user.select("user_id", "session_id").orderBy("user_id", "session_id").first()
    playlist = lookups.session_playlist(by_user, user, session)
    items = [r["item_in_session"] for r in playlist.collect()]
    assert items == sorted(items)
    assert_same(playlist, con, "SELECT item_in_session, artist, song_title, first_name, last_name "
                               f"FROM ({lookups.PLAYS_BY_USER_SESSION_SQL}) WHERE user_id = {user} AND session_id = {session}")


def test_song_listeners_ordered(spark):
    root = sf_dir("sf0.01")
    got = [r["user_id"] for r in lookups.run_song_listeners(spark, root).collect()]
    assert got == sorted(got) and len(got) == len(set(got)) and got
