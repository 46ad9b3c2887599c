"""Sketch-based and graph-based queries against exact, plain-Python answers."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest

from tests.conftest import data_dir, sf_dir
from tests.oracle import duck
from tunestar.operators.sketches import heavy_hitters
from tunestar.plans import approx
from tunestar.plans.identity import normalise_name_text, run_artist_identity_clusters


@pytest.mark.parametrize("root", [sf_dir("sf0.01"), os.path.join(data_dir(), "odd")])
def test_daily_listeners_within_five_percent(spark, root):
    exact = dict(duck(root).execute(
        "SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT TRY_CAST(trim(userId) AS INT)) "
        "FROM log_events GROUP BY 1").fetchall())
    got = approx.run_approx_daily_listeners(spark, root).collect()
    assert {r.event_date for r in got} == set(exact)
    assert all(abs(r.listeners - exact[r.event_date]) <= 0.05 * exact[r.event_date] for r in got)


def test_weekly_listeners_within_five_percent(spark):
    root = sf_dir("sf0.01")
    exact = dict(duck(root).execute(
        "SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE), "
        "count(DISTINCT TRY_CAST(trim(userId) AS INT)) FROM log_events GROUP BY 1").fetchall())
    got = approx.run_approx_weekly_listeners(spark, root).collect()
    assert {r.week_start for r in got} == set(exact)
    assert all(abs(r.listeners - exact[r.week_start]) <= 0.05 * exact[r.week_start] for r in got)


def test_percentiles_rank_error(spark):
    root = sf_dir("sf0.01")
    values = sorted(v for (v,) in duck(root).execute(
        "SELECT length FROM log_events WHERE page = 'NextSong' AND length IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession) = 1").fetchall())
    n = len(values)
    for r in approx.run_approx_play_length_percentiles(spark, root).collect():
        # A value repeated many times covers a range of ranks; p must fall in it, give or take 0.01.
        below = sum(1 for v in values if v < r.length) / n
        upto = sum(1 for v in values if v <= r.length) / n
        assert below - 0.01 <= r.percentile <= upto + 0.01 and r.length in set(values)


def test_heavy_hitters_bounds_with_skew(spark):
    rnd = random.Random(5)
    keys = ["hot"] * 3000 + [f"k{rnd.randint(0, 300)}" for _ in range(6000)] + ["warm"] * 150 + [None] * 200
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k, "a") for k in keys], "song string, artist string").repartition(6)
    n = len(keys)
    exact = pd.Series(keys).value_counts(dropna=False)
    got = {r.song: r["count"] for r in heavy_hitters(df, ["song", "artist"], 0.01, 0.005).collect()}
    for key, count in exact.items():
        key = None if pd.isna(key) else key
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
        if key in got:
            assert count - 0.005 * n <= got[key] <= count


def test_identity_clusters_match_union_find(spark):
    root = os.path.join(data_dir(), "odd")
    got = {r.artist_id: (r.cluster_id, r.cluster_size, r.names)
           for r in run_artist_identity_clusters(spark, root).collect()}
    df = pd.read_parquet(os.path.join(root, "song_records.parquet"))
    parent = {a: a for a in df.artist_id.dropna().unique()}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_name: dict = {}
    for a, name in zip(df.artist_id, df.artist_name):
        token = normalise_name_text(name) if isinstance(name, str) else None
        if a is not None and token:
            by_name.setdefault(token, set()).add(a)
    for ids in by_name.values():
        ids = sorted(ids)
        for b in ids[1:]:
            ra, rb = find(ids[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members: dict = {}
    for a in parent:
        members.setdefault(find(a), []).append(a)
    want = {}
    for group in members.values():
        names = {t for t, ids in by_name.items() if ids & set(group)}
        for a in group:
            want[a] = (min(group), len(group), len(names))
    assert got == want


def test_name_normalisation():
    assert normalise_name_text("  Café   DEL\tMar ") == "café del mar"
    assert normalise_name_text(None) is None


@pytest.mark.parametrize("root", [sf_dir("sf0.01"), os.path.join(data_dir(), "odd")])
def test_top_songs_bounds_on_log(spark, root):
    exact = duck(root).execute(
        "WITH p AS (SELECT * FROM log_events WHERE page = 'NextSong' "
        "QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession) = 1) "
        "SELECT song, artist, count(*), (SELECT count(*) FROM p) FROM p GROUP BY song, artist"
    ).fetchall()
    got = {(r.song, r.artist): r.plays for r in approx.run_approx_top_songs(spark, root).collect()}
    for song, artist, count, n in exact:
        key = (song, artist)
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
        if key in got:
            assert abs(got[key] - count) <= 0.005 * n
