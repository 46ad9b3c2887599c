"""Joins, load policies, ids, ordered helpers and gates on small hand-made tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tunestar.operators.dedup import first_per_key, last_per_key
from tunestar.operators.joins import join_on_title, join_on_track, not_in, resolve_first_match
from tunestar.operators.quality import EmptyTableError, check_constraints, check_not_empty, split_rejects
from tunestar.plans.facts import warehouse_fact_rows

SONGS = [
    ("SO1", "Alpha", "AR1", "Ann", 200.25),
    ("SO2", "Alpha", "AR2", "Bo", 180.5),
    ("SO3", "Beta", "AR1", "Ann", 240.0),
    ("SO4", "Beta", "AR1", "Ann", 240.0),
]
PLAYS = [
    (1, 1541289599999, "Alpha", "Ann", 200.25),
    (2, 1541289600000, "Alpha", "Ann", 200.4),
    (3, 1541289600400, "Beta", "Ann", 240.0),
    (4, 1546214400500, "Gamma", "Cy", 99.0),
]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame(SONGS, "song_id string, title string, artist_id string, artist_name string, duration double")


@pytest.fixture()
def plays(spark):
    return spark.createDataFrame(PLAYS, "seq int, ts bigint, song string, artist string, length double")


def test_title_join_fans_out_and_drops(catalog, plays):
    assert join_on_title(plays, catalog).count() == 6


def test_track_join_exact_and_rounded(catalog, plays):
    exact = join_on_track(plays, catalog)
    assert exact.count() == 5
    assert exact.filter(F.col("song_id").isNotNull()).count() == 3
    rounded = join_on_track(plays, catalog, scale=0)
    assert rounded.filter(F.col("song_id").isNotNull()).count() == 4


def test_first_match_keeps_row_count(catalog, plays):
    tracks = catalog.withColumnRenamed("artist_name", "name")
    got = resolve_first_match(plays, tracks).orderBy("seq").select("song_id").collect()
    assert [r[0] for r in got] == ["SO1", None, "SO3", None]


@pytest.mark.parametrize(
    "target,expected",
    [([1], [2]), ([1, None], []), ([], [1, 2, None])],
)
def test_not_in_three_valued(spark, target, expected):
    batch = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    tgt = spark.createDataFrame([(t,) for t in target], "k int")
    got = sorted((r[0] for r in not_in(batch, tgt, "k").collect()), key=lambda v: (v is None, v or 0))
    assert got == expected


def test_first_and_last_per_key_nulls_last(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", "x", 2), ("b", "y", 3)], "k string, s string, o int")
    first = first_per_key(df, ["k"], ["s", "o"], nulls_last=["s"])
    assert sorted(tuple(r) for r in first.collect()) == [("a", "x", 2), ("b", "y", 3)]
    last = last_per_key(df, ["k"], ["o"])
    assert sorted(tuple(r) for r in last.collect()) == [("a", "x", 2), ("b", "y", 3)]


def test_not_empty_gate_names_first_empty(spark):
    full = spark.createDataFrame([(1,)], "a int")
    empty = spark.createDataFrame([], "a int")
    assert check_not_empty(spark, [("x", full)]).first()["passed"] is True
    with pytest.raises(EmptyTableError, match="table y"):
        check_not_empty(spark, [("x", full), ("y", empty), ("z", empty)])
    with pytest.raises(EmptyTableError, match=r"x \d+, y 0, z 0"):
        check_not_empty(spark, [("x", full), ("y", empty), ("z", empty)])


def test_constraint_counts(spark):
    fact = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (3, None)], "id int, ref string")
    dim = spark.createDataFrame([("a",), ("a",), ("c",)], "ref string")
    got = {
        (r["table_name"], r["column_name"], r["check"]): r["violations"]
        for r in check_constraints(
            {"f": fact, "d": dim},
            not_null=[("f", "id")], unique=[("f", "id"), ("d", "ref")],
            references=[("f", "ref", "d", "ref")],
        ).collect()
    }
    assert got == {("f", "id", "not_null"): 1, ("f", "id", "unique"): 2,
                   ("d", "ref", "unique"): 2, ("f", "ref", "references"): 1}


def test_rejects_keep_every_row(spark):
    accepted, rejected = split_rejects(spark.createDataFrame([(1, None), (1, None), (2, "bad")], "a int, reason string"))
    assert rows(accepted) == [(1,), (1,)] and rows(rejected) == [(2, "bad")]


def test_missing_references_are_counted_by_row(spark):
    child = spark.createDataFrame([("hot",)] * 50 + [("ok",), (None,)], "ref string")
    got = check_constraints({"c": child, "p": spark.createDataFrame([("ok",)], "ref string")}, references=[("c", "ref", "p", "ref")])
    assert got.first()["violations"] == 50


@pytest.mark.parametrize("few", [0, 40, 1 << 20])
def test_components_of_a_long_chain(spark, monkeypatch, few):
    from tunestar.operators import graph
    from tunestar.operators.graph import connected_components

    monkeypatch.setattr(graph, "FEW_EDGES", few)
    named = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", "y"), ("b", "y"), ("d", "z"), ("e", None)], "node string, token string")
    got = {r.node: r.label for r in connected_components(named.select("node"), named).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}
    nodes = spark.range(300).select(F.col("id").alias("node"))
    links = nodes.select("node", F.explode(F.array("node", F.col("node") + 1)).alias("token"))
    assert [tuple(r) for r in connected_components(nodes, links).groupBy("label").count().collect()] == [(0, 300)]


def test_title_matches_are_distinct_over_songs_of_one_moment(spark):
    # Made-up plays: a listener plays two songs in one millisecond, and both titles belong to one song id.
    event = "page string, song string, ts long, userId string, level string, sessionId long, location string, userAgent string"
    events = spark.createDataFrame(
        [("NextSong", song, ts, "7", "free", 1, None, "x") for song, ts in [("A", 10), ("A", 10), ("B", 10), ("B", 20), (None, 30), ("C", 40)]], event)
    records = spark.createDataFrame([("A", "S1", "R"), ("B", "S1", "R"), ("B", "S2", "R"), ("B", "S2", "R"), (None, "S3", "R")], "title string, song_id string, artist_id string")
    got = warehouse_fact_rows(events, records)
    assert sorted((r.ts, r.song_id) for r in got.collect()) == [(10, "S1"), (10, "S2"), (20, "S1"), (20, "S2")]
