"""Late catalog ids, the erasure of a listener, and the merged event history."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tunestar.plans import upkeep
from tunestar.plans.jobs import load_relational
from tunestar.plans.lookups import LOOKUPS, build_lookup
from tunestar.session import materialise
from tunestar.sources import read_named


@pytest.fixture()
def tables(spark):
    root = os.path.join(data_dir(), "odd")
    return {n: read_named(spark, root, n) for n in ("log_events", "song_records", "event_csv_lines", "log_json_lines")}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_backfill_gives_late_songs_and_changes_nothing_else(spark, tables, scratch):
    events, records = tables["log_events"], tables["song_records"]
    loaded = upkeep.load_in_turns(spark, events, records, scratch + "/star")
    before = {r.songplay_id: r for r in loaded.collect()}
    loaded_keys = spark.read.parquet(scratch + "/star/songplays").collect()
    gained = {r.songplay_id: (r.song_id, r.artist_id) for r in upkeep.backfill_catalog_ids(spark, events, scratch + "/star").collect()}
    after = {r.songplay_id: r for r in spark.read.parquet(scratch + "/star/songplays").drop("item_in_session").collect()}
    assert gained and after.keys() == before.keys()
    for i, row in before.items():
        want = row.asDict() | (dict(zip(("song_id", "artist_id"), gained[i], strict=True)) if i in gained else {})
        assert after[i].asDict() == want and (i not in gained or row.song_id is None)
    # The same by looking each play up in the stored catalog.
    names = {r.artist_id: r.name for r in spark.read.parquet(scratch + "/star/artists").collect()}
    catalog = {}
    for r in spark.read.parquet(scratch + "/star/songs").orderBy(F.col("song_id").desc()).collect():
        catalog[r.title, names.get(r.artist_id), r.duration] = (r.song_id, r.artist_id)
    catalog = {k: v for k, v in catalog.items() if None not in k}
    heard = {(r.sessionId, r.itemInSession): (r.song, r.artist, r.length) for r in events.collect()}
    missing = {r.songplay_id: catalog.get(heard[r.session_id, r.item_in_session]) for r in loaded_keys if r.song_id is None}
    assert gained == {i: ids for i, ids in missing.items() if ids}
    assert upkeep.backfill_catalog_ids(spark, events, scratch + "/star").count() == 0


def test_erasure_equals_tables_built_without_the_listener(spark, tables, scratch, monkeypatch):
    events, records, rows = (tables[n] for n in ("log_events", "song_records", "event_csv_lines"))
    # Made up: the listener to erase also overwrote a play of someone else.
    shared = rows.filter("page = 'NextSong' AND userId <> '77' AND artist <> '' AND sessionId RLIKE '^[0-9]+$'").limit(1)
    rows = rows.unionByName(shared.withColumns({"userId": F.lit(" 77"), "ts": F.lit("9999999999999")}))
    rows.write.parquet(scratch + "/rows")
    rows = spark.read.parquet(scratch + "/rows")
    mine = F.coalesce(F.trim("userId").try_cast("int") == 77, F.lit(False))
    for at, (e, r) in {"all": (events, rows), "others": (events.filter(~mine), rows.filter(~mine))}.items():
        load_relational(spark, e, records, f"{scratch}/{at}/star")
        for name in LOOKUPS:
            build_lookup(spark, r, name, f"{scratch}/{at}/lookups")
    report = {r.table_name: r for r in upkeep.erase_listener(spark, rows, f"{scratch}/all/star", f"{scratch}/all/lookups", 77).collect()}
    assert len(report) == 5 and all(r.rows_before > r.rows_after for r in report.values())
    for name in report:
        left, clean = (spark.read.parquet(f"{scratch}/{at}/{'lookups' if name in LOOKUPS else 'star'}/{name}").drop("songplay_id") for at in ("all", "others"))
        assert _rows(left) == _rows(clean), name
    staged = []
    monkeypatch.setattr(upkeep, "materialise", lambda df, label: staged.append(label) or materialise(df, label))
    again = upkeep.erase_listener(spark, rows, f"{scratch}/all/star", f"{scratch}/all/lookups", 77).collect()
    assert "kept" not in staged  # unchanged tables are not copied
    assert all(r.rows_before == r.rows_after == report[r.table_name].rows_after for r in again)
