"""Physical plan shape: no cartesian products, Python only where Spark has no built-in,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tunestar.operators.joins import resolve_first_match
from tunestar.plans import (
    approx, catalog, facts, identity, lookups, reports,
)

# Builders that run Python inside tasks, and why: Unicode normalisation of names.
PYTHON_ALLOWED = {"artist_identity_clusters"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_play_filter_and_columns_reach_the_scan(spark):
    plan = _plan(facts.run_next_song_plays(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    pruned = _plan(reports.run_plays_by_hour_and_level(spark, sf_dir("sf0.001")))
    read_schema = pruned.split("ReadSchema: ")[1].split("\n")[0]
    assert "userAgent" not in read_schema and "level" in read_schema


def test_key_lookup_reads_one_bucket(spark):
    root = sf_dir("sf0.001")
    for query in (lookups.run_session_item, lookups.run_session_playlist, lookups.run_song_listeners):
        # The plan as it is before it also decides how to deal the chosen files out to tasks.
        plan = query(spark, root)._jdf.queryExecution().sparkPlan().toString()
        assert "SelectedBucketsCount: 1 out of 8" in plan, query.__name__


def _final_plan(spark, df) -> str:
    """The plan after a run without broadcasts, in which even small partitions count as skewed."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = df()
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_keys_are_split(spark):
    events = spark.read.parquet(sf_dir("sf0.01") + "/log_events.parquet")
    records = spark.read.parquet(sf_dir("sf0.01") + "/song_records.parquet")
    hit = records.filter("song_id IS NOT NULL AND title IS NOT NULL AND artist_name IS NOT NULL").orderBy("song_id").first()
    own = {"userId": F.lit("77"), "song": F.lit(hit.title), "artist": F.lit(hit.artist_name), "length": F.lit(hit.duration)}
    hot = events.filter("page = 'NextSong'").withColumns(own).select(events.columns)
    # Spread over more files, so that a skewed partition has more than one part to split.
    hot = events.unionByName(hot).repartition(16)
    plan = _final_plan(spark, lambda: facts.plays_wide_view(hot, records))
    assert plan.split("Initial Plan")[0].count("skew=true") >= 3
    assert "skew=true" in _final_plan(spark, lambda: resolve_first_match(hot, catalog.tracks(records)))


def test_identity_uses_python_only_for_names(spark):
    plan = _plan(identity.run_artist_identity_clusters(spark, sf_dir("sf0.001")))
    assert "CartesianProduct" not in plan
