"""End-to-end loads over the odd-rows tables: reruns add nothing, gates and reports hold."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tunestar.operators.quality import EmptyTableError
from tunestar.plans import jobs
from tunestar.plans.user_loads import load_users
from tunestar.sources import read_named


@pytest.fixture()
def inputs(spark):
    root = os.path.join(data_dir(), "odd")
    return read_named(spark, root, "log_events"), read_named(spark, root, "song_records")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_relational_rerun_adds_nothing(spark, inputs, scratch):
    events, records = inputs
    out = os.path.join(scratch, "rel")
    first = _rows(jobs.load_relational(spark, events, records, out))
    ids = [r[0] for r in first]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert _rows(jobs.load_relational(spark, events, records, out)) == first
    assert spark.read.parquet(out + "/users").groupBy("user_id").count().filter("count > 1").count() == 0


def test_relational_load_in_steps_equals_one_load(spark, inputs, scratch):
    events, records = inputs
    whole = jobs.load_relational(spark, events, records, os.path.join(scratch, "whole"))
    out = os.path.join(scratch, "steps")
    jobs.load_relational(spark, events.limit(0), records, out)
    half = F.col("itemInSession") % 2 == 0  # plays of one session and millisecond may arrive apart
    jobs.load_relational(spark, events.filter(half), records.limit(0), out)
    steps = jobs.load_relational(spark, events.filter(~half), records.limit(0), out)
    assert _rows(steps.drop("songplay_id")) == _rows(whole.drop("songplay_id"))
    assert steps.filter("song_id IS NOT NULL").count() > 0


def test_hourly_refresh_accumulates_slices(spark, inputs, scratch):
    events, records = inputs
    db, at = "star_" + uuid.uuid4().hex[:8], os.path.join(scratch, "slices")
    early = F.col("file_path") < "log_data/2026/04"
    jobs.refresh_hourly(spark, events.filter(early), records, db, at)
    count = jobs.refresh_hourly(spark, events.filter(~early), records, db, at).count()
    fact, users = spark.table(f"{db}.songplays"), spark.table(f"{db}.users")
    assert fact.filter("user_id IS NOT NULL").join(users, "user_id", "left_anti").count() == 0
    staged = spark.table(f"{db}.staging_events").count()
    assert jobs.refresh_hourly(spark, events.filter(~early), records, db, at).count() == count
    assert spark.table(f"{db}.staging_events").count() == staged


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_hourly_refresh_after_a_stop_equals_a_clean_run(spark, inputs, scratch, monkeypatch, writes):
    events, records = inputs
    early = F.col("file_path") < "log_data/2026/04"
    runs = [events.filter(early), events.filter(~early)]
    tables = {}
    for name in ("clean", "stopped"):
        db, at = f"star_{name}_{uuid.uuid4().hex[:8]}", os.path.join(scratch, name)
        for batch in runs:
            if name == "stopped":
                done = []

                def stop(*args, write=jobs.replace_load):
                    done.append(write(*args))
                    if len(done) == writes:
                        raise Stopped
                    return done[-1]

                with monkeypatch.context() as patch, pytest.raises(Stopped):
                    patch.setattr(jobs, "replace_load", stop)
                    jobs.refresh_hourly(spark, batch, records, db, at)
            jobs.refresh_hourly(spark, batch, records, db, at)
        tables[name] = [_rows(spark.table(f"{db}.{t}")) for t in [*jobs.STAR_ORDER, "staging_events", "staging_songs"]]
    assert tables["clean"] == tables["stopped"]


def test_slices_add_up_to_one_run(spark, inputs, scratch):
    events, records = inputs
    sliced, whole = (f"star_{uuid.uuid4().hex[:8]}" for _ in range(2))
    counts = jobs.refresh_slices(spark, events, records, sliced, os.path.join(scratch, "sliced")).collect()
    assert len(counts) > 5 and len({r.slice for r in counts}) * 5 == len(counts)
    for table in jobs.STAR_ORDER:
        own = [r.row_count for r in sorted(counts, key=lambda r: r.slice) if r.table_name == table]
        assert own == sorted(own) and own[-1] == spark.table(f"{sliced}.{table}").count()
    jobs.refresh_hourly(spark, events, records, whole, os.path.join(scratch, "whole"))
    for table in jobs.STAR_ORDER:
        assert _rows(spark.table(f"{sliced}.{table}")) == _rows(spark.table(f"{whole}.{table}"))


def test_warehouse_rerun_adds_nothing(spark, inputs, scratch):
    events, records = inputs
    out = os.path.join(scratch, "wh")
    first = _rows(jobs.load_warehouse(spark, events, records, out))
    assert sorted(r[0] for r in first) == list(range(len(first)))
    assert _rows(jobs.load_warehouse(spark, events, records, out)) == first
    users = spark.read.parquet(out + "/users").count()
    jobs.load_warehouse(spark, events, records, out)
    assert spark.read.parquet(out + "/users").count() == users


def test_hourly_refresh_rerun_and_gate(spark, inputs, scratch):
    events, records = inputs
    db = "star_" + uuid.uuid4().hex[:8]
    first = jobs.refresh_hourly(spark, events, records, db, os.path.join(scratch, "db")).count()
    again = jobs.refresh_hourly(spark, events, records, db, os.path.join(scratch, "db")).count()
    assert first == again > 0
    staged = spark.table(f"{db}.staging_events")
    assert staged.filter(F.octet_length("useragent") > 256).count() == 0
    report = jobs.star_gate_report(spark, events, records)
    assert [r["table_name"] for r in report.collect()] == jobs.STAR_ORDER
    with pytest.raises(EmptyTableError, match="songplays"):
        jobs.star_gate_report(spark, events.filter(F.lit(False)), records)


def test_tables_create_twice_is_empty(spark, inputs, scratch):
    events, records = inputs
    db = "star_" + uuid.uuid4().hex[:8]
    tables = jobs.create_star_tables(spark, db, events, records, reset=True, location=os.path.join(scratch, "c"))
    spark.sql(f"INSERT INTO {db}.users VALUES (1, 'a', 'b', 'F', 'free')")
    listing = _rows(jobs.list_columns(spark, db, tables))
    jobs.create_star_tables(spark, db, events, records, reset=True, location=os.path.join(scratch, "c"))
    assert spark.table(f"{db}.users").count() == 0
    assert _rows(jobs.list_columns(spark, db, tables)) == listing
    assert ("staging_events", "length", 7, "decimal(18,0)") in listing


def test_user_loads_are_idempotent(spark, inputs, scratch):
    events, _ = inputs
    root = os.path.join(data_dir(), "odd")
    for policy in ("insert_ignore", "upsert", "insert_new"):
        path = os.path.join(scratch, policy)
        read_named(spark, root, "stored_users").select(
            F.col("user_id").cast("int"), "first_name", "last_name", "gender", "level"
        ).write.parquet(path)
        once = _rows(load_users(spark, events, path, policy))
        assert _rows(load_users(spark, events, path, policy)) == once


def test_lake_rerun_replaces(spark, inputs, scratch):
    events, records = inputs
    out = os.path.join(scratch, "lake")
    first = _rows(jobs.load_lake(spark, events, records, out))
    assert _rows(jobs.load_lake(spark, events, records, out)) == first
    time_table = spark.read.parquet(out + "/time")
    assert dict(time_table.dtypes)["year"] == "int"


def test_dimension_reload_replace_is_idempotent_and_append_keeps_rows(spark, inputs, scratch):
    from tunestar.plans.user_loads import reload_users

    events, _ = inputs
    root = os.path.join(data_dir(), "odd")
    path = os.path.join(scratch, "users")
    stored_users = read_named(spark, root, "stored_users").select(
        F.col("user_id").cast("int"), "first_name", "last_name", "gender", "level"
    )
    stored_users.write.parquet(path)
    once = _rows(reload_users(spark, events, path))
    assert _rows(reload_users(spark, events, path)) == once
    appended = reload_users(spark, events, path, append=True).count()
    assert appended == 2 * len(once)


def test_appended_copies_are_of_the_same_computed_rows(spark, scratch):
    rows = jobs.append_fact(spark, spark.range(5).select("id", F.uuid().alias("mark")), scratch + "/fact", 2).collect()
    assert sorted((r.id, r.copies) for r in rows) == [(i, 2) for i in range(5)]


def test_loaded_log_files_are_left_out_without_moving_the_events(spark):
    events = spark.createDataFrame([(f"log-{i % 3}", i) for i in range(9)] + [(None, 9)], "file_path string, item int")
    loaded = spark.range(200_000).select(F.concat(F.lit("song-"), F.sha2(F.col("id").cast("string"), 256)).alias("file_path"), F.lit(1).alias("load"))
    loaded = loaded.unionByName(spark.createDataFrame([("log-1", 1)], "file_path string, load int"))
    new = jobs.new_log_rows(events, loaded)
    assert sorted(r["item"] for r in new.collect()) == [0, 2, 3, 5, 6, 8, 9]
    assert "hashpartitioning" not in new._jdf.queryExecution().executedPlan().toString()
