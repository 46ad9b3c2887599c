"""Loads of listener rows into a stored users table under each key policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.loads import (
    append_rows, distinct_new_rows, first_new_rows, load_dimension, rewrite, split_null_keys, upsert,
)
from tunestar.plans.events import EVENT_ORDER
from tunestar.plans.users import USER_COLUMNS, dim_users_distinct, listener_rows
from tunestar.session import prepare, run_dir
from tunestar.sources import read_named

# Which rows of a batch the insert policies add; stored rows stay as they are.
INSERTS = {
    "insert_ignore": lambda target, batch: first_new_rows(target, batch, ["user_id"], EVENT_ORDER),
    "insert_new": lambda target, batch: distinct_new_rows(target, batch, ["user_id"]),
}


def load_users(spark: SparkSession, events: DataFrame, path: str, policy: str) -> DataFrame:
    """Load one listener row per play into the users table at ``path``: inserts append to it, an upsert rewrites it.

    Rows without a listener id are written to ``<path>_rejects`` and never stored.
    """
    batch, rejects = split_null_keys(listener_rows(events), ["user_id"])
    rejects.write.mode("append").parquet(f"{path}_rejects")
    target = spark.read.parquet(path)
    if policy == "upsert":
        rewrite(upsert(target, batch, ["user_id"], EVENT_ORDER), path)
    else:
        append_rows(INSERTS[policy](target, batch), path)
    return spark.read.parquet(path)


def reload_users(spark: SparkSession, events: DataFrame, path: str, append: bool = False) -> DataFrame:
    """Replace the users table with the distinct listener tuples of plays, or append them."""
    load_dimension(dim_users_distinct(events), path, append=append)
    return spark.read.parquet(path)


def _copy_stored(spark: SparkSession, root: str, label: str) -> str:
    path = run_dir(spark, label) + "/users"
    read_named(spark, root, "stored_users").select(
        F.col("user_id").cast("int").alias("user_id"), *USER_COLUMNS[1:]
    ).write.parquet(path)
    return path


def _run(spark, root, policy):
    prepare(spark)
    path = _copy_stored(spark, root, "users-" + policy.replace("_", "-"))
    return load_users(spark, read_named(spark, root, "log_events"), path, policy)


def run_users_insert_ignore(spark, root):
    return _run(spark, root, "insert_ignore")


def run_users_upsert(spark, root):
    return _run(spark, root, "upsert")


def run_users_insert_new(spark, root):
    return _run(spark, root, "insert_new")


def run_users_dimension_reload(spark, root, append: bool = False):
    prepare(spark)
    path = _copy_stored(spark, root, "users-reload")
    return reload_users(spark, read_named(spark, root, "log_events"), path, append=append)


_USER = "TRY_CAST(trim(userId) AS INT)"
_BATCH = f"""
SELECT {_USER} AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
       ts, sessionId, itemInSession
FROM log_events WHERE page = 'NextSong' AND {_USER} IS NOT NULL
"""
_STORED = "SELECT CAST(user_id AS INT) AS user_id, first_name, last_name, gender, level FROM stored_users"

USERS_INSERT_IGNORE_SQL = f"""
WITH b AS ({_BATCH}), s AS ({_STORED})
SELECT * FROM s
UNION ALL
SELECT user_id, first_name, last_name, gender, level FROM b
WHERE user_id NOT IN (SELECT user_id FROM s)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) = 1
"""

USERS_UPSERT_SQL = f"""
WITH b AS ({_BATCH}), s AS ({_STORED}),
l AS (SELECT user_id, first_name, last_name, gender, level FROM b
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1)
SELECT * FROM s WHERE user_id NOT IN (SELECT user_id FROM l)
UNION ALL SELECT * FROM l
"""

USERS_INSERT_NEW_SQL = f"""
WITH b AS ({_BATCH}), s AS ({_STORED})
SELECT * FROM s
UNION ALL
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM b
WHERE user_id NOT IN (SELECT user_id FROM s)
"""

USERS_DIMENSION_RELOAD_SQL = f"SELECT DISTINCT user_id, first_name, last_name, gender, level FROM ({_BATCH})"
