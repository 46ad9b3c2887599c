"""Artist identity: catalog artist ids linked through shared normalised names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.operators.graph import connected_components
from tunestar.session import prepare, ship_package
from tunestar.sources import read_named

_BLANKS = re.compile(r"\s+")


def normalise_name_text(name: str | None) -> str | None:
    """NFC, lower case, trimmed, inner blank runs collapsed to one space."""
    if name is None:
        return None
    return _BLANKS.sub(" ", unicodedata.normalize("NFC", name).lower()).strip()


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """Vectorised name normalisation (Spark has no Unicode normal-form function)."""
    return names.map(normalise_name_text, na_action="ignore")


def artist_identity_clusters(records: DataFrame) -> DataFrame:
    """One row per artist id: its cluster (smallest id), cluster size and distinct names."""
    ship_package(records.sparkSession)
    nodes = records.select(F.col("artist_id").alias("node")).filter(F.col("node").isNotNull()).distinct()
    names = records.select("artist_id", "artist_name").filter(F.col("artist_name").isNotNull()).distinct()
    links = (
        names.select(F.col("artist_id").alias("node"), normalise_name("artist_name").alias("token"))
        .filter(F.col("token").isNotNull() & (F.col("token") != ""))
    )
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    cluster_names = (
        links.join(labels, "node").groupBy("label").agg(F.count_distinct("token").alias("names"))
    )
    return (
        labels.join(sizes, "label")
        .join(cluster_names, "label", "left")
        .select(
            F.col("node").alias("artist_id"),
            F.col("label").alias("cluster_id"),
            "cluster_size",
            F.coalesce("names", F.lit(0)).cast("long").alias("names"),
        )
    )


def run_artist_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return artist_identity_clusters(read_named(spark, root, "song_records"))
