"""Frequent values from a bounded, mergeable summary."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def heavy_hitters(df: DataFrame, columns: Sequence[str], support: float, error: float) -> DataFrame:
    """Values of ``columns`` that make up at least ``support`` of the N rows, with ``count`` within ``error * N`` of the true one.

    None below ``support - error`` is returned. Nulls are values of their own. Every task keeps a summary
    whose size depends on ``error`` alone, and the summaries are merged.
    """
    # The summary counts simple values, so those of several columns become one text, in which nulls are left out.
    value = F.to_json(F.struct(*columns))
    shape = T.StructType([df.schema[c] for c in columns])
    # It errs by at most 3.5 / tracked of all rows; nothing can be returned twice as often as support allows.
    tracked = math.ceil(7 / error)
    most = min(tracked, math.ceil(1 / (support - error)) + 1)
    found = df.select(value.alias("_value")).agg(
        F.expr(f"approx_top_k(_value, {most}, {tracked})").alias("_top"), F.count(F.lit(1)).alias("_rows"))
    top = found.select("_rows", F.inline("_top").alias("_value", "count")).filter(F.col("count") >= F.lit(support - error / 2) * F.col("_rows"))
    return top.select(F.from_json("_value", shape).alias("_v"), "count").select("_v.*", "count")
