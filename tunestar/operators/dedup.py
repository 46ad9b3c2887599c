"""Row- and key-level deduplication.

First/last row per key is an aggregate (``min_by``/``max_by`` over a struct of
the ordering columns), not a window: the aggregate combines map-side, so a key
holding a large share of the rows never has to be sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact duplicates of whole rows, or of a projection, removed (nulls compare equal)."""
    return (df.select(*columns) if columns else df).distinct()


def _order_struct(order_by: Sequence, nulls_last: Sequence[str]) -> Column:
    parts: list[Column] = []
    for c in order_by:
        col = F.col(c) if isinstance(c, str) else c
        if isinstance(c, str) and c in nulls_last:
            parts.append(col.isNull())
        parts.append(col)
    return F.struct(*parts)


def _pick(df: DataFrame, key: Sequence[str], order_by: Sequence, nulls_last, fn) -> DataFrame:
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(
        fn(F.struct(*rest), _order_struct(order_by, nulls_last)).alias("_row")
    )
    return picked.select(*key, *[F.col("_row")[c].alias(c) for c in rest])


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence, nulls_last: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the first in ``order_by`` (ascending; nulls first unless listed).

    This is the net effect of inserting rows in that order while ignoring key conflicts.
    """
    return _pick(df, key, order_by, nulls_last, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence, nulls_last: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the last in ``order_by``; the net effect of ordered upserts."""
    return _pick(df, key, order_by, nulls_last, F.max_by)
