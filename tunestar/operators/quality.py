"""Data-quality gates and reports for tables without enforced constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.rows import union_batches


class EmptyTableError(ValueError):
    """Raised by the non-empty gate, naming the first empty table and every table's row count."""


def row_counts(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table with its row count, computed in a single job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(i).alias("_order")
        )
        for i, (name, df) in enumerate(tables)
    ]
    return union_batches(*parts)


def check_not_empty(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Report every table's row count, then fail naming the first empty table in list order."""
    counts = sorted(row_counts(spark, tables).collect(), key=lambda r: r["_order"])
    report = spark.createDataFrame(
        [(r["table_name"], r["row_count"], r["row_count"] >= 1) for r in counts],
        "table_name string, row_count bigint, passed boolean",
    )
    for r in counts:
        if r["row_count"] < 1:
            every = ", ".join(f"{c['table_name']} {c['row_count']}" for c in counts)
            raise EmptyTableError(f"data quality check failed: table {r['table_name']} has no rows (rows: {every})")
    return report


def _one(table: str, column: str, check: str, violations) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check"),
        F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
    )


def check_constraints(
    tables: Mapping[str, DataFrame],
    not_null: Sequence[tuple[str, str]] = (),
    unique: Sequence[tuple[str, str]] = (),
    references: Sequence[tuple[str, str, str, str]] = (),
) -> DataFrame:
    """Violation counts of intended constraints, one row per check (zeros included).

    not_null counts null rows; unique counts rows whose non-null value occurs
    more than once; references counts rows whose non-null value is missing
    from the referenced column. Every check is an aggregate or anti join, so
    nothing is collected per row.
    """
    parts = []
    for t, c in not_null:
        parts.append(_one(t, c, "not_null", tables[t].agg(F.count_if(F.col(c).isNull()).alias("v"))))
    for t, c in unique:
        dup = (
            tables[t].filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1).agg(F.sum("n").alias("v"))
        )
        parts.append(_one(t, c, "unique", dup))
    for t, c, rt, rc in references:
        # Counted first, a frequent value is a single row of the join.
        child = tables[t].filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("n"))
        parent = tables[rt].select(F.col(rc).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
        orphans = child.join(parent, child["_v"] == parent["_p"], "left_anti")
        parts.append(_one(t, c, "references", orphans.agg(F.sum("n").alias("v"))))
    return union_batches(*parts)


def split_rejects(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (``reason`` null), and rejected rows with their ``reason``; no row is lost."""
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())
