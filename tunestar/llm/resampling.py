"""Draw the documents that resemble a target, by importance resampling over hashed word runs.

Every feature has a bucket, and every bucket a gain: how much more frequent it is in the target than in the corpus.
A document's weight is the mean gain of its features. Random numbers added to the weights make the highest
scores a sample without replacement, and a distributed radix sort ranks them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.session import materialise, prepare
from tunestar.sources.tables import read_named

BUCKETS = 10_000
#: Bits of a key that one pass sorts by, and rows that are in one place between passes.
DIGIT_BITS = 16
BLOCK_ROWS = 1 << 20

#: A-Z in lower case, other ASCII but letters and digits as blanks; bytes of other characters belong to words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def feature_buckets(text: bytes | None, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of each run of 1 to ``longest`` words of a UTF-8 text."""
    words = (text or b"").translate(_FOLD).split()
    runs = words if longest == 1 else [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return np.fromiter(map(zlib.crc32, runs), np.uint32, len(runs)) % np.uint32(buckets)


def count_buckets(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(feature_buckets(text.as_py(), longest, buckets), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    texts = docs.select(F.col("text").cast("binary"))
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():  # at most ``buckets`` rows
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandth of the gain is the logarithm of a bucket's share in the target over that in the corpus, each count plus one."""
    s, t = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """n_features and weight, the mean gain rounded down, per row; a text without words weighs 0."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for text in batch.column("text"):
                own = feature_buckets(text.as_py(), longest, len(gains))
                sizes.append(len(own))
                weights.append(int(gains[own].sum()) // max(1, len(own)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], names=["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(weigh, "doc_id long, n_features long, weight long")


def radix_ranks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``rank``, 1 for the first row, in ascending order of the columns ``keys``, which hold longs of 0 or more.

    A pass per digit, from the last digit of the last key on, each of them stable. Rows are counted per block and digit;
    running totals give each such group its first destination, and a row's place in its group does the rest. The next
    pass takes blocks of neighbouring destinations, so a value that very many rows share is in no single task.
    Digits in which no two rows differ need no pass. Rows equal in all keys are ranked in any order.
    """
    place = F.monotonically_increasing_id()
    rows = materialise(rows.withColumn("_at", place).withColumn("_block", F.shiftright("_at", 33)), "radix")
    differing = rows.agg(*(F.bit_or(k).bitwiseXOR(F.bit_and(k)).alias(k) for k in keys)).first()
    digits = [(k, shift) for k in reversed(keys) for shift in range(0, 64, DIGIT_BITS) if (differing[k] or 0) >> shift & ((1 << DIGIT_BITS) - 1)]
    for key, shift in digits or [(keys[0], 0)]:
        digit = F.shiftrightunsigned(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        rows = rows.withColumn("_digit", digit)
        counts = rows.groupBy("_block", "_digit").agg(F.count(F.lit(1)).alias("_n"))
        lower = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)  # at most 2**DIGIT_BITS rows
        totals = counts.groupBy("_digit").agg(F.sum("_n").alias("_n")).select("_digit", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_lower"))
        earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        starts = counts.withColumn("_earlier", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(totals, "_digit").select(
            "_block", "_digit", (F.col("_lower") + F.col("_earlier")).alias("_start"))
        position = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy("_at"))
        moved = rows.withColumn("_position", position).join(starts, ["_block", "_digit"]).withColumn("_at", F.col("_start") + F.col("_position") - 1)
        rows = materialise(
            moved.withColumn("_block", F.floor(F.col("_at") / BLOCK_ROWS)).drop("_digit", "_start", "_position"), "radix")
    return rows.withColumn("rank", F.col("_at") + 1).drop("_at", "_block")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS, least: int = 20, seed: int = 2024) -> DataFrame:
    """Score all ``docs`` by their likeness to the texts of ``target`` and draw ``percent`` of those with ``least`` features or more.

    One row per row of ``docs``: doc_id, n_features, weight, score and, if drawn, rank, from 1 for the highest score; ties go to the smaller id.
    Null and empty texts have no features. Rows without id are scored null and never drawn; repeated rows are documents of their own.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = materialise(weigh_texts(docs, gains, longest).withColumn("score", F.col("weight") + noise), "scored")

    # Scores are small integers: their counts tell the lowest one drawn, and rows below it need no sorting.
    eligible = (F.col("n_features") >= least) & F.col("score").isNotNull()
    counts = scored.filter(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    wanted = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    upto = F.sum("n").over(Window.orderBy(F.col("score").desc()))
    bounds = counts.select("score", (upto - F.col("n")).alias("above")).filter(F.col("above") < wanted).agg(F.min("score").alias("low"), F.max("score").alias("high")).first()
    if bounds["low"] is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    sorted_in = eligible & (F.col("score") >= bounds["low"])
    first_id = F.col("doc_id").bitwiseXOR(F.lit(-(1 << 63)))  # ascending as an unsigned number, also for negative ids
    ranked = radix_ranks(scored.filter(sorted_in).withColumn("_below", bounds["high"] - F.col("score")).withColumn("_id", first_id), ["_below", "_id"])
    ranked = ranked.drop("_below", "_id").withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.filter(~F.coalesce(sorted_in, F.lit(False))).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by their likeness to the benchmark's texts, and a tenth of the longer ones drawn."""
    prepare(spark)
    return resample(read_named(spark, tables_dir, "documents"), read_named(spark, tables_dir, "benchmark"))
