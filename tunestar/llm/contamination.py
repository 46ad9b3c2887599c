"""Find benchmark items inside documents by size-partitioned MinHash containment search."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.session import prepare
from tunestar.sources.tables import read_named

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Shingles of benchmark items searched for in one pass over the documents.
SLICE_SHINGLES = 100_000


def _with_shingles(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and the fingerprints of every five consecutive words of ``text``; shorter texts drop out."""

    def shingles(words: Column) -> Column:
        last = F.size(words) - SHINGLE_WORDS
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(SHINGLE_WORDS))))

    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")
    # Filters are not pushed into an explode(), so each text is split and hashed once.
    return (
        texts.filter(F.col(key).isNotNull() & F.col("text").isNotNull())
        .select(key, F.explode(F.array(words)).alias("words"))
        .filter(F.size("words") >= SHINGLE_WORDS)
        .select(key, F.explode(F.transform(F.array("words"), shingles)).alias("shingles"))
    )


def _sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """The items with ``sketch``: the smallest MinHash values of each.

    A text that holds the given share of an item's n shingles misses at most
    n * (1 - share) of them, so it holds at least one of any larger choice. Items are
    partitioned by size into powers of two, and each partition's largest size sets its sketch length.
    """
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("shingles").cast("double"))))
    length = (F.floor(largest * (1 - min_containment) + 1e-9) + 1).cast("int")
    # A second hash orders the shingles, so that a sketch is a random choice of them.
    ranked = F.array_sort(F.transform("shingles", lambda s: F.struct(F.xxhash64(s).alias("rank"), s.alias("shingle"))))
    return items.withColumn("sketch", F.transform(F.slice(ranked, F.lit(1), length), lambda r: r["shingle"]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Benchmark items held by documents: doc_id, item_id, n_shared, containment.

    ``containment`` is the share of an item's distinct five-word shingles that the document
    has, in lower case and without punctuation. Every pair that reaches
    ``min_containment`` is found: the sketch only rules out documents that can't reach it, and the others
    are counted in full. Texts that are null or shorter than five words hold nothing and are held by
    nothing. Repeated rows count once. Large benchmarks take several passes over the documents.
    """
    items = (
        _with_shingles(benchmark.select("item_id", "text"), "item_id")
        .select("item_id", F.array_distinct("shingles").alias("shingles"))
    )
    total = items.agg(F.coalesce(F.sum(F.size("shingles")), F.lit(0))).first()[0]
    slices = max(1, math.ceil(total / SLICE_SHINGLES))
    texts = _with_shingles(docs.select("doc_id", "text"), "doc_id")
    passes = []
    for number in range(slices):
        own = _sketches(items.filter(F.pmod(F.xxhash64("item_id", "shingles"), F.lit(slices)) == number), min_containment)
        entries = own.select("item_id", F.explode("sketch").alias("entry"))
        known = [row.entry for row in entries.select("entry").distinct().toLocalIterator()]
        candidates = (
            texts.select("doc_id", "shingles", F.explode(F.array(F.array_distinct(F.filter("shingles", lambda s: s.isin(known))))).alias("shared"))
            .select("*", F.explode("shared").alias("entry"))
            .join(F.broadcast(entries), "entry")
            .join(F.broadcast(own.select("item_id", F.col("shingles").alias("item_shingles"), "sketch")), "item_id")
            # A pair that shares several entries is verified for the first of them only.
            .filter(F.get(F.array_intersect("sketch", "shared"), F.lit(0)) == F.col("entry"))
        )
        passes.append(candidates.select(
            "doc_id", "item_id", F.size("item_shingles").alias("n"),
            F.size(F.array_intersect("item_shingles", "shingles")).alias("n_shared")))
    return (
        reduce(DataFrame.unionByName, passes)
        .groupBy("doc_id", "item_id").agg(F.max(F.struct((F.col("n_shared") / F.col("n")).alias("containment"), "n_shared")).alias("best"))
        .select("doc_id", "item_id", "best.n_shared", "best.containment")
        .filter(F.col("containment") >= min_containment - 1e-9)
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows without id stay."""
    return docs.join(find_contamination(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    prepare(spark)
    return find_contamination(read_named(spark, tables_dir, "documents"), read_named(spark, tables_dir, "benchmark"))
