"""Nearest neighbours of many vectors by a block matrix join with quantised tiles."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.session import prepare
from tunestar.sources.tables import read_named

#: Vectors per block; a tile of two blocks fits in a few megabytes.
QUERY_BLOCK = 512
BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it has components, all finite, and not all zero."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors packed into rows of at most ``rows`` vectors of one length: dim, ``name``, with ids and values."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list[int], list[np.ndarray]]] = {}

        def packed(dim: int) -> pa.RecordBatch:
            ids, values = waiting.pop(dim)
            item = {"ids": np.array(ids, np.int64).tobytes(), "values": np.array(values, np.float64).tobytes()}
            return pa.RecordBatch.from_pylist(
                [{"dim": dim, name: item}],
                schema=pa.schema([("dim", pa.int32()), (name, pa.struct([("ids", pa.binary()), ("values", pa.binary())]))]),
            )

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = vector.values.to_numpy(zero_copy_only=False)
                ids, rows_so_far = waiting.setdefault(len(values), ([], []))
                ids.append(vec_id)
                rows_so_far.append(values)
                if len(ids) == rows:
                    yield packed(len(values))
        for dim in list(waiting):
            yield packed(dim)

    return vectors.mapInArrow(pack, f"dim int, {name} struct<ids: binary, values: binary>")


def _unpack(block: dict, dim: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(block["ids"], np.int64), np.frombuffer(block["values"], np.float64).reshape(-1, dim)


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.float64, np.ndarray]:
    """int8 codes, their scale, and each row's distance from its code."""
    scale = np.abs(x).max() / 127 or np.float64(1)
    codes = np.clip(np.rint(x / scale), -127, 127).astype(np.int8)
    return codes, scale, np.sqrt(((x - codes * scale) ** 2).sum(axis=1))


@np.errstate(over="ignore", invalid="ignore")
def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """Each query's ``k`` nearest vectors of one tile as (distance, id), nearest first.

    Distances between int8 codes miss the true ones by at most the two quantisation
    errors. A vector whose lower bound exceeds the k-th smallest upper bound is
    out; the distances of the others are computed from the original components. Where squares of
    large components overflow, there is no bound, and the vector stays in.
    """
    ids, once = np.unique(ids, return_index=True)
    vectors = vectors[once]
    a, a_scale, a_error = _quantised(queries)
    b, b_scale, b_error = _quantised(vectors)
    # A float32 product of int8 codes is exact up to about a thousand dimensions.
    kind = np.float32 if a.shape[1] <= 1024 else np.float64
    product = (a.astype(kind) @ b.astype(kind).T).astype(np.float64)
    squares = (
        (a.astype(np.float64) ** 2).sum(axis=1)[:, None] * a_scale**2
        + (b.astype(np.float64) ** 2).sum(axis=1)[None, :] * b_scale**2
        - 2 * a_scale * b_scale * product
    )
    distance = np.sqrt(np.maximum(squares, 0))
    error = a_error[:, None] + b_error[None, :] + 1e-6 * (distance + a_scale + b_scale)
    unbounded = ~np.isfinite(distance + error)
    distance[unbounded], error[unbounded] = 0, np.inf
    # k + 1, because the query itself may be among the vectors.
    bound = np.partition(distance + error, min(k, len(ids) - 1), axis=1)[:, min(k, len(ids) - 1)]
    for i, query_id in enumerate(query_ids):
        left = np.flatnonzero((distance[i] - error[i] <= bound[i]) & (ids != query_id))
        exact = np.sqrt(((vectors[left] - queries[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids[left], exact))[:k]
        yield int(query_id), [(float(exact[j]), int(ids[left[j]])) for j in order]


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by Euclidean distance: query_id, rank, vec_id, score.

    Both inputs have ``vec_id`` and ``embedding``. A query's own id is no neighbour of
    it, ties go to the smaller id, and vectors are compared only with those of the same
    length. Vectors that are null, zero or hold null or non-finite components, and rows without
    id, take no part; repeated rows count once. The result is exact.
    """
    spark = vectors.sparkSession
    clean = [
        df.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) for df in (queries, vectors)
    ]
    query_blocks = _blocks(clean[0], QUERY_BLOCK, "query")
    # Every block of queries meets every block of vectors: a copy of it goes to each of as many cells.
    cells = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = query_blocks.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1))))
    blocks = _blocks(clean[1], BLOCK, "block").withColumn("cell", F.pmod(F.xxhash64("block.ids"), F.lit(cells)).cast("int"))
    tiles = blocks.join(spread, ["dim", "cell"]).select("dim", "query", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[float, int]]] = {}

        def results() -> pa.RecordBatch:
            rows = [(q, d, v) for q, found in best.items() for d, v in found]
            best.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.float64()),
                 pa.array([r[2] for r in rows], pa.int64())], names=["query_id", "score", "vec_id"])

        for batch in batches:
            for tile in batch.to_pylist():
                for query_id, found in nearest_in_tile(*_unpack(tile["query"], tile["dim"]), *_unpack(tile["block"], tile["dim"]), k):
                    merged = heapq.merge(best.get(query_id, []), found)
                    best[query_id] = [pair for pair, _ in zip(_distinct(merged), range(k), strict=False)]
                if len(best) > 100_000:
                    yield results()
        yield results()

    found = tiles.mapInArrow(search, "query_id long, score double, vec_id long")
    return (
        found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("found"))
        .select("query_id", F.posexplode("found").alias("place", "found"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score")
    )


def _distinct(pairs: Iterator[tuple[float, int]]) -> Iterator[tuple[float, int]]:
    """Sorted pairs without repeats."""
    last = None
    for pair in pairs:
        if pair != last:
            yield pair
        last = pair


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    prepare(spark)
    vectors = read_named(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
