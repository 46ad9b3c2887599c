"""Token id files: a corpus encoded, compressed with one shared frequency table, and read back.

A folder holds ``frequencies`` (id, count) and ``blocks``, one row per run of
consecutive documents, both as Parquet. Documents are in ascending order of id across ``part``
and, within a part, ``start``. Blocks decode independently, and each from any of its checkpoints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import ans
from tunestar.llm.tokens import encoder, vocabulary
from tunestar.session import prepare, run_dir
from tunestar.sources.tables import read_named

#: Tokens per block; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 20

_IDS = pa.schema([
    ("part", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("counts", pa.binary())])
_BLOCKS = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.binary()), ("no_id", pa.binary()), ("sizes", pa.binary()),
    ("n", pa.int64()), ("lanes", pa.int32()), *((f, pa.binary()) for f in ("words", "states", "positions", "checksums"))])


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def _encode_in_order(docs: DataFrame, vocabulary_json: str, end_id: int) -> DataFrame:
    """The ids of each text, in order of doc_id; ``start`` counts the ids before it in its part.

    A part ends with a row that has no ids but ``counts``: how often each id occurs in it, as 64-bit integers.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, start = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        total = np.zeros(end_id + 1, dtype="<i8")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(vocabulary_json).encode(t.as_py() for t in batch.column("text")), strict=True):
                rows.append({"part": part, "doc_id": doc_id, "start": start, "n_tokens": len(ids) + 1, "ids": ids.tobytes() + end})
                start += len(ids) + 1
            total[end_id] += len(rows)
            own = np.bincount(np.frombuffer(b"".join(r["ids"][:-4] for r in rows), "<u4"), minlength=len(total)).astype("<i8")
            own[: len(total)] += total
            total = own
            yield pa.RecordBatch.from_pylist(rows, schema=_IDS)
        if start:
            yield pa.RecordBatch.from_pylist([{"part": part, "counts": total.tobytes()}], schema=_IDS)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(tokenise, _ddl(_IDS))


def _count_ids(parts: DataFrame) -> DataFrame:
    """How often each id occurs in the whole corpus, from the ``counts`` of its parts."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                own = np.frombuffer(counts.as_buffer(), "<i8").copy()
                if len(own) < len(total):
                    own, total = total, own
                own[: len(total)] += total
                total = own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["id", "count"])

    counts = parts.filter(F.col("counts").isNotNull()).select("counts")
    return counts.mapInArrow(add_up, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def _table(frequencies: DataFrame) -> np.ndarray:
    """Counts by id; there are no more rows than the vocabulary has ids."""
    rows = frequencies.collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, dtype=np.int64)
    for row in rows:
        counts[row["id"]] = row["count"]
    return counts


def write_token_files(docs: DataFrame, folder: str, vocabulary_json: str, end_id: int) -> None:
    """Encode ``text`` of all ``docs``, append ``end_id`` to each, and write them in order of ``doc_id``.

    A null text is an empty one; rows without id come first; repeated rows are written as often as they occur.
    """
    spark = docs.sparkSession
    # The counts must be complete before the first id is encoded; a written table survives lost executors.
    scratch = run_dir(spark, "token-ids")
    _encode_in_order(docs, vocabulary_json, end_id).write.option("compression", "zstd").parquet(scratch)
    parts = spark.read.parquet(scratch)
    tokens = parts.filter(F.col("ids").isNotNull()).drop("counts")
    _count_ids(parts).write.parquet(f"{folder}/frequencies")
    counts = _table(spark.read.parquet(f"{folder}/frequencies"))
    offsets, before = {}, 0
    for part, size in sorted(map(tuple, tokens.groupBy("part").agg(F.sum("n_tokens")).collect())):  # a row per partition
        offsets[part], before = before, before + size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ans.Table(counts)
        waiting: list[dict] = []
        size = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(r["ids"] for r in waiting), "<u4")
            row = asdict(ans.encode(ids, table)) | {
                "part": waiting[0]["part"], "start": offsets[waiting[0]["part"]] + waiting[0]["start"],
                "doc_ids": np.array([r["doc_id"] or 0 for r in waiting], "<i8").tobytes(),
                "no_id": np.array([r["doc_id"] is None for r in waiting], np.uint8).tobytes(),
                "sizes": np.array([r["n_tokens"] for r in waiting], "<i8").tobytes(),
            }
            waiting.clear()
            return pa.RecordBatch.from_pylist([row], schema=_BLOCKS)

        for batch in batches:
            for row in batch.to_pylist():
                follows = waiting and (row["part"], row["start"]) == (waiting[-1]["part"], waiting[-1]["start"] + waiting[-1]["n_tokens"])
                if waiting and (not follows or size + row["n_tokens"] > BLOCK_TOKENS):
                    yield block()
                    size = 0
                waiting.append(row)
                size += row["n_tokens"]
        if waiting:
            yield block()

    blocks = tokens.mapInArrow(encode, _ddl(_BLOCKS)).sortWithinPartitions("part", "start")
    blocks.write.partitionBy("part").option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: doc_id, start (ids of all documents before it) and ids as 32-bit little-endian integers."""
    counts = _table(spark.read.parquet(f"{folder}/frequencies"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ans.Table(counts)
        for batch in batches:
            for row in batch.to_pylist():
                block = ans.Block(*(row[f] for f in ("n", "lanes", "words", "states", "positions", "checksums")))
                data = b"".join(part.astype("<u4").tobytes() for part in ans.decode(block, table))
                ends = np.cumsum(np.frombuffer(row["sizes"], "<i8"))
                starts = ends - np.frombuffer(row["sizes"], "<i8")
                doc_ids = pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=np.frombuffer(row["no_id"], np.uint8).astype(bool))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(row["start"] + starts), pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    columns = [f for f in _BLOCKS.names if f != "part"]
    schema = ", ".join(c for c in _ddl(_BLOCKS).split(", ") if c != "part int")
    return spark.read.schema(schema).parquet(f"{folder}/blocks").select(columns).mapInArrow(decode, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files and read back: where each starts, its length and checksum."""
    prepare(spark)
    folder = run_dir(spark, "token-files")
    write_token_files(read_named(spark, tables_dir, "documents"), folder, vocabulary("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
