"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian pruning of candidates."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.words import mix, sequences, words_of
from tunestar.operators.graph import connected_components
from tunestar.session import materialise, prepare
from tunestar.sources.tables import read_named

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Documents become candidates when all MinHash values of a band agree; a pair at 0.8 is missed once in 750 times.
BANDS, BAND_VALUES = 36, 8
#: MinHash values compared before candidates are pruned again, and the chance of a true link at which they are.
STEP, TOLERANCE = 32, 1e-6
#: Documents of a candidate group that are compared in one task with as many others.
BLOCK = 512

_SEEDS = np.random.default_rng(271828)
_FACTORS = _SEEDS.integers(1, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _SEEDS.integers(0, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row and distinct five-word shingles of each text, in lower case and without punctuation.

    A shorter text is a single shingle; one without words has none.
    """
    for words in words_of(texts):
        for row, own in words.rows():
            yield row, np.unique(sequences(own, min(SHINGLE_WORDS, len(own)))) if len(own) else own


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row per set; sets must not be empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), len(_FACTORS)), dtype=np.uint32)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        out[:, i] = np.minimum.reduceat(values * factor + shift, starts)
    return out


@cache
def fewest_matches(similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> list[int]:
    """For n compared values, the fewest matches at which a link is still likely enough.

    With every similarity equally likely beforehand, m matches of n leave a
    chance of P(Binomial(n + 1, similarity) <= m) that the true one reaches ``similarity``.
    """
    fewest = []
    for n in range(len(_FACTORS) + 1):
        m, chance = 0, (1 - similarity) ** (n + 1)
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        fewest.append(m)
    return fewest


def linked_pairs(
    sets: list[np.ndarray], values: np.ndarray, first: np.ndarray, second: np.ndarray, similarity: float = SIMILARITY
) -> np.ndarray:
    """Which of the pairs (first[i], second[i]) reach ``similarity``: pruned by MinHash, then counted exactly."""
    fewest = fewest_matches(similarity)
    alive, matches = np.arange(len(first)), np.zeros(len(first), dtype=np.int32)
    for at in range(0, values.shape[1], STEP):
        some = values[:, at : at + STEP]
        matches = matches + (some[first[alive]] == some[second[alive]]).sum(axis=1)
        likely = matches >= fewest[at + some.shape[1]]
        alive, matches = alive[likely], matches[likely]
    linked = np.zeros(len(first), dtype=bool)
    sizes = np.array([len(s) for s in sets])
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    held = np.zeros(len(vocabulary), dtype=bool)
    alive = alive[np.argsort(first[alive], kind="stable")]
    for one, own in groupby(alive.tolist(), key=lambda i: int(first[i])):
        pairs = np.array(list(own))
        others = second[pairs]
        held[codes[one]] = True
        starts = np.cumsum([0, *sizes[others][:-1]])
        shared = np.add.reduceat(held[np.concatenate([codes[o] for o in others])].astype(np.int64), starts)
        held[codes[one]] = False
        linked[pairs] = shared >= similarity * (sizes[one] + sizes[others] - shared) - 1e-9
    return linked


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document: a digest of its shingle set, and its bands if it has several shingles."""

    def profile(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [s for _, s in shingle_sets(batch.column("text"))]
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        bands: list[list[int] | None] = [None] * len(sets)
        if several := [i for i, s in enumerate(sets) if len(s) > 1]:
            values = signatures([sets[i] for i in several]).astype(np.uint64).reshape(len(several), BANDS, BAND_VALUES)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for i in range(BAND_VALUES):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
            for i, own in zip(several, keys.view(np.int64).tolist(), strict=True):
                bands[i] = own
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "digest", "bands"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):  # keeps the shingles of few documents in memory
                yield profile(batch.slice(at, 512))

    return docs.mapInArrow(compute, "doc_id long, digest binary, bands array<long>")


def _compare(tiles: DataFrame, similarity: float) -> DataFrame:
    """Links within tiles: per document and tile the number of linked documents and the first one reached by links.

    ``tiles`` has component, blocks, tile, side, doc_id, copies and text; rows of side 0 are compared with each other if
    there is no side 1, and with those of side 1 otherwise. ``whole`` tells that the tile was all of its component.
    """

    def links(rows: list[dict]) -> Iterator[dict]:
        rows.sort(key=lambda r: (r["side"], r["doc_id"]))
        sets = [s for _, s in shingle_sets(pa.array([r["text"] for r in rows], pa.string()))]
        left = sum(r["side"] == 0 for r in rows)
        if left < len(rows):
            first, second = (x.ravel() for x in np.meshgrid(np.arange(left), np.arange(left, len(rows)), indexing="ij"))
        else:
            first, second = np.triu_indices(len(rows), 1)
        if not len(first):
            return
        linked = linked_pairs(sets, signatures(sets), first, second, similarity)
        first, second = first[linked], second[linked]
        copies = np.array([r["copies"] for r in rows])
        n_links = np.bincount(first, copies[second], len(rows)) + np.bincount(second, copies[first], len(rows))
        reached = np.arange(len(rows))
        while True:  # the smallest row that links lead to
            before = reached.copy()
            np.minimum.at(reached, first, reached[second])
            np.minimum.at(reached, second, reached[first])
            reached = reached[reached]
            if (before == reached).all():
                break
        for i in np.flatnonzero(n_links):
            yield {"doc_id": rows[i]["doc_id"], "reached": rows[reached[i]]["doc_id"], "n_links": int(n_links[i]), "whole": rows[i]["blocks"] == 1}

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("reached", pa.int64()), ("n_links", pa.int64()), ("whole", pa.bool_())])
        rows = (row for batch in batches for row in batch.to_pylist())
        found: list[dict] = []
        for _, own in groupby(rows, key=lambda r: (r["component"], r["tile"])):
            found += links(list(own))
            if len(found) > 10_000:
                yield pa.RecordBatch.from_pylist(found, schema=schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema=schema)

    dealt = tiles.repartition("component", "tile").sortWithinPartitions("component", "tile")
    return dealt.mapInArrow(compute, "doc_id long, reached long, n_links long, whole boolean")


def find_similar(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per ``doc_id``: class_id and n_links.

    Two documents are linked when the Jaccard similarity of their sets of five-word
    shingles is at least ``similarity``. ``n_links`` counts a document's links, those to copies
    included; ``class_id`` is the smallest id that links lead to. Documents whose text is null or has
    no word have no links. Rows without id are left out, and rows that repeat an id count once.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull())
    profiles = materialise(_profiles(docs).dropDuplicates(["doc_id"]), "profiles")

    # Documents with equal shingle sets are one text from here on, told by its smallest id.
    texts = materialise(
        profiles.filter(F.col("digest").isNotNull()).groupBy("digest")
        .agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies")), "texts")
    entries = profiles.join(texts.select(F.col("text_id").alias("doc_id")), "doc_id").select(
        F.col("doc_id").alias("node"), F.explode("bands").alias("token"))
    shared = materialise(entries.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("token"), "shared")
    links = materialise(entries.join(shared, "token"), "links")
    members = connected_components(links.select("node"), links)

    # A large group is cut into blocks, and each pair of blocks is compared in a task of its own.
    sizes = materialise(members.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "sizes")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        (F.least("block", other) * F.col("blocks") + F.greatest("block", other)).alias("tile"),
        (F.col("block") > other).cast("int").alias("side")))
    placed = (
        members.join(sizes, "label").withColumn("block", block)
        .join(texts.select(F.col("text_id").alias("node"), "copies"), "node")
        .select(F.col("node").alias("doc_id"), F.col("label").alias("component"), "blocks", "copies", tiles.alias("tiles"))
    )
    compared = materialise(_compare(
        docs.dropDuplicates(["doc_id"]).join(placed, "doc_id").select("component", "blocks", "doc_id", "copies", "text", F.inline("tiles")), similarity), "compared")
    # Links within one tile are followed already; those of groups with several tiles are joined up here.
    parts = compared.filter(~F.col("whole"))
    ends = [parts.select(F.col(end).alias("node"), F.col("reached").alias("token")) for end in ("doc_id", "reached")]
    classes = connected_components(parts.select(F.col("doc_id").alias("node")), ends[0].unionByName(ends[1])).unionByName(
        compared.filter("whole").select(F.col("doc_id").alias("node"), F.col("reached").alias("label")))
    counts = compared.groupBy("doc_id").agg(F.sum("n_links").alias("others"))
    known = materialise(
        texts.join(classes.select(F.col("node").alias("text_id"), "label"), "text_id", "left")
        .join(counts.withColumnRenamed("doc_id", "text_id"), "text_id", "left")
        .select("digest", F.coalesce("label", "text_id").alias("class_id"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "known")
    return profiles.select("doc_id", "digest").join(known, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the smallest id of each class of similar documents; rows without id stay."""
    others = find_similar(docs, similarity).filter(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near-duplicate documents and the number of links of each document."""
    prepare(spark)
    return find_similar(read_named(spark, tables_dir, "documents"))
