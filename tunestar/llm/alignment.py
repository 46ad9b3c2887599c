"""Align the tokens of two vocabularies over a corpus.

Each text is encoded with a byte-level vocabulary (A) and a piece vocabulary (B).
Byte offsets at which a token of both ends cut its tokens into groups, and two
tokens are linked where their bytes overlap. Most groups hold one token of each side with the same
bytes: those are counted in a vector with a place per A id, because a fixed map tells
their B id. Only the links of the other groups are shuffled as pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.tokens import encoder, vocabulary
from tunestar.session import materialise, prepare
from tunestar.sources.tables import read_named

#: Text bytes aligned together; a longer document is aligned alone.
SLICE_BYTES = 1 << 20
_PAIR = pa.struct([("pair", pa.int64()), ("n", pa.int64())])
_ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()), ("groups", pa.string()), ("same", pa.binary()), ("other", pa.list_(_PAIR))])
_ALIGNED_DDL = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
    "same binary, other array<struct<pair: long, n: long>>")


def byte_of_character() -> dict[str, int]:
    """Which byte a character of a byte-level vocabulary stands for.

    Visible Latin-1 characters are their own code; the other bytes follow from U+0100 on.
    """
    visible = {b: chr(b) for b in range(256) if b in range(33, 127) or b in range(161, 256) and b != 173}
    hidden = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in visible)}
    return {c: b for b, c in (visible | hidden).items()}


class TokenPair:
    """Both encoders of a worker, the bytes of their tokens, and the map between equal ones."""

    def __init__(self, byte_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.a = encoder(byte_json, plain_names=True)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        codes = byte_of_character()
        vocab = self.a.tokenizer.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.a_bytes[i] = bytes(codes[c] for c in token) if all(c in codes for c in token) else token.encode()
        pieces = [(self.b.IdToPiece(i), self.b.IsByte(i)) for i in range(self.b.GetPieceSize())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # Where a byte also has a piece of its own, texts are given that piece.
        by_bytes = {t: i for i, t in enumerate(self.b_bytes) if pieces[i][1]} | {t: i for i, t in enumerate(self.b_bytes) if not pieces[i][1]}
        self.same = np.array([by_bytes.get(t, -1) for t in self.a_bytes])
        #: Ids as text with what follows them: within a group, and at the end of its A or B ids.
        self.parts = [f"{i}{mark}" for size, last in ((len(self.a_bytes), "|"), (len(self.b_bytes), ";")) for mark in (",", last) for i in range(size)]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of both sides; none where either does not spell the text."""
        spaced = [" " + t if t else "" for t in texts]
        a = list(self.a.encode(spaced))
        b = [np.array(ids, dtype=np.uint32) for ids in self.b.encode(texts, num_threads=1)]
        none = np.zeros(0, dtype=np.uint32)
        for i, text in enumerate(spaced):
            data = text.encode()
            if any(b"".join(map(names.__getitem__, ids.tolist())) != data for names, ids in ((self.a_bytes, a[i]), (self.b_bytes, b[i]))):
                a[i] = b[i] = none
        return a, b

    def align(self, doc_ids: pa.Array, texts: list[str], with_groups: bool) -> pa.RecordBatch:
        a, b = self.encode(texts)
        n_a, n_b = (np.array([len(ids) for ids in side], dtype=np.int64) for side in (a, b))
        a, b = np.concatenate(a), np.concatenate(b)
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        size = int(ends_a[-1]) if len(a) else 0
        ending = np.zeros((2, size + 1), dtype=bool)
        ending[0, ends_a] = ending[1, ends_b] = True
        cuts = np.flatnonzero(ending[0] | ending[1])  # between two cuts, one token of each side overlaps
        of_a, of_b = ending[:, cuts].astype(np.int64)
        link_a, link_b = a[np.cumsum(of_a) - of_a].astype(np.int64), b[np.cumsum(of_b) - of_b].astype(np.int64)
        closes = of_a & of_b
        group = np.cumsum(closes) - closes
        same = (closes & np.concatenate([[1], closes[:-1]])[: len(closes)]).astype(bool)
        same &= self.same[link_a] == link_b

        upto = np.concatenate([[0], np.cumsum(of_a)]).searchsorted(np.cumsum(n_a))  # links up to each document's end
        upto = np.where(n_a.cumsum() > 0, upto, 0)
        begun = np.concatenate([[0], upto[:-1]])
        groups_before = np.concatenate([[0], np.cumsum(closes)])
        row = np.repeat(np.arange(len(texts)), upto - begun)

        # The text of all groups: A ids of a group, then its B ids.
        group_a, group_b = group[of_a.astype(bool)], group[of_b.astype(bool)]
        n_groups = int(groups_before[-1])
        before_a, before_b = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=n_groups))]) for g in (group_a, group_b))
        parts = np.empty(len(a) + len(b), dtype=np.int64)
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
        parts[np.arange(len(a)) + before_b[group_a]] = a + last_a * len(self.a_bytes)
        parts[np.arange(len(b)) + before_a[group_b + 1]] = b + last_b * len(self.b_bytes) + 2 * len(self.a_bytes)
        written = ["".join(map(self.parts.__getitem__, own.tolist()))[:-1] for own in np.split(parts, np.cumsum(n_a + n_b)[:-1])]

        keys, n = np.unique(np.stack([row[~same], link_a[~same] << 32 | link_b[~same]]), axis=1, return_counts=True) if (~same).any() else (np.zeros((2, 0), np.int64), np.zeros(0, np.int64))
        exact = np.split(link_a[same].astype("<u4"), np.cumsum(np.bincount(row[same], minlength=len(texts)))[:-1])
        return pa.RecordBatch.from_arrays([
            doc_ids, pa.array(n_a), pa.array(n_b), pa.array(groups_before[upto] - groups_before[begun]), pa.array(upto - begun),
            pa.array([hashlib.sha256(t.encode()).hexdigest() if t else "" for t in written]),
            pa.array(written if with_groups else [None] * len(texts), pa.string()),
            pa.array([ids.tobytes() for ids in exact], pa.binary()),
            pa.ListArray.from_arrays(
                pa.array(np.searchsorted(keys[0], np.arange(len(texts) + 1)), pa.int32()),
                pa.StructArray.from_arrays([pa.array(keys[1]), pa.array(n)], fields=list(_PAIR))),
        ], schema=_ALIGNED)


@cache
def token_pair(byte_json: str, piece_model: bytes) -> TokenPair:
    """The worker's encoders for two vocabularies."""
    return TokenPair(byte_json, piece_model)


def align_texts(docs: DataFrame, byte_json: str, piece_model: bytes, with_groups: bool = False) -> DataFrame:
    """Tokens, groups and links of each text, one row per row of ``docs``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3`` and is filled on request; ``groups_sha256`` is its checksum. ``same`` holds
    the A ids of one-to-one groups, ``other`` the remaining links as pairs (A id * 2**32 + B id) with their number.
    Null and empty texts, and texts that either side changes, have no tokens.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(byte_json, piece_model)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            begun = size = 0
            for at, text in enumerate(texts):
                size += text.as_buffer().size
                if size >= SLICE_BYTES or at + 1 == len(texts):
                    yield pair.align(batch.column("doc_id")[begun : at + 1], texts[begun : at + 1].to_pylist(), with_groups)
                    begun, size = at + 1, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, _ALIGNED_DDL)


def _count_same(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """Links of one-to-one groups, added up in a vector per task: pair, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(same), dtype=np.int64)
        for batch in batches:
            data = b"".join(ids for ids in batch.column("same").to_pylist())
            total += np.bincount(np.frombuffer(data, "<u4"), minlength=len(same))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen << 32 | same[seen]), pa.array(total[seen])], names=["pair", "n"])

    return aligned.select("same").mapInArrow(count, "pair long, n long")


def count_pairs(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """How many links of the corpus hold each pair of ids.

    Columns: pair, a, b, n; ``mapped`` for pairs of the fixed map; ``is_best`` if no pair with that B id has more links.
    """
    pairs = (
        _count_same(aligned, same).withColumn("mapped", F.lit(True))
        .unionByName(aligned.select(F.inline("other")).withColumn("mapped", F.lit(False)))
        .groupBy("pair").agg(F.sum("n").alias("n"), F.max("mapped").alias("mapped"))
        .select("pair", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"), "n", "mapped")
    )
    pairs = materialise(pairs, "token-pairs")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))  # a row per B id
    return materialise(pairs.join(most, "b").select("pair", "a", "b", "n", "mapped", (F.col("n") == F.col("most")).alias("is_best")), "token-pairs")


def score_alignment(aligned: DataFrame, pairs: DataFrame, same: np.ndarray) -> DataFrame:
    """Add to each row n_best, its links that are the most frequent of their B id, and count_sum, the counts of all its links."""
    counts, best = np.zeros(len(same), dtype=np.int64), np.zeros(len(same), dtype=np.int64)
    for r in pairs.filter("mapped").select("a", "n", "is_best").collect():  # at most a row per A id
        counts[r["a"]], best[r["a"]] = r["n"], r["is_best"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(ids, "<u4") for ids in batch.column("same").to_pylist()]
            sums = [pa.array([int(values[ids].sum()) for ids in own], pa.int64()) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums], names=["row", "n_best", "count_sum"])

    mapped = aligned.select("row", "same").mapInArrow(add_up, "row long, n_best long, count_sum long")
    # Sums are combined before the shuffle, as the links of a row are in one task.
    others = (
        aligned.select("row", F.inline("other").alias("pair", "times")).join(pairs.select("pair", "n", "is_best"), "pair")
        .select("row", (F.col("is_best").cast("long") * F.col("times")).alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum"))
    )
    sums = mapped.unionByName(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("same", "other").join(sums, "row").drop("row")


def align_tokens(docs: DataFrame, byte_json: str, piece_model: bytes, with_groups: bool = False) -> DataFrame:
    """The alignment of each text with its scores over the whole corpus; see ``align_texts`` and ``score_alignment``."""
    same = token_pair(byte_json, piece_model).same
    aligned = materialise(align_texts(docs, byte_json, piece_model, with_groups).withColumn("row", F.monotonically_increasing_id()), "aligned")
    scored = score_alignment(aligned, count_pairs(aligned, same), same)
    return scored if with_groups else scored.drop("groups")


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in each document."""
    prepare(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_tokens(read_named(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), model)
