"""Pack documents into training sequences of fixed length by order-preserving dynamic programming."""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.tokens import encoder, vocabulary
from tunestar.session import prepare
from tunestar.sources.tables import read_named

SEQUENCE_TOKENS = 4096
#: What a cut costs, in tokens of padding: nothing between documents, little between sentences, more within one.
SENTENCE_CUT = 4
FORCED_CUT = 16
#: Tokens planned together; what does not fill the last sequence moves on to the next plan.
PLAN_TOKENS = 1 << 19

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


def choose_cuts(positions: list[int], penalties: list[int], length: int = SEQUENCE_TOKENS, more: bool = False) -> list[int]:
    """Positions at which to cut, so that padding plus penalties are smallest.

    The last position is the last cut, unless ``more`` follows: then it is the cheapest of those
    within ``length`` of the end, and what lies behind it is left for the next plan.

    Windows lie between neighbouring cuts, hold at most ``length`` tokens and are padded
    to it. The cost of reaching a position is its penalty and the smallest, over
    all earlier ones within ``length``, of cost plus padding; a queue whose costs only
    rise keeps that minimum at its head, so each position is looked at once.
    ``positions`` start at 0 and are never more than ``length`` apart.
    """
    value = [0]  # cost of a position plus the position itself; its smallest in reach is the best predecessor
    before = [0]
    queue = deque([0])
    for j in range(1, len(positions)):
        here = positions[j]
        while here - positions[queue[0]] > length:
            queue.popleft()
        best = queue[0]
        before.append(best)
        value.append(value[best] + length + penalties[j])
        while queue and value[queue[-1]] >= value[j]:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(positions) - 1
    if more and positions[-1] > length:
        j = min((i for i in range(1, len(positions)) if positions[-1] - positions[i] < length), key=lambda i: value[i] - positions[i])
    while j:
        cuts.append(positions[j])
        j = before[j]
    return cuts[::-1]


def sentence_ends(vocabulary_json: str) -> np.ndarray:
    """Which ids end a sentence."""
    vocab = json.loads(vocabulary_json)["model"]["vocab"]
    ends = np.zeros(max(vocab.values()) + 1, dtype=bool)
    ends[[i for token, i in vocab.items() if token.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
    return ends


def _boundaries(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """Where the ids may be cut, and at what penalty. Sentences of over ``length`` / 32 ids may be cut inside."""
    known = np.minimum(ids, len(ends) - 1)
    kind = np.zeros(len(ids) + 1, dtype=np.int64) - 1
    kind[1:][ends[known]] = SENTENCE_CUT
    kind[doc_ends] = 0
    kind[0] = 0
    at = np.flatnonzero(kind >= 0)
    step = max(1, length // 64)
    for i in np.flatnonzero(np.diff(at) > 2 * step):
        kind[at[i] + step : at[i + 1] : step] = FORCED_CUT
    at = np.flatnonzero(kind >= 0)
    return at.tolist(), kind[at].tolist()


def pack_documents(
    docs: DataFrame, vocabulary_json: str, end_id: int, length: int = SEQUENCE_TOKENS, with_ids: bool = True
) -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``length`` tokens, in the order of ``docs``.

    Each text's ids and ``end_id`` after them go into exactly one place. One row per
    piece: doc_id, start and length within the document, ids_crc32, doc_tokens, sequence_id, offset
    within the sequence, and the ids themselves (32-bit little-endian) if asked for. Every partition is packed on its
    own, so only its last sequence may be short. Null texts count as empty, and repeated rows are packed as often as they occur.
    """
    ends = sentence_ends(vocabulary_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []  # doc_id, ids already placed, all its ids, ids to place

        def place(last: bool) -> pa.RecordBatch:
            nonlocal sequence
            ids = np.concatenate([w[3] for w in waiting])
            doc_ends = np.cumsum([len(w[3]) for w in waiting])
            cuts = choose_cuts(*_boundaries(ids, doc_ends, ends, length), length, more=not last)
            rows, begun, at = [], 0, 0
            left: list[tuple[int | None, int, int, np.ndarray]] = []
            cut = iter(cuts)
            upto = next(cut)
            for doc_id, start, total, own in waiting:
                taken = 0
                while taken < len(own):
                    if at == upto:
                        sequence, begun, upto = sequence + 1, at, next(cut, -1)
                    if upto < 0:
                        left.append((doc_id, start + taken, total, own[taken:]))
                        break
                    size = min(len(own) - taken, upto - at)
                    piece = own[taken : taken + size].astype("<u4").tobytes()
                    rows.append((doc_id, start + taken, size, zlib.crc32(piece), total, sequence, at - begun, piece if with_ids else None))
                    taken, at = taken + size, at + size
            if at == upto:
                sequence += 1
            waiting[:] = left
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECES, strict=True)], schema=_PIECES)

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(vocabulary_json).encode(t.as_py() for t in batch.column("text")), strict=True):
                waiting.append((doc_id, 0, len(ids) + 1, np.append(ids, np.uint32(end_id))))
                size += len(ids) + 1
                if size >= PLAN_TOKENS:
                    yield place(last=False)
                    size = sum(len(w[3]) for w in waiting)
        if waiting:
            yield place(last=True)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema)
    return pieces if with_ids else pieces.drop("ids")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    prepare(spark)
    return pack_documents(read_named(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=2, with_ids=False)
