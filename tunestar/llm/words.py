"""Fingerprints of words and word sequences for whole Arrow batches at once.

A word's fingerprint is the sum of its bytes times powers of an odd number,
modulo 2**64. Sums over any span come from one running sum, so a batch of texts
needs a handful of numpy passes and no Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1B54A32D192ED03
#: Text bytes hashed together; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 21
#: Bytes under one running sum, which takes 8 bytes for each.
PIECE_BYTES = 1 << 16

ASCII_SPACE = np.zeros(256, dtype=bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits; bytes of other characters belong to words.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, dtype=np.uint64))])
                for b in (self.base, self.inverse)
            )
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = Powers(BYTE_BASE), Powers(WORD_BASE)


@dataclass
class Words:
    """The words of consecutive rows: row ``first + i`` has ``hashes[bounds[i]:bounds[i + 1]]``.

    Word ``j`` is ``text[starts[j]:ends[j]]``, ``text`` being the bytes of all these rows.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def rows(self) -> Iterator[tuple[int, np.ndarray]]:
        for i in range(len(self.bounds) - 1):
            yield self.first + i, self.hashes[self.bounds[i] : self.bounds[i + 1]]


def words_of(texts: pa.Array, separator: np.ndarray = NOT_WORD, fold: np.ndarray = LOWER_CASE) -> Iterator[Words]:
    """Word fingerprints of a string column, a few megabytes of text at a time; null has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        text = data[offsets[row] : offsets[last]]
        bounds, hashes, starts, ends = _hash_words(text, offsets[row : last + 1] - offsets[row], separator, fold)
        yield Words(row, bounds, hashes, text, starts, ends)
        row = last


def _hash_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, fold: np.ndarray) -> tuple[np.ndarray, ...]:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separator[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    change = inside[1:] != inside[:-1]
    starts = np.flatnonzero(inside[1:] & (change | cut))
    ends = np.flatnonzero(inside[:-1] & (change | cut))
    hashes = np.empty(len(starts), dtype=np.uint64)
    marks = np.searchsorted(starts, np.arange(0, len(data) + PIECE_BYTES, PIECE_BYTES))
    for first, last in zip(marks, marks[1:], strict=False):
        if first < last:
            begin, end = starts[first], ends[last - 1]
            up, down = _BYTES.to(end - begin + 1)
            total = np.zeros(end - begin + 1, dtype=np.uint64)
            np.cumsum((fold[data[begin:end]].astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
            at = starts[first:last] - begin
            hashes[first:last] = (total[ends[first:last] - begin] - total[at]) * down[at]
    return np.searchsorted(starts, offsets), mix(hashes), starts, ends


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of the ``length`` words from each position; the last positions have none."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    up, down = _WORDS.to(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:-1], out=total[1:])
    return mix((total[length:] - total[:-length]) * down[: len(hashes) - length + 1])
