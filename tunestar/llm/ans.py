"""Range asymmetric numeral system over interleaved lanes, with one static table for all blocks.

Symbol i of a block belongs to lane i modulo the number of lanes; all lanes share
one stream of 32-bit words. The states of all lanes are saved at fixed steps, so a
block can be decoded from any of these checkpoints.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PRECISION = 20
SLOTS = 1 << PRECISION
LANES = 2048
#: Steps between two checkpoints; each step codes one symbol per lane.
CHECKPOINT = 256
_LOW = np.uint64(0xFFFFFFFF)
_WORD, _BITS = np.uint64(32), np.uint64(PRECISION)


class Table:
    """Shares of the ``SLOTS`` slots by symbol, at least one for each symbol that occurs."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, dtype=np.float64)
        seen = counts > 0
        if seen.sum() >= SLOTS:
            raise ValueError(f"more than {SLOTS - 1} different symbols")
        spare = SLOTS - 1 - int(seen.sum())  # one slot stays free, so that a lone symbol's share fits too
        share = np.where(seen, 1 + np.floor(counts / max(counts.sum(), 1) * spare), 0).astype(np.uint64)
        self.share = share
        self.first = np.concatenate([np.zeros(1, np.uint64), np.cumsum(share)])[:-1]
        self.symbol = np.zeros(SLOTS, dtype=np.uint32)
        self.symbol[: int(share.sum())] = np.repeat(np.arange(len(share), dtype=np.uint32), share.astype(np.int64))


@dataclass
class Block:
    """An encoded run of symbols. Checkpoint c holds lane states, a word position and a checksum."""

    n: int
    lanes: int
    words: bytes
    states: bytes
    positions: bytes
    checksums: bytes


def encode(symbols: np.ndarray, table: Table) -> Block:
    lanes = max(1, min(LANES, len(symbols) // 32))
    steps = -(-len(symbols) // lanes)
    state = np.full(lanes, 1 << 32, dtype=np.uint64)
    words: list[np.ndarray] = []
    states, emitted, total = [], [], 0
    for step in range(steps - 1, -1, -1):
        now = symbols[step * lanes : (step + 1) * lanes]
        x, share = state[: len(now)], table.share[now]
        full = x >= share << np.uint64(64 - PRECISION)  # would leave 64 bits once the symbol is added
        words.append((x[full] & _LOW).astype(np.uint32))
        total += len(words[-1])
        x = np.where(full, x >> _WORD, x)
        state[: len(now)] = ((x // share) << _BITS) + x % share + table.first[now]
        if step % CHECKPOINT == 0:
            states.append(state.copy())
            emitted.append(total)
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    positions = np.array([total - e for e in emitted[::-1]], dtype=np.int64)
    size = lanes * CHECKPOINT
    sums = [zlib.crc32(symbols[at : at + size].astype("<u4").tobytes()) for at in range(0, len(symbols), size)]
    return Block(
        len(symbols), lanes, stream.astype("<u4").tobytes(), b"".join(s.astype("<u8").tobytes() for s in states[::-1]),
        positions.astype("<i8").tobytes(), np.array(sums, dtype="<u4").tobytes(),
    )


def decode_from(block: Block, table: Table, checkpoint: int) -> np.ndarray:
    """The symbols from one checkpoint to the next; ValueError if their checksum differs."""
    words = np.frombuffer(block.words, "<u4")
    state = np.frombuffer(block.states, "<u8").reshape(-1, block.lanes)[checkpoint].copy()
    at = int(np.frombuffer(block.positions, "<i8")[checkpoint])
    start = checkpoint * CHECKPOINT * block.lanes
    out = np.empty(min(block.n - start, CHECKPOINT * block.lanes), dtype=np.uint32)
    for step in range(0, len(out), block.lanes):
        x = state[: min(block.lanes, len(out) - step)]
        slot = x & np.uint64(SLOTS - 1)
        now = table.symbol[slot]
        x = table.share[now] * (x >> _BITS) + slot - table.first[now]
        short = np.flatnonzero(x < np.uint64(1 << 32))
        x[short] = (x[short] << _WORD) | words[at : at + len(short)]
        at += len(short)
        state[: len(x)] = x
        out[step : step + len(x)] = now
    if zlib.crc32(out.astype("<u4").tobytes()) != np.frombuffer(block.checksums, "<u4")[checkpoint]:
        raise ValueError(f"checksum of checkpoint {checkpoint} differs")
    return out


def decode(block: Block, table: Table) -> Iterator[np.ndarray]:
    for checkpoint in range(len(block.positions) // 8):
        yield decode_from(block, table, checkpoint)
