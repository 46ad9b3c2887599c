"""Word fingerprints do not depend on where a word stands."""

import numpy as np
import pyarrow as pa

from tunestar.llm.words import PIECE_BYTES, words_of


def test_words_hash_alike_wherever_they_stand():
    words = [f"w{i % 997}" for i in range(40_000)] + ["x" * (3 * PIECE_BYTES), "Naïve", "w5"]
    distinct = sorted(set(words))
    alone = {w: h for part in words_of(pa.array(distinct)) for w, h in zip(distinct, part.hashes, strict=True)}
    assert len(set(alone.values())) == len(distinct)
    (together,) = words_of(pa.array([None, ", ".join(words), ""]))
    assert together.bounds.tolist() == [0, 0, len(words), len(words)]
    assert np.array_equal(together.hashes, np.array([alone[w] for w in words]))
