"""Small hand-made tables for the text operators."""

from __future__ import annotations

import random

import pytest

from tests.conftest import spark as spark

WORDS = [a + b for a in "bdfglmnprst" for b in ("a", "en", "ir", "ol", "um")]


def sentence(seed: int, n: int) -> str:
    """Repeatable invented words."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, a row without id, and columns named like results."""
    long = " ".join(sentence(i, 50) for i in range(400))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (6, long), (7, long + " end"), (None, "no id")]
    return spark.createDataFrame([(i, t, "en", 0.5, "x", 3) for i, t in rows], "doc_id long, text string, lang string, score double, secrets string, n long")
