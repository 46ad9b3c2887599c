"""Language identification with hyperdimensional profiles.

Every letter owns a random vector of +1 and -1. A letter trigram is the product
of its letters' vectors, each rotated by its place; a text is the sum of its
trigrams' vectors, and a language's prototype the sum over sample texts. A text
gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.llm.arrow import map_columns
from tunestar.session import prepare
from tunestar.sources.tables import read_named

#: For texts without letters.
UNKNOWN = "und"
#: Tasks that add up the vectors of the labelled sample; each returns a vector per language.
LEARNING_TASKS = 8
#: For texts with letters when no language was learned.
UNLEARNED = "mis"
DIMENSIONS = 1024
#: Expected rows per language that the prototypes are learned from.
SAMPLE_PER_LANGUAGE = 2000
#: Letters share this many random vectors; all Latin letters differ.
LETTERS = 1 << 10
GROUP_CHARS = 1 << 20


@cache
def _letter_slots() -> np.ndarray:
    """Slot of every code point: 0 for what is no letter."""
    return np.array([1 + c % (LETTERS - 1) if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.int32)


@cache
def _letter_vectors(dimensions: int) -> tuple[np.ndarray, ...]:
    """The vectors of all slots, rotated for the first, second and third place of a trigram."""
    base = np.random.default_rng(1729).choice(np.array([-1, 1], dtype=np.int8), (LETTERS, dimensions))
    return tuple(np.roll(base, turn, axis=1) for turn in (2, 1, 0))


def _trigrams(text: str) -> np.ndarray:
    """Codes of the letter trigrams of a text; runs without letters count as one blank, as do both ends."""
    slots = _letter_slots()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    slots = slots[np.flatnonzero((slots > 0) | np.append(True, slots[:-1] > 0))]
    return (slots[:-2] * LETTERS + slots[1:-1]) * LETTERS + slots[2:]


def text_vectors(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """One row per text: the sum of its trigrams' vectors; zero for a text without letters."""
    codes = [_trigrams(t) if t else np.zeros(0, dtype=np.int32) for t in texts]
    used, place = np.unique(np.concatenate(codes), return_inverse=True)
    first, second, third = _letter_vectors(dimensions)
    vectors = np.zeros((len(texts), dimensions), dtype=np.float32)
    row = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    for at in range(0, len(used), 8192):  # bounds memory for texts in many scripts
        some = used[at : at + 8192]
        grams = first[some // LETTERS**2] * second[some // LETTERS % LETTERS] * third[some % LETTERS]
        own = (place >= at) & (place < at + 8192)
        counts = np.bincount(row[own] * len(some) + place[own] - at, minlength=len(texts) * len(some))
        vectors += counts.reshape(len(texts), len(some)).astype(np.float32) @ grams.astype(np.float32)
    return vectors


def _groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts of a bounded number of characters and rows together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= GROUP_CHARS or len(group) >= 512:
            yield group
            group, size = [], 0
    if group:
        yield group


def learn_prototypes(
    labelled: DataFrame, dimensions: int = DIMENSIONS, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> dict[str, np.ndarray]:
    """A unit vector per language from ``labelled`` (doc_id, text, lang).

    Learns from about ``sample_per_language`` rows of each language (all, if it
    has fewer), picked by the hash of their id, so the choice is repeatable.
    Rows without id, language or letters teach nothing.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) / float(1 << 30)
    picked = F.lit(False)
    for lang, rows in usable.groupBy("lang").count().toLocalIterator():
        picked = picked | ((F.col("lang") == lang) & (place < sample_per_language / rows))
    # The sample is small, however many partitions the documents have.
    sample = usable.filter(picked).select("lang", "text").repartition(LEARNING_TASKS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = batch.to_pydict()
            at = 0
            for group in _groups(rows["text"]):
                vectors = text_vectors(group, dimensions).astype(np.float64)
                vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
                for lang, vector in zip(rows["lang"][at : at + len(group)], vectors, strict=True):
                    totals[lang] = totals.get(lang, 0) + vector
                at += len(group)
        if totals:
            yield pa.RecordBatch.from_pydict({"lang": list(totals), "total": [v.tolist() for v in totals.values()]})

    prototypes: dict[str, np.ndarray] = {}
    for lang, total in sample.mapInArrow(sums, "lang string, total array<double>").collect():
        prototypes[lang] = prototypes.get(lang, 0) + np.array(total)
    return {k: v / n for k, v in sorted(prototypes.items()) if (n := np.linalg.norm(v)) > 0}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, computed from each whole ``text`` alone.

    ``score`` is the cosine with the best prototype, 0 where it is negative.
    Texts that are null or have no letter get ``und`` and 0. When no language was
    learned, all others get ``mis`` and 0. Ties go to the first language by name.
    Columns of those two names are replaced; the others stay, or those in ``keep``.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32)
    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        found: list[str] = []
        scores: list[float] = []
        for group in _groups(batch.column("text").to_pylist()):
            vectors = text_vectors(group, matrix.shape[1] if names else DIMENSIONS)
            norms = np.linalg.norm(vectors, axis=1)
            lettered = norms > 0
            cosines = vectors @ matrix.T / np.maximum(norms, 1e-9)[:, None] if names else np.zeros((len(group), 1))
            best = cosines.argmax(axis=1)
            found += [(names[i] if names else UNLEARNED) if ok else UNKNOWN for i, ok in zip(best, lettered, strict=True)]
            scores += np.where(lettered, cosines.max(axis=1).clip(0, 1), 0).astype(float).tolist()
        return [pa.array(found, pa.string()), pa.array(scores, pa.float64())]

    return map_columns(docs, T.StructType().add("lang_pred", "string").add("score", "double"), predict, keep)


def held_out(doc_id: F.Column) -> F.Column:
    """The fifth of the documents that teaches nothing and measures accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; four fifths of the labelled ones teach the prototypes."""
    prepare(spark)
    docs = read_named(spark, tables_dir, "documents")
    prototypes = learn_prototypes(docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "text"), prototypes, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
