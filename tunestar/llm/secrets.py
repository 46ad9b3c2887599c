"""Find credentials in texts: known forms, and random-looking strings by their entropy."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tunestar.llm.arrow import map_columns
from tunestar.session import prepare
from tunestar.sources.tables import read_named

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Strings that may hold a secret; every hexadecimal run of 32 lies within one.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

#: Characters that may join a secret to its neighbours.
JOINTS = "-_/=+"

WINDOW = 20
#: Bits per character that a window must exceed, by the characters the string is made of.
HEX_BITS = 3.0
BASE64_BITS = 3.7
#: A word within a string of letters: capitals start words, and few words are shorter than three letters.
WORD = (
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+[a-z]*+|(?:An|As|At|By|Do|Go|Id|If|In|Is|It|My|No|Of|On|Or|To|Up|Us|We)"
    r"|(?<![A-Za-z])(?:[A-Za-z]{1,3}+(?![A-Za-z])|[a-z](?=[A-Z])))"
)
#: Strings that look random but are none: words, possibly joined, plain numbers and placeholders. No word has seven consonants in a row.
ALLOWED = (
    r"[0-9+=_-]+",
    rf"(?!(?i:.*[bcdfghjklmnpqrstvwxz]{{7}}))(?:{WORD}[-_/=+]*+)++[0-9]{{0,4}}",
    r"(?i:.*(?:example|placeholder|changeme|dummy|xxxx|0123456789|abcdefgh).*)",
)


class Span(NamedTuple):
    """A finding in code points; ``end`` is exclusive."""

    start: int
    kind: int
    end: int


class _Place:
    """How far a text's spans of one kind, which are in order, lie behind the strings looked at."""

    def __init__(self) -> None:
        self.first = 0

    def overlapping(self, spans: list[Span], start: int, end: int) -> Iterator[Span]:
        """The spans that overlap ``start`` to ``end``; later calls have a later start."""
        while self.first < len(spans) and spans[self.first].end <= start:
            self.first += 1
        at = self.first
        while at < len(spans) and spans[at].start < end:
            yield spans[at]
            at += 1


def highest_entropy(value: str, window: int = WINDOW) -> float:
    """Largest Shannon entropy, in bits per character, of any ``window`` consecutive characters.

    Each step changes two counts, so the sum of n * log2(n) is updated, not computed anew.
    """
    size = min(window, len(value))
    if not size:
        return 0.0
    weight = [0.0] + [n * math.log2(n) for n in range(1, size + 1)]
    counts = Counter(value[:size])
    total = lowest = sum(weight[n] for n in counts.values())
    for gone, new in zip(value, value[size:], strict=False):
        total -= weight[counts[gone]] - weight[counts[gone] - 1]
        counts[gone] -= 1
        total += weight[counts[new] + 1] - weight[counts[new]]
        counts[new] += 1
        lowest = min(lowest, total)
    return math.log2(size) - lowest / size


def _uncovered(text: str, start: int, end: int, spans: list[Span]) -> list[tuple[int, int]]:
    """The parts of ``text[start:end]`` outside all spans, which overlap it, each without the character that joins it to one."""
    parts, at = [], start
    for span in sorted(spans):
        if at < span.start:
            parts.append((at, span.start - (text[span.start - 1] in JOINTS)))
        if at < span.end:
            at = span.end + (span.end < end and text[span.end] in JOINTS)
    return [*parts, (at, end)] if at < end else parts


def find_secrets(text: str | None, allowed: re.Pattern = re.compile("|".join(ALLOWED))) -> list[Span]:
    """All findings in a text, by start and kind.

    Known forms: a value of 8 or more characters assigned to a telling name, an
    access key of 16 or more, 32 or more hexadecimal digits. Other strings of 20 or more
    characters count when a window of them has high entropy, unless ``allowed``
    matches them whole. Known forms inside such a string are cut out, and what is
    left on either side of them is judged as strings of their own.
    """
    if not text:
        return []
    assigned: list[Span] = []
    lowered = text.encode("utf-8", "surrogatepass").lower()
    if any(word in lowered for word in KEYWORDS):
        assigned = [Span(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 8]
    keys = [Span(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    spans = assigned + keys
    known = [(assigned, _Place()), (keys, _Place())]
    for run in CANDIDATE.finditer(text):
        value, at = run[0], run.start()
        hex_runs = [Span(at + m.start(), 2, at + m.end()) for m in HEX_RUN.finditer(value)]
        spans += hex_runs
        inside = hex_runs + [s for found, place in known for s in place.overlapping(found, at, run.end())]
        for start, end in _uncovered(text, at, run.end(), inside):
            part = text[start:end]
            if len(part) < WINDOW or allowed.fullmatch(part) or allowed.fullmatch(part.lstrip(JOINTS)):
                continue
            if highest_entropy(part) > (HEX_BITS if re.fullmatch("[0-9a-fA-F]+", part) else BASE64_BITS):
                spans.append(Span(start, 3, end))
    return sorted(spans)


def span_list(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) per row, empty for null and clean texts."""
    pattern = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")
    item = T.StructType().add("kind", "string").add("start", "long").add("end", "long")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [
            [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in find_secrets(text, pattern)]
            for text in batch.column("text").to_pylist()
        ]
        return [pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return map_columns(docs, T.StructType().add("secrets", T.ArrayType(item)), compute)


def redact(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every finding replaced by ``mask``; findings that overlap are replaced as one."""
    if not text:
        return text
    parts, at = [], 0
    for span in find_secrets(text):
        if span.start >= at:
            parts += [text[at : span.start], mask]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with findings masked in ``text``; other columns and all rows stay."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([redact(text) for text in batch.column("text").to_pylist()], pa.string())]

    return map_columns(docs, T.StructType().add("text", "string"), compute).select(docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings in every document: counts of the known forms, and where all findings lie.

    ``base_sha256`` is the digest of the known forms' spans, for comparing runs.
    """
    prepare(spark)
    added = T.StructType()
    for name, kind in (("n_assign", "long"), ("n_access", "long"), ("n_hex", "long"), ("base_sha256", "string"), ("spans", "string")):
        added.add(name, kind)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [find_secrets(text) for text in batch.column("text").to_pylist()]
        base = [[s for s in spans if s.kind < 3] for spans in found]
        counts = [pa.array([sum(s.kind == kind for s in spans) for spans in base], pa.int64()) for kind in range(3)]
        digests = [hashlib.sha256(span_list(spans).encode()).hexdigest() for spans in base]
        return [*counts, pa.array(digests, pa.string()), pa.array([span_list(s) for s in found], pa.string())]

    docs = read_named(spark, tables_dir, "documents").select("doc_id", "text")
    return map_columns(docs, added, compute, keep=["doc_id"])
