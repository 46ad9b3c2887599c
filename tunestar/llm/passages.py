"""Remove passages that repeat earlier text, by suffix trees over groups of word suffixes.

A word's suffix starts at it and runs to the end of its document. Suffixes that meet in an internal node 20 or
more words deep in a suffix tree begin with the same passage, and every one but the first repeats it. No tree
has to hold the whole corpus: suffixes are dealt out by a prefix, so that those of one subtree come together. Most prefixes are
short: neighbouring suffixes that share an anchor, the lowest-ranked short prefix within their 20 words, travel together.
A short prefix that too many suffixes share is lengthened to all 20 words.

Suffixes are dealt out twice: first by short fingerprints, which leave out those that no other resembles, then the
rest with the words that they cover, from which the trees grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.llm.arrow import map_columns
from tunestar.llm.words import ASCII_SPACE, SAME_CASE, mix, sequences, words_of
from tunestar.session import prepare
from tunestar.sources.tables import read_named

DEPTH = 20
PREFIX_WORDS = 6
#: Text whose suffixes are compared at once, within a task's documents and within a group of prefixes.
CHUNK_BYTES = 1 << 22
#: Text that one task receives of the suffixes dealt out.
TASK_BYTES = 1 << 26
#: Suffixes with one short prefix beyond which it is lengthened.
CROWDED_PREFIX = 1 << 15
#: Suffixes of a chunk with one short prefix from which they are counted.
COUNTED_PREFIX = 1 << 6
#: Runs of suffixes handed to Spark together.
BATCH_RUNS = 1 << 16

#: Runs of suffixes: ``place`` is the start of the first and, in the lower half, their number; ``data`` their fingerprints or words.
_ROWS = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("data", pa.binary())])
_DDL = "key long, doc_id long, place long, data binary"
_FOUND = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n", pa.int64()), ("sure", pa.bool_())])
_FOUND_DDL = "doc_id long, start long, n long, sure boolean"


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run, given where runs begin."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))


def _numbers(values: pa.Array | np.ndarray) -> np.ndarray:
    """Consecutive numbers for the distinct values."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers for the distinct pairs of two columns of numbers."""
    return _numbers(left * (right.max(initial=0) + 1) + right)


def _branches(nodes: np.ndarray) -> np.ndarray:
    """Which suffixes are in a node that holds several; the others are leaves."""
    return np.bincount(nodes, minlength=1)[nodes] > 1


def _alike(prints: np.ndarray) -> np.ndarray:
    """Places whose fingerprint occurs more than once, in order."""
    order = np.argsort(prints)
    same = np.diff(prints[order]) == 0
    return np.sort(order[np.append(same, False) | np.append(False, same)] if len(order) else order)


def grow_tree(words: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The internal nodes of a suffix tree at ``depth`` words: which of the suffixes at ``at`` are below one, and its number.

    ``words`` are numbers of words. The tree grows from its root along edges of 2**k words, longest first,
    and only where several suffixes still agree.
    """
    edges = [words]  # edges[k][i] is the number of the 2**k words from i on
    while 2 << (len(edges) - 1) <= depth:
        half = 1 << (len(edges) - 1)
        edges.append(_pairs(edges[-1][:-half], edges[-1][half:]))
    inside, nodes, reached = np.arange(len(at)), np.zeros(len(at), np.int64), 0
    for k in reversed(range(len(edges))):
        if depth >> k & 1 and len(inside):
            nodes = _pairs(nodes, edges[k][at[inside] + reached])
            several = _branches(nodes)
            inside, nodes, reached = inside[several], nodes[several], reached + (1 << k)
    return inside, nodes


def _later(nodes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which suffixes reach a node that an earlier one has reached; suffixes are in order of document and start."""
    order = np.argsort(nodes, kind="stable")
    own = nodes[order]
    first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
    leader = order[np.repeat(first, np.diff(np.append(first, len(own))))]
    later = np.zeros(len(nodes), dtype=bool)
    later[order] = (doc_ids[order] != doc_ids[leader]) | (starts[order] != starts[leader])
    return later


def _lowest(ranks: np.ndarray, width: int) -> np.ndarray:
    """Minimum over each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        ranks = np.minimum(ranks[:-size], ranks[size:])
        size *= 2
    return np.minimum(ranks[: len(ranks) - width + size], ranks[width - size :]) if width > size else ranks


def _covered(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans from ``low`` to before ``high``."""
    opened, closed = (np.bincount(np.minimum(x, size), minlength=size + 1) for x in (low, high))
    return np.cumsum(opened - closed)[:-1] > 0


class _Suffixes:
    """Suffixes of at least ``depth`` words in some texts, in order of document and start.

    ``texts`` are in that order and begin at word ``begins`` of their documents. ``later`` marks suffixes whose first ``depth``
    words also begin an earlier one. With ``runs`` (text, start and length) only the suffixes in these take part.
    """

    def __init__(self, doc_ids: np.ndarray, begins: np.ndarray, texts: pa.Array | pa.ChunkedArray, depth: int, runs: tuple[np.ndarray, ...] | None = None):
        parts = list(words_of(texts, ASCII_SPACE, SAME_CASE))
        shifts = np.cumsum([0, *(len(p.text) for p in parts)])
        self.depth, self.text = depth, b"".join(p.text.tobytes() for p in parts)
        self.opens = np.concatenate([p.starts + shift for p, shift in zip(parts, shifts, strict=False)])
        self.closes = np.concatenate([p.ends + shift for p, shift in zip(parts, shifts, strict=False)])
        self.hashes = np.concatenate([p.hashes for p in parts])
        sizes = np.concatenate([np.diff(p.bounds) for p in parts])
        del parts  # and the copy of the texts that they hold
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(sizes)), sizes)
        self.at = np.flatnonzero(np.arange(len(row)) + depth <= ends[row])
        if runs:
            text, start, n = runs
            low = (ends - sizes)[text] + start
            self.at = self.at[_covered(low, low + n, len(row))[self.at]]
        row = row[self.at]
        self.doc_id, self.start = doc_ids[row], begins[row] + self.at - (ends - sizes)[row]
        self.prints = sequences(self.hashes, depth)[self.at] if len(self.at) else np.zeros(0, np.uint64)
        self.later = np.zeros(len(self.at), dtype=bool)
        # Equal words have equal fingerprints, so a suffix whose fingerprint is alone is a leaf above that depth.
        some = _alike(self.prints)
        if len(some):
            covered = _covered(self.at[some], self.at[some] + depth, len(self.hashes))
            inside, nodes = grow_tree(_numbers(self._words(np.flatnonzero(covered))), (np.cumsum(covered) - 1)[self.at[some]], depth)
            some = some[inside]
            self.later[some] = _later(nodes, self.doc_id[some], self.start[some])

    def _words(self, places: np.ndarray) -> pa.Array:
        bounds = np.stack([self.opens, self.closes], axis=1).ravel()  # words alternate with the space between them
        both = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(self.text)])
        return both.take(pa.array(2 * places))

    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, start and length of each run of repeated suffixes."""
        known = np.flatnonzero(self.later)
        first, n = _runs((np.diff(known, prepend=-2) > 1) | (np.diff(self.doc_id[known], prepend=0) != 0) | (np.diff(self.start[known], prepend=-2) != 1))
        return self.doc_id[known[first]], self.start[known[first]], n


class _Chunk(_Suffixes):
    """The suffixes of some documents. Those that repeat none of them have to be compared with other chunks: they
    form runs with a common anchor, whose ``keys`` are the anchors' fingerprints."""

    def __init__(self, table: pa.Table, depth: int):
        table = table.sort_by("doc_id")
        runs = None
        if "runs" in table.column_names:
            lists = table["runs"].combine_chunks()
            held = lists.flatten()
            runs = (np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), held.field("start").to_numpy(), held.field("n").to_numpy())
        super().__init__(table["doc_id"].to_numpy(), np.zeros(len(table), np.int64), table["text"], depth, runs)
        self.new = np.flatnonzero(~self.later)
        self.first = self.n = np.zeros(0, np.int64)
        self.keys = np.zeros(0, np.uint64)
        if len(self.new):
            at = self.at[self.new]
            prefixes = sequences(self.hashes, PREFIX_WORDS)
            place = np.uint64((1 << 28) - 1)
            lowest = _lowest((prefixes & ~place) | np.arange(len(prefixes), dtype=np.uint64), depth - PREFIX_WORDS + 1)
            anchor = (lowest[at] & place).astype(np.int64)
            self.first, self.n = _runs(np.append(True, (np.diff(anchor) != 0) | (np.diff(at) != 1)))
            self.keys = prefixes[anchor[self.first]]

    def _span(self, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of runs of suffixes begin and end in the text."""
        at = self.at[self.new[first]]
        return self.opens[at], self.closes[at + n + self.depth - 2]

    def counts(self) -> pa.RecordBatch:
        """How many suffixes share each frequent short prefix, and under no key the bytes that all runs cover."""
        keys, place = np.unique(self.keys, return_inverse=True)
        total = np.bincount(place, self.n, minlength=len(keys)).astype(np.int64)
        often = total >= COUNTED_PREFIX
        begin, end = self._span(self.first, self.n)
        return pa.RecordBatch.from_arrays(
            [pa.array([*keys[often].view(np.int64).tolist(), None], pa.int64()), pa.array([*total[often].tolist(), int((end - begin).sum())], pa.int64())],
            names=["key", "n"])

    def rows(self, crowded: np.ndarray, spelt: bool) -> Iterator[pa.RecordBatch]:
        """Repeats within the chunk, without data, and the suffixes that others must be compared with, with their words if ``spelt``."""
        doc_id, start, n = self.repeats()
        if len(n):
            yield _batch(mix(doc_id.astype(np.uint64)), doc_id, start << 32 | n, [None] * len(n))
        source = self.text if spelt else self.prints[self.new].astype("<u4").tobytes()
        full = np.isin(self.keys, crowded)
        first, n = self.first[full], self.n[full]
        each = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())  # every suffix goes by all its words
        for keys, first, n in ((self.keys[~full], self.first[~full], self.n[~full]), (self.prints[self.new[each]], each, np.ones(len(each), np.int64))):
            for low in range(0, len(first), BATCH_RUNS):
                some = slice(low, low + BATCH_RUNS)
                own = self.new[first[some]]
                begin, end = self._span(first[some], n[some]) if spelt else (4 * first[some], 4 * (first[some] + n[some]))
                data = [source[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
                yield _batch(keys[some], self.doc_id[own], self.start[own] << 32 | n[some], data)


def _batch(key: np.ndarray, doc_id: np.ndarray, place: np.ndarray, data: list) -> pa.RecordBatch:
    columns = (key.astype(np.uint64).view(np.int64), doc_id, place, data)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ROWS, strict=True)], schema=_ROWS)


def _groups(rows: pa.Table) -> Iterator[pa.Table]:
    """The rows with data in memory-sized groups of whole prefixes."""
    rows = rows.filter(pc.is_valid(rows["data"]))
    groups = 1 + rows["data"].nbytes // CHUNK_BYTES
    group = mix(rows["key"].to_numpy().view(np.uint64)) % np.uint64(groups)
    for number in range(groups):
        some = rows.filter(pa.array(group == number))
        if some.num_rows:
            yield some


def _known(rows: pa.Table, sure: bool) -> Iterator[pa.RecordBatch]:
    """Repeats found before, which have no data."""
    known = rows.filter(pc.is_null(rows["data"]))
    if known.num_rows:
        place = known["place"].to_numpy()
        yield _spans(known["doc_id"].to_numpy(), place >> 32, place & 0xFFFFFFFF, sure)


def _spans(doc_id: np.ndarray, start: np.ndarray, n: np.ndarray, sure: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(start), pa.array(n), pa.array(np.full(len(n), sure))], schema=_FOUND)


def _resembling(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes whose prefix and fingerprint others have too, and the repeats known for sure."""
    yield from _known(rows, True)
    for some in _groups(rows):
        place = some["place"].to_numpy()
        start, n = place >> 32, place & 0xFFFFFFFF
        row = np.repeat(np.arange(len(n)), n)
        prints = np.frombuffer(b"".join(v for c in some["data"].chunks for v in c.to_pylist()), "<u4")
        found = _alike(mix(some["key"].to_numpy().view(np.uint64))[row] + prints)
        first, length = _runs((np.diff(found, prepend=-2) > 1) | (np.diff(row[found], prepend=-1) != 0))
        found = found[first]
        yield _spans(some["doc_id"].to_numpy()[row[found]], (start - np.cumsum(n) + n)[row[found]] + found, length, False)


def _compare(rows: pa.Table, depth: int) -> Iterator[pa.RecordBatch]:
    """Repeats among suffixes with their words, by one tree for each group of prefixes."""
    yield from _known(rows, True)
    for some in _groups(rows):
        some = some.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        yield _spans(*_Suffixes(some["doc_id"].to_numpy(), some["place"].to_numpy() >> 32, some["data"], depth).repeats(), True)


def find_repeats(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Where documents repeat earlier text: doc_id, start and n.

    The ``depth`` words from each of the ``n`` positions from ``start`` on also begin
    earlier, in a document with a smaller id or before that position in the same one. Null
    ids and texts take no part.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                waiting.append(batch.slice(at, 1000))
                size += waiting[-1].column("text").nbytes
                if size >= CHUNK_BYTES:
                    yield _Chunk(pa.Table.from_batches(waiting), depth)
                    waiting, size = [], 0
        if waiting:
            yield _Chunk(pa.Table.from_batches(waiting), depth)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield chunk.counts()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield from chunk.rows(crowded, spelt=False)

    def resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            yield from _resembling(pa.Table.from_batches(rows))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def unsure() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = batch.filter(pc.greater(pc.list_value_length(batch.column("sure")), 0))
                if known.num_rows:
                    doc_id = np.repeat(known.column("doc_id").to_numpy(), pc.list_value_length(known.column("sure")).to_numpy())
                    held = known.column("sure").flatten()
                    ready.append(_batch(mix(doc_id.astype(np.uint64)), doc_id, held.field("start").to_numpy() << 32 | held.field("n").to_numpy(), [None] * len(doc_id)))
                yield batch.filter(pc.greater(pc.list_value_length(batch.column("runs")), 0)).select(["doc_id", "text", "runs"])

        ready: list[pa.RecordBatch] = []
        for chunk in chunks(unsure()):
            yield from chunk.rows(crowded, spelt=True)
            while ready:
                yield ready.pop()
        yield from ready

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            yield from _compare(pa.Table.from_batches(rows), depth)

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    usable = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    counted = usable.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    often = {r.key: r.n for r in counted.filter(F.col("key").isNull() | (F.col("n") > CROWDED_PREFIX)).toLocalIterator()}
    tasks = 1 + often.pop(None, 0) // TASK_BYTES
    crowded = np.array(list(often), dtype=np.int64).view(np.uint64)
    spans = usable.mapInArrow(deal, _DDL).repartition(tasks, "key").mapInArrow(resembling, _FOUND_DDL)
    run = F.struct("start", "n")
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.when(F.col("sure"), run)).alias("sure"), F.collect_list(F.when(~F.col("sure"), run)).alias("runs"))
    # Whoever joins the result to the same texts by id shares this join's shuffle of them: hence a left join.
    texts = docs.join(lists, "doc_id", "left")
    return texts.mapInArrow(spell, _DDL).repartition(tasks, "key").mapInArrow(compare, _FOUND_DDL).drop("sure")


def remove_repeats(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Each document without the words that repeat earlier text: doc_id, text, n_words, n_removed.

    Words are separated by ASCII white space. A word goes if any ``depth`` consecutive
    words around it also begin earlier in the corpus as it was given; the others are joined by single
    blanks. A null text has no words. Rows that share an id are taken for the same document and
    stay; rows without id stay as they are.
    """
    found = find_repeats(docs, depth).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("repeats"))
    added = T.StructType().add("text", "string").add("n_words", "long").add("n_removed", "long")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, totals, removed = [], [], []
        for text, repeats in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("repeats").to_pylist(), strict=True):
            words = (text or b"").split()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for r in repeats or ():
                change[min(r["start"], len(words))] += 1
                change[min(r["start"] + r["n"] + depth - 1, len(words))] -= 1
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            texts.append(b" ".join(words if len(kept) == len(words) else [words[i] for i in kept]))
            totals.append(len(words))
            removed.append(len(words) - len(kept))
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]

    joined = docs.select(F.col("doc_id").cast("long"), "text").join(found, "doc_id", "left")
    return map_columns(joined, added, cut, keep=["doc_id"])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words that occur earlier are removed, as a digest."""
    prepare(spark)
    return remove_repeats(read_named(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
