"""Alignment, mixing and resampling against plain-Python versions on small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.conftest import sentence
from tunestar.llm import alignment, mixing, resampling
from tunestar.llm.tokens import vocabulary

TEXTS = [None, "", " ", "a", "naïve façade", "日本語。 です, ok", "x▁y", "<|endoftext|> a", "tabs\tand\n\nlines  ", "\x00\x7f", "ﬁ Ａ", sentence(1, 300), sentence(1, 300), "Plain words of English, again and again."]


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def plain_alignment(texts):
    """Groups and links of every text, token by token."""
    a, b = Tokenizer.from_str(vocabulary("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_proto=model())
    a.encode_special_tokens = True
    codes = alignment.byte_of_character()
    documents = []
    for text in texts:
        sides = []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids
            sides.append([(i, bytes(codes[c] for c in a.id_to_token(i))) for i in ids])
            ids = b.encode(text)
            sides.append([(i, bytes([int(b.IdToPiece(i)[3:5], 16)]) if b.IsByte(i) else b.IdToPiece(i).replace("▁", " ").encode()) for i in ids])
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            documents.append(None)
            continue
        spans = []
        for side in sides:
            at, own = 0, []
            for i, t in side:
                own.append((i, at, at + len(t)))
                at += len(t)
            spans.append(own)
        links = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
        common = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, low = [], 0
        for high in common:
            groups.append("|".join(",".join(str(i) for i, s, e in side if low < e <= high) for side in spans))
            low = high
        documents.append((len(spans[0]), len(spans[1]), groups, links))
    return documents


@pytest.mark.parametrize("slice_bytes", [1, 1 << 20])
def test_alignment_matches_a_plain_version(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(alignment, "SLICE_BYTES", slice_bytes)
    want = plain_alignment(TEXTS)
    counts = collections.Counter(link for d in want if d for link in d[3])
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int")
    got = {r.doc_id: r for r in alignment.align_tokens(docs, vocabulary("byte_bpe_50k.json"), model(), with_groups=True).collect()}
    assert len(got) == len(TEXTS) and sum(d is None for d in want) > 2
    for i, document in enumerate(want):
        n_a, n_b, groups, links = document or (0, 0, [], [])
        text = ";".join(groups)
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links, got[i].groups) == (n_a, n_b, len(groups), len(links), text), TEXTS[i]
        assert got[i].groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert got[i].count_sum == sum(counts[link] for link in links)
        assert got[i].n_best == sum(counts[link] == best[link[1]] for link in links)


def test_new_operators_on_empty_and_odd_tables(spark, odd_docs):
    odd = odd_docs.withColumnRenamed("lang", "source").withColumnRenamed("n", "rank")
    for docs in (odd, odd.limit(0)):
        for result in (
            alignment.align_tokens(docs, vocabulary("byte_bpe_50k.json"), model()),
            mixing.mix_sources(docs, mixing.cycled_weights(docs)),
            resampling.resample(docs, docs),
        ):
            assert result.count() == docs.count() and len(set(result.columns)) == len(result.columns)


def test_targets_are_shared_out_until_none_is_too_high(spark):
    rows = [("a", 100, 5), ("b", 10, 9), ("c", 50, 1), (None, 0, 2), ("d", 7, None), ("e", 300, 1)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long, weight int")).collect()}
    total, fixed = float(sum(r[1] for r in rows)), {}
    while True:
        weight = sum(w or 0 for s, _, w in rows if s not in fixed)
        level = (total - sum(fixed.values())) / weight
        high = {s: 3.0 * n for s, n, w in rows if s not in fixed and level * (w or 0) > 3 * n}
        if not high:
            break
        fixed |= high
    assert got == pytest.approx({s: fixed.get(s, level * (w or 0)) for s, _, w in rows})
    assert fixed


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "abcde"[i % 7 % 5] if i % 11 else None, sentence(i, 900 if i == 40 else i % 90)) for i in range(700)]
    docs = spark.createDataFrame([*rows, rows[5], rows[5]], "doc_id long, source string, text string")
    mix = mixing.mix_sources(docs, mixing.cycled_weights(docs)).collect()
    by_source = collections.defaultdict(list)
    for r in mix:
        by_source[r.source].append(r)
        assert r.taken == r.copies * r.size and r.copies <= 3
    assert len(mix) == 702 and len(by_source) == 6
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(sum(r.size for r in mix))
    for own in by_source.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) < 0.01 * own[0].target
        assert len({r.copies for r in own if r.size}) <= 2
    again = mixing.mix_sources(docs.repartition(3), mixing.cycled_weights(docs)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, mix), key=str)


def plain_scores(texts, target, longest, percent):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (collections.Counter(b for text in side for b in features(text)) for side in (texts, target))
    big_s, big_t = sum(s.values()), sum(t.values())
    rows = []
    for i, text in enumerate(texts):
        own = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000)))) for b in own) // max(1, len(own))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return rows


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (2, 45), (1, 0), (1, 100)])
def test_resampling_matches_a_plain_version(spark, longest, percent):
    texts = [None, "", "É A-b9_c" * 12, *(sentence(i % 150, 5 + i % 60).title() for i in range(400))]
    target = [sentence(i, 30) for i in range(20)] + [None]
    docs, wanted = (spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (texts, target))
    got = resampling.resample(docs.repartition(5), wanted, percent=percent, longest=longest).orderBy("doc_id").collect()
    assert [list(r) for r in got] == plain_scores(texts, target, longest, percent)


def test_radix_ranks_over_many_digits_and_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_ROWS", 7)
    monkeypatch.setattr(resampling, "DIGIT_BITS", 5)
    rows = [(i * i % 13, (i * 7919) % 1000 + (i % 3 << 40)) for i in range(500)] + [(3, 5)] * 40
    got = resampling.radix_ranks(spark.createDataFrame(rows, "a long, b long"), ["a", "b"]).orderBy("rank").collect()
    assert [(r.a, r.b) for r in got] == sorted(rows) and [r.rank for r in got] == list(range(1, len(rows) + 1))
