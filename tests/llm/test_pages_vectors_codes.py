"""Page text, nearest neighbours and the entropy coder on small made-up inputs."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest

from tunestar.llm import ans, pages
from tunestar.llm.neighbours import nearest_neighbours
from tunestar.llm.secrets import highest_entropy


def test_article_without_furniture(spark):
    html = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><li>Menu</nav><div class="cookie-notice">Accept?</div>
    <article><h1>Head &amp; line</h1><p>One  two<br>three<p>Last<div class="ad">Buy</div><section id="comments"><p>First!</p></section></article>
    <p>outside<footer>f</footer></body></html>"""
    assert pages.extract_text(html) == "Head & line\nOne two three\nLast"
    assert pages.extract_text("<body><header>Site</header><p>Only text</p><aside>x</aside>") == "Only text"
    table = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "", "b"), (3, "<p>", "c")], "page_id long, html string, text string")
    assert [(r.text, r.n_chars) for r in pages.extract_pages(table).collect()] == [("", 0)] * 4


LONG = "A sentence that is long enough to be a part of the text of a page, and then some more words."


@pytest.mark.parametrize("page", [
    '<div class="layout no-sidebar"><article><p>{0}</article></div>',
    '<article class="post tag-social"><p>{0}</article>',
    '<div class="sidebar"><p>{0}</div>',
    '<form><div>Menu</div><article><p>{0}</article></form>',
    '<div><div>Home</div><div>News</div><div>About us</div></div><div><p>{0}</p></div><div><div>All rights</div></div>',
    '<ul><li><a href="/a">A link with a long name</a><li><a href="/b">Another link with a long name</a></ul><p>{0}</p>',
])
def test_text_is_told_from_furniture(page):
    assert pages.extract_text(f"<body>{page.format(LONG)}</body>") == LONG


@pytest.mark.parametrize("name", ["sidebar-left", "comment-list", "ad-slot", "newsletter-signup", "main-nav"])
def test_blocks_with_longer_names_go(name):
    block = f'<div class="{name}"><p>{LONG[::-1]}</p></div>'
    text = f"<p>{LONG}</p><p>{LONG}</p>"
    assert pages.extract_text(f"<article>{text}{block}</article>") == f"{LONG}\n{LONG}"
    assert pages.extract_text(f'{text}{block}<div id="cookie-banner-wrap">{LONG}</div>') == f"{LONG}\n{LONG}"


def test_comments_marked_as_articles_go():
    comment = f"<p>{LONG[::-1]}</p>" * 3
    for page in ('<article><p>{0}</article><section id="comments"><article>{1}</article></section>',
                 '<article><p>{0}</article><article class="comment">{1}</article>',
                 '<article><p>{0}<div class="comment-list"><article>{1}</article></div></article>'):
        assert pages.extract_text(page.format(LONG, comment)) == LONG
    code = 'x = 1 <span class="comment"># one</span>'
    assert pages.extract_text(f"<article><p>{LONG}</p><pre>{code}</pre></article>") == f"{LONG}\nx = 1 # one"


def test_open_elements_are_not_visited_again():
    start = time.process_time()
    assert pages.extract_text(f"<article><p>{LONG}</article>" + '<div class="ad"><p>Buy' * 20_000 + "</p>" * 20_000).startswith(LONG)
    assert time.process_time() - start < 5


def test_every_dense_stretch_is_kept():
    assert pages.extract_text(f"<article>{LONG}</article><p>x</p><article>Short one</article>") == f"{LONG}\nShort one"
    verse = ["Oh", "so", "it", "is", *[LONG] * 3, "a", "b", "c", "d"]
    assert pages.extract_text(f"<article><p>{'<p>'.join(verse)}</article>").split("\n") == verse
    for tag in ("main", "div"):
        assert pages.extract_text(f"<{tag}><p>{LONG}</p><p>End.</p></{tag}>") == f"{LONG}\nEnd."
    menu = "".join(f'<li><a href="/{i}">Page number {i}</a></li>' for i in range(6))
    assert pages.extract_text(f"<p>{LONG}</p><ul>{menu}</ul><p>{LONG}</p>") == f"{LONG}\n{LONG}"


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 8)).round(1)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [math.nan] * 8), (903, [None] * 8), (904, [math.inf] * 8), (905, [1.0, 2.0]), (None, [1.0] * 8), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table.filter("vec_id % 50 = 0 OR vec_id > 900"), table, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 300, 50))
    for query, found in got.items():
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(300), far)) if i != query][:5]
        assert [v for v, _ in found] == order and np.allclose([s for _, s in found], far[order], atol=1e-12)


def test_neighbours_of_very_large_components(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 30)] + [(100, [1e160, 1.0]), (101, [1.5e300, -1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table.filter("vec_id IN (3, 100)"), table, k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [
        (3, 2, 1.0), (3, 4, 1.0), (3, 1, 2.0), *((100, i, math.inf) for i in (1, 2, 3))]


@pytest.mark.parametrize("size", [0, 1, 31, 5000, ans.LANES * ans.CHECKPOINT + 77])
def test_entropy_coder_round_trip(size):
    symbols = np.minimum(np.random.default_rng(size).pareto(1, size) * 9, 40_000).astype(np.uint32)
    table = ans.Table(np.bincount(symbols, minlength=5))
    block = ans.encode(symbols, table)
    parts = list(ans.decode(block, table))
    assert np.array_equal(np.concatenate([symbols[:0], *parts]), symbols)
    if size > 5000:
        assert np.array_equal(ans.decode_from(block, table, 1), parts[1])
        block.checksums = bytes(len(block.checksums))
        with pytest.raises(ValueError, match="checksum"):
            ans.decode_from(block, table, 0)


def test_window_entropy_matches_direct_count():
    value = "aaaabbbbccccabcdefghijklmnopqrstaaaaaaaaaaaa"
    direct = max(
        -sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w)) for w in (value[i : i + 20] for i in range(len(value) - 19)))
    assert highest_entropy(value) == pytest.approx(direct)
    assert highest_entropy("") == 0
