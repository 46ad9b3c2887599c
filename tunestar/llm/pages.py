"""Main text of web pages by the distribution of text over line blocks."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tunestar.llm.arrow import map_columns
from tunestar.session import prepare
from tunestar.sources.tables import read_named

#: Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html legend li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements whose content is no text of the page.
SILENT = frozenset(
    "button canvas datalist head iframe noscript object option script select style svg template textarea title".split()
)
#: Elements that rarely hold the main text.
FURNITURE = frozenset("aside dialog footer form menu nav".split())
#: Names in an element's class, id or role that mark it as furniture.
MARKS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookie-banner cookie-consent cookie-notice cookies disqus disqus_thread footer gdpr login menu modal nav "
    "nav-menu navbar navigation newsletter notice notices popup promo promotion related related-posts respond search share "
    "share-buttons sharing sidebar signup site-footer site-header social social-share sponsor sponsored subscribe toolbar".split()
)
#: Those of them that also mark a block as furniture where they are a part of a longer name, as in "sidebar-left".
PART_MARKS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments cookie cookies disqus gdpr menu nav navbar "
    "navigation newsletter popup promo sidebar signup sponsor sponsored subscribe".split()
)
#: Parts of a name that turn its meaning, as in "no-sidebar" and "tag-ads".
TURNS = frozenset("category has hide is no non tag topic with without".split())
#: Marks of reader comments. Articles among these are comments as well.
COMMENT_MARKS = frozenset("comment comments disqus disqus_thread respond".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose lines count as text however short they are.
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
WINDOW = 3
#: Characters in a window at which text surges and dives; shorter texts have lower ones, in proportion to their fullest window.
SURGE = 80
DIVE = 20


class Line(NamedTuple):
    text: str
    weight: int  # characters outside links
    article: int  # number of the article it is in, 0 for none, -1 for the main element around articles
    region: int  # innermost element that looks like furniture, 0 for none


@dataclass
class Region:
    """An element that looks like furniture."""

    tag: str
    parent: int
    level: int = 0  # open elements of its name, itself included
    comment: bool = False  # it holds reader comments
    chars: int = 0
    has_article: bool = False


class _Lines(HTMLParser):
    """Collects the lines of a page, blank ones included, and the elements that look like furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.linked = self.links = 0  # characters in links on this line, and open links
        self.breaks = 0  # line ends since the last text
        self.prose = False
        self.articles = self.mains = self.number = 0
        self.regions = [Region("", 0)]
        self.open: list[int] = []
        self.levels: Counter[str] = Counter()  # open elements of each name
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` the regions of each name are
        self.skipped, self.depth = "", 0  # the silent element being skipped, and how many of its name are open

    def updatepos(self, i: int, j: int) -> int:
        """Positions are not used; counting lines would take a tenth of the time."""
        return j

    def end_line(self) -> None:
        self.breaks += 1
        if text := " ".join("".join(self.parts).split()):
            article = self.number if self.articles else -1 if self.mains else 0
            region = self.open[-1] if self.open else 0
            # One element's end and the next one's start are no gap; any more are blank lines.
            self.lines += [Line("", 0, article, region)] * min(self.breaks - 3, WINDOW)
            weight = max(0, len(text) - self.linked) + DIVE * self.prose
            self.lines.append(Line(text, weight if self.linked < len(text) else 0, article, region))
            self.regions[region].chars += len(text)
            self.breaks = 1
        self.parts.clear()
        self.linked = 0

    def marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """What marks an element as furniture; nothing if it is none."""
        found = {tag} if tag in FURNITURE or (tag == "header" and not self.articles) else set()
        if attrs and tag not in ("html", "body", "main"):
            names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().split()}
            found |= names & MARKS
            if tag in BLOCKS and tag != "article":
                for name in names:
                    parts = set(name.replace("_", "-").split("-"))
                    if parts.isdisjoint(TURNS):
                        found |= parts & PART_MARKS
            elif tag != "article":
                found -= COMMENT_MARKS  # in a line, it is a comment in program code
            if any(k == "hidden" for k, _ in attrs):
                found.add("hidden")
        return found

    def close_regions(self, at: int) -> None:
        """Close the open regions from the one at place ``at`` on."""
        for number in self.open[at:]:
            self.places[self.regions[number].tag].pop()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if tag == self.skipped:
                self.depth += 1
            elif tag in ("article", "main", "body") and self.skipped in ("head", "title"):
                self.skipped = ""  # it was never closed
            if self.skipped:
                return
        if tag in VOID:
            if tag in ("br", "hr"):
                self.parts.append(" ")
            if tag == "hr":
                self.end_line()
            return
        if tag in SILENT:
            self.skipped, self.depth = tag, 1
            return
        self.levels[tag] += 1
        furniture = self.marks(tag, attrs)
        if furniture or tag in BLOCKS:
            self.end_line()
            self.prose, self.links = tag in PROSE, 0
        if tag in ("article", "main"):
            while self.open and self.regions[self.open[-1]].tag in ("header", "nav"):
                self.close_regions(len(self.open) - 1)  # it was never closed
        around = self.open[-1] if self.open else 0
        if furniture:
            comment = self.regions[around].comment or not furniture.isdisjoint(COMMENT_MARKS)
            self.regions.append(Region(tag, around, self.levels[tag], comment))
            self.places[tag].append(len(self.open))
            self.open.append(len(self.regions) - 1)
        if tag == "article":
            if not self.articles:
                self.number += 1
                self.regions[around].has_article |= not furniture and not self.regions[around].comment
            self.articles += 1
        elif tag == "main":
            self.mains += 1
            self.regions[around].has_article = True
        elif tag == "a":
            self.links = 1
        elif tag in ("td", "th"):
            self.parts.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth or tag in ("body", "html"):
                self.skipped = ""
            return
        if tag == "a":
            self.links = 0
        places = self.places[tag]
        if tag in BLOCKS or places:
            self.end_line()
            self.prose = False
        self.levels[tag] -= self.levels[tag] > 0
        if tag in ("body", "html"):
            self.close_regions(0)
        elif places and self.regions[self.open[places[-1]]].level > self.levels[tag]:
            self.close_regions(places[-1])
        self.articles -= tag == "article" and self.articles > 0
        self.mains -= tag == "main" and self.mains > 0

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.linked += len(" ".join(data.split()))

    def kept(self) -> list[Line]:
        """The lines outside furniture; what holds an article or most of the text is none, but for comments on an article."""
        for region in reversed(self.regions[1:]):
            self.regions[region.parent].chars += region.chars
            self.regions[region.parent].has_article |= region.has_article
        page = self.regions[0]
        dropped = [False]
        for region in self.regions[1:]:
            most = region.chars * 2 > page.chars and not (region.comment and page.has_article)
            dropped.append(dropped[region.parent] or not (region.has_article or most))
        return [line for line in self.lines if not dropped[line.region]]


def dense_stretches(weights: list[int], window: int = WINDOW, scale: float = 1.0, in_proportion: bool = True) -> list[tuple[int, int]]:
    """Start and end of every stretch of lines in which text surges, up to where it dives.

    Text surges where the sum over ``window`` lines reaches ``SURGE`` and dives where it falls below ``DIVE``.
    Both bounds are multiplied by ``scale``. If ``in_proportion``, a text whose fullest window has less than twice ``SURGE`` gets lower bounds.
    """
    total = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(window - 1, np.int64), weights, np.zeros(window - 1, np.int64)]))])
    sums = total[window:] - total[:-window]  # the window at i ends with line i
    scale = min(scale, sums.max(initial=0) / (2 * SURGE)) if in_proportion else scale
    if not scale:
        return []
    filled = np.concatenate([[False], sums >= DIVE * scale, [False]])
    edges = np.flatnonzero(filled[1:] != filled[:-1])
    found = []
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if sums[first:last].max() >= SURGE * scale:
            found.append((max(0, first - window + 1), min(last, len(weights))))
    return found


def extract_text(html: str | None, window: int = WINDOW) -> str:
    """The main text of a page, one line per block; empty if it has none.

    Furniture is stripped with its text. The stretches dense in text are kept, of every article
    by itself where a page marks articles; there only blank lines and links end a stretch. Elsewhere, short lines and links at the ends of a stretch go too.
    """
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.kept()
    articles = {line.article for line in lines if line.text}
    texts: list[str] = []
    for article, group in groupby(lines, key=lambda line: line.article):
        if not article and len(articles) > 1:
            continue
        marked = article > 0 or (article < 0 and max(articles) < 1)
        own = list(group)
        weights = [line.weight for line in own]
        reached = 0
        for start, end in dense_stretches(weights, window, 1 / DIVE if marked else 1.0, marked or len(articles) == 1):
            start = max(start, reached)
            if not marked:
                least = min(DIVE, max(weights) / 4)
                while start < end and weights[start] < least:
                    start += 1
                while start < end and weights[end - 1] < least:
                    end -= 1
            texts += [line.text for line in own[start:end] if line.text]
            reached = max(reached, end)
    return "\n".join(texts)


def extract_pages(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, extracted from the whole ``html``, and its length ``n_chars`` in code points.

    Null and empty pages give an empty text. Repeated rows stay repeated.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [extract_text(html) for html in batch.column("html").to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return map_columns(pages, T.StructType().add("text", "string").add("n_chars", "long"), compute, keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    prepare(spark)
    pages = read_named(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_pages(pages, keep=["page_id", "url"])
