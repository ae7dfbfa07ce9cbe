"""Main text of web pages, by the ratio of text to tags.

The standard library's parser streams a page as events. They are gathered
into lines (blocks of text), each with its text-to-tag ratio; ratios are
smoothed with a Gaussian, and neighbouring lines above the threshold form the
clusters in which the main text lies. A container that holds such lines keeps
its short paragraphs and all between them. If the page marks its articles, the one
with the most clustered text is taken whole, so that its short paragraphs stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketflow.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements that never hold main text, wherever they stand.
DROPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea dialog menu iframe object svg canvas audio video".split()
)
#: Elements that can stand in a head, whose end tag may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Words in an element's class or id, and roles, that mark what surrounds an article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices alert"
    " popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead header comment comments"
    " disqus respond related recommended share sharing social newsletter subscribe signup login search toolbar widget skip".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
ARTICLES = frozenset(("article", "main"))
#: Marks that inside an article stand for its own title.
TITLES = frozenset(("header", "masthead"))
#: Names that say what a page has or lacks around its text, such as "has-sidebar".
STATES = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S+")
#: Names that say where a page has its surroundings, such as "sidebar-left"; a page's wrapper may have one, and so may the sidebar itself.
PLACES = re.compile(r"(?<!\S)[a-z]+[-_](?:left|right|top|bottom)(?!\S)")
#: Marks of elements that are no main text even if they hold articles or most of a page.
NO_ARTICLE = frozenset("ad advert advertisement comment comments promo recommended related sponsored".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)

#: Elements that are one piece of the text of the container around them.
PIECES = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd".split())

#: Characters per tag from which a line is running text, however long it is; and the share of the page's usual ratio that content reaches.
RUNNING = 40
SHARE = 0.25

#: Standard deviation of the smoothing, in lines.
SIGMA = 1.0
_REACH = np.arange(-3, 4)
_KERNEL = np.exp(-(_REACH**2) / (2 * SIGMA**2)) / np.exp(-(_REACH**2) / (2 * SIGMA**2)).sum()


class _Lines(HTMLParser):
    """Collects ``lines`` of [text parts, tags, number of the article around it or 0, number of its container, whether it has a link]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int, int]] = []  # tag, inside something dropped, article, container, mark
        self.articles = 0
        self.containers = 0
        self.marks: list[list] = [[0, False, False, 0, 0]]  # mark around it, never main text, only a place, articles and characters inside
        self.lines: list[list] = [[[], 0, 0, 0, False]]

    def _state(self) -> tuple[bool, int, int, int]:
        return self.open[-1][1:] if self.open else (False, 0, 0, 0)

    def _close_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def _line(self) -> None:
        if self.lines[-1][0]:
            self.lines.append([[], 0, 0, 0, False])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._line()
        self.lines[-1][1] += 1
        if tag not in IN_HEAD:
            self._close_head()
        if tag in VOID:
            return
        if tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option") and self.open and self.open[-1][0] == tag:
            self.open.pop()
        dropped, article, container, mark = self._state()
        if tag not in INLINE and tag not in PIECES:
            self.containers += 1
            container = self.containers
        if tag in ARTICLES and not dropped and (self._hidden(attrs) or self._words(attrs) & NO_ARTICLE):
            dropped = True
        elif tag in ARTICLES and not dropped and not (article and tag == "main"):
            if not article:
                self.articles += 1
                article = self.articles
                self.marks[mark][3] += 1
        elif not dropped and tag not in ("html", "body"):
            dropped = tag in DROPPED or tag == "header" and not article or self._hidden(attrs)
            words = self._words(attrs) & (MARKS - TITLES if article else MARKS)
            if words and not dropped:
                self.marks.append([mark, not words.isdisjoint(NO_ARTICLE), not self._words(attrs, PLACES) & words, 0, 0])
                mark = len(self.marks) - 1
        self.open.append((tag, dropped, article, container, mark))

    @staticmethod
    def _words(attrs: list[tuple[str, str | None]], without: re.Pattern = STATES) -> set[str]:
        """Words of the element's classes and id, but for names that match ``without``."""
        return {w for name, value in attrs if name in ("class", "id") for w in re.split(r"[^a-z]+", without.sub("", (value or "").lower()))}

    @staticmethod
    def _hidden(attrs: list[tuple[str, str | None]]) -> bool:
        """Whether the element is invisible, or has a role beside the main text."""
        for name, value in attrs:
            value = (value or "").lower()
            if name == "role" and value in ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and re.search(r"display\s*:\s*none", value):
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._line()
        self.lines[-1][1] += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._close_head()
        dropped, article, container, mark = self._state()
        if not dropped:
            self.marks[mark][4] += len(data.strip())
            line = self.lines[-1]
            line[0].append((data, mark))
            line[2:4] = article, container
            line[4] = line[4] or any(x[0] == "a" for x in self.open[-3:])

    def left_out(self) -> list[bool]:
        """For each mark, whether the text in it is left out.

        A mark says nothing if the element holds an article, or if it only
        names a place and the element has most of the page's text. One of
        NO_ARTICLE says nothing only if the element has both most of the text and all articles.
        """
        for around, *_, inside, characters in self.marks[:0:-1]:
            self.marks[around][3] += inside
            self.marks[around][4] += characters
        *_, articles, length = self.marks[0]
        out = [False]
        for around, never, place, inside, characters in self.marks[1:]:
            most = 2 * characters > length
            whole = most and inside == articles > 0 if never else place and most or inside > 0
            out.append(out[around] or not whole)
        return out


def content_clusters(lengths: np.ndarray, tags: np.ndarray, containers: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Which lines are content.

    Ratios of text to tags count up to RUNNING, so that one long line cannot
    raise the threshold for others; it is a share of their mean over the
    page's text. Smoothed ratios above it form clusters. Around lines that
    reach it themselves, their container keeps all lines from the first to
    the last of them, and its own lines without links.
    """
    ratios = np.minimum(lengths / np.maximum(tags, 1), RUNNING)
    threshold = SHARE * np.average(ratios, weights=lengths)
    smooth = np.convolve(np.pad(ratios, 3, mode="edge"), _KERNEL, mode="valid")
    inside = smooth >= threshold
    sure = np.flatnonzero(inside & (ratios >= threshold))
    held, first = np.unique(containers[sure], return_index=True)
    last = len(sure) - 1 - np.unique(containers[sure][::-1], return_index=True)[1]
    steps = np.zeros(len(ratios) + 1, dtype=int)
    np.add.at(steps, sure[first], 1)
    np.add.at(steps, sure[last] + 1, -1)
    return inside | (np.cumsum(steps[:-1]) > 0) | np.isin(containers, held) & ~links


def main_text(html: str | None) -> str:
    """The page's main text: white space in a block is one space, and so is the joint between blocks. Null gives an empty text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    out = parser.left_out()
    lines = [(" ".join("".join(t for t, mark in parts if not out[mark]).split()), *rest) for parts, *rest in parser.lines]
    lines = [x for x in lines if x[0]]
    if not lines:
        return ""
    texts, tags, articles, containers, links = zip(*lines)
    lengths = np.array([len(t) for t in texts], dtype=float)
    inside = content_clusters(lengths, np.array(tags), np.array(containers), np.array(links))
    weight: dict[int, float] = defaultdict(float)
    for article, length, chosen in zip(articles, lengths, inside):
        weight[article] += length if chosen else 0
    marked = [a for a in weight if a]
    if marked:
        best = max(marked, key=lambda a: (weight[a], -a))
        return " ".join(t for t, a in zip(texts, articles) if a == best)
    return " ".join(t for t, chosen in zip(texts, inside) if chosen)


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def extract_text(html: Column) -> Column:
    return _main_texts(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
