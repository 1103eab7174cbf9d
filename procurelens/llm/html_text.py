"""Main text of web pages.

The standard library's parser streams through a page and yields its lines: runs
of text between block elements, each with the number of tags met in it.  The
ratio of text to tags is high in running prose and low in menus and link lists.
The ratios are smoothed with a Gaussian over neighbouring lines, and lines at or
above one standard deviation form the clusters that mark the content region.
The region then grows to the element that encloses all of them, so that short
paragraphs and headings around long ones are kept.  Blocks of links in it that no
cluster reaches are menus, whatever they are called, and are left out.

Elements that are never part of an article (menus, forms, scripts, page headers
and footers, adverts, notices, reader comments) are known by tag, role or class
and take no part in any of this.  Layout wrappers often carry such class names
too, so a name alone never removes an element around the article.

Defined results for odd input: a null, empty or tag-only page gives an empty
text; unclosed and misnested elements end with their parent; repeated rows each
get their own text; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s "
    "samp small span strike strong sub sup time tt u var wbr img".split()
)
BOILERPLATE_TAGS = frozenset(
    "head nav footer aside form script style noscript template svg button select textarea iframe "
    "object dialog menu canvas audio video".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar toolbar".split()
)
# Words in class names and ids that mark furniture around an article.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices notification notifications pagination pager popup promo promotion "
    "recommended related replies respond share sharing sidebar signup skyscraper social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Those that can hold more text than the article itself.
LONG_WORDS = frozenset("comment commentlist comments disqus recommended related replies respond".split())
ARTICLE = frozenset(("article", "main"))
# The words of a name such as "cookieBanner" or "side-bar".
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that are a part of a text, never a whole one.
PARTS = frozenset("p li ul ol dl dt dd td th tr tbody thead table blockquote pre h1 h2 h3 h4 h5 h6 figure figcaption".split())
TAG_START = re.compile(r"<[/!?a-zA-Z]")
# Elements that a following one of the same kind ends.
SELF_ENDING = {"li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "th", "th": "td", "option": "option"}


class Line(NamedTuple):
    text: str
    tags: int
    element: int
    links: int  # how many, if the line holds nothing else


class Lines(HTMLParser):
    """Collects the lines outside boilerplate."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.depth: Counter[str] = Counter()  # open elements by name
        self.parents = [0]
        self.names = [""]
        self.marks: dict[int, set[str]] = {}
        self.lines: list[Line] = []
        self.pieces: list[str] = []
        self.tags = self.links = 0
        self.unlinked = False

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1][1], 0 if self.unlinked else max(1, self.links)))
        self.pieces.clear()
        self.tags = self.links = 0
        self.unlinked = False

    def unwanted(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in BOILERPLATE_TAGS:
            return True
        if tag == "header":
            return not any(self.depth[name] for name in ARTICLE)
        if tag in ("html", "body", *ARTICLE) and not self.depth["article"]:
            return False
        return any(name == "role" and value in BOILERPLATE_ROLES or name == "hidden" for name, value in attrs)

    def marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """The boilerplate words in an element's class and id."""
        if tag in ("html", "body", *ARTICLE) and not self.depth["article"]:
            return set()
        named = [value for name, value in attrs if name in ("class", "id") and value]
        return {word.lower() for value in named for word in NAME.findall(value)} & BOILERPLATE_WORDS

    def close_to(self, at: int) -> None:
        if any(name not in INLINE for name, _, _ in self.open[at:]):
            self.end_line()
        self.depth.subtract(name for name, _, _ in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            if tag not in INLINE:
                self.pieces.append(" ")
            return
        if tag not in INLINE:
            self.end_line()
            at = len(self.open) - 1
            while at and self.open[at][0] in INLINE:
                at -= 1
            last = self.open[at][0]
            if at and (last == "p" or last == tag in SELF_ENDING or SELF_ENDING.get(last) == tag):
                self.close_to(at)
        _, element, skipped = self.open[-1]
        skipped = skipped or (bool(attrs) or tag not in INLINE) and self.unwanted(tag, attrs)
        marks = self.marked(tag, attrs) if attrs and not skipped else None
        if tag not in INLINE:
            self.parents.append(element)
            self.names.append(tag)
            element = len(self.parents) - 1
            if marks:
                self.marks[element] = marks
        elif marks:
            skipped = True
        self.links += tag == "a"
        self.open.append((tag, element, skipped))
        self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if not self.depth[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self.close_to(at)
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.pieces.append(data)
            self.unlinked = self.unlinked or not (self.depth["a"] or data.isspace())


def without_furniture(parser: Lines) -> list[Line]:
    """The lines outside elements that their class or id marks as boilerplate.

    An element around the page's main element or longest article is a wrapper, and
    so is one with most of its text, unless it is of a kind that can be that long.
    """
    if not parser.marks:
        return parser.lines
    parents, names = parser.parents, parser.names

    def inside(roots: set[int]) -> list[bool]:
        out = [False] * len(parents)
        for element in range(1, len(parents)):
            out[element] = element in roots or out[parents[element]]
        return out

    def weights(outside: list[bool]) -> list[int]:
        out = [0] * len(parents)
        for line in parser.lines:
            out[line.element] += 0 if outside[line.element] else len(line.text)
        for element in range(len(parents) - 1, 0, -1):
            out[parents[element]] += out[element]
        return out

    long = {element for element, words in parser.marks.items() if words & LONG_WORDS}
    weight = weights([False] * len(parents))
    article = max((e for e, name in enumerate(names) if name == "main"), key=weight.__getitem__, default=0)
    if not weight[article] or not article:
        hidden = inside(long)
        own = [e for e, name in enumerate(names) if name == "article" and not hidden[e]]
        article = max(own, key=weight.__getitem__, default=0)
    around, at = set(), article
    while at:
        around.add(at)
        at = parents[at]
    long -= around
    weight, within = weights(inside(long)), inside({article})
    most = {e for e in parser.marks if 2 * weight[e] > weight[article] and (within[e] or not article)}
    out = inside(long | parser.marks.keys() - around - most)
    # Where names would remove everything, they say nothing.
    return [line for line in parser.lines if not out[line.element]] or parser.lines


def content_lines(lengths: np.ndarray, tags: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines lie in a cluster of high text-to-tag ratio."""
    ratio = lengths / np.maximum(tags, 1)
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    near = np.convolve(np.ones(len(ratio)), weights)[reach : reach + len(ratio)]
    smooth = np.convolve(ratio, weights)[reach : reach + len(ratio)] / near
    return smooth >= min(smooth.std(), smooth.max())


def regions(parser: Lines, chosen: np.ndarray) -> set[int]:
    """The innermost element around all chosen lines of each article, or of a page without one."""
    parents, names = parser.parents, parser.names
    outermost = [0] * len(parents)
    for element in range(1, len(parents)):
        outermost[element] = outermost[parents[element]] or (element if names[element] in ARTICLE else 0)
    around: dict[int, int] = {}
    for line, wanted in zip(parser.lines, chosen, strict=True):
        if wanted:
            element = line.element
            article = outermost[element]
            other = around.get(article, element)
            # Elements are numbered in page order, so a parent has the smaller number.
            while element != other:
                element, other = min(element, other), parents[max(element, other)]
            around[article] = element
    if len(around) > 1:
        around.pop(0, None)
    found = set()
    for article, at in around.items():
        while at and (names[at] not in ARTICLE if article else names[at] in PARTS):
            at = parents[at]
        found.add(at)
    return found


def menus(parser: Lines, chosen: np.ndarray) -> list[bool]:
    """Which elements lie in one that holds several links, no other text and no chosen line."""
    links = [0] * len(parser.parents)
    prose = [False] * len(links)
    for line, wanted in zip(parser.lines, chosen, strict=True):
        links[line.element] += line.links
        prose[line.element] = prose[line.element] or bool(wanted) or not line.links
    for element in range(len(links) - 1, 0, -1):
        links[parser.parents[element]] += links[element]
        prose[parser.parents[element]] = prose[parser.parents[element]] or prose[element]
    out = [False] * len(links)
    for element in range(1, len(links)):
        out[element] = out[parser.parents[element]] or (links[element] > 1 and not prose[element])
    return out


def finished(html: str) -> str:
    """The page without a tag that it breaks off in, which would be read as text."""
    at = html.rfind("<")
    return html[:at] if at >= 0 and TAG_START.match(html, at) and html.find(">", at) < 0 else html


def main_text(html: str | None) -> str:
    """The article of a page: its lines in page order, joined by one space."""
    parser = Lines()
    parser.feed(finished(html or ""))
    parser.close()
    parser.end_line()
    parser.lines = without_furniture(parser)
    if not parser.lines:
        return ""
    lengths = np.array([len(line.text) for line in parser.lines], float)
    tags = np.array([line.tags for line in parser.lines], float)
    chosen = content_lines(lengths, tags)
    roots, aside = regions(parser, chosen), menus(parser, chosen)
    inside = [0 in roots] * len(parser.parents)
    for element in range(1, len(inside)):
        inside[element] = element in roots or inside[parser.parents[element]]
    return " ".join(
        line.text
        for line in parser.lines
        if (inside[line.element] and not aside[line.element]) or parser.names[line.element] == "h1"
    )


@pandas_udf(StringType())
def main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extracted(html: Column) -> Column:
    """Main text of a column of HTML pages, computed where the pages are read."""
    return main_texts(html)
