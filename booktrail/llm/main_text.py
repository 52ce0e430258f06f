"""The main text of web pages, by how much text and how few tags their lines have.

The parser's events cut a page into lines, one for each block element. A line's
density is its text in proportion to its tags. Densities, smoothed over
neighbouring lines with a Gaussian, fall into two clusters; the dense one
marks where the content lies. The article or main element that holds most of the
dense text is the content's region; on pages without one, it is the innermost
section or div that does. All its lines belong to the main text, short ones too,
but for parts that are set apart by their element or name, such as adverts.
Without such an element, the text runs from the first dense line to the last.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SIGMA = 1.0
# Elements that stand within a line; all others end it.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output "
                   "picture progress q ruby rt rp s samp small source span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
APART = frozenset("head title script style noscript template nav header footer aside form button select option textarea "
                  "iframe object svg canvas dialog menu audio video".split())
# Words in a class, id or role that say the same, unless the element holds the content.
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|side|footer|header|masthead|"
    r"comments?|replies|respond|disqus|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"share|sharing|social|related|recommend\w*|widget|toolbar|pagination|pager|copyright|legal|complementary|contentinfo|"
    r"navigation|search)(?=$|[\s_-])", re.IGNORECASE)
# In an article, these name its own heading.
HEADINGS = frozenset(("header", "masthead"))
# Elements that can be the content's region, and the share of the dense text that they have to hold.
REGIONS = {"article": 0.5, "main": 0.5, "section": 0.8, "div": 0.8, "td": 0.8}
# A new one of these ends an open one of the same row.
CLOSES = {"p": ("p",), "li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "dd": ("dd", "dt"), "dt": ("dd", "dt"),
          "option": ("option",)}
# Their attributes say nothing about their text.
WHOLE = frozenset(("html", "body", "main", "article"))
_WHITE = re.compile(r"\s+")


class _Open(NamedTuple):
    """An element that is open, and what holds for the text in it."""

    name: str
    number: int
    apart: bool = False
    named: int = 0  # the innermost element around it that a name sets apart
    in_article: bool = False
    block: int = 0  # where the innermost element that is not inline stands among the open ones


class _Page(HTMLParser):
    """Cuts a page into lines, and notes for each which element it lies in.

    Elements are numbered as they begin, so that those inside element n are n to
    last[n]. Element 0 is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", 0)]
        self.count: Counter[str] = Counter()
        self.names, self.last = [""], [0]
        self.outer: dict[int, int] = {0: 0}  # of each element that a name sets apart, the next such one around it
        self.region_named: dict[int, int] = {}
        self.texts: list[str] = []
        self.line_tags: list[int] = []
        self.line_at: list[int] = []
        self.line_named: list[int] = []
        self.parts: list[str] = []
        self.named = self.tags = 0  # of the text in parts

    def end_line(self) -> None:
        text = _WHITE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.texts.append(text)
            self.line_tags.append(self.tags)
            self.line_at.append(self.open[-1].number)
            self.line_named.append(self.named)
        self.parts.clear()
        self.tags = 0

    def end_elements(self, k: int) -> None:
        for x in self.open[k:]:
            self.last[x.number] = len(self.names) - 1
            self.count[x.name] -= 1
        del self.open[k:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag in EMPTY:
            return
        block = self.open[-1].block
        if self.open[block].name in CLOSES.get(tag, ()):
            self.end_elements(block)
        around, number = self.open[-1], len(self.names)
        apart, named = around.apart, around.named
        if not (tag == "header" and around.in_article):  # an article's own heading
            apart = apart or tag in APART or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs if tag not in WHOLE)
            words = {w.strip(" \t\r\n_-").lower() for k, v in attrs if tag not in WHOLE and k in ("class", "id", "role") and v for w in APART_NAMES.findall(v)}
            if words - HEADINGS if around.in_article else words:
                self.outer[number] = named
                apart, named = apart or tag in INLINE, number
        if tag in ("article", "main"):
            self.region_named[number] = named
        self.names.append(tag)
        self.last.append(number)
        self.count[tag] += 1
        self.open.append(_Open(tag, number, apart, named, around.in_article or tag == "article",
                               around.block if tag in INLINE else len(self.open)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if self.count[tag]:
            self.end_elements(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k].name == tag))

    def handle_data(self, data: str) -> None:
        if self.open[-1].apart:
            return
        if self.open[-1].named != self.named:
            self.end_line()
            self.named = self.open[-1].named
        self.parts.append(data)

    def finish(self) -> None:
        self.close()
        self.end_line()
        self.end_elements(0)

    def held(self, sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each element, the sum of the sizes of what lies in it."""
        run = np.append(0, np.cumsum(np.bincount(at, sizes, len(self.names))))
        return run[np.array(self.last) + 1] - run[:-1]


def _content_lines(page: _Page, sizes: np.ndarray, tags: np.ndarray, at: np.ndarray, named: np.ndarray) -> np.ndarray:
    """Which lines remain without the elements that a name sets apart.

    Such an element stays if it holds the content after all: if it is around the
    page's chief article (or main element), the one inside the fewest such
    elements, then the longest; or if it has, within that one or on a page
    without one, as much of the dense text as a region.
    """
    level, content = {0: 0}, {0}
    for n, outer in page.outer.items():  # outer ones come first
        level[n] = level[outer] + (n > 0)
    all_text = page.held(sizes, at)
    chief = min((r for r in page.region_named if all_text[r]), default=0,
                key=lambda r: (page.names[r] != "article", level[page.region_named[r]], -all_text[r]))
    n = page.region_named.get(chief, 0)
    while n:
        content.add(n)
        n = page.outer[n]
    inside = (at >= chief) & (at <= page.last[chief])
    dense = dense_lines(sizes[inside], tags[inside])
    held = page.held(sizes[inside][dense], named[inside][dense])
    kept = {0}
    for n, outer in page.outer.items():
        if outer in kept and (n in content or held[n] >= REGIONS["div"] * held[0]):
            kept.add(n)
    return np.isin(named, list(kept))


def dense_lines(texts: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines lie in dense surroundings, from each line's length and number of tags."""
    density = texts / np.maximum(tags, 1)
    reach = int(3 * SIGMA)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    padded = np.convolve(density, weights, mode="full")[reach:reach + len(density)]
    smooth = np.log1p(padded / np.convolve(np.ones(len(density)), weights, mode="full")[reach:reach + len(density)])
    low, high = smooth.min(), smooth.max()
    for _ in range(20):  # two-means in one dimension
        threshold = (low + high) / 2
        upper = smooth >= threshold
        new = (smooth[~upper].mean() if (~upper).any() else low), smooth[upper].mean()
        if new == (low, high):
            break
        low, high = new
    return smooth >= (low + high) / 2


def main_text(html: str) -> str:
    """The main text of a page; blocks are joined by one space."""
    page = _Page()
    page.feed(html)
    page.finish()
    if not page.texts:
        return ""
    sizes = np.array([len(text) for text in page.texts])
    tags, at, named = (np.array(x) for x in (page.line_tags, page.line_at, page.line_named))
    lines = np.arange(len(sizes))
    if named.any():
        lines = np.flatnonzero(_content_lines(page, sizes, tags, at, named))
        if not len(lines):
            return ""
        sizes, tags, at = sizes[lines], tags[lines], at[lines]
    dense = dense_lines(sizes, tags)
    held = page.held(sizes[dense], at[dense])
    enough = [n for n, name in enumerate(page.names) if held[n] and held[n] >= REGIONS.get(name, np.inf) * held[0]]
    if enough:
        # numbers rise inwards: a whole article with what it holds, or else the innermost block
        region = next((min(own) for name in ("article", "main") if (own := [n for n in enough if page.names[n] == name])), max(enough))
        lines = lines[(at >= region) & (at <= page.last[region])]
    else:
        first, last = np.flatnonzero(dense)[[0, -1]]
        lines = lines[first:last + 1]
    return " ".join(page.texts[k] for k in lines)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`pages` with text (the main text of html, empty if none) and n_chars in place of html.

    A null html counts as empty. White space within a block is one space. Other
    columns come through; columns named text or n_chars are replaced.
    """
    kept = pages.drop("text", "n_chars")
    rest = [c for c in kept.columns if c != "html"]
    schema = StructType([*(kept.schema[c] for c in rest), StructField("text", StringType()), StructField("n_chars", LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=[*rest, "text", "n_chars"])

    return kept.withColumn("html", F.col("html").cast("string")).mapInArrow(extract, schema)
