"""The main text of web pages.

The standard library's parser reads a page as a stream of tags and text, which
is cut into *lines* at block tags. What surrounds an article by its tags or
names (menus, forms, adverts, reader comments and so on) is left out at once.
Each other line has a text-to-tag ratio: prose has much text for its tags, lists
of links have little. The ratios are smoothed with a Gaussian, and lines above a
threshold form the clusters that are surely content.

The smallest region of the page that holds nearly all of their text is the
article. All of its lines are returned, so headings and short paragraphs,
whose own ratio is low, stay.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator, NamedTuple, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nogood.llm import words as W

SHARE = 0.75  # of the clusters' text that the article's region holds at least
_GAUSS = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
_GAUSS /= _GAUSS.sum()

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a line; the text inside any other runs on.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav noscript ol option p pre script search section select style "
    "summary table tbody td template textarea tfoot th thead title tr ul".split()
)
REGIONS = frozenset("article blockquote body center div dl fieldset main ol section table td ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are no part of an article.
OUTSIDE = frozenset(
    "aside button canvas dialog embed footer head iframe math menu nav noscript object script search select style svg template textarea title".split()
)
# Words in an element's class, id or role that say the same.
OUTSIDE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promoted promotion recommended related respond search share sharing sidebar skyscraper social sponsor "
    "sponsored subscribe subscription teaser toolbar".split()
)
# Tags that end an open element of the first kind, unless one of the second lies between.
_ENDS = {"li": (("li",), ("ol", "ul")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "option": (("option",), ("select",))}
_ENDS |= {t: (("td", "th"), ("table",)) for t in ("td", "th")} | {"tr": (("tr",), ("table",))}

# What an open element does with the text inside.
KEPT, WRAPPED, HEADER, LEFT_OUT = range(4)


class Line(NamedTuple):
    text: str
    tags: int
    region: int


def _names_outside(tag: str, attrs: Sequence[tuple[str, str | None]]) -> bool:
    for key, value in attrs:
        if key == "hidden" or (key == "style" and value and "display:none" in value.replace(" ", "").lower()):
            return True
        if key in ("class", "id", "role") and value and tag not in ("html", "body", "main"):
            for name in value.lower().split():
                parts = name.replace("_", "-").split("-")
                if not OUTSIDE_NAMES.isdisjoint(parts) and parts[0] not in ("has", "with", "no"):
                    return True
    return False


class PageLines(HTMLParser):
    """Lines of a page outside menus and the like, with the region of each.

    ``regions[i]`` is the region around region ``i`` and the tag of ``i``."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[Line] = []
        self.regions: list[tuple[int, str]] = [(0, "")]
        self._open: list[tuple[str, int, int]] = [("", 0, KEPT)]
        self._count: dict[str, int] = {}
        self._text: list[str] = []
        self._tags = 0
        self.feed(html)
        if not self.rawdata.startswith("<"):  # not in the middle of a tag or comment
            self.close()
        self._end_line()

    def updatepos(self, i: int, j: int) -> int:
        return j  # nobody asks for line numbers

    def _end_line(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.lines.append(Line(text, self._tags, self._open[-1][1]))
            self._text = []
        self._tags = 0

    def _close_to(self, depth: int) -> None:
        for tag, _, _ in self._open[depth:]:
            self._count[tag] -= 1
        del self._open[depth:]

    def _close_last(self, tags: Sequence[str], within: Sequence[str] = ()) -> None:
        if any(self._count.get(t) for t in tags):
            for depth in range(len(self._open) - 1, 0, -1):
                if (tag := self._open[depth][0]) in tags:
                    return self._close_to(depth)
                if tag in within:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag in BLOCKS
        if block:
            self._end_line()
            self._close_last(("p",))
            if tag in _ENDS:
                self._close_last(*_ENDS[tag])
        self._tags += 1
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
            return
        _, region, state = self._open[-1]
        if state != LEFT_OUT and (tag in OUTSIDE or _names_outside(tag, attrs)):
            # A menu that is never closed ends where the article starts.
            state = WRAPPED if tag == "nav" else LEFT_OUT
        elif state == KEPT and tag == "form":
            state = WRAPPED  # some pages are one form
        elif state == KEPT and tag == "header":
            # An article's own header holds its headline.
            state = HEADER if self._count.get("article") or self._count.get("main") else WRAPPED
        elif tag == "main" or (state == WRAPPED and tag == "article") or (state == HEADER and tag in HEADINGS):
            state = KEPT
        if tag in REGIONS:
            self.regions.append((region, tag))
            region = len(self.regions) - 1
        self._open.append((tag, region, state))
        self._count[tag] = self._count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._tags += 1
        if tag not in VOID:
            self._close_last((tag,))

    def handle_data(self, data: str) -> None:
        if self._open[-1][2] == KEPT:
            self._text.append(data)


def content_lines(lines: Sequence[Line]) -> np.ndarray:
    """Whether each line lies in a cluster of high text-to-tag ratios."""
    ratio = np.array([len(x.text) / max(1, x.tags) for x in lines])
    smooth = np.convolve(ratio, _GAUSS)[2 : len(ratio) + 2]
    return smooth >= smooth.std()


def main_text(html: str | None) -> str:
    """The text of a page's article; empty if it has none."""
    page = PageLines(html or "")
    lines, regions = page.lines, page.regions
    within = [False]  # whether each region is part of an article by its tag
    for around, tag in regions[1:]:
        within.append(within[around] or tag in ("article", "main"))
    named = any(within[x.region] for x in lines)
    if named:
        lines = [x for x in lines if within[x.region]]
    if not lines:
        return ""
    held = [0] * len(regions)
    for x, content in zip(lines, content_lines(lines).tolist()):
        if content:
            held[x.region] += len(x.text)
    # Regions are numbered from the outside in.
    for i in range(len(regions) - 1, 0, -1):
        held[regions[i][0]] += held[i]
    best = max(i for i, size in enumerate(held) if size >= SHARE * held[0])
    while within[regions[best][0]] and regions[best][1] not in ("article", "main"):
        best = regions[best][0]
    inside = [i == best for i in range(len(regions))]
    for i in range(best + 1, len(regions)):
        # Where no tag names the article, lists without prose are menus.
        inside[i] = inside[regions[i][0]] and (named or held[i] > 0)
    return " ".join(x.text for x in lines if inside[x.region])


def extract_main_text(pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), html_column: str = "html") -> DataFrame:
    """The main text of every page.

    One row per input row: the columns ``keep``, ``text`` and ``n_chars`` (its
    code points). White space inside a line counts as one space, and lines are
    joined by one space. Null and empty pages, and those without an article,
    have an empty text; repeated rows are kept. Broken markup is read as
    browsers do in the common cases: missing end tags are implied, and a tag or
    comment that the page breaks off is dropped.
    """
    fields = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, batch.schema.names[-1]):
                texts = [main_text(page) for page in part.column(len(keep)).to_pylist()]
                columns = [*part.columns[: len(keep)], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "text", "n_chars"])

    return pages.select(*keep, html_column).mapInArrow(run, ", ".join([*fields, "text string", "n_chars bigint"]))
