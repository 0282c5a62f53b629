"""Main text of web pages, from the density of their text.

The standard library's parser streams a page's events. They are cut into lines, one per
block element, and each line gets its text-to-tag ratio: characters outside links per
tag. A Gaussian smooths the ratios along the page, so a short line between long ones
rises and a lone long line sinks, and a threshold splits lines into content and rest.
The smallest element that holds the heaviest stretch of content lines is the article,
and all of its lines belong to the text, short ones too.

Menus, headers and footers of the page, forms, adverts, notices and comments are marked while
parsing, by their element or a telling class name. Whether a mark holds is decided once the page has
been read: an element around the article is a wrapper, whatever its name. Lists of links are menus too.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.tables import read_table

#: Width of the smoothing, in lines.
SIGMA = 1.0
#: Lines count as content from this share of the page's mean smoothed ratio.
THRESHOLD = 0.5

BLOCKS = frozenset("""address article blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without text of their own.
SKIPPED = frozenset("""script style noscript template button select textarea iframe object svg math head title canvas audio
    video""".split())
#: Elements beside the article.
BESIDE = frozenset("nav footer aside form menu dialog header".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark what is never the article, and those that may also name a part of the layout.
FURNITURE = frozenset("""ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    newsletter pagination promo promoted respond share sharing sponsor sponsored subscribe""".split())
LAYOUT = frozenset("""alert banner complementary contentinfo footer header masthead menu modal nav navbar navigation notice popup
    related search sidebar social toolbar widget""".split())
#: Elements whose layout words mean nothing: a paragraph may well be an alert.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote td th dt dd span b i em strong a img figure figcaption".split())
LISTS = frozenset("ul ol menu dl".split())
#: Elements that an open paragraph does not outlive.
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "tbody", "td", "tfoot", "th", "thead", "tr", "caption"} | {"nav", "footer", "aside", "form", "header"}
CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
WHITE = re.compile(r"\s+")


@dataclass
class Line:
    text: str
    tags: int
    linked: int
    links: int
    element: int  # the innermost element around it


@dataclass
class Element:
    name: str
    parent: int
    list: int  # the innermost list around it, 0 if none
    skipped: bool
    mark: str = ""  # "furniture", "layout" or "beside"
    last: int = 0  # the last element inside


class PageLines(HTMLParser):
    """Collects a page's lines and elements; elements that are never closed end with their parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("", 0, 0, False)]  # numbered in page order, so that those inside another follow it
        self._open: list[int] = [0]
        self._names: Counter[str] = Counter()  # of open elements
        self._parts: list[str] = []
        self._tags = self._linked = self._links = 0

    def _end_line(self) -> None:
        text = WHITE.sub(" ", "".join(self._parts)).strip()
        if text:
            self.lines.append(Line(text, self._tags, self._linked, self._links, self._open[-1]))
            self._tags = 0
        self._parts, self._linked, self._links = [], 0, int(self._names["a"] > 0)

    def _close(self, at: int) -> None:
        closed = [self.elements[number] for number in self._open[at:]]
        if any(one.name in BLOCKS or one.skipped or one.mark for one in closed):
            self._end_line()
        for one in closed:
            one.last = len(self.elements) - 1
            self._names[one.name] -= 1
        del self._open[at:]

    def _close_last(self, names: set[str] | frozenset[str], stop: set[str]) -> None:
        if not any(self._names[name] > 0 for name in names):
            return
        for at in range(len(self._open) - 1, 0, -1):
            name = self.elements[self._open[at]].name
            if name in names:
                return self._close(at)
            if name in stop:
                return

    def _mark(self, tag: str, named: dict[str, str]) -> str:
        inside = self._names["article"] > 0 or self._names["main"] > 0
        if "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", "").lower():
            return "furniture"
        if tag in BESIDE and not (tag == "header" and inside):
            return "beside"
        if tag in ("html", "body", "main", "article"):
            return ""
        words = re.split(r"[^a-z0-9]+", " ".join(named.get(key, "") for key in ("class", "id", "role")).lower())
        if not FURNITURE.isdisjoint(words):
            return "furniture"
        return "layout" if not (inside or tag in PARAGRAPHS or LAYOUT.isdisjoint(words)) else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in ENDS_PARAGRAPH:
            self._close_last({"p"}, {"td", "th", "div", "article", "section", "main", "body", "blockquote", "li"})
        if tag in CLOSED_BY_SIBLING:
            self._close_last(CLOSED_BY_SIBLING[tag], {"ul", "ol", "dl", "table"})
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID:
            if tag in BLOCKS:
                self._end_line()
            return
        around = self.elements[self._open[-1]]
        skipped = around.skipped or tag in SKIPPED
        mark = "" if skipped else self._mark(tag, {name: value or "" for name, value in attrs})
        if tag in BLOCKS or mark or skipped and not around.skipped:
            self._end_line()
        number = len(self.elements)
        self.elements.append(Element(tag, self._open[-1], number if tag in LISTS else around.list, skipped, mark))
        self._open.append(number)
        self._names[tag] += 1
        self._links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._close_last({tag}, {"article", "main", "table"} if tag not in BLOCKS | SKIPPED | BESIDE else set())

    def handle_data(self, data: str) -> None:
        if not self.elements[self._open[-1]].skipped:
            self._parts.append(data)
            if self._names["a"] > 0:
                self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_line()
        self._close(0)

    def article_lines(self) -> list[Line]:
        """The lines that no furniture holds."""
        elements = self.elements
        # Plain text before each line, and the first line from each element on: what an element holds is a difference.
        before = [0, *accumulate(max(len(line.text) - line.linked, 0) for line in self.lines)]
        ordered = sorted(range(len(self.lines)), key=lambda at: self.lines[at].element)
        held = [0, *accumulate(before[at + 1] - before[at] for at in ordered)]
        places = [self.lines[at].element for at in ordered]
        articles = [number for number, one in enumerate(elements) if one.name in ("article", "main")]
        headings = [number for number, one in enumerate(elements) if one.name == "h1"]

        def wraps(number: int) -> bool:
            one = elements[number]
            share = (held[bisect_right(places, one.last)] - held[bisect_left(places, number)]) / max(held[-1], 1)
            if one.mark == "furniture":
                at = bisect_left(headings, number)
                return share >= 0.5 and at < len(headings) and headings[at] <= one.last
            if articles:
                return number < articles[0] and articles[-1] <= one.last
            return share >= (0.5 if one.mark == "layout" else 0.8)

        outside = [False] * len(elements)
        for number, one in enumerate(elements[1:], 1):
            outside[number] = outside[one.parent] or bool(one.mark) and not wraps(number)
        texts, linked = Counter(), Counter()
        for line in self.lines:
            texts[elements[line.element].list] += len(line.text)
            linked[elements[line.element].list] += line.linked

        def is_menu(line: Line) -> bool:
            group = elements[line.element].list
            return line.links > 2 and line.linked >= 0.7 * len(line.text) or group > 0 and linked[group] >= 0.7 * texts[group]

        inside = [False] * len(elements)  # lists of links in an article are its own
        for number, one in enumerate(elements[1:], 1):
            inside[number] = inside[one.parent] or one.name == "article"
        return [line for line in self.lines if not outside[line.element] and (inside[line.element] or not is_menu(line))]


def smooth(values: list[float], sigma: float) -> list[float]:
    """Gaussian smoothing; weights that fall outside the page are left out."""
    reach = math.ceil(3 * sigma)
    weights = [math.exp(-0.5 * (step / sigma) ** 2) for step in range(-reach, reach + 1)]
    result = []
    for at in range(len(values)):
        pairs = [(values[at + step], weight) for step, weight in zip(range(-reach, reach + 1), weights)
                 if 0 <= at + step < len(values)]
        result.append(sum(value * weight for value, weight in pairs) / sum(weight for _, weight in pairs))
    return result


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    lines = page.article_lines()
    if not lines:
        return ""
    ratios = smooth([max(len(line.text) - line.linked, 0) / max(line.tags, 1) for line in lines], SIGMA)
    limit = THRESHOLD * sum(ratios) / len(ratios)
    stretches: list[list[int]] = []
    for at, ratio in enumerate(ratios):
        if ratio >= limit and ratio > 0:
            if stretches and stretches[-1][-1] == at - 1:
                stretches[-1].append(at)
            else:
                stretches.append([at])
    if not stretches:
        return ""
    best = max(stretches, key=lambda stretch: sum(len(lines[at].text) - lines[at].linked for at in stretch))
    elements, last = page.elements, max(lines[at].element for at in best)
    around = min(lines[at].element for at in best)
    while elements[around].last < last:
        around = elements[around].parent
    outer = around
    while outer and elements[outer].name not in ("article", "main"):
        outer = elements[outer].parent
    if outer:
        around = outer
    elif elements[around].name in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "li"):
        around = elements[around].parent  # a text of one paragraph: its heading stands beside it
    return "\n\n".join(line.text for line in lines if around <= line.element <= elements[around].last)


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add ``text_column``, the main text of each page; NULL, empty and textless pages have an empty one.

    An existing column of that name is replaced. Each page is parsed as a whole, by itself.
    """
    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(one.as_py()) for one in html], pa.string())

    return pages.withColumn(text_column, extract(pages[html_column]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
