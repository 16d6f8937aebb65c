"""The main text of web pages, found by the ratio of text to tags.

The parser's events are turned into lines, one for each block of text, without building
a tree. Prose has much text for each tag, menus and link lists have little. The ratios
of neighbouring lines are smoothed with a Gaussian, and a threshold at their standard
deviation splits the lines into two clusters. The smallest element that holds most text
of the upper cluster is the article; all its lines belong to it, short ones too.

Elements that say what they are take no part: menus, headers, footers, sidebars, forms,
notices, adverts, comments, scripts and styles. The name of a class or id counts only
where no article, main part or first-level heading lies inside the element.

Null and empty pages, and pages without text, have the empty text. An empty table gives
an empty table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warcscope.llm.words import slices

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text stands on lines of its own.
BLOCKS = HEADINGS | frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure hgroup html li main "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Blocks that never belong to the article.
OUTSIDE = frozenset("aside dialog footer form header menu nav".split())
#: Elements without text for readers, also in the middle of a line.
HIDDEN = frozenset("audio button canvas datalist iframe noscript object script select style svg template textarea title video".split())
#: Words in a class, id or role that name such parts.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notification pager pagination popup promo promoted promotion recommended related reply replies respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: A new one closes an open one beside it.
SINGLE = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG = re.compile(r"<[a-zA-Z/!?]")
_EDGES = ("table", "td", "th", "caption")
_GAUSS = np.exp(-0.5 * np.arange(-2, 3) ** 2.0)


class PageLines(HTMLParser):
    """Collects the lines of a page and the elements around them, from parser events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.names, self.parents, self.outside = ["page"], [0], [False]
        self.open, self.opened = [0], Counter()
        self.hidden: list[tuple[str, int]] = []  # open elements without text, and how many blocks were open
        self.lines: list[tuple[int, str, int, int]] = []  # element, text, tags, characters of links
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.in_link = False

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((self.open[-1], text, self.tags, min(self.linked, len(text))))
            self.tags = 0
        self.parts, self.linked = [], 0

    def leave(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag`` and all in it, unless one of ``within`` lies between."""
        if not self.opened[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.names[self.open[depth]]
            if name == tag:
                for element in self.open[depth:]:
                    self.opened[self.names[element]] -= 1
                del self.open[depth:]
                while self.hidden and self.hidden[-1][1] > depth:
                    self.hidden.pop()
                return
            if name in within:
                return

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "a":
            self.in_link = True
        elif tag in ("br", "img", "input"):
            self.parts.append(" ")
        elif tag == "hr":
            self.end_line()
        elif tag in HIDDEN:
            self.hidden.append((tag, len(self.open)))
        if tag not in BLOCKS and tag not in OUTSIDE:
            return
        self.end_line()
        self.in_link = False
        self.leave("p", _EDGES)
        if tag in SINGLE:
            for other in ("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,):
                self.leave(other, SINGLE[tag])
        outside = tag in OUTSIDE or tag not in ("html", "body", "main") and self.named_outside(attrs)
        if tag in ("article", "main", "h1") and not outside:
            for element in self.open:
                if self.names[element] in BLOCKS:
                    self.outside[element] = False
        self.outside.append(outside)
        self.names.append(tag)
        self.parents.append(self.open[-1])
        self.open.append(len(self.names) - 1)
        self.opened[tag] += 1

    @staticmethod
    def named_outside(attrs) -> bool:
        for key, value in attrs:
            if key == "hidden" or key == "aria-hidden" and value == "true":
                return True
            if key in ("class", "id", "role") and value and not NAMES.isdisjoint(x.lower() for x in _WORD.findall(value)):
                return True
            if key == "style" and value and "display:none" in value.replace(" ", "").lower():
                return True
        return False

    def handle_startendtag(self, tag, attrs):
        if tag not in HIDDEN:  # a slash closes only these
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS or tag in OUTSIDE:
            self.end_line()
            self.leave(tag)
        elif tag in HIDDEN:
            last = max((k for k, (name, _) in enumerate(self.hidden) if name == tag), default=len(self.hidden))
            del self.hidden[last:]

    def handle_data(self, data):
        if self.hidden:
            return
        self.parts.append(data)
        if self.in_link:
            self.linked += len(data)

    def parse_html_declaration(self, i):
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def kept(self) -> list[bool]:
        """For each element whether its text can belong to the article. Headings in an article's own header do."""
        kept, inside, headed = [True], [False], [False]
        for name, up, outside in zip(self.names[1:], self.parents[1:], self.outside[1:]):
            header = headed[up] or name == "header" and inside[up] and kept[up]
            kept.append(not outside and kept[up] or headed[up] and name in HEADINGS)
            inside.append(inside[up] or name in ("article", "main"))
            headed.append(header)
        return kept


def article_text(markup: str | None) -> str:
    """The lines of the page's article, joined by line breaks."""
    if not markup:
        return ""
    last = markup.rfind("<")
    if last > markup.rfind(">") and _TAG.match(markup, last):
        markup = markup[:last]  # the page ends inside a tag
    page = PageLines()
    page.feed(markup)
    page.close()
    page.end_line()
    kept = page.kept()
    lines = [x for x in page.lines if kept[x[0]]]
    if not lines:
        return ""
    size = np.array([len(text) - linked for _, text, _, linked in lines], float)
    ratio = size / np.maximum(1, [tags for _, _, tags, _ in lines])
    weight = np.convolve(np.ones(len(lines)), _GAUSS)[2:-2]
    smooth = np.convolve(ratio, _GAUSS)[2:-2] / weight
    prose = smooth >= min(smooth.std(), smooth.mean())

    held = [0.0] * len(page.names)
    for (element, *_), chars in zip(lines, size * prose):
        held[element] += chars
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    core = 0
    for element in range(1, len(held)):
        if page.parents[element] == core and page.names[element] not in ("p", "pre", "li") and 10 * held[element] > 7 * held[core]:
            core = element
    around = core
    while around and page.names[around] not in ("article", "main"):
        around = page.parents[around]
    core = around or core

    inside = [core == 0]
    for element in range(1, len(held)):
        inside.append(element == core or inside[page.parents[element]])
    titled = any(page.names[x[0]] == "h1" and inside[x[0]] for x in lines)
    return "\n".join(text for (element, text, _, linked), high in zip(lines, prose)
                     if inside[element] and (high or linked < len(text)) or page.names[element] == "h1" and not titled)


def extract_articles(pages: DataFrame, html_column: str = "html", name: str = "text") -> DataFrame:
    """``pages`` without the markup, and with the main text of each as ``name``."""
    others = [x for x in pages.columns if x not in (html_column, name)]
    frame = pages.select(*others, F.coalesce(F.col(html_column), F.lit("")).alias(name))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, name):
                texts = pa.array([article_text(x) for x in part.column(name).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], part.schema.names)

    return frame.mapInArrow(extract, frame.schema)
