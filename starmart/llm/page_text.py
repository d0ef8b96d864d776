"""The article text of HTML pages.

A page's lines are first told apart by markup: those inside ``article`` or
``main`` are the article's, and those inside elements that are site furniture
by their kind or class (menus, footers, adverts, comments and the like) are
not.  Names that layout and headings carry too, such as ``with-sidebar`` or
``section-header``, leave a line open, and an element that holds the page's
article is never furniture.  What markup leaves open is decided by comparison
with the nearest page of the same host by URL path: the two pages' open lines
are aligned by their longest common subsequence, and the lines they share are
the site's, not the page's.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.url_filter import url_parts

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[/!?a-z][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.IGNORECASE)
_WORD = re.compile("[a-z]+")

ARTICLE = frozenset(["article", "main"])
FURNITURE = frozenset(["nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"])
# Words in a class, id or role that mark an element as furniture if the name has no other words.
FURNITURE_NAMES = frozenset([
    "ad", "ads", "advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "footer", "modal", "nav", "navbar", "navigation", "newsletter", "popup", "promo", "share", "sharing", "sidebar",
    "sponsor", "sponsored", "subscribe", "toolbar",
])
# Words that parts of an article carry as well.
UNCLEAR_NAMES = frozenset(["banner", "disclaimer", "header", "menu", "notice", "promotion", "related", "social", "widget"])
# Names of wrappers around the text; a furniture name beside them tells of the layout.
CONTENT_NAMES = frozenset(["article", "content", "entry", "main", "page", "post", "story"])
INLINE = frozenset([
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
])
# Elements that an end tag inside them does not reach out of; parts of a table are bounded by the table alone.
SCOPES = ("table", "td", "th", "caption")
TABLE_PARTS = frozenset(["caption", "thead", "tbody", "tfoot", "tr", "td", "th"])
# HTML lets these end tags be left out: a start tag ends the open elements named first, up to those named second.
IMPLIED_ENDS = {
    "li": (("li",), (*SCOPES, "ul", "ol", "menu")), "dt": (("dt", "dd"), (*SCOPES, "dl")), "dd": (("dt", "dd"), (*SCOPES, "dl")),
    "td": (("td", "th", "caption"), ("table", "tr")), "th": (("td", "th", "caption"), ("table", "tr")),
    "tr": (("tr", "caption"), ("table",)), **dict.fromkeys(["thead", "tbody", "tfoot"], (("caption", "thead", "tbody", "tfoot"), ("table",))),
    "option": (("option",), ("select", "datalist")), "optgroup": (("optgroup", "option"), ("select",)),
}
PARAGRAPH_ENDS = frozenset([
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu",
    "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul",
])
VOID = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"])


# What becomes of the text in an element.
KEPT, OPEN, GONE = range(3)


@dataclass
class _Furniture:
    """An element that may be site furniture, and the one around it."""

    clear: bool
    in_clear: bool  # it or one around it is clear
    in_article: bool
    outer: _Furniture | None
    holds_article: bool = False
    verdict: int = 0


def _is_clear(tag: str, attributes: str, in_article: bool) -> bool | None:
    """Whether an element's kind and names show that it is furniture; None if nothing speaks for it."""
    if tag in FURNITURE:
        return tag != "header" or not in_article  # an article's own header holds its heading
    names = [set(_WORD.findall(name)) for n in _NAMES.findall(attributes) for name in "".join(n).lower().split()]
    if not any(n & (FURNITURE_NAMES | UNCLEAR_NAMES) for n in names):
        return None
    whole = any(n & FURNITURE_NAMES and n <= FURNITURE_NAMES | UNCLEAR_NAMES for n in names)
    return whole and not any(len(n) == 1 and n <= CONTENT_NAMES for n in names)


class _OpenElements:
    """The elements that are open at a point of a page, outermost first."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, _Furniture | None]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.furniture: _Furniture | None = None  # the innermost

    def last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element of these kinds, or -1."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def start(self, tag: str, furniture: _Furniture | None) -> None:
        self.places[tag].append(len(self.stack))
        self.stack.append((tag, furniture))
        self.furniture = furniture or self.furniture

    def end(self, tags: Iterable[str], bounds: Iterable[str]) -> None:
        """End the innermost element of these kinds and all inside it, unless one of ``bounds`` is further in."""
        place = self.last(tags)
        if place <= self.last(bounds):
            return
        while len(self.stack) > place:
            tag, furniture = self.stack.pop()
            self.places[tag].pop()
            if furniture:
                self.furniture = furniture.outer


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """The text blocks of a page outside site furniture, and whether each is the article's for certain.

    Furniture that holds an article element counts only if the page has
    another article outside: it is then left out if clear, and else open.
    """
    blocks: list[tuple[list[tuple[str, _Furniture | None]], bool]] = []
    parts: list[tuple[str, _Furniture | None]] = []
    elements, found = _OpenElements(), []
    any_article = beside_clear = beside_all = False

    def end_line() -> None:
        if parts:
            blocks.append((parts.copy(), elements.last(ARTICLE) >= 0))
            parts.clear()

    for m in _TOKEN.finditer(html or ""):
        tag = (m["tag"] or "").lower()
        if m["text"]:
            parts.append((unescape(m["text"]), elements.furniture))
        if not tag:
            continue
        if tag not in INLINE:
            end_line()
        if m["end"]:
            elements.end([tag], () if tag == "table" else ("table",) if tag in TABLE_PARTS else SCOPES)
            continue
        if tag in PARAGRAPH_ENDS:
            elements.end(["p"], SCOPES)
        if tag in IMPLIED_ENDS:
            elements.end(*IMPLIED_ENDS[tag])
        if tag in VOID:
            continue
        furniture = None
        if tag in ARTICLE:
            any_article = True
            around = elements.furniture
            if tag == "article":
                beside_all |= around is None
                beside_clear |= around is None or not around.in_clear
            while around and not around.holds_article:
                around.holds_article, around = True, around.outer
        elif tag != "body":
            inside = elements.last(ARTICLE) >= 0
            clear = _is_clear(tag, m["attributes"], inside)
            if clear is not None:
                outer = elements.furniture
                furniture = _Furniture(clear, clear or outer is not None and outer.in_clear, inside, outer)
                found.append(furniture)
        elements.start(tag, furniture)
    end_line()

    for f in found:  # outer ones come first
        if f.holds_article and not (beside_clear if f.clear else beside_all):
            own = KEPT
        else:
            own = GONE if f.clear or any_article and not (f.holds_article or f.in_article) else OPEN
        f.verdict = max(own, f.outer.verdict if f.outer else KEPT)
    lines = []
    for block, article in blocks:
        left = [(text, f.verdict if f else KEPT) for text, f in block if not f or f.verdict != GONE]
        text = " ".join("".join(text for text, _ in left).split())
        if text:
            lines.append((text, article and all(verdict == KEPT for _, verdict in left)))
    return lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``.

    Row ``i`` of the table is one integer; a zero at bit ``j`` says that the
    common length grows there.
    """
    at: dict[str, int] = {}
    for j, line in enumerate(b):
        at[line] = at.get(line, 0) | 1 << j
    every = (1 << len(b)) - 1
    rows = [every]
    for line in a:
        row, match = rows[-1], rows[-1] & at.get(line, 0)
        rows.append(((row + match) | (row - match)) & every)
    i, j, shared = len(a), len(b), set()
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            shared.add(i)
    return shared


def _main_text(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]]) -> str:
    """The page's text without the open lines that it shares with its neighbour."""
    open_at = [i for i, (_, article) in enumerate(lines) if not article]
    shared = shared_lines([lines[i][0] for i in open_at], [text for text, article in neighbour if not article]) if open_at else set()
    gone = {open_at[i] for i in shared}
    return " ".join(text for i, (text, _) in enumerate(lines) if i not in gone)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages sorted by host and path, each compared with the nearest page before it that has another path."""
    last: tuple[tuple[str, str], list] | None = None  # the page before the current path
    current: tuple[tuple[str, str], list] | None = None
    for batch in batches:
        keys = list(zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True))
        pages = [page_lines(h) for h in batch["html"].to_pylist()]
        after: list[int | None] = [None] * len(keys)  # the next page with another path
        for i in range(len(keys) - 2, -1, -1):
            after[i] = i + 1 if keys[i + 1] != keys[i] else after[i + 1]
        texts = []
        for key, lines, following in zip(keys, pages, after, strict=True):
            if current and current[0] != key:
                last = current
            current = key, lines
            neighbour: list[tuple[str, bool]] = []
            if last and last[0][0] == key[0]:
                neighbour = last[1]
            elif following is not None and keys[following][0] == key[0]:
                neighbour = pages[following]
            texts.append(_main_text(lines, neighbour))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article ``text`` for each row of ``pages``; empty if there is none.

    Blocks are joined by one space, as is white space within them.  Pages are
    dealt out in the order of host and path, so a host of any size is spread
    over many tasks.  A page's neighbour is the page before it in this order,
    or the one after it for the first of a host or task; pages that share
    host and path are versions of one page and not compared.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"), path.alias("path"))
    near = rows.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return near.mapInArrow(_extract, "page_id long, url string, text string")


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's article text and its length."""
    found = extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
