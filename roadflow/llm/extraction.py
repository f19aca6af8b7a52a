"""Extracts the main text of web pages by tag-path ratios.

A page is read as blocks of text, each with its path of elements from the root. Paths are
weighed: text length and punctuation per node, fused into one ratio. Elements that name
themselves as furniture (menus, adverts, forms and the like) are left out. Some names also
stand on elements around a whole text; those are kept if their paths weigh far more than
all the rest. Reader comments, notices and adverts are never kept. Ratios are smoothed
over a container, since a heading or a short line belongs with the paragraphs beside it,
and all blocks whose smoothed ratio reaches a threshold are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DENSE = 0.2  # threshold, as a share of the page's mean ratio
HELD = 0.9   # share of the text on dense paths that stands in the main container
MOST = 8     # weight of a furniture path, in times the rest, from which it is no furniture
TOLD = 4     # weight of text in an article, in times that of other text, when names are judged

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small "
                   "span strike strong sub sup time tt u var".split())
HIDDEN = frozenset("head button select iframe object svg canvas audio video math noscript template".split())
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
# Words of a class, id or role that name furniture.
NAMES = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
                  "cookies consent disqus footer form header masthead menu modal nav navbar navigation newsletter notice "
                  "pagination popup promo promotion related respond search share sharing sidebar signup social sponsor "
                  "sponsored subscribe toolbar complementary contentinfo".split())
# Those that stay furniture whatever their weight, unless a class of CONTENT stands beside them.
CERTAIN = frozenset("ad ads advert adverts advertisement advertising comment comments cookie cookies consent disqus notice "
                    "popup respond".split())
CONTENT = frozenset("article content entry hentry main page post story".split())
ARTICLE = frozenset(("article", "main"))
WHOLE = ARTICLE | {"html", "body"}  # never furniture, whatever their class
# Parts of a text, which have other parts beside them.
PARTS = frozenset("section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr blockquote pre figure "
                  "figcaption details summary".split())
# An element of the key ends an open one of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b.*?(?:</\1\s*>|\Z)"""
                     r"""|<(/?)([a-z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^'"<>]+)*+|[^<>]*+)>|<[!?/][^<>]*+>""", re.I | re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_LAYOUT = re.compile(r"\b(?:has|with|without|no)-[\w-]+")  # tells what stands inside or beside the element
_PUNCTUATION = re.compile(r"[.,;:!?]")


def _furniture(tag: str, attributes: str) -> tuple[str, bool]:
    """What names the element as furniture, its tag or words of its class, id or role, and
    whether that holds whatever its weight."""
    if tag in FURNITURE:
        return tag, False
    if not attributes or tag in WHOLE or tag in INLINE:
        return "", False
    values = _LAYOUT.sub("", " ".join(value.strip("\"'") for value in _NAMED.findall(attributes)).lower())
    names = NAMES.intersection(re.findall("[a-z]+", values))
    return "-".join(sorted(names)), not names.isdisjoint(CERTAIN) and CONTENT.isdisjoint(values.split())


class Page:
    """Elements of a page, each after the one around it, and its blocks of visible text.

    Elements with the same tags and names from the root have the same path. Paths are
    numbered like elements, so a page costs time in proportion to its length, however
    deeply it is nested. Element and path 0 are the root."""

    def __init__(self, html: str):
        self.parent, self.path = [0], [0]
        self.paths: dict[tuple[int, str, str, bool], int] = {}  # path around, tag, name, certain
        self.steps = [(0, "", "", False)]                       # the key of each path
        self.blocks: list[tuple[int, str]] = []                 # element and text
        self._read(html)

    def _open(self, tag: str, attributes: str, around: int) -> int:
        step = (self.path[around], tag, *_furniture(tag, attributes))
        if step not in self.paths:
            self.paths[step] = len(self.steps)
            self.steps.append(step)
        self.parent.append(around)
        self.path.append(self.paths[step])
        return len(self.parent) - 1

    def _read(self, html: str) -> None:
        stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element, hidden
        opened: Counter[str] = Counter()
        text: list[str] = []
        at = 0

        def block() -> None:
            words = " ".join(unescape("".join(text)).split())
            text.clear()
            if words:
                self.blocks.append((stack[-1][1], words))

        def close() -> str:
            tag = stack.pop()[0]
            opened[tag] -= 1
            return tag

        for mark in _MARKUP.finditer(html):
            if not stack[-1][2]:
                text.append(html[at:mark.start()])
            at = mark.end()
            closing, tag = mark[2], (mark[3] or "").lower()
            if not tag:
                continue
            if tag in VOID:
                if tag == "hr":
                    block()
                text.append(" " if tag == "br" else "")
                continue
            if tag in INLINE:
                continue
            block()
            if closing:
                while opened[tag] and close() != tag:
                    pass
                continue
            if tag == "body":
                while stack[-1][0] not in ("", "html"):
                    close()
            if stack[-1][0] in ENDS.get(tag, {"p"}):
                close()
            element = self._open(tag, mark[4], stack[-1][1])
            stack.append((tag, element, stack[-1][2] or tag in HIDDEN))
            opened[tag] += 1
        if not stack[-1][2]:
            text.append(html[at:])
        block()

    def ratios(self, blocks: list[tuple[int, str]]) -> list[float]:
        """Text length and punctuation per node of each block's path."""
        nodes, length, marks = Counter(), Counter(), Counter()
        paths = [self.path[element] for element, _ in blocks]
        for path, (_, text) in zip(paths, blocks, strict=True):
            nodes[path] += 1
            length[path] += len(text)
            marks[path] += len(_PUNCTUATION.findall(text))
        return [length[path] / nodes[path] * (1 + marks[path] / nodes[path]) for path in paths]

    def without_furniture(self) -> list[tuple[int, str]]:
        """Blocks outside furniture. The heaviest furniture paths are looked at first, and
        those that outweigh all other text by far are not furniture."""
        n = len(self.steps)
        told, certain, inner, depth = [False] * n, [False] * n, [0] * n, [0] * n  # inner: innermost furniture path
        for path, (around, tag, name, sure) in enumerate(self.steps[1:], 1):
            told[path] = told[around] or tag in ARTICLE
            certain[path] = certain[around] or sure
            inner[path] = path if name else inner[around]
            depth[path] = depth[around] + 1
        own, weight = [0.0] * n, [0.0] * n
        for ratio, (element, _) in zip(self.ratios(self.blocks), self.blocks, strict=True):
            path = self.path[element]
            if not certain[path]:
                own[inner[path]] += ratio * (TOLD if told[path] else 1)
        for path in range(n - 1, 0, -1):
            weight[path] += own[path]
            weight[self.steps[path][0]] += weight[path]
        rest, kept = own[0], {0}
        # A path weighs no less than those inside it, so it is looked at before them.
        for path in sorted((path for path in range(1, n) if inner[path] == path and weight[path]),
                           key=lambda path: (-weight[path], depth[path])):
            if weight[path] <= MOST * rest:
                break
            kept.add(path)
            rest += own[path]
        return [(element, text) for element, text in self.blocks
                if inner[self.path[element]] in kept and not certain[self.path[element]]]

    def main_container(self, dense: list[tuple[int, str]]) -> int:
        """The deepest container of nearly all text on dense paths, or the article around it."""
        held = [0] * len(self.parent)
        for element, text in dense:
            held[self.parent[element]] += len(text) if element else 0
        for element in range(len(held) - 1, 0, -1):
            held[self.parent[element]] += held[element]
        least = HELD * sum(len(text) for _, text in dense)
        main = max((element for element, size in enumerate(held) if size >= least), default=0)
        around = [main]
        while around[-1]:
            around.append(self.parent[around[-1]])
        tags = [self.steps[self.path[element]][1] for element in around]
        articles = [element for element, tag in zip(around, tags, strict=True) if tag in ARTICLE]
        return articles[-1] if articles else next(
            element for element, tag in zip(around, tags, strict=True) if tag not in PARTS)


def main_text(html: str | None) -> str:
    """Blocks of the page's main text, joined by an empty line."""
    page = Page(html or "")
    blocks = page.without_furniture()
    if not blocks:
        return ""
    ratios = page.ratios(blocks)
    least = DENSE * sum(ratio * len(text) for ratio, (_, text) in zip(ratios, blocks, strict=True)) / sum(
        len(text) for _, text in blocks)
    main = page.main_container([block for ratio, block in zip(ratios, blocks, strict=True) if ratio >= least])
    inside = [main == 0]
    for element, parent in enumerate(page.parent[1:], 1):
        inside.append(element == main or inside[parent])
    around = [main if inside[element] else page.parent[element] for element, _ in blocks]
    mass, size = Counter(), Counter()
    for container, ratio, (_, text) in zip(around, ratios, blocks, strict=True):
        mass[container] += ratio * len(text)
        size[container] += len(text)
    return "\n\n".join(text for container, ratio, (_, text) in zip(around, ratios, blocks, strict=True)
                       if max(ratio, mass[container] / size[container]) >= least)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of each row of pages (page_id, url, html).

    Character references are decoded, white space in a block becomes one space, and blocks
    are joined by an empty line. A page without text, or null, gives an empty text;
    repeated rows give repeated results."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
