"""The main text of web pages, found by composite text density.

Every block element of a page gets a density: its characters outside links for each
tag it holds. Articles are dense, menus and link lists are not. The element whose
parts have the largest sum of densities is the core of the article. The path from
there up to the body gives the threshold: its least dense element is where other
content begins, so everything below that element on the path is the main text.
Where blocks beside it have paragraphs as dense as that element, the article is split
between them, and the lowest element that holds them all is taken.

Elements that are no article text by their tag or their class names are left out
before anything is counted, unless they only wrap the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tr ul".split())
# Elements that end where the next of their kind begins.
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",)}
LISTS = frozenset(("ul", "ol", "menu", "dl", "table"))
HIDDEN = frozenset("script style noscript template iframe svg textarea select title head object canvas math button".split())
OTHER_TAGS = frozenset(("nav", "footer", "aside", "form", "dialog", "menu"))
# Words in class, id and role names that mark what is not the article.
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner breadcrumb breadcrumbs menu nav "
    "navbar navigation sidebar footer cookie cookies consent notice popup modal newsletter subscribe share sharing social "
    "related recommended comment comments disqus replies respond pagination pager toolbar widget login search".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Block:
    """A block element with its texts and child blocks in page order."""

    __slots__ = ("tag", "parent", "parts", "tags", "links", "chars", "link_chars", "other", "marked", "text_chars", "text_tags",
                 "in_article")

    def __init__(self, tag: str, parent: _Block | None, attributes: str = ""):
        self.tag, self.parent, self.parts = tag, parent, []
        inside = parent is not None and parent.in_article
        self.in_article = inside or tag in ("article", "main")
        self.other = tag in OTHER_TAGS or tag == "header" and not inside
        self.marked = _is_marked(tag, attributes, inside)
        self.tags, self.links, self.chars, self.link_chars = 1, 0, 0, 0
        self.text_chars, self.text_tags = 0, 0  # of the blocks with text of their own


def _is_marked(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's names suggest something else than article text.

    Inside an article ids don't count, because many are made from headings, and a class
    counts only if its whole name is one of the listed words.
    """
    if tag in ("body", "main", "article") or "=" not in attributes:
        return False
    names = [(kind.lower(), name.strip("\"'")) for kind, name in _NAMES.findall(attributes)]
    if not in_article:
        return any(word.lower() in OTHER_WORDS for _, name in names for word in _WORDS.findall(name))
    return any(name.lower() in OTHER_WORDS for kind, text in names if kind != "id" for name in text.split())


class _Open:
    """The elements that are open at a place in the page, with counts by tag, so that a tag
    that ends nothing is passed over at once, however deep the page is nested."""

    def __init__(self, top: _Block):
        self.current = top
        self.counts = defaultdict(int)
        # An item ends only those of its own list: one count for each open list.
        self.in_list = [defaultdict(int)]

    def start(self, block: _Block) -> None:
        self.current = block
        self.counts[block.tag] += 1
        self.in_list[-1][block.tag] += 1
        if block.tag in LISTS:
            self.in_list.append(defaultdict(int))

    def end(self, tags: tuple[str, ...], counts: dict[str, int]) -> None:
        """End the innermost element with one of the tags, and all within it."""
        found = not any(counts[tag] for tag in tags)
        while not found:
            block = self.current
            found = block.tag in tags
            if block.tag in LISTS:
                self.in_list.pop()
            self.counts[block.tag] -= 1
            self.in_list[-1][block.tag] -= 1
            self.current = block.parent


def _skip(html: str, tag: str, start: int) -> int:
    """Where a hidden element ends."""
    mark = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)[^>]*+(?:>|\Z)", re.I).search(html, start)
    return mark.end() if mark else len(html)


def _parse(html: str) -> list[_Block]:
    """All blocks in page order; the first is the page."""
    top = _Block("body", None)
    opened, blocks, at, in_link = _Open(top), [top], 0, False

    def add(text: str) -> None:
        if text:
            current = opened.current
            current.parts.append(text)
            size = len(text) - text.count(" ")
            current.chars += size
            current.link_chars += size * in_link

    while True:
        mark = _TAG.search(html, at)
        add(html[at:mark.start() if mark else len(html)])
        if mark is None:
            return blocks
        at, tag = mark.end(), (mark[2] or "").lower()
        if not tag:
            continue
        closing = bool(mark[1])
        if tag in HIDDEN:
            if not closing and not mark[3].endswith("/"):
                at = _skip(html, tag, at)
        elif tag == "body":
            continue
        elif tag in BLOCKS:
            if closing:
                opened.end((tag,), opened.counts)
                continue
            # A new block ends an open paragraph, and an item the item before it.
            opened.end(("p", *ITEMS.get(tag, ())), opened.in_list[-1])
            block = _Block(tag, opened.current, mark[3])
            opened.current.parts.append(block)
            blocks.append(block)
            if tag != "hr":
                opened.start(block)
        else:
            current = opened.current
            if tag == "a":
                in_link = not closing
                current.links += in_link
            current.tags += not closing and tag not in ("br", "wbr")
            if tag in ("br", "td", "th"):
                current.parts.append(" ")


def _without_others(blocks: list[_Block]) -> list[_Block]:
    """The blocks that may be article text, taken out of their parents' parts.

    A block that only its names mark stays if it holds a main element, the page's first
    article or h1, or most of the text of a page that has none of these.
    """
    gone, text, signs, seen = set(), {}, {}, defaultdict(int)
    for block in blocks:
        if block.parent in gone or block.other:
            gone.add(block)
            continue
        seen[block.tag] += 1
        text[block] = block.chars - block.link_chars
        signs[block] = block.tag == "main" or block.tag in ("article", "h1") and seen[block.tag] == 1
    for block in reversed(blocks[1:]):
        if block not in gone:
            text[block.parent] += text[block]
            signs[block.parent] |= signs[block]
    top = blocks[0]
    for block in blocks:
        if block.parent in gone or block.marked and block not in gone and not (
                signs[block] or not signs[top] and 2 * text[block] > text[top]):
            gone.add(block)
    kept = [block for block in blocks if block not in gone]
    for block in kept:
        block.parts = [None if part in gone else part for part in block.parts]
    return kept


def _is_menu(block: _Block) -> bool:
    """Whether a block that stands before all text is a menu. Elsewhere, and anywhere in
    an article, lists of links are sources or references."""
    return (block.tag != "p" and block.links >= 3 and 3 * block.link_chars >= 2 * block.chars
            and not block.in_article)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    Character references are decoded and white space within a block becomes one
    space. NULL, empty pages and pages without text give an empty text.
    """
    blocks = _without_others(_parse(html or ""))
    sums = {}
    density = {}
    for block in reversed(blocks):  # children come before their parents
        own = block.chars - block.link_chars
        if own:
            block.text_chars, block.text_tags = block.text_chars + own, block.text_tags + block.tags
        children = [part for part in block.parts if isinstance(part, _Block)]
        sums[block] = own + sum(density[child] for child in children)
        for child in children:
            for name in ("tags", "links", "chars", "link_chars", "text_chars", "text_tags"):
                setattr(block, name, getattr(block, name) + getattr(child, name))
        density[block] = (block.chars - block.link_chars) / block.tags
    core = max(blocks, key=sums.__getitem__)
    path = [core]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    least = min(range(len(path)), key=lambda i: (density[path[i]], -i))
    cover = max(0, least - 1)
    for i in range(cover + 1, len(path)):
        if path[i - 1].tag in ("article", "main"):
            break
        beside = [part for part in path[i].parts if isinstance(part, _Block) and part is not path[i - 1]]
        if any(part.text_chars and part.text_chars >= density[path[least]] * part.text_tags for part in beside):
            cover = i
    chosen = path[cover]

    texts, run, started = [], [], False
    todo = [chosen]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            run.append(part)
            continue
        texts.append("".join(run))
        run = []
        started = started or bool(texts[-1].strip())
        if part is not None and (part is chosen or started or not _is_menu(part)):
            todo += [None, *reversed(part.parts)]
    texts.append("".join(run))
    cleaned = (" ".join(unescape(text).split()) for text in texts)
    return "\n\n".join(text for text in cleaned if text)


def extract(html: Column) -> Column:
    """``main_text`` as a column."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(page) for page in pages], dtype=object), "string")(html)
