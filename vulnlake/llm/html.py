"""Main text of web pages by two-pass block rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAME = re.compile(r"[a-z][^\s/>]*", re.I)
# What follows a tag's name, up to the next ">" outside quoted values.
REST = re.compile(r"""(?:[^>"'=]+|=\s*(?:"[^"]*+"|'[^']*+')|["'=])*+""")
ATTRIBUTE = re.compile(r"""([^\s=>/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
WORD = re.compile(r"[^\W_]+")

RAW_TEXT = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that another of the same name ends.
SELF_ENDING = {"li", "dt", "dd", "td", "th", "tr", "option"}
MAIN = {"article", "main"}
BOILERPLATE = {"aside", "button", "dialog", "form", "head", "menu", "nav", "select", "svg"}
# Page headers and footers; within an article, a header holds its title.
PAGE_EDGES = {"header", "footer"}
HINT_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "gdpr", "login", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "promotion",
    "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget"}
COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
# What these name may list further articles besides the page's own.
LISTING_WORDS = COMMENT_WORDS | {"recommended", "related"}

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = set("""
    a an and are as at be by for from he in is it of on or that the this to was were which with
    aber als auch auf aus bei das dem den der des die ein eine einer es für im ist mit nicht sich sie und von zu
    au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
    al como con del el era las lo los más no para por se su sus una y
    """.split())
GOOD_WORDS = 8
STOP_DENSITY = 0.15
# A block this long is text in any language.  A character of a script without spaces says as much as some letters.
LONG_CHARS = 80
WIDE, WIDE_CHARS = re.compile("[\u2e80-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]"), 3
LINK_DENSITY = 0.5
# Within the article, so many links with little else are a menu.
MENU_LINKS = 3


@dataclass
class Hint:
    """An open element that its class, id or role calls boilerplate, and the next such one around it."""

    listing: bool
    outer: Hint | None
    holds_main: bool = False
    #: Whether the text within is looked at, first without and then with possible listings.
    kept: tuple[bool, bool] = (False, False)


@dataclass
class Block:
    """Text between two block tags, with what the rules need to know about it."""

    text: str
    link_chars: int
    links: int
    in_list: bool
    in_main: bool
    hint: Hint | None

    def label(self) -> bool | None:
        """First pass: True for text, False for boilerplate, None if it can't be told."""
        if self.link_chars > LINK_DENSITY * len(self.text):
            # An article may have a linked author, source or table cell.
            return False if not self.in_main or self.in_list or self.links >= MENU_LINKS else None
        words = WORD.findall(self.text.lower())
        if len(words) >= GOOD_WORDS and sum(word in STOP_WORDS for word in words) >= STOP_DENSITY * len(words):
            return True
        return True if len(self.text) + (WIDE_CHARS - 1) * len(WIDE.findall(self.text)) >= LONG_CHARS else None


class OpenElements:
    """The elements open at some place of a page, found by name without a search."""

    def __init__(self):
        self.stack: list[tuple[str, bool, Hint | None]] = []  # name, whether dropped, and what its class says
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.dropped = 0
        self.hint: Hint | None = None
        self.hints: list[Hint] = []

    def enter(self, tag: str, dropped: bool, listing: bool | None) -> None:
        """Open an element; ``listing`` is None if its class says nothing."""
        hint = None if listing is None else Hint(listing, self.hint)
        if hint:
            self.hints.append(hint)
        self.places[tag].append(len(self.stack))
        if tag not in INLINE:
            self.blocks.append(len(self.stack))
        self.stack.append((tag, dropped, hint))
        self.dropped += dropped
        self.hint = hint or self.hint

    def leave(self, depth: int) -> None:
        """Close the element at ``depth`` and all within it."""
        while len(self.stack) > depth:
            tag, dropped, hint = self.stack.pop()
            self.places[tag].pop()
            if tag not in INLINE:
                self.blocks.pop()
            self.dropped -= dropped
            if hint:
                self.hint = hint.outer

    def close(self, tag: str) -> None:
        """End the last open element of that name; an inline end tag does not end the blocks around its text."""
        if places := self.places.get(tag):
            if tag not in INLINE or not self.blocks or self.blocks[-1] < places[-1]:
                self.leave(places[-1])

    def close_before(self, tag: str) -> None:
        """End what a new block ends by beginning."""
        while self.stack and (self.stack[-1][0] in INLINE or self.stack[-1][0] == "p" or self.stack[-1][0] == tag in SELF_ENDING):
            self.leave(len(self.stack) - 1)

    def mark_main(self) -> None:
        """Note in the open hints that they hold the article."""
        hint = self.hint
        while hint and not hint.holds_main:
            hint.holds_main, hint = True, hint.outer

    def within(self, *tags: str) -> bool:
        return any(self.places.get(tag) for tag in tags)


def tags(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """``start, end, closing, name, attributes`` of every tag, comments and the like with an empty name.

    What a raw text element holds belongs to its tag.  A tag that is cut off ends the page.
    Each part of a page is looked at once or twice, however broken it is.
    """
    at, last, quotes = 0, html.rfind(">"), True
    while (start := html.find("<", at)) >= 0:
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
            yield start, at, False, "", ""
            continue
        closing = html.startswith("/", start + 1)
        name = NAME.match(html, start + 1 + closing)
        if not name and html[start + 1:start + 2] not in ("!", "?", "/"):
            at = start + 1
            continue
        if start > last:
            yield start, len(html), False, "", ""
            return
        begin = name.end() if name else start + 2
        end = html.find(">", begin)
        if name and quotes and end != begin:
            end = REST.match(html, begin).end()
        if end == len(html) or end < 0:
            # A quote that is never closed hides all further tags, so from here on quotes count for nothing.
            quotes, end = False, html.find(">", begin)
            if end < 0:
                yield start, len(html), False, "", ""
                return
        at, tag = end + 1, name[0].lower() if name else ""
        if tag in RAW_TEXT and not closing:
            inner = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
            at = html.find(">", inner.end()) + 1 if inner else 0
            at = at or len(html)
        yield start, at, closing, tag, html[begin:end]


def blocks(html: str) -> list[Block]:
    """Blocks outside menus, adverts and the like, with white space collapsed.

    An element is not dropped for its class, id or role if it holds the article.  One
    that may list other articles is, unless the page has none elsewhere.
    """
    found: list[Block] = []
    around = OpenElements()
    parts: list[str] = []
    at = links = link_chars = 0

    def text_until(end: int) -> None:
        nonlocal link_chars
        if end > at and not around.dropped:
            part = unescape(html[at:end])
            parts.append(part)
            if around.within("a"):
                link_chars += len(" ".join(part.split()))

    def flush() -> None:
        nonlocal links, link_chars
        if text := " ".join("".join(parts).split()):
            found.append(Block(text, link_chars, links, around.within("li"), around.within(*MAIN), around.hint))
        parts.clear()
        links = link_chars = 0

    for start, end, closing, tag, attributes in tags(html):
        text_until(start)
        at = end
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            parts.append(" ")
        if closing:
            around.close(tag)
        elif tag not in RAW_TEXT and tag not in VOID:
            if tag not in INLINE:
                around.close_before(tag)
            in_main, given = around.within(*MAIN), _attributes(attributes)
            dropped = _is_boilerplate(tag, given, in_main)
            if tag in MAIN and not around.dropped and not dropped:
                around.enter(tag, False, _listing(tag, given, in_main))
                around.mark_main()
            else:
                around.enter(tag, dropped, None if dropped else _listing(tag, given, in_main))
            links += tag == "a"
    text_until(len(html))
    flush()

    for hint in around.hints:  # outer ones come first
        strict, lax = hint.outer.kept if hint.outer else (True, True)
        hint.kept = (hint.holds_main and not hint.listing and strict, hint.holds_main and lax)
    kept = [block for block in found if not block.hint or block.hint.kept[0]]
    return kept if any(block.in_main for block in kept) else [block for block in found if not block.hint or block.hint.kept[1]]


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(text)} if text else {}


def _is_boilerplate(tag: str, attributes: dict[str, str], in_main: bool) -> bool:
    if tag in BOILERPLATE or tag == "footer" or tag == "header" and not in_main:
        return True
    if not attributes:
        return False
    hidden = "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true" or "display:none" in "".join(
        attributes.get("style", "").lower().split())
    return hidden and tag not in ("html", "body")


def _listing(tag: str, attributes: dict[str, str], in_main: bool) -> bool | None:
    """Whether class, id and role call an element boilerplate that may list other articles; None if no boilerplate.

    Only names made up of nothing but the known words count.  So "cookie-banner" does, but
    "has-sidebar" or "no-comments" does not: it tells of the page around or within.
    """
    if not attributes or tag in INLINE or tag in ("html", "body"):
        return None
    known = COMMENT_WORDS if tag in MAIN else HINT_WORDS if in_main else HINT_WORDS | PAGE_EDGES
    names = (set(re.findall(r"[^\W\d_]+", name)) for key in ("class", "id", "role") for name in attributes.get(key, "").lower().split())
    words = set().union(*(name for name in names if name <= known))
    return bool(words & LISTING_WORDS) if words else None


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks in page order, one to a line.

    Where a page marks its article, only that is looked at.  The first pass tells
    text by its length or share of stop words, and boilerplate by its share of link
    text.  The second gives each block left over the label of the nearest decided
    neighbours; where they disagree, or there are none, it counts as text.  A menu within
    the article says nothing of what is next to it.
    """
    found = blocks(html or "")
    in_main = any(block.in_main for block in found)
    if in_main:
        found = [block for block in found if block.in_main]
    labels = [block.label() for block in found]

    def nearest(labels: list[bool | None]) -> list[bool | None]:
        seen, last = [], None
        for label in labels:
            last = label if label or label is False and not in_main else last
            seen.append(last)
        return seen

    around = zip(labels, nearest(labels), reversed(nearest(labels[::-1])))
    keep = [label if label is not None else not (left is False and right is not True or right is False and left is not True)
            for label, left, right in around]
    return "\n".join(block.text for block, kept in zip(found, keep) if kept)


def with_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the main text of ``html``; null and empty pages give an empty text.  All rows stay."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.withColumn(column, extracted("html"))
