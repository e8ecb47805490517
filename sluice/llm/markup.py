"""Web pages as blocks of text, each with the elements around it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|textarea|title)\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)
  | <[!?/][^>]*+(?:>|\Z)
  | (?P<text>[^<]++|<)""", re.VERBOSE | re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# What an element says about the text in it.
PLAIN, CONTENT, HEADER, OUTSIDE = range(4)
OUTSIDE_TAGS = {"aside", "audio", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript",
                "object", "select", "svg", "template", "video"}
BLOCK_TAGS = OUTSIDE_TAGS | {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID_TAGS = {"hr"}
HEADER_NAMES = {"banner", "header", "masthead"}
OUTSIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "footer", "form", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
# Elements that end an open one of these when they begin, up to the element that holds them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Element(NamedTuple):
    """An open element; ``token`` is the same for all elements with this path of tags, classes and ids."""

    tag: str
    token: int
    role: int


class Block(NamedTuple):
    """Text between two boundaries, white space collapsed, and how many of its characters are in links."""

    path: tuple[Element, ...]
    text: str
    linked: int


DEEPEST = 500  # elements within each other; further ones are taken as siblings
PAGE = Element("", 0, PLAIN)


def digest(*parts: object) -> int:
    value = xxhash.xxh64_intdigest("\0".join(map(str, parts)))
    return value - 2**64 if value >> 63 else value


@lru_cache(maxsize=20_000)
def _named(tag: str, attributes: str) -> tuple[str, int]:
    """An element's label, in which numbers don't count, and its role."""
    names = [name.lower() for found in NAMES.findall(attributes) for name in "".join(found).split()]
    label = " ".join([tag, *sorted({re.sub(r"\d+", "", name) for name in names})])
    if tag in ("html", "body"):
        return label, PLAIN
    whole = tag in ("article", "main")  # these may be called after what they hold beside the text
    words = {word for name in names if not name.startswith(("has-", "no-", "with-", "without-"))
             for word in ([name] if whole else re.split(r"[^a-z]+", name))}
    if tag in OUTSIDE_TAGS or words & OUTSIDE_NAMES:
        return label, OUTSIDE
    if whole:
        return label, CONTENT
    return label, HEADER if tag == "header" or words & HEADER_NAMES else PLAIN


def _open(path: list[Element], tag: str, attributes: str) -> None:
    if path[-1].tag == "p":
        path.pop()
    if tag in ENDS:
        ended, within = ENDS[tag]
        for at in range(len(path) - 1, 0, -1):
            if path[at].tag in ended:
                del path[at:]
                break
            if path[at].tag in within:
                break
    if len(path) > DEEPEST:
        path.pop()
    label, role = _named(tag, attributes)
    path.append(Element(tag, digest(path[-1].token, label), role))


def text_blocks(html: str | None) -> Iterator[Block]:
    """The page's text in order, without comments, scripts and styles; character references are decoded."""
    path, parts, linked, in_link = [PAGE], [], 0, False

    def block() -> Iterator[Block]:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            yield Block(tuple(path), text, linked)
        parts.clear()
        linked = 0

    for found in MARKUP.finditer(html or ""):
        if text := found["text"]:
            parts.append(unescape(text))
            linked += in_link and len("".join(parts[-1].split()))
        elif tag := (found["tag"] or "").lower():
            if tag == "a":
                in_link = not found["end"]
            elif tag == "br":
                parts.append(" ")
            elif tag in BLOCK_TAGS or tag in VOID_TAGS:
                yield from block()
                in_link = False
                if found["end"]:
                    at = next((at for at in range(len(path) - 1, 0, -1) if path[at].tag == tag), len(path))
                    del path[at:]
                elif tag in BLOCK_TAGS:
                    _open(path, tag, found["attributes"])
    yield from block()
