"""The main text of web pages, by the template that the pages of a host share.

A page is a series of tokens: its elements, by their path, and its pieces of text.
Tokens that occur equally often in each of a host's pages form a class. A class
with tokens on enough pages is valid if all its tokens lie in elements of valid
classes, from the page itself downwards; nested in this way, the valid classes are
the host's template. Text that belongs to the template says the same on every page
and is left out. What lies in its elements differs by page: these slots are
content, or else menus, notices and the like, by their names and links.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrow import steps
from sluice.llm.hosts import url_parts
from sluice.llm.markup import CONTENT, HEADER, OUTSIDE, PLAIN, Element, digest, text_blocks
from sluice.operators.common import broadcast_if_small
from sluice.session import checkpoint_root

FREQUENT = 0.5  # of a host's pages must have a token of the template, so a template is no longer than two pages on average
LEAST_PAGES = 10  # fewer pages may say the same by chance
LINKED = 0.5  # of the characters: more is a menu, unless it is a heading or paragraph
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}

# Kinds of slot: left out, used where a page has no marked content, and marked content.
CLOSED, OPEN, MARKED = range(3)
TOKENS = "array<struct<token: long, parent: long, depth: int, role: int, times: int, size: long, linked: long>>"
TOKENS_TYPE = pa.list_(pa.struct([("token", pa.int64()), ("parent", pa.int64()), ("depth", pa.int32()), ("role", pa.int32()),
                                  ("times", pa.int32()), ("size", pa.int64()), ("linked", pa.int64())]))
TEMPLATE = "struct<slots: array<long>, kinds: array<int>, fixed: array<long>>"
FIXED_TEXT = -1  # role of a piece of text


def _slot(outer: int, role: int) -> int:
    """An element's kind of slot, by that of the one around it and by its role."""
    if outer == CLOSED or role == OUTSIDE or role == HEADER and outer != MARKED:
        return CLOSED
    return MARKED if role == CONTENT else outer


def page_tokens(html: str | None) -> list[dict]:
    """Each token of the page once: what it lies in, how often it occurs, and the characters directly in it."""
    found = {0: {"token": 0, "parent": 0, "depth": 0, "role": PLAIN, "times": 1, "size": 0, "linked": 0}}
    last: tuple[Element, ...] = ()

    def seen(token: int, parent: int, depth: int, role: int, again: bool) -> dict:
        own = found.setdefault(token, {"token": token, "parent": parent, "depth": depth, "role": role, "times": 0, "size": 0, "linked": 0})
        own["times"] += again
        return own

    for block in text_blocks(html):
        for depth, (outer, element) in enumerate(pairwise(block.path), 1):
            seen(element.token, outer.token, depth, element.role, depth >= len(last) or last[depth] is not element)
        last, inner, size = block.path, block.path[-1], len("".join(block.text.split()))
        seen(digest(inner.token, "text", block.text), inner.token, len(last), FIXED_TEXT, True)["size"] += size
        found[inner.token]["size"] += size
        found[inner.token]["linked"] += 0 if inner.tag in PROSE else block.linked
    return list(found.values())


def nest_classes(tokens: list[dict]) -> dict:
    """A host's template from its frequent tokens: the kinds of its slots, and the text that is part of it."""
    elements = {token["token"]: token for token in sorted(tokens, key=itemgetter("depth", "token")) if token["role"] != FIXED_TEXT}
    classes = defaultdict(list)
    for token in elements.values():
        classes[token["vector"]].append(token)
    kinds, waiting = {}, list(classes.values())
    while waiting:
        valid, later = [], []
        for members in waiting:
            around = kinds.keys() | {token["token"] for token in members}
            (valid if all(token["parent"] in around for token in members) else later).append(members)
        if not valid:
            break
        for token in chain.from_iterable(valid):
            kind = _slot(kinds.get(token["parent"], OPEN), token["role"])
            kinds[token["token"]] = CLOSED if kind == OPEN and token["linked"] > LINKED * token["size"] else kind
        waiting = later

    def in_template(text: dict) -> bool:
        """Whether the text is in the class of an element around it: it is on every page that has the element."""
        around = text["parent"]
        while around in kinds:
            if elements[around]["vector"] == text["vector"]:
                return True
            if not around:
                break
            around = elements[around]["parent"]
        return False

    fixed = [token for token in tokens if token["role"] == FIXED_TEXT and in_template(token)]
    said = sum(token["size"] for token in elements.values())
    if sum(token["size"] for token in fixed) > said / 2:
        fixed = []  # pages that say mostly the same are copies
    return {"slots": list(kinds), "kinds": list(kinds.values()), "fixed": [token["token"] for token in fixed]}


def fill_slots(html: str | None, template: dict | None) -> str:
    """What the page has in the slots for content, one line for each block."""
    template = template or {"slots": [], "kinds": [], "fixed": []}
    kinds, fixed = dict(zip(template["slots"], template["kinds"])), set(template["fixed"])
    texts: dict[int, list[str]] = {CLOSED: [], OPEN: [], MARKED: []}
    for block in text_blocks(html):
        kind = OPEN
        for element in block.path[1:]:
            kind = kinds[element.token] if element.token in kinds else _slot(kind, element.role)
        if digest(block.path[-1].token, "text", block.text) not in fixed:
            texts[kind].append(block.text)
    return "\n".join(texts[MARKED] or texts[OPEN])


def host_templates(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """``(host, template)`` for every host with a name.

    How often a token occurs in each page is compared by an exclusive or of hashes,
    which Spark adds up before it shuffles; only tokens that half of a host's pages
    have are gathered.
    """

    @F.arrow_udf(TOKENS)
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.chunked_array([pa.array(map(page_tokens, step), TOKENS_TYPE) for step in steps(batch)], TOKENS_TYPE).combine_chunks()

    @F.arrow_udf(TEMPLATE)
    def nest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("slots", pa.list_(pa.int64())), ("kinds", pa.list_(pa.int32())), ("fixed", pa.list_(pa.int64()))])
        for batch in batches:
            yield pa.array([nest_classes(tokens.as_py()) for tokens in batch], kind)

    named = pages.select(F.col(host).alias("host"), F.col(html).alias("html")).where("host <> ''")
    tokens = (named.select("host", F.monotonically_increasing_id().alias("page"), read.asNondeterministic()("html").alias("tokens"))
              .select("host", "page", F.inline("tokens")))
    counted = tokens.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count("*").alias("pages"),
        *[F.first(name).alias(name) for name in ("parent", "depth", "role")], *[F.sum(name).alias(name) for name in ("size", "linked")])
    hosts = broadcast_if_small(named.groupBy("host").agg(F.count("*").alias("all_pages")))
    frequent = counted.join(hosts, "host").where(
        (F.col("pages") >= FREQUENT * F.col("all_pages")) & ((F.col("role") != FIXED_TEXT) | (F.col("pages") >= LEAST_PAGES)))
    members = F.collect_list(F.struct("token", "parent", "depth", "role", "vector", "size", "linked"))
    return frequent.groupBy("host").agg(members.alias("tokens")).select("host", nest.asNondeterministic()("tokens").alias("template"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """Replace ``html`` by ``text``: the page's main text, one line for each block, empty if there is none.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments and
    what a host says on all its pages are left out. White space within a block is
    one blank. Pages whose URL is NULL or names no host are read without a template;
    repeated rows are pages of their own. NULL and empty HTML gives an empty text.
    """
    checkpoint_root(pages.sparkSession)

    @F.arrow_udf("string")
    def fill(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for own, template in batches:
            yield pa.array([fill_slots(page.as_py(), shared.as_py()) for page, shared in zip(own, template)], pa.string())

    rows = pages.select(F.struct("*").alias("row"), url_parts(url)[0].alias("host"), F.col(html).alias("html"))
    filled = rows.join(broadcast_if_small(host_templates(rows)), "host", "left").withColumn(
        "filled", fill.asNondeterministic()("html", "template"))
    kept = [F.col("row")[name].alias(name) for name in pages.columns if name not in (html, text)]
    return filled.select(*kept, F.col("filled").alias(text))
