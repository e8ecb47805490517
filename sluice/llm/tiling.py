"""Benchmark decontamination by greedy string tiling.

A benchmark item counts as leaked into a document when tiles, which are runs of
words that both hold, cover most of the item. Tiles may stand in any order, so a
passage whose sentences were moved about is still caught. Only documents that
share a seed, a run of ``min_match`` words, with an item are tiled against it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrow import stretches
from sluice.session import checkpoint_root, materialize

UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"  # no spaces between words
WORDS = re.compile(r"\w+")
WORDS_AND_SIGNS = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd
BLOCK_WORDS = 2_000_000  # benchmark words that one pass over the documents looks for
STRETCH = 1_000_000  # characters searched together
MATCHES = "array<struct<item_id: string, coverage: double, tiles: int>>"


def split_words(text: str | None) -> list[str]:
    """Lower-cased words; in scripts that put no spaces between words, each character is one."""
    return (WORDS if text is None or text.isascii() else WORDS_AND_SIGNS).findall((text or "").lower())


def _powers(count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.full(count, FACTOR)]).cumprod(dtype=np.uint64)


class Windows:
    """Karp-Rabin codes of a word sequence's windows of any length, from one running sum."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.free = np.ones(len(words), bool)
        self.powers = _powers(len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
            (words.astype(np.uint64) + np.uint64(1)) * self.powers[:len(words)], dtype=np.uint64)])

    def codes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and code of every window of free words; equal windows have equal codes."""
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(taken[length:] == taken[:len(taken) - length])
        shift = self.powers[len(self.words) - starts]
        return starts, (self.sums[starts + length] - self.sums[starts]) * shift


def greedy_tiles(item: np.ndarray, document: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Tiles ``(start in item, start in document, length)``: the longest common free runs, marked first come first."""
    size = max(len(item), len(document))
    ours, theirs = (Windows(np.pad(words, (0, size - len(words)), constant_values=absent))
                    for words, absent in ((item, -1), (document, -2)))
    ours.free[len(item):] = theirs.free[len(document):] = False

    def common(length: int) -> list[tuple[int, int]]:
        starts, codes = ours.codes(length)
        other, others = theirs.codes(length)
        order = np.argsort(others, kind="stable")
        low, high = (np.searchsorted(others[order], codes, side) for side in ("left", "right"))
        return [(start, other[order[at]]) for start, first, last in zip(starts.tolist(), low.tolist(), high.tolist())
                for at in range(first, last)
                if np.array_equal(item[start:start + length], document[other[order[at]]:other[order[at]] + length])]

    tiles, longest = [], min(len(item), len(document))
    while longest >= min_match and common(min_match):
        shortest = min_match  # the longest length with a common run lies from here to ``longest``
        while shortest < longest:
            middle = (shortest + longest + 1) // 2
            shortest, longest = (middle, longest) if common(middle) else (shortest, middle - 1)
        for start, at in common(longest):
            if ours.free[start:start + longest].all() and theirs.free[at:at + longest].all():
                ours.free[start:start + longest] = theirs.free[at:at + longest] = False
                tiles.append((start, int(at), longest))
    return tiles


class BenchmarkBlock:
    """Some benchmark items with an index of their telling seeds.

    Seeds that stand in many items, such as a common opening, are left out of an
    item's index as long as they could not cover enough of it by themselves. A text
    that leaks the item thus holds at least one of the seeds that are left.
    """

    def __init__(self, items: list[tuple[str, list[str]]], min_match: int, coverage: float):
        self.min_match, self.coverage = min_match, coverage
        self.names = [name for name, _ in items]
        self.known: dict[str, int] = {}
        self.items = [np.array([self.known.setdefault(word, len(self.known)) for word in words]) for _, words in items]
        own = [self._seeds(item)[1] for item in self.items]
        every = np.concatenate(own) if own else np.zeros(0, np.uint64)
        _, place, counts = np.unique(every, return_inverse=True, return_counts=True)
        bounds = np.cumsum([0, *map(len, own)])
        telling = [self._telling(counts[place[first:last]]) for first, last in zip(bounds, bounds[1:])]
        codes = np.concatenate([seeds[chosen] for seeds, chosen in zip(own, telling)]) if own else every
        owner = np.repeat(np.arange(len(items)), [chosen.sum() for chosen in telling])
        order = np.argsort(codes, kind="stable")
        self.codes, self.owner = codes[order], owner[order]

    def _telling(self, counts: np.ndarray) -> np.ndarray:
        """Which seeds of an item to look up, by how often each stands in all items: the rarest that cannot all be missed."""
        rank = np.empty(len(counts), int)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        around = np.pad(rank, self.min_match - 1, constant_values=len(counts))
        covered_from = np.sort(np.lib.stride_tricks.sliding_window_view(around, self.min_match).min(axis=1))
        return rank >= covered_from[self._needed(len(covered_from)) - 1]

    def _needed(self, words: int) -> int:
        """The fewest covered words that make an item of so many words leaked."""
        return max(1, ceil(self.coverage * words - 1e-9))

    def _seeds(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and code of each run of ``min_match`` known words; -1 marks unknown words and text ends."""
        count = max(0, len(words) - self.min_match + 1)
        code, whole = np.zeros(count, np.uint64), np.ones(count, bool)
        for i in range(self.min_match):
            part = words[i:i + count]
            whole &= part >= 0
            code = code * FACTOR + part.astype(np.uint64) + np.uint64(1)
        starts = np.flatnonzero(whole)
        return starts, code[starts]

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """The items that each text leaks."""
        split = [split_words(text) + [""] for text in texts]
        words = np.array([self.known.get(word, -1) for own in split for word in own])
        bounds = np.cumsum([0, *map(len, split)])
        starts, codes = self._seeds(words)
        low, high = (np.searchsorted(self.codes, codes, side) for side in ("left", "right"))
        shared = np.flatnonzero(high > low)
        counts = (high - low)[shared]
        seed = np.arange(counts.sum()) + np.repeat(low[shared] - (np.cumsum(counts) - counts), counts)
        text = np.repeat(np.searchsorted(bounds, starts[shared], "right") - 1, counts)
        found: list[list[dict]] = [[] for _ in texts]
        for pair in np.unique(text * len(self.items) + self.owner[seed]).tolist():
            document, owner = divmod(pair, len(self.items))
            item, needed = self.items[owner], self._needed(len(self.items[owner]))
            first, last = np.searchsorted(starts, bounds[document:document + 2])
            at = np.flatnonzero(np.isin(self._seeds(item)[1], codes[first:last]))
            if np.minimum(np.diff(at, append=len(item)), self.min_match).sum() < needed:
                continue  # even if every shared seed became a tile, they would cover too little
            tiles = greedy_tiles(item, words[bounds[document]:bounds[document + 1] - 1], self.min_match)
            covered = sum(length for _, _, length in tiles)
            if covered >= needed:
                found[document].append({"item_id": self.names[owner], "coverage": covered / len(item), "tiles": len(tiles)})
        return found


def equal_items(benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(item_id, searched_as)``, both as text: the smallest id among the items of equal text, under which leaks name them."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    return items.join(items.groupBy("text").agg(F.min("item_id").alias("searched_as")), "text").select("item_id", "searched_as")


def _blocks(benchmark: DataFrame, item_id: str, item_text: str, min_match: int,
            coverage: float) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of bounded size; items of equal text count once, under the smallest id."""
    items = (benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
             .where("text is not null").groupBy("text").agg(F.min("id").alias("id")))
    block, size = [], 0
    for row in items.toLocalIterator():
        words = split_words(row.text)
        if len(words) >= min_match:
            block.append((row.id, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield BenchmarkBlock(block, min_match, coverage)
            block, size = [], 0
    if block:
        yield BenchmarkBlock(block, min_match, coverage)


def with_leaks(df: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", min_match: int = 5, coverage: float = 0.8) -> DataFrame:
    """Add ``leaks``: the benchmark items of which at least ``coverage`` of the words are tiled by the row's text.

    Each entry holds the item's id as text, the covered share and the number of
    tiles; a clean row has an empty list. Case and punctuation do not count.
    Items of fewer than ``min_match`` words prove nothing and are left out, as
    are NULL items. Items of equal text count once; ``equal_items`` lists them. A benchmark too large for one block is searched in several
    passes, so its size is no limit.
    """
    checkpoint_root(df.sparkSession)
    found = df.withColumn("leaks", F.array().cast(MATCHES))
    for number, block in enumerate(_blocks(benchmark, item_id, item_text, min_match, coverage)):
        if number:
            found = materialize(found)
        search = _search(df.sparkSession.sparkContext.broadcast(block))
        found = found.withColumn("leaks", F.concat("leaks", search(F.col(text))))
    return found


def _search(shared: Broadcast[BenchmarkBlock]) -> Callable[[Column], Column]:

    @F.arrow_udf(MATCHES)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("coverage", pa.float64()), ("tiles", pa.int32())]))
        for batch in batches:
            for texts in stretches(batch, STRETCH):
                yield pa.array(shared.value.search(texts), kind)

    return search.asNondeterministic()
