"""Ranked lexical search without an index: one scan of all texts finds the best documents for each of many items.

The terms of all items form one Aho-Corasick automaton, each guarded by a
boundary on both sides, which counts their occurrences straight from the text.
Its outputs lead from a term to the items that hold it. Terms are runs of ASCII
letters and digits and of any other characters from U+0080 on; only A-Z are
lower-cased.

A term that ``df`` of the ``N`` documents with any term hold weighs
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of ``n`` terms, with
``L`` terms in all documents, scores for an item the sum over the item's terms of
``weight * (10**9 * tf // (1000 * tf + 8 * m))``, where ``m = 10 + 90 * n * N // L``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.arrow import steps
from sluice.session import checkpoint_root, materialize

# Bytes of UTF-8 with A-Z lower-cased and every ASCII character that is neither letter nor digit as a blank.
FOLDED = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
BLOCK_ITEMS = 2000
BLOCK_TERMS = 200_000
DOCUMENTS_TOGETHER = 64
HELD = 100_000  # candidates that a task gathers before it drops all but the best


def fold(text: str | None) -> bytes:
    """The text's terms, in order, with blanks between them."""
    return (text or "").encode().translate(FOLDED)


class ItemBlock:
    """Items of bounded number and size, with the terms that occur in them and the way from each term to its items."""

    def __init__(self, items: list[tuple[object, set[bytes]]]):
        self.names = [name for name, _ in items]
        self.terms = sorted(set().union(*(terms for _, terms in items)))
        number = {term: i for i, term in enumerate(self.terms)}
        pairs = np.array(sorted((number[term], i) for i, (_, terms) in enumerate(items) for term in terms), np.int64)
        pairs = pairs.reshape(-1, 2)
        self.items = pairs[:, 1]
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(self.terms) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        """Finds each term between two blanks; bytes stand as the characters of the same number."""
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", i)
        found.make_automaton()
        return found


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[ItemBlock]:
    """The items in blocks; rows of one id are one item, and items without a term are left out."""
    rows = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).orderBy("id").toLocalIterator()
    block, size = [], 0
    for name, own in groupby(rows, itemgetter("id")):
        terms = set().union(*(fold(row["text"]).split() for row in own))
        if terms:
            block.append((name, terms))
            size += len(terms)
        if len(block) >= BLOCK_ITEMS or size >= BLOCK_TERMS:
            yield ItemBlock(block)
            block, size = [], 0
    if block:
        yield ItemBlock(block)


def _count_terms(df: DataFrame, shared: Broadcast[ItemBlock], doc_id: str, text: str) -> DataFrame:
    """``(doc, n, terms, tf)``: each text's number of terms, and how often it has each of the block's."""

    @F.arrow_udf("struct<n: long, terms: array<int>, tf: array<int>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = shared.value.automaton()
        for batch in batches:
            length, terms, tf, ends = [], [], [], [0]
            for step in steps(batch):
                for own in step:
                    folded = fold(own)
                    seen = Counter(map(itemgetter(1), automaton.iter(f" {folded.decode('latin-1')} ")))
                    length.append(len(folded.split()))
                    terms.extend(seen)
                    tf.extend(seen.values())
                    ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(length, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(tf, pa.int32()))], ["n", "terms", "tf"])

    return df.select(F.col(doc_id).alias("doc"), scan.asNondeterministic()(F.col(text)).alias("found")).select("doc", "found.*")


class Best:
    """The highest-scoring documents of each item so far; ties go to the smaller document."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, np.int64)  # a score below this can't be among the best any more
        self.rows = np.empty((3, 0), np.int64)  # item, score, document
        self.new, self.held = [], 0

    def add(self, documents: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some documents, one row for each."""
        row, item = np.nonzero(scores >= self.least)
        self.new.append(np.stack([item, scores[row, item], documents[row]]))
        self.held += len(row)
        if self.held >= HELD:
            self.keep()

    def keep(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.new], axis=1)
        item, score, _ = rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        full = place == self.top - 1
        self.least[item[full]] = score[full]
        self.rows, self.new, self.held = rows[:, place < self.top], [], 0
        return self.rows


def _best_in_block(df: DataFrame, block: ItemBlock, doc_id: str, text: str, top: int) -> DataFrame:
    """``(item, doc, score)``: at most ``top`` documents for each item from each task."""
    context = df.sparkSession.sparkContext
    counted = materialize(_count_terms(df, context.broadcast(block), doc_id, text))
    documents, tokens = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.zeros(len(block.terms), np.int64)
    for term, df_ in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df_ + 1)))
    shared = context.broadcast((block.first, block.items, weight))
    items = len(block.names)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, item_of, weight = shared.value
        best = Best(items, top)
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_TOGETHER):
                doc, n, terms, tf = batch.slice(start, DOCUMENTS_TOGETHER).columns
                owner = np.repeat(np.arange(len(doc)), np.diff(terms.offsets.to_numpy()))
                m = 10 + 90 * n.to_numpy() * documents // max(1, tokens)
                term, times = terms.flatten().to_numpy(), tf.flatten().to_numpy().astype(np.int64)
                part = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * m[owner]))
                fan = first[term + 1] - first[term]
                at = np.arange(fan.sum()) + np.repeat(first[term] - (np.cumsum(fan) - fan), fan)
                scores = np.zeros((len(doc), items), np.int64)
                np.add.at(scores.reshape(-1), np.repeat(owner, fan) * items + item_of[at], np.repeat(part, fan))
                best.add(doc.to_numpy(), scores)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.keep()], ["item", "score", "doc"])

    found = (counted.where("doc is not null").select(F.col("doc").cast("long").alias("doc"), "n", "terms", "tf")
             .mapInArrow(rank, "item long, score long, doc long"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", place).where(F.col("rank") <= top)


def best_documents(df: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", top: int = 10) -> DataFrame:
    """``(item, rank, doc, score)``: each item's ``top`` highest-scoring documents with a score above 0.

    The columns are named as ``item_id`` and ``doc_id`` are; ids of documents are
    integers. Equal scores go by ascending id, and ranks are unique. Rows that
    repeat an item's id are one item. NULL and empty texts have no terms: such
    documents count nowhere and such items have no rows. Documents without an id
    count in the statistics only. Items beyond one block take a further scan.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    item_type, doc_type = items.schema[item_id].dataType, df.schema[doc_id].dataType
    found = spark.createDataFrame([], "item long, rank int, doc long, score long").withColumn("name", F.lit(None).cast(item_type))
    for block in _blocks(items, item_id, item_text):
        names = spark.createDataFrame(list(enumerate(block.names)), f"item long, name {item_type.simpleString()}")
        ranked = _best_in_block(df, block, doc_id, text, top).join(F.broadcast(names), "item")
        found = found.unionByName(ranked.select("item", "rank", "doc", "score", "name"))
    return found.select(F.col("name").alias(item_id), "rank", F.col("doc").cast(doc_type).alias(doc_id), "score")
