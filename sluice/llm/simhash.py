"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Two fingerprints within ``max_bits`` of each other agree on at least two of
``max_bits + 2`` blocks of bits, so each pair of agreeing blocks forms a shard
in which all its near neighbours meet. Every shard gets a BK-tree. Fingerprints
of a whole corpus have no size bound, so the trees travel to the queries by a
shuffle on the shard, not by broadcasting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.session import checkpoint_root, materialize

BITS = 64
TREE_SIZE = 4096  # larger shards are searched as pairs of parts of about this size


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    Words are runs without ASCII white space, A-Z lower-cased. A bit is set if it
    is set in over half the shingles' hashes, repeats included. A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[start:end], 42) for start, end in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], ">u8")
    set_in = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 65536):
        part = hashes[first:first + 65536]
        set_in += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_in > len(hashes)).view(">i8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", shingle: int = 3, output: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each row's whole text as a long; NULL texts have fingerprint 0."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, shingle) for text in texts.to_pylist()], pa.int64())

    return df.withColumn(output, fingerprints.asNondeterministic()(F.col(text)))


class BkTree:
    """A BK-tree over distinct unsigned fingerprints: children are keyed by their distance to the parent."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.children: dict[int, dict[int, int]] = {}  # parent -> distance -> child
        waiting = [(0, np.arange(1, len(points)))] if len(points) else []
        while waiting:
            parent, below = waiting.pop()
            distance = np.bitwise_count(points[below] ^ points[parent])
            edges = self.children[parent] = {}
            for edge in np.unique(distance).tolist():
                at_edge = below[distance == edge]
                edges[edge] = int(at_edge[0])
                waiting.append((int(at_edge[0]), at_edge[1:]))

    def near(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each point near any query, its index and the indexes of those queries.

        All queries walk down together; each follows only edges within the radius
        of its own distance to the parent.
        """
        waiting = [(0, np.arange(len(queries)))] if len(self.points) else []
        while waiting:
            point, asking = waiting.pop()
            distance = np.bitwise_count(queries[asking] ^ self.points[point]).astype(np.int16)
            close = asking[distance <= radius]
            if len(close):
                yield point, close
            for edge, child in self.children[point].items():
                onward = asking[np.abs(distance - edge) <= radius]
                if len(onward):
                    waiting.append((child, onward))


def link_points(values: list[int], max_bits: int) -> list[dict[str, int]]:
    """Links that join exactly the points that chains of near neighbours join, one for each point but the first."""
    values = np.array(sorted(values), np.int64)
    points = values.view(np.uint64)
    label = np.arange(len(points))
    if len(points) == 2:
        label[1] = 1 - int(np.bitwise_count(points[:1] ^ points[1:])[0] <= max_bits)
    else:
        for point, close in BkTree(points).near(points, max_bits):
            joined = np.unique(label[close])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    moved = np.flatnonzero(label != np.arange(len(points)))
    return [{"a": a, "b": b} for a, b in zip(values[moved].tolist(), values[label[moved]].tolist())]


def link_fingerprints(distinct: DataFrame, max_bits: int = 3, column: str = "fingerprint") -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints which chains of ``max_bits`` or fewer differing bits connect."""
    blocks = max_bits + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept) for kept in combinations(range(blocks), 2)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    shards = distinct.select(F.col(column).alias("point"), F.posexplode(F.array(
        *[F.col(column).bitwiseAND(F.lit(mask)) for mask in signed])).alias("mask", "shared"))
    sizes = shards.groupBy("mask", "shared").count().where("count > 1")
    parts = F.ceil(F.col("count") / TREE_SIZE)
    own = F.pmod(F.xxhash64("point"), parts)
    met = (shards.join(sizes, ["mask", "shared"])
           .select("mask", "shared", "point", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
           .groupBy("mask", "shared", F.least("own", "other"), F.greatest("own", "other"))
           .agg(F.collect_list("point").alias("points")).where("size(points) > 1"))

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def link(groups: pa.Array) -> pa.Array:
        return pa.array([link_points(points, max_bits) for points in groups.to_pylist()],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return met.select(F.explode(link("points")).alias("link")).select("link.a", "link.b").distinct()


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row: documents linked by near fingerprints share a component.

    ``component_id`` is the smallest id that can be reached, NULL if none of the
    component's rows has an id. Repeated rows each appear. Texts without words
    share fingerprint 0 and are linked like any other.
    """
    checkpoint_root(df.sparkSession)
    prints = materialize(with_fingerprint(df.select(F.col(id_col), F.col(text).alias("_text")), "_text", shingle)
                         .select(F.col(id_col).alias("id"), "fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    placed = materialize(distinct.join(linked, distinct.fingerprint == linked.node, "left")
                         .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(named, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(df: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                       max_bits: int = 3) -> DataFrame:
    """The rows of ``df`` without near duplicates: each group keeps the document with the smallest id.

    Of rows equal in id and text one stays. Rows without an id stand for
    themselves and stay. Columns are unchanged.
    """
    groups = near_duplicate_groups(df.where(F.col(id_col).isNotNull()), id_col, text, shingle, max_bits)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    survivors = df.join(kept, id_col, "left_semi").select(
        F.struct(*df.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"))
    return (survivors.dropDuplicates(["id", "hash"]).select("row.*")
            .unionByName(df.where(F.col(id_col).isNull())).select(df.columns))
