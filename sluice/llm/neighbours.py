"""Approximate nearest neighbours over balanced posting lists.

A sample of the vectors is halved again and again into clusters of like size,
whose centroids every worker holds as a graph of near ones and searches along its
links. Each vector is filed under its nearest centroid and, near a boundary, under others
almost as near. A query reads only lists whose centroids are not much farther
than its nearest one, more of them the more lists there are. Lists that lie near
each other form a block: a vector or a query travels once to each block that holds
any of its lists. There single precision finds the few candidates that may be
among the nearest, and only they are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import checkpoint_root, materialize

LIST_SIZE = 256  # vectors a posting list should hold
MOST_LISTS = 8192  # beyond, lists grow and are searched in parts
SAMPLE, LEAST_SAMPLE = 16, 1000  # sampled vectors for each list, and in all
BLOCKS = 256  # groups of neighbouring lists, at most about twice as many
PART_SIZE = 200_000  # vectors of one block, and queries to it, that a task scores together
COPIES, COPY_RATIO = 6, 1.15  # lists that may hold a vector; their distance relative to the nearest
LEAST_PROBES, PROBE_RATIO = 24, 1.5  # the same for the lists that a query reads, at least
PROBE_GROWTH = 2.0  # lists read for each square root of their number; keeps recall over 0.9 on evenly spread vectors
STEP = 250  # vectors that search the centroids together
LINKS = 24  # centroids that each one is linked to, itself included
LEAST_HELD, FOLLOWED = 40, 8  # centroids that a search holds at least, and those whose links it follows at once
COMPARED = 100  # queries scored together against a list
SLACK = 1e-5  # more than single precision can be off in a cosine


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, for any length that a double can square."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def balanced_centroids(points: np.ndarray, most: int) -> np.ndarray:
    """Centroids of clusters of at most ``most`` points, found by halving at the median between two poles."""
    centroids, waiting = [], [points]
    while waiting:
        part = waiting.pop()
        if len(part) > most:
            center = part.mean(axis=0)
            pole = part[np.argmax(((part - center) ** 2).sum(axis=1))]
            for _ in range(4):
                side = part @ (pole - center)
                upper = side >= np.median(side)
                pole, center = part[upper].mean(axis=0), part[~upper].mean(axis=0) if not upper.all() else center
            if not upper.all():
                waiting += [part[upper], part[~upper]]
                continue
        centroids.append(part.mean(axis=0))
    return np.array(centroids, np.float32)


def lists_to_read(lists: int) -> int:
    """How many posting lists a query reads: in a larger table its neighbours lie scattered over more of them."""
    return max(LEAST_PROBES, math.ceil(PROBE_GROWTH * math.sqrt(lists)))


class CentroidGraph:
    """Centroids linked to those nearest to them, so that a search visits only a path and what lies around its end."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.squares = centroids, (centroids ** 2).sum(axis=1)
        links = min(LINKS, len(centroids))
        self.links = np.concatenate([np.argpartition(self.squares - 2 * centroids[first:first + STEP] @ centroids.T, links - 1, axis=1)[:, :links]
                                     for first in range(0, len(centroids), STEP)])
        # Halving puts near clusters next to each other, so evenly spaced ones are spread over all of them.
        self.entries = np.arange(0, len(centroids), max(1, math.isqrt(len(centroids)) // 2))

    def search(self, points: np.ndarray, found: int) -> tuple[np.ndarray, np.ndarray]:
        """For each point the ``found`` nearest centroids reached, and their squared distances; infinite where there are fewer.

        All points go on together: each follows the links of the nearest centroids that
        it has not followed yet, until those it holds lead to none nearer. A centroid is
        measured once for each point, when a link first leads to it.
        """
        width, own = max(found, LEAST_HELD), (points ** 2).sum(axis=1)
        each, nearest = np.arange(len(points))[:, None], self.entries
        held = np.tile(nearest, (len(points), 1))
        distance = np.maximum(own[:, None] + self.squares[nearest] - 2 * points @ self.centroids[nearest].T, 0)
        followed, seen = np.zeros(held.shape, bool), np.zeros((len(points), len(self.centroids)), bool)
        seen[:, nearest] = True
        last = np.empty(seen.shape, np.int16)
        while True:
            if held.shape[1] > width:
                best = np.argpartition(distance, width - 1, axis=1)[:, :width]
                held, distance, followed = held[each, best], distance[each, best], followed[each, best]
            open_ = np.where(followed, np.inf, distance)
            if not np.isfinite(open_).any():
                best = np.argsort(distance, axis=1)[:, :found]
                return held[each, best], distance[each, best]
            some = min(FOLLOWED, held.shape[1])
            now = np.argpartition(open_, some - 1, axis=1)[:, :some]
            reached = self.links[held[each, now]].reshape(len(points), -1)
            place = np.arange(reached.shape[1], dtype=np.int16)
            last[each, reached] = place  # of several links to one centroid, one counts
            new = np.repeat(np.isfinite(open_[each, now]), self.links.shape[1], axis=1)
            new &= (last[each, reached] == place) & ~seen[each, reached]
            followed[each, now] = True
            point, at = np.nonzero(new)
            centroid = reached[point, at]
            seen[point, centroid] = True
            measured = np.full(reached.shape, np.inf, distance.dtype)
            inner = np.einsum("nd,nd->n", points[point], self.centroids[centroid])
            measured[point, at] = np.maximum(own[point] + self.squares[centroid] - 2 * inner, 0)
            held, distance = np.concatenate([held, reached], axis=1), np.concatenate([distance, measured], axis=1)
            followed = np.concatenate([followed, ~new], axis=1)


def near_centroids(points: np.ndarray, graph: CentroidGraph, found: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point and a centroid at most ``ratio`` times as far as its nearest, up to ``found`` each."""
    chosen, squares = graph.search(points, found)
    distance = np.sqrt(squares)
    point, at = np.nonzero(np.isfinite(distance) & (distance <= ratio * distance.min(axis=1, keepdims=True) + 1e-6))
    return point, chosen[point, at]


def _whole(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, in the precision they came in."""
    vectors = _whole(vectors)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _exact_units(vectors: np.ndarray) -> np.ndarray:
    return _unit(vectors.astype(np.float64))


def _rough_units(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in single precision, worked out a few at a time."""
    units = np.empty(vectors.shape, np.float32)
    for first in range(0, len(vectors), 10_000):
        units[first:first + 10_000] = _exact_units(vectors[first:first + 10_000])
    return units


def _with_lists(vectors: DataFrame, graph: Broadcast[CentroidGraph], found: int, ratio: float, per_block: int) -> DataFrame:
    """Add ``blocks``: for each block that holds posting lists of the vector, its number and those lists."""

    @F.arrow_udf("array<struct<block: int, lists: array<int>>>")
    def choose(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for first in range(0, len(batch), STEP):
                points = _rough_units(_matrix(batch.slice(first, STEP)))
                point, chosen = near_centroids(points, graph.value, found, ratio)
                order = np.lexsort((chosen, point))
                point, chosen = point[order], chosen[order].astype(np.int32)
                block = chosen // per_block
                starts = np.flatnonzero(np.append(True, (np.diff(point) != 0) | (np.diff(block) != 0)))
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(chosen)), pa.int32()), pa.array(chosen))
                ends = np.cumsum(np.bincount(point[starts], minlength=len(points)))
                yield pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(block[starts]), lists], ["block", "lists"]))

    return vectors.withColumn("blocks", choose.asNondeterministic()("vector"))


def _rows_by_list(lists: pa.ChunkedArray, kept: np.ndarray) -> dict[int, np.ndarray]:
    """The kept rows that belong to each list."""
    lists = _whole(lists)
    row, number = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
    row, number = row[kept[row]], number[kept[row]]
    order = np.argsort(number, kind="stable")
    return {int(number[own[0]]): row[own] for own in np.split(order, np.flatnonzero(np.diff(number[order])) + 1) if len(own)}


def _first_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Marks one row for each id, and of equal vectors only those with the ``most`` smallest ids."""
    _, once = np.unique(ids, return_index=True)
    chosen = np.ascontiguousarray(vectors[once])
    _, group = np.unique(chosen.view(np.dtype((np.void, chosen.itemsize * chosen.shape[1]))).ravel(), return_inverse=True)
    order = np.argsort(group, kind="stable")
    place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
    kept = np.zeros(len(ids), bool)
    kept[once[order[place < most]]] = True
    return kept


def _floor(scores: np.ndarray, count: int) -> np.ndarray:
    """For each row a value that at least ``count`` of its scores reach, and few more; -inf if it has fewer."""
    rows, columns = scores.shape
    if columns < count:
        return np.full(rows, -np.inf, scores.dtype)
    groups = 8 * count
    if columns >= 4 * groups:  # the best of each group are that many different scores
        scores = scores[:, :columns // groups * groups].reshape(rows, -1, groups).max(axis=1)
    place = scores.shape[1] - count
    return np.partition(scores, place, axis=1)[:, place]


def _best_in_block(ours: pa.Table, theirs: pa.Table, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(asked, id, score)``: the ``most`` nearest vectors for each query, in the lists of a block that it reads."""
    wanted, held, ids = _matrix(ours["asked_vector"]), _matrix(theirs["id_vector"]), theirs["id"].to_numpy()
    members = _rows_by_list(theirs["lists"], _first_copies(ids, held, most))
    points, units, exact = _rough_units(wanted), _rough_units(held), _exact_units(wanted)
    least = np.full(len(points), -np.inf, np.float32)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for number, asking in _rows_by_list(ours["lists"], np.ones(len(points), bool)).items():
        inside = members.get(number, ())
        if not len(inside):
            continue
        near = units[inside].T
        for first in range(0, len(asking), COMPARED):
            some = asking[first:first + COMPARED]
            rough = points[some] @ near
            least[some] = np.maximum(least[some], _floor(rough, most))
            at = np.flatnonzero(rough >= least[some][:, None] - np.float32(SLACK))
            query, other = some[at // len(inside)], inside[at % len(inside)]
            found.append((query, other, (_exact_units(held[other]) * exact[query]).sum(axis=1)))
    query, other, score = map(np.concatenate, zip(*found))
    order = np.lexsort((ids[other], -score, query))
    query, other, score = query[order], other[order], score[order]
    new = np.append(True, (np.diff(query) != 0) | (np.diff(other) != 0))[:len(query)]  # a vector may stand in several lists
    query, other, score = query[new], other[new], score[new]
    best = np.arange(len(query)) - np.searchsorted(query, query) < most
    return ours["asked"].to_numpy()[query[best]], ids[other[best]], score[best]


def usable_vectors(df: DataFrame, id_col: str, vector: str) -> tuple[DataFrame, int]:
    """``(id, vector)`` of the rows with an id and a finite vector that is not zero, of the most common length; and their number."""
    column = F.col(vector)
    if df.schema[vector].dataType != T.ArrayType(T.FloatType(), df.schema[vector].dataType.containsNull):
        column = column.cast("array<double>")
    rows = df.select(F.col(id_col).cast("long").alias("id"), column.alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (common[0] if common else 0)), common[1] if common else 0


def nearest(df: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector: str = "embedding", exact: bool = False) -> DataFrame:
    """``(query_id, rank, id, score)``: each query row's ``k`` nearest other rows found, by cosine.

    ``is_query`` is a condition on the column ``id``. Scores are exact cosines in
    double precision; equal ones are ranked by the smaller id. Rows that
    ``usable_vectors`` leaves out take no part. Of equal vectors only the ``k`` + 1
    smallest ids can ever be an answer, so a task compares no more of them, and equal queries
    are searched once. Ids should be unique; a repeated id counts once. With ``exact``
    each query reads all lists, so none of its neighbours is missed.
    """
    checkpoint_root(df.sparkSession)
    rows, count = usable_vectors(df, id_col, vector)
    lists = min(MOST_LISTS, count // LIST_SIZE + 1)
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(
        1_000_000 * min(1.0, max(LEAST_SAMPLE, SAMPLE * lists) / max(1, count)))
    sample = rows.where(chosen).select("vector").toArrow()["vector"] if count else []
    points = np.unique(_exact_units(_matrix(sample)), axis=0) if len(sample) else np.ones((1, 1))
    centroids = balanced_centroids(points, SAMPLE)
    shared = df.sparkSession.sparkContext.broadcast(CentroidGraph(centroids))
    per_block = -(-len(centroids) // BLOCKS)
    filed = materialize(_with_lists(rows, shared, 1 if exact else COPIES, COPY_RATIO, per_block))
    queries = filed.where(is_query).select("id", "vector").dropDuplicates(["id"])
    asked = queries.groupBy("vector").agg(F.min("id").alias("asked"))
    if exact:
        every = F.transform(F.sequence(F.lit(0), F.lit((len(centroids) - 1) // per_block)), lambda block: F.struct(
            block.alias("block"), F.sequence(block * per_block, F.least((block + 1) * per_block, F.lit(len(centroids))) - 1).alias("lists")))
        asked = asked.withColumn("blocks", every)
    else:
        asked = _with_lists(asked, shared, lists_to_read(len(centroids)), PROBE_RATIO, per_block)
    asked = materialize(asked)

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.explode("blocks.block").alias("block")).groupBy("block").agg(F.ceil(F.count("*") / PART_SIZE).alias(name))

    sizes = F.broadcast(parts(filed, "held_parts").join(parts(asked, "asked_parts"), "block"))

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row once in a block for every part of the other side; of its own side it is in one part."""
        return df.select(key, "vector", F.inline("blocks")).join(sizes, "block").select(
            "block", F.pmod(F.xxhash64(key), own).alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
            key, F.col("vector").alias(f"{key}_vector"), "lists")

    def compare(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = _best_in_block(ours, theirs, k + 1) if len(ours) and len(theirs) else ((), (), ())
        return pa.table([pa.array(values, kind) for values, kind in zip(found, (pa.int64(), pa.int64(), pa.float64()))], ["asked", "id", "score"])

    place = ["block", "held_parts", "asked_parts"]
    found = (dealt(asked, "asked", "asked_parts", "held_parts").groupBy(*place)
             .cogroup(dealt(filed, "id", "held_parts", "asked_parts").groupBy(*place))
             .applyInArrow(compare, "asked long, id long, score double")
             .repartition("asked").groupBy("asked", "id").agg(F.max("score").alias("score")))
    order = [F.desc("score"), "id"]
    few = found.withColumn("place", F.row_number().over(Window.partitionBy("asked").orderBy(*order))).where(F.col("place") <= k + 1)
    askers = queries.select(F.col("id").alias("query_id"), "vector").join(
        asked.select("asked", F.col("vector").alias("wanted")), F.col("vector") == F.col("wanted")).select("query_id", "asked")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return (askers.join(few, "asked").where("query_id <> id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
