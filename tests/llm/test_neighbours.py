"""Nearest neighbours: recall against brute force, exact scores and ties."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice.llm import neighbours


def brute(vectors, queries, k):
    ids = np.array(sorted(vectors))
    units = np.array([vectors[i] for i in ids], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = {}
    for q in queries:
        score = units @ units[np.searchsorted(ids, q)]
        order = [i for i in np.lexsort((ids, -np.round(score, 12))) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), score[i]) for i in order]
    return found


@pytest.mark.parametrize("table", ["sf0.01", "sf0.1"])
def test_recall(spark, table, sf001):
    df = spark.read.parquet(f"{sf001.removesuffix('sf0.01')}{table}/embeddings.parquet")
    vectors = {r.vec_id: r.embedding for r in df.collect()}
    expected = brute(vectors, [i for i in vectors if i % 50 == 0], 5)
    rows = neighbours.nearest(df, F.col("id") % 50 == 0).collect()
    scores = {(q, i): s for q, found in expected.items() for i, s in found}
    hits = [r for r in rows if (r.query_id, r.id) in scores]
    print(table, len(hits) / len(scores))
    assert len(hits) >= 0.95 * len(scores) and len(rows) == len(scores)
    assert all(math.isclose(r.score, scores[r.query_id, r.id], abs_tol=1e-12) for r in hits)


def test_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 16)  # as many lists as some 300,000 vectors would have
    points = np.random.default_rng(4).standard_normal((20_000, 64))
    df = spark.createDataFrame(pa.table({"vec_id": range(len(points)), "embedding": points.tolist()}))
    expected = brute(dict(enumerate(points)), range(0, len(points), 100), 5)
    wanted = {(q, i) for q, found in expected.items() for i, _ in found}
    rows = neighbours.nearest(df, F.col("id") % 100 == 0).collect()
    assert len(rows) == len(wanted)
    assert len(wanted & {(r.query_id, r.id) for r in rows}) >= 0.9 * len(wanted)


def test_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_SIZE", 3)
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(0, 200)] + [
        (300, [2.0, 4.0]), (301, [1.0, 0.0]), (302, None), (303, [0.0, 0.0]), (304, [nan, 1.0]), (305, [inf, 1.0]),
        (306, [None, 1.0]), (307, []), (308, [1.0]), (301, [1.0, 0.0]), (None, [1.0, 2.0]), (350, [1e200, 2e200])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    found = {}
    for r in neighbours.nearest(df, F.col("id") % 50 == 0, k=3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    assert found == {0: [1, 2, 3], 50: [0, 1, 2], 100: [0, 1, 2], 150: [0, 1, 2], 300: [0, 1, 2], 350: [0, 1, 2]}
    few = df.where("vec_id in (300, 301)")
    assert [(r.query_id, r.rank, r.id) for r in neighbours.nearest(few, F.col("id") == 300).collect()] == [(300, 1, 301)]
    assert neighbours.nearest(df.limit(0), F.col("id") == 1).collect() == []


def test_graph_finds_the_nearest_centroids():
    rng = np.random.default_rng(8)
    for count in (1, 2, 30, 1500):
        centroids = neighbours.balanced_centroids(rng.standard_normal((count * 16, 24)), 16)[:count]
        points = rng.standard_normal((300, 24)).astype(np.float32)
        squares = ((points[:, None] - centroids) ** 2).sum(axis=2)
        wanted = min(10, len(centroids))
        best = np.argsort(squares, axis=1)[:, :wanted]
        found, distance = neighbours.CentroidGraph(centroids).search(points, 10)
        hits = sum(len({*a[np.isfinite(d)]} & {*b}) for a, d, b in zip(found, distance, best))
        assert hits >= 0.97 * best.size and np.allclose(distance[:, 0], squares[np.arange(300), found[:, 0]], atol=1e-3)


def test_exact_search_misses_nothing(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 32)
    monkeypatch.setattr(neighbours, "PROBE_GROWTH", 0.0)
    points = np.random.default_rng(6).standard_normal((3000, 48))
    df = spark.createDataFrame(pa.table({"vec_id": range(len(points)), "embedding": points.tolist()}))
    expected = brute(dict(enumerate(points)), range(0, len(points), 100), 5)
    rows = neighbours.nearest(df, F.col("id") % 100 == 0, exact=True).collect()
    assert {(r.query_id, r.id) for r in rows} == {(q, i) for q, found in expected.items() for i, _ in found}


def test_a_block_scores_few_candidates_and_loses_none(monkeypatch):
    rng = np.random.default_rng(3)
    held, wanted = rng.standard_normal((4000, 32)), rng.standard_normal((50, 32))
    held[:900] = held[0]  # equal vectors
    ids = rng.permutation(len(held))
    lists = [[i % 3, 3] if i % 2 else [i % 3] for i in range(len(held))]
    theirs = pa.table({"id": ids, "id_vector": held.tolist(), "lists": lists})
    ours = pa.table({"asked": range(50), "asked_vector": wanted.tolist(), "lists": [[0, 1, 2, 3]] * 50})
    scored, exactly = [], neighbours._exact_units
    monkeypatch.setattr(neighbours, "_exact_units", lambda vectors: scored.append(len(vectors)) or exactly(vectors))
    asked, found, score = neighbours._best_in_block(ours, theirs, 6)
    assert sum(scored) < 4000 + 3 * 50 + 50 * 4 * 20  # the rows themselves, then a few for each query and list
    all_scores = exactly(wanted) @ exactly(held).T
    for query in range(50):
        best = np.lexsort((ids, -np.round(all_scores[query], 12)))[:6]
        assert found[asked == query].tolist() == ids[best].tolist()
        assert np.allclose(score[asked == query], all_scores[query][best], atol=1e-12)
