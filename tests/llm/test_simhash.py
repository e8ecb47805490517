"""SimHash groups against brute force over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from sluice.llm import simhash
from sluice.llm.components import connected_components


def brute_components(points, near):
    label = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for p in points:
            for q in points:
                if near(p, q) and label[q] < label[p]:
                    label[p], changed = label[q], True
    return label


def slow_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t ", "One", "É two  THREE\nfour five", "a b c a b c a b c", "w " * 70000])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 3) % 2**64 == slow_fingerprint(text)


def clustered(rng, clusters, members):
    found = set()
    for _ in range(clusters):
        center = rng.getrandbits(64)
        for _ in range(members):
            value = center
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
            found.add(value - 2**64 if value >> 63 else value)
    return sorted(found)


@pytest.mark.parametrize("tree_size", [4096, 8])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    points = clustered(random.Random(5), 12, 25)
    df = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    links = simhash.link_fingerprints(df, 3)
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = brute_components(points, lambda p, q: ((p ^ q) & (2**64 - 1)).bit_count() <= 3)
    assert {p: found.get(p, p) for p in points} == expected


def test_tree_finds_every_neighbour():
    points = np.array(clustered(random.Random(6), 20, 20), np.int64).view(np.uint64)
    found = {(p, int(q)) for p, close in simhash.BkTree(points).near(points, 3) for q in close}
    values = points.tolist()
    assert found == {(i, j) for i, p in enumerate(values) for j, q in enumerate(values) if (p ^ q).bit_count() <= 3}


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 160)}}


def test_groups_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base + " more", "x"), (9, base, "y"), (9, base, "y"), (4, None, "z"), (6, "  ", "z"),
            (1, "something else entirely here", "w"), (None, base, "n")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    groups = simhash.near_duplicate_groups(df)
    assert sorted((r[0] or -1, r[2]) for r in groups.collect()) == [
        (-1, 3), (1, 1), (3, 3), (4, 4), (5, 3), (6, 4), (9, 3), (9, 3)]
    kept = simhash.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [
        (-1, base), (1, rows[6][1]), (3, base + " more"), (4, None)]
    assert simhash.keep_one_per_group(df.limit(0)).count() == 0
