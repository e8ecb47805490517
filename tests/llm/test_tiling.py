"""Greedy string tiling against a plain search, and leaks planted in small tables."""

import random
import time

import numpy as np
import pytest

from sluice.llm import tiling


def slow_tiles(item, document, shortest):
    """Repeatedly mark the longest common run of unmarked words; the total length covered."""
    used, taken, covered = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                n = 0
                while (i + n < len(item) and j + n < len(document) and item[i + n] == document[j + n]
                       and i + n not in used and j + n not in taken):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return covered
        used |= set(range(i, i + n))
        taken |= set(range(j, j + n))
        covered.append((i, j, n))


@pytest.mark.parametrize("seed", range(40))
def test_tiles(seed):
    rng = random.Random(seed)
    item = [rng.randrange(3 + seed % 5) for _ in range(rng.randrange(1, 30))]
    document = [rng.randrange(3 + seed % 5) for _ in range(rng.randrange(1, 40))]
    found = tiling.greedy_tiles(np.array(item), np.array(document), 3)
    assert found == slow_tiles(item, document, 3)


def test_reordered_passages_and_odd_rows(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    passage = " ".join(words[:20])
    moved = " ".join(words[10:20] + ["x"] + words[:10])
    benchmark = spark.createDataFrame(
        [(1, passage), (2, passage), (3, "too short"), (4, None), (5, " ".join(words[30:60])), (6, "")],
        "item_id long, text string")
    rows = [(1, f"Before, {passage.upper()}! After."), (2, moved), (3, " ".join(words[:15])), (4, None), (5, ""),
            (6, " ".join(words)), (6, " ".join(words)), (None, "clean " * 50000 + passage), (8, "too short")]
    df = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, leaks string")
    expected = [["1"], ["1"], [], [], [], ["1", "5"], ["1", "5"], ["1"], []]
    for block_words in (tiling.BLOCK_WORDS, 1):
        monkeypatch.setattr(tiling, "BLOCK_WORDS", block_words)
        found = tiling.with_leaks(df, benchmark).collect()
        assert [sorted(leak.item_id for leak in row.leaks) for row in found] == expected
        assert found[1].leaks[0].tiles == 2
    assert [r.leaks for r in tiling.with_leaks(df, benchmark.limit(0)).collect()] == [[]] * len(rows)
    assert tiling.with_leaks(df.limit(0), benchmark).count() == 0


def slow_leaks(items, texts, coverage=0.8):
    return [[name for name, words in items if sum(n for _, _, n in slow_tiles(words, text.split(), 5)) / len(words) >= coverage]
            for text in texts]


@pytest.mark.parametrize("seed", range(12))
def test_leaks_equal_those_of_a_plain_search(seed):
    rng = random.Random(seed)
    phrases = [[f"w{rng.randrange(40)}" for _ in range(rng.randrange(4, 9))] for _ in range(6)]
    made = lambda n: [word for _ in range(n) for word in rng.choice(phrases)]
    items = [(str(i), made(rng.randrange(1, 4))) for i in range(15)]
    items = [(name, words) for name, words in items if len(words) >= 5]
    texts = [" ".join(made(rng.randrange(0, 6))) for _ in range(15)]
    found = tiling.BenchmarkBlock(items, 5, 0.8).search(texts)
    assert [[leak["item_id"] for leak in own] for own in found] == slow_leaks(items, texts)


def test_common_opening_costs_nothing():
    opening = "which of the following is"
    items = [(str(i), f"{opening} {' '.join(f'i{i}x{j}' for j in range(12))}".split()) for i in range(2000)]
    block = tiling.BenchmarkBlock(items, 5, 0.8)
    start = time.process_time()
    found = block.search([f"{opening} t{i} and more" for i in range(500)] + [" ".join(items[7][1])])
    assert time.process_time() - start < 1
    assert not any(found[:-1]) and [leak["item_id"] for leak in found[-1]] == ["7"]


def test_text_without_spaces_and_equal_items(spark):
    item = "水は百度で沸騰しますか"
    benchmark = spark.createDataFrame([(3, item), (2, item), (5, None), (6, "x")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"問題：{item}？はい。"), (2, "水は冷たいです")], "doc_id long, text string")
    assert [[leak.item_id for leak in row.leaks] for row in tiling.with_leaks(docs, benchmark).orderBy("doc_id").collect()] == [["2"], []]
    assert {tuple(row) for row in tiling.equal_items(benchmark).collect()} == {("3", "2"), ("2", "2"), ("6", "6")}
