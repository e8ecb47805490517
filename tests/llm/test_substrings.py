"""Repeated passages against counting all windows in plain Python."""

import random
from collections import Counter

import pytest

from sluice.llm import substrings


def slow_cut(texts, window):
    words = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(own[i:i + window]) for own in words for i in range(len(own) - window + 1))
    results = []
    for own in words:
        gone = {j for i in range(len(own) - window + 1) if seen[tuple(own[i:i + window])] > 1 for j in range(i, i + window)}
        results.append((len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    return results


@pytest.mark.parametrize("small", [False, True])
def test_like_brute_force(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(substrings, "ROWS_PER_STRETCH", 7)
        monkeypatch.setattr(substrings, "BYTES_PER_RANGE", 900)
    rng = random.Random(4)
    passages = [" ".join(f"p{rng.randrange(40)}" for _ in range(rng.randint(4, 30))) for _ in range(12)]
    texts = [None, "", " \t", "one", "a a a a a a a a a a", "É  é x\x1cy z"] + [
        "\n".join(rng.choice(passages) if rng.random() < 0.3 else f"w{rng.randrange(10**6)} u{rng.randrange(9)}"
                  for _ in range(rng.randint(0, 12))) for _ in range(150)]
    texts += texts[10:13] + ["long " + " ".join(f"n{i % 5000}" for i in range(30000))]
    df = spark.createDataFrame([(i % 140 or None, t, i, "x") for i, t in enumerate(texts)],
                               "doc_id long, text string, at int, removed string")
    found = substrings.remove_repeats(df, window=5).orderBy("at").collect()
    assert [(r.n_words, sum(i.end - i.start for i in r.removed), r.text or "") for r in found] == slow_cut(texts, 5)
    assert found[0].text is None and found[1].text == ""
    assert all(a.end < b.start for r in found for a, b in zip(r.removed, r.removed[1:]))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.remove_repeats(empty).collect() == []
