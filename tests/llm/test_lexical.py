"""Ranked search against a plain version that splits and scores every text in Python."""

import math
import random
import re
from collections import Counter

from sluice.llm import lexical

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda found: found[0].lower(), term) for term in TERMS.findall(text or "")]


def slow_search(documents, items, top):
    counted = [(i, Counter(terms_of(text))) for i, text in documents]
    counted = [(i, counts) for i, counts in counted if counts]
    many, length = len(counted), sum(sum(counts.values()) for _, counts in counted)
    holding = Counter(term for _, counts in counted for term in counts)
    rows = []
    for name, text in items:
        scores = []
        for i, counts in counted:
            m = 10 + 90 * sum(counts.values()) * many // length
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * holding[term] + 1)))
                        * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
                        for term in set(terms_of(text)) if term in counts)
            if score:
                scores.append((-score, i))
        rows += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return rows


def test_matches_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    words = ["the", "The", "ÉTÉ", "été", "x1", "l'eau", "a-b", "漢字", "b", "a", "\x00q", "q\x7f", "ßß", *map(str, range(40))]
    text = lambda most: rng.choice([" ", ", ", "\n", "  "]).join(rng.choices(words, k=rng.randrange(most)))
    documents = [(i, text(60)) for i in range(300)] + [(500, None), (501, ""), (502, " .,;"), (503, "b " * 100_000 + "été")]
    documents += [(600 + i, "twin words 7 7 7") for i in range(15)]
    items = [(i, text(12)) for i in range(25)] + [(30, None), (31, "..."), (32, "twin twin"), (33, "nowhere")]
    df = spark.createDataFrame([(i, own, "old", 1) for i, own in documents], "doc_id long, text string, score string, n int")
    benchmark = spark.createDataFrame(items, "item_id int, text string").repartition(3)
    for block, held in ((lexical.BLOCK_ITEMS, lexical.HELD), (7, 5)):
        monkeypatch.setattr(lexical, "BLOCK_ITEMS", block)
        monkeypatch.setattr(lexical, "HELD", held)
        found = lexical.best_documents(df.repartition(5), benchmark)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == sorted(slow_search(documents, items, 10))


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(2, "one two"), (2, "one two"), (1, "one"), (None, "one"), (4, "three")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one"), ("a", "two"), ("a", "two"), (None, "three")], "item_id string, text string")
    found = lexical.best_documents(df, items).collect()
    assert sorted((row.item_id or "", row.rank, row.doc_id) for row in found) == [("", 1, 4), ("a", 1, 2), ("a", 2, 2), ("a", 3, 1)]
    assert lexical.best_documents(df.limit(0), items).count() == 0
    assert lexical.best_documents(df, items.limit(0)).count() == 0
