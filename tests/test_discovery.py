"""Keys, dependencies and references of small tables against a plain search over all column sets and pairs."""

from __future__ import annotations

import math
import random
from itertools import combinations

from sluice.operators import discovery


def plain(value):
    return "nan" if isinstance(value, float) and math.isnan(value) else value


def slow_search(names, rows):
    def groups(columns):
        found = {}
        for row in rows:
            found.setdefault(tuple(row[i] for i in columns), []).append(row)
        return found.values()

    sets = [columns for size in range(len(names) + 1) for columns in combinations(range(len(names)), size)]
    is_key = {columns: all(len(group) == 1 for group in groups(columns)) for columns in sets}
    fixes = {(columns, i): all(len({row[i] for row in group}) == 1 for group in groups(columns)) for columns in sets for i in range(len(names)) if i not in columns}
    smaller = lambda columns: [other for other in sets if set(other) < set(columns)]
    listed = lambda columns: tuple(sorted(names[i] for i in columns))
    return ({(listed(columns), None) for columns in sets if is_key[columns] and not any(map(is_key.get, smaller(columns)))}
            | {(listed(columns), names[i]) for (columns, i), holds in fixes.items()
               if holds and not is_key[columns] and not any(fixes.get((other, i)) for other in smaller(columns))})


def test_keys_and_dependencies(spark, monkeypatch):
    rng = random.Random(5)
    for size, evidence in ((40, 2000), (150, 3), (1, 2), (0, 2)):
        monkeypatch.setattr(discovery, "EVIDENCE_ROWS", evidence)
        rows = []
        for i in range(size):
            a, b = rng.randrange(6), rng.randrange(5)
            rows.append((a, rng.choice([None, math.nan, 0.0, -0.0, 1.5]), f"{a % 3}", i // 2 * 2 + (i % 2 if size < 100 else 0), b, "same"))
        df = spark.createDataFrame(rows, "`b.x` int, a double, d string, c long, e int, f string")
        found = discovery.keys_and_dependencies(df)
        assert len(found) == len(set(found)) and set(found) == slow_search(df.columns, [tuple(map(plain, row)) for row in rows])


def test_references(spark, monkeypatch):
    parent = spark.createDataFrame([(1, 1.0, "a"), (2, math.nan, "b"), (3, 0.0, None)], "id long, x double, label string")
    child = spark.createDataFrame([(1, 1, -0.0, "A"), (1, 2, math.nan, "b "), (None, 9, None, "b")], "parent long, other long, y double, note string")
    expected = {("child", "parent", "parent", "id", 1, 1, True, True), ("parent", "id", "child", "parent", 3, 1, False, False),
                ("child", "other", "parent", "id", 3, 2, False, True), ("parent", "id", "child", "other", 3, 2, False, True),
                ("child", "parent", "child", "other", 1, 1, True, True), ("child", "other", "child", "parent", 3, 1, False, False),
                ("child", "y", "parent", "x", 2, 2, True, True), ("parent", "x", "child", "y", 3, 2, False, True),
                ("child", "note", "parent", "label", 3, 1, False, True), ("parent", "label", "child", "note", 2, 1, False, True)}
    for bits in (discovery.BITS, 2):
        monkeypatch.setattr(discovery, "BITS", bits)
        assert {tuple(row) for row in discovery.discover_references({"parent": parent, "child": child}).collect()} == expected


def test_false_keys_are_not_shuffled_whole(spark, monkeypatch):
    """Of column sets that are no keys only a share of the groups is compared, whatever the first rows look like."""
    looked, differing = [], discovery._differing
    monkeypatch.setattr(discovery, "_differing", lambda hashes, sets, compared, share=1: looked.append((share, sets)) or differing(hashes, sets, compared, share))
    df = spark.range(60_000).selectExpr("id", "(id * 7919) % 30000 a", "(id * 104729) % 29989 b")
    assert set(discovery.keys_and_dependencies(df)) == {(("id",), None), (("a", "b"), None)}
    assert {columns for share, sets in looked if share == 1 for columns in sets} == {(0,), (1, 2)}


def test_memory_for_a_value_does_not_grow_with_the_columns(spark, capsys):
    df = spark.range(5).selectExpr(*[f"id + {i} c{i}" for i in range(40)])
    discovery._pattern_counts([(df, name) for name in df.columns]).explain()
    plan = capsys.readouterr().out
    assert plan.count("partial_bit_or(") == 1 and plan.count("partial_count(") == 1
