"""Shards: every row once, gapless slots, near equal sizes, groups together."""

import random
from collections import defaultdict

import pytest

from sluice.llm import sharding


def shard_rows(df, shards=4):
    found = defaultdict(list)
    for row in sharding.shard_by_size(df, shards, "size", "content").collect():
        found[row.shard].append(row)
    for rows in found.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return found


def test_near_equal_sizes_and_whole_groups(spark):
    rng = random.Random(2)
    rows = [(i, int(rng.paretovariate(1.5) * 100), f"text {i // 3}") for i in range(30000)]
    df = spark.createDataFrame(rows, "doc_id long, size long, content string").repartition(7)
    found = shard_rows(df)
    assert sorted(row.doc_id for own in found.values() for row in own) == list(range(30000))
    sizes = [sum(row.size for row in own) for own in found.values()]
    assert len(sizes) == 4 and max(sizes) / min(sizes) < 1.05
    homes = defaultdict(set)
    for shard, own in found.items():
        for row in own:
            homes[row.content].add(shard)
    assert all(len(home) == 1 for home in homes.values())


def test_one_group_larger_than_a_shard_is_divided(spark):
    rows = [(i, 10, "same" if i % 2 else f"t{i}") for i in range(8000)]
    found = shard_rows(spark.createDataFrame(rows, "doc_id long, size long, content string"), 8)
    sizes = [len(own) for own in found.values()]
    assert len(sizes) == 8 and sum(sizes) == 8000 and max(sizes) / min(sizes) < 1.08


@pytest.mark.parametrize("rows", [[], [(1, 5, None)], [(None, None, None)] * 5, [(1, 10**9, "a"), (2, 1, "b"), (2, 1, "b")]])
def test_small_and_odd_tables(spark, rows):
    df = spark.createDataFrame([(*r, 9, "x") for r in rows], "doc_id long, size long, content string, slot long, hash string")
    found = shard_rows(df)
    assert all(row.hash == "x" for own in found.values() for row in own)
    assert sum(map(len, found.values())) == len(rows)


def test_written_shards_hold_every_row(spark, tmp_path):
    df = spark.createDataFrame([(i, i % 50, f"t{i % 97}") for i in range(500)], "doc_id long, size long, content string")
    sharding.write_shards(sharding.shard_by_size(df, 3, "size", "content"), f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert {row.shard for row in back.collect()} == {0, 1, 2}
    assert sorted(row.doc_id for row in back.collect()) == list(range(500))
