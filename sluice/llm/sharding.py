"""Shards of near equal size, by range partitioning at sampled splitters.

Rows are put in the order of a hash of their group, which also shuffles them.
Splitters are quantiles of a sample drawn by size. They cut the order into many
more ranges than there are shards; a range that turns out overfull is divided
again. The exact range sizes then say where each shard ends.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import checkpoint_root, materialize

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
OVERFULL = 2.0  # times a range's fair size
SLACK = 0.02  # of a shard's size, by which its end may move to keep a group together
BEFORE_ALL = -1  # sorts before every row of a group

Splitter = tuple[int, int]  # hash of the group, row number


def _with_range(rows: DataFrame, splitters: list[Splitter]) -> DataFrame:
    """Add ``_range``: how many splitters lie at or before the row."""
    order = np.dtype([("hash", np.int64), ("row", np.int64)])
    bounds = np.array(splitters, order)

    @F.arrow_udf("int")
    def place(hashes: pa.Array, numbers: pa.Array) -> pa.Array:
        keys = np.empty(len(hashes), order)
        keys["hash"], keys["row"] = hashes.to_numpy(), numbers.to_numpy()
        return pa.array(np.searchsorted(bounds, keys, "right").astype(np.int32))

    return rows.withColumn("_range", place("_hash", "_row"))


def _draw(rows: DataFrame, total: int, fair: float) -> list[Splitter]:
    """Quantiles of ``rows`` by size, about ``fair`` apart, from a sample that favours large rows."""
    each = fair / SAMPLES_PER_RANGE
    chance = F.least(F.lit(1.0), F.col("_size") / each)
    draw = F.pmod(F.xxhash64("_row", "_hash", F.lit(total)), F.lit(1 << 30)) / float(1 << 30)
    sample = sorted((row[0], row[1], row[2]) for row in
                    rows.where(draw < chance).select("_hash", "_row", F.col("_size") / chance).collect())
    splitters, passed, wanted = [], 0.0, fair
    for hashed, row, size in sample:
        passed += size
        if passed >= wanted:
            splitters.append((hashed, row))
            wanted = passed + fair
    return splitters


def shard_by_size(df: DataFrame, shards: int, size: str, group: str) -> DataFrame:
    """Add ``shard``, 0 to ``shards`` - 1, and ``slot``, the row's place in its shard, gapless from 0.

    The shards' sums of ``size`` are nearly equal. Rows of one ``group`` value,
    NULL included, share a shard unless that would unbalance the sizes. Sizes
    that are NULL or under 1 count as 1. Pass only the columns that are needed:
    rows are written to the checkpoint folder, so that their order is fixed, and
    moved by range.
    """
    checkpoint_root(df.sparkSession)
    rows = materialize(df.withColumns({
        "_hash": F.xxhash64(group), "_row": F.monotonically_increasing_id(),
        "_size": F.greatest(F.coalesce(F.col(size), F.lit(1)), F.lit(1)).cast("long")}))
    total = rows.agg(F.sum("_size")).first()[0] or 0
    fair = max(1.0, total / (shards * RANGES_PER_SHARD))
    splitters = sorted({(hashed, BEFORE_ALL) for hashed, _ in _draw(rows, total, fair)})
    while True:
        placed = _with_range(rows, splitters)
        sizes = {row[0]: (row[1], row[2]) for row in
                 placed.groupBy("_range").agg(F.sum("_size"), F.count("*")).collect()}
        overfull = [at for at, (held, count) in sizes.items() if held > OVERFULL * fair and count > 1]
        more = set(_draw(placed.where(F.col("_range").isin(overfull)), total + len(splitters), fair)) if overfull else set()
        if more <= set(splitters):
            break
        splitters = sorted(more.union(splitters))
    starts = _first_slots(sizes, splitters, shards, total)
    ranges = df.sparkSession.createDataFrame(starts, "_range int, shard int, _first long")
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_hash", "_row")) - 1
    return (placed.drop("shard", "slot").withColumn("_place", place).join(F.broadcast(ranges), "_range")
            .withColumn("slot", F.col("_first") + F.col("_place"))
            .select(*[c for c in df.columns if c not in ("shard", "slot")], "shard", "slot"))


def _first_slots(sizes: dict[int, tuple[int, int]], splitters: list[Splitter], shards: int,
                 total: int) -> list[tuple[int, int, int]]:
    """Each range's shard and the slot of its first row there."""
    ranges = range(len(splitters) + 1)
    ends = list(accumulate(sizes.get(at, (0, 0))[0] for at in ranges))
    whole = [end for end, (_, row) in zip(ends, splitters) if row == BEFORE_ALL]  # no group goes on after these
    cuts = []
    for shard in range(1, shards):
        aim = total * shard / shards
        cut = _nearest(whole, aim)
        cuts.append(cut if cut is not None and abs(cut - aim) <= SLACK * total / shards else _nearest(ends, aim))
    slots, found = [0] * shards, []
    for at in ranges:
        held, count = sizes.get(at, (0, 0))
        shard = bisect_left(cuts, ends[at])
        found.append((at, shard, slots[shard]))
        slots[shard] += count
    return found


def _nearest(values: list[int], aim: float) -> int | None:
    """The value closest to ``aim`` in an ascending list."""
    at = bisect_left(values, aim)
    return min(values[max(0, at - 1):at + 1], key=lambda value: abs(value - aim), default=None)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as its own folder ``shard=N`` of Parquet files, rows in slot order within a file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
