"""The days on which a source's values moved to another level, and the periods between them.

Values count by their rank among all values of the source, so neither its unit nor
single extreme values matter. Ranks come from range partitions of the values, so a
source with much of the data is spread over many tasks; only sums for each day
reach the search for the best periods.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import utc_date
from sluice.operators.outliers import valid_value
from sluice.session import checkpoint_root, materialize

TIE = 1e-9
PERIOD_SCHEMA = "source_id long, first_day date, last_day date, value_count long, avg_value double"


def best_periods(count: np.ndarray, total: np.ndarray, squares: np.ndarray, price: float, prune: bool = True) -> list[int]:
    """Where each period begins, so that squared deviations from the periods' means plus ``price`` a period are least.

    Works from the last day backwards. A later start that a period can't profitably
    reach from some day is out of reach from all earlier days too, and is pruned.
    Totals within ``TIE`` go to fewer, then to longer first periods.
    """
    days = len(count)
    n, s, q = (np.concatenate([[0.0], np.cumsum(each)]) for each in (count, total, squares))
    best, periods, follow = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    ends = np.array([days])
    for start in range(days - 1, -1, -1):
        inside = q[ends] - q[start] - (s[ends] - s[start]) ** 2 / (n[ends] - n[start]) + best[ends]
        tied = ends[inside <= inside.min() + TIE]
        end = max(tied, key=lambda at: (-periods[at], at))
        best[start], periods[start], follow[start] = inside.min() + price, periods[end] + 1, end
        if prune:
            ends = ends[inside <= best[start] + 1000 * TIE]
        ends = np.append(ends, start)
    starts, at = [], 0
    while at < days:
        starts.append(at)
        at = follow[at]
    return starts


def daily_ranks(readings: DataFrame) -> DataFrame:
    """``(source_id, day, n, total, squares, value_sum)``: each day's values and the sums of their ranks, from 0 to 1."""
    checkpoint_root(readings.sparkSession)
    values = readings.where(valid_value("value") & F.col("timestamp").isNotNull()).groupBy(
        "source_id", "value", utc_date("timestamp").alias("day")).agg(F.count("*").alias("n"))
    ranged = materialize(values.repartitionByRange("source_id", "value").withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("source_id", "_range").agg(F.sum("n").alias("size"))
    source = Window.partitionBy("source_id")
    before = F.sum("size").over(source.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("source_id", "_range", F.coalesce(before, F.lit(0)).alias("offset"), F.sum("size").over(source).alias("all"))
    up_to = F.sum("n").over(Window.partitionBy("_range", "source_id").orderBy("value"))  # with equal values
    equal = F.sum("n").over(Window.partitionBy("_range", "source_id", "value"))
    placed = ranged.withColumns({"up_to": up_to, "equal": equal}).join(offsets, ["source_id", "_range"])
    rank = (F.col("offset") + F.col("up_to") - (F.col("equal") - 1) / 2) / F.col("all")
    return placed.withColumn("rank", rank).groupBy("source_id", "day").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("rank")).alias("total"),
        F.sum(F.col("n") * F.col("rank") * F.col("rank")).alias("squares"), F.sum(F.col("n") * F.col("value")).alias("value_sum"))


def level_changes(readings: DataFrame) -> DataFrame:
    """``(source_id, first_day, last_day, value_count, avg_value)``: each source's periods of one level.

    Rows need a timestamp and a value that is a number. A further period must save
    ln(N) / 4 of squared rank deviations, N being the source's values.
    """

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = best_periods(*(days[name].to_numpy(float) for name in ("n", "total", "squares")), math.log(days["n"].sum()) / 4)
        count, total = (np.add.reduceat(days[name].to_numpy(), starts) for name in ("n", "value_sum"))
        last = [*(start - 1 for start in starts[1:]), len(days) - 1]
        return pd.DataFrame({"source_id": days["source_id"].iloc[0], "first_day": days["day"].iloc[starts].to_numpy(),
                             "last_day": days["day"].iloc[last].to_numpy(), "value_count": count, "avg_value": total / count})

    return daily_ranks(readings).groupBy("source_id").applyInPandas(split, PERIOD_SCHEMA)
