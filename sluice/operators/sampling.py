"""Quality score estimated from sampled batches, for tables too large to scan daily.

Whole runs of neighbouring batches are sampled. Copies of a row lie in its own
batch, so they are sampled together, and the runs are ranges of ``batch_id``,
which the scan uses to skip files and row groups.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.quality import DEFAULT_ALERT_THRESHOLD, quality_stats

RUNS = 200  # into which the range of batch ids is divided


def sampled_batches(df: DataFrame, batches: DataFrame, fraction: float, seed: int = 0) -> tuple[DataFrame, Column]:
    """The rows of a random ``fraction`` of all runs of batch ids, and the number of a row's run.

    ``batches`` lists the batches, so the rows themselves need no look to draw from them.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    first, last = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is None:
        return df.where("false"), F.lit(0)
    width = max(1, -(-(last - first + 1) // RUNS))
    runs = range(-(-(last - first + 1) // width))
    drawn = sorted(random.Random(seed).sample(runs, max(1, round(fraction * len(runs)))))
    ranges = [F.col("batch_id").between(first + run * width, first + (run + 1) * width - 1) for run in drawn]
    chosen = df if len(drawn) == len(runs) else df.where(reduce(lambda a, b: a | b, ranges))
    return chosen, F.floor((F.col("batch_id") - first) / width)


def sampled_quality(df: DataFrame, batches: DataFrame, fraction: float = 0.1, seed: int = 0,
                    threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """One row: sample size, estimated totals, estimated score, its margin and the alert.

    ``score_margin`` is an approximate 95% half-width from the spread between the
    sampled runs: zero for a full sample, NULL for a single run.
    """
    sample, run = sampled_batches(df, batches, fraction, seed)
    by_run = quality_stats(sample, {"run": run})
    total, nulls, copies = (F.coalesce(F.sum(c), F.lit(0)) for c in ("total_records", "null_cells", "duplicate_count"))
    penalty = 100.0 * (F.col("null_cells") / F.lit(float(len(df.columns))) + F.col("duplicate_count"))
    sums = by_run.withColumn("penalty", penalty).agg(
        F.count("*").alias("runs"), total.cast("long").alias("sampled_records"), nulls.alias("nulls"),
        copies.alias("copies"), F.sum("penalty").alias("p"), F.sum(F.col("penalty") * F.col("penalty")).alias("pp"),
        F.sum(F.col("penalty") * F.col("total_records")).alias("pn"),
        F.sum(F.col("total_records").cast("double") * F.col("total_records")).alias("nn"))
    n = F.col("sampled_records").cast("double")
    rate = F.col("p") / n  # the score's loss; its residuals per run give the spread
    residuals = F.greatest(F.lit(0.0), F.col("pp") - 2 * rate * F.col("pn") + rate * rate * F.col("nn"))
    runs = F.col("runs").cast("double")
    part = F.lit(float(fraction))
    spread = F.when(runs > 1, F.sqrt((1 - part) * runs * residuals / (runs - 1)) / n)
    score = F.when(n > 0, F.greatest(F.lit(0.0), 100.0 - rate)).otherwise(100.0)
    return sums.select(
        part.alias("sample_fraction"), "sampled_records",
        F.round(n / part).cast("long").alias("est_total_records"),
        F.round(F.col("copies") / part).cast("long").alias("est_duplicate_count"),
        F.round(F.col("nulls") / part).cast("long").alias("est_null_cells"),
        score.alias("est_quality_score"), (1.96 * spread).alias("score_margin"),
        (score < F.lit(float(threshold))).alias("alert"))
