"""Aggregations: counts, control totals, grouped summaries, profiles and frequency tables.

Every grouped aggregate here is algebraic (count, sum, min, max, avg,
stddev), so Spark combines it map-side before the shuffle: a hot key costs
one partial row per task, not a third of the table in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import band, is_weekend_utc
from sluice.session import checkpoint_root, materialize


def row_count(df: DataFrame) -> DataFrame:
    """``(row_count)``: all rows, duplicates and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def control_totals(df: DataFrame, col: str = "id", total_name: str | None = None) -> DataFrame:
    """``(row_count, <col>_total)``: row count and the exact sum of a column.

    The sum is taken as DECIMAL(38,0) so it cannot overflow 64 bits.
    """
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.col(col).cast("decimal(38,0)")).cast("decimal(38,0)").alias(total_name or f"{col}_total"),
    ).select("row_count", F.coalesce(F.col(total_name or f"{col}_total"),
                                      F.lit(0).cast("decimal(38,0)")).alias(total_name or f"{col}_total"))


def summarize(df: DataFrame, keys: Sequence[str] = ("category", "value_category"),
              col: str = "value") -> DataFrame:
    """Per group: record_count (all rows), avg/min/max of the column (NULLs skipped)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.avg(col).alias("avg_value"),
        F.min(col).alias("min_value"),
        F.max(col).alias("max_value"),
    )


def summary_by_category_band(readings: DataFrame) -> DataFrame:
    """The category by value-band summary of readings (the published summary table)."""
    return summarize(readings.withColumn("value_category", band("value")))


def weekend_summary(readings: DataFrame) -> DataFrame:
    """Summary of values by UTC weekend flag and value band."""
    return summarize(
        readings.withColumns({"is_weekend": is_weekend_utc("timestamp"), "value_category": band("value")}),
        keys=("is_weekend", "value_category"))


def count_by(df: DataFrame, key: str = "value_category") -> DataFrame:
    """``(key, count)`` per group; NULL is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def band_counts(readings: DataFrame, col: str = "value") -> DataFrame:
    """Row count per value band."""
    return count_by(readings.select(band(col).alias("value_category")), "value_category")


def numeric_profile(df: DataFrame, col: str = "value") -> DataFrame:
    """Global min, max, mean and sample standard deviation (NULLs skipped, NaN propagates)."""
    return df.agg(
        F.min(col).alias("min_value"),
        F.max(col).alias("max_value"),
        F.avg(col).alias("avg_value"),
        F.stddev_samp(col).alias("stddev_value"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct whole row once; NULL equals NULL and NaN equals NaN."""
    return df.distinct()


# Up to this many rows are numbered in one ordered pass; beyond it the numbering is distributed.
SINGLE_PASS_RANK_ROWS = 1_000_000


def ranked(df: DataFrame, order: Sequence, name: str = "rank",
           single_pass_rows: int = SINGLE_PASS_RANK_ROWS) -> DataFrame:
    """Number the rows 1..n in the given order (ties must be broken by ``order``).

    Meant for per-key results. The input is checkpointed once; when it has at
    most ``single_pass_rows`` rows they are numbered in one ordered pass.
    Larger inputs are range-partitioned on the order, counted per partition,
    and numbered within each partition from its offset (a small broadcast
    table), so no single task holds more than one range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    df = materialize(df)
    if df.count() <= single_pass_rows:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    parts = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = parts.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    return numbered.drop("_part", "_offset")


def category_distribution(df: DataFrame, col: str = "category", top: int | None = None) -> DataFrame:
    """Frequency table ``(col, count, rank)``, most frequent first, ties by key (NULL first).

    With ``top`` only the first rows are kept, planned as a distributed top-k.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col(col).asc_nulls_first()]
    if top is not None:
        counts = counts.orderBy(*order).limit(top)
    return ranked(counts, order).select(col, "count", F.col("rank").cast("int"))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """First n rows in a fixed order (a distributed top-k when ordered)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
