"""Publishing each reading day only once its new version passes the quality check.

A run writes the new versions of all days that its new batches touch, where no
reader looks yet, and checks them as written. One small record then says of each
version whether it was published or held back, with its score. Readers take each
day's latest published version, so they never see an unchecked row, and a run
that stops midway changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.columns import utc_date
from sluice.operators.common import broadcast_if_small
from sluice.operators.quality import DEFAULT_ALERT_THRESHOLD, quality_stats
from sluice.operators.readings import READING_COLS
from sluice.plans.loads import day_filter
from sluice.schemas import READINGS
from sluice.session import as_utc, checkpoint_root, materialize
from sluice.sources.tables import read_if_present

VERSION_SCHEMA = T.StructType(READINGS.fields + [T.StructField("version", T.StringType()), T.StructField("reading_date", T.DateType())])
CHECK_SCHEMA = "run int, run_time timestamp, version string, reading_date date, total_records long, quality_score double, published boolean"


def version_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every version checked so far: its day, rows, score, and whether it was published or held back."""
    checks = read_if_present(spark, f"{root}/checks", CHECK_SCHEMA)
    return spark.createDataFrame([], CHECK_SCHEMA) if checks is None else checks


def publish_checked(readings: DataFrame, batches: DataFrame, root: str, until,
                    threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Check the days that batches landed by ``until`` changed, publish those scoring ``threshold`` or more.

    A day's version is all its readings landed by then, copies included; readings
    without a time form a day of their own. Returns the run's rows of
    ``version_checks``. Runs must follow each other in time; a run
    without new batches does nothing.
    """
    spark = readings.sparkSession
    checkpoint_root(spark)
    landed = batches.where(F.col("landed_at") <= F.lit(as_utc(until))).select("batch_id")
    seen = read_if_present(spark, f"{root}/batches", "batch_id long")
    new = materialize(landed if seen is None else landed.join(seen, "batch_id", "left_anti"))
    before = version_checks(spark, root)
    days = [row[0] for row in readings.join(broadcast_if_small(new), "batch_id", "left_semi")
            .select(utc_date("timestamp")).distinct().collect()]  # one for each calendar day
    run = (before.agg(F.max("run")).first()[0] or 0) + 1
    if days:
        version = f"{run}-{uuid.uuid4().hex[:12]}"
        (readings.where(day_filter(days)).join(broadcast_if_small(landed), "batch_id", "left_semi")
         .select(*READING_COLS, F.lit(version).alias("version"), utc_date("timestamp").alias("reading_date"))
         .hint("rebalance", "reading_date").write.mode("append").partitionBy("version", "reading_date").parquet(f"{root}/versions"))
        written = _versions(spark, root).where(F.col("version") == version).select(*READING_COLS)
        scores = quality_stats(written, {"reading_date": utc_date("timestamp")}, threshold)
        scores.select(F.lit(run).alias("run"), F.lit(as_utc(until)).alias("run_time"), F.lit(version).alias("version"),
                      "reading_date", "total_records", "quality_score", (~F.col("alert")).alias("published")) \
            .coalesce(1).write.mode("append").parquet(f"{root}/checks")
    new.write.mode("append").parquet(f"{root}/batches")
    return version_checks(spark, root).where(F.col("run") == run)


def _versions(spark: SparkSession, root: str) -> DataFrame:
    rows = read_if_present(spark, f"{root}/versions", VERSION_SCHEMA)
    return spark.createDataFrame([], VERSION_SCHEMA) if rows is None else rows


def _rows_of(spark: SparkSession, root: str, checks: DataFrame) -> DataFrame:
    """The rows of some versions; the choice reaches the scan as a filter on partitions."""
    days: dict[str, list] = {}
    for version, day in checks.select("version", "reading_date").collect():
        days.setdefault(version, []).append(day)
    chosen = F.lit(False)
    for version, own in days.items():
        dated = F.col("reading_date").isin([day for day in own if day is not None])
        chosen |= (F.col("version") == version) & (dated | F.col("reading_date").isNull() if None in own else dated)
    return _versions(spark, root).where(chosen).select(*READING_COLS, "reading_date")


def read_checked(spark: SparkSession, root: str) -> DataFrame:
    """The published readings: of each day the latest version that passed."""
    latest = version_checks(spark, root).where("published").groupBy("reading_date").agg(F.max_by("version", "run").alias("version"))
    return _rows_of(spark, root, latest)


def read_held_back(spark: SparkSession, root: str, run: int) -> DataFrame:
    """The readings that one run held back, for inspection."""
    return _rows_of(spark, root, version_checks(spark, root).where((F.col("run") == run) & ~F.col("published")))
