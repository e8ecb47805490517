"""The daily quality report over everything received, kept up to date from new batches alone.

Copies of a reading lie within its batch, so distinct rows of batches add up, as
row and NULL counts do. Each batch is therefore summarised once, when it is new,
and the report of a day is the sum over all batches that landed until then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from sluice.operators.common import DEFAULT_BROADCAST_ROWS
from sluice.operators.quality import COPIES, DEFAULT_ALERT_THRESHOLD, row_groups, score_column
from sluice.operators.readings import READING_COLS
from sluice.session import as_utc, checkpoint_root, materialize
from sluice.sources.bucketed import read_partitioned, update_partitions
from sluice.sources.versioned import commit_version, read_current

REPORT_HOUR = 8  # UTC
COUNTS = ["total_records", "distinct_records", *(f"null_{name}" for name in READING_COLS)]
SUMMARY_SCHEMA = "batch_id long, report_time timestamp, " + ", ".join(f"{name} long" for name in COUNTS)


def report_time(landed_at: str, hour: int = REPORT_HOUR) -> Column:
    """The first daily run at or after a batch landed."""
    since = F.unix_micros(landed_at) - hour * MICROS_PER_HOUR
    return F.timestamp_micros(since + F.pmod(-since, F.lit(MICROS_PER_DAY)) + hour * MICROS_PER_HOUR)


def summarize_batches(readings: DataFrame) -> DataFrame:
    """``batch_id`` and its counts: rows, distinct rows and NULLs of each column."""
    nulls = [F.sum(F.when(F.col(name).isNull(), F.col(COPIES)).otherwise(0)).alias(f"null_{name}") for name in READING_COLS]
    return row_groups(readings.select(*READING_COLS)).groupBy("batch_id").agg(
        F.sum(COPIES).alias("total_records"), F.count("*").alias("distinct_records"), *nulls)


def _replace_batches(current: DataFrame, changes: DataFrame) -> DataFrame:
    return current.join(changes.select("batch_id"), "batch_id", "left_anti").unionByName(changes)


def update_report(readings: DataFrame, batches: DataFrame, root: str, until,
                  threshold: float = DEFAULT_ALERT_THRESHOLD) -> int:
    """Run the report for ``until`` and all earlier days not run yet; return the number of batches read.

    Only readings of batches that no earlier run has read are scanned, and those
    of the day ``until`` itself, whose run is then repeated and replaces its row.
    A batch that is listed late, with an early landing time, corrects the reports from then on.
    """
    spark = readings.sparkSession
    checkpoint_root(spark)
    last = F.lit(as_utc(until))
    due = batches.select("batch_id", report_time("landed_at").alias("report_time")).where(F.col("report_time") <= last)
    read = read_summaries(spark, root).where(F.col("report_time") < last).select("batch_id")
    new = materialize(due.join(read, "batch_id", "left_anti"))
    count, lowest, highest = new.agg(F.count("*"), F.min("batch_id"), F.max("batch_id")).first()
    if count:
        ids = new.select("batch_id")
        # The range reaches the scan, so row groups of batches read before are skipped.
        rows = readings.where(F.col("batch_id").between(lowest, highest)).join(
            F.broadcast(ids) if count <= DEFAULT_BROADCAST_ROWS else ids, "batch_id", "left_semi")
        summaries = new.join(summarize_batches(rows), "batch_id", "left").fillna(0, COUNTS)
        update_partitions(summaries, f"{root}/summaries", SUMMARY_SCHEMA, "month", "date",
                          lambda frame: F.trunc(utc_date(frame["report_time"]), "month"), _replace_batches)
    commit_version(_reports(read_summaries(spark, root), threshold).coalesce(1), f"{root}/reports")
    return count


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored counts of every batch read so far."""
    return read_partitioned(spark, f"{root}/summaries", SUMMARY_SCHEMA, "month", "date")


def read_reports(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored reports, one row for each run with new batches; None before the first run."""
    return read_current(spark, f"{root}/reports")


def _reports(summaries: DataFrame, threshold: float) -> DataFrame:
    """Running totals over the runs, of which there is one row a day."""
    so_far = Window.orderBy("report_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = summaries.groupBy("report_time").agg(*[F.sum(name).alias(name) for name in COUNTS])
    totals = daily.select("report_time", *[F.sum(name).over(so_far).alias(name) for name in COUNTS])
    duplicates = F.col("total_records") - F.col("distinct_records")
    cells = sum((F.col(f"null_{name}") for name in READING_COLS), F.lit(0))
    score = score_column(F.col("total_records"), cells, duplicates, len(READING_COLS))
    checks = F.create_map(*[part for name in READING_COLS for part in (F.lit(name), F.col(f"null_{name}"))])
    return totals.select("report_time", "total_records", "distinct_records", duplicates.alias("duplicate_count"),
                         checks.alias("null_checks"), score.alias("quality_score"), (score < threshold).alias("alert"))
