"""The data-quality monitor: one report row per run, plus per-table and per-run history.

The report is assembled from a handful of aggregates over the same table:
whole-row grouping (distinctness and NULL cells in one shuffle) and the value
statistics, whose scalar subqueries Spark merges into one aggregate. Checks
whose column is absent are skipped (their fields are NULL); an alert never
fails the job.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import bounded_mean
from sluice.operators.aggregate import category_distribution
from sluice.operators.enrich import run_timestamp
from sluice.operators.quality import (
    COPIES,
    DEFAULT_ALERT_THRESHOLD,
    NULLS,
    null_checks_map,
    quality_stats,
    row_groups,
    score_column,
)
from sluice.sources.sinks import quote
from sluice.sources.versioned import commit_version, read_current

log = logging.getLogger(__name__)


@dataclass
class MonitorResult:
    report: DataFrame
    distribution: DataFrame | None


def monitor(df: DataFrame, value_col: str = "value", category_col: str = "category", as_of=None,
            k: float = 3.0, threshold: float = DEFAULT_ALERT_THRESHOLD) -> MonitorResult:
    """Quality report of a table: counts, NULLs, value statistics, outliers, score and alert.

    Two scans: the value statistics (one column, merged into one aggregate),
    and the whole-row grouping, which also yields NULL counts and the outlier
    count (each distinct row weighted by its copies).
    """
    n_cols = len(df.columns)
    groups = row_groups(df)
    has_value = value_col in df.columns
    if has_value:
        v = F.col(f"`{value_col}`")
        stats = df.agg(F.min(v).alias("mn"), F.max(v).alias("mx"), bounded_mean(v).alias("avg"),
                       F.stddev_samp(v).alias("sd"),
                       (bounded_mean(v) + F.lit(float(k)) * F.stddev_samp(v)).alias("t"))
        mn, mx, avg, sd, thr = (stats.select(c).scalar() for c in ("mn", "mx", "avg", "sd", "t"))
        usable = thr.isNotNull() & ~F.isnan(thr)
        # Counted on the grouped rows, weighted by copies: no extra scan of the table.
        outliers = F.coalesce(F.sum(F.when(usable & v.isNotNull() & (v > thr), F.col(COPIES))), F.lit(0))
    else:
        mn = mx = avg = sd = thr = F.lit(None).cast("double")
        outliers = F.lit(None).cast("long")
    counts = groups.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("total_records"),
        F.count(F.lit(1)).cast("long").alias("distinct_records"),
        F.coalesce(F.sum(F.col(COPIES) * F.col(NULLS)), F.lit(0)).cast("long").alias("null_cells"),
        null_checks_map(df).alias("null_checks"),
        outliers.cast("long").alias("outlier_count"),
    ).withColumn("duplicate_count", F.col("total_records") - F.col("distinct_records"))

    score = score_column(F.col("total_records"), F.col("null_cells"), F.col("duplicate_count"), n_cols)
    report = counts.select(
        run_timestamp(as_of).alias("report_time"),
        "total_records", "distinct_records", "duplicate_count", "null_checks",
        mn.alias("min_value"), mx.alias("max_value"), avg.alias("avg_value"), sd.alias("stddev_value"),
        thr.alias("outlier_threshold"), "outlier_count",
        score.alias("quality_score"),
        (score < F.lit(float(threshold))).alias("alert"))
    distribution = category_distribution(df, category_col) if category_col in df.columns else None
    return MonitorResult(report, distribution)


def store_monitor(result: MonitorResult, root: str) -> DataFrame:
    """Store a run's report and, beside it, its category distribution; return the report as read back."""
    spark = result.report.sparkSession
    result.report.write.parquet(f"{root}/report")
    if result.distribution is not None:
        result.distribution.write.parquet(f"{root}/category_distribution")
    return spark.read.schema(result.report.schema).parquet(f"{root}/report")


def quality_report(df: DataFrame, as_of=None, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """The report as stored by a run: time, counts, NULL counts per column and the score.

    One scan: everything comes from the whole-row grouping.
    """
    groups = row_groups(df)
    counts = groups.agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("total_records"),
        F.count(F.lit(1)).cast("long").alias("distinct_records"),
        F.coalesce(F.sum(F.col(COPIES) * F.col(NULLS)), F.lit(0)).cast("long").alias("null_cells"),
        null_checks_map(df).alias("null_checks"),
    ).withColumn("duplicate_count", F.col("total_records") - F.col("distinct_records"))
    score = score_column(F.col("total_records"), F.col("null_cells"), F.col("duplicate_count"), len(df.columns))
    return counts.select(run_timestamp(as_of).alias("timestamp"), "total_records", "distinct_records",
                         "duplicate_count", "null_checks", score.alias("quality_score"))


HISTORY_COLS = ["report_time", "total_records", "distinct_records", "duplicate_count", "null_cells",
                "quality_score", "alert"]


def quality_report_row(df: DataFrame, as_of, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """One history row: the run time and the table's quality figures."""
    return quality_stats(df, threshold=threshold).select(
        run_timestamp(as_of).alias("report_time"), *HISTORY_COLS[1:])


def record_quality_report(df: DataFrame, history_root: str, as_of,
                          threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Add this run's report to the history table, replacing any row for the same run time.

    The history is a versioned table (one small row per run): the new version
    is the old one minus this run time, plus the new row.
    """
    spark = df.sparkSession
    row = quality_report_row(df, as_of, threshold)
    previous = read_current(spark, history_root)
    if previous is not None:
        row = previous.join(row.select("report_time"), "report_time", "left_anti") \
            .select(*HISTORY_COLS).unionByName(row)
    commit_version(row.coalesce(1), history_root)
    return read_current(spark, history_root)


TABLE_QUALITY_SCHEMA = ("table_name string, column_count int, total_records bigint, distinct_records bigint, "
                        "duplicate_count bigint, null_cells bigint, quality_score double, alert boolean")


def monitor_tables(spark: SparkSession, namespace: str, tables: list[str] | None = None,
                   threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """One quality row per table of a namespace (column_count, counts, NULL cells, score, alert)."""
    if tables is None:
        tables = [t.name for t in spark.catalog.listTables(namespace)
                  if not t.isTemporary and (t.tableType or "").upper() != "VIEW"]
    parts = [spark.createDataFrame([], TABLE_QUALITY_SCHEMA)]
    for name in tables:
        table = spark.table(quote(f"{namespace}.{name}"))
        parts.append(quality_stats(table, threshold=threshold).select(
            F.lit(name).alias("table_name"), F.lit(len(table.columns)).alias("column_count"),
            "total_records", "distinct_records", "duplicate_count", "null_cells", "quality_score", "alert"))
    return reduce(DataFrame.unionByName, parts)
