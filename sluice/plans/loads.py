"""Restartable and partitioned loads of readings.

* ``load_increment``: stage whole batches in landing order, each exactly once
  across runs. A ledger of committed batch ids is the commit point: a run
  writes its batches' rows into a folder of its own, then appends the ledger
  rows for them. Readers only see rows whose (batch, run) is in the ledger,
  so a run that stops midway leaves nothing visible and the next run reloads
  those batches.
* ``publish_days``: publish enriched readings partitioned by UTC reading day;
  a run overwrites exactly the partitions of its days (dynamic overwrite).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.columns import band, is_weekend_utc, round_half_up, utc_date
from sluice.operators.common import DEFAULT_BROADCAST_ROWS
from sluice.operators.enrich import run_timestamp
from sluice.schemas import READINGS
from sluice.session import as_utc, materialize
from sluice.sources.tables import read_if_present

READING_COLS = [f.name for f in READINGS.fields]
LEDGER_SCHEMA = "batch_id bigint, run_id string, loaded_at timestamp"
STAGED_SCHEMA = T.StructType(READINGS.fields + [T.StructField("run_id", T.StringType())])


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Committed batches: ``(batch_id, run_id, loaded_at)``; empty before the first run."""
    committed = read_if_present(spark, f"{root}/ledger", LEDGER_SCHEMA)
    return spark.createDataFrame([], LEDGER_SCHEMA) if committed is None else committed


def load_increment(readings: DataFrame, batches: DataFrame, root: str, cutoff,
                   max_batches: int | None = None, as_of=None) -> int:
    """Stage every batch landed at or before ``cutoff`` that is not yet committed.

    With ``max_batches`` only the earliest pending batches (by landed_at, then
    batch_id) are taken, so a long backlog is committed in landing order over
    several runs. Returns the number of batches committed by this run.
    """
    spark = readings.sparkSession
    committed = ledger(spark, root).select("batch_id")
    pending = batches.filter(F.col("landed_at") <= F.lit(as_utc(cutoff))) \
        .select("batch_id", "landed_at").join(committed, "batch_id", "left_anti")
    if max_batches is not None:
        pending = pending.orderBy("landed_at", "batch_id").limit(max_batches)
    pending = materialize(pending)
    n, first, last = pending.agg(F.count("*"), F.min("batch_id"), F.max("batch_id")).first()
    if n == 0:
        return 0
    run_id = uuid.uuid4().hex
    ids = pending.select("batch_id")
    # The range reaches the scan, so files and row groups of batches loaded long ago are not read.
    rows = readings.filter(F.col("batch_id").between(first, last)).join(F.broadcast(ids) if n <= DEFAULT_BROADCAST_ROWS else ids, "batch_id", "left_semi")
    rows.select(*READING_COLS).write.mode("overwrite").parquet(f"{root}/staged/run_id={run_id}")
    pending.select("batch_id", F.lit(run_id).alias("run_id"), run_timestamp(as_of).alias("loaded_at")) \
        .coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    return n


def staged_readings(spark: SparkSession, root: str) -> DataFrame:
    """The staged table: rows of committed batches only, in the raw schema.

    If overlapping runs committed the same batch, the first of them counts.
    """
    staged = read_if_present(spark, f"{root}/staged", STAGED_SCHEMA)
    if staged is None:
        return spark.createDataFrame([], READINGS)
    keys = ledger(spark, root).groupBy("batch_id").agg(F.min(F.struct("loaded_at", "run_id")).alias("first")) \
        .select("batch_id", "first.run_id")
    return staged.join(keys, ["batch_id", "run_id"], "left_semi").select(*READING_COLS)


def day_filter(days: Iterable[_dt.date | None]):
    """Rows whose UTC day is one of ``days`` (None selects NULL timestamps).

    A bounding timestamp range (pushed into the Parquet scan, so row groups
    outside it are skipped) plus an exact set-membership test on the UTC date.
    """
    days = list(days)
    dates = sorted(d for d in days if d is not None)
    ts = F.col("timestamp")
    cond = F.lit(False)
    if dates:
        lo = _dt.datetime(dates[0].year, dates[0].month, dates[0].day, tzinfo=_dt.timezone.utc)
        hi = _dt.datetime(dates[-1].year, dates[-1].month, dates[-1].day, tzinfo=_dt.timezone.utc) \
            + _dt.timedelta(days=1)
        cond = (ts >= F.lit(lo)) & (ts < F.lit(hi)) & utc_date(ts).isin(dates)
    if any(d is None for d in days):
        cond = cond | ts.isNull()
    return cond


DAILY_SCHEMA = T.StructType(READINGS.fields + [
    T.StructField("value_rounded", T.DoubleType()),
    T.StructField("value_category", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("reading_date", T.DateType()),
])


def publish_days(readings: DataFrame, table_root: str, days: Iterable[_dt.date | None]) -> int:
    """Enrich the readings of the given UTC days and replace exactly those day partitions.

    Rows are rebalanced by day before the write, so a day gets few, large files
    and one that holds much of the data is split across several tasks. A requested day
    that no longer has rows is emptied. Returns the number of rows written.
    """
    days = list(days)
    rows = readings.filter(day_filter(days)).select(
        *READING_COLS,
        round_half_up("value").alias("value_rounded"),
        band("value").alias("value_category"),
        is_weekend_utc("timestamp").alias("is_weekend"),
        utc_date("timestamp").alias("reading_date")).hint("rebalance", "reading_date")
    # The days written are observed on the write itself: at most one entry per calendar day.
    obs = Observation(f"days_{uuid.uuid4().hex[:8]}")
    rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set("reading_date").alias("days"),
                 F.count_if(F.col("reading_date").isNull()).alias("null_days")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("reading_date").parquet(table_root)
    seen = obs.get
    written = set(seen.get("days") or [])
    if seen.get("null_days", 0):
        written.add(None)
    spark = readings.sparkSession
    for day in days:
        if day not in written:
            folder = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
            spark.createDataFrame([], DAILY_SCHEMA).drop("reading_date").write.mode("overwrite") \
                .parquet(f"{table_root}/reading_date={folder}")
    return int(seen.get("rows", 0))


def read_days(spark: SparkSession, table_root: str) -> DataFrame:
    """The day-partitioned table as published."""
    return spark.read.schema(DAILY_SCHEMA).parquet(table_root)
