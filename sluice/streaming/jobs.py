"""Named streaming jobs over a tables folder, each ``(spark, tables_dir) -> DataFrame``.

The files of a raw table in ``tables_dir`` are what has landed; each
job streams it to completion (available-now trigger), with its checkpoint
and outputs in a fresh run folder under the shared checkpoint folder, and
returns the output table as read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sluice import jobs as batch_jobs
from sluice.jobs import DEFAULT_AS_OF
from sluice.operators.fixes import buckets_for, initialize_current, read_current_readings
from sluice.operators.readings import latest_reading_per_id
from sluice.schemas import ENRICHED, LANDING_LINES, READING_FIXES, READINGS
from sluice.session import STREAMING_STATE_CONF, new_run_dir
from sluice.sources import tables
from sluice.sources.landed_csv import PARSED_COLS
from sluice.sources.versioned import read_current
from sluice.streaming import queries as q, silence


def _stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A table as a stream, whether it is one file or a folder of files: a pattern takes either."""
    return q.read_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parque[t]", schema)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started here keep their state in RocksDB, as it has a row for every id."""
    before = {key: spark.conf.get(key, None) for key in STREAMING_STATE_CONF}
    for key, value in STREAMING_STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_stream_enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream readings into the processed table, NULL values to quarantine."""
    run = new_run_dir(spark, "stream-enrich")
    q.run_available(q.start_enrich(_stream(spark, tables_dir, "readings", READINGS), f"{run}/processed",
                                   f"{run}/quarantine", f"{run}/checkpoint", DEFAULT_AS_OF))
    return q.read_epochs(spark, f"{run}/processed", q.ENRICHED_COLS, ENRICHED)


def run_stream_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running category-by-band summary over streamed readings."""
    run = new_run_dir(spark, "stream-summary")
    q.run_available(q.start_category_summary(_stream(spark, tables_dir, "readings", READINGS),
                                             f"{run}/summary", f"{run}/checkpoint"))
    return read_current(spark, f"{run}/summary")


def run_stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-source, per-hour row, NULL and NaN counts over streamed readings."""
    run = new_run_dir(spark, "stream-hourly")
    q.run_available(q.start_hourly_counts(_stream(spark, tables_dir, "readings", READINGS),
                                          f"{run}/hourly", f"{run}/checkpoint"))
    return q.read_hourly_counts(spark, f"{run}/hourly")


def run_stream_dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed readings with re-delivered copies dropped."""
    run = new_run_dir(spark, "stream-dedup")
    with _state_on_disk(spark):
        q.run_available(q.start_dedup(_stream(spark, tables_dir, "readings", READINGS), f"{run}/deduped",
                                      f"{run}/checkpoint"))
    return spark.read.schema(READINGS).parquet(f"{run}/deduped")


def run_stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than a day older than their batch's extraction, diverted as they stream."""
    run = new_run_dir(spark, "stream-late")
    q.run_available(q.start_late_rows(_stream(spark, tables_dir, "readings", READINGS),
                                      tables.batches(spark, tables_dir), f"{run}/late", f"{run}/main",
                                      f"{run}/checkpoint"))
    return q.read_epochs(spark, f"{run}/late", q.LATE_COLS,
                         "id bigint, timestamp timestamp, value double, category string, source_id bigint, "
                         "batch_id bigint, lag_hours double")


def run_stream_ingest_landed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed readings from streamed CSV lines (rejected lines quarantined)."""
    run = new_run_dir(spark, "stream-csv")
    q.run_available(q.start_ingest_csv(_stream(spark, tables_dir, "landing_lines", LANDING_LINES),
                                       f"{run}/parsed", f"{run}/quarantine", f"{run}/checkpoint"))
    return q.read_epochs(spark, f"{run}/parsed", PARSED_COLS,
                         "line_id bigint, batch_id bigint, id bigint, timestamp timestamp, value double, "
                         "category string")


def run_stream_apply_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings with streamed corrections merged in."""
    run = new_run_dir(spark, "stream-fixes")
    root = f"{run}/current_readings"
    readings = tables.readings(spark, tables_dir)
    initialize_current(latest_reading_per_id(readings, tables.batches(spark, tables_dir)), root,
                       buckets_for(readings.count()))
    with _state_on_disk(spark):
        q.run_available(q.start_apply_fixes(_stream(spark, tables_dir, "reading_fixes", READING_FIXES), root,
                                            f"{run}/checkpoint"))
    return read_current_readings(spark, root)


def run_stream_watermarked_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-source counts of streamed readings behind a two-hour watermark."""
    run = new_run_dir(spark, "stream-windows")
    q.run_available(q.start_watermarked_windows(_stream(spark, tables_dir, "readings", READINGS),
                                                f"{run}/windows", f"{run}/checkpoint"))
    return q.read_windows(spark, f"{run}/windows")


def run_stream_silence_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of over seven days of active sources, from streamed readings."""
    run = new_run_dir(spark, "stream-silence")
    q.run_available(silence.start_silence_alarms(_stream(spark, tables_dir, "readings", READINGS),
                                                 tables.sources(spark, tables_dir), f"{run}/silence", f"{run}/checkpoint"))
    return silence.read_alarms(spark, f"{run}/silence")


# --- reference SQL ----------------------------------------------------------------------------
# Final results of the streams once everything has landed, in DuckDB SQL over the raw tables.
# Each equals the batch job it mirrors.

STREAM_ENRICH_READINGS_SQL = f"SELECT * FROM ({batch_jobs.ENRICH_READINGS_SQL}) WHERE value IS NOT NULL"

STREAM_CATEGORY_SUMMARY_SQL = batch_jobs.SUMMARY_BY_CATEGORY_BAND_SQL

STREAM_HOURLY_COUNTS_SQL = """
SELECT source_id, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE isnan(value)) AS nan_values
FROM readings GROUP BY ALL
"""

STREAM_DEDUP_READINGS_SQL = batch_jobs.DISTINCT_ROWS_SQL

STREAM_LATE_ROWS_SQL = """
SELECT r.id, r."timestamp", r.value, r.category, r.source_id, r.batch_id,
       (epoch_us(b.extracted_at) - epoch_us(r."timestamp")) / 3600000000.0 AS lag_hours
FROM readings r JOIN batches b USING (batch_id)
WHERE (epoch_us(b.extracted_at) - epoch_us(r."timestamp")) / 3600000000.0 > 24
"""

STREAM_INGEST_LANDED_CSV_SQL = batch_jobs.INGEST_LANDED_CSV_SQL

STREAM_APPLY_FIXES_SQL = batch_jobs.APPLY_READING_FIXES_SQL

STREAM_SILENCE_ALARMS_SQL = """
WITH r AS (SELECT DISTINCT source_id, "timestamp" AS t FROM readings WHERE "timestamp" IS NOT NULL),
n AS (SELECT *, lead(t) OVER (PARTITION BY source_id ORDER BY t) AS later, max(t) OVER () AS latest FROM r)
SELECT source_id, t AS silent_since, later AS resumed_at FROM n
WHERE epoch_us(coalesce(later, latest)) - epoch_us(t) > 7 * 86400000000 AND source_id IN (SELECT source_id FROM sources WHERE active)
"""


def reference_sql() -> dict[str, str]:
    """Streaming job name to the SQL of its final result."""
    return {
        "stream_enrich_readings": STREAM_ENRICH_READINGS_SQL,
        "stream_category_summary": STREAM_CATEGORY_SUMMARY_SQL,
        "stream_hourly_counts": STREAM_HOURLY_COUNTS_SQL,
        "stream_dedup_readings": STREAM_DEDUP_READINGS_SQL,
        "stream_late_rows": STREAM_LATE_ROWS_SQL,
        "stream_ingest_landed_csv": STREAM_INGEST_LANDED_CSV_SQL,
        "stream_apply_fixes": STREAM_APPLY_FIXES_SQL,
        "stream_silence_alarms": STREAM_SILENCE_ALARMS_SQL,
    }
