"""Named jobs on the life of the readings tables: their history, files, published versions and running reports.

One function per job, each ``(spark, tables_dir) -> DataFrame``, with the DuckDB
SQL of its result where SQL can state it. Jobs that write use fresh folders, as
those of ``sluice.jobs`` do.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs import INGEST_LANDED_CSV_SQL
from sluice.operators import history
from sluice.operators.readings import CONTENT_COLS
from sluice.plans import checked_publish, rebuild, running_report, version_diff, withdrawal
from sluice.schemas import READINGS
from sluice.session import new_catalog_dir, new_run_dir
from sluice.sources import sinks, staged_files, tables

EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def run_reading_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every reading, with the period in which it was current."""
    return history.version_history(tables.readings(spark, tables_dir), tables.batches(spark, tables_dir),
                                   tables.reading_fixes(spark, tables_dir))


def run_compact_staged_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings staged with separate files for each batch, after the small files were merged."""
    root = f"{new_run_dir(spark, 'compact')}/staged"
    staged_files.stage_files(tables.readings(spark, tables_dir), root, F.col("batch_id"))
    staged_files.merge_small_files(spark, root, READINGS)
    return staged_files.read_staged(spark, root, READINGS)


def run_incremental_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of every day, kept over three runs: one that catches up, one for the rest, and its repetition."""
    root = f"{new_run_dir(spark, 'running-report')}/report"
    readings, batches = tables.readings(spark, tables_dir), tables.batches(spark, tables_dir)
    # As microseconds since 1970, which no time zone of the session or the process changes.
    first, last = batches.agg(*[pick(F.unix_micros(running_report.report_time("landed_at"))) for pick in (F.min, F.max)]).first()
    if first is None:
        first = last = 0
    for micros in ((first + last) // 2, last, last):
        running_report.update_report(readings, batches, root, EPOCH + _dt.timedelta(microseconds=micros))
    return running_report.read_reports(spark, root)


OLD_VERSION, NEW_VERSION = (_dt.datetime(2026, month, 1, tzinfo=_dt.timezone.utc) for month in (5, 6))


def run_published_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between the current readings of two times, each stored as a version."""
    run = new_run_dir(spark, "version-diff")
    readings, batches, fixes = (tables.read_raw(spark, tables_dir, name) for name in ("readings", "batches", "reading_fixes"))
    for name, moment in (("old", OLD_VERSION), ("new", NEW_VERSION)):
        version_diff.store_version(history.current_at(readings, batches, fixes, F.lit(moment)), f"{run}/{name}")
    return version_diff.diff_versions(spark, f"{run}/old", f"{run}/new")


def run_rebuild_published_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published readings after a rebuild from staged readings, landed lines and corrections."""
    readings, lines, batches, fixes = (tables.read_raw(spark, tables_dir, name)
                                       for name in ("readings", "landing_lines", "batches", "reading_fixes"))
    published = rebuild.rebuild_published(readings, lines, batches, fixes, new_run_dir(spark, "rebuild"), as_of=NEW_VERSION,
                                          namespace_location=new_catalog_dir(spark, "rebuild"))
    return spark.table(sinks.quote(published.detail_table)).select("id", *CONTENT_COLS, "value_category")


def run_withdraw_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published readings after all batches of other environments than prod were taken back out."""
    root = new_run_dir(spark, "withdrawal")
    readings, batches, fixes = (tables.read_raw(spark, tables_dir, name) for name in ("readings", "batches", "reading_fixes"))
    withdrawal.publish_current(readings, batches, fixes, root)
    withdrawal.withdraw(batches.where(~F.col("env").eqNullSafe("prod")), readings, batches, root)
    return withdrawal.read_published(spark, root).drop("batch_id")


def run_publish_after_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings published by two runs that hold back each day whose new version fails the quality check."""
    root = new_run_dir(spark, "checked-publish")
    for moment in (OLD_VERSION, NEW_VERSION):
        checked_publish.publish_checked(tables.readings(spark, tables_dir), tables.batches(spark, tables_dir), root, moment)
    return checked_publish.read_checked(spark, root)


def run_daily_figure_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each day's published count and average moved since the morning after."""
    return history.daily_restatements(run_reading_version_history(spark, tables_dir))


# --- reference SQL ----------------------------------------------------------------------------
# An id's state is looked up anew for each time at which anything about it arrived.

READING_VERSION_HISTORY_SQL = """
WITH e AS (
  SELECT DISTINCT r.id, b.landed_at AS seen, 0 AS kind, b.extracted_at AS made, r.batch_id AS number, true AS present,
         r."timestamp", r.value, r.category, r.source_id
  FROM readings r JOIN batches b USING (batch_id)
  UNION ALL
  SELECT id, fixed_at, 1, fixed_at, fix_id, lower(trim(op, ' ')) = 'upsert', "timestamp", value, category, source_id
  FROM reading_fixes WHERE lower(trim(op, ' ')) IN ('upsert', 'delete')),
s AS (
  SELECT m.seen AS valid_from, e.* EXCLUDE (seen)
  FROM (SELECT DISTINCT id, seen FROM e) m JOIN e ON e.id = m.id AND e.seen <= m.seen
  QUALIFY row_number() OVER (PARTITION BY m.id, m.seen ORDER BY kind DESC, made DESC, number DESC) = 1),
c AS (
  SELECT *, lag({'a': present, 't': "timestamp", 'v': value, 'c': category, 's': source_id})
              OVER (PARTITION BY id ORDER BY valid_from) AS before
  FROM s),
d AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM c
  WHERE before IS NULL OR before.a <> present OR (present AND (
        before.t IS DISTINCT FROM "timestamp" OR before.v IS DISTINCT FROM value
        OR before.c IS DISTINCT FROM category OR before.s IS DISTINCT FROM source_id)))
SELECT id, valid_from, valid_to, "timestamp", value, category, source_id FROM d WHERE present
"""

COMPACT_STAGED_BATCHES_SQL = 'SELECT id, "timestamp", value, category, source_id, batch_id FROM readings'

# Every run counts all readings received by then anew.
INCREMENTAL_QUALITY_REPORT_SQL = """
WITH t AS (SELECT DISTINCT timezone('UTC', date_trunc('day', timezone('UTC', landed_at) - INTERVAL 8 HOUR - INTERVAL 1 MICROSECOND)
                                    + INTERVAL 32 HOUR) AS report_time FROM batches),
c AS (
  SELECT report_time, count(r.id) AS n, count(DISTINCT {'i': r.id, 't': r."timestamp", 'v': r.value, 'c': r.category,
           's': r.source_id, 'b': r.batch_id}) FILTER (WHERE r.id IS NOT NULL) AS d,
         count(r.id) - count(r."timestamp") AS nt, count(r.id) - count(r.value) AS nv, count(r.id) - count(r.category) AS nc
  FROM t JOIN batches b ON b.landed_at <= t.report_time LEFT JOIN readings r USING (batch_id) GROUP BY report_time),
q AS (SELECT *, CASE WHEN n = 0 THEN 100 ELSE greatest(0, 100 - 100.0 * (nt + nv + nc) / (6 * n) - 100.0 * (n - d) / n) END AS score FROM c)
SELECT report_time, n, d, n - d, MAP {'id': 0, 'timestamp': nt, 'value': nv, 'category': nc, 'source_id': 0, 'batch_id': 0}, score, score < 90
FROM q
"""


def _current_at_sql(moment: str) -> str:
    """The current readings at a time: the latest correction by then, or else the latest batch's row."""
    return f"""
SELECT coalesce(f.id, r.id) AS id, CASE WHEN f.id IS NULL THEN r.c ELSE f.c END AS c
FROM (SELECT r.id, {{'t': r."timestamp", 'v': r.value, 'c': r.category, 's': r.source_id}} AS c
      FROM readings r JOIN batches b USING (batch_id) WHERE b.landed_at <= '{moment}'
      QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY b.extracted_at DESC, r.batch_id DESC) = 1) r
FULL JOIN (SELECT id, lower(trim(op, ' ')) AS op, {{'t': "timestamp", 'v': value, 'c': category, 's': source_id}} AS c
           FROM reading_fixes WHERE fixed_at <= '{moment}' AND lower(trim(op, ' ')) IN ('upsert', 'delete')
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY fixed_at DESC, fix_id DESC) = 1) f ON r.id = f.id
WHERE f.op IS DISTINCT FROM 'delete'"""


PUBLISHED_VERSION_DIFF_SQL = f"""
WITH o AS ({_current_at_sql(OLD_VERSION.isoformat())}), n AS ({_current_at_sql(NEW_VERSION.isoformat())})
SELECT coalesce(o.id, n.id) AS id, CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'deleted' ELSE 'changed' END,
       o.c.t, n.c.t, o.c.v, n.c.v, o.c.c, n.c.c, o.c.s, n.c.s
FROM o FULL JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.c.t IS DISTINCT FROM n.c.t OR o.c.v IS DISTINCT FROM n.c.v
      OR o.c.c IS DISTINCT FROM n.c.c OR o.c.s IS DISTINCT FROM n.c.s
"""

REBUILD_PUBLISHED_READINGS_SQL = f"""
WITH c AS (
  SELECT id, "timestamp", value, category, source_id, batch_id, -1 AS line_id FROM readings
  UNION ALL
  SELECT p.id, p."timestamp", p.value, p.category, b.source_id, p.batch_id, p.line_id
  FROM ({INGEST_LANDED_CSV_SQL}) p LEFT JOIN batches b USING (batch_id)),
l AS (SELECT c.* FROM c LEFT JOIN batches b USING (batch_id)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY b.extracted_at DESC NULLS LAST, batch_id DESC, line_id DESC) = 1),
f AS (SELECT * REPLACE (lower(trim(op, ' ')) AS op) FROM reading_fixes WHERE lower(trim(op, ' ')) IN ('upsert', 'delete')
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fixed_at DESC, fix_id DESC) = 1),
r AS (SELECT id, "timestamp", value, category, source_id FROM l WHERE id NOT IN (SELECT id FROM f)
      UNION ALL SELECT id, "timestamp", value, category, source_id FROM f WHERE op = 'upsert')
SELECT *, CASE WHEN value < 25 THEN 'low' WHEN value < 75 THEN 'medium' ELSE 'high' END AS value_category FROM r WHERE value IS NOT NULL
"""

WITHDRAW_BATCHES_SQL = """
WITH l AS (
  SELECT r.* FROM readings r LEFT JOIN batches b USING (batch_id) WHERE b.batch_id IS NULL OR b.env = 'prod'
  QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY b.extracted_at DESC NULLS LAST, r.batch_id DESC) = 1),
f AS (
  SELECT * REPLACE (lower(trim(op, ' ')) AS op) FROM reading_fixes WHERE lower(trim(op, ' ')) IN ('upsert', 'delete')
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fixed_at DESC, fix_id DESC) = 1)
SELECT id, "timestamp", value, category, source_id, NULL AS fix_id FROM l WHERE id NOT IN (SELECT id FROM f)
UNION ALL
SELECT id, "timestamp", value, category, source_id, fix_id FROM f
WHERE op = 'upsert' AND (id IN (SELECT id FROM l) OR id NOT IN (SELECT id FROM readings))
"""

PUBLISH_AFTER_QUALITY_CHECK_SQL = f"""
WITH v AS (
  SELECT t.run, r.*, CAST(timezone('UTC', r."timestamp") AS DATE) AS reading_date
  FROM (VALUES (1, TIMESTAMPTZ '{OLD_VERSION.isoformat()}'), (2, TIMESTAMPTZ '{NEW_VERSION.isoformat()}')) t(run, run_time)
  JOIN batches b ON b.landed_at <= t.run_time JOIN readings r USING (batch_id)),
s AS (
  SELECT run, reading_date, count(*) AS n,
         count(DISTINCT {{'i': id, 't': "timestamp", 'v': value, 'c': category, 's': source_id, 'b': batch_id}}) AS d,
         6 * count(*) - count(id) - count("timestamp") - count(value) - count(category) - count(source_id) - count(batch_id) AS nulls
  FROM v GROUP BY ALL),
p AS (SELECT reading_date, max(run) AS run FROM s WHERE 100 - 100.0 * nulls / (6 * n) - 100.0 * (n - d) / n >= 90 GROUP BY ALL)
SELECT id, "timestamp", value, category, source_id, batch_id, v.reading_date
FROM v JOIN p ON v.run = p.run AND v.reading_date IS NOT DISTINCT FROM p.reading_date
"""

# Each id is looked up for every day that any of its versions falls on.
DAILY_FIGURE_RESTATEMENTS_SQL = """
WITH e AS (
  SELECT DISTINCT r.id, b.landed_at AS seen, 0 AS kind, b.extracted_at AS made, r.batch_id AS number, true AS present,
         CAST(timezone('UTC', r."timestamp") AS DATE) AS day, r.value
  FROM readings r JOIN batches b USING (batch_id)
  UNION ALL
  SELECT id, fixed_at, 1, fixed_at, fix_id, lower(trim(op, ' ')) = 'upsert', CAST(timezone('UTC', "timestamp") AS DATE), value
  FROM reading_fixes WHERE lower(trim(op, ' ')) IN ('upsert', 'delete')),
k AS (
  SELECT k.day AS reading_date, e.*, timezone('UTC', k.day + INTERVAL 32 HOUR) AS published
  FROM (SELECT DISTINCT id, day FROM e WHERE day IS NOT NULL) k JOIN e ON e.id = k.id),
f AS (SELECT * FROM (SELECT * FROM k WHERE seen <= published QUALIFY row_number() OVER (
        PARTITION BY id, reading_date ORDER BY kind DESC, made DESC, number DESC) = 1) WHERE present AND day = reading_date),
l AS (SELECT * FROM (SELECT * FROM k QUALIFY row_number() OVER (
        PARTITION BY id, reading_date ORDER BY kind DESC, made DESC, number DESC) = 1) WHERE present AND day = reading_date)
SELECT coalesce(f.reading_date, l.reading_date), count(f.id), count(l.id), count(*) FILTER (WHERE f.id IS NULL),
       count(*) FILTER (WHERE l.id IS NULL),
       count(*) FILTER (WHERE f.id IS NOT NULL AND l.id IS NOT NULL AND f.value IS DISTINCT FROM l.value),
       avg(f.value) FILTER (WHERE NOT isnan(f.value)), avg(l.value) FILTER (WHERE NOT isnan(l.value))
FROM f FULL JOIN l ON f.id = l.id AND f.reading_date = l.reading_date GROUP BY 1
"""


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL, for every job here whose result SQL can state exactly."""
    return {
        "compact_staged_batches": COMPACT_STAGED_BATCHES_SQL,
        "daily_figure_restatements": DAILY_FIGURE_RESTATEMENTS_SQL,
        "incremental_quality_report": INCREMENTAL_QUALITY_REPORT_SQL,
        "publish_after_quality_check": PUBLISH_AFTER_QUALITY_CHECK_SQL,
        "published_version_diff": PUBLISHED_VERSION_DIFF_SQL,
        "rebuild_published_readings": REBUILD_PUBLISHED_READINGS_SQL,
        "reading_version_history": READING_VERSION_HISTORY_SQL,
        "withdraw_batches": WITHDRAW_BATCHES_SQL,
    }
