"""Every job with reference SQL returns the same rows as DuckDB, on clean-ish and odd tables."""

from __future__ import annotations

import pytest

from sluice import discovery_jobs, jobs, lifecycle_jobs
from sluice.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows
from tests.conftest import duck

MODULES = (discovery_jobs, jobs, lifecycle_jobs, stream_jobs)
REFERENCE_SQL = {name: sql for module in MODULES for name, sql in module.reference_sql().items()}
JOB_FUNCTIONS = {name: getattr(module, f"run_{name}") for module in MODULES for name in module.reference_sql()}


@pytest.mark.parametrize("name", sorted(JOB_FUNCTIONS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = JOB_FUNCTIONS[name](spark, tables_dir)
    got = [tuple(r) for r in df.collect()]
    con = duck(tables_dir)
    expected = con.execute(REFERENCE_SQL[name]).fetchall()
    assert_same_rows(got, expected, df.columns)


CALENDAR_JOBS = ["flag_weekend", "enrich_readings", "daily_quality_scores", "weekend_summary", "silent_sources",
                 "late_readings_report", "daily_partitioned_publish", "ingest_landed_csv", "stream_hourly_counts",
                 "stage_readings"]


@pytest.mark.parametrize("name", CALENDAR_JOBS)
def test_calendar_jobs_ignore_session_time_zone(spark, sf001, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        df = JOB_FUNCTIONS[name](spark, sf001)
        got = [tuple(r) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert_same_rows(got, duck(sf001).execute(REFERENCE_SQL[name]).fetchall(), df.columns)
