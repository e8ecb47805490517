"""Sinks, publishing, deployment checks, versioned tables and the ETL's failure behaviour."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from sluice.operators.quality import NullGateError
from sluice.plans import checks, monitor
from sluice.session import new_run_dir
from sluice.sources import generate, versioned
from tests.helpers import readings_df, ts, values_df


def _ns(prefix="t"):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_generated_readings_are_seeded(spark):
    a = generate.generate_readings(spark, 1000, seed=12345, as_of="2026-06-01").collect()
    b = generate.generate_readings(spark, 1000, seed=12345, as_of="2026-06-01").repartition(7).collect()
    assert sorted(a) == sorted(b)
    cats = generate.generate_readings(spark, 1000, seed=1).groupBy("category").count().collect()
    assert dict(cats) == {"A": 334, "B": 333, "C": 333}
    assert all(0 <= r.value < 100 for r in a)


def test_sequence_and_control_totals(spark):
    from sluice.operators.aggregate import control_totals

    df = generate.sequence_table(spark, 100, test_col="smoke_test")
    (row,) = control_totals(df, "id").collect()
    assert (row.row_count, int(row.id_total)) == (100, 4950)


def test_read_table_or_sample(spark):
    with pytest.raises(LookupError):
        generate.read_table_or_sample(spark, "no_such_ns.no_such_table")
    sample = generate.read_table_or_sample(spark, "no_such_ns.no_such_table", fallback=True, seed=3)
    rows = sample.collect()
    assert len(rows) == 100 and {r.category for r in rows} == {"test"}
    assert {r.value_category for r in rows} == {"medium"}


def test_versioned_table_keeps_previous_until_commit(spark):
    root = f"{new_run_dir(spark, 'test-versions')}/t"
    assert versioned.read_current(spark, root) is None
    versioned.commit_version(values_df(spark, [1.0]), root)
    versioned.commit_version(values_df(spark, [1.0, 2.0]), root)
    assert versioned.read_current(spark, root).count() == 2
    assert versioned.current_version(spark, root)[0] == 2


def test_history_replaces_same_run_time(spark):
    root = f"{new_run_dir(spark, 'test-history')}/h"
    df = values_df(spark, [1.0, 2.0])
    monitor.record_quality_report(df, root, "2026-05-01T08:00:00")
    monitor.record_quality_report(values_df(spark, [1.0, 1.0]), root, "2026-05-02T08:00:00")
    hist = monitor.record_quality_report(df, root, "2026-05-02T08:00:00")
    rows = hist.orderBy("report_time").collect()
    assert len(rows) == 2 and rows[1].duplicate_count == 0


def test_monitor_skips_absent_columns(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id bigint, name string")
    result = monitor.monitor(df, as_of="2026-06-01")
    (row,) = result.report.collect()
    assert row.min_value is None and row.outlier_count is None
    assert row.total_records == 3 and row.duplicate_count == 1 and row.null_checks == {"id": 0, "name": 1}
    assert result.distribution is None


def test_monitor_distribution_orders_ties_by_key(spark):
    rows = [(i, ts(2026, 3, 2), 1.0, c, 1, 1) for i, c in enumerate(["b", "a", "b", "a", None, "c"])]
    dist = monitor.monitor(readings_df(spark, rows), as_of="2026-06-01").distribution
    assert [tuple(r) for r in dist.orderBy("rank").collect()] == [("a", 2, 1), ("b", 2, 2), (None, 1, 3), ("c", 1, 4)]


def test_quality_report_columns(spark):
    twins = spark.createDataFrame([(1, 1.0), (1, 1.0)], "id bigint, value double")
    report = monitor.quality_report(twins, as_of="2026-06-01")
    (row,) = report.collect()
    assert report.columns == ["timestamp", "total_records", "distinct_records", "duplicate_count", "null_checks",
                              "quality_score"]
    assert row.duplicate_count == 1 and row.quality_score == 50.0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_monitor_agrees_with_its_parts(spark, request, which):
    from sluice.operators import aggregate, quality
    from sluice.sources.tables import readings

    full = readings(spark, request.getfixturevalue(which))
    for df in (full, full.filter(~F.isnan("value") | F.col("value").isNull())):
        (rep,) = monitor.monitor(df, as_of="2026-06-01").report.collect()
        (stats,) = quality.quality_stats(df).collect()
        (prof,) = aggregate.numeric_profile(df).collect()
        (out,) = quality.outlier_count(df).collect()
        assert (rep.total_records, rep.distinct_records, rep.duplicate_count) == (
            stats.total_records, stats.distinct_records, stats.duplicate_count)
        assert rep.quality_score == stats.quality_score and rep.alert == stats.alert
        assert rep.outlier_count == out.outlier_count
        assert str(rep.outlier_threshold) == str(out.threshold)
        assert str((rep.min_value, rep.max_value)) == str((prof.min_value, prof.max_value))
        assert sum(rep.null_checks.values()) == stats.null_cells
    assert out.outlier_count > 0


def test_scale_conf_grows_with_input():
    from sluice.session import scale_conf

    small = scale_conf(10 * 1024 ** 2, 8)
    large = scale_conf(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(large["spark.sql.shuffle.partitions"]) == 524_288


def test_stored_report_and_null_profile_scan_once(spark, sf001):
    from sluice.operators import quality
    from sluice.sources.tables import readings

    df = readings(spark, sf001)
    for frame in (monitor.quality_report(df, as_of="2026-06-01"), quality.null_profile(df)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Scan parquet") == 1, plan


def test_sample_fallback_is_logged(spark, caplog):
    import logging

    with caplog.at_level(logging.WARNING, logger="sluice.sources.generate"):
        generate.read_table_or_sample(spark, "no_such_ns.missing_table", fallback=True)
    assert any("missing" in rec.getMessage() for rec in caplog.records)
