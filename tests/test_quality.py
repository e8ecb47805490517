"""Quality checks on small cases: outliers, score, alert, profiles, gates."""

from __future__ import annotations

import math

import pytest

from sluice.operators import quality
from sluice.operators.aggregate import numeric_profile
from tests.helpers import readings_df, ts, values_df


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_upper_tail_outlier(spark):
    row = one(quality.outlier_count(values_df(spark, [0.0] * 20 + [100.0]), "value", 3))
    assert math.isclose(row.threshold, 70.2273, abs_tol=1e-4)
    assert row.outlier_count == 1


def test_lower_tail_is_not_an_outlier(spark):
    assert one(quality.outlier_count(values_df(spark, [100.0] * 20 + [0.0]))).outlier_count == 0


def test_single_value_has_no_threshold(spark):
    row = one(quality.outlier_count(values_df(spark, [5.0])))
    assert row.threshold is None and row.outlier_count == 0


def test_nan_threshold_counts_nothing(spark):
    row = one(quality.outlier_count(values_df(spark, [1.0, 2.0, float("nan")])))
    assert math.isnan(row.threshold) and row.outlier_count == 0


def test_empty_table(spark):
    df = values_df(spark, []).limit(0)
    stats = one(quality.quality_stats(df))
    assert (stats.total_records, stats.distinct_records, stats.duplicate_count) == (0, 0, 0)
    assert stats.quality_score == 100.0 and stats.alert is False
    prof = one(numeric_profile(df))
    assert prof.min_value is None and prof.stddev_value is None
    assert one(quality.outlier_count(df)).outlier_count == 0
    assert one(quality.check_range(df)).passed is False


def test_score_exactly_ninety_has_no_alert(spark):
    rows = [(i, ts(2026, 3, 2), float(i), "A", 1, 1) for i in range(9)] + [(0, ts(2026, 3, 2), 0.0, "A", 1, 1)]
    df = readings_df(spark, rows).select("id", "timestamp", "value", "category")
    row = one(quality.quality_alert(df))
    assert row.quality_score == 90.0 and row.alert is False


def test_nulls_lower_the_score(spark):
    rows = [(i, ts(2026, 3, 2), None if i < 5 else 1.0, "A") for i in range(10)]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp, value double, category string")
    row = one(quality.quality_alert(df))
    assert row.quality_score == 87.5 and row.alert is True


def test_all_null_rows_clamp_to_zero(spark):
    df = spark.createDataFrame([(None, None, None, None)] * 10,
                               "id bigint, timestamp timestamp, value double, category string")
    stats = one(quality.quality_stats(df))
    assert stats.duplicate_count == 9 and stats.quality_score == 0.0 and stats.alert is True


def test_duplicates_compare_null_and_nan_equal(spark):
    rows = [(1, None, float("nan"), None, 1, 1)] * 3 + [(1, None, float("nan"), "", 1, 1)]
    stats = one(quality.duplicate_stats(readings_df(spark, rows)))
    assert (stats.total_records, stats.distinct_records, stats.duplicate_count) == (4, 2, 2)


def test_null_profile_and_schema_profile(spark):
    rows = [(1, None, float("nan"), "", 1, 1), (2, ts(2026, 3, 2), None, None, 1, 1)]
    df = readings_df(spark, rows)
    assert dict((r[0], r[1]) for r in quality.null_profile(df).collect()) == {
        "id": 0, "timestamp": 1, "value": 1, "category": 1, "source_id": 0, "batch_id": 0}
    prof = [tuple(r) for r in quality.schema_profile(df).orderBy("ordinal").collect()]
    assert prof[:3] == [(1, "id", "bigint", 0), (2, "timestamp", "timestamp", 1), (3, "value", "double", 1)]


def test_check_range_inclusive_and_nan(spark):
    assert one(quality.check_range(values_df(spark, [0.0, 100.0]))).passed is True
    assert one(quality.check_range(values_df(spark, [0.0, 100.5]))).passed is False
    row = one(quality.check_range(values_df(spark, [1.0, float("nan")])))
    assert math.isnan(row.max_val) and row.passed is False


def test_check_not_null_counts_rows_once(spark):
    rows = [(1, None, None, None, 1, 1), (2, None, 1.0, "A", 1, 1), (3, None, float("nan"), "", 1, 1)]
    row = one(quality.check_not_null(readings_df(spark, rows), ["value", "category"]))
    assert row.null_rows == 1 and row.passed is False


def test_null_gate_raises_with_count(spark):
    df = values_df(spark, [1.0, None, float("nan"), None])
    with pytest.raises(quality.NullGateError) as err:
        quality.require_not_null(df, ["value"])
    assert err.value.null_rows == 2
    passed = quality.require_not_null(values_df(spark, [1.0, float("nan")]), ["value"])
    assert passed.count() == 2


def test_group_totals_and_row_count(spark):
    rows = [(i, None, 1.0, None if i % 2 else "A", 1, 1) for i in range(5)]
    df = readings_df(spark, rows)
    assert one(quality.check_group_totals(df, "category", 5)).passed is True
    assert one(quality.check_row_count(df, 6)).passed is False


def test_result_does_not_depend_on_partitioning(spark, sf001):
    from sluice.sources.tables import readings

    df = readings(spark, sf001)
    a = one(quality.quality_stats(df))
    b = one(quality.quality_stats(df.repartition(13, "value")))
    assert a == b


def test_quality_score_scans_the_table_once(spark, sf001):
    from sluice.sources.tables import readings

    plan = quality.quality_stats(readings(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1


def test_distributed_ranking_matches_single_pass(spark):
    from pyspark.sql import functions as F

    from sluice.operators.aggregate import ranked

    df = spark.range(5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("tie"))
    order = [F.col("k").desc(), F.col("tie").asc()]
    single = {r.tie: r["rank"] for r in ranked(df, order).collect()}
    spread = {r.tie: r["rank"] for r in ranked(df.repartition(7), order, single_pass_rows=10).collect()}
    assert single == spread and sorted(single.values()) == list(range(1, 5001))


def test_group_expression_named_like_a_column_does_not_replace_it(spark):
    from pyspark.sql import functions as F

    rows = [(1, None, 1.0, "A", 7, 1), (2, None, 1.0, "A", 8, 1), (2, None, 1.0, "A", 8, 1)]
    df = readings_df(spark, rows)
    got = {r.source_id: (r.total_records, r.duplicate_count)
           for r in quality.quality_stats(df, {"source_id": F.col("source_id") % 2}).collect()}
    assert got == {1: (1, 0), 0: (2, 1)}
