"""Every job plans to JVM-side operators only: no Python UDF anywhere in the physical plans."""

from __future__ import annotations

import pytest

from sluice import jobs
from sluice.operators.quality import NullGateError
from sluice.streaming import jobs as stream_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                "FlatMapCoGroupsInPandas", "AggregateInPandas")
JOBS = {name[4:]: getattr(jobs, name) for name in dir(jobs) if name.startswith("run_")}
JOBS.update({name[4:]: getattr(stream_jobs, name) for name in dir(stream_jobs) if name.startswith("run_stream_")})


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plan(spark, tiny, name):
    try:
        df = JOBS[name](spark, tiny)
    except NullGateError:
        pytest.skip("fails by design on NULL values")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def _executed(df):
    """The final adaptive plan after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_group_statistics_are_broadcast_not_shuffled(spark, sf001):
    from sluice.operators.outliers import category_outliers
    from sluice.sources.tables import readings

    plan = _executed(category_outliers(readings(spark, sf001)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # The only exchange by category is the small one after map-side partial aggregation.
    assert plan.count("Exchange hashpartitioning(category") == 1


def test_day_filter_reaches_the_scan(spark, sf001):
    import datetime as dt

    from sluice.plans.loads import day_filter
    from sluice.sources.tables import readings

    df = readings(spark, sf001).filter(day_filter([dt.date(2026, 3, 2), dt.date(2026, 3, 3)]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


@pytest.mark.parametrize("name", ["latest_reading_per_id", "conflicting_resends", "quality_by_source",
                                  "nan_value_report", "weekend_summary", "late_readings_report",
                                  "approx_value_quantiles", "daily_quality_scores", "source_range_check"])
def test_grouped_jobs_combine_map_side_under_a_hot_source(spark, sf001, tmp_path, name):
    from pyspark.sql import functions as F

    from sluice.sources.tables import readings

    # A copy of the tables where one source holds a third of all readings.
    base = readings(spark, sf001)
    hot = base.withColumn("source_id", F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("source_id")))
    folder = str(tmp_path)
    hot.write.parquet(f"{folder}/readings.parquet")
    for other in ("batches", "sources"):
        spark.read.parquet(f"{sf001}/{other}.parquet").write.parquet(f"{folder}/{other}.parquet")
    plan = _executed(JOBS[name](spark, folder))
    below_exchanges = plan.split("Exchange hashpartitioning")[1:]
    assert below_exchanges, plan
    for below in below_exchanges:
        # What feeds each hash exchange, up to the next exchange, must be a partial aggregate.
        assert "partial_" in below.split("Exchange")[0], plan
