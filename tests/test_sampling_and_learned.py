"""Sampled quality score and learned per-source baselines."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from sluice.operators import learned, quality
from sluice.operators.sampling import sampled_batches, sampled_quality
from sluice.sources.tables import batches, readings
from tests.helpers import readings_df, ts


def test_full_sample_equals_exact_score(spark, sf001):
    df = readings(spark, sf001)
    (exact,) = quality.quality_stats(df).collect()
    (est,) = sampled_quality(df, batches(spark, sf001), fraction=1.0).collect()
    assert est.sampled_records == exact.total_records
    assert math.isclose(est.est_quality_score, exact.quality_score, rel_tol=1e-12)


def test_sample_holds_whole_batches_and_skips_the_others(spark, sf001):
    df = readings(spark, sf001)
    sample, _ = sampled_batches(df, batches(spark, sf001), 0.3, seed=7)
    counts = {r.batch_id: r["count"] for r in df.groupBy("batch_id").count().collect()}
    drawn = {r.batch_id: r["count"] for r in sample.groupBy("batch_id").count().collect()}
    assert 0.2 * len(counts) < len(drawn) < 0.4 * len(counts)
    assert all(counts[batch] == rows for batch, rows in drawn.items())
    small, _ = sampled_batches(df, batches(spark, sf001), 0.01)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(batch_id" in plan.split("PushedFilters")[1]


def test_half_sample_estimates_are_close(spark, sf001):
    df = readings(spark, sf001)
    (exact,) = quality.quality_stats(df).collect()
    (est,) = sampled_quality(df, batches(spark, sf001), fraction=0.5, seed=1).collect()
    assert abs(est.est_total_records - exact.total_records) < 0.2 * exact.total_records
    assert abs(est.est_quality_score - exact.quality_score) < 1.0


def _history(spark):
    """Made-up readings: one source, 30 quiet days of 10 rows, then a day of 200 rows and an extreme value."""
    rows = []
    i = 0
    for day in range(30):
        for k in range(10):
            rows.append((i, ts(2026, 3, 1) + dt.timedelta(days=day, hours=k), 50.0 + (k % 5), "A", 7, day))
            i += 1
    for k in range(200):
        rows.append((i, ts(2026, 3, 31, 1) + dt.timedelta(minutes=k), 51.0, "A", 7, 99))
        i += 1
    rows.append((i, ts(2026, 3, 31, 23), 500.0, "A", 7, 99))
    return readings_df(spark, rows)


def test_volume_forecast_flags_a_spike(spark):
    out = learned.volume_forecast(_history(spark)).orderBy("reading_date").collect()
    flagged = [r.reading_date for r in out if r.flagged]
    assert flagged == [dt.date(2026, 3, 31)]
    assert out[-2].forecast == 10.0


def test_value_anomaly_scores_an_extreme_value(spark):
    scored = learned.value_anomaly(_history(spark), train_until=ts(2026, 3, 31))
    anomalies = [r.value for r in scored.filter("is_anomaly").collect()]
    assert anomalies == [500.0]
    assert scored.count() == 501


def test_a_source_going_quiet_is_flagged(spark):
    rows, i = [], 0
    for day in range(30):
        for k in range(10):
            rows.append((i, ts(2026, 3, 1) + dt.timedelta(days=day, hours=k), 50.0, "A", 1, day))
            i += 1
        if day < 20:
            for k in range(10):
                rows.append((i, ts(2026, 3, 1) + dt.timedelta(days=day, hours=k), 50.0, "A", 2, 100 + day))
                i += 1
    out = learned.volume_forecast(readings_df(spark, rows)).filter("source_id = 2").orderBy("reading_date").collect()
    assert out[-1].reading_date == dt.date(2026, 3, 30) and out[-1].rows == 0
    assert out[20].flagged and out[20].rows == 0


def test_score_margin_covers_the_exact_score(spark, sf001):
    df = readings(spark, sf001)
    (exact,) = quality.quality_stats(df).collect()
    for seed in range(3):
        (est,) = sampled_quality(df, batches(spark, sf001), fraction=0.2, seed=seed).collect()
        assert est.score_margin > 0
        assert abs(est.est_quality_score - exact.quality_score) <= 2 * est.score_margin
    (full,) = sampled_quality(df, batches(spark, sf001), fraction=1.0).collect()
    assert full.score_margin == 0.0
