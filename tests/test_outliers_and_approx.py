"""Sigma clipping against a brute-force loop, per-group outliers, and sketch error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.operators import outliers, quality
from sluice.plans import monitor
from sluice.sources.tables import readings
from tests.helpers import values_df


def clip_brute_force(values, k=3.0):
    """The definition, one round at a time on a plain list."""
    kept = list(values)
    start = len(kept)
    rounds = 0
    while True:
        rounds += 1
        arr = np.array(kept)
        mean = float(arr.mean())
        std = float(arr.std(ddof=1)) if len(arr) >= 2 else None
        thr = mean + k * std if std is not None else None
        nxt = kept if thr is None else [v for v in kept if v <= thr]
        if len(nxt) == len(kept):
            return dict(rounds=rounds, removed=start - len(kept), kept=len(kept), final_mean=mean,
                        final_stddev=std, final_threshold=thr)
        kept = nxt


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _assert_clip(row, expected):
    for key, value in expected.items():
        assert _close(row[key], value) if isinstance(value, float) or value is None else row[key] == value, \
            (key, row[key], value)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_global_clipping_matches_brute_force(spark, request, which):
    df = readings(spark, request.getfixturevalue(which))
    values = [r[0] for r in df.filter(F.col("value").isNotNull() & ~F.isnan("value")).select("value").collect()]
    (row,) = outliers.sigma_clip(df, "value", 3.0).collect()
    _assert_clip(row, clip_brute_force(values))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clipping_by_source_matches_brute_force(spark, request, which):
    df = readings(spark, request.getfixturevalue(which))
    by_source = {}
    for sid, v in df.filter(F.col("value").isNotNull() & ~F.isnan("value")).select("source_id", "value").collect():
        by_source.setdefault(sid, []).append(v)
    got = {r.source_id: r for r in outliers.sigma_clip(df, "value", 3.0, ["source_id"]).collect()}
    assert set(got) == set(by_source)
    for sid, values in by_source.items():
        _assert_clip(got[sid], clip_brute_force(values))


def test_clipping_small_cases(spark):
    (row,) = outliers.sigma_clip(values_df(spark, [7.0]), "value").collect()
    assert (row.rounds, row.removed, row.kept, row.final_stddev, row.final_threshold) == (1, 0, 1, None, None)
    (row,) = outliers.sigma_clip(values_df(spark, [5.0] * 4), "value").collect()
    assert (row.rounds, row.removed, row.kept, row.final_threshold) == (1, 0, 4, 5.0)
    values = [0.0] * 20 + [100.0]
    (row,) = outliers.sigma_clip(values_df(spark, values), "value").collect()
    _assert_clip(row, clip_brute_force(values))
    (row,) = outliers.sigma_clip(values_df(spark, []).limit(0), "value").collect()
    assert (row.rounds, row.kept) == (0, 0)


def test_category_outliers_keep_null_and_empty_groups(spark):
    from tests.helpers import readings_df, ts

    rows = [(i, ts(2026, 3, 2), 1.0 if i < 20 else 100.0, None, 1, 1) for i in range(21)]
    rows += [(50, ts(2026, 3, 2), float("nan"), "", 1, 1), (51, ts(2026, 3, 2), 3.0, "", 1, 1)]
    got = {r.category: r for r in outliers.category_outliers(readings_df(spark, rows)).collect()}
    assert got[None].outlier_count == 1 and got[None].nan_count == 0
    assert got[""].nan_count == 1 and got[""].stddev_value is None and got[""].outlier_count == 0


@pytest.mark.parametrize("tail_sigmas", [None, 2.0, 2.95])
def test_every_clipping_path_matches_brute_force(spark, sf001, tail_sigmas):
    df = readings(spark, sf001)
    by_source = {}
    for sid, v in df.filter(F.col("value").isNotNull() & ~F.isnan("value")).select("source_id", "value").collect():
        by_source.setdefault(sid, []).append(v)
    got = {r.source_id: r for r in outliers.sigma_clip(df, "value", 3.0, ["source_id"],
                                                       tail_sigmas=tail_sigmas).collect()}
    assert set(got) == set(by_source)
    for sid, values in by_source.items():
        _assert_clip(got[sid], clip_brute_force(values))


@pytest.mark.parametrize("parts", [1, 4])
def test_equal_values_have_no_outlier(spark, parts):
    df = values_df(spark, [0.1] * 10).repartition(parts)
    assert quality.outlier_count(df).first().outlier_count == 0
    assert monitor.monitor(df, as_of="2026-06-01").report.first().outlier_count == 0
    assert outliers.category_outliers(df).first().outlier_count == 0
    assert outliers.top_outlier_sources(df).first().outlier_count == 0
    for group in ([], ["source_id"]):
        clipped = outliers.sigma_clip(df, group_by=group).first()
        assert (clipped.kept, clipped.removed, clipped.final_mean) == (10, 0, 0.1)
