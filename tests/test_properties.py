"""Properties that hold for any input: checked on small random tables."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.operators import aggregate, quality
from tests.helpers import readings_df, ts

values = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 25.0, 75.0, 100.0, -1.5, 24.999]),
                   st.floats(min_value=-1e3, max_value=1e3, allow_nan=False))
categories = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "", " a", "Ａ"]))
rows = st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.just(ts(2026, 3, 7))), values, categories,
                          st.integers(1, 3), st.integers(1, 2)), max_size=30)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_score_and_counts_are_consistent(spark, data):
    df = readings_df(spark, data)
    (stats,) = quality.quality_stats(df).collect()
    assert 0.0 <= stats.quality_score <= 100.0
    assert stats.total_records == len(data)
    assert stats.distinct_records + stats.duplicate_count == stats.total_records
    assert stats.null_cells == sum(v is None for row in data for v in row)
    distinct = {tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row) for row in data}
    assert stats.distinct_records == len(distinct)


@SETTINGS
@given(rows)
def test_bands_cover_every_row(spark, data):
    df = readings_df(spark, data)
    counts = dict(aggregate.band_counts(df).collect())
    assert sum(counts.values()) == len(data)
    assert set(counts) <= {"low", "medium", "high"}


@SETTINGS
@given(rows)
def test_results_do_not_depend_on_partitioning(spark, data):
    df = readings_df(spark, data)
    a = sorted(map(str, quality.quality_stats(df, {"source_id": df.source_id}).collect()))
    b = sorted(map(str, quality.quality_stats(df.repartition(5), {"source_id": df.source_id}).collect()))
    assert a == b
