"""Row-level enrichment on edge rows: rounding, bands, weekend flag, cyclic labels."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sluice.functions.columns import band, cyclic_label, is_weekend_utc, round_half_up, utc_date, utc_hour
from sluice.operators.enrich import enrich, rows_above, rows_with_nulls
from tests.helpers import readings_df, ts

# (id, timestamp, value, expected rounded, expected band, expected weekend)
EDGE_ROWS = [
    (1, ts(2024, 1, 5, 23, 59, 59), 0.0, 0.0, "low", False),
    (2, ts(2024, 1, 6, 0, 0, 0), 24.996, 25.0, "low", True),
    (3, ts(2024, 1, 7, 23, 59, 59), 25.0, 25.0, "medium", True),
    (4, ts(2024, 1, 8, 0, 0, 0), 74.999, 75.0, "medium", False),
    (5, None, 75.0, 75.0, "high", False),
    (6, ts(2024, 1, 8), 1.005, 1.01, "low", False),
    (7, ts(2024, 1, 8), -1.0, -1.0, "low", False),
    (8, ts(2024, 1, 8), 100.0, 100.0, "high", False),
    (9, ts(2024, 1, 8), float("nan"), float("nan"), "high", False),
    (10, ts(2024, 1, 8), None, None, "high", False),
    (11, ts(2024, 1, 8), -1.005, -1.01, "low", False),
]


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_edge_rows(spark):
    df = readings_df(spark, [(i, t, v, "A", 1, 1) for i, t, v, *_ in EDGE_ROWS])
    got = {r["id"]: r for r in enrich(df, "2026-06-01").collect()}
    for i, _t, _v, rounded, banded, weekend in EDGE_ROWS:
        row = got[i]
        assert _same(row["value_rounded"], rounded), (i, row["value_rounded"])
        assert row["value_category"] == banded, i
        assert row["is_weekend"] is weekend, i
        assert str(row["processing_date"]) == "2026-06-01"


def test_weekend_ignores_session_time_zone(spark):
    df = readings_df(spark, [(1, ts(2026, 3, 7, 23, 59, 59, 999999), 1.0, "A", 1, 1),
                             (2, ts(2026, 3, 9), 1.0, "A", 1, 1)])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = dict(df.select("id", is_weekend_utc("timestamp")).collect())
        dates = dict(df.select("id", utc_date("timestamp").cast("string")).collect())
        hours = dict(df.select("id", F.unix_micros(utc_hour("timestamp"))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {1: True, 2: False}
    assert dates == {1: "2026-03-07", 2: "2026-03-09"}
    assert hours[1] == int(ts(2026, 3, 7, 23).timestamp()) * 1_000_000


def test_cyclic_label_keeps_sign(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (-1,), (-2,), (-3,), (None,)], "id bigint")
    got = dict((r[0], r[1]) for r in df.select("id", cyclic_label("id")).collect())
    assert got == {0: "A", 1: "B", 2: "C", 3: "A", -1: "C", -2: "C", -3: "A", None: "C"}


def test_band_custom_cuts(spark):
    df = spark.createDataFrame([(5.0,), (10.0,), (50.0,)], "v double")
    got = [r[0] for r in df.select(band("v", (10, 20), ("a", "b", "c"))).collect()]
    assert got == ["a", "b", "c"]


def test_round_scale_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.49,)], "v double")
    assert [r[0] for r in df.select(round_half_up("v", 0)).collect()] == [3.0, -3.0, 0.0]


def test_filters(spark):
    df = readings_df(spark, [(i, ts(2026, 3, 2) if i != 3 else None, v, c, 1, 1) for i, v, c in [
        (1, 100.0, "A"), (2, 100.5, ""), (3, float("nan"), " b"), (4, None, None), (5, 1.0, "A")]])
    assert sorted(r.id for r in rows_above(df, "value", 100).collect()) == [2, 3]
    assert sorted(r.id for r in rows_with_nulls(df, ["timestamp", "value", "category"]).collect()) == [3, 4]


def test_row_filters_are_pushed_to_the_scan(spark, sf001):
    from sluice.sources.tables import readings

    plan = rows_with_nulls(readings(spark, sf001), ["value"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(value)]" in plan


def test_enrich_is_one_projection(spark, sf001):
    from sluice.sources.tables import readings

    plan = enrich(readings(spark, sf001), "2026-06-01")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_stamps_are_the_run_s_own(spark):
    from sluice.operators.enrich import stamp_ingestion_time, stamp_processing_date

    df = stamp_processing_date(stamp_ingestion_time(spark.range(2), "2026-05-31T23:30:00-02:00"), "2026-05-31T23:30:00-02:00")
    assert df.columns == ["id", "timestamp", "processing_date"]
    assert {(row[0], str(row[1])) for row in df.selectExpr("unix_seconds(timestamp)", "processing_date").collect()} == {(1780277400, "2026-06-01")}
    assert stamp_ingestion_time(spark.range(1)).first().timestamp is not None
