"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from sluice.schemas import READINGS

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def readings_df(spark, rows):
    """Readings from tuples (id, timestamp, value, category, source_id, batch_id)."""
    return spark.createDataFrame(rows, READINGS)


def values_df(spark, values, source_id=1):
    rows = [(i, ts(2026, 3, 2), v, "A", source_id, 1) for i, v in enumerate(values)]
    return readings_df(spark, rows)
