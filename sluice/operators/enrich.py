"""Row-level enrichment: derived columns and row filters.

All of these are narrow projections or filters: no shuffle, and Catalyst
collapses consecutive ones into a single code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import (
    DEFAULT_BAND_LABELS,
    DEFAULT_CUTS,
    DEFAULT_CYCLIC_LABELS,
    any_null,
    band,
    cyclic_label,
    is_weekend_utc,
    round_half_up,
)
from sluice.session import as_utc, utc_date


def assign_category(df: DataFrame, col: str = "id", labels: Sequence[str] = DEFAULT_CYCLIC_LABELS,
                    out: str = "category") -> DataFrame:
    """Add a cyclic label from an integer column (``col % n`` keeps its sign)."""
    return df.withColumn(out, cyclic_label(col, labels))


def round_value(df: DataFrame, col: str = "value", scale: int = 2, out: str = "value_rounded") -> DataFrame:
    """Add the value rounded to ``scale`` decimals, halves away from zero."""
    return df.withColumn(out, round_half_up(col, scale))


def band_value(df: DataFrame, col: str = "value", cuts: Sequence[float] = DEFAULT_CUTS,
               labels: Sequence[str] = DEFAULT_BAND_LABELS, out: str = "value_category") -> DataFrame:
    """Add the value band; the unrounded value decides, NULL and NaN take the top band."""
    return df.withColumn(out, band(col, cuts, labels))


def flag_weekend(df: DataFrame, col: str = "timestamp", out: str = "is_weekend") -> DataFrame:
    """Add whether the UTC day of the timestamp is Saturday or Sunday (never NULL)."""
    return df.withColumn(out, is_weekend_utc(col))


def run_timestamp(as_of=None) -> Column:
    """The run's time as a literal, or the query's current time when not given."""
    moment = as_utc(as_of)
    return F.current_timestamp() if moment is None else F.lit(moment).cast("timestamp")


def run_date(as_of=None) -> Column:
    """The run's UTC date as a literal, or the query's current date when not given."""
    day = utc_date(as_of)
    return F.current_date() if day is None else F.lit(day).cast("date")


def stamp_ingestion_time(df: DataFrame, as_of=None, out: str = "timestamp") -> DataFrame:
    """Add the ingestion time of the run."""
    return df.withColumn(out, run_timestamp(as_of))


def stamp_processing_date(df: DataFrame, as_of=None, out: str = "processing_date") -> DataFrame:
    """Add the run's date: the same on every row, not the row's own date."""
    return df.withColumn(out, run_date(as_of))


def enrich(df: DataFrame, as_of=None, value_col: str = "value", ts_col: str = "timestamp") -> DataFrame:
    """Add value_rounded, value_category, processing_date and is_weekend; Spark makes it one projection."""
    banded = df.withColumns({"value_rounded": round_half_up(value_col, 2), "value_category": band(value_col)})
    return flag_weekend(stamp_processing_date(banded, as_of), ts_col)


def rows_with_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where any listed column is NULL (pushed into the Parquet scan)."""
    return df.filter(any_null(list(cols)))


def rows_above(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Keep rows whose value is strictly above the threshold; NaN counts as above."""
    return df.filter(F.col(col) > F.lit(float(threshold)))
