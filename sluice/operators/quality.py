"""Data-quality checks: NULL gate, null and schema profiles, ranges, outliers,
duplicates, the quality score and its alert.

Checks return DataFrames so results can be stored, compared and joined. The
score needs exact whole-row distinctness, which is the one wide shuffle of
full rows; NULL counts ride along in the same aggregate, so a table is scanned
once for the score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import any_null, bounded_mean, null_cell_count

COPIES = "_sluice_copies"
NULLS = "_sluice_nulls"

DEFAULT_ALERT_THRESHOLD = 90.0


class NullGateError(ValueError):
    """Raised by the NULL gate; carries the number of offending rows."""

    def __init__(self, cols: Sequence[str], null_rows: int):
        self.cols = list(cols)
        self.null_rows = int(null_rows)
        super().__init__(f"{self.null_rows} rows have NULL in {', '.join(self.cols)}")


def require_not_null(df: DataFrame, cols: Sequence[str] = ("value",)) -> DataFrame:
    """Raise ``NullGateError`` with the count when a listed column holds NULLs.

    This is an eager check meant to run before any write; rows are never
    dropped, and the input is returned unchanged when it passes.
    """
    null_rows = df.filter(any_null(list(cols))).count()
    if null_rows:
        raise NullGateError(cols, null_rows)
    return df


def check_not_null(df: DataFrame, cols: Sequence[str] = ("value", "value_category")) -> DataFrame:
    """``(null_rows, passed)``: rows with a NULL in any listed column, counted once."""
    return df.agg(F.count_if(any_null(list(cols))).alias("null_rows")).select(
        "null_rows", (F.col("null_rows") == 0).alias("passed"))


def null_profile(df: DataFrame) -> DataFrame:
    """``(column_name, null_count)`` for every column, from one aggregate."""
    return schema_profile(df).select("column_name", "null_count")


def schema_profile(df: DataFrame) -> DataFrame:
    """``(ordinal, column_name, data_type, null_count)`` per column, in one scan."""
    fields = df.schema.fields
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "ordinal int, column_name string, data_type string, null_count bigint")
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").cast("long").alias("null_count"))
        for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


def check_range(df: DataFrame, col: str = "value", lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """``(min_val, max_val, passed)``: both bounds inclusive; no values or a NaN fails."""
    lo_, hi_ = F.lit(float(lo)), F.lit(float(hi))
    stats = df.agg(F.min(col).alias("min_val"), F.max(col).alias("max_val"))
    mn, mx = F.col("min_val"), F.col("max_val")
    ok = mn.isNotNull() & mx.isNotNull() & ~F.isnan(mn) & ~F.isnan(mx) & (mn >= lo_) & (mx <= hi_)
    return stats.select("min_val", "max_val", F.coalesce(ok, F.lit(False)).alias("passed"))


def upper_threshold(df: DataFrame, col: str = "value", k: float = 3.0) -> DataFrame:
    """One row: mean + k x sample standard deviation (NULL below two values)."""
    return df.agg((bounded_mean(col) + F.lit(float(k)) * F.stddev_samp(col)).alias("threshold"))


def count_above(value: Column, threshold: Column) -> Column:
    """Count of values strictly above a threshold; none when it is NULL or NaN."""
    usable = threshold.isNotNull() & ~F.isnan(threshold)
    return F.count_if(usable & value.isNotNull() & (value > threshold))


def outlier_count(df: DataFrame, col: str = "value", k: float = 3.0) -> DataFrame:
    """``(threshold, outlier_count)``: upper-tail outliers only.

    The threshold is a scalar subquery, evaluated once and inlined as a
    constant into the counting scan: no join and no driver round trip.
    """
    threshold = upper_threshold(df, col, k).scalar()
    return df.agg(count_above(F.col(col), threshold).alias("outlier_count")).select(
        threshold.alias("threshold"), "outlier_count")


def row_groups(df: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Group identical whole rows: one row per distinct row with its copy count.

    ``extra`` columns must be functions of the row (e.g. its UTC day), so
    adding them to the key does not split any group. NULLs group together and
    NaN is normalised, so both compare equal for distinctness.
    """
    cols = [f"`{c}`" for c in df.columns]
    base = df.withColumns(extra) if extra else df
    keys = cols + [f"`{c}`" for c in (extra or {})]
    return base.groupBy(*keys).agg(F.count(F.lit(1)).alias(COPIES)).withColumn(
        NULLS, null_cell_count(cols))


def score_column(total: Column, null_cells: Column, duplicates: Column, n_cols: int) -> Column:
    """max(0, 100 - 100 x nulls / (N x C) - 100 x duplicates / N); 100 for N = 0."""
    total_d = total.cast("double")
    cells = total_d * F.lit(float(n_cols))
    penalty_nulls = F.try_divide(F.lit(100.0) * null_cells.cast("double"), cells)
    penalty_dups = F.try_divide(F.lit(100.0) * duplicates.cast("double"), total_d)
    raw = F.lit(100.0) - F.coalesce(penalty_nulls, F.lit(0.0)) - F.coalesce(penalty_dups, F.lit(0.0))
    return F.when(total == 0, F.lit(100.0)).otherwise(F.greatest(F.lit(0.0), raw))


def quality_stats(df: DataFrame, group_by: dict[str, Column] | None = None,
                  threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Per group (or for the whole table): total, distinct, duplicates, NULL cells, score, alert.

    ``group_by`` maps output names to expressions over the row, e.g.
    ``{"source_id": F.col("source_id")}``. One scan, one shuffle of distinct
    rows, then a small second aggregate that Spark combines map-side.
    """
    n_cols = len(df.columns)
    names = list(group_by or {})
    internal = {f"_sluice_group{i}": expr for i, expr in enumerate((group_by or {}).values())}
    groups = row_groups(df, internal)
    keys = list(internal)
    agg = (groups.groupBy(*keys) if keys else groups).agg(
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("total_records"),
        F.count(F.lit(1)).cast("long").alias("distinct_records"),
        F.coalesce(F.sum(F.col(COPIES) * F.col(NULLS)), F.lit(0)).cast("long").alias("null_cells"),
    )
    agg = agg.withColumn("duplicate_count", F.col("total_records") - F.col("distinct_records"))
    agg = agg.withColumn("quality_score", score_column(
        F.col("total_records"), F.col("null_cells"), F.col("duplicate_count"), n_cols))
    return agg.select(*[F.col(k).alias(name) for k, name in zip(keys, names)],
                      "total_records", "distinct_records", "duplicate_count", "null_cells",
                      "quality_score", (F.col("quality_score") < F.lit(float(threshold))).alias("alert"))


def duplicate_stats(df: DataFrame) -> DataFrame:
    """``(total_records, distinct_records, duplicate_count)``: surplus whole-row copies."""
    return quality_stats(df).select("total_records", "distinct_records", "duplicate_count")


def quality_score(df: DataFrame) -> DataFrame:
    """``(quality_score)`` of a table from its NULL cells and duplicate rows."""
    return quality_stats(df).select("quality_score")


def quality_alert(df: DataFrame, threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """``(quality_score, alert)``: alert when the unrounded score is strictly below the threshold."""
    return quality_stats(df, threshold=threshold).select("quality_score", "alert")


def null_checks_map(df: DataFrame) -> Column:
    """Map of column name to NULL count, as an aggregate over ``row_groups(df)``."""
    pairs = []
    for c in df.columns:
        pairs += [F.lit(c), F.coalesce(F.sum(F.when(F.col(f"`{c}`").isNull(), F.col(COPIES))),
                                       F.lit(0)).cast("long")]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,bigint>")


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """``(expected, actual, passed)`` for a dataset, usually one just written and re-read."""
    return df.agg(F.count(F.lit(1)).alias("actual")).select(
        F.lit(int(expected)).cast("long").alias("expected"), "actual",
        (F.col("actual") == F.lit(int(expected))).alias("passed"))


def check_group_totals(df: DataFrame, key: str, expected: int) -> DataFrame:
    """``(expected, actual, passed)``: group counts of a key must add up to ``expected``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("actual")).select(
        F.lit(int(expected)).cast("long").alias("expected"), "actual",
        (F.col("actual") == F.lit(int(expected))).alias("passed"))
