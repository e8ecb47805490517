"""Readings in the light of what their sources were set to at the time.

A setting holds from ``valid_from`` until the source's next one, so each reading
has at most one. Readings are counted or aggregated per setting before anything
else is looked up, which keeps all later joins small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import utc_date
from sluice.operators.common import broadcast_if_small
from sluice.operators.readings import latest_reading_per_id


def with_setting(readings: DataFrame, settings: DataFrame) -> DataFrame:
    """Add ``setting_id``: the source's latest setting at or before the reading's time, NULL if there is none.

    Of settings with the same start the larger ``setting_id`` counts.
    """
    starts = settings.groupBy("source_id", "valid_from").agg(F.max("setting_id").alias("setting_id"))
    until = F.lead("valid_from").over(Window.partitionBy("source_id").orderBy("valid_from"))
    periods = broadcast_if_small(starts.select(F.col("source_id").alias("_source"), "valid_from", "setting_id",
                                               until.alias("until")))
    in_force = ((F.col("source_id") == F.col("_source")) & (F.col("timestamp") >= F.col("valid_from"))
                & (F.col("until").isNull() | (F.col("timestamp") < F.col("until"))))
    return readings.join(periods, in_force, "left").drop("_source", "valid_from", "until")


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def unit_consistency(readings: DataFrame, sources: DataFrame, settings: DataFrame) -> DataFrame:
    """Per source and unit in force: readings whose unit or range then is not the one registered now.

    Units are compared without surrounding spaces. Readings without a setting are
    counted apart and never disagree.
    """
    counted = with_setting(readings.select("source_id", "timestamp"), settings) \
        .groupBy("source_id", "setting_id").agg(F.count("*").alias("rows"))
    then = settings.select("setting_id", F.trim("unit").alias("unit"), "lo", "hi")
    now = sources.select("source_id", F.trim("unit").alias("now_unit"), F.col("lo").alias("now_lo"), F.col("hi").alias("now_hi"))
    known = F.col("setting_id").isNotNull()
    unit, extent = known & _differs("unit", "now_unit"), known & (_differs("lo", "now_lo") | _differs("hi", "now_hi"))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return counted.join(then, "setting_id", "left").join(now, "source_id", "left") \
        .groupBy("source_id", known.alias("has_setting"), "unit").agg(
            F.sum("rows").alias("reading_count"), rows_where(unit).alias("unit_differs"),
            rows_where(extent).alias("range_differs"), rows_where(unit | extent).alias("disagreeing"))


def site_days(readings: DataFrame, batches: DataFrame, sources: DataFrame, settings: DataFrame) -> DataFrame:
    """Per site, unit in force and UTC day: how many current readings there are, and their values."""
    current = with_setting(latest_reading_per_id(readings, batches), settings)
    daily = current.groupBy("source_id", "setting_id", utc_date("timestamp").alias("reading_date")).agg(
        F.count("*").alias("rows"), F.count("value").alias("values"), F.sum("value").alias("total"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    units = settings.select("setting_id", F.trim("unit").alias("unit"))
    sites = sources.select("source_id", F.lower(F.trim("site")).alias("site"))
    return daily.join(units, "setting_id", "left").join(sites, "source_id", "left") \
        .groupBy("site", "unit", "reading_date").agg(
            F.sum("rows").alias("record_count"), F.try_divide(F.sum("total"), F.sum("values")).alias("avg_value"),
            F.min("low").alias("min_value"), F.max("high").alias("max_value"))
