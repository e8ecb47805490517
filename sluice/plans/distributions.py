"""Each source's values by day as stored sketches, and how far each day departs from all earlier ones.

A KLL sketch keeps a distribution in bounded space, and sketches of several days
merge into one of the whole. So a new day is compared with everything before it
without reading any earlier reading again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.columns import utc_date
from sluice.operators.outliers import valid_value
from sluice.sources.bucketed import read_partitioned, update_partitions

SKETCH_SIZE = 1000  # rank error below 0.005 each, at 99 % confidence
GRID = 400  # shares at which two distributions are compared
SUMMARY_SCHEMA = "source_id long, reading_date date, value_count long, sketch binary"


def summarize_days(readings: DataFrame) -> DataFrame:
    """Count and sketch of the values of each source and UTC day; rows without a time or a number are left out."""
    rows = readings.where(valid_value("value") & F.col("timestamp").isNotNull())
    return rows.groupBy("source_id", utc_date("timestamp").alias("reading_date")).agg(
        F.count("*").alias("value_count"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def store_days(readings: DataFrame, root: str) -> int:
    """Add readings to the stored summaries; their days' sketches are merged. Return the number of months rewritten.

    Each reading must be stored once: after a stop, store only what is missing.
    """

    def merge(current: DataFrame, new: DataFrame) -> DataFrame:
        return current.unionByName(new).groupBy("source_id", "reading_date").agg(
            F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))

    return update_partitions(summarize_days(readings), root, SUMMARY_SCHEMA, "month", "date",
                             lambda frame: F.trunc(frame["reading_date"], "month"), merge)


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """The stored summaries."""
    return read_partitioned(spark, root, SUMMARY_SCHEMA, "month", "date")


def daily_drift(days: DataFrame) -> DataFrame:
    """``distance`` of each day's values from those of all the source's earlier days.

    It is the largest difference between the shares of values up to any number, 0
    to 1, and off by less than 0.02; NULL on a source's first day.
    """
    earlier = Window.partitionBy("source_id").orderBy("reading_date").rowsBetween(Window.unboundedPreceding, -1)
    both = days.select("source_id", "reading_date", "value_count", "sketch", F.coalesce(F.sum("value_count").over(earlier), F.lit(0)).alias("earlier_count"),
                       F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(earlier).alias("before"))
    columns = ["source_id", "reading_date", "value_count", "earlier_count"]
    distance = F.when(F.col("earlier_count") > 0, _largest_gap(_spread("sketch"), _spread("before")))
    return both.select(*columns, distance.alias("distance"))


def _spread(sketch: str) -> Column:
    """GRID values that stand for equal shares of a distribution, in order."""
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit((i + 0.5) / GRID) for i in range(GRID)]))


def _largest_gap(one: Column, other: Column) -> Column:
    """The largest difference between the shares of two spreads up to any number, in one walk over both."""

    def steps(spread: Column, step: int) -> Column:
        return F.transform(spread, lambda value: F.struct(value.alias("at"), F.lit(step).alias("step")))

    start = F.struct(F.lit(None).cast("double").alias("at"), F.lit(0).alias("ahead"), F.lit(0).alias("most"))

    def walk(state: Column, point: Column) -> Column:
        # All equal values are passed before the shares are compared.
        most = F.when(point["at"] > state["at"], F.greatest(state["most"], F.abs(state["ahead"]))).otherwise(state["most"])
        return F.struct(point["at"].alias("at"), (state["ahead"] + point["step"]).alias("ahead"), most.alias("most"))

    return F.aggregate(F.array_sort(F.concat(steps(one, 1), steps(other, -1))), start, walk, lambda state: state["most"] / GRID)
