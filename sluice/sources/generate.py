"""Generated inputs: id sequences and synthetic readings.

Generation is ``spark.range`` plus column expressions, so it is distributed
and needs no driver-side data. The seeded generator derives each value from its
id by integer arithmetic, so the same seed gives the same rows whatever the
partitioning (``rand(seed)`` would change with the number of partitions).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import cyclic_label
from sluice.session import as_utc

log = logging.getLogger(__name__)

_MODULUS = 1_000_003
_MULTIPLIER = 618_034


def sequence_table(spark: SparkSession, n: int, **constants) -> DataFrame:
    """``id`` from 0 to n - 1, plus one literal column per keyword argument."""
    df = spark.range(n)
    for name, value in constants.items():
        df = df.withColumn(name, F.lit(value))
    return df


def spread_value(id_col, seed: int, scale: float = 100.0):
    """An evenly spread pseudo-random value in [0, scale) derived from an id."""
    mixed = F.pmod(F.pmod(id_col, F.lit(_MODULUS)) * F.lit(_MULTIPLIER) + F.lit(seed), F.lit(_MODULUS))
    return mixed.cast("double") / F.lit(float(_MODULUS)) * F.lit(float(scale))


def value_column(seed: int | None, scale: float = 100.0):
    if seed is None:
        return F.rand() * F.lit(float(scale))
    return spread_value(F.col("id"), seed, scale)


def generate_readings(spark: SparkSession, n: int = 1000, scale: float = 100.0,
                      seed: int | None = None, as_of=None,
                      with_category: bool = True) -> DataFrame:
    """Synthetic readings: id, ingestion time, value in [0, scale), cyclic category."""
    moment = as_utc(as_of)
    stamp = F.current_timestamp() if moment is None else F.lit(moment)
    df = spark.range(n).select(
        F.col("id"),
        stamp.cast("timestamp").alias("timestamp"),
        value_column(seed, scale).alias("value"),
    )
    if with_category:
        df = df.withColumn("category", cyclic_label("id"))
    return df


def sample_readings(spark: SparkSession, n: int = 100, seed: int | None = None) -> DataFrame:
    """Stand-in rows for a monitor whose table is missing: category test, band medium."""
    return spark.range(n).select(
        F.col("id"),
        value_column(seed).alias("value"),
        F.lit("test").alias("category"),
        F.lit("medium").alias("value_category"),
    )


def read_table_or_sample(spark: SparkSession, name: str, fallback: bool = False,
                         n: int = 100, seed: int | None = None) -> DataFrame:
    """Open a table; only when it is missing and ``fallback`` is on, use a sample.

    Any other failure propagates: a monitor must never score made-up rows for
    a table that exists.
    """
    if spark.catalog.tableExists(name):
        return spark.table(name)
    if not fallback:
        raise LookupError(f"table {name} does not exist")
    log.warning("table %s is missing; monitoring a %d-row sample instead", name, n)
    return sample_readings(spark, n, seed)
