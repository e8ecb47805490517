"""Taking wrongly loaded batches back out of the published readings.

The published table keeps, beside each reading, the batch that it rests on. A
withdrawal therefore touches only the readings that rest on a withdrawn batch,
and rewrites only the buckets that hold them. Withdrawn batches are remembered,
so no later withdrawal falls back to one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.common import broadcast_if_small
from sluice.operators.fixes import CURRENT_SCHEMA, apply_fixes, buckets_for, effective_fixes
from sluice.operators.readings import CONTENT_COLS, latest_reading_per_id
from sluice.session import checkpoint_root, materialize
from sluice.sources.bucketed import read_bucketed, update_buckets, write_bucketed
from sluice.sources.tables import read_if_present

PUBLISHED_SCHEMA = f"{CURRENT_SCHEMA}, batch_id bigint"
WITHDRAWN = "withdrawn"


def publish_current(readings: DataFrame, batches: DataFrame, fixes: DataFrame, root: str) -> None:
    """Publish the current readings of all batches but withdrawn ones, corrections applied."""
    checkpoint_root(readings.sparkSession)
    winners, withdrawn = effective_fixes(fixes), withdrawn_batches(readings.sparkSession, root)
    if withdrawn is not None:
        remaining = readings.join(broadcast_if_small(withdrawn.distinct()), "batch_id", "left_anti")
        gone = readings.select("id").distinct().join(remaining, "id", "left_anti")
        readings, winners = remaining, winners.join(gone, "id", "left_anti")  # no correction brings them back
    current = materialize(apply_fixes(latest_reading_per_id(readings, batches), winners, ["batch_id"]))
    write_bucketed(current, f"{root}/current", "id", buckets_for(current.count()))


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The published readings; ``batch_id`` is NULL for those that only a correction brought."""
    return read_bucketed(spark, f"{root}/current", PUBLISHED_SCHEMA)


def withdrawn_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Every ``batch_id`` withdrawn so far; None if there was no withdrawal."""
    return read_if_present(spark, f"{root}/{WITHDRAWN}", "batch_id bigint")


def withdraw(wrong: DataFrame, readings: DataFrame, batches: DataFrame, root: str) -> int:
    """Take the batches in ``wrong`` (``batch_id``) out of the published table; return the buckets rewritten.

    A reading falls back to the latest of its remaining batches and keeps its
    correction. One without a remaining batch goes, corrected or not. A
    withdrawal that stopped midway can be run again, and repeating one changes nothing.
    """
    spark = readings.sparkSession
    checkpoint_root(spark)
    wrong.select("batch_id").distinct().write.mode("append").parquet(f"{root}/{WITHDRAWN}")
    withdrawn = broadcast_if_small(withdrawn_batches(spark, root).distinct())
    touched = materialize(read_published(spark, root).join(withdrawn, "batch_id", "left_semi").select("id"))
    remaining = readings.join(withdrawn, "batch_id", "left_anti").join(touched, "id", "left_semi")
    return update_buckets(touched.join(latest_reading_per_id(remaining, batches), "id", "left"), f"{root}/current", PUBLISHED_SCHEMA, _fall_back)


def _fall_back(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Put each change in the place of its reading; one without a batch has nothing to fall back to."""
    new = changes.select("id", F.struct(*CONTENT_COLS, "batch_id").alias("new"))
    kept = F.col("new").isNull() | F.col("new.batch_id").isNotNull()
    replaced = F.col("new").isNotNull() & F.col("fix_id").isNull()
    return current.join(new, "id", "left").where(kept).select(
        "id", *[F.when(replaced, F.col(f"new.{name}")).otherwise(F.col(name)).alias(name) for name in CONTENT_COLS],
        "fix_id", F.coalesce("new.batch_id", "batch_id").alias("batch_id"))
