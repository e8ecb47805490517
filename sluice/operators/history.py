"""What was known of each reading, and when: its versions through re-sends and corrections.

A batch counts from when it landed and a correction from when it was issued. Both
are events of a reading's id. Of the events so far, a correction beats every
batch, then the later correction or the later extracted batch wins, so the state
after an event is a running maximum over the id's events in order of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date, utc_day_number
from sluice.operators.fixes import FIX_OPS, apply_fixes, effective_fixes, normalized_op
from sluice.operators.readings import CONTENT_COLS, latest_reading_per_id
from sluice.session import as_utc

VERSION_COLS = ["id", "valid_from", "valid_to", *CONTENT_COLS]


def landed_readings(readings: DataFrame, batches: DataFrame) -> DataFrame:
    """Readings with their batch's ``landed_at`` and ``extracted_at``; those whose batch is not listed never landed."""
    return readings.join(batches.select("batch_id", "landed_at", "extracted_at"), "batch_id")


def _events(readings: DataFrame, batches: DataFrame, fixes: DataFrame) -> DataFrame:
    """``(id, at, rank, present, version)``, one row for each batch with the id and each correction that counts.

    Copies within a batch collapse before the shuffle by id, so a reading that was
    copied over and over does not fill one task.
    """
    version = F.struct(*CONTENT_COLS).alias("version")
    sent = landed_readings(readings.select("id", *CONTENT_COLS, "batch_id").distinct(), batches).select(
        "id", F.col("landed_at").alias("at"),
        F.struct(F.lit(0).alias("kind"), F.col("extracted_at").alias("made"), F.col("batch_id").alias("number")).alias("rank"),
        F.lit(True).alias("present"), version)
    fixed = fixes.withColumn("op", normalized_op()).where(F.col("op").isin(*FIX_OPS)).select(
        "id", F.col("fixed_at").alias("at"),
        F.struct(F.lit(1).alias("kind"), F.col("fixed_at").alias("made"), F.col("fix_id").alias("number")).alias("rank"),
        (F.col("op") != "delete").alias("present"), version)
    return sent.unionByName(fixed)


def version_history(readings: DataFrame, batches: DataFrame, fixes: DataFrame) -> DataFrame:
    """One row for each id and longest period in which it was there unchanged.

    ``valid_from`` is inclusive, ``valid_to`` exclusive and NULL while the version
    lasts. NULL equals NULL and NaN equals NaN. An id's periods never overlap, and
    ``versions_at`` gives the current readings of any time. All windows share one
    shuffle and one sort by id and time.
    """
    timeline = Window.partitionBy("id").orderBy("at")
    so_far = timeline.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.max(F.struct("rank", "present", "version")).over(so_far)
    states = _events(readings, batches, fixes).select("id", "at", state.alias("state")).select(
        "id", "at", F.when(F.col("state.present"), F.col("state.version")).alias("version"))
    changes = states.withColumn("before", F.lag("version").over(timeline)).where(~F.col("version").eqNullSafe(F.col("before")))
    return changes.withColumn("valid_to", F.lead("at").over(timeline)).where("version is not null").select(
        "id", F.col("at").alias("valid_from"), "valid_to", "version.*")


def versions_at(history: DataFrame, moment) -> DataFrame:
    """The readings that were current at a time, from their history."""
    at = F.lit(as_utc(moment))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("id", *CONTENT_COLS)


def current_at(readings: DataFrame, batches: DataFrame, fixes: DataFrame, moment: Column) -> DataFrame:
    """The readings that were current at one time, straight from what had arrived by then."""
    arrived = batches.where(F.col("landed_at") <= moment)
    landed = readings.join(arrived.select("batch_id"), "batch_id", "left_semi")
    current = apply_fixes(latest_reading_per_id(landed, arrived), effective_fixes(fixes.where(F.col("fixed_at") <= moment)))
    return current.select("id", *CONTENT_COLS)


def daily_restatements(history: DataFrame, hour: int = 8) -> DataFrame:
    """How far each UTC day's figures moved since they were first published, at ``hour`` on the next day.

    ``history`` holds the versions of all readings. A day's first figures rest on
    the versions current at its publication, its latest on those that last.
    Readings that moved to another day are removed from one and added to the
    other; averages skip NULL and NaN. Readings without a time belong to no day.
    """
    published = F.timestamp_micros((utc_day_number("timestamp") + 1) * MICROS_PER_DAY + hour * MICROS_PER_HOUR)
    lasting = F.col("valid_to").isNull()
    versions = history.where("timestamp is not null").select(
        "id", utc_date("timestamp").alias("reading_date"), F.struct("value").alias("held"), lasting.alias("latest"),
        ((F.col("valid_from") <= published) & (lasting | (F.col("valid_to") > published))).alias("first"))
    # At most one version of an id is current at a time, so each maximum picks the only one there is.
    readings = versions.where("first or latest").groupBy("id", "reading_date").agg(
        *[F.max(F.when(F.col(name), F.col("held"))).alias(name) for name in ("first", "latest")])
    first, latest = F.col("first").isNotNull(), F.col("latest").isNotNull()
    return readings.groupBy("reading_date").agg(
        F.count("first").alias("first_count"), F.count("latest").alias("latest_count"),
        F.count_if(latest & ~first).alias("added_count"), F.count_if(first & ~latest).alias("removed_count"),
        F.count_if(first & latest & ~F.col("first.value").eqNullSafe(F.col("latest.value"))).alias("changed_count"),
        *[F.avg(F.when(~F.isnan(f"{name}.value"), F.col(f"{name}.value"))).alias(f"{name}_avg") for name in ("first", "latest")])
