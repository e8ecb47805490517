"""Readings-domain operators: re-sends, batch reconciliation, lateness, per-source checks.

Joins with ``batches`` or ``sources`` project only the needed columns of the
file-backed dimension, so Spark's planner sizes it from the files and
broadcasts it under ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks
with runtime sizes); a dimension that outgrows the limit gets a shuffled join
on a key that is never hot (a batch or source is a bounded set of rows on the
dimension side). Wherever a result is per batch or per source, rows are
aggregated before they are joined, so the join sees one row per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import MICROS_PER_HOUR
from sluice.operators.aggregate import ranked
from sluice.session import as_utc, checkpoint_root, materialize
from sluice.sources.landed_csv import classify_lines

READING_COLS = ["id", "timestamp", "value", "category", "source_id", "batch_id"]
CONTENT_COLS = ["timestamp", "value", "category", "source_id"]

# Expected category labels of the readings.
EXPECTED_LABELS = ("A", "B", "C")


def with_extracted_at(readings: DataFrame, batches: DataFrame) -> DataFrame:
    """Attach each reading's batch extraction time (left join; unknown batch gives NULL)."""
    return readings.join(batches.select("batch_id", "extracted_at"), "batch_id", "left")


def latest_reading_per_id(readings: DataFrame, batches: DataFrame) -> DataFrame:
    """One current row per id: the row from the batch with the latest extraction time.

    Ties on extracted_at go to the larger batch_id. Within a batch an id has
    one content, so copies collapse. The pick is a ``max`` over a struct led
    by (extracted_at, batch_id): an algebraic aggregate that is combined
    map-side, so an id with many copies never lands whole in one task.
    """
    tagged = with_extracted_at(readings, batches)
    best = tagged.groupBy("id").agg(F.max(F.struct(
        F.col("extracted_at"), F.col("batch_id"), *[F.col(c) for c in CONTENT_COLS])).alias("r"))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in CONTENT_COLS], F.col("r.batch_id").alias("batch_id"))


def conflicting_resends(readings: DataFrame) -> DataFrame:
    """Ids seen with more than one distinct content ``(versions, copies, batches)``.

    Three aggregation levels, each combined map-side: (id, content, batch) ->
    (id, content) -> id. A batch carries one content per id, so summing the
    distinct batches of each version counts the id's distinct batches.
    """
    per_batch = readings.groupBy("id", *CONTENT_COLS, "batch_id").agg(F.count(F.lit(1)).alias("n"))
    per_version = per_batch.groupBy("id", *CONTENT_COLS).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("batches"))
    per_id = per_version.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies"), F.sum("batches").alias("batches"))
    return per_id.filter(F.col("versions") >= 2).select(
        "id", F.col("versions").cast("long"), F.col("copies").cast("long"), F.col("batches").cast("long"))


def late_readings_report(readings: DataFrame, batches: DataFrame, lag_hours: float = 24.0) -> DataFrame:
    """Per batch with readings: total, late (taken > lag before extraction), NULL-time rows, max lag."""
    tagged = readings.select("batch_id", "timestamp", F.col("source_id").alias("_reading_source")).join(
        batches.select("batch_id", "source_id", "extracted_at"), "batch_id", "left")
    lag_h = (F.unix_micros("extracted_at") - F.unix_micros("timestamp")) / F.lit(float(MICROS_PER_HOUR))
    return tagged.groupBy("batch_id").agg(
        F.coalesce(F.max("source_id"), F.max("_reading_source")).alias("source_id"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(lag_h > F.lit(float(lag_hours))).alias("late_rows"),
        F.count_if(F.col("timestamp").isNull()).alias("null_time_rows"),
        F.max(lag_h).alias("max_lag_hours"),
    )


def batch_control_totals(readings: DataFrame, batches: DataFrame, file_format: str = "parquet") -> DataFrame:
    """Reconcile each batch's declared row count and id sum with the staged readings.

    Readings are first reduced to one row per batch (map-side combined), so
    the join with batches is between two per-batch tables.
    """
    actual = readings.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("actual_rows"), F.sum("id").alias("actual_id_sum"))
    wanted = batches.filter(F.col("file_format") == F.lit(file_format)).select(
        "batch_id", "source_id", "declared_rows", "declared_id_sum")
    joined = wanted.join(actual, "batch_id", "left").select(
        "batch_id", "source_id", "declared_rows",
        F.coalesce("actual_rows", F.lit(0)).cast("long").alias("actual_rows"),
        "declared_id_sum",
        F.coalesce("actual_id_sum", F.lit(0)).cast("long").alias("actual_id_sum"))
    passed = (F.col("declared_rows") == F.col("actual_rows")) & (F.col("declared_id_sum") == F.col("actual_id_sum"))
    return joined.withColumn("passed", F.coalesce(passed, F.lit(False)))


def source_range_check(readings: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source with readings: its own [lo, hi] bounds, min/max, rows out of range, pass flag."""
    bounds = sources.select("source_id", "lo", "hi")
    v = F.col("value")
    out_of_range = v.isNotNull() & (
        F.isnan(v) | (F.col("lo").isNotNull() & (v < F.col("lo"))) | (F.col("hi").isNotNull() & (v > F.col("hi"))))
    per = readings.select("source_id", "value").join(bounds, "source_id", "left").groupBy("source_id").agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.min("value").alias("min_val"), F.max("value").alias("max_val"),
        F.count_if(out_of_range).alias("out_of_range"),
        F.count("value").alias("_values"))
    passed = (F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("_values") > 0)
              & (F.col("out_of_range") == 0))
    return per.select("source_id", "lo", "hi", "min_val", "max_val", "out_of_range",
                      F.coalesce(passed, F.lit(False)).alias("passed"))


DEFAULT_SILENCE_AS_OF = _dt.datetime(2026, 6, 1, tzinfo=_dt.timezone.utc)


def silent_sources(sources: DataFrame, readings: DataFrame, as_of=DEFAULT_SILENCE_AS_OF,
                   window_days: int = 7) -> DataFrame:
    """Active sources with no reading in [as_of - window, as_of); last reading before as_of."""
    end = as_utc(as_of)
    start = end - _dt.timedelta(days=window_days)
    ts = F.col("timestamp")
    before = readings.filter(ts < F.lit(end)).select("source_id", "timestamp")
    seen = before.groupBy("source_id").agg(
        F.max("timestamp").alias("last_seen"),
        F.count_if(ts >= F.lit(start)).alias("recent"))
    active = sources.filter(F.col("active")).select("source_id", "source_name")
    return active.join(seen, "source_id", "left").filter(
        F.coalesce(F.col("recent"), F.lit(0)) == 0).select("source_id", "source_name", "last_seen")


def nan_value_report(readings: DataFrame) -> DataFrame:
    """Per source: NULL, NaN, negative and above-100 values, which a NULL gate lets through."""
    v = F.col("value")
    return readings.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(F.isnan(v)).alias("nan_values"),
        F.count_if(v < 0).alias("negative_values"),
        F.count_if((v > 100) & ~F.isnan(v)).alias("above_100"),
    )


def source_volume_skew(readings: DataFrame) -> DataFrame:
    """Per source: rows, share of all rows and rank by volume (ties to the smaller id)."""
    counts = readings.groupBy("source_id").agg(F.count(F.lit(1)).alias("row_count"))
    total = readings.agg(F.count(F.lit(1))).scalar()
    shares = counts.withColumn("share", F.col("row_count") / total)
    return ranked(shares, [F.col("row_count").desc(), F.col("source_id").asc()]).select(
        "source_id", "row_count", "share", F.col("rank").cast("int"))


def category_label_audit(readings: DataFrame, labels=EXPECTED_LABELS) -> DataFrame:
    """Category values that are not exactly an expected label, with counts and fixability."""
    c = F.col("category")
    counts = readings.groupBy("category").agg(F.count(F.lit(1)).alias("count"))
    unexpected = counts.filter(~F.coalesce(c.isin(*labels), F.lit(False)))
    fixable = F.coalesce(F.upper(F.trim(c)).isin(*labels), F.lit(False))
    return unexpected.select("category", "count", fixable.alias("fixable"))


def csv_batch_control_totals(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Reconcile each CSV batch's declared totals with the lines that parse.

    Lines are classified and reduced to one row per batch before the join.
    ``passed`` needs both declared totals and no rejected line.
    """
    kinds = classify_lines(lines).groupBy("batch_id").agg(
        F.count_if(F.col("kind") == "parsed").alias("parsed_rows"),
        F.count_if(F.col("kind") == "rejected").alias("rejected_lines"),
        F.sum(F.when(F.col("kind") == "parsed", F.col("id"))).alias("parsed_id_sum"))
    wanted = batches.filter(F.col("file_format") == F.lit("csv")).select(
        "batch_id", "source_id", "declared_rows", "declared_id_sum")
    out = wanted.join(kinds, "batch_id", "left").select(
        "batch_id", "source_id", "declared_rows",
        F.coalesce("parsed_rows", F.lit(0)).cast("long").alias("parsed_rows"),
        F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines"),
        "declared_id_sum",
        F.coalesce("parsed_id_sum", F.lit(0)).cast("long").alias("parsed_id_sum"))
    passed = ((F.col("declared_rows") == F.col("parsed_rows")) & (F.col("declared_id_sum") == F.col("parsed_id_sum"))
              & (F.col("rejected_lines") == 0))
    return out.withColumn("passed", F.coalesce(passed, F.lit(False)))


def batch_arrival_delay(batches: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per source: batches, mean and max hours from extraction to landing, batches landing late."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("extracted_at")) / F.lit(float(MICROS_PER_HOUR))
    return batches.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg(delay).alias("avg_delay_hours"),
        F.max(delay).alias("max_delay_hours"),
        F.count_if(delay > F.lit(float(late_hours))).alias("late_landings"))


def source_name_collisions(sources: DataFrame) -> DataFrame:
    """Source names that collide once case and surrounding blanks are ignored.

    One row per normalised name held by more than one source, with the number
    of sources and of distinct spellings.
    """
    key = F.lower(F.trim(F.col("source_name")))
    return sources.groupBy(key.alias("normalized_name")).agg(
        F.count(F.lit(1)).alias("sources"),
        F.count_distinct("source_name").alias("spellings"),
        F.min("source_id").alias("first_source_id"),
    ).filter(F.col("sources") > 1)


def fix_audit(fixes: DataFrame, readings: DataFrame) -> DataFrame:
    """Per normalised fix operation: fixes, distinct ids, and fixes for ids never seen in readings.

    Readings are reduced to their distinct ids before the join, so the join
    sees one row per id on both sides.
    """
    op = F.lower(F.trim(F.col("op")))
    seen = readings.select("id").distinct().withColumn("_seen", F.lit(True))
    tagged = fixes.select(op.alias("op"), "id", "fix_id").join(seen, "id", "left")
    return tagged.groupBy("op").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("_seen").isNull()).alias("unknown_id_fixes"),
    )


def reading_gaps(readings: DataFrame, long_gap_hours: float = 24.0) -> DataFrame:
    """Per source: readings with a timestamp, the longest gap between consecutive ones, and long gaps.

    A window partitioned by source would put a hot source in one task, so the
    rows are range-partitioned on (source_id, timestamp) instead: a source's
    rows may span several ranges, each range is ordered within itself, and
    the gap across a range boundary is stitched from a small table of each
    range's first and last timestamp per source.
    """
    checkpoint_root(readings.sparkSession)
    rows = readings.filter(F.col("timestamp").isNotNull()).select("source_id", "timestamp")
    ranged = materialize(rows.repartitionByRange("source_id", "timestamp")
                         .withColumn("_range", F.spark_partition_id()))
    inner = Window.partitionBy("_range", "source_id").orderBy("timestamp")
    within = ranged.select("source_id", (F.unix_micros("timestamp")
                                         - F.unix_micros(F.lag("timestamp").over(inner))).alias("gap"))
    ends = ranged.groupBy("_range", "source_id").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    across = ends.select("source_id", (F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(Window.partitionBy("source_id").orderBy("_range")))).alias("gap"))
    hours = F.col("gap") / F.lit(float(MICROS_PER_HOUR))
    gaps = within.unionByName(across).filter(F.col("gap").isNotNull()).groupBy("source_id").agg(
        F.max(hours).alias("max_gap_hours"),
        F.count_if(hours > F.lit(float(long_gap_hours))).alias("long_gaps"))
    counts = ranged.groupBy("source_id").agg(F.count(F.lit(1)).alias("readings"))
    return counts.join(gaps, "source_id", "left").select(
        "source_id", "readings", "max_gap_hours", F.coalesce("long_gaps", F.lit(0)).cast("long").alias("long_gaps"))


def out_of_order_landings(batches: DataFrame) -> DataFrame:
    """Per source: batches, batches that landed before an earlier-extracted batch, and the worst overtake.

    A batch is out of order when some batch of the same source with an
    earlier (extracted_at, batch_id) landed after it. The running maximum of
    landing times is computed on range partitions of (source_id, extracted_at,
    batch_id): within each range by a window, and across ranges by carrying
    the maximum of earlier ranges from a small per-range table, so a source
    with most of the batches is still spread over many tasks.
    """
    checkpoint_root(batches.sparkSession)
    order = ["extracted_at", "batch_id"]
    ranged = materialize(batches.select("source_id", "batch_id", "extracted_at", "landed_at")
                         .repartitionByRange("source_id", *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy("_range", "source_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    range_max = ranged.groupBy("_range", "source_id").agg(F.max("landed_at").alias("_m"))
    carried = range_max.select("_range", "source_id", F.max("_m").over(
        Window.partitionBy("source_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    tagged = ranged.withColumn("_prev", F.max("landed_at").over(earlier)).join(
        carried, ["_range", "source_id"], "left")
    prev = F.greatest("_prev", "_carry")
    late = F.col("landed_at") < prev
    overtake = (F.unix_micros(prev) - F.unix_micros("landed_at")) / F.lit(float(MICROS_PER_HOUR))
    return tagged.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(late).alias("out_of_order_batches"),
        F.max(F.when(late, overtake)).alias("max_overtake_hours"))
