"""Streaming queries over landed readings, CSV lines and corrections.

Each ``start_*`` function builds and starts one query and returns the
``StreamingQuery``: by default over everything that has landed (then it
stops; ``run_available`` waits for it), or with ``every`` as a continuing
stream with that trigger interval. Readers of the outputs are plain batch reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.columns import utc_date, utc_hour
from sluice.operators.aggregate import summary_by_category_band
from sluice.operators.enrich import enrich
from sluice.operators.fixes import FIX_OPS, merge_winners, normalized_op
from sluice.operators.readings import CONTENT_COLS, READING_COLS
from sluice.schemas import ENRICHED
from sluice.sources.landed_csv import PARSED_COLS, QUARANTINE_COLS, classify_lines
from sluice.sources.bucketed import read_partitioned, update_partitions
from sluice.sources.tables import read_if_present
from sluice.sources.versioned import commit_version

EPOCH = "epoch"


def read_stream(spark: SparkSession, landing_dir: str, schema, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """A file stream of Parquet files landing in a folder, read with a declared schema.

    With ``recursive`` every file below the folder counts, e.g. one folder per
    landed batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start(writer, every: str | None = None) -> StreamingQuery:
    """Start a query: with ``every`` (e.g. "1 minute") as a continuing micro-batch stream,
    otherwise over everything available now, then stop."""
    if every:
        return writer.trigger(processingTime=every).start()
    return writer.trigger(availableNow=True).start()


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _epoch_path(root: str, epoch_id: int) -> str:
    return f"{root}/{EPOCH}={epoch_id}"


def read_hourly_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The hourly counts table kept by ``start_hourly_counts``."""
    return read_partitioned(spark, table_root, HOURLY_SCHEMA, "day", "date")


def read_epochs(spark: SparkSession, root: str, columns: list[str], schema) -> DataFrame:
    """All micro-batch outputs written under ``root`` as one table."""
    written = read_if_present(spark, root, schema)
    return (spark.createDataFrame([], schema) if written is None else written).select(*columns)


# --- enrichment with quarantine -------------------------------------------------------------

def start_enrich(stream: DataFrame, processed_root: str, quarantine_root: str, checkpoint: str,
                 as_of=None, every: str | None = None) -> StreamingQuery:
    """Append enriched non-NULL rows to the processed table and NULL-value rows to quarantine."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.filter(F.col("value").isNull()).write.mode("overwrite").parquet(_epoch_path(quarantine_root, epoch_id))
        enrich(batch.filter(F.col("value").isNotNull()), as_of).write.mode("overwrite") \
            .parquet(_epoch_path(processed_root, epoch_id))

    return start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), every)


# --- running summary --------------------------------------------------------------------------

def start_category_summary(stream: DataFrame, summary_root: str, checkpoint: str,
                           every: str | None = None) -> StreamingQuery:
    """Keep the category-by-band summary up to date; each micro-batch commits the new summary."""
    summary = summary_by_category_band(stream)

    def write(batch: DataFrame, epoch_id: int) -> None:
        commit_version(batch.repartition(1), summary_root)

    writer = summary.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, every)


# --- hourly counts with late updates ------------------------------------------------------------

HOURLY_COLS = ["source_id", "hour", "rows", "null_values", "nan_values"]
HOURLY_SCHEMA = "source_id bigint, hour timestamp, rows bigint, null_values bigint, nan_values bigint"


def merge_by_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``current`` whose key is not updated, plus the updates (NULL keys match NULL)."""
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(updates[k])
        cond = c if cond is None else cond & c
    return current.join(updates.select(*keys), cond, "left_anti").unionByName(updates)


def start_hourly_counts(stream: DataFrame, table_root: str, checkpoint: str,
                        every: str | None = None) -> StreamingQuery:
    """Running per-source, per-UTC-hour counts; a late row updates its old hour.

    The table is partitioned by UTC day, and each micro-batch rewrites only
    the days its updated hours fall in.
    """
    counts = stream.groupBy("source_id", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.isnan("value")).alias("nan_values"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        update_partitions(batch.select(*HOURLY_COLS), table_root, HOURLY_SCHEMA, "day", "date",
                          lambda frame: utc_date(frame["hour"]),
                          lambda current, updates: merge_by_key(current, updates, ["source_id", "hour"]))

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, every)


# --- deduplication ------------------------------------------------------------------------------

def start_dedup(stream: DataFrame, output_dir: str, checkpoint: str,
                every: str | None = None, within: str | None = None) -> StreamingQuery:
    """Drop re-delivered copies (same id and batch_id); the kept rows go to a file sink.

    The seen keys live in the state store and survive restarts. By default
    every key is kept, so deduplication is exact whenever a copy arrives.
    With ``within`` (e.g. "2 days"), a key is kept only until the event-time
    watermark passes it by that delay, which bounds the state; copies that
    arrive later than that are no longer recognised.
    """
    keys = ["id", "batch_id"]
    if within:
        deduped = stream.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(keys)
    else:
        deduped = stream.dropDuplicates(keys)
    writer = deduped.writeStream.format("parquet").option("path", output_dir) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return start(writer, every)


# --- late rows ------------------------------------------------------------------------------------

LATE_COLS = READING_COLS + ["lag_hours"]


def start_late_rows(stream: DataFrame, batches: DataFrame, late_root: str, main_root: str, checkpoint: str,
                    lag_hours: float = 24.0, every: str | None = None) -> StreamingQuery:
    """Divert rows taken more than ``lag_hours`` before their batch's extraction; others continue.

    The join with ``batches`` runs inside each micro-batch, where it is an
    ordinary batch query: AQE sizes it at run time (broadcasting a small
    dimension, splitting a hot batch).
    """
    dim = batches.select("batch_id", "extracted_at")
    lag = (F.unix_micros("extracted_at") - F.unix_micros("timestamp")) / F.lit(3_600_000_000.0)
    late = F.coalesce(F.col("lag_hours") > F.lit(float(lag_hours)), F.lit(False))

    def write(batch: DataFrame, epoch_id: int) -> None:
        tagged = batch.join(dim, "batch_id", "left").withColumn("lag_hours", lag)
        tagged.filter(late).select(*LATE_COLS).write.mode("overwrite").parquet(_epoch_path(late_root, epoch_id))
        tagged.filter(~late).select(*READING_COLS).write.mode("overwrite").parquet(_epoch_path(main_root, epoch_id))

    return start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), every)


# --- CSV lines --------------------------------------------------------------------------------------

def start_ingest_csv(stream: DataFrame, parsed_root: str, quarantine_root: str, checkpoint: str,
                     every: str | None = None) -> StreamingQuery:
    """Parse landed CSV lines continuously; rejected lines go to quarantine whole."""
    classified = classify_lines(stream)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("kind") == "parsed").select(*PARSED_COLS).write.mode("overwrite") \
            .parquet(_epoch_path(parsed_root, epoch_id))
        batch.filter(F.col("kind") == "rejected").select(*QUARANTINE_COLS).write.mode("overwrite") \
            .parquet(_epoch_path(quarantine_root, epoch_id))
        batch.unpersist()

    return start(classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), every)


# --- corrections ------------------------------------------------------------------------------------

def start_apply_fixes(stream: DataFrame, table_root: str, checkpoint: str,
                      every: str | None = None) -> StreamingQuery:
    """Merge streaming fixes into the current-readings table; the latest fix per id wins.

    The winning fix per id is streaming aggregation state (a max over
    (fixed_at, fix_id, ...)), so a fix that arrives after a newer one never
    changes the winner. Each micro-batch merges the changed winners into the
    id buckets they touch; a replayed micro-batch re-applies the same
    winners, which changes nothing.
    """
    winners = stream.withColumn("op", normalized_op()).filter(F.col("op").isin(*FIX_OPS)).groupBy("id").agg(
        F.max(F.struct("fixed_at", "fix_id", "op", *CONTENT_COLS)).alias("f")).select(
        "id", *[F.col(f"f.{c}").alias(c) for c in ["fix_id", "op", *CONTENT_COLS]])

    def write(batch: DataFrame, epoch_id: int) -> None:
        merge_winners(batch, table_root)

    writer = winners.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, every)


# --- watermarked windows --------------------------------------------------------------------------

WINDOW_SCHEMA = "source_id bigint, window_start timestamp, window_end timestamp, rows bigint"


def start_watermarked_windows(stream: DataFrame, table_root: str, checkpoint: str,
                              delay: str = "2 hours", width: str = "1 hour",
                              every: str | None = None) -> StreamingQuery:
    """Per-source counts in event-time windows; rows later than the watermark are dropped.

    The table holds open windows too, with their count so far, so a stream that
    ends loses none. State is kept only until the watermark passes a window's end.
    """
    counts = stream.filter(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay) \
        .groupBy(F.window("timestamp", width), "source_id").agg(F.count(F.lit(1)).alias("rows")) \
        .select("source_id", F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "rows")

    def write(batch: DataFrame, epoch_id: int) -> None:
        update_partitions(batch, table_root, WINDOW_SCHEMA, "day", "date", lambda frame: utc_date(frame["window_start"]),
                          lambda current, updates: merge_by_key(current, updates, ["source_id", "window_start"]))

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, every)


def read_windows(spark: SparkSession, table_root: str) -> DataFrame:
    """The table kept by ``start_watermarked_windows``."""
    return read_partitioned(spark, table_root, WINDOW_SCHEMA, "day", "date")


ENRICHED_COLS = [f.name for f in ENRICHED.fields]
