"""Alarms for sources that stop sending, kept while readings stream in.

What is stored of a source are its runs: stretches of time in which no two
consecutive readings lie further apart than the limit. A silence is what lies between two
runs, or after the last one once any source has sent a reading that much later. New
readings extend, join or add runs, whatever the order in which they arrive, so a late
one corrects the alarm it falls into, and readings seen before change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, utc_hour
from sluice.sources.bucketed import BUCKET, bucket_of, read_partitioned, update_partitions
from sluice.sources.versioned import commit_version, read_current
from sluice.streaming.queries import start

RUN_SCHEMA = "source_id long, first_seen timestamp, last_seen timestamp"
ALARM_SCHEMA = "source_id long, silent_since timestamp, resumed_at timestamp"


def join_runs(runs: DataFrame, limit_micros: int) -> DataFrame:
    """Join a source's runs that are no further apart than the limit; they may overlap."""
    in_order = Window.partitionBy("source_id").orderBy("first_seen", "last_seen")
    reach = F.max("last_seen").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("first_seen") - F.unix_micros(reach) > limit_micros, F.lit(False))
    numbered = runs.withColumn("apart", apart.cast("int")).withColumn(
        "run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("source_id", "run").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("run")


def silences(runs: DataFrame, sources: DataFrame, limit_micros: int) -> DataFrame:
    """The silences of active sources; ``resumed_at`` is NULL while one lasts."""
    latest = F.unix_micros(runs.agg(F.max("last_seen")).scalar())
    resumed = F.lead("first_seen").over(Window.partitionBy("source_id").orderBy("first_seen"))
    ended = runs.select("source_id", F.col("last_seen").alias("silent_since"), resumed.alias("resumed_at"))
    silent = ended.where(F.col("resumed_at").isNotNull() | (latest - F.unix_micros("silent_since") > limit_micros))
    return silent.join(sources.where("active").select("source_id"), "source_id", "left_semi")


def start_silence_alarms(stream: DataFrame, sources: DataFrame, root: str, checkpoint: str, limit_days: float = 7,
                         buckets: int = 16, every: str | None = None) -> StreamingQuery:
    """Keep the table of alarms up to date: one row for each source and silence over the limit.

    Each micro-batch updates the runs of the sources it holds and then switches the
    alarms to a new version. A silence is listed as soon as readings of any source
    are past the limit. A micro-batch that is replayed after a stop changes nothing.
    A source's readings of one hour are one run before they are shuffled.
    """
    limit = int(limit_days * MICROS_PER_DAY)
    spark = stream.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        step = utc_hour("timestamp") if limit >= MICROS_PER_HOUR else F.col("timestamp")
        seen = batch.where("timestamp is not null").groupBy("source_id", step.alias("step")).agg(
            F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")).drop("step")
        update_partitions(seen, f"{root}/runs", RUN_SCHEMA, BUCKET, "int",
                          lambda frame: bucket_of(frame["source_id"], buckets),
                          lambda current, new: join_runs(current.unionByName(new), limit))
        commit_version(silences(read_runs(spark, root), sources, limit), f"{root}/alarms")

    return start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), every)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every source's runs so far."""
    return read_partitioned(spark, f"{root}/runs", RUN_SCHEMA, BUCKET, "int")


def read_alarms(spark: SparkSession, root: str) -> DataFrame:
    """The alarms as of the last micro-batch."""
    alarms = read_current(spark, f"{root}/alarms", ALARM_SCHEMA)
    return spark.createDataFrame([], ALARM_SCHEMA) if alarms is None else alarms
