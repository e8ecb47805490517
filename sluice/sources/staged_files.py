"""A staged dataset of Parquet files with a manifest, so that small files can be merged under its readers.

Every commit writes new files first, then one small manifest file that names what
it adds and what it replaces. That file is the switch: a reader sees the dataset
before or after it, never in between, and a job that stops earlier leaves files
that nobody reads. Replaced files stay where they are, so a reader that began
before the switch can finish; remove them once nobody reads them. Commits to one
dataset must run one after another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import MB, configured
from sluice.sources.tables import read_if_present

MANIFEST = "_manifest"
# ``target`` is the size that a file was merged for, 0 if it came from a load.
MANIFEST_SCHEMA = "number long, path string, bytes long, target long, live boolean"
DEFAULT_TARGET = 256 * MB
# Spark lists paths in a job of its own, by default with a task for each path; these are thousands of small folders.
LISTING = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def _read(spark: SparkSession, schema, paths: list[str]) -> DataFrame:
    with configured(spark, LISTING):
        return spark.read.schema(schema).parquet(*paths)


def live_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, bytes, target)`` of the files that make up the dataset now."""
    written = read_if_present(spark, f"{root}/{MANIFEST}", MANIFEST_SCHEMA)
    if written is None:
        return spark.createDataFrame([], MANIFEST_SCHEMA).select("path", "bytes", "target")
    latest = written.groupBy("path").agg(F.max_by(F.struct("bytes", "target", "live"), "number").alias("last"))
    return latest.where("last.live").select("path", "last.bytes", "last.target")


def read_staged(spark: SparkSession, root: str, schema) -> DataFrame:
    """The dataset's rows; the driver holds the list of its files, as it does for any table."""
    paths = [row.path for row in live_files(spark, root).select("path").collect()]
    return _read(spark, schema, paths) if paths else spark.createDataFrame([], schema)


def _written(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, bytes)`` of the data files in a folder, listed without opening them."""
    with configured(spark, LISTING):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    return files.select("path", F.col("length").alias("bytes"))


def _commit(spark: SparkSession, root: str, added: DataFrame, replaced: DataFrame | None = None) -> None:
    """Make the switch: one manifest file, which appears as a whole or not at all."""
    before = read_if_present(spark, f"{root}/{MANIFEST}", MANIFEST_SCHEMA)
    number = 1 if before is None else before.agg(F.max("number")).first()[0] + 1
    rows = added.select(F.lit(number).cast("long").alias("number"), "path", "bytes", "target", F.lit(True).alias("live"))
    if replaced is not None:
        rows = rows.union(replaced.select(F.lit(number).cast("long"), "path", "bytes", "target", F.lit(False)))
    rows.coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")


def stage_files(df: DataFrame, root: str, separate: Column) -> None:
    """Add rows to the dataset, with files of their own for each value of ``separate``.

    A value with much of the data gets several files, written by several tasks.
    """
    folder, part = f"{root}/load-{uuid.uuid4().hex}", "_part"
    df.withColumn(part, separate).hint("rebalance", part).write.partitionBy(part).parquet(folder)
    _commit(df.sparkSession, root, _written(df.sparkSession, folder).withColumn("target", F.lit(0).cast("long")))


def _packed(target: int) -> dict[str, str]:
    """Settings by which a scan reads whole small files together, up to ``target`` bytes in a task."""
    return {"spark.sql.files.maxPartitionBytes": str(target), "spark.sql.files.openCostInBytes": "0",
            "spark.sql.files.minPartitionNum": "1"}


def merge_small_files(spark: SparkSession, root: str, schema, target: int = DEFAULT_TARGET) -> int:
    """Replace files well below ``target`` bytes by fewer ones near it; return by how many files there are fewer.

    Only files under half the target are read. Each task of the scan takes as many of them
    as fit and writes one file, so nothing is shuffled. Nothing is done where that gives no fewer
    files, or where all small files are left over from earlier runs with this target. The merged
    rows are counted before the switch.
    """
    small = live_files(spark, root).where(F.col("bytes") < target / 2).collect()
    if len(small) < 2 or all(file.target == target for file in small):
        return 0
    folder = f"{root}/merged-{uuid.uuid4().hex}"
    paths = [file.path for file in small]
    rows = _read(spark, schema, paths)
    with configured(spark, _packed(target)):
        if rows.rdd.getNumPartitions() >= len(small):
            return 0
        rows.write.parquet(folder)
    before, after = rows.count(), _read(spark, schema, [folder]).count()
    if before != after:
        raise RuntimeError(f"merging {len(paths)} files of {root} gave {after} rows instead of {before}; nothing was replaced")
    added = _written(spark, folder).withColumn("target", F.lit(target).cast("long"))
    fewer = len(small) - added.count()
    _commit(spark, root, added, spark.createDataFrame(small, "path string, bytes long, target long"))
    return fewer
