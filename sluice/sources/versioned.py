"""Versioned Parquet tables: replace a table's contents without overwriting files in place.

Each commit writes a complete new version folder, then appends one row to a
small pointer dataset; readers take the highest committed version. A job that
dies before the pointer row is written leaves an ignored folder and the
previous version stays current, and a job may read the current version while
writing the next one (Spark refuses to overwrite a path a query reads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import read_if_present

POINTER = "_versions"


def current_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """``(version, path)`` of the committed version, or None before the first commit."""
    pointers = read_if_present(spark, f"{root}/{POINTER}", "version long, path string")
    if pointers is None:
        return None
    latest = pointers.agg(F.max("version"), F.max_by("path", "version")).first()
    return None if latest[0] is None else (int(latest[0]), latest[1])


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The committed contents of a versioned table, or None before the first commit."""
    cur = current_version(spark, root)
    if cur is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(cur[1])


def commit_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version and make it current; return its path."""
    spark = df.sparkSession
    cur = current_version(spark, root)
    version = 1 if cur is None else cur[0] + 1
    path = f"{root}/v{version:08d}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark.createDataFrame([(version, path)], "version long, path string").coalesce(1) \
        .write.mode("append").parquet(f"{root}/{POINTER}")
    return path
