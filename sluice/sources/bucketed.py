"""Partitioned Parquet tables that are updated a few partitions at a time.

A row's partition is computed from it: a hash bucket of a key
(``write_bucketed``) or any other expression, such as the UTC day of an hour.
An update reads only the partitions its changes fall in, writes their new
contents once, as a new version beside the old one, and then records in a small
ledger which version holds each partition. Readers follow the ledger, so an
update that stops midway changes nothing, and a partition whose rows are all gone
needs no files. Updates to one table must run one after another; folders of
versions that the ledger no longer names can be removed when nobody reads them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import checkpoint_root, materialize
from sluice.sources.tables import read_if_present

BUCKET = "bucket"
DEFAULT_BUCKETS = 64
LAYOUT = "_layout"
LEDGER = "_partitions"
LEDGER_SCHEMA = "part string, version int"
VERSION = "_version"


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _current_versions(spark: SparkSession, root: str) -> list[tuple[str | None, int]]:
    """Each partition ever written with its latest version: one row per partition."""
    written = read_if_present(spark, f"{root}/{LEDGER}", LEDGER_SCHEMA)
    return [] if written is None else [tuple(r) for r in written.groupBy("part").agg(F.max("version")).collect()]


def _write_version(rows: DataFrame, root: str, part: str, touched: list[str | None], version: int) -> None:
    """Write partitions as one version, then make it current for ``touched``."""
    rows.write.partitionBy(part).parquet(f"{root}/data/{VERSION}={version}")
    rows.sparkSession.createDataFrame([(value, version) for value in touched], LEDGER_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{root}/{LEDGER}")


def write_bucketed(df: DataFrame, root: str, key: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Replace the whole table with ``df``, bucketed by ``key``; the bucket count is stored with it.

    Choose ``buckets`` so a bucket is a few hundred MB to a few GB; one task writes each.
    """
    spark = df.sparkSession
    versions = _current_versions(spark, root)
    version = max((v for _, v in versions), default=0) + 1
    rows = df.withColumn(BUCKET, bucket_of(F.col(key), buckets)).repartitionById(buckets, F.col(BUCKET))
    spark.createDataFrame([(key, buckets, version)], "key string, buckets int, version int").coalesce(1) \
        .write.mode("append").parquet(f"{root}/{LAYOUT}")
    stale = {part for part, _ in versions} - {str(b) for b in range(buckets)}
    _write_version(rows, root, BUCKET, [*map(str, range(buckets)), *stale], version)


def layout(spark: SparkSession, root: str) -> tuple[str, int]:
    """``(key, buckets)`` the table was last written with."""
    latest = max(version for _, version in _current_versions(spark, root))
    row = spark.read.parquet(f"{root}/{LAYOUT}").where(F.col("version") <= latest) \
        .agg(F.max_by(F.struct("key", "buckets"), "version")).first()[0]
    return row["key"], int(row["buckets"])


def read_partitioned(spark: SparkSession, root: str, schema: str, part: str, part_type: str,
                     only: list[str | None] | None = None) -> DataFrame:
    """The table's rows without the partition column, or those of ``only`` some partitions."""
    by_version: dict[int, list[str | None]] = {}
    for value, version in _current_versions(spark, root):
        if only is None or value in only:
            by_version.setdefault(version, []).append(value)
    current = F.lit(False)
    for version, values in by_version.items():
        named = F.col(part).cast("string").isin([v for v in values if v is not None])
        current |= (F.col(VERSION) == version) & (named | F.col(part).isNull() if None in values else named)
    rows = read_if_present(spark, f"{root}/data", f"{schema}, {VERSION} int, {part} {part_type}") if by_version else None
    return spark.createDataFrame([], schema) if rows is None else rows.where(current).drop(VERSION, part)


def read_bucketed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of a bucketed table."""
    return read_partitioned(spark, root, schema, BUCKET, "int")


def update_partitions(changes: DataFrame, root: str, schema: str, part: str, part_type: str,
                      part_of: Callable[[DataFrame], Column],
                      merge: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
    """Rewrite only the partitions touched by ``changes``: ``merge(current_rows, changes)``.

    ``part_of(frame)`` gives a row's partition value. Returns the number of
    partitions rewritten. ``merge`` must return the full new contents of the
    touched partitions and be idempotent.
    """
    spark = changes.sparkSession
    checkpoint_root(spark)
    changes = materialize(changes.withColumn(part, part_of(changes)))
    touched = [r[0] for r in changes.select(F.col(part).cast("string")).distinct().collect()]
    if not touched:
        return 0
    current = read_partitioned(spark, root, schema, part, part_type, touched)
    merged = merge(current, changes.drop(part))
    version = max((v for _, v in _current_versions(spark, root)), default=0) + 1
    _write_version(merged.withColumn(part, part_of(merged)).repartition(len(touched), part), root, part, touched, version)
    return len(touched)


def update_buckets(changes: DataFrame, root: str, schema: str,
                   merge: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
    """Rewrite only the buckets of a bucketed table touched by ``changes``."""
    key, buckets = layout(changes.sparkSession, root)
    return update_partitions(changes, root, schema, BUCKET, "int",
                             lambda frame: bucket_of(frame[key], buckets), merge)
