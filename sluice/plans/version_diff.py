"""Stored versions of a table with one row for each id, and what changed between two of them.

A version is split into buckets by id, each with a digest of its rows. Where two
versions have the same digest they hold the same rows, so only the other buckets
are read and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.readings import CONTENT_COLS
from sluice.sources.bucketed import BUCKET, bucket_of, read_bucketed, read_partitioned, write_bucketed
from sluice.sources.tables import read_dataset

VERSION_SCHEMA = "id long, timestamp timestamp, value double, category string, source_id long"
DIGEST_SCHEMA = f"{BUCKET} int, rows long, digest long"
DIGESTS = "_digests"


def store_version(df: DataFrame, root: str, buckets: int = 64) -> None:
    """Write a version to a new folder; versions to be compared need the same number of buckets."""
    spark = df.sparkSession
    write_bucketed(df.select("id", *CONTENT_COLS), root, "id", buckets)
    content = [part for name in ("id", *CONTENT_COLS) for part in (F.col(name), F.col(name).isNull())]
    read_bucketed(spark, root, VERSION_SCHEMA).groupBy(bucket_of(F.col("id"), buckets).alias(BUCKET)).agg(
        F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*content)).alias("digest")).coalesce(1).write.parquet(f"{root}/{DIGESTS}")


def changed_buckets(spark: SparkSession, old_root: str, new_root: str) -> list[str]:
    """The buckets whose rows differ between two versions."""
    old, new = (read_dataset(spark, f"{root}/{DIGESTS}", DIGEST_SCHEMA).select(BUCKET, F.struct("rows", "digest").alias(name))
                for root, name in ((old_root, "old"), (new_root, "new")))
    differ = old.join(new, BUCKET, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return [str(row[0]) for row in differ.select(BUCKET).collect()]


def diff_versions(spark: SparkSession, old_root: str, new_root: str) -> DataFrame:
    """Every id that was inserted, deleted or changed, with its old and new values; NULL equals NULL and NaN equals NaN."""
    buckets = changed_buckets(spark, old_root, new_root)
    old, new = (read_partitioned(spark, root, VERSION_SCHEMA, BUCKET, "int", buckets).select("id", F.struct(*CONTENT_COLS).alias(name))
                for root, name in ((old_root, "old"), (new_root, "new")))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("changed")
    return old.join(new, "id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id", change.alias("change"), *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in CONTENT_COLS for side in ("old", "new")])
