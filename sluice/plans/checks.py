"""Deployment and acceptance checks that write, read back and compare.

Each check returns its verdict as rows. Results are evaluated before any
cleanup, and cleanup only drops what the same check created.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import any_null, band
from sluice.session import utc_date
from sluice.sources.sinks import ensure_namespace, quote

log = logging.getLogger(__name__)


def check_round_trip(df: DataFrame, name: str, path: str | None = None,
                     namespace_location: str | None = None) -> DataFrame:
    """Write ``df`` as a table (external when ``path`` is given), read it back, compare counts.

    Returns ``(expected, actual, passed)``. The table gets a name, and its files a
    folder under ``path``, that nothing else uses, so anything that exists stays as
    it is. Afterwards the table and its files are removed, and the namespace too if
    this check created it, even if a step failed.
    """
    spark = df.sparkSession
    namespace, _, _table = name.rpartition(".")
    mark = uuid.uuid4().hex[:12]
    own, folder = f"{name}_{mark}", path and f"{path.rstrip('/')}/{mark}"
    created_ns = ensure_namespace(spark, namespace, namespace_location) if namespace else False
    try:
        expected = df.count()
        writer = df.write.format("parquet")
        (writer.option("path", folder) if folder else writer).saveAsTable(quote(own))
        actual = spark.table(quote(own)).count()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {quote(own)}")
        if folder:
            _remove_own_folder(spark, folder)
        if created_ns:
            spark.sql(f"DROP DATABASE IF EXISTS {quote(namespace)}")
    log.info("round trip of %s: expected %d, read back %d", name, expected, actual)
    return spark.createDataFrame([(expected, actual, expected == actual)],
                                 "expected bigint, actual bigint, passed boolean")


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run made, in whatever file system it lies."""
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def acceptance_checks(staged: DataFrame, processed: DataFrame, expected: int | Column,
                      lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Four pass/fail rows: ingest_count, band_totals, not_null, value_range.

    ``observed`` holds the staged count, the band total, the rows with a NULL
    value or band, and the maximum value (NaN if one exists, NULL if none). Each
    table is read once.
    """
    exp = expected if isinstance(expected, Column) else F.lit(int(expected))
    found = staged.agg(F.count("*").alias("staged")).crossJoin(processed.agg(
        F.count("*").alias("banded"), F.count_if(any_null(["value", "value_category"])).alias("nulls"),
        F.min("value").alias("mn"), F.max("value").alias("mx")))  # one row each
    mn, mx = F.col("mn"), F.col("mx")
    in_range = (mn.isNotNull() & mx.isNotNull() & ~F.isnan(mn) & ~F.isnan(mx)
                & (mn >= F.lit(float(lo))) & (mx <= F.lit(float(hi))))
    checks = [("ingest_count", F.col("staged") == exp, F.col("staged")),
              ("band_totals", F.col("banded") == exp, F.col("banded")),
              ("not_null", F.col("nulls") == 0, F.col("nulls")),
              ("value_range", F.coalesce(in_range, F.lit(False)), mx)]
    return found.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), passed.alias("passed"), observed.cast("double").alias("observed"))
        for name, passed, observed in checks])))


def banded(readings: DataFrame) -> DataFrame:
    """Readings with their value band, as the acceptance checks see processed rows."""
    return readings.withColumn("value_category", band("value"))


def load_manifest(spark: SparkSession, namespace: str, tables: list[str], as_of) -> DataFrame:
    """One row per published table: namespace, table_name, row_count read back, processing_date."""
    day = utc_date(as_of)
    parts = [spark.table(quote(f"{namespace}.{t}")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(namespace).alias("namespace"), F.lit(t).alias("table_name"), "row_count",
        F.lit(day).cast("date").alias("processing_date")) for t in tables]
    empty = spark.createDataFrame([], "namespace string, table_name string, row_count bigint, processing_date date")
    return reduce(DataFrame.unionByName, parts, empty)
