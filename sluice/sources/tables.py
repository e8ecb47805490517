"""Readers for the raw tables of the readings workload.

Every raw table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder. Reading goes through a declared schema so a scan never infers types
from footers, and Catalyst still prunes columns and pushes filters into the
Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sluice.schemas import TABLE_SCHEMAS

RAW_TABLES = ("readings", "batches", "sources", "reading_fixes", "landing_lines")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a raw table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a Parquet dataset, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Scan a Parquet dataset, or None if nothing was ever written at its path; other errors are raised."""
    try:
        return read_dataset(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return read_dataset(spark, table_path(tables_dir, name), TABLE_SCHEMAS.get(name))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "readings")


def batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "batches")


def sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "sources")


def source_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "source_settings")


def reading_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "reading_fixes")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, tables_dir, "landing_lines")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by (qualified) name."""
    return spark.table(name)
