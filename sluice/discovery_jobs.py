"""Named jobs that find structure in the raw tables: keys, references, and how values drift and change level.

One function per job, each ``(spark, tables_dir) -> DataFrame``, with the DuckDB
SQL of its result where SQL can state it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import discovery, levels
from sluice.plans import distributions
from sluice.schemas import TABLE_SCHEMAS
from sluice.session import new_run_dir
from sluice.sources import tables


def _raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: tables.read_raw(spark, tables_dir, name) for name in TABLE_SCHEMAS}


def run_discover_keys_and_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest column sets of each raw table that identify a row or determine another column."""
    return discovery.discover_keys(_raw_tables(spark, tables_dir))


def run_discover_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the raw tables that share values, and how many."""
    return discovery.discover_references(_raw_tables(spark, tables_dir))


def run_source_distribution_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's days against all its earlier ones, from stored sketches that two loads have filled."""
    root = f"{new_run_dir(spark, 'distributions')}/days"
    readings = tables.readings(spark, tables_dir)
    for half in (0, 1):
        distributions.store_days(readings.where(F.pmod("batch_id", F.lit(2)) == half), root)
    return distributions.daily_drift(distributions.read_days(spark, root))


def run_source_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's periods of one level of values."""
    return levels.level_changes(tables.readings(spark, tables_dir))


# --- reference SQL ----------------------------------------------------------------------------

_CELLS = " UNION ALL ".join(
    f"""SELECT '{field.dataType.simpleString()}' AS kind, '{table}' AS t, '{field.name}' AS c,
       CAST({f'"{field.name}" + 0.0' if field.dataType.simpleString() == 'double' else f'"{field.name}"'} AS VARCHAR) AS v, count(*) AS n
FROM {table} WHERE "{field.name}" IS NOT NULL GROUP BY ALL"""
    for table, schema in TABLE_SCHEMAS.items() for field in schema.fields)

DISCOVER_REFERENCES_SQL = f"""
WITH v AS ({_CELLS}),
d AS (SELECT t, c, count(*) AS held, max(n) = 1 AS once FROM v GROUP BY ALL),
p AS (SELECT a.t, a.c, b.t AS pt, b.c AS pc, count(*) AS found FROM v a JOIN v b USING (kind, v)
      WHERE a.t <> b.t OR a.c <> b.c GROUP BY ALL)
SELECT p.t, p.c, pt, pc, a.held, found, found = a.held, b.once
FROM p JOIN d a ON p.t = a.t AND p.c = a.c JOIN d b ON pt = b.t AND pc = b.c
"""


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL, for every job here whose result SQL can state exactly."""
    return {
        "discover_references": DISCOVER_REFERENCES_SQL,
    }
