"""Whether the keys by which tables refer to each other exist in the table referred to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """One row: the child's rows, those whose key the parent lacks, the distinct keys among them, and the verdict.

    Rows are first counted per key, so a hot key is one row afterwards.
    """
    keys = child.groupBy(column).agg(F.count("*").alias("rows"))
    known = parent.select(F.col(column).alias("_known")).distinct()
    orphan = F.col("_known").isNull()
    found = keys.join(known, F.col(column) == F.col("_known"), "left").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"))
    return found.withColumn("passed", F.col("orphan_rows") == 0)


def referential_integrity(tables: dict[str, DataFrame], references: list[tuple[str, str, str]]) -> DataFrame:
    """One row for each reference ``(table, column, parent table)``."""
    return reduce(DataFrame.unionByName, [
        missing_keys(tables[table], tables[parent], column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(parent).alias("parent_table"), "*")
        for table, column, parent in references])
