"""Rebuild the published tables from everything received: staged readings, landed CSV lines and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.enrich import enrich
from sluice.operators.fixes import apply_fixes, effective_fixes
from sluice.operators.quality import check_row_count
from sluice.operators.readings import CONTENT_COLS
from sluice.plans.etl import DEFAULT_PREFIX, QUARANTINE_TABLE, Published, StageCountMismatch, publish_readings
from sluice.session import checkpoint_root, materialize
from sluice.sources.landed_csv import ingest_landed_csv
from sluice.sources.sinks import publish_table, quote


def latest_received(readings: DataFrame, lines: DataFrame, batches: DataFrame) -> DataFrame:
    """One row for each id: the latest extracted of its readings and parsed lines.

    Ties go to the larger batch, then to lines, then to the larger line. Batches that
    are not listed are the earliest. The pick is a maximum that Spark combines before the shuffle.
    """
    staged = readings.select("id", *CONTENT_COLS, "batch_id", F.lit(None).cast("long").alias("line_id")).join(
        batches.select("batch_id", "extracted_at"), "batch_id", "left")
    landed = lines.join(batches.select("batch_id", "extracted_at", "source_id"), "batch_id", "left")
    best = F.max(F.struct("extracted_at", "batch_id", "line_id", *CONTENT_COLS))  # NULL, of a staged reading, is below every line
    return staged.unionByName(landed).groupBy("id").agg(best.alias("best")).select("id", *[F.col(f"best.{name}").alias(name) for name in CONTENT_COLS])


def rebuild_published(readings: DataFrame, lines: DataFrame, batches: DataFrame, fixes: DataFrame, work_dir: str,
                      prefix: str = DEFAULT_PREFIX, env: str = "dev", as_of=None, namespace_location: str | None = None) -> Published:
    """Replace the detail and summary tables of an environment; return what was published.

    Lines that are neither header nor reading are set aside under ``work_dir``, and ids
    whose final value is NULL in a quarantine table. The published rows are counted as read back.
    """
    checkpoint_root(readings.sparkSession)
    parsed = ingest_landed_csv(lines, f"{work_dir}/lines").parsed
    current = apply_fixes(latest_received(readings, parsed, batches), effective_fixes(fixes)).drop("fix_id")
    current = materialize(current)
    publish_table(current.where("value is null"), QUARANTINE_TABLE, prefix, env, "parquet", namespace_location)
    complete = current.where("value is not null")
    published = publish_readings(enrich(complete, as_of), prefix, env, namespace_location)
    check = check_row_count(readings.sparkSession.table(quote(published.detail_table)), complete.count()).first()
    if not check.passed:
        raise StageCountMismatch(f"published {check.actual} rows instead of {check.expected}")
    return published
