"""Corrections: pick the effective fix per reading id and merge fixes into current readings.

The effective fix is a ``max`` over a struct led by (fixed_at, fix_id), an
algebraic aggregate combined map-side, so it does not matter in which order
fixes arrive or how many an id has. The merge is one full outer join on id,
where both sides have at most one row per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.readings import CONTENT_COLS
from sluice.session import checkpoint_root, materialize
from sluice.sources.bucketed import read_bucketed, update_buckets, write_bucketed

# Operations that count; anything else (e.g. noop) is ignored entirely.
FIX_OPS = ("upsert", "delete")


def normalized_op():
    """The fix operation trimmed of blanks and lower-cased."""
    return F.lower(F.trim(F.col("op")))


def effective_fixes(fixes: DataFrame) -> DataFrame:
    """One winning fix per id: latest fixed_at, ties to the larger fix_id.

    Output: id, fix_id, op (normalised), timestamp, value, category, source_id.
    """
    counting = fixes.withColumn("op", normalized_op()).filter(F.col("op").isin(*FIX_OPS))
    best = counting.groupBy("id").agg(F.max(F.struct(
        "fixed_at", "fix_id", "op", *CONTENT_COLS)).alias("f"))
    return best.select("id", *[F.col(f"f.{c}").alias(c) for c in ["fix_id", "op", *CONTENT_COLS]])


def apply_fixes(current: DataFrame, winners: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Merge winning fixes into current readings (one row per id on both sides).

    Delete removes the id; upsert replaces timestamp, value, category and
    source_id (NULLs copied as NULL), inserting the id when absent. Applying
    the same fixes again leaves the result unchanged. Output: id, timestamp,
    value, category, source_id, fix_id (the applied fix; NULL when none) and the
    ``carried`` columns of ``current``, NULL for inserted ids.
    """
    prior_fix = F.col("fix_id") if "fix_id" in current.columns else F.lit(None).cast("long")
    cur = current.select("id", *[F.col(c).alias(f"cur_{c}") for c in [*CONTENT_COLS, *carried]],
                         prior_fix.alias("cur_fix_id"))
    fx = winners.select("id", "fix_id", "op", *[F.col(c).alias(f"fix_{c}") for c in CONTENT_COLS])
    merged = cur.join(fx, "id", "full_outer")
    upsert = F.col("op") == F.lit("upsert")
    keep = F.coalesce(F.col("op"), F.lit("none")) != F.lit("delete")
    return merged.filter(keep).select(
        "id",
        *[F.when(upsert, F.col(f"fix_{c}")).otherwise(F.col(f"cur_{c}")).alias(c) for c in CONTENT_COLS],
        F.when(upsert, F.col("fix_id")).otherwise(F.col("cur_fix_id")).alias("fix_id"),
        *[F.col(f"cur_{c}").alias(c) for c in carried],
    )


CURRENT_SCHEMA = "id bigint, timestamp timestamp, value double, category string, source_id bigint, fix_id bigint"


# Rows per id bucket of the current-readings table when the bucket count is derived from its size.
ROWS_PER_BUCKET = 4_000_000


def buckets_for(rows: int) -> int:
    """Bucket count for a current-readings table of about ``rows`` rows."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def initialize_current(current: DataFrame, root: str, buckets: int | None = None) -> None:
    """Store current readings (one row per id, no fix applied) as a table bucketed by id.

    Without ``buckets`` the count follows the table's size (about
    ``ROWS_PER_BUCKET`` rows each), so a merge rewrites small files at small
    scale and bounded buckets at large scale.
    """
    rows = current.select("id", *CONTENT_COLS, F.lit(None).cast("long").alias("fix_id"))
    if buckets is None:
        checkpoint_root(current.sparkSession)
        rows = materialize(rows)
        buckets = buckets_for(rows.count())
    write_bucketed(rows, root, "id", buckets)


def read_current_readings(spark, root: str) -> DataFrame:
    """The current-readings table."""
    return read_bucketed(spark, root, CURRENT_SCHEMA)


def merge_winners(winners: DataFrame, root: str) -> int:
    """Merge winning fixes into the current-readings table, rewriting only the id buckets they touch.

    Re-applying the same winners leaves the table unchanged, so a merge that
    was interrupted can simply be run again.
    """
    return update_buckets(winners, root, CURRENT_SCHEMA, apply_fixes)


def merge_fixes(fixes: DataFrame, root: str) -> DataFrame:
    """Merge a set of fixes into the current-readings table; returns the table after the merge."""
    merge_winners(effective_fixes(fixes), root)
    return read_current_readings(fixes.sparkSession, root)
