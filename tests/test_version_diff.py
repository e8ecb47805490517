"""Versions that differ in one row only, although their counts agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.plans import version_diff as vd
from sluice.session import new_run_dir


def test_one_changed_row_is_found_in_its_bucket_alone(spark):
    run = new_run_dir(spark, "test-diff")
    old = spark.range(500).select("id", F.lit(None).cast("timestamp").alias("timestamp"), F.lit(float("nan")).alias("value"),
                                  F.lit("A").alias("category"), F.lit(1).cast("long").alias("source_id"))
    changed = old.withColumn("category", F.when(F.col("id") == 77, "a").otherwise(F.col("category")))
    moved = changed.where("id <> 3").union(old.where("id = 3").withColumn("id", F.lit(900).cast("long")))
    for name, version in (("old", old), ("same", old.repartition(3)), ("changed", changed), ("moved", moved)):
        vd.store_version(version, f"{run}/{name}", buckets=8)
    found = {name: vd.diff_versions(spark, f"{run}/old", f"{run}/{name}").collect() for name in ("same", "changed", "moved")}
    assert found["same"] == [] and vd.changed_buckets(spark, f"{run}/old", f"{run}/same") == []
    assert len(vd.changed_buckets(spark, f"{run}/old", f"{run}/changed")) == 1
    assert [(r.id, r.change, r.old_category, r.new_category) for r in found["changed"]] == [(77, "changed", "A", "a")]
    assert {(r.id, r.change) for r in found["moved"]} == {(77, "changed"), (3, "deleted"), (900, "inserted")}
    back = vd.diff_versions(spark, f"{run}/moved", f"{run}/old").collect()
    assert {(r.id, r.change) for r in back} == {(77, "changed"), (3, "inserted"), (900, "deleted")}
