"""Withdrawing batches: the rest decides, in any order of withdrawals."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.plans import withdrawal
from tests.test_history import key, small_world


def published(spark, root):
    return sorted((key(row) for row in withdrawal.read_published(spark, root).drop("batch_id").collect()), key=repr)


def test_together_one_by_one_and_again(spark, tmp_path):
    readings, batches, fixes = small_world(spark, 5)
    fixes = fixes.where("fix_id < 5")
    only = lambda *ids: batches.where(F.col("batch_id").isin(*ids))
    together, single = f"{tmp_path}/together", f"{tmp_path}/single"
    for root in (together, single):
        withdrawal.publish_current(readings, batches, fixes, root)
    before = published(spark, single)
    wrong = sorted({row.batch_id for row in withdrawal.read_published(spark, single).where("fix_id is null").collect()})[-3:]
    withdrawal.withdraw(only(*wrong), readings, batches, together)
    for batch in wrong:
        withdrawal.withdraw(only(batch), readings, batches, single)
    expected = published(spark, together)
    assert expected == published(spark, single) != before
    assert withdrawal.withdraw(only(*wrong[:2]), readings, batches, single) == 0
    withdrawal.publish_current(readings, batches, fixes, single)  # publishing anew brings no withdrawn batch back
    assert published(spark, single) == expected


def test_reading_without_a_remaining_batch_goes(spark, tmp_path):
    readings, batches, fixes = small_world(spark, 6)
    withdrawal.publish_current(readings, batches, fixes, f"{tmp_path}/t")
    withdrawal.withdraw(readings.select("batch_id"), readings, batches, f"{tmp_path}/t")
    known = {row.id for row in readings.select("id").collect()}
    left = withdrawal.read_published(spark, f"{tmp_path}/t").collect()
    assert all(row.id not in known and row.fix_id is not None for row in left)
