"""Days are published only in versions that pass the check; others stay as they were."""

from __future__ import annotations

from sluice.plans import checked_publish
from sluice.schemas import BATCHES
from tests.helpers import readings_df, ts


def test_bad_versions_are_held_back(spark, tmp_path):
    root, good, bad = f"{tmp_path}/t", ts(2026, 3, 1, 9), ts(2026, 3, 2, 9)
    batches = spark.createDataFrame([(b, 1, "prod", "parquet", "f", ts(2026, 3, 3), ts(2026, 4, b), None, None) for b in (1, 2, 3)], BATCHES)
    readings = readings_df(spark, [
        (1, good, 1.0, "A", 1, 1), (2, good, 2.0, "A", 1, 1), (3, bad, None, None, 1, 1),
        (4, None, 4.0, "A", 1, 1), *[(5, good, 5.0, "A", 1, 2)] * 3,  # copies spoil the day's second version
        *[(i, bad, 6.0, "A", 1, 3) for i in range(6, 16)]])

    def run(day):
        checks = checked_publish.publish_checked(readings, batches, root, ts(2026, 4, day)).collect()
        return ({str(row.reading_date): row.published for row in checks},
                sorted(row.id for row in checked_publish.read_checked(spark, root).collect()))

    assert checked_publish.read_checked(spark, root).count() == 0
    first = {"2026-03-01": True, "2026-03-02": False, "None": False}  # a missing time alone costs over ten points
    assert run(1) == (first, [1, 2])
    assert sorted(row.id for row in checked_publish.read_held_back(spark, root, 1).collect()) == [3, 4]
    assert run(2) == ({"2026-03-01": False}, [1, 2])
    assert run(2) == ({}, [1, 2])
    assert run(3) == ({"2026-03-02": True}, [1, 2, 3, *range(6, 16)])
    held = checked_publish.version_checks(spark, root).where("not published and run = 2").first()
    assert held.total_records == 5 and held.quality_score == 60
