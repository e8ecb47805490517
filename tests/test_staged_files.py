"""Merging small files: same rows for every reader, fewer files, and nothing to do the second time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.schemas import READINGS
from sluice.session import new_run_dir
from sluice.sources import staged_files as sf, tables


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_merging_keeps_every_row_once(spark, tiny, monkeypatch):
    root = f"{new_run_dir(spark, 'test-merge')}/staged"
    readings = tables.readings(spark, tiny).union(tables.readings(spark, tiny).limit(50))
    early, late = readings.where("batch_id % 2 = 0"), readings.where("batch_id % 2 = 1")
    assert sf.merge_small_files(spark, root, READINGS) == 0 and sf.read_staged(spark, root, READINGS).count() == 0
    sf.stage_files(early, root, F.col("batch_id"))
    files = sf.live_files(spark, root).count()
    assert files >= early.select("batch_id").distinct().count() > 1
    target = 4 * int(sf.live_files(spark, root).agg(F.max("bytes")).first()[0])
    expected, started = rows_of(early), sf.read_staged(spark, root, READINGS)

    def stops(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:  # the job stops after it has written the merged files
        patch.setattr(sf, "_commit", stops)
        with pytest.raises(KeyboardInterrupt):
            sf.merge_small_files(spark, root, READINGS, target)
    assert sf.live_files(spark, root).count() == files and rows_of(sf.read_staged(spark, root, READINGS)) == expected

    fewer = sf.merge_small_files(spark, root, READINGS, target)
    assert fewer > 0 and sf.live_files(spark, root).count() == files - fewer
    assert rows_of(sf.read_staged(spark, root, READINGS)) == expected == rows_of(started)  # begun before, read after
    assert sf.merge_small_files(spark, root, READINGS, target) == 0

    sf.stage_files(late, root, F.col("batch_id"))  # new batches are merged with what was left over
    files = sf.live_files(spark, root).count()
    assert sf.merge_small_files(spark, root, READINGS, target) > 0 and sf.live_files(spark, root).count() < files
    assert sf.merge_small_files(spark, root, READINGS, 1) == 0  # every file is large enough
    assert rows_of(sf.read_staged(spark, root, READINGS)) == rows_of(readings)


def test_listing_many_files_takes_few_tasks(spark):
    root = f"{new_run_dir(spark, 'test-listing')}/staged"
    spark.sparkContext.setJobGroup(root, "many small files")
    try:
        sf.stage_files(spark.range(90).coalesce(1), root, F.col("id"))
        assert sf.merge_small_files(spark, root, "id long") == 89
        assert sf.read_staged(spark, root, "id long").count() == 90
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(root) for stage in tracker.getJobInfo(job).stageIds]
    assert len(stages) > 5 and max(stage.numTasks for stage in stages if stage) <= 64
