"""Jobs over tables that are folders of files, in any time zone, beside tables that already exist."""

from __future__ import annotations

import os
import time

import pytest

from sluice import jobs
from sluice.operators import outliers
from sluice.plans import loads
from sluice.session import new_run_dir
from sluice.sources import bucketed, tables
from sluice.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows
from tests.conftest import duck
from tests.helpers import readings_df, ts, values_df


@pytest.fixture(scope="module")
def folders(spark, tiny):
    """The tables as folders of several files, spread by batch."""
    root = new_run_dir(spark, "test-folders")
    for name in tables.RAW_TABLES:
        df = tables.read_raw(spark, tiny, name)
        df.repartitionByRange(3, df.columns[-1] if name == "readings" else df.columns[0]).write.parquet(
            tables.table_path(root, name))
    return root


@pytest.mark.parametrize("name", sorted(stream_jobs.reference_sql()))
def test_streams_read_every_file_of_a_folder(spark, tiny, folders, name):
    df = getattr(stream_jobs, f"run_{name}")(spark, folders)
    expected = duck(tiny).execute(stream_jobs.reference_sql()[name]).fetchall()
    assert expected
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)


def test_windows_count_every_timed_reading(spark, folders):
    found = stream_jobs.run_stream_watermarked_windows(spark, folders).agg({"rows": "sum"}).first()[0]
    assert found == tables.readings(spark, folders).where("timestamp is not null").count()


def test_incremental_load_west_of_utc(spark, tiny, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        loaded = jobs.run_incremental_batch_load(spark, tiny).count()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert loaded == tables.readings(spark, tiny).count()


def test_overlapping_loads_show_a_batch_once(spark, tiny):
    root = f"{new_run_dir(spark, 'test-overlap')}/load"
    df, batches = tables.readings(spark, tiny), tables.batches(spark, tiny)
    loads.load_increment(df, batches, root, "2026-12-31", as_of="2026-06-01")
    rows = loads.staged_readings(spark, root).count()
    # A second run that began before the first had committed stages and commits the same batches.
    run = loads.ledger(spark, root).first().run_id
    spark.read.parquet(f"{root}/staged/run_id={run}").write.parquet(f"{root}/staged/run_id=second")
    loads.ledger(spark, root).selectExpr("batch_id", "'second' as run_id", "loaded_at + interval 1 day as loaded_at") \
        .checkpoint().write.mode("append").parquet(f"{root}/ledger")
    assert loads.staged_readings(spark, root).count() == rows == df.count()


def test_fewer_buckets_keep_every_row(spark):
    root = f"{new_run_dir(spark, 'test-buckets')}/t"
    rows = spark.range(1000)
    for buckets in (8, 3):
        bucketed.write_bucketed(rows, root, "id", buckets)
        assert bucketed.read_bucketed(spark, root, "id long").count() == 1000
        assert bucketed.layout(spark, root) == ("id", buckets)
    emptied = bucketed.update_buckets(rows, root, "id long", lambda current, _: current.where("id < 0"))
    assert emptied == 3 and bucketed.read_bucketed(spark, root, "id long").count() == 0


def test_clipping_goes_on_until_nothing_is_removed(spark):
    values = [float(2 ** i) for i in range(14)] + [1.0] * 400
    kept, rounds = sorted(values), 0
    while True:
        rounds += 1
        mean = sum(kept) / len(kept)
        deviation = (sum((v - mean) ** 2 for v in kept) / (len(kept) - 1)) ** 0.5
        left = [v for v in kept if v <= mean + 3 * deviation]
        if len(left) == len(kept):
            break
        kept = left
    row = outliers.sigma_clip(values_df(spark, values)).first()
    assert rounds > 5 and (row.kept, row.rounds) == (len(kept), rounds)


def test_every_source_gets_a_baseline(spark):
    rows = [(i, ts(2031, 1, 1 + i % 28), 5.0 + i % 3, "A", i % 2, 1) for i in range(200)]
    from sluice.operators import learned

    assert learned.value_anomaly(readings_df(spark, rows)).where("baseline is null").count() == 0


def test_monitor_stores_its_distribution(spark, tiny):
    from sluice.plans import monitor

    root = new_run_dir(spark, "test-monitor")
    df = tables.readings(spark, tiny)
    assert monitor.store_monitor(monitor.monitor(df, as_of="2026-06-01"), root).count() == 1
    assert spark.read.parquet(f"{root}/category_distribution").agg({"count": "sum"}).first()[0] == df.count()


def test_long_keys_are_not_broadcast(spark):
    from sluice.operators.common import broadcast_if_small

    side = spark.createDataFrame([("k" * 1000 + str(i), i) for i in range(100)], "key string, n int")
    plans = [side.join(broadcast_if_small(side, max_bytes=size), "key")._jdf.queryExecution().logical().toString()
             for size in (10**6, 10**4)]
    assert ["UnresolvedHint" in plan or "ResolvedHint" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize(("name", "most"), [("acceptance_checks", 2), ("reading_gaps", 0), ("learned_volume_forecast", 1),
                                            ("site_daily_report", 6)])
def test_results_do_not_read_the_tables_again_and_again(spark, tiny, name, most):
    plan = getattr(jobs, f"run_{name}")(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= most
