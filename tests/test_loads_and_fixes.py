"""Incremental and partitioned loads, re-send resolution and corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sluice.operators import fixes, readings as rd
from sluice.plans import loads
from sluice.schemas import BATCHES, READING_FIXES
from sluice.session import new_run_dir
from tests.helpers import readings_df, ts


def _batches(spark, rows):
    """Batches from (batch_id, extracted_at, landed_at)."""
    return spark.createDataFrame(
        [(b, 1, "dev", "parquet", f"f{b}", e, land, None, None) for b, e, land in rows], BATCHES)


def _reading_rows():
    return [
        (1, ts(2026, 3, 1), 1.0, "A", 1, 10), (1, ts(2026, 3, 1), 1.0, "A", 1, 10),
        (1, ts(2026, 3, 1), 1.5, "A", 1, 11),
        (2, ts(2026, 3, 2), 2.0, "B", 1, 10),
        (3, None, None, None, 1, 12),
        (4, ts(2026, 3, 3), 4.0, "C", 1, 11), (4, ts(2026, 3, 3), 4.1, "C", 1, 12),
    ]


def test_incremental_load_commits_each_batch_once(spark):
    root = f"{new_run_dir(spark, 'test-inc')}/load"
    df = readings_df(spark, _reading_rows())
    batches = _batches(spark, [(10, ts(2026, 3, 5), ts(2026, 3, 5)), (11, ts(2026, 3, 6), ts(2026, 3, 6)),
                               (12, ts(2026, 3, 7), ts(2026, 3, 8))])
    assert loads.load_increment(df, batches, root, ts(2026, 3, 5, 12)) == 1
    assert loads.load_increment(df, batches, root, ts(2026, 3, 5, 12)) == 0
    # A run that stopped after writing rows but before its ledger rows leaves nothing visible.
    df.filter(F.col("batch_id") == 11).write.parquet(f"{root}/staged/run_id=crashed")
    assert loads.staged_readings(spark, root).count() == 3
    assert loads.load_increment(df, batches, root, ts(2026, 3, 9), max_batches=1) == 1
    assert loads.load_increment(df, batches, root, ts(2026, 3, 9)) == 1
    assert loads.load_increment(df, batches, root, ts(2026, 3, 9)) == 0
    staged = sorted(tuple(r) for r in loads.staged_readings(spark, root).collect())
    assert staged == sorted(tuple(r) for r in df.collect())
    assert loads.ledger(spark, root).count() == 3


def test_daily_publish_replaces_only_its_days(spark):
    root = f"{new_run_dir(spark, 'test-days')}/t"
    df = readings_df(spark, _reading_rows())
    loads.publish_days(df, root, [dt.date(2026, 3, 1), None])
    loads.publish_days(df, root, [dt.date(2026, 3, 2), dt.date(2026, 3, 3)])
    first = loads.read_days(spark, root).count()
    changed = readings_df(spark, [(9, ts(2026, 3, 2, 5), 9.0, "A", 1, 10)])
    loads.publish_days(changed, root, [dt.date(2026, 3, 2)])
    back = loads.read_days(spark, root)
    assert first == 7 and back.count() == 7
    assert [r.id for r in back.filter(F.col("reading_date") == dt.date(2026, 3, 2)).collect()] == [9]
    assert back.filter(F.col("reading_date").isNull()).count() == 1


def test_latest_reading_prefers_latest_batch_then_larger_id(spark):
    df = readings_df(spark, _reading_rows())
    batches = _batches(spark, [(10, ts(2026, 3, 5), ts(2026, 3, 5)), (11, ts(2026, 3, 6), ts(2026, 3, 6)),
                               (12, ts(2026, 3, 6), ts(2026, 3, 8))])
    got = {r.id: (r.value, r.batch_id) for r in rd.latest_reading_per_id(df, batches).collect()}
    assert got == {1: (1.5, 11), 2: (2.0, 10), 3: (None, 12), 4: (4.1, 12)}


def test_conflicting_resends(spark):
    got = {r.id: tuple(r)[1:] for r in rd.conflicting_resends(readings_df(spark, _reading_rows())).collect()}
    assert got == {1: (2, 3, 2), 4: (2, 2, 2)}


def test_fixes_latest_wins_and_deletes(spark):
    current = readings_df(spark, _reading_rows()).filter(F.col("batch_id") == 10).dropDuplicates()
    fx = spark.createDataFrame([
        (100, 1, " UPSERT ", ts(2026, 3, 1), 9.0, "Z", 2, ts(2026, 4, 1)),
        (101, 1, "delete", None, None, None, 1, ts(2026, 3, 20)),
        (102, 2, "Delete", None, None, None, 1, ts(2026, 4, 1)),
        (103, 2, "upsert", None, 5.0, "B", 1, ts(2026, 4, 1)),
        (104, 7, "upsert", None, None, None, 3, ts(2026, 4, 2)),
        (105, 8, "noop", None, 1.0, "A", 1, ts(2026, 4, 3)),
        (106, 9, "delete", None, None, None, 1, ts(2026, 4, 3)),
    ], READING_FIXES)
    merged = fixes.apply_fixes(current, fixes.effective_fixes(fx))
    got = {r.id: (r.value, r.category, r.fix_id) for r in merged.collect()}
    # id 2: two fixes share fixed_at, the larger fix_id (an upsert) wins.
    assert got == {1: (9.0, "Z", 100), 2: (5.0, "B", 103), 7: (None, None, 104)}
    again = fixes.apply_fixes(merged, fixes.effective_fixes(fx))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_bucketed_merge_rewrites_only_touched_buckets_and_reruns_cleanly(spark):
    from sluice.sources.bucketed import BUCKET, update_buckets, write_bucketed

    root = f"{new_run_dir(spark, 'test-buckets')}/current"
    current = readings_df(spark, _reading_rows()).filter(F.col("batch_id") == 10).dropDuplicates() \
        .select("id", "timestamp", "value", "category", "source_id", F.lit(None).cast("long").alias("fix_id"))
    write_bucketed(current, root, "id", buckets=4)
    before = {r.id: r for r in fixes.read_current_readings(spark, root).collect()}
    fx = spark.createDataFrame([
        (100, 1, "delete", None, None, None, 1, ts(2026, 4, 1)),
        (101, 2, "upsert", None, 7.0, "B", 1, ts(2026, 4, 1)),
    ], READING_FIXES)
    winners = fixes.effective_fixes(fx)
    for _ in range(2):
        fixes.merge_winners(winners, root)
    after = {r.id: (r.value, r.fix_id) for r in fixes.read_current_readings(spark, root).collect()}
    assert set(before) == {1, 2} and after == {2: (7.0, 101)}
    stored = spark.read.parquet(root).select(BUCKET).distinct().count()
    assert stored >= 1
    assert update_buckets(winners.limit(0), root, fixes.CURRENT_SCHEMA, fixes.apply_fixes) == 0


def test_daily_publish_empties_a_day_without_rows(spark):
    root = f"{new_run_dir(spark, 'test-days-empty')}/t"
    df = readings_df(spark, _reading_rows())
    loads.publish_days(df, root, [dt.date(2026, 3, 1), dt.date(2026, 3, 2), None])
    assert loads.publish_days(df.filter(F.col("id") != 2), root, [dt.date(2026, 3, 2)]) == 0
    back = loads.read_days(spark, root)
    assert back.filter(F.col("reading_date") == dt.date(2026, 3, 2)).count() == 0
    assert back.count() == 4


def test_reading_gaps_stitch_across_ranges(spark):
    import random

    rnd = random.Random(5)
    stamps = sorted(ts(2026, 3, 1) + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 40)) for _ in range(3000))
    rows = [(i, t, 1.0, "A", 1, 1) for i, t in enumerate(stamps)]
    rows += [(10_000, ts(2026, 3, 2), 1.0, "A", 2, 1), (10_001, ts(2026, 3, 5), 1.0, "A", 2, 1)]
    df = readings_df(spark, rows).repartition(5)
    got = {r.source_id: r for r in rd.reading_gaps(df).collect()}
    gaps = [(b - a).total_seconds() / 3600 for a, b in zip(stamps, stamps[1:])]
    assert got[1].readings == 3000 and abs(got[1].max_gap_hours - max(gaps)) < 1e-9
    assert got[1].long_gaps == sum(g > 24 for g in gaps)
    assert (got[2].readings, got[2].max_gap_hours, got[2].long_gaps) == (2, 72.0, 1)


def test_out_of_order_landings_across_ranges(spark):
    import random

    rnd = random.Random(9)
    rows = []
    for b in range(2000):
        extracted = ts(2026, 3, 1) + dt.timedelta(hours=b)
        delay = dt.timedelta(hours=rnd.choice([1, 1, 1, 2, 30]))
        rows.append((b, 1, extracted, extracted + delay))
    df = spark.createDataFrame([(b, s, "dev", "parquet", "f", e, land, None, None) for b, s, e, land in rows],
                               "batch_id bigint, source_id bigint, env string, file_format string, file_path string, "
                               "extracted_at timestamp, landed_at timestamp, declared_rows bigint, "
                               "declared_id_sum bigint").repartition(4)
    (got,) = rd.out_of_order_landings(df).collect()
    running, late, worst = None, 0, None
    for _b, _s, _e, land in rows:
        if running is not None and land < running:
            late += 1
            over = (running - land).total_seconds() / 3600
            worst = over if worst is None else max(worst, over)
        running = land if running is None else max(running, land)
    assert (got.batches, got.out_of_order_batches) == (2000, late) and late > 0
    assert abs(got.max_overtake_hours - worst) < 1e-9
