"""Streaming queries over files landing in steps, restarted from their checkpoints in between."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.operators import aggregate, fixes, readings as rd
from sluice.schemas import ENRICHED, READING_FIXES, READINGS
from sluice.session import new_run_dir
from sluice.sources.versioned import read_current
from sluice.streaming import queries as q
from tests.helpers import readings_df, ts

NAN = float("nan")
FIRST = [(1, ts(2026, 3, 1, 10), 10.0, "A", 1, 1), (1, ts(2026, 3, 1, 10), 10.0, "A", 1, 1),
         (2, ts(2026, 3, 1, 11), None, "B", 1, 1), (3, None, NAN, "", 2, 1)]
SECOND = [(1, ts(2026, 3, 1, 10), 10.0, "A", 1, 1), (4, ts(2026, 3, 1, 10, 30), 80.0, None, 1, 2),
          (5, ts(2026, 3, 3), 30.0, "C", 2, 2)]


def _land(spark, landing, name, rows, schema=READINGS):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/{name}")


def _stream(spark, landing, schema=READINGS):
    return q.read_stream(spark, landing, schema, recursive=True)


def test_enrich_stream_is_exactly_once_across_restarts(spark):
    run = new_run_dir(spark, "test-stream-enrich")
    landing, ck = f"{run}/landing", f"{run}/checkpoint"
    _land(spark, landing, "b1", FIRST)
    q.run_available(q.start_enrich(_stream(spark, landing), f"{run}/out", f"{run}/quarantine", ck, "2026-06-01"))
    q.run_available(q.start_enrich(_stream(spark, landing), f"{run}/out", f"{run}/quarantine", ck, "2026-06-01"))
    _land(spark, landing, "b2", SECOND)
    q.run_available(q.start_enrich(_stream(spark, landing), f"{run}/out", f"{run}/quarantine", ck, "2026-06-01"))
    out = q.read_epochs(spark, f"{run}/out", q.ENRICHED_COLS, ENRICHED)
    quarantine = q.read_epochs(spark, f"{run}/quarantine", [f.name for f in READINGS.fields], READINGS)
    assert out.count() == 6 and quarantine.count() == 1
    assert out.filter(F.col("value_category") == "high").count() == 2


def test_summary_stream_equals_batch_summary(spark):
    run = new_run_dir(spark, "test-stream-summary")
    landing, ck = f"{run}/landing", f"{run}/checkpoint"
    _land(spark, landing, "b1", FIRST)
    q.run_available(q.start_category_summary(_stream(spark, landing), f"{run}/summary", ck))
    _land(spark, landing, "b2", SECOND)
    q.run_available(q.start_category_summary(_stream(spark, landing), f"{run}/summary", ck))
    got = read_current(spark, f"{run}/summary")
    expected = aggregate.summary_by_category_band(readings_df(spark, FIRST + SECOND))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_dedup_stream_keeps_each_row_once(spark):
    run = new_run_dir(spark, "test-stream-dedup")
    landing, ck = f"{run}/landing", f"{run}/checkpoint"
    _land(spark, landing, "b1", FIRST)
    q.run_available(q.start_dedup(_stream(spark, landing), f"{run}/out", ck))
    _land(spark, landing, "b2", SECOND)
    q.run_available(q.start_dedup(_stream(spark, landing), f"{run}/out", ck))
    out = spark.read.schema(READINGS).parquet(f"{run}/out")
    assert out.count() == 5 and out.filter(F.col("id") == 1).count() == 1


def test_hourly_counts_update_old_hours(spark):
    run = new_run_dir(spark, "test-stream-hourly")
    landing, ck = f"{run}/landing", f"{run}/checkpoint"
    _land(spark, landing, "b1", FIRST)
    q.run_available(q.start_hourly_counts(_stream(spark, landing), f"{run}/t", ck))
    _land(spark, landing, "b2", SECOND)
    q.run_available(q.start_hourly_counts(_stream(spark, landing), f"{run}/t", ck))
    got = {(r.source_id, r.hour): (r.rows, r.null_values, r.nan_values)
           for r in q.read_hourly_counts(spark, f"{run}/t").collect()}
    hour10 = [k for k in got if k[0] == 1 and k[1] is not None and k[1].hour == 10][0]
    assert got[hour10] == (4, 0, 0)
    assert got[(2, None)] == (1, 0, 1)
    assert sum(v[0] for v in got.values()) == 7


def test_fixes_stream_ignores_an_older_fix_arriving_late(spark):
    run = new_run_dir(spark, "test-stream-fixes")
    landing, ck, root = f"{run}/landing", f"{run}/checkpoint", f"{run}/current"
    current = readings_df(spark, FIRST + SECOND)
    fixes.initialize_current(rd.latest_reading_per_id(current, spark.createDataFrame(
        [(1, 1, "dev", "parquet", "f", ts(2026, 3, 5), ts(2026, 3, 5), None, None),
         (2, 1, "dev", "parquet", "f", ts(2026, 3, 6), ts(2026, 3, 6), None, None)],
        "batch_id bigint, source_id bigint, env string, file_format string, file_path string, "
        "extracted_at timestamp, landed_at timestamp, declared_rows bigint, declared_id_sum bigint")), root)
    newer = [(20, 1, "upsert", ts(2026, 3, 1), 11.0, "A", 1, ts(2026, 4, 2))]
    older = [(10, 1, "delete", None, None, None, 1, ts(2026, 4, 1)), (11, 5, "delete", None, None, None, 2,
                                                                        ts(2026, 4, 1))]
    _land(spark, landing, "f1", newer, READING_FIXES)
    q.run_available(q.start_apply_fixes(_stream(spark, landing, READING_FIXES), root, ck))
    _land(spark, landing, "f2", older, READING_FIXES)
    q.run_available(q.start_apply_fixes(_stream(spark, landing, READING_FIXES), root, ck))
    got = {r.id: (r.value, r.fix_id) for r in fixes.read_current_readings(spark, root).collect()}
    assert got[1] == (11.0, 20) and 5 not in got and set(got) == {1, 2, 3, 4}


def test_late_rows_are_diverted_and_the_rest_continue(spark):
    from sluice.schemas import BATCHES

    run = new_run_dir(spark, "test-stream-late")
    landing, ck = f"{run}/landing", f"{run}/checkpoint"
    batches = spark.createDataFrame(
        [(1, 1, "dev", "parquet", "f1", ts(2026, 3, 3, 10), ts(2026, 3, 3, 11), None, None),
         (2, 1, "dev", "parquet", "f2", ts(2026, 3, 4, 10, 30), ts(2026, 3, 4, 11), None, None)], BATCHES)
    _land(spark, landing, "b1", FIRST)
    q.run_available(q.start_late_rows(_stream(spark, landing), batches, f"{run}/late", f"{run}/main", ck))
    _land(spark, landing, "b2", SECOND)
    q.run_available(q.start_late_rows(_stream(spark, landing), batches, f"{run}/late", f"{run}/main", ck))
    late_rows = q.read_epochs(spark, f"{run}/late", q.LATE_COLS, None).collect()
    late = {(r.id, r.lag_hours) for r in late_rows}
    main = q.read_epochs(spark, f"{run}/main", [f.name for f in READINGS.fields], READINGS).count()
    # 2026-03-01 10:00 is 48 h before batch 1; 2026-03-01 10:30 is 72 h before batch 2;
    # 2026-03-01 11:00 is 47 h before; 2026-03-03 00:00 is 34.5 h before batch 2.
    assert late == {(1, 48.0), (2, 47.0), (4, 72.0), (5, 34.5)}
    # Three copies of id 1 are late; only the row with a NULL timestamp continues.
    assert len(late_rows) == 6 and main == 1


def test_csv_stream_parses_and_quarantines(spark):
    from sluice.schemas import LANDING_LINES
    from sluice.sources.landed_csv import PARSED_COLS, QUARANTINE_COLS

    run = new_run_dir(spark, "test-stream-csv")
    landing, ck = f"{run}/landing", f"{run}/checkpoint"
    # Made-up landed lines: a header, two good lines and a bad one, then one more good line.
    _land(spark, landing, "l1", [(1, 7, 1, "id,timestamp,value,category"), (2, 7, 2, "1,2026-03-01 00:00:00,1.5,A"),
                                 (3, 7, 3, "n/a"), (4, 7, 4, "2,,,")], LANDING_LINES)
    q.run_available(q.start_ingest_csv(_stream(spark, landing, LANDING_LINES), f"{run}/p", f"{run}/q", ck))
    _land(spark, landing, "l2", [(5, 8, 1, "3,2026-03-01 01:00:00,nan,B")], LANDING_LINES)
    q.run_available(q.start_ingest_csv(_stream(spark, landing, LANDING_LINES), f"{run}/p", f"{run}/q", ck))
    parsed = q.read_epochs(spark, f"{run}/p", PARSED_COLS, None)
    rejected = q.read_epochs(spark, f"{run}/q", QUARANTINE_COLS, None)
    assert sorted(r.line_id for r in parsed.collect()) == [2, 4, 5]
    assert [r.line for r in rejected.collect()] == ["n/a"]


def test_watermark_drops_rows_behind_it(spark):
    run = new_run_dir(spark, "test-stream-windows")
    landing, ck, out = f"{run}/landing", f"{run}/checkpoint", f"{run}/windows"
    early = [(1, ts(2026, 3, 1, 10, 5), 1.0, "A", 1, 1), (2, ts(2026, 3, 1, 10, 20), 1.0, "A", 1, 1)]
    later = [(3, ts(2026, 3, 1, 15, 0), 1.0, "A", 1, 2)]
    too_late = [(4, ts(2026, 3, 1, 10, 30), 1.0, "A", 1, 3), (5, ts(2026, 3, 1, 20, 0), 1.0, "A", 1, 3)]
    for name, rows in (("b1", early), ("b2", later), ("b3", too_late)):
        _land(spark, landing, name, rows)
        q.run_available(q.start_watermarked_windows(_stream(spark, landing), out, ck))
    windows = {(r.window_start.hour, r.rows) for r in q.read_windows(spark, out).collect()}
    # The 10:00 window closed when the watermark passed 13:00; the row at 10:30 arrived after that.
    assert windows == {(10, 2), (15, 1), (20, 1)}


def test_continuing_stream_picks_up_new_files(spark):
    run = new_run_dir(spark, "test-stream-every")
    landing, ck = f"{run}/landing", f"{run}/checkpoint"
    _land(spark, landing, "b1", FIRST)
    query = q.start_dedup(_stream(spark, landing), f"{run}/out", ck, every="1 second")
    try:
        query.processAllAvailable()
        _land(spark, landing, "b2", SECOND)
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.schema(READINGS).parquet(f"{run}/out").count() == 5


def test_bounded_dedup_keeps_recent_keys_only(spark):
    run = new_run_dir(spark, "test-stream-dedup-bounded")
    landing, ck, out = f"{run}/landing", f"{run}/checkpoint", f"{run}/out"
    first = [(1, ts(2026, 3, 1, 10), 1.0, "A", 1, 1), (1, ts(2026, 3, 1, 10), 1.0, "A", 1, 1)]
    later = [(2, ts(2026, 3, 5), 1.0, "A", 1, 2)]
    copy_late = [(1, ts(2026, 3, 1, 10), 1.0, "A", 1, 1), (2, ts(2026, 3, 5), 1.0, "A", 1, 2)]
    for name, rows in (("b1", first), ("b2", later), ("b3", copy_late)):
        _land(spark, landing, name, rows)
        q.run_available(q.start_dedup(_stream(spark, landing), out, ck, within="1 day"))
    ids = sorted(r.id for r in spark.read.schema(READINGS).parquet(out).collect())
    # The copy of id 1 is behind the watermark and is dropped as late; id 2 is still deduplicated.
    assert ids == [1, 2]


def test_summary_stream_on_rocksdb_state(spark):
    from sluice.session import STREAMING_STATE_CONF

    run = new_run_dir(spark, "test-stream-rocksdb")
    landing, ck = f"{run}/landing", f"{run}/checkpoint"
    previous = {k: spark.conf.get(k, None) for k in STREAMING_STATE_CONF}
    try:
        for k, v in STREAMING_STATE_CONF.items():
            spark.conf.set(k, v)
        _land(spark, landing, "b1", FIRST)
        q.run_available(q.start_category_summary(_stream(spark, landing), f"{run}/summary", ck))
        _land(spark, landing, "b2", SECOND)
        q.run_available(q.start_category_summary(_stream(spark, landing), f"{run}/summary", ck))
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    got = read_current(spark, f"{run}/summary")
    assert sum(r.record_count for r in got.collect()) == len(FIRST) + len(SECOND)


def test_silence_alarms_follow_late_readings_and_restarts(spark):
    """A silence is one row: raised while it lasts, corrected by late readings, and the same after a restart."""
    from sluice.schemas import READINGS, SOURCES
    from sluice.session import new_run_dir
    from sluice.streaming import queries, silence
    from tests.helpers import readings_df, ts

    run = new_run_dir(spark, "test-silence")
    sources = spark.createDataFrame([(i, f"s{i}", None, None, None, None, i != 3, ts(2026, 1, 1), None) for i in (1, 2, 3)], SOURCES)

    def arrive(*seen):
        readings_df(spark, [(n, moment, 1.0, "A", source, 1) for n, (source, moment) in enumerate(seen)]).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = queries.read_stream(spark, f"{run}/in", READINGS)  # each call restarts the query
        queries.run_available(silence.start_silence_alarms(stream, sources, f"{run}/out", f"{run}/checkpoint"))
        return sorted((r.source_id, r.silent_since.day, r.resumed_at and r.resumed_at.day) for r in silence.read_alarms(spark, f"{run}/out").collect())

    assert arrive((1, ts(2026, 3, 1)), (2, ts(2026, 3, 1)), (3, ts(2026, 3, 1)), (1, None)) == []
    assert arrive((2, ts(2026, 3, 8))) == []  # exactly seven days
    assert arrive((2, ts(2026, 3, 9)), (2, ts(2026, 3, 8))) == [(1, 1, None)]
    assert arrive((1, ts(2026, 3, 20))) == [(1, 1, 20), (2, 9, None)]
    assert arrive((1, ts(2026, 3, 10)), (1, ts(2026, 3, 10))) == [(1, 1, 10), (1, 10, 20), (2, 9, None)]
    assert arrive((1, ts(2026, 3, 5)), (1, ts(2026, 3, 14))) == [(2, 9, None)]
