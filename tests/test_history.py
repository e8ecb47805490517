"""Versions of readings: any past state equals one rebuilt from what had arrived by then."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from sluice.operators import history
from sluice.schemas import BATCHES, READING_FIXES
from sluice.session import as_utc
from sluice.sources import tables
from tests.helpers import readings_df, ts


def small_world(spark, seed):
    """Few ids, batches and times, so that ties, re-sends and corrections meet often. All rows are made up."""
    rng = random.Random(seed)
    content = lambda: (rng.choice([None, ts(2026, 3, 1), ts(2026, 3, 2)]), rng.choice([None, math.nan, 1.0, 2.0]), rng.choice([None, "A", "a"]), 1)
    batches = [(b, 1, "prod", "parquet", "f", ts(2026, 4, rng.randrange(1, 5)), ts(2026, 4, rng.randrange(5, 12)), None, None) for b in range(8)]
    rows = []
    for batch in range(9):  # the last batch never landed
        for i in rng.sample(range(12), 6):
            rows += [(i, *content(), batch)] * rng.choice([1, 1, 3])
    fixes = [(n, rng.randrange(14), rng.choice(["upsert", " Delete ", "UPSERT", "noop"]), *content(), ts(2026, 4, rng.randrange(4, 12))) for n in range(30)]
    return readings_df(spark, rows), spark.createDataFrame(batches, BATCHES), spark.createDataFrame(fixes, READING_FIXES)


def key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def state_at(rows, batches, fixes, moment):
    """The plain rule, one id at a time."""
    landed = {b.batch_id: b for b in batches if b.landed_at <= moment}
    best, state = {}, {}
    for row in rows:
        if row.batch_id in landed:
            rank = (landed[row.batch_id].extracted_at, row.batch_id)
            if row.id not in best or rank > best[row.id]:
                best[row.id], state[row.id] = rank, key((row.id, row.timestamp, row.value, row.category, row.source_id))
    for fix in sorted((f for f in fixes if f.fixed_at <= moment), key=lambda f: (f.fixed_at, f.fix_id)):
        if fix.op.strip().lower() == "delete":
            state.pop(fix.id, None)
        elif fix.op.strip().lower() == "upsert":
            state[fix.id] = key((fix.id, fix.timestamp, fix.value, fix.category, fix.source_id))
    return set(state.values())


@pytest.mark.parametrize("seed", range(2))
def test_any_past_state_can_be_rebuilt(spark, seed):
    readings, batches, fixes = small_world(spark, seed)
    versions = history.version_history(readings, batches, fixes).checkpoint()
    rows = readings.collect(), batches.collect(), fixes.collect()
    periods = versions.orderBy("id", "valid_from").collect()
    for before, after in zip(periods, periods[1:]):
        if before.id == after.id:
            assert before.valid_to is not None and before.valid_to <= after.valid_from
            assert before.valid_to < after.valid_from or key(before[3:]) != key(after[3:])
    for day in range(3, 13):
        moment = as_utc(f"2026-04-{day:02d}")
        expected = state_at(*rows, moment.astimezone().replace(tzinfo=None))
        found = [history.versions_at(versions, moment)]
        if day == 8:
            found.append(history.current_at(readings, batches, fixes, F.lit(moment)))
        for state in found:
            state = state.collect()
            assert len(state) == len(expected) and {key(row) for row in state} == expected


def test_history_of_nothing_and_one_sort(spark, tiny):
    readings, batches, fixes = (tables.read_raw(spark, tiny, name) for name in ("readings", "batches", "reading_fixes"))
    assert history.version_history(readings.limit(0), batches, fixes.limit(0)).count() == 0
    plan = history.version_history(readings, batches, fixes)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(id#\w+, \d+\)", plan)) == 1
