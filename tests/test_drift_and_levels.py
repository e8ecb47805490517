"""Stored distributions against exact ones, and periods of one level against a search over all splits."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pytest

from sluice.operators import levels
from sluice.plans import distributions
from sluice.session import new_run_dir
from tests.helpers import readings_df, ts


def slow_periods(days, price):
    """The best of all ways to split some days, each a list of ranks."""
    found = []
    for cuts in product([False, True], repeat=len(days) - 1):
        starts = [0, *(i for i, cut in enumerate(cuts, 1) if cut)]
        ends = [*starts[1:], len(days)]
        parts = [np.array(sum(days[a:b], [])) for a, b in zip(starts, ends)]
        cost = len(starts) * price + sum(((part - part.mean()) ** 2).sum() for part in parts)
        found.append((round(cost, 8), len(starts), [a - b for a, b in zip(starts, ends)], starts))
    return min(found)[-1]


@pytest.mark.parametrize("seed", range(30))
def test_best_periods(seed):
    rng = random.Random(seed)
    level, days = 0.5, []
    for _ in range(rng.randrange(1, 10)):
        level = rng.choice([level, level, 0.2, 0.8])
        days.append([rng.choice([level, level + 0.1]) for _ in range(rng.randrange(1, 6))])
    sums = [np.array([f(day) for day in days], float) for f in (len, sum, lambda day: sum(v * v for v in day))]
    for price in (0.05, 0.3):
        assert levels.best_periods(*sums, price) == slow_periods(days, price) == levels.best_periods(*sums, price, prune=False)


def test_planted_change_whatever_the_unit(spark):
    rng = random.Random(2)
    rows = [(day * 100 + i, ts(2026, 3, day, i % 24), rng.gauss(50 if day < 11 else 58, 4), "A", 7, 1) for day in range(1, 21) for i in range(40)]
    rows += [(1, None, 5.0, "A", 7, 1), (2, ts(2026, 3, 1), math.nan, "A", 7, 1), (3, ts(2026, 3, 1), None, "A", 7, 1), (4, ts(2026, 3, 2), 1.0, "A", 8, 1)]
    periods = {}
    for factor in (1, 2):
        df = readings_df(spark, [(*row[:2], row[2] and row[2] * factor, *row[3:]) for row in rows])
        periods[factor] = sorted((r.source_id, r.first_day.day, r.last_day.day, r.value_count) for r in levels.level_changes(df).collect())
    assert periods[1] == periods[2] == [(7, 1, 10, 400), (7, 11, 20, 400), (8, 2, 2, 1)]


def test_distances_are_near_exact(spark):
    rng = random.Random(4)
    values = {day: [rng.choice([0.0, 25.0, rng.gauss(day * 3, 20)]) for _ in range(rng.choice([1, 7, 3000]))] for day in range(1, 9)}
    rows = [(i, ts(2026, 3, day), value, "A", 1, i % 2) for day, own in values.items() for i, value in enumerate(own)]
    df = readings_df(spark, [*rows, (1, None, 1.0, "A", 1, 1), (1, ts(2026, 3, 1), math.nan, "A", 1, 1)])
    root = f"{new_run_dir(spark, 'test-days')}/days"
    for half in (0, 1):
        distributions.store_days(df.where(f"batch_id = {half}"), root)
    for row in distributions.daily_drift(distributions.read_days(spark, root)).collect():
        own = np.sort(values[row.reading_date.day])
        before = np.sort([value for day in range(1, row.reading_date.day) for value in values[day]])
        assert (row.value_count, row.earlier_count) == (len(own), len(before))
        if len(before):
            at = np.concatenate([own, before])
            exact = np.abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(before, at, "right") / len(before)).max()
            assert abs(row.distance - exact) < 0.02
        else:
            assert row.distance is None
