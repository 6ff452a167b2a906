"""Segmentation of series against a search of all segmentations."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from bedflow.plans import levels
from bedflow.plans.levels import icu_level_shifts, steady_runs


def cheapest(values):
    n = len(values)
    noise = sum((a - b) ** 2 for a, b in itertools.pairwise(values)) / (n - 1) / 2 if n > 1 else 0

    def rank(starts):
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
        cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + len(parts) * 3 * math.log(n) * noise
        return round(cost, 6), len(parts), [-len(p) for p in parts]

    return min(([0, *cuts] for k in range(n) for cuts in itertools.combinations(range(1, n), k)), key=rank)


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_an_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    series = [rng.integers(0, 4, 9), np.repeat(rng.integers(0, 90, 3), 3) + rng.integers(0, 3, 9), rng.integers(0, 2, 2), np.array([0, 0, 9, 9, 0, 0, 9, 9, 0])]
    for values in series:
        assert steady_runs(values.astype(float)) == cheapest(values.tolist())


def test_constant_and_single_values_are_one_period():
    assert steady_runs(np.full(80, 7.3)) == [0] == steady_runs(np.array([5.0]))


def test_a_planted_shift_is_dated_and_weeks_without_rows_are_skipped(spark, monkeypatch):
    monday = dt.date(2022, 1, 3)
    # Weeks 0 to 9 at about 10 beds, weeks 12 to 19 at about 50; each has two days with one bed more and one less.
    days = [("SP", monday + dt.timedelta(days=7 * w + d), (10 if w < 10 else 50) + w % 2 + (1, -1)[d]) for w in range(20) if w not in (10, 11) for d in (0, 1)]
    days += [(None, monday, 4), ("SP", dt.date(2020, 12, 31), 900), ("SP", dt.date(2023, 6, 26), 900)]
    monkeypatch.setattr(levels, "state_daily_icu_snapshot", lambda clean: clean)
    found = icu_level_shifts(spark.createDataFrame(days, "estado string, dia date, icu_snapshot long")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("SP", 1, monday, monday + dt.timedelta(weeks=9), 10, 10.5), ("SP", 2, monday + dt.timedelta(weeks=12), monday + dt.timedelta(weeks=19), 8, 50.5),
        (None, 1, monday, monday, 1, 4.0)], key=str)
