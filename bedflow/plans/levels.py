"""Periods of steady level in a series, by optimal segmentation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedflow.functions.periods import week_start
from bedflow.plans.series import state_daily_icu_snapshot

FIRST_WEEK, LAST_WEEK = "2021-01-04", "2023-06-19"
# Costs closer than this share of the whole series' cost count as equal.
_EQUAL = 1e-12


def steady_runs(values: np.ndarray) -> list[int]:
    """Where the runs of the cheapest segmentation start.

    A segmentation costs the squared deviations of all values from the mean of their run and, for
    each run, 3 ln(n) times half the mean squared difference of neighbouring values.  That is the
    noise of the series, so a new run must explain more than noise would.  Of equal costs the
    fewest runs win, then the longest first run, the longest second one, and so on.
    """
    n = len(values)
    values = values - values.mean()
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (values, values * values))
    price = 3 * np.log(n) * (np.diff(values) ** 2).mean() / 2 if n > 1 else 0.0
    equal = _EQUAL * max(squares[-1], price)
    cost, runs, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        total = sums[ends] - sums[start]
        costs = np.maximum(squares[ends] - squares[start] - total * total / (ends - start), 0) + price + cost[ends]
        cheapest = np.flatnonzero(costs <= costs.min() + equal)
        fewest = cheapest[runs[ends[cheapest]] == runs[ends[cheapest]].min()]
        following[start] = ends[fewest[-1]]
        cost[start], runs[start] = costs[fewest[-1]], runs[following[start]] + 1
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _periods(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("week", ignore_index=True)
    starts = steady_runs(group["load"].to_numpy(dtype=float))
    run = np.zeros(len(group), dtype=int)
    run[starts] = 1
    parts = group.groupby(np.cumsum(run))
    return pd.DataFrame({"estado": group["estado"].iloc[0], "period": np.arange(1, len(starts) + 1), "first_week": parts["week"].first().array,
                         "last_week": parts["week"].last().array, "weeks": parts.size().array, "level": parts["load"].mean().array})


def icu_level_shifts(clean: DataFrame) -> DataFrame:
    """Each state's confirmed ICU load as periods of steady level, which date waves and changes in reporting.

    A state has one value per week, so a group holds a few hundred rows at most.
    """
    weekly = state_daily_icu_snapshot(clean).groupBy("estado", week_start("dia").alias("week")).agg(F.avg("icu_snapshot").alias("load"))
    weekly = weekly.filter(F.col("week").between(F.lit(FIRST_WEEK).cast("date"), F.lit(LAST_WEEK).cast("date")))
    return weekly.groupBy("estado").applyInPandas(
        _periods, "estado string, period int, first_week date, last_week date, weeks long, level double")
