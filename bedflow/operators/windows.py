"""Ordered window statistics over series of periods.

The series windows order periods ascending with NULL last (a NULL date forms
its own period at the end of the series).  Series are one row per period and
group, so a window over them never sees report-level rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedflow.functions.metrics import rounded_units, round_double
from bedflow.functions.periods import as_col


def series_window(order: str, partition: Sequence[str] = ()) -> Window:
    spec = Window.partitionBy(*partition) if partition else Window
    return spec.orderBy(F.col(order).asc_nulls_last())


def trailing_mean_units(value: str, order: str, rows: int = 7, partition: Sequence[str] = ()) -> Column:
    """Mean of the row and up to ``rows - 1`` preceding rows, in rounded hundredths."""
    w = series_window(order, partition).rowsBetween(-(rows - 1), 0)
    return rounded_units(F.sum(value).over(w), F.count(value).over(w))


def centered_frame(order: str, radius: int = 7, partition: Sequence[str] = ()) -> Window:
    return series_window(order, partition).rowsBetween(-radius, radius)


def centered_mean_units(value: str, order: str, radius: int = 7, partition: Sequence[str] = ()) -> Column:
    """Mean of the row and up to ``radius`` rows on each side, in rounded hundredths."""
    w = centered_frame(order, radius, partition)
    return rounded_units(F.sum(value).over(w), F.count(value).over(w))


def centered_stddev(value: str, order: str, radius: int = 7, partition: Sequence[str] = ()) -> Column:
    """Sample standard deviation on the centred frame, rounded to 2 places."""
    return round_double(F.stddev_samp(value).over(centered_frame(order, radius, partition)))


def previous_value(value, order: str, partition: Sequence[str] = ()) -> Column:
    """Value of the preceding row (NULL on the first)."""
    return F.lag(as_col(value)).over(series_window(order, partition))


def partition_mean(value, keys: Sequence) -> Column:
    """Mean over the whole partition on every row; NULL values are skipped."""
    return F.avg(as_col(value)).over(Window.partitionBy(*[as_col(k) for k in keys]))


def outlier_filter(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Rows whose absolute score strictly exceeds ``threshold``."""
    return df.filter(F.abs(score) > F.lit(threshold))
