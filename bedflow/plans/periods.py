"""How many different facilities reported in any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedflow.functions.periods import month_start


def facility_returns(clean: DataFrame) -> DataFrame:
    """The store that answers every span: facilities per state, month and the month they last reported in before.

    A facility counts in a span with the first of its months there, which is the one whose earlier
    month lies before the span.  The store holds numbers, not facilities, so it grows with the
    months alone.
    """
    months = clean.filter("data_notificacao is not null and id_hospital is not null").select(
        "estado", "id_hospital", month_start("data_notificacao").alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy("estado", "id_hospital").orderBy("month"))
    return months.select("estado", "month", before.alias("month_before")).groupBy("estado", "month", "month_before").agg(F.count("*").alias("hospitals"))


def distinct_hospitals_by_period(returns: DataFrame) -> DataFrame:
    """Exact number of different facilities for every span between two months with reports, from the store alone."""
    starts = returns.select(F.col("estado").alias("_state"), F.col("month").alias("first_month")).distinct()
    inside = F.col("estado").eqNullSafe(F.col("_state")) & (F.col("month") >= F.col("first_month"))
    new = F.when(F.col("month_before").isNull() | (F.col("month_before") < F.col("first_month")), F.col("hospitals")).otherwise(0)
    arrivals = returns.join(starts, inside).groupBy("estado", "first_month", F.col("month").alias("last_month")).agg(F.sum(new).alias("_new"))
    so_far = Window.partitionBy("estado", "first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return arrivals.select("estado", "first_month", "last_month", F.sum("_new").over(so_far).alias("hospitals"))
