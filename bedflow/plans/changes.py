"""Differences between two versions of a table without a key, in which equal rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "change"


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each row that occurs more or less often in ``new``, with how much more often: ``change``.

    One pass over both tables with one shuffle: rows count +1 and -1, and equal ones cancel out
    before they are sent.  NULL equals NULL.
    """
    both = new.withColumn(CHANGE, F.lit(1)).unionByName(old.withColumn(CHANGE, F.lit(-1)))
    return both.groupBy(*new.columns).agg(F.sum(CHANGE).alias(CHANGE)).filter(F.col(CHANGE) != 0)


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new table, from the old one and its changes."""
    counted = old.withColumn(CHANGE, F.lit(1).cast("long")).unionByName(changes).groupBy(*old.columns).agg(F.sum(CHANGE).alias(CHANGE))
    return counted.filter(F.col(CHANGE) > 0).select(*old.columns, F.explode(F.sequence(F.lit(1), CHANGE)).alias("_copy")).drop("_copy")
