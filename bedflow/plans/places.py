"""Registered municipalities behind misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedflow.functions.text import normalize_place

# Most single characters that may be inserted, deleted or replaced.
MOST_EDITS = 2


def _shortened(name: Column) -> Column:
    """The name without each of its characters in turn."""
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    return F.transform(places, lambda i: F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, F.length(name))))


def remainders(name: Column) -> Column:
    """The name and what is left of it after up to MOST_EDITS deletions.

    Two names within MOST_EDITS edits of each other have one of these in common.
    """
    found = last = F.array(name)
    for _ in range(MOST_EDITS):
        last = F.array_distinct(F.flatten(F.transform(last, _shortened)))
        found = F.concat(found, last)
    return F.array_distinct(found)


def closest_municipalities(names: DataFrame, population: DataFrame) -> DataFrame:
    """The nearest registered municipality of the same state for each name, if it is the only one.

    ``names`` has ``estado`` and ``misspelt``, both normalized.  Names meet in what deletions leave
    of them, so only likely pairs are compared.
    """
    registered = population.select(normalize_place("estado").alias("estado"), normalize_place("municipio").alias("municipio"), "id_municipio").filter(
        "estado is not null and municipio is not null").groupBy("estado", "municipio").agg(F.min("id_municipio").alias("id_municipio"))
    names = names.select("estado", "misspelt").distinct()
    asked = names.withColumn("_left", F.explode(remainders(F.col("misspelt"))))
    pairs = asked.join(registered.withColumn("_left", F.explode(remainders(F.col("municipio")))), ["estado", "_left"]).drop("_left").distinct()
    near = pairs.withColumn("distance", F.levenshtein("misspelt", "municipio")).filter(F.col("distance") <= MOST_EDITS)
    # Few names are so near that the group of one exceeds a handful.
    best = near.groupBy("estado", "misspelt", "distance").agg(
        F.count("*").alias("candidates"), F.min("municipio").alias("municipio"), F.min("id_municipio").alias("id_municipio"))
    best = best.groupBy("estado", "misspelt").agg(F.min_by(F.struct("distance", "candidates", "municipio", "id_municipio"), "distance").alias("_best"))
    only = F.col("_best.candidates") == 1
    return names.join(best, ["estado", "misspelt"], "left").select(
        "estado", "misspelt", F.col("_best.distance").alias("distance"), F.coalesce("_best.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(only, F.col("_best.municipio")).alias("municipio"), F.when(only, F.col("_best.id_municipio")).alias("id_municipio"))
