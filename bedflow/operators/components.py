"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedflow.session import written


def _hook(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among it and them.

    With ``larger_only`` a node moves its larger neighbours, otherwise its
    smaller ones and itself.  Both keep the components as they are.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    else:
        both = links
    lowest = both.groupBy("high").agg(F.min("low").alias("lowest")).select(
        F.col("high").alias("node"), F.least("high", "lowest").alias("root"))
    joined = both.join(lowest, both["high"] == lowest["node"])
    if larger_only:
        moved = joined.filter(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("root").alias("low"))
    else:
        moved = joined.select(F.explode(F.array("low", "high")).alias("high"), F.col("root").alias("low"))
    return moved.filter(F.col("high") > F.col("low")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``left`` and ``right`` name two columns of one type whose values are the
    linked nodes.  NULL ends and links of a node with itself are ignored, and
    nodes without any other link are absent from the result.

    Every round joins each node's neighbours to the smallest of them, first the
    larger ones and then the smaller ones.  Paths shorten by a factor in each
    round, so the rounds grow with the logarithm of the longest path.  The
    rounds end when every node points straight at its root.
    """
    links = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    links = written(links.filter(F.col("high") > F.col("low")).distinct(), "links")
    while True:
        ends = links.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up")),
                                              F.struct(F.col("low").alias("node"), F.lit(0).alias("up")))).alias("end"))
        nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("root"))
        # Settled: every node has one link up and none down, or is a root.
        if nodes.filter("up > 1 or (up = 1 and root = 0)").isEmpty():
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        links = written(_hook(links, larger_only=True), "links")
        links = written(_hook(links, larger_only=False), "links")
