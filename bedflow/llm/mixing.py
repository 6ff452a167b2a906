"""Mixing a corpus to target weights over a tree of groups, such as domain, language and source.

The token budget is shared out from the root down.  The children of a node get
shares in proportion to their weights, but none gets more than its documents can
give in the allowed number of epochs.  What one child cannot take goes to its
siblings; only what a whole family cannot take reaches other branches, because a
node never gets more than everything below it can give.

A leaf's budget is filled with whole epochs of its documents and then with the
first documents of one more epoch, in an order drawn from a seed.  That order is
cut into slices by hash value.  Only sums of slices are put in order, so a source
with a third of all documents needs no task that sorts them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedflow.session import written

SLICE_BITS = 12


def word_count(text: str) -> Column:
    """Words of a text column: runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _weight(column: str, weights: dict[str, float]) -> Column:
    """The weight of each value; values that are not named weigh 1."""
    weight = F.lit(1.0)
    for value, w in weights.items():
        weight = F.when(F.col(column).eqNullSafe(F.lit(f"={value}")), F.lit(float(w))).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: list[dict[str, float]], share: float) -> DataFrame:
    """Add ``budget`` to a table of leaves with the columns ``levels`` and ``room`` (most tokens each can give).

    ``share`` times the sum of the column ``tokens`` is shared out.
    """
    total = leaves.agg(F.least(F.sum("tokens") * F.lit(float(share)), F.sum("room").cast("double"))).first()[0]
    parents = None
    for depth in range(len(levels)):
        parent, node = levels[:depth], levels[: depth + 1]
        nodes = leaves.groupBy(*node).agg(F.sum("room").cast("double").alias("room"))
        nodes = nodes.join(parents, parent) if parent else nodes.withColumn("budget", F.lit(total).cast("double"))
        nodes = nodes.withColumn("weight", _weight(levels[depth], weights[depth])).withColumn(
            "level", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf"))))
        # The children that run out first come first.  The level is what each unit of weight
        # gets once those before have taken all they can.
        line = Window.partitionBy(*parent).orderBy("level", levels[depth])
        family = Window.partitionBy(*parent)
        taken = F.coalesce(F.sum("room").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(line.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("offer", F.when(left > 0, (F.col("budget") - taken) / left)).withColumn(
            "offer", F.max("offer").over(family))
        parents = nodes.select(*node, F.when(F.col("weight") > 0, F.least("room", F.col("offer") * F.col("weight"))).otherwise(
            F.lit(0.0)).alias("budget"))
    return leaves.join(parents, levels)


def mix_to_weights(documents: DataFrame, levels: list[str], weights: list[dict[str, float]], share: float = 1.0,
                   epochs: int = 4, seed: int = 0, tokens: str | None = None) -> DataFrame:
    """Select documents so that the groups of a tree have given shares of all tokens.

    ``levels`` names the columns of the tree from the root down, and ``weights``
    holds one dict of value to weight per level; other values, NULL included, weigh 1
    among their siblings, and a weight of 0 leaves a group out.  ``share`` is the
    number of tokens to select as a share of the corpus, and no document is taken
    more than ``epochs`` times.  ``tokens`` names a column with the tokens of each
    document; without it the words of ``text`` count.

    Returns the selected rows with all their columns and ``epoch`` (from 1), a row
    for each time a document is taken; a column of that name is replaced.  A leaf may
    exceed its budget by less than its last document.  Rows are ordered by a hash of
    ``doc_id``; rows that share one, or have none, are taken together.  Documents
    without words count as one token.
    """
    documents = documents.drop("epoch")
    keys = [f"_level_{i}" for i in range(len(levels))]
    size = F.greatest(F.coalesce(F.col(tokens), F.lit(0)).cast("long") if tokens else word_count("text"), F.lit(1))
    key_columns = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(k) for c, k in zip(levels, keys)]
    rows = written(documents.select(*key_columns, "doc_id", size.alias("tokens")), "mixing-sizes")

    leaves = rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens")).withColumn("room", F.col("tokens") * epochs)
    plan = leaf_budgets(leaves, keys, weights, share).select(
        *keys, F.least(F.floor(F.round("budget") / F.col("tokens")), F.lit(epochs)).cast("int").alias("whole"), "tokens", "budget")
    plan = written(plan.select(*keys, "whole", F.greatest(
        F.round("budget") - F.col("whole") * F.col("tokens"), F.lit(0)).cast("long").alias("rest")), "mixing-plan")

    def place(whole: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col(whole), F.col("doc_id"))

    ordered = rows.join(plan.filter("rest > 0"), keys).withColumn("place", place("whole")).withColumn(
        "slice", F.shiftright("place", 64 - SLICE_BITS))
    slices = ordered.groupBy(*keys, "slice", "rest").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = slices.withColumn("earlier", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).filter(
        "earlier < rest and earlier + tokens >= rest").select(*keys, "slice", "earlier")
    within = Window.partitionBy(*keys).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    ends = ordered.join(last, [*keys, "slice"]).withColumn(
        "before", F.col("earlier") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).filter("before < rest").groupBy(
        *keys).agg(F.max("place").alias("last_place"))
    plan = written(plan.join(ends, keys, "left"), "mixing-leaves")

    chosen = documents.select("*", *key_columns).join(plan, keys)
    times = F.col("whole") + F.coalesce((place("whole") <= F.col("last_place")).cast("int"), F.lit(0))
    return chosen.withColumn("_times", times).filter("_times > 0").select(
        *documents.columns, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("epoch"))
