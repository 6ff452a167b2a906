"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document's set holds its distinct runs of consecutive words.  The sketch of a
set has a few hundred registers; each keeps the smallest of one exponential
variable per shingle, on an exponentially spaced scale and cut to 16 bits.  The
registers of a union are the larger ones of two sketches, and equal registers
become likelier as two sets grow alike.

1. Documents with equal sets form one class, represented by its smallest id.
2. Runs of registers are bands.  Classes that share a band form a family.
3. Inside a family, the likelihood of the registers of two sets, given both
   sizes, tells whether their similarity may reach the threshold.  Those pairs are
   confirmed on the full sets, re-made from the texts.
4. Confirmed links are joined to components.

A family of any size is dealt into blocks, and a task compares two of them and returns one
link for each row, never all pairs of a group.  First all blocks meet the first one only, which
joins a family of near copies at a cost in proportion to its size.  Then the rows that still share a
band with another group meet those of the other groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedflow.llm.batches import in_block_pairs, local_components, sorted_groups
from bedflow.llm.wordhash import groups, hash_runs, hash_spans, hash_words, mix
from bedflow.operators.components import connected_components
from bedflow.session import written

REGISTERS = 256
# Most pairs at exactly the threshold that may share no band, as a share of all such pairs.
MISSED = 5e-5
# Base and rate of the register scale: steps of a thousandth keep nearly all
# of the locality, and 16 bits then cover sets of up to about 10**18 shingles.
BASE = 1.001
RATE = 20.0
_FACTORS = np.random.default_rng(20240501).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 2048
# A pair whose estimate lies this far below the threshold is not confirmed:
# about six standard errors of the estimate.
MARGIN = 0.15
# Most shingles and sets in one block of a family.
BLOCK_SHINGLES = 500_000
BLOCK_SETS = 512


def band_width(similarity: float) -> int:
    """The most registers in a band with which sets of this similarity share one, up to a share MISSED of pairs."""
    return max((w for w in range(1, 17) if (1 - similarity**w) ** (REGISTERS // w) <= MISSED), default=1)


def shingle_sets(texts: list[str | None], length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z count as a-z.  A text with fewer than ``length`` words has its whole
    word sequence as one shingle; a text without words has none.
    """
    for start, end in groups(texts):
        words, offsets = hash_words(texts[start:end], lower=True)
        runs = hash_runs(words, length)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a >= length:
                yield np.unique(runs[a : b - length + 1])
            elif b > a:
                yield hash_spans(words[a:b], np.array([0]), np.array([b - a])) ^ np.uint64(b - a)
            else:
                yield words[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of 64-bit hashes."""
    low = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), _STEP):
        np.minimum(low, np.multiply.outer(_FACTORS, shingles[i : i + _STEP]).min(axis=1), out=low)
    smallest = -np.log1p(-(low.astype(np.float64) + 1) / 2.0**64.001) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype(np.uint16)


def may_reach(sketches: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of sets have their likeliest similarity at or above the given one.

    The log-likelihood of the numbers of larger, smaller and equal registers is
    concave in the similarity, so its maximum lies above a value exactly if it
    still rises there.
    """
    n = len(sketches)
    above = np.zeros((n, n), dtype=np.int32)
    for column in sketches.T:
        above += column[:, None] > column[None, :]
    below, equal = above.T, sketches.shape[1] - above - above.T
    share = sizes[:, None] / (sizes[:, None] + sizes[None, :])
    scale = (BASE - 1) / BASE

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * scale) / np.log(BASE)

    def likelihood(j: float) -> np.ndarray:
        up = np.maximum(chance(share - (1 - share) * j), 1e-12)
        down = np.maximum(chance((1 - share) - share * j), 1e-12)
        return above * np.log(up) + below * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))

    return likelihood(similarity + 1e-4) >= likelihood(similarity - 1e-4)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    sizes = np.array([len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = counts[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    step = max(1, 4_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [start, start + step])
        present = np.zeros((len(sets), step), dtype=np.float32)
        present[row[a:b], column[a:b] - start] = 1
        total += present @ present.T
    np.fill_diagonal(total, sizes)
    return total


def _sketch(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, sketches = [], [], []
            for s in shingle_sets(batch.column("text").to_pylist(), length):
                sizes.append(len(s))
                ids.append(np.array([s.sum(), mix(s ^ np.uint64(len(s))).sum()], dtype=np.uint64).tobytes() if len(s) else None)
                sketches.append(registers(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_id", "registers"])

    return run


def _confirm(length: int, percent: int):
    """Links between the sets of a pair of blocks: each set with the first that it can reach there."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["family", "block_a", "block_b"]):
            ids = group["doc_id"].to_numpy()
            if len(ids) < 2:
                continue
            sketches = np.frombuffer(b"".join(group["registers"].to_pylist()), dtype=np.uint16).reshape(len(ids), REGISTERS)
            near = may_reach(sketches, group["n_shingles"].to_numpy().astype(float), percent / 100 - MARGIN)
            np.fill_diagonal(near, False)
            some = np.flatnonzero(near.any(axis=1))
            if not len(some):
                continue
            texts = group["text"].take(pa.array(some)).to_pylist()
            both = shared_counts(list(shingle_sets(texts, length)))
            sizes = both.diagonal()
            linked = (100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)) & near[np.ix_(some, some)]
            first = local_components(linked)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[some][first])], names=["doc_id", "linked"])

    return run


def _links(texts: DataFrame, members: DataFrame, length: int, percent: int) -> DataFrame:
    """Confirmed links between members of one family, which are dealt as ``in_block_pairs`` asks for."""
    keys = ["family", "block_a", "block_b"]
    pairs = in_block_pairs(texts.join(members, "doc_id"))
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_confirm(length, percent), "doc_id long, linked long")


def _blocks(chosen: Column) -> Column:
    """How many blocks the chosen rows of a family fill."""
    return F.greatest(F.ceil(F.sum(F.when(chosen, F.col("n_shingles"))) / BLOCK_SHINGLES),
                      F.ceil(F.count(F.when(chosen, 1)) / BLOCK_SETS))


def _unsettled(members: DataFrame, found: DataFrame, bands: Column) -> DataFrame:
    """The members that share a band with a group other than their own, dealt so that different groups meet.

    ``found`` holds the groups so far.  Rows of a family's largest group need not meet each other, so all
    others are its hubs.
    """
    grouped = members.join(found, members["doc_id"] == found["node"], "left").select(
        "family", "doc_id", "n_shingles", "registers", F.coalesce("component", "doc_id").alias("group"))
    banded = grouped.select("doc_id", "group", F.explode(bands).alias("band"))
    mixed = banded.groupBy("band").agg(F.min("group").alias("lowest"), F.max("group").alias("highest")).filter("lowest < highest")
    rows = written(grouped.join(banded.join(mixed, "band"), "doc_id", "left_semi"), "unsettled")
    largest = rows.groupBy("family", "group").count().groupBy("family").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"))
    rows = rows.join(largest, "family").withColumn("hub", F.col("group") != F.col("largest"))
    sizes = rows.groupBy("family").agg(_blocks(F.col("hub")).alias("hubs"), _blocks(~F.col("hub")).alias("others"))
    place = F.xxhash64("doc_id")
    block = F.when(F.col("hub"), F.pmod(place, "hubs")).otherwise(F.col("hubs") + F.pmod(place, "others"))
    return rows.join(sizes, "family").select(
        "family", "doc_id", "n_shingles", "registers", block.alias("block"), "hubs", (F.col("hubs") + F.col("others")).alias("parts"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are alike.

    Two documents are linked if 100 * intersection >= ``percent`` * union of their
    sets of ``shingle_words``-word shingles; groups follow links of any number.

    ``documents`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per row of it: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id of its group) and ``kept`` (whether that is its own).
    NULL and empty texts have no shingles and are linked with nothing.  Rows that
    repeat a doc_id get a row each; a NULL doc_id is never linked and always kept.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(documents.mapInArrow(
        _sketch(shingle_words), "doc_id long, n_shingles long, set_id binary, registers binary"), "set-sketches")
    classes = sketches.filter("doc_id is not null and set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    first = sketches.join(classes, (sketches["doc_id"] == classes["class_id"]) & (sketches["set_id"] == classes["set_id"]), "left_semi")
    width = band_width(percent / 100)
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("registers", 2 * width * i + 1, 2 * width)) for i in range(REGISTERS // width)))
    banded = first.select("doc_id", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")).filter("lowest < highest")
    families = written(connected_components(banded.join(shared, "band"), "doc_id", "lowest"), "families")
    # Most documents are in no family.  The texts and sketches of those that are get picked out once for all comparisons.
    texts = written(documents.join(families, documents["doc_id"] == families["node"], "left_semi"), "family-texts")

    members = written(first.join(families, first["doc_id"] == families["node"]).select(
        "doc_id", "n_shingles", "registers", F.col("component").alias("family")), "family-members")
    sizes = written(members.groupBy("family").agg(_blocks(F.lit(True)).alias("parts")), "family-sizes")
    dealt = members.join(sizes, "family").withColumns({"block": F.pmod(F.xxhash64("doc_id"), "parts"), "hubs": F.lit(1)})
    links = written(_links(texts, dealt, shingle_words, percent), "near-links")
    groups_ = connected_components(links, "doc_id", "linked")
    large = sizes.filter("parts > 1")
    if not large.isEmpty():
        rest = _unsettled(members.join(large, "family", "left_semi"), groups_, bands)
        groups_ = connected_components(
            links.unionByName(_links(texts, rest, shingle_words, percent)), "doc_id", "linked")

    classes = classes.join(groups_, classes["class_id"] == groups_["node"], "left").select(
        "set_id", F.coalesce("component", "class_id").alias("group_id"))
    return sketches.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
