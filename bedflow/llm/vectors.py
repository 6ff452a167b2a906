"""Near-duplicate embeddings by product quantisation with an exact rerank.

Vectors are scaled to unit length.  Coarse centroids split them into inverted lists, in
two levels if there are many vectors, and what remains of each vector after its centroid is
subtracted is stored as one code per subspace.

A vector is compared with the lists that are likely to hold a near one.  The distance to the
border between two centroids says how far a near vector would have to lie in that one
direction.  Near vectors may differ in any direction, so only part of their distance falls
into it: the part that the residuals show there, times PROBE_MARGIN.

In a list, distances from the exact vector to the coded ones come from tables.  A code is off
by a known distance, so this bounds the true distance, and only pairs that may still be near
enough are compared exactly.  Of two lists, the vectors of one ask the other, so each pair is
looked at once.

Equal vectors count as one with a number of copies.  Lists of any size are dealt into
blocks, and a task returns a count and one link for each vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedflow.llm.batches import sorted_groups
from bedflow.operators.components import connected_components
from bedflow.session import written

SUBSPACES = 8
CODES = 64
LIST_ROWS = 500
FIRST_LISTS = 1024
SECOND_LISTS = 4096
# Standard deviations of a near vector's offset towards another list that probes allow for.
PROBE_MARGIN = 3.5
BLOCK_ROWS = 2048
_SLACK = 1e-5
# Vectors that look for their lists at once.
_STEP = 500


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; first by their largest entry, so that nothing overflows."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1), 0)


def centroids(points: np.ndarray, k: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Lloyd's k-means on a bounded sample; empty clusters keep their centroid."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class Quantiser:
    """Coarse centroids of two levels and the codebook of each subspace of the residuals."""

    def __init__(self, sample: np.ndarray, lists: int, reach: float):
        first = min(lists, FIRST_LISTS)
        rest, self.levels = sample, []
        for seed, size in enumerate((first, min(-(-lists // first), SECOND_LISTS))):
            centres = centroids(rest, size, seed=seed) if size > 1 else np.zeros((1, sample.shape[1]))
            rest = rest - centres[_squares(rest, centres).argmin(axis=1)]
            self.levels.append(centres)
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [centroids(rest[:, p], CODES, seed=i) for i, p in enumerate(self.parts)]
        # Of a near vector's distance, how much may fall into the direction between two centroids.
        spread = rest.T @ rest + 1e-9 * np.eye(len(rest.T))
        root = np.linalg.cholesky(spread / np.trace(spread))
        self.apart = [np.sqrt(_squares(c, c)) for c in self.levels]
        self.reach = [reach * np.minimum(1, PROBE_MARGIN * np.sqrt(_squares(c @ root, c @ root)) / np.maximum(apart, 1e-12)) + _SLACK
                      for c, apart in zip(self.levels, self.apart)]

    def centre(self, number: int | np.ndarray) -> np.ndarray:
        first, second = np.divmod(number, len(self.levels[1]))
        return self.levels[0][first] + self.levels[1][second]

    def encode(self, x: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals from the given lists, and how far each decoded vector is off."""
        rest = x - self.centre(near)
        codes = np.stack([_squares(rest[:, p], b).argmin(axis=1) for p, b in zip(self.parts, self.books)], axis=1).astype(np.uint8)
        decoded = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], axis=1)
        return codes, np.sqrt(((rest - decoded) ** 2).sum(axis=1))

    def _level(self, x: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        squares, apart = _squares(x, self.levels[level]), self.apart[level]
        near = squares.argmin(axis=1)
        border = (squares - squares[np.arange(len(x)), near][:, None]) / np.maximum(2 * apart[near], 1e-12)
        return near, (border <= self.reach[level][near]) | (apart[near] < 1e-6)

    def probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest list of each vector, and pairs (row, list) of vectors and lists to be asked."""
        near, hits = self._level(x, 0)
        row, first = np.nonzero(hits)
        inner, hits = self._level(x[row] - self.levels[0][first], 1)
        own = np.empty(len(x), dtype=np.int64)
        at_home = first == near[row]
        own[row[at_home]] = near * len(self.levels[1]) + inner[at_home]
        pair, second = np.nonzero(hits)
        row, probed = row[pair], first[pair] * len(self.levels[1]) + second
        # Of two lists the sum of their numbers decides which one asks the other.
        asks = (probed == own[row]) | ((own[row] < probed) == ((own[row] + probed) % 2 == 0))
        return own, row[asks], probed[asks]

    def table_distances(self, queries: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Distances from exact queries to the coded vectors of one list, summed from tables."""
        rest = queries - self.centre(number)
        total = np.zeros((len(queries), len(codes)))
        for i, (p, book) in enumerate(zip(self.parts, self.books)):
            total += _squares(rest[:, p], book)[:, codes[:, i]]
        return np.sqrt(total)


def _first_reached(linked: np.ndarray, queries: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For queries and members with a link, the smallest id each can reach in this block."""
    rows, columns = np.nonzero(linked)
    low_query, low_member = queries.copy(), members.copy()
    while True:
        before = low_query.sum() + low_member.sum()
        np.minimum.at(low_member, columns, low_query[rows])
        np.minimum.at(low_query, rows, low_member[columns])
        if low_query.sum() + low_member.sum() == before:
            return low_query, low_member


def near_vectors(embeddings: DataFrame, cosine: float = 0.95, sample_rows: int = 10_000) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``, in double precision.

    ``embeddings`` needs ``vec_id`` (integer) and ``embedding`` (array of numbers); other
    columns are ignored.  Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id reachable by links) and ``kept`` (whether that is
    its own), one row per row.  Vectors that are NULL, empty, zero or hold NULL or
    non-finite entries are linked with nothing, as are rows without a vec_id.  Vectors of
    different length are never linked.  Centroids and codes are fitted on about
    ``sample_rows`` different vectors; every vector is indexed.  A pair may be missed if it differs
    nearly in the direction of another list alone; all links that are found are exact.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter("vec_id is not null and size(embedding) > 0").filter(finite & F.exists("embedding", lambda x: x != 0))
    distinct = written(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).withColumn(
        "size", F.size("embedding")), "distinct-vectors")
    found = None
    # Embeddings of one model have one length; each length is an index of its own.
    for size, count in distinct.groupBy("size").count().orderBy("size").collect():
        part = _links(distinct.filter(F.col("size") == size), count, cosine, sample_rows)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "vec_id long, links long, first_id long")
    found = written(found, "vector-links")
    groups = connected_components(found, "vec_id", "first_id")
    totals = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = distinct.join(totals, "vec_id", "left").join(groups, distinct["vec_id"] == groups["node"], "left").select(
        F.col("embedding").alias("_vector"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("_group"))
    classes = written(classes, "vector-classes")
    joined = rows.join(classes, (rows["embedding"] == classes["_vector"]) & rows["vec_id"].isNotNull(), "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("_group", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(vectors: DataFrame, count: int, cosine: float, sample_rows: int) -> DataFrame:
    """For each vector and probed list: copies linked there, and the smallest id reached."""
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_rows / count))
    drawn = vectors.filter(share).select("embedding").toPandas()["embedding"].tolist() or [vectors.first()["embedding"]]
    reach = float(np.sqrt(2 - 2 * cosine))
    model = Quantiser(unit(np.array(drawn, dtype=np.float64)), max(1, count // LIST_ROWS), reach)
    task = vectors.sparkSession.sparkContext.broadcast(model)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _STEP):
                batch = whole.slice(start, _STEP)
                x = unit(np.array(batch.column("embedding").to_pylist(), dtype=np.float64))
                near, query, probed = task.value.probes(x)
                codes, off = task.value.encode(x, near)
                ids, copies = batch.column("vec_id").to_numpy(), batch.column("copies").to_numpy()
                exact = [v.tobytes() for v in x]
                # A vector is stored once in its own list and asks every list that it probes.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([near, probed])), pa.array(np.repeat([True, False], [len(x), len(query)])),
                     pa.array(np.concatenate([np.ones(len(x), dtype=bool), probed == near[query]])),
                     pa.array(np.concatenate([ids, ids[query]])), pa.array(np.concatenate([copies, copies[query]])),
                     pa.array(np.concatenate([off, np.zeros(len(query))])),
                     pa.array([c.tobytes() for c in codes] + [b""] * len(query), pa.binary()),
                     pa.array(exact + [exact[q] for q in query.tolist()], pa.binary())],
                    names=["list", "stored", "own", "vec_id", "copies", "off", "codes", "vector"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["list", "stored_block", "query_block"]):
            stored = group["stored"].to_numpy()
            ids, vectors_ = group["vec_id"].to_numpy(), np.frombuffer(b"".join(group["vector"].to_pylist())).reshape(len(stored), -1)
            members, queries = np.flatnonzero(stored), np.flatnonzero(~stored)
            if not len(members) or not len(queries):
                continue
            codes = np.frombuffer(b"".join(group["codes"].to_pylist()), dtype=np.uint8).reshape(len(members), -1)
            bound = task.value.table_distances(vectors_[queries], group["list"][0].as_py(), codes) - group["off"].to_numpy()[members]
            a, b = np.nonzero((bound <= reach + _SLACK) & (ids[queries][:, None] != ids[members]))
            linked = np.zeros(bound.shape, dtype=bool)
            for i in range(0, len(a), 1 << 16):
                p, q = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
                linked[p, q] = np.einsum("ij,ij->i", vectors_[queries[p]], vectors_[members[q]]) >= cosine
            copies = group["copies"].to_numpy()
            links = linked @ copies[members]
            # Members ask their own list as well, but not the list of a guest.
            guests = ~group["own"].to_numpy()[queries]
            returned = copies[queries[guests]] @ linked[guests]
            low_query, low_member = _first_reached(linked, ids[queries], ids[members])
            some, others = np.flatnonzero(links), np.flatnonzero(linked.any(axis=0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids[queries][some], ids[members][others]])),
                 pa.array(np.concatenate([links[some], returned[others]])),
                 pa.array(np.concatenate([low_query[some], low_member[others]]))], names=["vec_id", "links", "first_id"])

    rows = written(vectors.select("vec_id", "copies", "embedding").mapInArrow(
        index, "list long, stored boolean, own boolean, vec_id long, copies long, off double, codes binary, vector binary"), "inverted-lists")
    sizes = rows.groupBy("list").agg(*(
        F.greatest(F.lit(1), F.ceil(F.count_if(side) / BLOCK_ROWS)).cast("int").alias(name)
        for side, name in ((F.col("stored"), "_stored_parts"), (~F.col("stored"), "_query_parts"))))

    def block(own: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")

    dealt = rows.join(sizes, "list")
    dealt = dealt.withColumn("stored_block", F.explode(F.when(F.col("stored"), F.array(block("_stored_parts"))).otherwise(
        F.sequence(F.lit(0), F.col("_stored_parts") - 1))))
    dealt = dealt.withColumn("query_block", F.explode(F.when(~F.col("stored"), F.array(block("_query_parts"))).otherwise(
        F.sequence(F.lit(0), F.col("_query_parts") - 1)))).drop("_stored_parts", "_query_parts")
    keys = ["list", "stored_block", "query_block"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "vec_id long, links long, first_id long")
