"""Nearest neighbours by inner product through multi-index hashing.

Vectors get binary codes: the signs of their coordinates after rotations that are learnt
so that coordinates lie far from zero (iterative quantisation).  Codes are cut into
substrings of one byte, and a block of vectors is indexed by each of them.  If two codes
differ in r of all bits, then by the pigeonhole principle one of the m substrings differs in
at most r / m bits.  So the lists of near bytes hold every code within the radius.

A query's radius follows from a bound: its nearest vectors in a sample are at least as far
as the wanted ones.  Two vectors at an angle differ in a share angle / pi of the bits, give
or take chance, which a few standard deviations allow for.  Codes within the radius are
ranked by exact inner products, and the best of all blocks are the result.

Inner products also grow with length.  Vectors are therefore extended by one coordinate
that makes them equally long, which turns the largest inner product into the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from bedflow.llm.batches import sorted_groups
from bedflow.session import written

BITS = 256
# Standard deviations of the number of different bits that the radius allows for.
MARGIN = 3.0
# Most vectors and queries in a block; queries are dealt into at least QUERY_BLOCKS.
BLOCK_ROWS = 32_768
QUERY_BLOCKS = 8
_BYTES = np.arange(256, dtype=np.uint8)


def learned_rotation(points: np.ndarray, seed: int, rounds: int = 15) -> np.ndarray:
    """A rotation under which the points lie near the corners of a cube, by iterative quantisation."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(points.shape[1], points.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(points.T @ np.where(points @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


class Codes:
    """Binary codes of vectors no longer than ``longest``."""

    def __init__(self, sample: np.ndarray, longest: float):
        self.longest = longest
        points = self.extended(sample)
        size = points.shape[1]
        rotations = [learned_rotation(points, seed) for seed in range(-(-BITS // size))]
        self.planes = np.concatenate(rotations, axis=1)[:, :BITS]

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of length 1 whose angle to a query falls as the inner product grows."""
        scaled = vectors / self.longest
        return np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))])

    def encode(self, points: np.ndarray) -> np.ndarray:
        return np.packbits(points @ self.planes >= 0, axis=1)

    def encode_queries(self, queries: np.ndarray) -> np.ndarray:
        return self.encode(np.column_stack([queries, np.zeros(len(queries))]))

    def radius(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Bits in which a query's code may differ from that of a vector with at least this inner product."""
        cosines = products / (np.sqrt((queries * queries).sum(axis=1)) * self.longest)
        share = np.arccos(np.clip(cosines, -1, 1)) / np.pi
        bits = self.planes.shape[1]
        return np.ceil(bits * share + MARGIN * np.sqrt(bits * share * (1 - share)) + 1).astype(np.int64)


class Index:
    """Codes of one block, with the rows of each value of each byte."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable").T
        self.starts = [np.searchsorted(column[rows], np.arange(257)) for column, rows in zip(codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from the given one in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), dtype=bool)
        for i, (value, rows, starts) in enumerate(zip(code, self.order, self.starts)):
            # Were each byte i off by more than (radius - i) // m bits, the sum would exceed the radius.
            near = np.flatnonzero(np.bitwise_count(_BYTES ^ value) <= (radius - i) // len(code))
            if np.diff(starts)[near].sum() * 4 > len(self.codes):
                # Lists that hold much of the block save nothing over looking at each code.
                found[:] = True
                break
            for byte in near:
                found[rows[starts[byte] : starts[byte + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def best(products: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest products, largest first, ties by smaller id."""
    if len(products) > k:
        places = np.flatnonzero(products >= np.partition(products, len(products) - k)[len(products) - k])
    else:
        places = np.arange(len(products))
    return places[np.lexsort((ids[places], -products[places]))[:k]]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def nearest(embeddings: DataFrame, is_query: F.Column, k: int = 20, sample_rows: int = 5_000) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row, in double precision.

    ``embeddings`` needs ``vec_id`` (integer) and ``embedding`` (array of numbers); ``is_query`` is a
    condition on its columns.  Candidates are all rows but those with the query's vec_id.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller vec_id.  Vectors
    that are NULL, empty, zero or hold NULL or non-finite entries take no part, nor do rows without a
    vec_id or those whose vector is not of the commonest length.  A row that repeats a query is asked
    once.  Rotations are learnt on about ``sample_rows`` rows, and every row is indexed.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                             F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(rows.filter("vec_id is not null and size(embedding) > 0").filter(finite & F.exists("embedding", lambda x: x != 0)), "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("rows"), F.count_if("asks").alias("queries"), F.max(length).alias("longest")).orderBy(F.desc("rows"), F.desc("size")).first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("embedding") == sizes["size"])
    drawn = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_rows / sizes["rows"]))).toArrow()
    if not len(drawn):
        drawn = rows.limit(1).toArrow()
    sample_ids, sample = drawn["vec_id"].to_numpy(), np.array(drawn["embedding"].to_pylist())
    task = spark.sparkContext.broadcast((Codes(sample, sizes["longest"]), sample_ids, sample))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known_ids, known = task.value
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch.column("vec_id").to_numpy(), np.array(batch.column("embedding").to_pylist())
            asks = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False))
            radius = np.full(len(asks), model.planes.shape[1])
            for start in range(0, len(asks), 1000):
                some = asks[start : start + 1000]
                products = np.where(ids[some][:, None] == known_ids, -np.inf, vectors[some] @ known.T)
                if len(known) > k:
                    # Other rows of the sample, so at least k candidates reach this product.
                    lowest = np.partition(products, len(known) - k, axis=1)[:, len(known) - k]
                    reached = np.isfinite(lowest)
                    radius[start : start + 1000][reached] = model.radius(vectors[some][reached], lowest[reached])
            codes = np.concatenate([model.encode(model.extended(vectors)), model.encode_queries(vectors[asks])])
            at = np.concatenate([np.arange(len(ids)), asks])
            data = [v.tobytes() for v in vectors]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([False, True], [len(ids), len(asks)])), pa.array(ids[at]), pa.array([data[i] for i in at], pa.binary()),
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(np.concatenate([np.zeros(len(ids), dtype=np.int64), radius]))],
                names=["asks", "vec_id", "vector", "code", "radius"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["block"]):
            asks = group["asks"].to_numpy()
            ids, vectors = group["vec_id"].to_numpy(), _matrix(group["vector"])
            codes = np.frombuffer(b"".join(group["code"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
            stored, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
            index, stored_ids, stored_vectors = Index(codes[stored]), ids[stored], vectors[stored]
            for query, radius in zip(queries.tolist(), group["radius"].to_numpy()[queries].tolist()):
                near = index.within(codes[query], radius)
                near = near[stored_ids[near] != ids[query]]
                products = (stored_vectors[near] * vectors[query]).sum(axis=1)
                top = best(products, stored_ids[near], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(top), ids[query])), pa.array(stored_ids[near][top]), pa.array(products[top])],
                    names=["query_id", "vec_id", "score"])

    coded = written(rows.mapInArrow(encode, "asks boolean, vec_id long, vector binary, code binary, radius long"), "vector-codes")
    # Every block of queries meets every block of vectors.
    vector_blocks = -(-sizes["rows"] // BLOCK_ROWS)
    query_blocks = max(QUERY_BLOCKS, -(-sizes["queries"] // BLOCK_ROWS))
    spread = F.pmod(F.xxhash64("vec_id"), F.when(F.col("asks"), query_blocks).otherwise(vector_blocks)).cast("int")
    partners = F.sequence(F.lit(0), F.when(F.col("asks"), vector_blocks).otherwise(query_blocks).cast("int") - 1)
    coded = coded.filter("not asks").unionByName(coded.filter("asks").dropDuplicates(["vec_id"]))
    dealt = coded.withColumn("_own", spread).withColumn("_other", F.explode(partners)).withColumn(
        "block", F.when(F.col("asks"), F.col("_other") * query_blocks + F.col("_own")).otherwise(F.col("_own") * query_blocks + F.col("_other")).cast("int"))
    found = dealt.drop("_own", "_other").repartitionById(vector_blocks * query_blocks, F.col("block")).sortWithinPartitions("block").mapInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
