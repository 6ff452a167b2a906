"""Nearest neighbours against a comparison with all rows."""

import numpy as np
from pyspark.sql import functions as F

from bedflow.llm import hashsearch
from bedflow.llm.hashsearch import Index, nearest


def test_lists_hold_every_code_within_the_radius():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 256, size=(40, 32), dtype=np.uint8)
    flips = np.packbits(rng.random((2000, 256)) < rng.choice([0.001, 0.02, 0.2], 2000)[:, None], axis=1)
    codes = centres[rng.integers(0, 40, 2000)] ^ flips
    index = Index(codes)
    for radius in (0, 1, 5, 31, 32, 70, 256):
        for code in codes[:20]:
            apart = np.bitwise_count(codes ^ code).sum(axis=1)
            assert index.within(code, radius).tolist() == np.flatnonzero(apart <= radius).tolist()


def expected(rows, k):
    usable = [(i, np.array(v, dtype=float)) for i, v in rows if i is not None and v and len(v) == 12 and None not in v and np.isfinite(v).all() and any(v)]
    for q, x in usable:
        if q % 5 == 0:
            others = sorted((-float((x * y).sum()), i) for i, y in usable if i != q)[:k]
            yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(others, 1))


def test_neighbours_equal_those_of_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Groups of near relatives, copies and vectors of very different length.
    rows = []
    for spread in rng.choice([0.0, 0.05, 0.3], 40):
        centre = rng.normal(size=12) * rng.choice([0.1, 1, 20])
        rows += [(centre + spread * rng.normal(size=12)).tolist() for _ in range(rng.integers(1, 15))]
    rows += [None, [], [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [float("-inf")] + [1.0] * 11, [1.0, 2.0]]
    rows = [(int(i), v) for i, v in zip(rng.permutation(len(rows)), rows)] + [(None, [1.0] * 12)]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    monkeypatch.setattr(hashsearch, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hashsearch, "MARGIN", 20.0)
    found = sorted(map(tuple, nearest(table, F.col("vec_id") % 5 == 0, k=7, sample_rows=100).collect()))
    assert [r[:3] for r in found] == [r[:3] for r in sorted(expected(rows, 7))]
    assert np.allclose([r[3] for r in found], [r[3] for r in sorted(expected(rows, 7))])


def test_recall_on_directions_without_structure(spark):
    points = np.random.default_rng(6).normal(size=(3000, 48))
    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest(table, F.col("vec_id") % 20 == 0, k=10, sample_rows=500).collect()}
    wanted = {(q, i) for q in range(0, 3000, 20) for i in np.argsort(-(points @ points[q] - 1e9 * (np.arange(3000) == q)))[:10].tolist()}
    assert len(found) == len(wanted) and len(found & wanted) >= 0.98 * len(wanted)


def test_few_or_no_rows(spark):
    schema = "vec_id long, embedding array<double>"
    assert nearest(spark.createDataFrame([], schema), F.col("vec_id") == 1).collect() == []
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (4, [-1.0, 0.0])]
    found = nearest(spark.createDataFrame(rows, schema), F.col("vec_id") == 2, k=5).collect()
    assert [tuple(r) for r in found] == [(2, 1, 1, 1.0), (2, 2, 4, -1.0)]
    assert nearest(spark.createDataFrame(rows[:1], schema), F.col("vec_id") == 1).collect() == []
