"""Linked vectors against a comparison of all pairs."""

import numpy as np
import pytest

from bedflow.llm import vectors
from bedflow.llm.vectors import near_vectors


def expected(rows):
    usable = [i for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([v for i, v in rows if i in set(usable)], dtype=float)
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.array(usable)
    for _ in usable:
        label = np.minimum(label, np.where(near, label, 1 << 60).min(axis=1))
    result = {i: (0, i, True) for i, _ in rows}
    result |= {i: (int(n), int(g), bool(i == g)) for i, n, g in zip(usable, near.sum(axis=1), label)}
    return result


def invented_rows():
    """Random directions, some with close relatives, copies, chains of links, and unusable vectors."""
    rng = np.random.default_rng(3)
    rows = []
    for spread in rng.choice([0, 0.05, 0.12, 0.2], 60):
        centre = rng.normal(size=16)
        rows += [(centre + rng.normal(size=16) * spread).tolist() for _ in range(rng.integers(1, 12))]
    rows += [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows += [[x * 3 for x in rows[0]], [-x for x in rows[0]]]
    return [(int(i), rows[k]) for i, k in zip(rng.permutation(len(rows)) * 2, range(len(rows)))]


@pytest.mark.parametrize(("lists", "first", "block"), [(500, 1024, 2048), (20, 1024, 4), (10, 6, 2048)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, lists, first, block):
    monkeypatch.setattr(vectors, "FIRST_LISTS", first)
    monkeypatch.setattr(vectors, "LIST_ROWS", lists)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rows = invented_rows()
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, size int")
    exact = [(i, None if v is None else [None if e is None else float(np.float32(e)) for e in v]) for i, v in rows]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert found == expected(exact)


def test_no_usable_vector(spark):
    schema = "vec_id long, embedding array<float>"
    assert near_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, [1.0, 0.0]), (3, None)]
    assert sorted(map(tuple, near_vectors(spark.createDataFrame(rows, schema)).collect()), key=str) == [
        (3, 0, 3, True), (None, 0, None, True)]


def test_recall_with_few_probes(spark):
    """Relatives at about the threshold, around centres without structure."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(1500, 64))
    points = np.concatenate([centres, centres + 0.31 * rng.normal(size=centres.shape)])
    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors(table).collect()}
    wanted = expected(list(enumerate(points.tolist())))
    assert all(found[i] <= n for i, (n, _, _) in wanted.items())
    assert sum(found.values()) >= 0.99 * sum(n for n, _, _ in wanted.values()) > 100
