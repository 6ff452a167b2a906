"""Whitening against the eigenvectors that LAPACK finds."""

import numpy as np
import pytest

from bedflow.llm.whitening import components, usable_vectors, whitened_vectors


@pytest.mark.parametrize("variances", [
    np.geomspace(1, 1e-9, 40), np.linspace(1, 2, 64), [5.0, 5.0, 5.0, 1.0], [3.0], [1.0] * 6, [4.0, 2.0, 0.0, 0.0], np.r_[1e6, np.ones(20)]])
def test_components_are_eigenvectors(variances):
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.normal(size=(len(variances), len(variances))))[0]
    matrix = axes * variances @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, columns = components(matrix)
    scale = np.max(variances)
    assert np.allclose(found, np.sort(variances)[::-1], atol=1e-13 * scale, rtol=0)
    assert np.allclose(columns.T @ columns, np.eye(len(variances)), atol=1e-13)
    assert np.allclose(matrix @ columns, columns * found, atol=1e-13 * scale * len(variances), rtol=0)


def test_whitened_vectors_equal_a_direct_calculation(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1] @ rng.normal(size=(6, 6)) + 1000).round().astype(int)
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)] + [(900 + i, points[0].tolist(), None) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string")
    found, model, error = whitened_vectors(table, most=4)
    distinct = np.unique(points, axis=0)
    assert model.count == len(distinct) and model.sums.tolist() == distinct.sum(axis=0).tolist()
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (points - distinct.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    result = {r.vec_id: r.whitened for r in found.collect()}
    assert len(result) == len(rows) and error < 1e-10
    got = np.array([result[i] for i in range(len(points))])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert result[900] == result[0]


def test_unusable_and_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, []), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]), (7, [1.0])]
    usable = usable_vectors(spark.createDataFrame(rows, schema))
    assert [r.vec_id for r in usable.collect()] == [1, 1]
    found, model, _ = whitened_vectors(usable.selectExpr("vec_id", "cast(embedding as array<double>) as vector"))
    assert [r.whitened for r in found.collect()] == [[], []] and not len(model.variances)
    assert usable_vectors(spark.createDataFrame([], schema)).collect() == []
    found, model, _ = whitened_vectors(spark.createDataFrame([], "vector array<double>"))
    assert model is None and found.collect() == []
