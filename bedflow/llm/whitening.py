"""Whitening of embeddings: uncorrelated components of variance 1.

Spark tasks reduce the vectors to their sums and then, centred, to their covariance.
Only these reach the driver, and their size depends on the length of a vector alone.
There the covariance is taken apart by spectral divide and conquer (Nakatsukasa and
Higham): the polar decomposition of the covariance less a shift is +1 on the
components whose variance is above the shift and -1 on the others.  So it gives a
projector on each of the two groups, and each group is split again until every
component is alone.  The polar decomposition comes from the dynamically weighted Halley
iteration (QDWH), which takes QR decompositions only.  The axes are then broadcast, and
every vector is projected on them where it lies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from bedflow.session import written

_EPS = np.finfo(np.float64).eps
# Components whose variance is below this share of the largest are rounding errors.
_FLAT = 1e-12


@dataclass
class Whitening:
    """What whitening takes from the vectors it was learnt on."""

    count: int
    sums: np.ndarray
    axes: np.ndarray  # One component per column, by falling variance.
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ self.axes / np.sqrt(self.variances)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix by the QDWH iteration."""
    n = len(a)
    x = a / np.sqrt((a * a).sum())
    low = _EPS  # A lower bound of the singular values; smaller ones take a few more rounds.
    for _ in range(60):
        gamma = np.cbrt(4 * max(0.0, 1 - low**2) / low**4)
        root = np.sqrt(1 + gamma)
        weight = root + np.sqrt(8 - 4 * gamma + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(n)]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        moved = np.abs(new - x).max()
        x, low = new, min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        if moved < 10 * _EPS * n:
            break
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the components above and below a shift; None if all variances are equal."""
    n = len(a)
    spread = a - np.trace(a) / n * np.eye(n)
    width = np.sqrt((spread * spread).sum() / n)
    if width <= _EPS * scale:
        return None
    rng = np.random.default_rng(n)
    best = None
    # The mean lies between the smallest and the largest; a shift that meets a variance exactly does not separate.
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        above = (polar_factor(spread - step * width * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(above))
        if not 0 < rank < n:
            continue
        basis = np.linalg.qr(np.concatenate([above @ rng.normal(size=(n, rank)), rng.normal(size=(n, n - rank))], axis=1))[0]
        high = np.linalg.qr(above @ basis[:, :rank])[0]
        basis = np.linalg.qr(np.concatenate([high, basis[:, rank:]], axis=1))[0]
        high, low = basis[:, :rank], basis[:, rank:]
        error = np.abs(high.T @ a @ low).max()
        if best is None or error < best[0]:
            best = error, high, low
        if error <= 10 * n * _EPS * scale:
            break
    return best and best[1:]


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances in falling order and the unit axis of each, one per column, of a symmetric matrix."""
    scale = np.sqrt((covariance * covariance).sum())
    done, waiting = [], [np.eye(len(covariance))]
    while waiting:
        basis = waiting.pop()
        part = basis.T @ covariance @ basis
        parts = _split((part + part.T) / 2, scale) if len(part) > 1 else None
        if parts is None:
            done.append(basis)
        else:
            waiting += [basis @ p for p in parts]
    axes = np.concatenate(done, axis=1)
    # One correction of first order takes out what the splits mixed.
    part = axes.T @ covariance @ axes
    variances = np.diag(part)
    gaps = variances[None, :] - variances[:, None]
    clear = np.abs(gaps) > 1e-7 * scale
    axes = np.linalg.qr(axes @ (np.eye(len(part)) + np.where(clear, part / np.where(clear, gaps, 1), 0)))[0]
    variances = np.einsum("ij,ij->j", axes, covariance @ axes)
    order = np.argsort(-variances, kind="stable")
    return variances[order], axes[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _reduced(vectors: DataFrame, column: str, function, shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum over all batches of ``function(matrix of a batch)``, an array of the given shape.

    Every task adds up its own batches, so what is shuffled does not grow with the rows of a task.
    """
    dtype = np.int64 if kind == "long" else np.float64

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype=dtype)
        for batch in batches:
            if batch.num_rows:
                total += function(_matrix(batch.column(column)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    found = vectors.select(column).mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(int(np.prod(shape)), dtype=dtype)
    total[found["cell"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(shape)


def covariance(vectors: DataFrame, column: str, count: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of all vectors with divisor ``count``; each is centred before it is multiplied."""
    mean = sums / count

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    return _reduced(vectors, column, products, (len(sums), len(sums)), "double") / count


def learn_whitening(vectors: DataFrame, column: str = "vector", most: int | None = None) -> Whitening | None:
    """Learn the ``most`` components of largest variance; all if it is None.

    ``vectors`` holds arrays of whole numbers or of doubles in ``column``, all of one length and
    without NULL.  Sums of whole numbers are exact.  Each row counts, so leave copies out if they
    shouldn't weigh more.  Components without variance are left out.  None if there are no rows.
    """
    first = vectors.select(column).first()
    if first is None:
        return None
    kind = "long" if vectors.schema[column].dataType.elementType.typeName() in ("long", "integer", "short", "byte") else "double"
    found = _reduced(vectors, column, lambda x: np.append(x.sum(axis=0), len(x)), (len(first[0]) + 1,), kind)
    count, sums = int(found[-1]), found[:-1]
    matrix = covariance(vectors, column, count, sums)
    variances, axes = components(matrix)
    kept = slice(0, min(most or len(sums), int((variances > _FLAT * max(variances[0], 0)).sum())))
    return Whitening(count, sums, axes[:, kept], variances[kept], float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """Add ``whitened``, the vector's place on each component; a column of this name is replaced."""
    vectors = vectors.drop("whitened")
    names = vectors.columns
    task = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = task.value.apply(_matrix(batch.column(column)))
            offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))], names=[*names, "whitened"])

    return vectors.mapInArrow(run, StructType(list(vectors.schema)).add("whitened", ArrayType(DoubleType())))


def usable_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector holds finite numbers only and has the commonest length (of equally common ones, the longest).

    NULL and empty vectors, and those with NULL or non-finite entries, are left out.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    rows = embeddings.filter(F.size(column) > 0).filter(finite)
    lengths = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.filter(F.size(column) == lengths["size"]) if lengths else rows


def whitened_vectors(vectors: DataFrame, most: int = 16) -> tuple[DataFrame, Whitening | None, float]:
    """Whiten the column ``vector`` by what its different values have in common.

    Returns the rows with ``whitened`` added, the model, and the largest difference between the
    covariance of the whitened different vectors and the identity.  See ``learn_whitening``
    for what the vectors must hold, and ``usable_vectors`` for rows that do not.  If all vectors
    are equal there is no component and ``whitened`` is empty; without any vector the model is None.
    """
    distinct = written(vectors.select("vector").distinct(), "different-vectors")
    model = learn_whitening(distinct, most=most)
    if model is None or not len(model.variances):
        return vectors.withColumn("whitened", F.array().cast("array<double>")), model, 0.0
    checked = whiten(distinct, model).select("whitened")
    size = len(model.variances)
    sums = _reduced(checked, "whitened", lambda x: x.sum(axis=0), (size,), "double")
    error = float(np.abs(covariance(checked, "whitened", model.count, sums) - np.eye(size)).max())
    return whiten(vectors, model), model, error
