"""Whitening of embedding vectors: principal components scaled to unit variance.

Vectors are turned into whole numbers, so that counts, sums and deviations are exact.  Spark
gathers the covariance of all vectors in two passes: first the sums, then the products of
centred vectors.  The covariance has one row and column for each dimension, whatever the number of vectors.

Its eigenvectors come from contour integration.  Counting negative pivots of the shifted matrix
(its inertia) tells how many eigenvalues lie below any point; with these counts the axis is cut, at wide
gaps, into intervals that hold few eigenvalues.  For each interval, a quadrature of complex shifted
solves along a circle around it projects random vectors onto the wanted subspace, and a Rayleigh-Ritz step
extracts the eigenvectors.  An interval is done when it has exactly as many of them as the inertia counts say.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table_path

SCALE, SHIFT = 64, 1_000_000
#: Entries must stay below this size once scaled; larger ones would not be exact as doubles.
LARGEST = 2.0**40
COMPONENTS = 32
#: Eigenvalues in one interval, unless they are too close to be told apart.
IN_INTERVAL = 12
NODES = 8
#: Eigenvalues below this part of the largest one are rounding errors.
RELATIVE_ZERO = 1e-13


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            rest = a[k + 1:, k + 1:]
            p = rest @ v * (2 / size)
            p -= v * (p @ v / size)
            rest -= np.outer(v, p) + np.outer(p, v)
            a[k + 1:, k] -= v * (2 * (v @ a[k + 1:, k]) / size)
            a[k, k + 1:] = a[k + 1:, k]
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are below each point: the negative pivots of the shifted matrix."""
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), 1e-300)
    count, pivot = np.zeros(len(points), int), np.ones(len(points))
    for i, d in enumerate(diagonal):
        pivot = d - points - (beside[i - 1] ** 2 / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def _cuts(diagonal: np.ndarray, beside: np.ndarray, wanted: int, top: float) -> np.ndarray:
    """Falling points between eigenvalues; the intervals between them hold at least the ``wanted`` largest."""
    n = len(diagonal)
    low, high = np.full(n, -top), np.full(n, 2 * top)
    for _ in range(48):
        middle = (low + high) / 2
        above = eigenvalues_below(diagonal, beside, middle) > np.arange(n)
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    near = ((low + high) / 2)[::-1]  # falling
    gaps = np.append(near[:-1] - near[1:], top)
    cuts, done = [2 * top], 0
    while done < min(wanted, n):
        ends = np.arange(done, min(n, done + IN_INTERVAL))
        end = ends[np.argmax(gaps[ends])]
        while gaps[end] < 1e-9 * top:  # a cluster of equal eigenvalues stays whole
            end += 1
        cuts.append(near[end] - gaps[end] / 2)
        done = end + 1
    return np.array(cuts)


def _project(matrix: np.ndarray, low: float, high: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` eigenpairs of ``matrix`` with eigenvalues between ``low`` and ``high``."""
    size, random = len(matrix), np.random.default_rng(n)
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    around = np.exp(1j * np.pi / 2 * (angles + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    width = min(size, n + n // 2 + 4)
    scale = np.abs(matrix).max()
    for _ in range(4):
        basis, best = random.standard_normal((size, width)), np.inf
        for _ in range(40):
            summed = np.zeros((size, width))
            for point, weight in zip(around, weights):
                solved = np.linalg.solve((centre + radius * point) * np.eye(size) - matrix, basis.astype(complex))
                summed += weight / 2 * (radius * point * solved).real
            basis = np.linalg.qr(summed)[0]
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ turned
            inside = (values > low) & (values < high)
            off = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0) / scale
            if inside.sum() == n and (off < 1e-15 or (off < 1e-11 and off > best / 2)):
                return values[inside], basis[:, inside]
            best = min(best, off) if inside.sum() == n else np.inf
        width = min(size, 2 * width)
    raise ArithmeticError(f"found {inside.sum()} of {n} eigenvalues between {low} and {high}")


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Fewer come back if the others are zero.  Each vector's entry of largest size is positive.
    """
    top = np.abs(matrix).sum(axis=1).max(initial=0)
    if not top > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside = _tridiagonal(matrix)
    cuts = _cuts(diagonal, beside, wanted, top)
    below = eigenvalues_below(diagonal, beside, cuts)
    found = [_project(matrix, low, high, n) for high, low, n in zip(cuts[:-1], cuts[1:], below[:-1] - below[1:])]
    # A last Rayleigh-Ritz step makes the vectors of different intervals exactly orthogonal.
    basis = np.linalg.qr(np.hstack([v for _, v in found]))[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    vectors = basis @ turned
    order = np.argsort(-values, kind="stable")[:wanted]
    order = order[values[order] > RELATIVE_ZERO * len(matrix) * values.max()]
    vectors = vectors[:, order]
    return values[order], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * entries).astype(np.int64).reshape(len(column), width) + SHIFT


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all batches of the array that ``part`` makes from each; whole numbers (``kind`` long) add up exactly."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_whole(batch.column("vector"), width)) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.record_batch({"at": pa.array(np.arange(total.size)), "part": pa.array(total.ravel())})

    parts = vectors.mapInArrow(add, f"at long, part {kind}")
    exact = F.col("part").cast("decimal(38,0)") if kind == "long" else F.col("part")
    # As many rows come back as the sum has entries.
    return [r["total"] for r in parts.groupBy("at").agg(F.sum(exact).alias("total")).orderBy("at").collect()]


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error for each vector and component.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Vectors that are null or hold null, non-finite or enormous
    entries take no part, nor do those of another length than most.  All other rows count, repeated ones and
    all-zero vectors too.  ``deviation`` is the squared distance from the mean times n squared, null where it
    exceeds a long.  Components without variance are left out, so equal vectors give no rows.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(F.forall("vector", usable) & (F.size("vector") > 0))
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    n, width = lengths["count"], lengths["width"]
    rows = rows.where(F.size("vector") == width)

    total = [int(s) for s in _summed(rows, width, lambda x: x.sum(axis=0), "long")]
    mean, left = np.array([s // n for s in total]), np.array([s % n for s in total])

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - mean) - left / n
        return centred.T @ centred

    covariance = np.reshape(_summed(rows, width, products, "double"), (width, width)) / n
    values, axes = largest_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = ((x - mean) - left / n) @ scaled
        return white.T @ white

    k = len(values)
    error = float(np.abs(np.reshape(_summed(rows, width, whitened_products, "double"), (k, k)) / n - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _whole(batch.column("vector"), width) - mean
            fits = ((n * away.astype(float) - left) ** 2).sum(axis=1) < 2.0**62
            deviation = np.zeros(len(away), np.int64)
            deviation[fits] = ((n * away[fits] - left) ** 2).sum(axis=1)
            of_row = lambda x: np.repeat(x, k)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(of_row(np.arange(len(away))))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(away))), "n": pa.array(np.full(k * len(away), n)),
                "deviation": pa.array(of_row(deviation), mask=~of_row(fits)), "whitened": pa.array(((away - left / n) @ scaled).ravel()),
                "explained": pa.array(np.tile(explained, len(away))), "identity_error": pa.array(np.full(k * len(away), error))})

    return rows.mapInArrow(whiten, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their 32 strongest components, each scaled to variance 1."""
    return whitened(spark.read.parquet(table_path(tables_dir, "embeddings")))
