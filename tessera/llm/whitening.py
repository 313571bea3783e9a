"""Whitening of integer vectors with components found by spectral divide and conquer.

Spark adds up the covariance; only sums of the vectors' width reach the driver. There the covariance, shifted by the mean of
its eigenvalues, is split by its polar factor: QDWH iterations (Halley steps with dynamic weights) drive all
eigenvalues to one or minus one, which gives the projector onto the larger ones. Both invariant subspaces are split
again until single components are left; parts that hold only components past the wanted ones are not split.
The components go to the tasks as one small matrix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import with_columns_of

_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix; eigenvalues keep their signs and become one in size."""
    size, low = len(matrix), _EPS
    x = matrix / np.linalg.norm(matrix)
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if moved <= _EPS ** (1 / 3) and 1 - low <= 10 * _EPS:
            break
    return x


def split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the subspaces of larger and of smaller eigenvalues; None where all are equal up to rounding.

    The shift starts at the mean and moves on if an eigenvalue lies too near to it to be told apart.
    """
    size, mean = len(matrix), np.trace(matrix) / len(matrix)
    centred = matrix - mean * np.eye(size)
    spread, best = np.linalg.norm(centred), None
    if spread <= 4 * size * _EPS * np.linalg.norm(matrix):
        return None
    for by in (0, 0.03, -0.03, 0.11, -0.11, 0.29, -0.29):
        projector = (polar_factor(centred - by * spread / np.sqrt(size) * np.eye(size)) + np.eye(size)) / 2
        rank = int(round(np.trace(projector)))
        if not 0 < rank < size:
            continue
        basis, _ = np.linalg.qr(projector @ np.random.default_rng(3).normal(size=(size, rank)))
        basis, _ = np.linalg.qr(np.hstack([projector @ basis, np.eye(size)]))
        high, low = basis[:, :rank], basis[:, rank:size]
        left = np.linalg.norm(low.T @ matrix @ high)
        if best is None or left < best[0]:
            best = (left, high, low)
        if left <= 10 * size * _EPS * spread:
            break
    return best and best[1:]


def eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    parts = split(matrix) if size > 1 else None
    if parts is None:
        return np.diag(matrix)[:wanted].copy(), np.eye(size)[:, :wanted]
    values, vectors = np.zeros(0), np.zeros((size, 0))
    for basis in parts:
        if len(values) < wanted:
            inner = basis.T @ matrix @ basis
            own, turned = eigenvectors((inner + inner.T) / 2, wanted - len(values))
            values, vectors = np.append(values, own), np.hstack([vectors, basis @ turned])
    return values, vectors


def finite(vector: str) -> Column:
    """Whether a vector is not null and holds neither null nor non-finite entries."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred_products(rows: DataFrame, vector: str, centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Sum of the outer products of ``(x - centre) @ turn`` over all rows, added up by Spark cell by cell."""
    width = turn.shape[1]

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            turned = (_matrix(batch.column(0)) - centre) @ turn
            total += turned.T @ turned
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(total.ravel())], names=["cell", "total"])

    cells = rows.select(vector).mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    found = np.zeros(width**2)
    for cell, total in cells:
        found[cell] = total
    return found.reshape(width, width)


def whiten(rows: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Whitened components of integer vectors: ``(key, component, n, deviation, whitened, explained, identity_error)``.

    One row for each input row and component, numbered from 1 by falling eigenvalue of the covariance (divisor n) of all
    rows. ``deviation`` is the exact sum of ``(n x - S)**2`` over the dimensions, S being the sum of all vectors, or
    null where it exceeds a long. ``whitened`` has mean 0 and variance 1; ``explained`` is the component's share of all variance,
    and ``identity_error`` the largest distance of the whitened covariance from the identity. Components without variance, as in a
    table of equal vectors, have null in these three. Vectors must have one length and hold no null; repeated rows count each time,
    and rows with null for a vector have no result.
    """
    rows = rows.select(F.col(key), F.col(vector).cast("array<long>").alias("vector")).where("vector IS NOT NULL")
    sums = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("s")).orderBy("at").collect()
    n, total = (sums[0]["n"], [int(r["s"]) for r in sums]) if sums else (0, [])
    centre = np.array([s / n for s in total])
    shown, whitener, explained, error = 0, np.zeros((len(total), 0)), [], None
    if n:
        covariance = _centred_products(rows, "vector", centre, np.eye(len(total))) / n
        values, vectors = eigenvectors(covariance, components)
        shown, varied = len(values), values > 1e-12 * max(np.trace(covariance), 1e-300)
        whitener = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1)), np.nan)
        explained = [float(v / np.trace(covariance)) if good else None for v, good in zip(values, varied)]
        if varied.any():
            error = float(np.abs(_centred_products(rows, "vector", centre, whitener[:, varied]) / n - np.eye(varied.sum())).max())
    schema = with_columns_of(rows, key, "component int, n long, deviation long, whitened double, explained double, identity_error double")

    def deviations(x: np.ndarray) -> list[int | None]:
        apart = x * n - np.array(total, np.int64)
        if np.abs(apart).max(initial=0) < (2**62 / len(total)) ** 0.5:
            return (apart**2).sum(axis=1).tolist()
        return [d if (d := sum(v * v for v in row)) < 2**63 else None for row in apart.tolist()]

    def project(batches):
        for batch in batches:
            x = _matrix(batch.column(1))
            found = (x - centre) @ whitener
            place = np.repeat(np.arange(len(x)), shown)
            component = np.tile(np.arange(shown), len(x))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(place)), pa.array(component + 1, pa.int32()), pa.array(np.full(len(place), n)),
                pa.array(deviations(x), pa.int64()).take(pa.array(place)), pa.array(found.ravel(), from_pandas=True), pa.array(explained, pa.float64()).take(pa.array(component)),
                pa.array([error if e is not None else None for e in explained], pa.float64()).take(pa.array(component))], names=schema.names)

    return rows.mapInArrow(project, schema)
