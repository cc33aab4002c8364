"""Whitening of vectors along the principal components of their covariance.

The components come from contour integration.  The covariance, shifted to
points on a circle in the complex plane, is solved for a block of vectors; the
weighted sum of the solutions is a projection onto the eigenvectors whose
eigenvalues lie inside the circle.  The Rayleigh-Ritz method takes them out of
the projected block.  Counting the negative pivots of the shifted covariance
tells how many eigenvalues an interval holds, which cuts the spectrum into small
intervals and proves that none is missed.

Spark sums up the covariance and projects the rows; the driver sees matrices of
the vectors' dimension only.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.vectors import is_finite

# Eigenvalues of one interval, points on half a circle, and repetitions before
# the block is enlarged.
INTERVAL = 12
POINTS = 8
SWEEPS = 5
# Smaller eigenvalues, as a share of the largest possible, are rounding errors.
NOTHING = 1e-13


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``: as many
    as the negative pivots of its elimination after the shift."""
    rest, below = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        one = int(np.diag(size).argmax())
        pair = np.unravel_index(np.tril(size, -1).argmax(), size.shape)
        if size[one, one] >= 0.64 * size[pair]:
            if not size[one, one]:
                break
            pivot = [one]
            below += int(rest[one, one] < 0)
        else:
            # So small a diagonal means one eigenvalue of either sign.
            pivot = list(pair)
            below += 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return below


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` and their unit
    eigenvectors, as columns.  Many eigenvalues just outside the circle need a
    larger block; one of full size always holds the result."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    around = np.exp(-0.5j * np.pi * (nodes - 1))
    shifted = (centre + radius * around)[:, None, None] * np.eye(size) - matrix
    start = np.random.default_rng(0).normal(size=(size, size))
    width = count + count // 2 + 4
    block = start[:, :width]
    enough = 8 * np.finfo(float).eps * np.linalg.norm(matrix)
    for sweep in itertools.count(1):
        solved = np.linalg.solve(shifted, np.broadcast_to(block, (POINTS, *block.shape)).astype(complex))
        projected = np.einsum("p,pij->ij", weights * radius * around, solved).real
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turned
        inside = np.sort(np.argsort(np.abs(values - centre), kind="stable")[:count])
        left = matrix @ block[:, inside] - block[:, inside] * values[inside]
        if np.linalg.norm(left, axis=0).max() <= enough or width >= size and sweep > SWEEPS:
            break
        if sweep % SWEEPS == 0:
            block = np.hstack([block, start[:, width : 2 * width]])
            width *= 2
    return values[inside], block[:, inside]


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` eigenvalues above zero, falling, and their eigenvectors
    as columns, each with its largest entry positive."""
    top = np.abs(covariance).sum(axis=1).max(initial=0) * 1.01
    values, vectors = [np.zeros(0)], [np.zeros((len(covariance), 0))]
    lowest = top * NOTHING
    waiting = [(lowest, top, count_below(covariance, lowest), len(covariance))] if top else []
    while waiting and sum(map(len, values)) < count:
        low, high, below_low, below_high = waiting.pop()
        held = below_high - below_low
        if held > INTERVAL and high - low > 1e-9 * top:
            middle = (low + high) / 2
            below = count_below(covariance, middle)
            waiting += [(low, middle, below_low, below), (middle, high, below, below_high)]
        elif held:
            found = eigenpairs_between(covariance, low, high, held)
            values.append(found[0][::-1])
            vectors.append(found[1][:, ::-1])
    values, vectors = np.concatenate(values)[:count], np.hstack(vectors)[:, :count]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]) if len(values) else 1
    return values, vectors * signs


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], number: str) -> np.ndarray:
    """The sum of ``part(vectors)`` over all rows, first within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch)) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            cells = [pa.array(np.arange(total.size), pa.int64()), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(cells, names=["cell", "value"])

    cells = rows.select("vector").mapInArrow(run, f"cell bigint, value {number}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toArrow().column("value").to_numpy()


def _products(points: np.ndarray) -> np.ndarray:
    """Sums of all products of two columns, a column of ones included."""
    points = np.hstack([points, np.ones((len(points), 1))])
    return points.T @ points


def _covariance(sums: np.ndarray) -> np.ndarray:
    sums = sums.reshape(int(np.sqrt(len(sums))), -1).astype(float)
    mean = sums[-1, :-1] / sums[-1, -1]
    return sums[:-1, :-1] / sums[-1, -1] - np.outer(mean, mean)


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector is given and holds
    neither nulls nor infinite or undefined numbers."""
    return table.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")).where(is_finite("vector"))


def whitened(rows: DataFrame, components: int = 32) -> DataFrame:
    """Per row and component: ``id``, ``component`` (from 1, by falling
    eigenvalue), ``n`` (rows), ``deviation``, ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``, the largest
    difference between the covariance of the result and the identity.

    ``rows`` come from :func:`usable_vectors` and hold whole numbers (bigint),
    whose sums are exact, or doubles.  ``deviation`` is n squared times the squared
    distance from the mean, null where it exceeds 64 bits.  Only vectors of the
    most frequent length take part.  Directions without variance have no
    component, so equal vectors, and no rows, give an empty result."""
    number = rows.schema["vector"].dataType.elementType.simpleString()
    schema = f"id {rows.schema['id'].dataType.simpleString()}, component int, n bigint, deviation {number}, whitened double, explained double, identity_error double"
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return rows.sparkSession.createDataFrame([], schema)
    rows, n = rows.where(F.size("vector") == length["length"]), length["count"]
    sums = _total(rows, lambda x: x.sum(axis=0), number)
    exact = number == "bigint"
    # Products of whole numbers near the mean are exact, in whatever order tasks add them up.
    origin = np.round(sums / n).astype(np.int64) if exact else sums / n

    def near(x: np.ndarray) -> np.ndarray:
        products = _products((x - origin).astype(float))
        return products.astype(np.int64) if exact else products

    covariance = _covariance(_total(rows, near, number))
    values, vectors = leading_components(covariance, components)
    scaled, explained = vectors / np.sqrt(values), values / np.trace(covariance)

    def project(x: np.ndarray) -> np.ndarray:
        return ((n * x - sums) / n if exact else x - sums / n) @ scaled

    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)
    error = float(np.abs(_covariance(_total(rows, lambda x: _products(project(x)), "double")) - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch)
            away = n * x - sums
            deviation = (away * away).sum(axis=1)
            too_far = (away.astype(float) ** 2).sum(axis=1) >= 2.0**63 if exact else np.zeros(len(x), bool)
            columns = [
                batch.column("id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, n, np.int64)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(too_far, k)),
                pa.array(project(x).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
