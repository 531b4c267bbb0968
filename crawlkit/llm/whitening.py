"""Whitening of embeddings by the leading components of their covariance.

The covariance is never formed. Chebyshev-filtered subspace iteration finds its largest
eigenvectors from products with a thin block of vectors, and each product is one pass of
partial sums over the stored vectors: a polynomial damps the unwanted part of the spectrum,
QR and a Rayleigh-Ritz step renew the block, until the residuals certify every component.

Vectors are first placed on an integer grid. Counts, sums and deviations are then exact, so
equal vectors are recognised and no result depends on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.text import stored
from crawlkit.workers import ship


@dataclass
class Whitening:
    """What whitens a vector on the grid: subtract ``sums / n``, then multiply by ``projection``."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    projection: np.ndarray
    trace: float
    identity_error: float


def usable(vector: Column) -> Column:
    """True for a vector with entries, all of them finite numbers."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as the rows of an integer matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _summed(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``part(x)`` over all blocks of rows; each task sends one matrix, and Spark adds them up."""
    names = [f"c{j}" for j in range(width)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(b.column(0))) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), *(pa.array(c) for c in total.T)], ["i", *names])

    parts = points.mapInArrow(partial, "i int, " + ", ".join(f"{c} double" for c in names))
    rows = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in names]).collect()
    return np.array([r[1:] for r in sorted(rows)])


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int, extra: int = 32,
                       growth: float = 1e6, tolerance: float = 1e-14, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their eigenvectors of a symmetric matrix without negative ones.

    ``product(q)`` multiplies the matrix by a block. The search ends when every residual is
    within ``tolerance`` of the largest eigenvalue, or at rounding level, where it stops falling.
    The filter's degree follows the spectrum: it lets no part grow by more than ``growth`` over
    another, which would cost the others their digits.
    """
    block = min(dimensions, wanted + extra)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((dimensions, block)))[0]
    best = np.inf
    for _ in range(rounds):
        image = product(q)
        values, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, image = q @ turn, image @ turn
        residual = np.linalg.norm(image - q * values, axis=0)[:wanted].max()
        if residual <= tolerance * values[0] or residual <= 1e-12 * values[0] and residual > best / 4:
            return values[:wanted], q[:, :wanted]
        best = min(best, residual)
        # The block's smallest value bounds what is damped: the filter maps [0, edge] to [-1, 1].
        half = max(values[-1], 1e-9 * values[0]) / 2
        ratio = half / (values[0] - half)
        scale, before, now = ratio, q, (image - half * q) * (ratio / half)
        degree = int(np.arccosh(growth) / max(np.arccosh(values[0] / half - 1), 0.8))
        for _ in range(degree - 1):
            following = 1 / (2 / ratio - scale)
            before, now = now, (product(now) - half * now) * (2 * following / half) - scale * following * before
            scale = following
        q = np.linalg.qr(now)[0]
    raise ArithmeticError(f"no {wanted} certified components after {rounds} rounds; residual {best}")


def fit(points: DataFrame, components: int) -> Whitening | None:
    """Learns a whitening from a table with one integer vector a row; None without any spread."""
    ship()
    first = points.first()
    if first is None:
        return None
    dimensions = len(first[0])
    n, *sums = points.agg(F.count(F.lit(1)), *[F.sum(F.get(points.columns[0], F.lit(j))) for j in range(dimensions)]).first()
    sums = np.array(sums, np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(q: np.ndarray) -> np.ndarray:
        return _summed(points, lambda x: (c := centred(x)).T @ (c @ q), q.shape[1]) / n

    trace = float(_summed(points, lambda x: np.array([[(centred(x) ** 2).sum()]]), 1)[0, 0]) / n
    if trace == 0:
        return None
    values, vectors = leading_eigenpairs(product, dimensions, min(components, dimensions))
    real = values > 1e-12 * trace
    values, projection = values[real], vectors[:, real] / np.sqrt(values[real])
    covariance = _summed(points, lambda x: (w := centred(x) @ projection).T @ w, len(values)) / n
    return Whitening(n, sums, values, projection, trace, float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, components: int = 16, grid: int = 64) -> DataFrame:
    """Every usable vector on the leading ``components``, one row for each of them.

    ``vectors`` has ``vec_id`` and ``embedding``. Entries are rounded down to a ``grid``-th;
    every distinct vector counts once in the fit. ``deviation`` is the squared distance from
    the mean, times the squared number of fitted vectors (null if it exceeds a 64-bit integer);
    ``explained`` is the component's share of all variance, ``identity_error`` how far the
    whitened covariance is from the identity. Vectors that are null, empty or hold a null or a
    non-finite entry give no rows, nor do vectors of another length than most. Components
    without variance are left out.
    """
    ship()
    points = vectors.filter(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * grid).cast("long")).alias("x"))
    lengths = points.groupBy(F.size("x").alias("k")).count().orderBy(F.desc("count"), "k").first()
    points = points.filter(F.size("x") == (0 if lengths is None else lengths["k"]))
    found = fit(stored(points.select("x").distinct()), components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(found.eigenvalues)
        for batch in batches:
            if batch.num_rows:
                apart = found.n * (x := _matrix(batch.column(1))) - found.sums
                deviation = (apart ** 2).sum(1)
                fits = ((found.n * x.astype(float) - found.sums) ** 2).sum(1) < 2.0 ** 63
                each = np.repeat(np.arange(batch.num_rows), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).cast(pa.int64()).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(len(each), found.n)),
                    pa.array(deviation[each], mask=~fits[each]),
                    pa.array((apart / found.n @ found.projection).ravel()),
                    pa.array(np.tile(found.eigenvalues / found.trace, batch.num_rows)),
                    pa.array(np.full(len(each), found.identity_error)),
                ], [c.split()[0] for c in schema.split(", ")])

    return points.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, decorrelated and scaled to unit variance on their 16 leading components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
