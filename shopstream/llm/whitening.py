"""Whitening of embeddings by the leading eigenvectors of their covariance.

The eigenvectors come from the Jacobi-Davidson method. The covariance is never formed:
the vectors stay where they are, and each step only asks for the product of the covariance
with a block of directions, which tasks sum up over centred vectors. The driver holds a few
blocks of as many numbers as a vector has, never a vector of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.landed import table_path

#: Entries become whole numbers: this many steps to one, above this offset.
STEPS, OFFSET = 64, 1_000_000

#: Largest entry whose whole number is exact.
LARGEST_ENTRY = 2.0**45

#: Vectors centred and multiplied at once.
ROWS = 4096

_PARTS = "dimension int, sums array<double>"
_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Moments:
    """Number of vectors, and the exact sum of each dimension's whole numbers."""

    n: int
    sums: tuple[int, ...]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / n: whole numbers are taken apart first, so that nothing is lost to rounding."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole) - rest

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n * x - sums)^2 for each row, exactly; null where it exceeds a long."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n for s in self.sums], dtype=object)
        furthest = int(np.abs(x - whole).max(initial=0)) + 1
        if (furthest * self.n) ** 2 * x.shape[1] < 1 << 63:
            return (((x - whole) * self.n - rest.astype(np.int64)) ** 2).sum(axis=1).tolist()
        exact = (((x - whole).astype(object) * self.n - rest) ** 2).sum(axis=1)
        return [int(d) if d < 1 << 63 else None for d in exact]


def whole_numbers(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Rows of floor(STEPS * entry) + OFFSET of a column of equally long vectors."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * entries).astype(np.int64).reshape(-1, dimensions) + OFFSET


def filled_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors without null or non-finite entries.

    Left out are also empty vectors, those of another length than most (the longer on a
    tie), and those with an entry above LARGEST_ENTRY, whose whole number would be inexact.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = vectors.where(f"size(embedding) > 0 and forall(embedding, c -> c is not null and abs(c) <= {LARGEST_ENTRY}D)")
    most = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size("embedding") == (most["size"] if most else 0))


def moments(vectors: DataFrame) -> Moments:
    """Exact moments of `filled_vectors`."""
    x = F.floor(F.col("entry") * STEPS).cast("decimal(38,0)") + OFFSET
    entries = vectors.select(F.posexplode("embedding").alias("dimension", "entry"))
    rows = entries.groupBy("dimension").agg(F.count("*").alias("n"), F.sum(x).alias("sum")).orderBy("dimension").collect()
    return Moments(rows[0]["n"] if rows else 0, tuple(int(row["sum"]) for row in rows))


def centred_products(vectors: DataFrame, fitted: Moments) -> Product:
    """The covariance (divisor n) times a block of column vectors, as a pass over `vectors`."""
    dimensions = len(fitted.sums)

    def product(block: np.ndarray) -> np.ndarray:
        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                for first in range(0, batch.num_rows, ROWS):
                    rows = fitted.centred(whole_numbers(batch.column(0).slice(first, ROWS), dimensions))
                    total += rows.T @ (rows @ block)
            yield pa.RecordBatch.from_pydict({"dimension": pa.array(range(dimensions), pa.int32()), "sums": pa.array(total.tolist(), pa.list_(pa.float64()))})

        columns = [F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(block.shape[1])]
        summed = vectors.select("embedding").mapInArrow(parts, _PARTS).groupBy("dimension").agg(*columns).orderBy("dimension").collect()
        return np.array([row[1:] for row in summed]) / fitted.n

    return product


def leading_eigenpairs(product: Product, dimensions: int, wanted: int, inner_steps: int = 8, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix given by its product.

    Jacobi-Davidson on a block: the Ritz pairs of the subspace whose residual is down to
    rounding are locked; for each other pair MINRES solves the correction equation, all of
    them in step, so that one product serves all; the corrections widen the subspace, which
    is cut back to its best directions when it gets large. It ends when all are locked, or
    when the subspace is the whole space, where Ritz pairs are the eigenpairs.
    """
    wanted = min(wanted, dimensions)
    most = min(dimensions, 4 * wanted + 8)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, min(dimensions, wanted + 8))))[0]
    image = product(basis)
    while True:
        projected = basis.T @ image
        values, turns = np.linalg.eigh((projected + projected.T) / 2)
        order = np.argsort(-values)
        values, turns = values[order], turns[:, order]
        ritz, ritz_image = basis @ turns, image @ turns
        residuals = ritz_image[:, :wanted] - ritz[:, :wanted] * values[:wanted]
        scale = max(abs(values[0]), np.finfo(float).tiny)
        open_pairs = np.flatnonzero(np.linalg.norm(residuals, axis=0) > 16 * dimensions**0.5 * np.finfo(float).eps * scale)
        if not len(open_pairs) or basis.shape[1] == dimensions:
            return values[:wanted], ritz[:, :wanted]
        if basis.shape[1] + len(open_pairs) > most and most < dimensions:
            kept = wanted + 8
            basis, image = ritz[:, :kept], ritz_image[:, :kept]
        corrections = _corrections(product, ritz[:, :wanted], values[open_pairs], residuals[:, open_pairs], inner_steps)
        added = _orthonormal(corrections, basis)[:, : dimensions - basis.shape[1]]
        if not added.shape[1]:
            return values[:wanted], ritz[:, :wanted]
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])


def _orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal directions that `block` adds to `basis`; those lost in rounding are left out."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > 1e-10]
    return block


def _corrections(product: Product, found: np.ndarray, values: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """MINRES on (I - QQ')(A - value I)(I - QQ') t = -residual for each column, Q = `found`.

    Columns share nothing but the product of A with all their Lanczos vectors.
    """

    def project(block: np.ndarray) -> np.ndarray:
        return block - found @ (found.T @ block)

    tiny = np.finfo(float).tiny
    vector = project(-residuals)
    size = np.linalg.norm(vector, axis=0)
    vector = vector / np.maximum(size, tiny)
    earlier = np.zeros_like(vector)
    solution = np.zeros_like(vector)
    directions = [np.zeros_like(vector), np.zeros_like(vector)]
    beta = np.zeros(len(values))
    cosines, sines = [np.ones(len(values))] * 2, [np.zeros(len(values))] * 2
    for _ in range(steps):
        image = project(product(vector) - vector * values)
        alpha = (vector * image).sum(axis=0)
        following = image - vector * alpha - earlier * beta
        next_beta = np.linalg.norm(following, axis=0)
        # the new column of the tridiagonal matrix, turned by the last two rotations
        far, near = sines[0] * beta, cosines[0] * beta
        near, pivot = cosines[1] * near + sines[1] * alpha, -sines[1] * near + cosines[1] * alpha
        radius = np.maximum(np.hypot(pivot, next_beta), tiny)
        cosine, sine = pivot / radius, next_beta / radius
        direction = (vector - directions[0] * far - directions[1] * near) / radius
        solution = solution + direction * (cosine * size)
        size = -sine * size
        directions = [directions[1], direction]
        cosines, sines = [cosines[1], cosine], [sines[1], sine]
        earlier, vector, beta = vector, following / np.maximum(next_beta, tiny), next_beta
    return project(solution)


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """Coordinates of each vector (vec_id, embedding) on the leading components, scaled to unit variance.

    Entries are first turned into whole numbers, floor(64 * entry) + 1,000,000, so that sums
    over the table are exact. Returns one row for each vector and component, numbered from 1
    by falling eigenvalue: vec_id, component, n (number of vectors), deviation (sum over
    dimensions of (n * x - sum)^2, null beyond a long), whitened, explained (the component's
    share of all variance) and identity_error (largest entry by which the covariance of all
    whitened values differs from the identity).

    `filled_vectors` says which vectors are left out; zero vectors and repeated rows take
    part. There are as many components as the vectors span, so none for a table of equal
    vectors or without any. Each product reads the table again: give it a stored table.
    """
    vectors = filled_vectors(embeddings)
    fitted = moments(vectors)
    dimensions = len(fitted.sums)
    nothing = embeddings.sparkSession.createDataFrame([], _WHITENED)
    if not fitted.n:
        return nothing
    product = centred_products(vectors, fitted)
    values, axes = leading_eigenpairs(product, dimensions, components)
    spanned = values > 1e-12 * max(values[0], 1e-12)
    values, axes = values[spanned], axes[:, spanned]
    if not len(values):
        return nothing
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    explained = values / _total_variance(vectors, fitted)
    count = len(values)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                x = whole_numbers(part.column(1), dimensions)
                size = len(x)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part.column(0).take(pa.array(np.repeat(np.arange(size), count))),
                    "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                    "n": pa.array(np.full(size * count, fitted.n)),
                    "deviation": pa.array(fitted.deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(size), count))),
                    "whitened": pa.array((fitted.centred(x) @ scaled).ravel()),
                    "explained": pa.array(np.tile(explained, size)),
                    "identity_error": pa.array(np.full(size * count, error)),
                })

    return vectors.mapInArrow(rows, _WHITENED)


def _total_variance(vectors: DataFrame, fitted: Moments) -> float:
    """Sum of the variances of all dimensions."""
    centres = F.array(*[F.lit(float(s // fitted.n)) for s in fitted.sums])
    rests = F.array(*[F.lit(s % fitted.n / fitted.n) for s in fitted.sums])
    entries = vectors.select(F.posexplode("embedding").alias("dimension", "entry"))
    centred = F.floor(F.col("entry") * STEPS) + OFFSET - F.get(centres, F.col("dimension")) - F.get(rests, F.col("dimension"))
    return entries.agg(F.sum(centred * centred)).first()[0] / fitted.n


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embedding table on its 32 leading components, each scaled to unit variance."""
    return whiten(spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding"))
