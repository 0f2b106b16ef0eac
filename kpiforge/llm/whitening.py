"""Whitening of embeddings: uncorrelated components of equal spread.

The covariance is summed over all tasks.  Its eigenvectors come from spectral
divide-and-conquer: the polar factor of the covariance, shifted by its mean eigenvalue, is 1 on
the eigenvectors above the shift and -1 on those below.  That splits the space in two, and each part
is split again until single components are left.  The polar factor is found by
dynamically weighted Halley steps, which need QR factorisations only.

Matrices have one row and column for each dimension, whatever the number of embeddings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.storage import written

#: Steps in a unit of the grid that entries are rounded down to.
GRID = 64
#: Eigenvalues closer than this, against the largest, are taken as equal.
SAME = 1e-13
MOST_STEPS = 12


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by QR-based dynamically weighted Halley steps."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = 1e-16  # a bound below the smallest singular value; the steps adapt to it
    for _ in range(MOST_STEPS):
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        first = np.sqrt(1 + d)
        alpha = first + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * first)) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(size)]))
        after = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:size] @ q[size:].T
        after = (after + after.T) / 2
        low = min(1.0, low * (alpha + beta * low ** 2) / (1 + gamma * low ** 2))
        moved, x = np.linalg.norm(after - x), after
        if moved < 1e-10 and low > 1 - 1e-10:
            break
    return x


def split(a: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the eigenvectors above a shift, and their number.

    None if all eigenvalues are equal.
    """
    size, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(size))
    # A shift that meets an eigenvalue doesn't split; the next one lies beside it.
    for aside in (0, 0.013, -0.017, 0.0031, -0.0037, 0.00071, -0.00083):
        factor = polar_factor(a - (middle + aside * spread / np.sqrt(size)) * np.eye(size))
        above = round((size + np.trace(factor)) / 2)
        if 0 < above < size and np.linalg.norm(factor @ factor - np.eye(size)) < 1e-10:
            basis = draw.standard_normal((size, size))
            for _ in range(2):
                basis = np.linalg.qr(np.hstack([basis[:, :above] + factor @ basis[:, :above],
                                                basis[:, above:] - factor @ basis[:, above:]]))[0]
            return basis, above
    return None


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns."""
    draw, scale = np.random.default_rng(7), np.linalg.norm(covariance)
    size = len(covariance)
    vectors, open_parts, done = np.eye(size), [np.arange(size)] if size else [], []
    while open_parts:
        part = open_parts.pop()
        basis = vectors[:, part]
        a = basis.T @ covariance @ basis
        a = (a + a.T) / 2
        equal = np.linalg.norm(a - np.trace(a) / len(a) * np.eye(len(a))) <= SAME * scale
        found = None if len(part) == 1 or equal else split(a, draw)
        if found is None:
            done.append(part)
            continue
        turn, above = found
        vectors[:, part] = basis @ turn
        open_parts += [part[:above], part[above:]]
    # The splits leave errors of the order of rounding between components; one correction removes most of them.
    left = vectors.T @ covariance @ vectors
    values = np.diag(left).copy()
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > 1e-7 * scale
    vectors = np.linalg.qr(vectors + vectors @ np.where(apart, left / np.where(apart, gaps, 1), 0))[0]
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitener:
    """What turns grid vectors into whitened components."""
    n: int                  # distinct vectors
    centre: np.ndarray      # whole numbers next to the mean
    rest: np.ndarray        # n times what the mean differs from them, in whole numbers
    values: np.ndarray
    vectors: np.ndarray
    total: float            # spread over all dimensions
    identity_error: float   # of the whitened covariance over the distinct vectors


def grid_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Add ``grid``: each entry times GRID, rounded down; drop rows without a whole finite vector."""
    whole = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.filter((F.size(column) > 0) & whole).withColumn(
        "grid", F.transform(column, lambda c: F.floor(c.cast("double") * GRID)))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def totals(rows: DataFrame, kind: str, add: Callable[[np.ndarray], np.ndarray], dimensions: int) -> list:
    """Sum over all rows of what ``add`` makes of each batch of grid vectors, and the number of rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [matrix(batch.column("grid"), dimensions) for batch in batches if batch.num_rows]
        if found:
            total = sum(np.append(add(x).ravel(), len(x)) for x in found)
            yield pa.record_batch({"cell": pa.array(np.arange(len(total)), pa.int32()), "value": pa.array(total)})

    parts = rows.select("grid").mapInArrow(partial, f"cell int, value {kind}")
    return [row["value"] for row in parts.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()]


def fit(rows: DataFrame, column: str = "embedding") -> Whitener | None:
    """Learn from every distinct grid vector of ``rows`` once; None if there is none.

    Vectors of the most frequent length count; of equally frequent lengths the greatest.
    """
    distinct = written(grid_vectors(rows, column).select("grid").distinct(), "grid-vectors")
    size = distinct.groupBy(F.size("grid").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if size is None:
        return None
    d = size["size"]
    distinct = distinct.filter(F.size("grid") == d)
    *sums, n = totals(distinct, "bigint", lambda x: x.sum(0), d)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    # Products of whole numbers next to the mean are exact, so they don't depend on how rows are dealt to tasks.
    products = totals(distinct, "double", lambda x: (x - centre).astype(float).T @ (x - centre), d)[:-1]
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], np.int64)
    covariance = np.array(products).reshape(d, d) / n - np.outer(rest / n, rest / n)
    values, vectors = components(covariance)
    real = values > SAME * max(values[0], 0)
    values, vectors = values[real], vectors[:, real]
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitener(n, centre, rest, values, vectors, float(np.trace(covariance)), float(error))


def whiten(rows: DataFrame, model: Whitener | None, most: int, column: str = "embedding",
           key: str = "vec_id") -> DataFrame:
    """The first ``most`` whitened components of every row with a vector like those that were learned from.

    Returns ``key``, deviation (the squared distance of n times the grid vector from the sum of all n; null
    if it doesn't fit a long) and whitened (an array, in order of falling spread).  Components without
    spread are left out.  Rows without a whole finite vector, or with one of another length, have no result.
    """
    schema = f"key {rows.schema[key].dataType.simpleString()}, deviation bigint, whitened array<double>"
    keyed = grid_vectors(rows, column).select(F.col(key).alias("key"), "grid")
    if model is None:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    d, shared = len(model.centre), rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        turn = model.vectors[:, :most] / np.sqrt(model.values[:most])
        for batch in batches:
            near = matrix(batch.column("grid"), d) - model.centre
            whitened = (near - model.rest / model.n) @ turn
            apart = model.n * near - model.rest
            fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            ends = np.arange(len(near) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.record_batch({
                "key": batch.column("key"), "deviation": pa.array((apart ** 2).sum(1), mask=~fits),
                "whitened": pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))})

    return keyed.filter(F.size("grid") == d).mapInArrow(project, schema).withColumnRenamed("key", key)


def whitened_components(spark, sf_dir: str) -> DataFrame:
    """The sixteen strongest components of each embedding, uncorrelated and of equal spread."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    model = fit(rows)
    shares = [] if model is None else (model.values[:16] / model.total).tolist()
    return whiten(rows, model, 16).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model and model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.lit(shares).cast("array<double>"), "place").alias("explained"),
        F.lit(model and model.identity_error).cast("double").alias("identity_error"))
