"""Whitening of vectors: uncorrelated components of variance 1.

All covariances come from variances alone (polarisation): the variance of the sum of two dimensions exceeds
the sum of their variances by twice their covariance. So Spark adds up one kind of number, the squares of centred whole
numbers, for every dimension and every sum of two, without rounding. The driver turns these D (D + 1) / 2 sums
into the covariance matrix and takes its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import tables, vectors

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
COMPONENTS = 32
# Numbers of this size or more are left out: their squares could not be added exactly.
LARGEST = 2.0**48
# Components whose share of the largest variance is smaller are rounding errors and can't be scaled to variance 1.
LEAST_VARIANCE = 1e-12
# Squares of numbers below this size fit a 64-bit sum over any batch.
SMALL = 1 << 20


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """Vector entries as whole numbers: floor(64 c) + 1,000,000."""
    return np.floor(values * STEPS_PER_UNIT).astype(np.int64) + OFFSET


@dataclass(frozen=True)
class Whitening:
    """Centre and components of the vectors it was fitted on.

    The mean of dimension d is ``centre[d] + rest[d] / n``, in whole numbers. ``directions`` holds a unit eigenvector per
    column, by falling variance; ``variances`` and ``explained`` (shares of the total) go with them.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def whiten(self, values: np.ndarray) -> np.ndarray:
        centred = whole_numbers(values) - self.centre - self.rest.astype(float) / self.n
        return centred @ self.directions / np.sqrt(self.variances)

    def deviations(self, values: np.ndarray) -> pa.Array:
        """Per vector, the sum over dimensions of (n x - S)^2, with S the dimension's sum; null if it exceeds 64 bits."""
        centred = whole_numbers(values) - self.centre
        about = np.square(centred * float(self.n) - self.rest.astype(float)).sum(axis=1)
        exact = np.square(centred * np.int64(self.n) - self.rest).sum(axis=1)  # right modulo 2^64, so right if it fits
        return pa.array(exact, pa.int64(), mask=about >= 2.0**63)


def _squares(centre: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of squares of the centred dimensions and of all sums of two, in the order of ``np.triu_indices``."""
    centred = whole_numbers(values) - centre
    if np.abs(centred).max() >= SMALL:
        centred = centred.astype(object)
    pairs = []
    for d in range(centred.shape[1]):
        both = centred[:, d:] + centred[:, d : d + 1]
        both[:, 0] = centred[:, d]
        pairs.append(np.square(both).sum(axis=0))
    return np.concatenate(pairs)


def covariances(n: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix (divisor n) from exact sums; only the last division rounds."""
    size = len(rest)
    places = {pair: k for k, pair in enumerate(zip(*(i.tolist() for i in np.triu_indices(size))))}
    own = [n * squares[places[d, d]] - rest[d] ** 2 for d in range(size)]  # n^2 times the variance
    out = np.empty((size, size))
    for (i, j), k in places.items():
        both = own[i] if i == j else (n * squares[k] - (rest[i] + rest[j]) ** 2 - own[i] - own[j]) // 2
        out[i, j] = out[j, i] = both / n**2
    return out


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn centre and components from all rows of ``vectors.usable``, of which there must be one at least."""
    n, *sums = vectors.column_sums(rows, lambda v: np.concatenate([[len(v)], whole_numbers(v).sum(axis=0)]))
    centre = np.array([s // n for s in sums], np.int64)
    rest = [s % n for s in sums]
    matrix = covariances(n, rest, vectors.column_sums(rows, lambda v: _squares(centre, v)))
    variances, directions = np.linalg.eigh(matrix)
    order = [k for k in np.argsort(-variances, kind="stable") if variances[k] > LEAST_VARIANCE * variances.max()][:components]
    return Whitening(n, centre, np.array(rest, np.int64), directions[:, order], variances[order], variances[order] / max(np.trace(matrix), 1e-300))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariances of the whitened rows and the identity."""
    size = len(model.variances)
    if not size:
        return 0.0

    def products(values: np.ndarray) -> np.ndarray:
        white = model.whiten(values)
        return (white.T @ white).ravel()

    found = np.array(vectors.column_sums(rows, products, exact=False)).reshape(size, size) / model.n
    return float(np.abs(found - np.eye(size)).max())


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id") -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (a number per component) of every row of ``vectors.usable``."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = vectors.matrix(batch)
                white = model.whiten(values)
                ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
                columns = [batch.column("vec_id"), model.deviations(values), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    ids = rows.select(F.col(id_col).alias("vec_id"), "vector")
    return ids.mapInArrow(apply, f"vec_id {ids.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>")


def whitened_components(embeddings: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened vectors, one row per vector and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors fitted on), ``deviation`` (the vector's
    squared distance from the centre, times n squared), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariances of all whitened vectors are from the identity).

    Vectors that ``vectors.usable`` leaves out have no rows. Repeated rows and equal or null ids count and appear as
    often as they occur. Directions without variance have no component, so equal vectors give an empty result, as an empty
    table does. Other columns are ignored.
    """
    rows, length = vectors.usable(embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding")), "embedding", LARGEST)
    if not length:
        kind = embeddings.schema[id_col].dataType.simpleString()
        columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return embeddings.sparkSession.createDataFrame([], f"vec_id {kind}, {columns}")
    model = fit_whitening(rows, components)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "white")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("white").alias("whitened"),
        F.element_at(explained, F.col("place") + 1).alias("explained"),
        F.lit(identity_error(rows, model)).alias("identity_error"),
    )


def embeddings_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, whitened."""
    return whitened_components(tables.read(spark, data_dir, "embeddings"))
