"""Whitening of embeddings: their leading principal components, each with variance one.

Vectors hold whole numbers (see ``on_grid``), so that counts, sums and deviations are exact at
any scale. One pass sums each dimension, a second one sums the products of the centred
dimensions; the covariance that reaches the driver is as large as the vectors are long, however
many there are. Its leading components are shipped to every task, which projects its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .eigen import leading_components
from .stored import stored

#: Numbers of this size or more count as broken: their sums would not be exact.
TOO_LARGE = 2**32
#: A component with less than this share of the variance is rounding error.
LEAST_SHARE = 1e-10


@dataclass(frozen=True)
class Whitening:
    """``rows`` vectors with ``sums`` per dimension; ``axes`` are unit vectors with variances ``values``."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return centred(vectors, self.rows, self.sums) @ self.axes.T / np.sqrt(self.values)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Sum over the dimensions of (rows * x - sum)^2, exact."""
        apart = self.rows * vectors - self.sums
        if float(np.abs(apart).max(initial=0)) ** 2 * max(1, apart.shape[1]) >= 2**62:
            apart = apart.astype(object)
        return (apart**2).sum(1).tolist()


def centred(vectors: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    return (rows * vectors - sums) / rows


def on_grid(vector: Column, steps: int, origin: int) -> Column:
    """Put the entries on a grid of ``steps`` whole numbers a unit, counted from ``-origin``; null for broken vectors.

    Broken are vectors that are null or hold null, non-finite or very large entries.
    """
    vector = vector.cast("array<double>")
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE))
    return F.when(sound, F.transform(vector, lambda c: F.floor(F.when(sound, c) * steps) + origin))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(rows: DataFrame, length: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += _matrix(batch.column(1)).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], ["at", "total"])

    found = rows.mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).toArrow().sort_by("at")
    return found.column("total").to_numpy()


def covariance(rows: DataFrame, centre: Callable[[np.ndarray], np.ndarray], length: int, count: int) -> np.ndarray:
    """Mean product of every two dimensions of the centred vectors. Each task sends one number per pair of dimensions."""
    at, to = np.triu_indices(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in batches:
            if batch.num_rows:
                vectors = centre(_matrix(batch.column(1)))
                total += vectors.T @ vectors
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(to), pa.array(total[at, to])], ["at", "to", "total"])

    found = rows.mapInArrow(run, "at long, to long, total double").groupBy("at", "to").agg(F.sum("total").alias("total")).toArrow()
    matrix = np.zeros((length, length))
    matrix[found.column("at").to_numpy(), found.column("to").to_numpy()] = found.column("total").to_numpy() / count
    return matrix + np.triu(matrix, 1).T


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = 32) -> DataFrame:
    """Project every vector of whole numbers on the leading components of them all, scaled to variance one.

    Returns (``vec_id``, ``rows``, ``deviation``, ``whitened``, ``explained``, ``identity_error``) per vector: ``whitened``
    and ``explained`` (each component's share of the variance) are arrays by falling variance, ``deviation`` is the sum
    of (rows * x - sum)^2 over the dimensions, and ``identity_error`` the largest difference between the covariance of
    the whitened vectors and the identity. Null vectors are left out, and so are vectors of another length than most
    have. There are fewer components if the vectors vary in fewer directions, none if all are equal. Repeated rows and
    null ids count like any other; other columns are not looked at; an empty table gives an empty result.
    """
    context = embeddings.sparkSession.sparkContext
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<long>").alias("vector"))
    rows = stored(rows, "whitening").where("vector IS NOT NULL")  # read by every pass
    most = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    count, length = (most.n, most.length) if most else (0, 0)
    rows = rows.where(F.size("vector") == length)
    sums = _sums(rows, length)
    spread = covariance(rows, lambda vectors: centred(vectors, count, sums), length, count)
    values, axes = leading_components(spread, components) if length else (np.zeros(0), np.zeros((0, 0)))
    kept = values > LEAST_SHARE * max(np.trace(spread), 0)
    model = Whitening(count, sums, values[kept], axes[kept], values[kept] / np.trace(spread) if kept.any() else values[kept])
    shared = context.broadcast(model)
    # Whitened vectors are centred as they are made.
    unit = covariance(rows, lambda vectors: shared.value.project(vectors), int(kept.sum()), count)
    error = float(np.abs(unit - np.eye(len(unit))).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1))
                exact = pa.array([Decimal(d) for d in shared.value.deviations(vectors)], pa.decimal128(38, 0))
                whitened = pa.array(list(shared.value.project(vectors)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), exact, whitened], ["vec_id", "deviation", "whitened"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>").select(
        "vec_id", F.lit(count).cast("long").alias("rows"), "deviation", "whitened",
        F.array(*map(F.lit, model.explained.tolist())).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )
