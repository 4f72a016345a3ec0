"""Whitening of embeddings, with exact covariances from squares alone.

Entries become whole numbers on a fixed grid.  Spark sums, for every dimension and
for the sum of every two dimensions, the squares of the centred values.  Since
(a + b)^2 - a^2 - b^2 = 2ab, differences of these sums give all covariances.  All
sums are whole numbers, so the covariance matrix is exact until its last division.
Its eigenvectors, scaled to unit variance, whiten the vectors.

Values are centred at the whole number next to their mean, which keeps squares small;
the remainder is taken off exactly afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
GRID = 64
# Larger entries count as this much, so that sums of squares fit into 38 digits.
FARTHEST = 1 << 40
SLICE_VALUES = 1 << 19


class Basis(NamedTuple):
    """What whitens the vectors of one length.

    n: their number; centre: whole numbers next to the means; rest: n * (mean - centre), exact;
    axes: a column per component, scaled to unit variance; explained: each component's share of the variance.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def grid_values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(vec_id, whole-number vectors without the offset) in slices of vectors of one length."""
    for batch in batches:
        vectors = batch.column("embedding")
        ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            step = max(1, SLICE_VALUES // size)
            for k in range(0, len(rows), step):
                at = rows[k : k + step]
                values = np.clip(flat[starts[at][:, None] + np.arange(size)], -FARTHEST, FARTHEST)
                yield ids[at], np.floor(GRID * values).astype(np.int64)


def _decimals(numbers: np.ndarray) -> pa.Array:
    """Whole numbers of any size as 38-digit decimals."""
    if numbers.dtype == object:
        return pa.array([Decimal(int(number)) for number in numbers], pa.decimal128(38, 0))
    return pa.array(numbers).cast(pa.decimal128(38, 0))


def _summed(vectors: DataFrame, totals) -> dict[int, tuple[int, list[int]]]:
    """For each length of vector, the number of vectors and the sums over all of them of what `totals` gives for a slice."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for _, values in grid_values(batches):
            size = values.shape[1]
            held[size] = held.get(size, 0) + np.append(totals(values), len(values)).astype(object)
        for size, sums in held.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), size)), pa.array(np.arange(len(sums))), _decimals(sums)],
                                             ["size", "slot", "total"])

    sums = (vectors.mapInArrow(add, "size long, slot long, total decimal(38,0)").groupBy("size", "slot")
            .agg(F.sum("total").alias("total")).orderBy("size", "slot"))
    found: dict[int, list[int]] = {}
    for size, _, total in sums.collect():  # about half the square of the length, whatever the number of vectors
        found.setdefault(size, []).append(int(total))
    return {size: (sums[-1], sums[:-1]) for size, sums in found.items()}


def squares(values: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sums over the rows of the squares of each centred dimension and each sum of two, in the order of `numpy.triu_indices`."""
    columns = np.ascontiguousarray((values - centre).T)
    if (2.0 * np.abs(columns).max()) ** 2 * len(values) >= 1 << 62:
        columns = columns.astype(object)
    out = []
    for k, column in enumerate(columns):
        pairs = columns[k:] + column
        pairs[0] = column  # the dimension alone
        out.append((pairs * pairs).sum(axis=1))
    return np.concatenate(out)


def covariance(n: int, sums: list[int], rest: list[int]) -> np.ndarray:
    """The covariance matrix, each entry exact up to one division; `rest` is what the centred values sum to."""
    size = len(rest)
    a, b = np.triu_indices(size)
    alone = [sums[k] for k in np.flatnonzero(a == b)]
    out = np.empty((size, size))
    for i, j, total in zip(a.tolist(), b.tolist(), sums):
        twice = 2 * total if i == j else total - alone[i] - alone[j]
        out[i, j] = out[j, i] = (n * twice - 2 * rest[i] * rest[j]) / (2 * n * n)
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Basis]:
    """A basis for each length of vector in (vec_id, embedding), from all vectors."""
    sums = _summed(vectors, lambda values: values.sum(axis=0))
    centres = {size: np.array([(2 * total + n) // (2 * n) for total in totals], np.int64) for size, (n, totals) in sums.items()}
    pairs = _summed(vectors, lambda values: squares(values, centres[values.shape[1]]))
    out = {}
    for size, (n, totals) in sums.items():
        rest = [total - n * int(centre) for total, centre in zip(totals, centres[size])]
        matrix = covariance(n, pairs[size][1], rest)
        variances, axes = np.linalg.eigh(matrix)
        variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
        flat = variances <= size * np.finfo(float).eps * max(variances[0], 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            scaled = np.where(flat, np.nan, axes / np.sqrt(variances))
            explained = np.where(flat, 0.0, variances / np.trace(matrix))
        out[size] = Basis(n, centres[size], np.array(rest, np.int64), scaled, explained)
    return out


def project(values: np.ndarray, basis: Basis) -> np.ndarray:
    """Whitened values: a row per vector, a column per component."""
    return (values - basis.centre - basis.rest / basis.n) @ basis.axes


def deviations(values: np.ndarray, basis: Basis) -> pa.Array:
    """For each vector, the sum over dimensions of (n * value - sum of all values)^2, exact."""
    centred, rest = values - basis.centre, basis.rest
    if (basis.n * float(np.abs(centred).max()) + np.abs(rest).max()) ** 2 * values.shape[1] >= 1 << 62:
        centred, rest = centred.astype(object), rest.astype(object)
    return _decimals(((basis.n * centred - rest) ** 2).sum(axis=1))


def identity_errors(vectors: DataFrame, bases) -> dict[int, float]:
    """For each length, how far the whitened vectors' covariance is from the identity at most."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for _, values in grid_values(batches):
            white = project(values, bases.value[values.shape[1]])
            white = np.column_stack([white, np.ones(len(white))])  # the last row and column sum the values
            held[values.shape[1]] = held.get(values.shape[1], 0) + white.T @ white
        for size, sums in held.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(sums.size, size)), pa.array(np.arange(sums.size)), pa.array(sums.ravel())],
                                             ["size", "slot", "total"])

    sums = vectors.mapInArrow(add, "size long, slot long, total double").groupBy("size", "slot").agg(F.sum("total"))
    found: dict[int, dict[int, float]] = {}
    for size, slot, total in sums.collect():
        found.setdefault(size, {})[slot] = total
    errors = {}
    for size, slots in found.items():
        wide = len(bases.value[size].explained) + 1
        sums = np.array([slots[k] for k in range(wide * wide)]).reshape(wide, wide) / bases.value[size].n
        off = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) - np.eye(wide - 1)
        errors[size] = float(np.nanmax(np.abs(off), initial=0.0))
    return errors


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten vectors: a row per vector and component, up to `components`, with these columns.

    - vec_id; component: from 1, by falling variance; n: number of vectors fitted on
    - deviation: n^2 times the vector's squared distance from the mean, exact, in grid units (64 to one)
    - whitened: the vector's value on the component, scaled to unit variance
    - explained: the component's share of all variance
    - identity_error: how far the whitened vectors' covariance is from the identity, measured on all of them

    `embeddings` needs vec_id (long) and embedding (array of numbers); other columns are
    ignored.  Vectors that are null or hold a null, NaN or infinite entry are dropped, and
    empty ones have no components.  Vectors of another length are fitted apart.  A
    component without variance has the share 0 and null values.  Entries beyond 2^40 count
    as that much.
    """
    values = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    values = values.where((F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
    context = embeddings.sparkSession.sparkContext
    bases = context.broadcast(fit(values, components))
    errors = context.broadcast(identity_errors(values, bases))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors in grid_values(batches):
            basis = bases.value[vectors.shape[1]]
            count, wide = len(ids), len(basis.explained)
            white = project(vectors, basis).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, wide)), pa.array(np.tile(np.arange(1, wide + 1, dtype=np.int32), count)),
                 pa.array(np.full(count * wide, basis.n)), deviations(vectors, basis).take(pa.array(np.repeat(np.arange(count), wide))),
                 pa.array(white, mask=np.isnan(white)), pa.array(np.tile(basis.explained, count)),
                 pa.array(np.full(count * wide, errors.value[vectors.shape[1]]))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return values.mapInArrow(transform, "vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
                                        "explained double, identity_error double")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 32 strongest whitened components of all `embeddings`; a deviation beyond 64 bits is null."""
    white = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
