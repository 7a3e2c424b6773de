"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix, spread over the executors. A
pass sums the products of its columns (the Gram matrix), whose Cholesky factor R
makes the columns nearly orthogonal when the rows are solved against it. The
first pass shifts the diagonal, so that the factor exists for badly scaled
columns too; two more passes remove what rounding and the shift left over. The
product of the factors has the singular values and directions of the whole
matrix, but only one row and column per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PASSES = 3
_EPS = np.finfo(float).eps


def fixed_point(vector: Column, steps: int = 1024, offset: int = 100_000) -> Column:
    """A vector as whole numbers of ``1 / steps``, rounded down and moved by ``offset``. NULL if the vector is NULL or
    holds a NULL, infinite or undefined entry."""
    proper = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(proper, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Centred:
    """Rows of a batch less the mean of all rows, without rounding before the division."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, np.array(sums, np.int64)

    def whole(self, vectors: pa.Array) -> np.ndarray:
        """n times the centred rows, exact."""
        return _matrix(vectors) * self.n - self.sums

    def __call__(self, vectors: pa.Array) -> np.ndarray:
        return self.whole(vectors) / self.n


def solve(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """Rows times the inverses of upper triangular factors, first one first."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def _gram(vectors: DataFrame, size: int, rows: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Sums of the products of columns of ``rows``; tasks send one small matrix each, which Spark adds up."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                own = rows(batch.column(0))
                total += own.T @ own
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i * size + j, pa.int64()), pa.array(total[i, j])], names=["cell", "part"])

    total = np.zeros(size * size)
    for cell, part in (vectors.select("vector").mapInArrow(add, "cell long, part double")
                       .groupBy("cell").agg(F.sum("part").alias("part")).collect()):  # one row per pair of dimensions
        total[cell] = part
    upper = total.reshape(size, size)
    return upper + np.triu(upper, 1).T


def components(vectors: DataFrame, centred: Centred, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The first ``most`` principal directions as columns, their variances and the total variance."""
    size, factors = len(centred.sums), []
    for _ in range(_PASSES):
        done = list(factors)
        gram = _gram(vectors, size, lambda column: solve(centred(column), done))
        norm = np.linalg.norm(gram, 2)
        if not norm:
            break
        # Later passes meet orthogonal columns, except for those without any variance of their own.
        shift = 11 * (centred.n * size + size * (size + 1)) * _EPS / 2 * norm if not factors else 8 * size * _EPS * norm
        factors.append(np.linalg.cholesky(gram + min(shift, norm / 100) * np.eye(size)).T)
    if not factors:
        return np.zeros((size, 0)), np.zeros(0), 0.0
    product = factors[0]
    for factor in factors[1:]:
        product = factor @ product
    _, spread, directions = np.linalg.svd(product)
    variances = spread**2 / centred.n
    real = int((spread > spread[0] * size * 100 * _EPS).sum())
    return directions[:min(most, real)].T, variances[:min(most, real)], float(variances.sum())


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "vector", most: int = 8) -> DataFrame:
    """Coordinates of every row of ``table`` along the first ``most`` principal components, scaled to variance one.

    ``vector`` holds arrays of whole numbers (see ``fixed_point``), which makes sums exact and the result independent
    of the order of rows. Rows without a vector are left out; all vectors must have one length. Returns ``key`` and

    * ``component``: from 1, by falling variance
    * ``n``: number of vectors
    * ``deviation``: squared distance from the mean, times n squared; exact, NULL if it doesn't fit into a long
    * ``whitened``: the coordinate; its sign is arbitrary but the same for all rows
    * ``explained``: the component's share of the total variance
    * ``identity_error``: largest entry of the coordinates' covariance less the identity matrix

    Directions without variance have no component, so equal vectors, a single one or none give no rows. Repeated rows
    count each time, also rows without key; other columns are ignored. The table is read once for each of three passes
    and three times more, so write it first if it's costly to compute.
    """
    spark = table.sparkSession
    schema = f"{key} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = table.select(F.col(vector).cast("array<long>").alias("vector"), F.col(key).cast("long").alias(key)) \
        .where(F.col("vector").isNotNull())
    n, least, longest = vectors.agg(F.count("*"), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not longest:
        return spark.createDataFrame([], schema)
    if least != longest:
        raise ValueError(f"vectors have between {least} and {longest} entries; whitening needs equal lengths")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(longest, np.int64)
        for batch in batches:
            total += _matrix(batch.column(0)).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(longest), pa.int32()), pa.array(total)], names=["place", "part"])

    sums = vectors.select("vector").mapInArrow(add, "place int, part long").groupBy("place").agg(F.sum("part").alias("part"))
    centred = Centred(n, [r.part for r in sums.orderBy("place").collect()])  # one row per dimension
    directions, variances, total = components(vectors, centred, most)
    found = len(variances)
    if not found:
        return spark.createDataFrame([], schema)
    scaled = directions / np.sqrt(variances)
    error = float(np.abs(_gram(vectors, found, lambda column: centred(column) @ scaled) / n - np.eye(found)).max())
    explained = variances / total
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = centred.whole(batch.column(0))
            if longest * float(np.abs(whole).max())**2 < 2**62:
                deviation = (whole * whole).sum(1).tolist()
            else:
                deviation = [d if d < 2**63 else None for d in (whole.astype(object)**2).sum(1)]
            rows = np.repeat(np.arange(batch.num_rows), found)
            yield pa.RecordBatch.from_arrays([
                batch.column(1).take(pa.array(rows)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(rows), n)), pa.array(deviation, pa.int64()).take(pa.array(rows)),
                pa.array((whole / n @ scaled).ravel()), pa.array(np.tile(explained, batch.num_rows)),
                pa.array(np.full(len(rows), error))], names=names)

    return vectors.mapInArrow(project, schema)
