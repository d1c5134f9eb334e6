"""Whitening of vectors: principal components from a distributed, shifted Cholesky QR."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SHIFT = 1e-12  # share of the squared norm added before the first Cholesky factor
NULL = 1e-13  # a direction this small after the first pass holds rounding errors alone


@dataclass
class _Centred:
    """Turns batches of whole-number vectors into centred rows, orthogonalised as far as known."""

    count: int
    sums: np.ndarray
    basis: np.ndarray  # columns span the directions in which the vectors differ
    factors: list[np.ndarray] = field(default_factory=list)

    def deviations(self, batch: pa.RecordBatch) -> np.ndarray:
        """``count`` times the distance from the mean, exactly."""
        flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
        return self.count * flat.reshape(len(batch), -1) - self.sums

    def rows(self, deviations: np.ndarray) -> np.ndarray:
        """Rows of A R1^-1 R2^-1 ..., A being the centred vectors in the basis."""
        found = deviations / self.count @ self.basis
        for upper in self.factors:
            found = _solve(found, upper)
        return found


def _solve(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """X of X R = rows for an upper triangular R, column by column."""
    found = np.empty_like(rows)
    for j in range(len(upper)):
        found[:, j] = (rows[:, j] - found[:, :j] @ upper[:j, j]) / upper[j, j]
    return found


def _gram(vectors: DataFrame, rows) -> np.ndarray:
    """Inner products of the columns that ``rows`` makes of each batch, summed by Spark."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = rows(batch)
                total = own.T @ own if total is None else total + own.T @ own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             names=["cell", "value"])

    cells = vectors.select("vector").mapInArrow(products, "cell long, value double") \
        .groupBy("cell").agg(F.sum("value")).collect()
    values = np.array([value for _, value in sorted(cells)])
    side = int(len(values) ** 0.5)
    return values.reshape(side, side)


def _factorise(vectors: DataFrame, centred: _Centred) -> np.ndarray:
    """R of the centred vectors' QR decomposition, in ``centred.basis``.

    The first Cholesky factor is shifted, so that it exists however nearly
    dependent the columns are; each further pass orthogonalises what the last
    left over.  Directions in which the vectors don't differ leave the basis.
    """
    product = None
    while True:
        gram = _gram(vectors, lambda batch: centred.rows(centred.deviations(batch)))
        size, identity = np.trace(gram), np.eye(len(gram))
        if product is None:
            if not size:
                centred.basis = centred.basis[:, :0]
                return np.zeros((0, 0))
            gram = gram + SHIFT * size * identity
        elif np.abs(gram - identity).max() < 1e-13 * len(gram):
            return product
        else:
            values, directions = np.linalg.eigh(gram)
            if len(centred.factors) == 1 and values[0] < NULL:
                missing = np.linalg.solve(product, directions[:, values < NULL])
                kept = np.linalg.svd(missing)[0][:, missing.shape[1]:]
                centred.basis, centred.factors, product = centred.basis @ kept, [], None
                continue
        upper = np.linalg.cholesky(gram).T
        centred.factors.append(upper)
        product = upper if product is None else upper @ product


def _whiten_equal(vectors: DataFrame, components: int, size: int) -> DataFrame:
    """:func:`whiten` for vectors that all have ``size`` entries."""
    total = vectors.agg(F.count("*"), *(F.sum(F.col("vector")[i]) for i in range(size))).first()
    centred = _Centred(total[0], np.array(total[1:], np.int64), np.eye(size))
    upper = _factorise(vectors, centred)
    _, spread, directions = np.linalg.svd(upper) if len(upper) else (None, np.zeros(0), np.zeros((0, 0)))
    variances = spread**2 / centred.count
    project = (directions @ centred.basis.T)[:components].T / np.sqrt(variances[:components])

    def whitened(batch: pa.RecordBatch) -> np.ndarray:
        return centred.deviations(batch) / centred.count @ project

    error = np.abs(_gram(vectors, whitened) / centred.count - np.eye(project.shape[1])).max(initial=0.0) \
        if project.size else 0.0

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = whitened(batch)
                far = centred.deviations(batch)
                if np.square(far, dtype=float).sum(1).max() > 2**62:
                    far = far.astype(object)  # Python's integers have no limit
                yield pa.RecordBatch.from_arrays([
                    batch.column("id"), pa.array([str(value) for value in (far * far).sum(1)]),
                    pa.array(list(own), pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

    return vectors.mapInArrow(rows, "id long, deviation string, whitened array<double>").select(
        "id", F.lit(centred.count).cast("bigint").alias("n"), F.expr("try_cast(deviation as decimal(38,0))")
        .alias("deviation"), "whitened",
        F.lit(list(map(float, variances[:components] / max(variances.sum(), 1e-300)))).cast("array<double>")
        .alias("explained"), F.lit(float(error)).alias("identity_error"))


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers (multiply
    and round real ones first), so that counts, sums and distances from the
    mean are exact whatever the offset.  The table is read about seven times;
    only sums over it, of as many cells as a vector has pairs of entries,
    reach the driver.  Save it first if it is costly to compute.

    Returns ``id``, ``n`` (vectors fitted), ``deviation`` (squared distance
    from the mean times n squared, exact; null beyond 38 digits), ``whitened``
    (by falling variance; one sign for all rows), ``explained`` (each
    component's share of the variance) and ``identity_error`` (largest
    difference of the whitened vectors' covariance from the identity).

    There are fewer than ``components`` where the vectors differ in fewer
    directions, none if all are equal.  Null vectors and those with null
    entries are left out; repeated rows and null ids stay; other columns are
    left out.  Vectors of different lengths are whitened apart.
    """
    rows = vectors.select(F.col("id").cast("bigint"), F.col("vector").cast("array<bigint>")) \
        .where("size(vector) > 0 and forall(vector, x -> x is not null)")
    sizes = sorted(row[0] for row in rows.select(F.size("vector")).distinct().collect())
    if not sizes:
        return rows.selectExpr("id", "0L as n", "cast(null as decimal(38,0)) as deviation",
                               "cast(vector as array<double>) as whitened",
                               "cast(vector as array<double>) as explained", "0D as identity_error")
    return reduce(DataFrame.union, (
        _whiten_equal(rows.where(F.size("vector") == size), components, size) for size in sizes))
