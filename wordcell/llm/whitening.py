"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix A that no task ever holds whole. Each pass over
them sums their Gram matrix, takes its Cholesky factor R and makes the rows more orthogonal by
solving with R. The first factor is taken of a slightly shifted Gram matrix, so it exists however
badly conditioned A is; after two or three passes the rows are orthonormal to double precision.
Then A = Q R with R the product of all factors, and the singular value decomposition of the small
R gives the principal components of A without ever squaring its condition.

Vectors are whole numbers (see ``fixed_point``), so that sums, means and distances are exact and don't
depend on how the rows are dealt. What reaches the driver is one matrix as wide as a vector.

Rows without a usable vector are left out: nulls, null or non-finite entries, entries beyond 2**42,
and vectors of another length than most (the longer one, if two lengths are equally frequent). Repeated rows
count each time. Components without variance don't exist, so constant vectors or an empty table give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcell.sources.warehouse import read_table

MOST_PASSES = 5
_EPS = np.finfo(float).eps


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """Each entry c as the whole number floor(scale * c) + offset; null unless all entries are usable."""
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("bigint") + offset)
    return F.when(F.forall(vector, lambda c: F.abs(c) < float(2**42)), whole)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    vectors = batch.column("vector")
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with their ``sums`` by dimension; unit ``axes`` as columns, with the variance
    along each and its share of the whole variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    shares: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """The centred rows along each axis, in standard deviations."""
        return (self.n * rows - self.sums) / self.n @ self.axes / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """The squared distance of each row from the mean times n squared, as exact Python integers."""
        from_mean = self.n * rows - self.sums
        if float(np.abs(from_mean).max(initial=0)) ** 2 * rows.shape[1] > 2.0**62:
            from_mean = from_mean.astype(object)
        return (from_mean**2).sum(axis=1).astype(object)


def _gram(vectors: DataFrame, width: int, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``rows.T @ rows`` over all transformed rows, which have ``width`` entries."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = transform(_rows(batch))
            total += rows.T @ rows
        if total.any():
            yield pa.record_batch([pa.array(range(width), pa.int32()), pa.array(list(total))], ["i", "line"])

    lines = vectors.select("vector").mapInArrow(partial, "i int, line array<double>")
    summed = lines.groupBy("i").agg(F.array(*[F.sum(F.get("line", F.lit(j))) for j in range(width)]).alias("line"))
    gram = np.zeros((width, width))
    for i, line in summed.collect():
        gram[i] = line
    return gram


def _upper_factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """R with R.T @ R = gram, or nearly so: a shift just over the rounding errors makes up for lost rank."""
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    d = len(gram)
    shift = 11 * d * (n + d + 1) * _EPS * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(d)).T


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` isn't null and is as long as most."""
    size = F.size("vector").alias("size")
    common = vectors.where("vector is not null and size(vector) > 0").groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.size("vector") == (common["size"] if common else -1))


def fit_whitening(vectors: DataFrame, most: int = 8) -> Whitening | None:
    """The ``most`` strongest principal components of ``vector array<bigint>`` over all rows, which must be
    usable; None if there is no variance."""
    by_dimension = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    found = by_dimension.orderBy("pos").collect()
    if not found:
        return None
    n, sums, width = found[0]["n"], np.array([row["sum"] for row in found]), len(found)
    factors: list[np.ndarray] = []

    def orthogonalise(rows: np.ndarray) -> np.ndarray:
        rows = (n * rows - sums) / n
        for factor in factors:  # triangular systems
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows

    product = np.eye(width)
    for number in range(MOST_PASSES):
        gram = _gram(vectors, width, orthogonalise)
        if not gram.any():
            return None
        factors.append(_upper_factor(gram, n, shifted=number == 0))
        product = factors[-1] @ product
        if np.abs(gram - np.eye(width)).max() < 1e-7:  # this factor squared the rest
            break
    _, lengths, axes = np.linalg.svd(product)
    variances = lengths**2 / n
    kept = np.flatnonzero(lengths[:most] > lengths[0] * width * np.sqrt(_EPS))
    return Whitening(n, sums, axes[kept].T, variances[kept], variances[kept] / variances.sum())


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""
    width = len(model.variances)
    return float(np.abs(_gram(vectors, width, model.whiten) / model.n - np.eye(width)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, component, deviation, whitened)`` for each row of ``vectors (vec_id, vector)`` and component,
    numbered from 1 by falling variance. ``deviation`` is null where 38 digits are too few for it."""
    width = len(model.variances)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _rows(batch)
            deviations = [str(d) if d < 10**38 else None for d in model.deviations(vectors)]
            each = pa.array(np.repeat(np.arange(len(vectors)), width))
            yield pa.record_batch(
                [
                    batch.column("vec_id").take(each),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(vectors))),
                    pa.array(deviations, pa.string()).cast(pa.decimal128(38, 0)).take(each),
                    pa.array(model.whiten(vectors).ravel()),
                ],
                ["vec_id", "component", "deviation", "whitened"],
            )

    key = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(rows, f"vec_id {key}, component int, deviation decimal(38,0), whitened double")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Table ``embeddings`` along its eight strongest components, with what shows how well that worked. Entries
    count in steps of 1/1024."""
    table = read_table(spark, root, "embeddings")
    vectors = usable(table.select("vec_id", fixed_point(F.col("embedding"), 1024, 100_000).alias("vector")))
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    share = F.element_at(F.array(*[F.lit(float(s)) for s in model.shares]), F.col("component"))
    return whiten(vectors, model).select(
        "vec_id",
        "component",
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        share.alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
