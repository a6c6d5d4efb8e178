"""Whiten embeddings: project them on their leading principal components, all with variance one.

Components are fitted on distinct vectors, so that copies of a document do not bend them. Sums and
the covariance are added up by Spark; only a matrix as wide as a vector reaches the driver,
where :mod:`tripstats.llm.spectrum` finds its leading eigenpairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.llm.corpus import read_table, saved
from tripstats.llm.spectrum import leading_eigenpairs
from tripstats.llm.vector_blocks import usable

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
WHITENED = "vec_id long, component int, deviation long, whitened double"


@dataclass
class Whitening:
    """``n`` fitted vectors with component sums ``total``; eigenpairs of their covariance."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def gaps(self, rows: np.ndarray) -> np.ndarray:
        """n times the distance of each component from its mean, exactly."""
        return self.n * rows - self.total

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (self.gaps(rows) / self.n) @ self.vectors / np.sqrt(self.values)


def integer_vectors(embeddings: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """vec_id and x = floor(scale * component) + shift of the vectors that can be whitened.

    Null and empty vectors, those with null or non-finite components, and rows without vec_id take no part.
    Of vectors with different lengths only the most frequent length does, the longer one if two are as frequent.
    """
    vectors = usable(embeddings, zero=True)
    sizes = vectors.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return vectors.where(F.size("embedding") == (sizes.dims if sizes else 0)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale) + shift).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(frame: DataFrame, column: str, measure, shape: tuple[int, ...], kind: type) -> np.ndarray:
    """Sum over all rows of ``measure(matrix of rows)``; a task sends on one array only."""

    def part(batches):
        sums = np.zeros(shape, kind)
        for batch in batches:
            if batch.num_rows:
                sums += measure(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], names=["place", "value"])

    sums = np.zeros(int(np.prod(shape)), kind)
    parts = frame.select(column).mapInArrow(part, f"place int, value {'long' if kind is np.int64 else 'double'}")
    for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    return sums.reshape(shape)


def fit_whitening(distinct: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Fit on ``distinct`` (x): up to ``most`` components, fewer if the vectors span fewer; None without vectors."""
    first = distinct.first()
    if first is None:
        return None
    dims, n = len(first.x), distinct.count()
    total = _summed(distinct, "x", lambda rows: rows.sum(axis=0), (dims,), np.int64)

    def products(rows):
        centred = (n * rows - total) / n
        return centred.T @ centred

    covariance = _summed(distinct, "x", products, (dims, dims), np.float64) / n
    values, vectors = leading_eigenpairs(covariance, most)
    real = values > 1e-12 * max(covariance.trace(), 1e-300)
    return Whitening(n, total, values[real], vectors[:, real], float(covariance.trace()))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened fit vectors is from the identity, at its worst entry."""
    k = len(model.values)

    def moments(rows):
        white = model.project(rows)
        return np.vstack([white.sum(axis=0), white.T @ white])

    sums = _summed(distinct, "x", moments, (k + 1, k), np.float64) / model.n
    return float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """A row for each vector and component, with the squared distance of n * x from the sums.

    That distance (``deviation``) is exact; it is null where no long can hold it.
    """
    k = len(model.values)

    def part(batches):
        for batch in batches:
            if batch.num_rows and k:
                rows = _matrix(batch.column(1))
                gaps = model.gaps(rows)
                small = rows.shape[1] * int(np.abs(gaps).max())**2 < 2**63
                exact = (gaps**2).sum(axis=1) if small else [s if s < 2**63 else None for s in (gaps.astype(object)**2).sum(axis=1)]
                back = pa.array(np.repeat(np.arange(len(rows)), k))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(back), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                     pa.array(exact, pa.int64()).take(back), pa.array(model.project(rows).ravel())], names=["vec_id", "component", "deviation", "whitened"])

    return vectors.mapInArrow(part, WHITENED)


def run_whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of every vector, with the share of variance that each explains."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    distinct = saved(vectors.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct)
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    explained = F.element_at(F.array(*map(F.lit, (model.values / max(model.trace, 1e-300)).tolist())).cast("array<double>"), F.col("component"))
    error = identity_error(distinct, model) if len(model.values) else 0.0
    return whiten(vectors, model).select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                                         explained.alias("explained"), F.lit(error).alias("identity_error"))
