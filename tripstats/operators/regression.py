"""Ordinary least squares on a feature-array column, and regression metrics.

Each task accumulates X'X, X'y and y'y for its rows (an intercept column included) with
NumPy over Arrow batches and emits them as (index, value) rows; Spark sums those per
index, so only a (p + 1) x (p + 1) matrix reaches the driver, whatever the row count.
The driver solves the normal equations for the minimum-norm solution; all-zero feature
columns get no coefficient. Scoring is a column expression, so it runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstats.operators.keys import drop_scope, with_scope
from tripstats.session import ship_by_value

ship_by_value(__name__)


def _partial_normal_equations(width: int, features: str, label: str):
    size = width + 1

    def run(batches):
        gram = np.zeros((size, size))
        xty = np.zeros(size)
        yty = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.empty((len(pdf), size))
            x[:, 0] = 1.0
            x[:, 1:] = np.vstack(pdf[features].to_numpy())
            y = pdf[label].to_numpy(dtype=float)
            gram += x.T @ x
            xty += x.T @ y
            yty += float(y @ y)
        flat = np.concatenate([gram.ravel(), xty, [yty]])
        yield pd.DataFrame({"idx": np.arange(flat.size, dtype=np.int64), "v": flat})

    return run


@dataclass
class LinearFit:
    """A fitted linear model: prediction = intercept + coefficients . features."""

    intercept: float
    coefficients: np.ndarray
    defined: np.ndarray
    rows: int
    feature_std: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def predict(self, features: str = "features") -> Column:
        coefs = F.array(*[F.lit(float(c)) for c in np.where(self.defined, self.coefficients, 0.0)])
        dot = F.aggregate(F.zip_with(F.col(features), coefs, lambda x, c: x * c), F.lit(0.0), lambda a, v: a + v)
        return F.lit(float(self.intercept)) + dot


def fit_least_squares(df: DataFrame, features: str, label: str, width: int) -> LinearFit:
    """Least squares of ``label`` on the ``width``-long array ``features`` plus an intercept."""
    parts = df.select(features, label).mapInPandas(
        _partial_normal_equations(width, features, label), "idx long, v double")
    sums = parts.groupBy("idx").agg(F.sum("v").alias("v")).collect()
    flat = np.zeros((width + 1) ** 2 + width + 2)
    for row in sums:
        flat[row["idx"]] = row["v"]
    size = width + 1
    gram = flat[: size * size].reshape(size, size)
    xty = flat[size * size: size * size + size]
    n = gram[0, 0]
    scale = np.sqrt(np.diag(gram))
    keep = scale > 0
    scaled = gram[np.ix_(keep, keep)] / np.outer(scale[keep], scale[keep])
    solution, *_ = np.linalg.lstsq(scaled, xty[keep] / scale[keep], rcond=None)
    beta = np.zeros(size)
    beta[keep] = solution / scale[keep]
    sums_x = gram[0, 1:]
    variance = (np.diag(gram)[1:] - sums_x ** 2 / n) / (n - 1) if n > 1 else np.zeros(width)
    # What is left of a constant slot is rounding, far below its mean square.
    variance[variance <= 1e-13 * np.diag(gram)[1:] / max(n, 1)] = 0.0
    return LinearFit(intercept=float(beta[0]), coefficients=beta[1:], defined=keep[1:], rows=int(n),
                     feature_std=np.sqrt(np.maximum(variance, 0.0)))


def regression_metrics(df: DataFrame, by: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Per ``by`` key: n, mse, rmse, mae, and r2 against the key's own mean label."""
    df, keys = with_scope(df, by)
    err = F.col(prediction) - F.col(label)
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("__sse"), F.var_samp(label).alias("__var"))
    sst = (F.col("n") - 1) * F.col("__var")
    out = agg.select(*keys, "n", F.sqrt("mse").alias("rmse"), "mse", "mae",
                     F.when(sst > 0, 1.0 - F.col("__sse") / sst).alias("r2"))
    return drop_scope(out, by)
