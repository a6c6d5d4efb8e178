"""Pairwise two-sided Mann-Whitney U tests between groups, as joins and sums.

For a pair (g1, g2) with value counts a(v) and b(v), and B(v) the count of g2 values
below v:  U = sum a(v) (B(v) + b(v)/2), tie term T = sum (a + b)^3 - (a + b).
Each group's frequency table is copied once per partner group, the copies are merged
per (pair, value), and B(v) comes from :func:`cumulative_counts`, so no group's raw
values are ever gathered in one place. With k groups the work is about k times one
frequency table and the output has k (k - 1) / 2 rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstats.functions.distributions import normal_upper_tail
from tripstats.operators.keys import SCOPE, drop_scope, join_on, with_scope
from tripstats.operators.ordering import cumulative_counts
from tripstats.operators.quantiles import quantile_finish, quantile_pick, value_frequencies
from tripstats.session import ship_by_value

ship_by_value(__name__)

EXACT_MAX_SMALLER = 8


def group_pairs(df: DataFrame, by: Sequence[str], group: str, value: str | None = None,
                min_size: int = 2) -> DataFrame:
    """(by, g1, g2, n1, n2): unordered pairs g1 < g2 of groups with at least ``min_size`` rows."""
    df, keys = with_scope(df, by)
    if value is not None:
        df = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    sizes = df.groupBy(*keys, group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_size)
    sizes = sizes.where(F.col(group).isNotNull())
    left = sizes.select(*keys, F.col(group).alias("g1"), F.col("n").alias("n1"))
    right = sizes.select(*[F.col(k).alias(f"__p_{k}") for k in keys], F.col(group).alias("g2"), F.col("n").alias("n2"))
    cond = [left[k].eqNullSafe(right[f"__p_{k}"]) for k in keys] + [F.col("g1") < F.col("g2")]
    pairs = left.join(right, cond).drop(*[f"__p_{k}" for k in keys])
    return drop_scope(pairs.select(*keys, "g1", "g2", F.col("n1").cast("long"), F.col("n2").cast("long")), by)


def exact_two_sided_p(n1: np.ndarray, n2: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Exact two-sided p of U for untied samples: 2 P(U <= min(U, n1 n2 - U)), capped at 1.

    The counts of arrangements by U are the coefficients of the Gaussian binomial
    [n1 + n2 choose m]_q with m = min(n1, n2), built as a product of m factors.
    """
    out = np.full(len(n1), np.nan)
    for idx, (a, b, stat) in enumerate(zip(n1, n2, u)):
        m, n = int(min(a, b)), int(max(a, b))
        size = m * n + 1
        coef = np.zeros(size)
        coef[0] = 1.0
        for i in range(1, m + 1):
            shift = n + i
            if shift < size:
                coef[shift:] -= coef[:size - shift].copy()
            for r in range(i):
                coef[r::i] = np.cumsum(coef[r::i])
        low = int(round(min(stat, a * b - stat)))
        p = 2.0 * coef[: low + 1].sum() / coef.sum()
        out[idx] = min(1.0, p)
    return out


@F.pandas_udf(T.DoubleType())
def _exact_p_udf(n1: pd.Series, n2: pd.Series, u: pd.Series, use: pd.Series) -> pd.Series:
    out = np.full(len(n1), np.nan)
    mask = use.fillna(False).to_numpy(dtype=bool)
    if mask.any():
        out[mask] = exact_two_sided_p(n1[mask].to_numpy(), n2[mask].to_numpy(), u[mask].to_numpy())
    return pd.Series(out)


def mann_whitney_pairs(df: DataFrame, by: Sequence[str], group: str, value: str,
                       min_size: int = 2, alpha: float = 0.05) -> DataFrame:
    """All pairs g1 < g2 per ``by`` key: n1, n2, median1, median2, statistic (U of g1),
    tie_term, method, p_value_raw, p_value_corrected (Bonferroni over the key's pairs)
    and significant_after_correction (p_value_raw <= alpha / m).

    p_value_raw is exact when the smaller sample has at most 8 values and no value is
    tied, otherwise the normal approximation with tie and continuity corrections.
    """
    df, keys = with_scope(df, by)
    rows = df.where(F.col(group).isNotNull())
    freq = value_frequencies(rows, keys + [group], value)
    sizes = freq.groupBy(*keys, group).agg(F.sum("count").alias("__n")).where(F.col("__n") >= min_size)
    members = join_on(freq, sizes.select(*keys, group), keys + [group])
    partners = sizes.select(*keys, F.col(group).alias("__partner"))
    # Without keys there is no column to join on; one row a group then goes to every task.
    paired = join_on(members, F.broadcast(partners) if keys == [SCOPE] else partners, keys).where(F.col(group) != F.col("__partner"))
    first = F.col(group) < F.col("__partner")
    spread = paired.select(
        *keys, F.least(group, "__partner").alias("g1"), F.greatest(group, "__partner").alias("g2"), value,
        F.when(first, F.col("count")).otherwise(0).cast("long").alias("a"),
        F.when(first, 0).otherwise(F.col("count")).cast("long").alias("b"))
    pair_keys = keys + ["g1", "g2"]
    merged = spread.groupBy(*pair_keys, value).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    cum = cumulative_counts(merged, pair_keys, value, ["a", "b"])
    t = (F.col("a") + F.col("b")).cast("double")
    out = cum.groupBy(*pair_keys).agg(
        F.first("total_a").cast("long").alias("n1"), F.first("total_b").cast("long").alias("n2"),
        F.sum(F.col("a") * (F.col("below_b") + F.col("b") / 2.0)).alias("statistic"),
        F.sum(t * t * t - t).alias("tie_term"),
        *quantile_pick(value, "a", "below_a", "total_a", 0.5, "median1"),
        *quantile_pick(value, "b", "below_b", "total_b", 0.5, "median2"))
    out = quantile_finish(quantile_finish(out, "n1", 0.5, "median1"), "n2", 0.5, "median2")
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    big_n = n1 + n2
    s = F.sqrt(n1 * n2 / 12.0 * ((big_n + 1) - F.col("tie_term") / (big_n * (big_n - 1))))
    z = (F.abs(F.col("statistic") - n1 * n2 / 2.0) - 0.5) / s
    normal_p = F.when(s > 0, F.least(F.lit(1.0), 2.0 * normal_upper_tail(z))).otherwise(F.lit(1.0))
    exact = (F.least(F.col("n1"), F.col("n2")) <= EXACT_MAX_SMALLER) & (F.col("tie_term") == 0)
    out = out.withColumn("__exact", exact)
    # The exact distribution runs in Python, so only the pairs that need it go there.
    exact_rows = out.where(F.col("__exact")).withColumn("method", F.lit("exact")).withColumn(
        "p_value_raw", _exact_p_udf("n1", "n2", "statistic", "__exact"))
    normal_rows = out.where(~F.col("__exact")).withColumn("method", F.lit("normal")).withColumn(
        "p_value_raw", normal_p)
    out = exact_rows.unionByName(normal_rows)
    m = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = (out.withColumn("__m", m)
           .withColumn("p_value_corrected", F.least(F.lit(1.0), F.col("__m") * F.col("p_value_raw")))
           .withColumn("significant_after_correction", F.col("p_value_raw") <= alpha / F.col("__m")))
    out = out.select(*keys, "g1", "g2", "n1", "n2", "median1", "median2", "statistic", "tie_term",
                     "method", "p_value_raw", "p_value_corrected", "significant_after_correction")
    return drop_scope(out, by)
