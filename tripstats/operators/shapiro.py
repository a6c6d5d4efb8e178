"""Shapiro-Wilk normality test per group, with Royston's approximations.

W needs the Blom scores m_i = Phi^-1((i - 3/8) / (n + 1/4)) of all positions in sorted order.
Equal values hold a run of positions, known from the positioned frequency table, and only
the sum of a run's scores matters. The scores have a closed integral, so the Euler-Maclaurin
formula gives such a sum at once, however long the run is. Only the outermost ``TAIL`` positions
on either side, where scores bend too much for it, are added one by one. The work follows the
number of distinct values; no row is made for a single trip.

Weights follow Royston (1992): the one or two extreme weights get polynomial corrections
in u = 1/sqrt(n), the rest are m_i / sqrt(phi). The p-value uses Royston's normalising
transformation (separate forms for n = 4..11 and n >= 12; exact for n = 3). It is
calibrated up to n = 5000; larger groups are still computed and flagged ``large_n``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstats.functions.distributions import normal_quantile, normal_upper_tail, poly
from tripstats.operators.keys import drop_scope, join_on, with_scope
from tripstats.operators.quantiles import positioned_frequencies

#: Positions from either end whose scores are added one by one.
TAIL = 100
CALIBRATED_MAX_N = 5000

# Royston (1992): corrections of the largest and second-largest weights, in powers of 1/sqrt(n).
_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# Royston (1992): mean and log standard deviation of the transformed W, n = 4..11 (powers of n).
_SMALL_GAMMA = [-2.273, 0.459]
_SMALL_MU = [0.544, -0.39978, 0.025054, -6.714e-4]
_SMALL_SIGMA = [1.3822, -0.77857, 0.062767, -0.0020322]
# Royston (1992): the same for n >= 12, in powers of ln(n).
_LARGE_MU = [-1.5861, -0.31082, -0.083751, 0.0038915]
_LARGE_SIGMA = [-0.4803, -0.082676, 0.0030302]


def shapiro_wilk(df: DataFrame, by: Sequence[str], value: str, alpha: float = 0.05) -> DataFrame:
    """Per ``by`` key: n, w, p_value, is_normal (p > alpha) and status.

    status is 'too_few' (n < 3), 'constant' (no spread), 'large_n' (n > 5000, still
    computed) or 'ok'; results are null for the first two.
    """
    df, keys = with_scope(df, by)
    out = _shapiro(df, keys, value, alpha)
    return drop_scope(out.select(*keys, "n", "w", "p_value", "is_normal", "status"), by)


def summary_with_normality(df: DataFrame, by: Sequence[str], value: str, alpha: float = 0.05) -> DataFrame:
    """Per ``by`` key, from one pass over the sorted positions: n, mean, var (sample),
    median (interpolated) and the Shapiro-Wilk columns."""
    df, keys = with_scope(df, by)
    out = _shapiro(df, keys, value, alpha)
    return drop_scope(out.select(*keys, "n", F.col("__mean").alias("mean"), F.col("__var").alias("var"), "median",
                                 "w", "p_value", "is_normal", "status"), by)


def _with_run_sum(df: DataFrame, name: str, first, last, n, power: int) -> DataFrame:
    """Add the sum of the scores (``power`` 1) or of their squares (2) over positions ``first`` to ``last``; 0 if there are none.

    Each step makes columns that the next one reads, which keeps the expressions small.
    """
    whole = lambda a, b: F.when(a <= b, F.sequence(a, F.greatest(a, b))).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumns({"__first": first.cast("long"), "__last": last.cast("long"), "__n": n.cast("double")})
    df = df.withColumns({"__low": F.least(F.lit(TAIL).cast("long"), F.col("__last")),
                         "__high": F.greatest(F.col("__n").cast("long") - TAIL, F.lit(TAIL).cast("long"))})
    outer = F.concat(whole(F.col("__first"), F.col("__low")), whole(F.greatest(F.col("__first"), F.col("__high") + 1), F.col("__last")))
    place = lambda i: (i - 0.375) / (F.col("__n") + 0.25)
    a, b = F.greatest(F.col("__first"), F.lit(TAIL + 1).cast("long")), F.least(F.col("__last"), F.col("__high"))
    df = df.withColumns({"__outer": F.transform(outer, place), "__pa": F.when(a <= b, place(a - 0.5)), "__pb": F.when(a <= b, place(b + 0.5))})
    square = (lambda z: z) if power == 1 else (lambda z: z * z)
    df = df.withColumns({"__outer": F.transform("__outer", normal_quantile),
                         "__za": normal_quantile(F.col("__pa")), "__zb": normal_quantile(F.col("__pb"))})
    slope = lambda z: math.sqrt(2 * math.pi) * F.exp(z * z / 2) / (F.col("__n") + 0.25)
    df = df.withColumns({"__sa": slope(F.col("__za")), "__sb": slope(F.col("__zb"))})

    def integral(end: str):
        """Terms of the Euler-Maclaurin formula at a half position."""
        p, z, slope = F.col(f"__p{end}"), F.col(f"__z{end}"), F.col(f"__s{end}")
        if power == 1:
            return -1 / slope - slope / 24 + 7 / 5760 * slope * slope * slope * (1 + 2 * z * z)
        return (F.col("__n") + 0.25) * p - z / slope - z * slope / 12 + 7 / 5760 * slope * slope * slope * (8 * z + 4 * z * z * z)

    tails = F.aggregate("__outer", F.lit(0.0), lambda total, z: total + square(z))
    return df.withColumn(name, tails + F.coalesce(integral("b") - integral("a"), F.lit(0.0))).drop(
        "__first", "__last", "__n", "__low", "__high", "__outer", "__pa", "__pb", "__za", "__zb", "__sa", "__sb")


def _shapiro(df: DataFrame, keys: list, value: str, alpha: float) -> DataFrame:
    pos = positioned_frequencies(df, keys, value)
    x, count = F.col(value).cast("double"), F.col("count").cast("double")
    first, last = F.col("below") + 1, F.col("below") + F.col("count")
    edge = F.when(F.col("total") > 5, 2).otherwise(1)
    pos = _with_run_sum(pos, "__scores", F.greatest(first, edge + 1), F.least(last, F.col("total") - edge), F.col("total"), 1)
    at = lambda k: F.max(F.when((first <= k) & (k <= last), x))
    # Values are taken from a typical one, so that squares of large, close amounts keep their digits.
    centred = pos.groupBy(*keys).agg((F.sum(x * count) / F.sum(count)).alias("__mean"))
    gap = F.col(value).cast("double") - F.col("__mean")
    pos = join_on(pos, centred, keys)
    agg = pos.groupBy(*keys).agg(
        F.first("total").cast("long").alias("n"), F.first("__mean").alias("__mean"),
        F.sum(F.col("__scores") * gap).alias("__mid"), F.sum(gap * gap * count).alias("__ss"),
        at(F.lit(1)).alias("__x1"), at(F.lit(2)).alias("__x2"), at(F.col("total") - 1).alias("__xn1"), at(F.col("total")).alias("__xn"),
        F.min(x).alias("__least"), F.max(x).alias("__most"),
        at(F.floor((F.col("total") - 1) / 2.0) + 1).alias("__med_lo"), at(F.ceil((F.col("total") - 1) / 2.0) + 1).alias("__med_hi"))
    size = F.col("n").cast("double")
    agg = _with_run_sum(agg, "__s", F.lit(1), F.col("n"), F.col("n"), 2).withColumns({
        "__pn": (size - 0.375) / (size + 0.25), "__pn1": F.when(F.col("n") > 1, (size - 1.375) / (size + 0.25))})
    agg = agg.withColumns({
        "__mn": normal_quantile(F.col("__pn")), "__mn1": normal_quantile(F.col("__pn1")),
        "__var": F.when(F.col("n") > 1, F.when(F.col("__least") == F.col("__most"), 0.0).otherwise(F.col("__ss") / (size - 1)))})
    agg = agg.withColumn("median", (F.col("__med_lo") + F.col("__med_hi")) / 2.0)
    nn = F.col("n").cast("double")
    u = 1.0 / F.sqrt(nn)
    root_s = F.sqrt(F.col("__s"))
    a_n = F.col("__mn") / root_s + poly(_C1, u)
    a_n1 = F.col("__mn1") / root_s + poly(_C2, u)
    phi = F.when(F.col("n") > 5,
                 (F.col("__s") - 2 * F.col("__mn") ** 2 - 2 * F.col("__mn1") ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)) \
        .otherwise((F.col("__s") - 2 * F.col("__mn") ** 2) / (1 - 2 * a_n ** 2))
    weighted = (a_n * (F.col("__xn") - F.col("__x1"))
                + F.when(F.col("n") > 5, a_n1 * (F.col("__xn1") - F.col("__x2"))).otherwise(0.0)
                + F.coalesce(F.col("__mid"), F.lit(0.0)) / F.sqrt(phi))
    weighted = F.when(F.col("n") == 3, math.sqrt(0.5) * (F.col("__xn") - F.col("__x1"))).otherwise(weighted)
    ss = (nn - 1) * F.col("__var")
    status = (F.when(F.col("n") < 3, "too_few").when(~(ss > 0), "constant")
              .when(F.col("n") > CALIBRATED_MAX_N, "large_n").otherwise("ok"))
    out = agg.withColumn("status", status).withColumn(
        "w", F.when(F.col("status").isin("ok", "large_n"), F.least(F.lit(1.0), weighted * weighted / ss)))
    w = F.col("w")
    one_minus = F.lit(1.0) - w
    gamma = poly(_SMALL_GAMMA, nn)
    small_y = -F.log(gamma - F.log(one_minus))
    small_z = (small_y - poly(_SMALL_MU, nn)) / F.exp(poly(_SMALL_SIGMA, nn))
    ln_n = F.log(nn)
    large_z = (F.log(one_minus) - poly(_LARGE_MU, ln_n)) / F.exp(poly(_LARGE_SIGMA, ln_n))
    p3 = F.greatest(F.lit(0.0), 6.0 / math.pi * (F.asin(F.sqrt(w)) - math.asin(math.sqrt(0.75))))
    p = (F.when(w.isNull(), F.lit(None).cast("double"))
         .when(F.col("n") == 3, p3)
         .when(w >= 1.0, F.lit(1.0))
         .when(F.col("n") <= 11,
               F.when(F.log(one_minus) >= gamma, F.lit(0.0)).otherwise(normal_upper_tail(small_z)))
         .otherwise(normal_upper_tail(large_z)))
    return out.withColumn("p_value", p).withColumn("is_normal", F.col("p_value") > alpha)
