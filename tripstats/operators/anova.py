"""One-way ANOVA and the median-centred Levene (Brown-Forsythe) test as aggregations.

Per-group count, mean and sample variance come from one partial-aggregating pass; the
F statistic is then assembled from those few rows per key, so the cost is one scan
plus work proportional to the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstats.functions.distributions import f_upper_tail
from tripstats.operators.keys import aggregate, drop_scope, join_on, with_scope
from tripstats.operators.quantiles import group_medians, usable, value_frequencies


def group_moments(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, n, mean, var): count, mean and sample variance of the usable values."""
    return df.where(usable(value)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var"))


def anova_from_moments(moments: DataFrame, by: Sequence[str], min_size: int = 2,
                       alpha: float = 0.05) -> DataFrame:
    """One row per ``by`` key: groups, n, f_statistic, p_value, significant, status.

    Groups with fewer than ``min_size`` values are left out. ``too_few_groups`` when fewer
    than two groups remain, ``undefined`` when there are no within-group degrees of
    freedom or no within-group spread.
    """
    moments, keys = with_scope(moments, by)
    ok = F.col("n") >= min_size
    w = Window.partitionBy(*keys)
    m = moments.withColumn("__ok", ok).withColumn(
        "__grand", F.sum(F.when(ok, F.col("n") * F.col("mean"))).over(w) / F.sum(F.when(ok, F.col("n"))).over(w))
    agg = aggregate(
        m, keys,
        F.count(F.when(F.col("__ok"), 1)).cast("long").alias("groups"),
        F.coalesce(F.sum(F.when(F.col("__ok"), F.col("n"))), F.lit(0)).cast("long").alias("n"),
        F.sum(F.when(F.col("__ok"), F.col("n") * (F.col("mean") - F.col("__grand")) ** 2)).alias("__ssb"),
        F.sum(F.when(F.col("__ok"), (F.col("n") - 1) * F.col("var"))).alias("__ssw"))
    k, n = F.col("groups"), F.col("n")
    status = (F.when(k < 2, "too_few_groups")
              .when((n - k <= 0) | (F.col("__ssw") <= 0) | F.col("__ssw").isNull(), "undefined")
              .otherwise("ok"))
    f_stat = F.when(status == "ok", (F.col("__ssb") / (k - 1)) / (F.col("__ssw") / (n - k)))
    out = (agg.withColumn("status", status).withColumn("f_statistic", f_stat)
           .withColumn("p_value", f_upper_tail(F.col("f_statistic"), k - 1, n - k))
           .withColumn("significant", F.col("p_value") < alpha)
           .select(*keys, "groups", "n", "f_statistic", "p_value", "significant", "status"))
    return drop_scope(out, by)


def one_way_anova(df: DataFrame, by: Sequence[str], group: str, value: str,
                  min_size: int = 2, alpha: float = 0.05) -> DataFrame:
    """One-way ANOVA of ``value`` across ``group`` within each ``by`` key."""
    df, keys = with_scope(df, by)
    out = anova_from_moments(group_moments(df, keys + [group], value), keys, min_size, alpha)
    return drop_scope(out, by)


def levene(df: DataFrame, by: Sequence[str], group: str, value: str,
           min_size: int = 2, alpha: float = 0.05) -> DataFrame:
    """Brown-Forsythe Levene test: ANOVA of |x - group median| (median interpolated).

    Deviations are taken on the frequency table (one row per distinct value and group,
    weighted by its count), so the raw rows are read once, for the counts.
    Returns (by, groups, n, statistic, p_value, variances_equal, status).
    """
    df, keys = with_scope(df, by)
    rows = df.where(usable(value)).select(*keys, group, value)
    freq = value_frequencies(rows, keys + [group], value)
    medians = group_medians(rows, keys + [group], value, "__median").drop("n")
    centred = join_on(freq, medians, keys + [group]).withColumn(
        "__dev", F.abs(F.col(value) - F.col("__median")))
    out = anova_from_moments(weighted_moments(centred, keys + [group], "__dev"), keys, min_size, alpha)
    out = out.select(*keys, "groups", "n", F.col("f_statistic").alias("statistic"), "p_value",
                     (F.col("p_value") > alpha).alias("variances_equal"), "status")
    return drop_scope(out, by)


def weighted_moments(freq: DataFrame, keys: Sequence[str], value: str, count: str = "count") -> DataFrame:
    """(keys, n, mean, var) of a frequency table (value, count) in one pass."""
    c, x = F.col(count).cast("double"), F.col(value)
    agg = freq.groupBy(*keys).agg(F.sum(c).alias("__n"), F.sum(c * x).alias("__s1"), F.sum(c * x * x).alias("__s2"))
    n = F.col("__n")
    return agg.select(*keys, n.cast("long").alias("n"), (F.col("__s1") / n).alias("mean"),
                      F.when(n > 1, F.greatest(F.lit(0.0), (F.col("__s2") - F.col("__s1") ** 2 / n) / (n - 1))).alias("var"))
