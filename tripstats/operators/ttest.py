"""Two-sample t-tests (Student's pooled, Welch's, or chosen by a Levene check)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstats.functions.distributions import t_p_value
from tripstats.operators.anova import group_moments, levene
from tripstats.operators.keys import aggregate, drop_scope, join_on, one_row_broadcast, with_scope


def two_sample_ttest(df: DataFrame, by: Sequence[str], side: str, value: str,
                     a: str, b: str, method: str = "auto", alternative: str = "two-sided",
                     alpha: float = 0.05) -> DataFrame:
    """Compare ``value`` of rows with ``side == a`` against ``side == b`` per ``by`` key.

    ``method``: 'pooled', 'welch', or 'auto' (pooled when the median-centred Levene p
    exceeds ``alpha``, Welch otherwise, including when that p is undefined).
    Returns n_a, n_b, mean_a, mean_b, levene_p, equal_variances, t_statistic (a - b),
    df, p_value, significant. Null results when a side has fewer than two values or
    the standard error is zero. Without ``by`` there is one row even when ``df`` is empty.
    """
    df, keys = with_scope(df, by)
    rows = df.where(F.col(side).isin(a, b))
    mom = group_moments(rows, keys + [side], value)
    pick = lambda c, s: F.max(F.when(F.col(side) == s, F.col(c)))
    wide = aggregate(
        mom, keys,
        F.coalesce(pick("n", a), F.lit(0)).cast("long").alias("n_a"),
        F.coalesce(pick("n", b), F.lit(0)).cast("long").alias("n_b"),
        pick("mean", a).alias("mean_a"), pick("mean", b).alias("mean_b"),
        pick("var", a).alias("__va"), pick("var", b).alias("__vb"))
    if method == "auto":
        lev = levene(rows, keys, side, value, alpha=alpha).select(*keys, F.col("p_value").alias("levene_p"))
        wide = join_on(wide, one_row_broadcast(lev, keys), keys, "left")
        equal = F.coalesce(F.col("levene_p") > alpha, F.lit(False))
    else:
        wide = wide.withColumn("levene_p", F.lit(None).cast("double"))
        equal = F.lit(method == "pooled")
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    va, vb = F.col("__va"), F.col("__vb")
    pooled_df = na + nb - 2
    pooled_se = F.sqrt(((na - 1) * va + (nb - 1) * vb) / pooled_df * (1 / na + 1 / nb))
    qa, qb = va / na, vb / nb
    welch_se = F.sqrt(qa + qb)
    welch_df = (qa + qb) ** 2 / (qa ** 2 / (na - 1) + qb ** 2 / (nb - 1))
    enough = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    se = F.when(enough, F.when(F.col("equal_variances"), pooled_se).otherwise(welch_se))
    out = (wide.withColumn("equal_variances", equal)
           .withColumn("__se", se)
           .withColumn("df", F.when(enough & (F.col("__se") > 0),
                                    F.when(F.col("equal_variances"), pooled_df).otherwise(welch_df)))
           .withColumn("t_statistic", F.when(F.col("__se") > 0, (F.col("mean_a") - F.col("mean_b")) / F.col("__se")))
           .withColumn("p_value", t_p_value(F.col("t_statistic"), F.col("df"), alternative))
           .withColumn("significant", F.col("p_value") < alpha))
    out = out.select(*keys, "n_a", "n_b", "mean_a", "mean_b", "levene_p", "equal_variances",
                     "t_statistic", "df", "p_value", "significant")
    return drop_scope(out, by)
