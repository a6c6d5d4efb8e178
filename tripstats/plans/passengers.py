"""Does the number of passengers change the amount?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.operators.anova import group_moments, one_way_anova
from tripstats.operators.keys import join_on, merge_results, one_row_broadcast, with_scope
from tripstats.operators.mann_whitney import mann_whitney_pairs
from tripstats.plans.earnings import correlation_value, pearson
from tripstats.plans.ingest import clean_trips

GROUP, AMOUNT = "n_passengers", "total_amount"


def passenger_effect(trips: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Significant Mann-Whitney pairs of passenger counts, with their trips and means, and
    on every row the ANOVA across counts and the passengers-amount correlation."""
    rows, keys = with_scope(trips.select(GROUP, AMOUNT), [])
    pairs = mann_whitney_pairs(rows, keys, GROUP, AMOUNT, alpha=alpha).where(F.col("p_value_raw") < alpha)
    means = group_moments(rows, keys + [GROUP], AMOUNT).select(*keys, GROUP, "mean")
    pairs = join_on(pairs, means.withColumnRenamed(GROUP, "g1").withColumnRenamed("mean", "mean1"), keys + ["g1"])
    pairs = join_on(pairs, means.withColumnRenamed(GROUP, "g2").withColumnRenamed("mean", "mean2"), keys + ["g2"])
    aov = one_way_anova(rows, keys, GROUP, AMOUNT, alpha=alpha).select(
        *keys, F.col("f_statistic").alias("anova_f"), F.col("p_value").alias("anova_p"))
    corr = rows.groupBy(*keys).agg(*pearson(GROUP, AMOUNT)).select(*keys, correlation_value().alias("pearson_r"))
    totals = merge_results([aov, corr], keys)
    out = join_on(pairs, one_row_broadcast(totals, keys), keys)
    return out.select(F.col("g1").cast("int"), F.col("g2").cast("int"), F.col("n1").alias("trips1"),
                      F.col("n2").alias("trips2"), "mean1", "mean2", "p_value_raw", "anova_f", "anova_p", "pearson_r")


def run_passenger_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_effect(clean_trips(spark, data_dir))
