"""Tipping by pickup zone: rate of revenue, mean tip and chance of a tip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.functions import recode as R
from tripstats.operators.keys import rank_column
from tripstats.plans.ingest import clean_trips

ZONE = "pickup_colombo_id"
METRICS = ["tip_rate", "avg_tip", "tip_probability"]


def zone_tipping(trips: DataFrame) -> DataFrame:
    """Per zone: tip_rate = sum(tip) / sum(total), avg_tip = sum(tip) / trips,
    tip_probability = share of trips with a tip, trips."""
    agg = trips.groupBy(ZONE).agg(
        F.sum("tip").alias("__tips"), F.sum("total_amount").alias("__total"),
        F.count(F.when(F.col("tip") > 0, 1)).alias("__tipped"), F.count(F.lit(1)).cast("long").alias("trips"))
    return agg.select(ZONE, F.try_divide("__tips", "__total").alias("tip_rate"),
                      (F.col("__tips") / F.col("trips")).alias("avg_tip"),
                      (F.col("__tipped") / F.col("trips")).alias("tip_probability"), "trips")


def min_max_scaled(df: DataFrame, columns) -> DataFrame:
    """(x - min) / (max - min) over all rows of a small result table; null when max = min.

    The window has no partition on purpose: it runs on one row per zone.
    """
    everything = Window.partitionBy()
    for c in columns:
        lo, hi = F.min(c).over(everything), F.max(c).over(everything)
        df = df.withColumn(f"{c}_scaled", F.when(hi > lo, (F.col(c) - lo) / (hi - lo)))
    return df


def tipping_analysis(trips: DataFrame) -> DataFrame:
    out = min_max_scaled(zone_tipping(trips), METRICS)
    return out.withColumn("rate_rank", rank_column([], [F.desc("tip_rate"), F.asc(ZONE)]))


def tipping_mean_ratio(trips: DataFrame) -> DataFrame:
    """Mean of per-trip tip ratios and mean tip, rounded half-even to 2 places."""
    return trips.groupBy(ZONE).agg(
        F.bround(F.avg(R.tip_ratio()), 2).alias("mean_tip_ratio"), F.bround(F.avg("tip"), 2).alias("avg_tip"),
        F.avg(F.when(F.col("tip") > 0, 1.0).otherwise(0.0)).alias("tip_probability"),
        F.count(F.lit(1)).cast("long").alias("trips"))


def tipping_overview(trips: DataFrame) -> DataFrame:
    """Unweighted means across zones of the three tipping metrics, and the zone count."""
    return zone_tipping(trips).agg(
        F.avg("tip_rate").alias("mean_tip_rate"), F.avg("avg_tip").alias("mean_avg_tip"),
        F.avg("tip_probability").alias("mean_tip_probability"), F.count(F.lit(1)).cast("long").alias("zones"))


def run_tipping_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return tipping_analysis(clean_trips(spark, data_dir))


def run_tipping_mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return tipping_mean_ratio(clean_trips(spark, data_dir))


def run_tipping_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return tipping_overview(clean_trips(spark, data_dir))
