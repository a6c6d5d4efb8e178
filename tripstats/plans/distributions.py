"""The numbers behind the amount charts: histograms, box plots and a duration-amount grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.functions import recode as R
from tripstats.operators.histogram import auto_bin_histogram, box_summary, equal_width_histogram, grid_counts
from tripstats.plans.ingest import clean_trips

AMOUNT = "total_amount"
GENDER_BINS, WEEKEND_BINS = 30, 25


def gender_side() -> F.Column:
    return F.when(R.is_male("gender") == 1, "M").otherwise("other")


def group_histogram(trips: DataFrame) -> DataFrame:
    """Amount histograms by gender (30 bins) and by weekend or weekday (25 bins), each
    over its group's own range, in one plan: every trip is tagged once per grouping."""
    tagged = trips.select(AMOUNT, F.inline(F.array(
        F.struct(F.lit("gender").alias("grouping"), gender_side().alias("grp")),
        F.struct(F.lit("weekend").alias("grouping"), R.weekend_side("trip_date").alias("grp")))))
    tagged = tagged.where(F.col("grp").isNotNull())
    bins = F.when(F.col("grouping") == "gender", GENDER_BINS).otherwise(WEEKEND_BINS)
    out = equal_width_histogram(tagged, ["grouping", "grp"], AMOUNT, bins)
    return out.select("grouping", "grp", "bin", "edge_lo", "edge_hi", "count", "n", "mean")


def auto_histogram(trips: DataFrame) -> DataFrame:
    out = auto_bin_histogram(trips.withColumn("grp", gender_side()), ["grp"], AMOUNT)
    return out.select("grp", "bin", "bins", "edge_lo", "edge_hi", "count")


def weekend_box_summary(trips: DataFrame) -> DataFrame:
    sided = trips.withColumn("grp", R.weekend_side("trip_date")).where(F.col("grp").isNotNull())
    return box_summary(sided, ["grp"], AMOUNT)


def scatter_density(trips: DataFrame, bins: int = 40) -> DataFrame:
    return grid_counts(trips, [], "duration_min", AMOUNT, bins)


def run_group_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_histogram(clean_trips(spark, data_dir))


def run_auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return auto_histogram(clean_trips(spark, data_dir))


def run_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_box_summary(clean_trips(spark, data_dir))


def run_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return scatter_density(clean_trips(spark, data_dir))
