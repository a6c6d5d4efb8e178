"""Whether male and female drivers earn differently on comparable trips."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.functions.distributions import t_p_value
from tripstats.operators.cell_regression import fit_cells
from tripstats.plans.fare_model import FARE_DESIGN, with_features
from tripstats.plans.ingest import clean_trips
from tripstats.session import checkpoint_root


def gender_gap_adjusted(trips: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One row: the gap in amount between male and female drivers, raw and on comparable trips, with its test.

    The adjusted gap is the male flag's coefficient beside zones, passengers, weekday, shift and duration.
    Trips of one driver resemble each other, so the standard error adds up deviations within drivers before
    it squares them, and counts drivers and not trips. What is undefined is null: the adjusted gap if
    the other features tell a driver's gender, its test if there is one driver or no deviation.
    """
    checkpoint_root(trips.sparkSession)
    amount, male = replace(FARE_DESIGN, label="total_amount"), replace(FARE_DESIGN, flags=("is_day",), label="is_male")
    table = with_features(trips).select("cab_driver_id", *amount.categories, *amount.flags, amount.measure, amount.label).checkpoint(eager=True)
    fit = fit_cells(table, amount)
    # What is left of the amount, and of the male flag, once the other features are accounted for.
    e, u = F.col("total_amount") - fit.predict(), F.col("is_male") - fit_cells(table, male).predict()
    is_male = F.col("is_male") == 1
    drivers = table.select("*", e.alias("e"), u.alias("u")).groupBy("cab_driver_id").agg(
        F.count(F.when(is_male, 1)).alias("male_n"), F.count(F.when(~is_male, 1)).alias("female_n"),
        F.sum(F.when(is_male, F.col("total_amount"))).alias("male_amount"), F.sum(F.when(~is_male, F.col("total_amount"))).alias("female_amount"),
        F.sum(F.col("u") * F.col("e")).alias("s"), F.sum(F.col("u")**2).alias("uu"))
    sums = drivers.agg(F.count(F.lit(1)).alias("drivers"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("male_n", "female_n")],
                       *[F.sum(c).alias(c) for c in ("male_amount", "female_amount", "uu")], F.sum(F.col("s")**2).alias("ss"))
    male_mean, female_mean = F.try_divide("male_amount", "male_n"), F.try_divide("female_amount", "female_n")
    # Sums that are zero but for rounding count as zero.
    rarer = F.least("male_n", "female_n")
    free = (rarer > 0) & (F.col("uu") > 1e-9 * rarer)
    error = F.when(free & (F.col("drivers") > 1), F.sqrt(F.col("drivers") / (F.col("drivers") - 1) * F.col("ss")) / F.col("uu"))
    found = sums.select("male_n", "female_n", "drivers", (male_mean - female_mean).alias("raw_gap"),
                        F.when(free, F.lit(fit.numbers["is_male"])).alias("adjusted_gap"), error.alias("std_error"),
                        (error > 1e-10 * F.greatest(male_mean, female_mean)).alias("varies"))
    found = found.withColumn("t_statistic", F.when(F.col("varies"), F.col("adjusted_gap") / F.col("std_error"))).drop("varies")
    return found.withColumn("p_value", t_p_value("t_statistic", F.col("drivers") - 1)).withColumn("significant", F.col("p_value") < alpha)


def run_gender_gap_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_gap_adjusted(clean_trips(spark, data_dir))
