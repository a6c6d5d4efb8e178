"""Earnings by driver, gender, shift, weekday and passengers; the two-sample tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.functions import recode as R
from tripstats.functions.distributions import t_p_value
from tripstats.operators.keys import join_on, merge_results, one_row_broadcast, rank_column, with_scope
from tripstats.operators.ttest import two_sample_ttest
from tripstats.plans.ingest import clean_trips
from tripstats.plans.prepare import with_segments

AMOUNT = "total_amount"


def night_trips(trips: DataFrame) -> DataFrame:
    """Trips whose shift is not exactly 'Day' (null included)."""
    return trips.where(R.is_day("pickup_time") == 0)


def driver_night_means(trips: DataFrame) -> DataFrame:
    """Per driver with a night trip: night trips, mean night amount, share with the male flag."""
    return night_trips(trips).groupBy("cab_driver_id").agg(
        F.count(F.lit(1)).cast("long").alias("night_trips"), F.avg(AMOUNT).alias("mean_amount"),
        F.avg(R.is_male("gender")).alias("male_share"))


def night_mean(trips: DataFrame) -> DataFrame:
    """Night trips, their mean amount, drivers with a night trip, and the mean of the
    drivers' night means (each driver weighs the same). Two aggregation levels, no join."""
    per_driver = night_trips(trips).groupBy("cab_driver_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("s"), F.avg(AMOUNT).alias("m"))
    return per_driver.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("night_trips"),
        F.try_divide(F.sum("s"), F.sum("n")).alias("trip_mean"),
        F.count(F.lit(1)).cast("long").alias("drivers"),
        F.avg("m").alias("driver_mean"))


def gender_earnings(trips: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Night means, and a two-sided male-against-female test over all trips (pooled or
    Welch by a Levene check)."""
    night = night_mean(trips).select(F.col("trip_mean").alias("night_trip_mean"),
                                     F.col("driver_mean").alias("night_driver_mean"))
    sided = trips.withColumn("__side", F.when(R.is_male("gender") == 1, "male").otherwise("female"))
    test = two_sample_ttest(sided, [], "__side", AMOUNT, "male", "female", "auto", "two-sided", alpha)
    test = test.select(F.col("n_a").alias("male_n"), F.col("n_b").alias("female_n"),
                       F.col("mean_a").alias("male_mean"), F.col("mean_b").alias("female_mean"),
                       "levene_p", "equal_variances", "t_statistic", "p_value", "significant")
    return merge_results([night, test])


def weekend_earnings(trips: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Weekend and weekday trips, and a one-sided test that weekend trips earn more."""
    sided = trips.withColumn("__side", R.weekend_side("trip_date"))
    test = two_sample_ttest(sided, [], "__side", AMOUNT, "weekend", "weekday", "auto", "greater", alpha)
    return test.select(F.col("n_a").alias("weekend_n"), F.col("n_b").alias("weekday_n"),
                       F.col("mean_a").alias("weekend_mean"), F.col("mean_b").alias("weekday_mean"),
                       "levene_p", "equal_variances", "t_statistic", "p_value", "significant")


def ttest_pooled(trips: DataFrame) -> DataFrame:
    """Student's pooled t: male against the rest (two-sided) and weekend against weekday
    (greater), in one scan: each trip is tagged with its side in both comparisons."""
    gender_side = F.when(R.is_male("gender") == 1, "a").otherwise("b")
    weekend = R.weekend_side("trip_date")
    weekend_side = F.when(weekend == "weekend", "a").when(weekend == "weekday", "b")
    tagged = trips.select(AMOUNT, F.inline(F.array(
        F.struct(F.lit("gender").alias("comparison"), gender_side.alias("side")),
        F.struct(F.lit("weekend").alias("comparison"), weekend_side.alias("side")))))
    test = two_sample_ttest(tagged, ["comparison"], "side", AMOUNT, "a", "b", "pooled", "two-sided")
    # Both comparisons are listed even when there are no trips.
    asked = trips.sparkSession.createDataFrame([("gender",), ("weekend",)], "comparison string")
    test = F.broadcast(asked).join(test, "comparison", "left").fillna(0, ["n_a", "n_b"])
    alternative = F.when(F.col("comparison") == "weekend", "greater").otherwise("two-sided")
    p = F.when(alternative == "greater", t_p_value("t_statistic", "df", "greater")) \
        .otherwise(t_p_value("t_statistic", "df", "two-sided"))
    return test.select("comparison", alternative.alias("alternative"), "n_a", "n_b", "mean_a", "mean_b",
                       "df", "t_statistic", p.alias("p_value"))


def ttest_auto(trips: DataFrame, alternative: str = "two-sided", alpha: float = 0.05) -> DataFrame:
    """Per segment, weekend (a) against weekday (b), pooled or Welch by a Levene check."""
    tagged = with_segments(trips).withColumn("__side", R.weekend_side("trip_date"))
    return two_sample_ttest(tagged, ["segment"], "__side", AMOUNT, "weekend", "weekday", "auto",
                            alternative, alpha)


def group_mean_count(trips: DataFrame) -> DataFrame:
    """Trips and mean amount by the male flag and by the weekend flag, in one scan."""
    tagged = trips.select(AMOUNT, F.inline(F.array(
        F.struct(F.lit("is_male").alias("grouping"), R.is_male("gender").alias("value")),
        F.struct(F.lit("is_weekend").alias("grouping"), R.is_weekend("trip_date").alias("value")))))
    return tagged.groupBy("grouping", "value").agg(
        F.count(F.lit(1)).cast("long").alias("trips"), F.avg(AMOUNT).alias("mean_amount"))


def weekday_means(trips: DataFrame) -> DataFrame:
    per_day = trips.withColumn("day_of_week", R.day_name("trip_date")).groupBy("day_of_week").agg(
        F.count(F.lit(1)).cast("long").alias("trips"), F.avg(AMOUNT).alias("mean_amount"))
    return per_day.withColumn("rank", rank_column([], [F.desc("mean_amount"), F.asc("day_of_week")]))


def passenger_stats(trips: DataFrame) -> DataFrame:
    return trips.groupBy("n_passengers").agg(
        F.count(F.lit(1)).cast("long").alias("trips"), F.avg(AMOUNT).alias("mean_amount"),
        F.avg("duration_min").alias("mean_duration"), F.avg("tip").alias("mean_tip")).orderBy("n_passengers")


def pearson(x: str, y: str) -> list:
    """Aggregates for the sample correlation of complete (x, y) pairs; null when either
    column is constant or there are fewer than two pairs, never an error."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    return [F.count(F.when(both, 1)).cast("long").alias("pairs"),
            F.covar_samp(xs, ys).alias("__cov"), F.stddev_samp(xs).alias("__sx"), F.stddev_samp(ys).alias("__sy")]


def correlation_value() -> F.Column:
    return F.when((F.col("__sx") > 0) & (F.col("__sy") > 0),
                  F.col("__cov") / (F.col("__sx") * F.col("__sy")))


def pearson_correlation(trips: DataFrame, xs=("duration_min", "n_passengers"), y: str = AMOUNT) -> DataFrame:
    """Correlation of each x with y, one row per pair, all from one scan."""
    long = trips.select(F.col(y).cast("double").alias("__y"), F.inline(F.array(*[
        F.struct(F.lit(x).alias("x"), F.col(x).cast("double").alias("__x")) for x in xs])))
    agg = long.groupBy("x").agg(*pearson("__x", "__y"))
    asked = trips.sparkSession.createDataFrame([(x,) for x in xs], "x string")
    return asked.join(agg, "x", "left").select(
        "x", F.lit(y).alias("y"), F.coalesce("pairs", F.lit(0).cast("long")).alias("pairs"), correlation_value().alias("r"))


def duration_fare_fit(trips: DataFrame, x: str = "duration_min") -> DataFrame:
    """Least-squares line of fare on ``x``: n, intercept, slope, R squared."""
    fare = R.fare()
    agg = trips.select(F.col(x).cast("double").alias("__x"), fare.alias("__y")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("__x").alias("__mx"), F.avg("__y").alias("__my"),
        F.covar_samp("__x", "__y").alias("__cov"), F.var_samp("__x").alias("__vx"), F.var_samp("__y").alias("__vy"))
    slope = F.when(F.col("__vx") > 0, F.col("__cov") / F.col("__vx"))
    r2 = F.when((F.col("__vx") > 0) & (F.col("__vy") > 0),
                F.col("__cov") * F.col("__cov") / (F.col("__vx") * F.col("__vy")))
    intercept = F.coalesce(F.col("__my") - slope * F.col("__mx"), F.col("__my"))
    return agg.select("n", intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"))


def driver_tip_ttest(trips: DataFrame, value: str = "tip", alpha: float = 0.05) -> DataFrame:
    """Per driver, Welch's two-sided test of the driver's trips against all other trips.

    The rest of the fleet is never materialised per driver: its count, mean and sum of
    squared deviations follow from the fleet totals minus the driver's own moments
    (Chan et al.'s pairwise update run backwards), so the job is one aggregation per
    driver plus one global row.
    """
    rows = trips.where(F.col(value).isNotNull())
    per = rows.groupBy("cab_driver_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("m"), F.var_samp(value).alias("v"))
    per, keys = with_scope(per, [])
    fleet = rows.agg(F.count(F.lit(1)).alias("__big_n"), F.avg(value).alias("__big_m"),
                     F.var_samp(value).alias("__big_v"))
    fleet, _ = with_scope(fleet, [])
    joined = join_on(per, one_row_broadcast(fleet, keys), keys)
    n, big_n = F.col("n").cast("double"), F.col("__big_n").cast("double")
    rest_n = big_n - n
    rest_m = (big_n * F.col("__big_m") - n * F.col("m"))
    rest_m = F.try_divide(rest_m, rest_n)
    delta = F.col("m") - rest_m
    rest_ss = ((big_n - 1) * F.col("__big_v") - (n - 1) * F.coalesce(F.col("v"), F.lit(0.0))
               - delta * delta * n * rest_n / big_n)
    rest_v = F.greatest(F.lit(0.0), rest_ss) 
    rest_v = F.try_divide(rest_v, rest_n - 1)
    qa, qb = F.col("v") / n, F.try_divide(rest_v, rest_n)
    se = F.sqrt(qa + qb)
    ok = (F.col("n") >= 2) & (rest_n >= 2) & (se > 0)
    df = F.try_divide((qa + qb) ** 2, F.try_divide(qa ** 2, n - 1) + F.try_divide(qb ** 2, rest_n - 1))
    out = joined.select(
        "cab_driver_id", F.col("n").cast("long").alias("trips"), F.col("m").alias("mean_tip"),
        rest_n.cast("long").alias("rest_trips"), rest_m.alias("rest_mean_tip"),
        F.when(ok, delta / se).alias("t_statistic"), F.when(ok, df).alias("df"))
    out = out.withColumn("p_value", t_p_value("t_statistic", "df", "two-sided"))
    return out.withColumn("significant", F.col("p_value") < alpha)


def run_driver_tip_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_tip_ttest(clean_trips(spark, data_dir))


def run_night_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return night_mean(clean_trips(spark, data_dir))


def run_driver_night_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_night_means(clean_trips(spark, data_dir))


def run_gender_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_earnings(clean_trips(spark, data_dir))


def run_weekend_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_earnings(clean_trips(spark, data_dir))


def run_ttest_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ttest_pooled(clean_trips(spark, data_dir))


def run_ttest_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    return ttest_auto(clean_trips(spark, data_dir))


def run_group_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_mean_count(clean_trips(spark, data_dir))


def run_weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_means(clean_trips(spark, data_dir))


def run_passenger_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return passenger_stats(clean_trips(spark, data_dir))


def run_pearson_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pearson_correlation(clean_trips(spark, data_dir))


def run_duration_fare_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_fare_fit(clean_trips(spark, data_dir))
