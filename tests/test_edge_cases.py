"""Inputs at the edge: one driver, no rows, texts that CSV finds hard."""

from pyspark.sql import functions as F

from tripstats import schemas
from tripstats.operators.regression import fit_least_squares
from tripstats.plans import earnings, passengers, zones
from tripstats.plans.group_tests import group_tests
from tripstats.plans.ingest import clean_trips


def test_one_driver_owns_every_trip(spark, small_dir):
    trips = clean_trips(spark, small_dir).withColumn("cab_driver_id", F.lit(7).cast("long"))
    row = earnings.driver_tip_ttest(trips).collect()
    assert len(row) == 1 and row[0].rest_trips == 0 and row[0].p_value is None


def test_correlation_of_no_trips_has_a_row_for_each_pair(spark):
    rows = earnings.pearson_correlation(spark.createDataFrame([], schemas.CLEAN_TRIPS)).collect()
    assert sorted((r.x, r.pairs, r.r) for r in rows) == [("duration_min", 0, None), ("n_passengers", 0, None)]


def test_tests_of_no_trips_have_a_row_each(spark):
    none = spark.createDataFrame([], schemas.CLEAN_TRIPS)
    weekend = earnings.weekend_earnings(none).collect()
    assert [(r.weekend_n, r.weekday_n, r.weekend_mean, r.equal_variances, r.p_value) for r in weekend] == [(0, 0, None, False, None)]
    gender = earnings.gender_earnings(none).collect()
    assert [(r.male_n, r.female_n, r.night_trip_mean, r.p_value) for r in gender] == [(0, 0, None, None)]
    pooled = earnings.ttest_pooled(none).collect()
    assert sorted((r.comparison, r.alternative, r.n_a, r.n_b, r.df, r.p_value) for r in pooled) == [
        ("gender", "two-sided", 0, 0, None, None), ("weekend", "greater", 0, 0, None, None)]
    prices = spark.createDataFrame([], "flag string, price double")
    assert sorted(map(tuple, group_tests(prices, "flag", "price").collect())) == [
        ("anova", 0, 0, None, None, "too_few_groups"), ("levene", 0, 0, None, None, "too_few_groups")]


def test_no_cartesian_product_without_broadcasts(spark, small_dir):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        trips = clean_trips(spark, small_dir)
        for job in (zones.zone_profitability, passengers.passenger_effect, earnings.driver_tip_ttest):
            plan = job(trips)._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" not in plan, job.__name__
    finally:
        spark.conf.set(setting, before)


def test_constant_feature_has_no_deviation(spark):
    rows = spark.range(100_003).select(F.array(F.lit(0.1), F.col("id").cast("double")).alias("x"), F.lit(1.0).alias("y"))
    deviation = fit_least_squares(rows, "x", "y", 2).feature_std
    assert deviation[0] == 0.0 and deviation[1] > 0
