"""Per-trip recodes: analysis-ready and model-ready tables and single-column derivations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.functions import recode as R
from tripstats.operators.keys import join_on
from tripstats.plans.ingest import clean_trips, latest_exports
from tripstats.sources.tables import read_cab_trips


def prepare_trips(trips: DataFrame) -> DataFrame:
    """Flags for gender, shift and weekend, zone ids as text, weekday name."""
    return trips.select(
        "trip_id", "cab_driver_id",
        R.is_male("gender").alias("is_male"), R.is_day("pickup_time").alias("is_day"),
        F.col("pickup_colombo_id").cast("string").alias("pickup_zone"),
        F.col("dropoff_colombo_id").cast("string").alias("dropoff_zone"),
        "n_passengers", "trip_date", R.day_name("trip_date").alias("day_of_week"),
        R.is_weekend("trip_date").alias("is_weekend"),
        "duration_min", "tip", "total_amount")


def prepare_model_input(trips: DataFrame) -> DataFrame:
    """Fare in place of the total, binary flags and the weekday number; zones stay ints."""
    return trips.select(
        "trip_id", "cab_driver_id",
        R.is_male("gender").alias("is_male"), R.is_day("pickup_time").alias("is_day"),
        "pickup_colombo_id", "dropoff_colombo_id", "n_passengers", "trip_date",
        R.day_number("trip_date").alias("day_number"), "duration_min", "tip",
        R.fare().alias("fare"))


def with_segments(trips: DataFrame, segments: dict[str, Column] | None = None) -> DataFrame:
    """Each trip once in every segment it belongs to.

    ``segments`` maps names to conditions on the trips' columns. Without it a trip is in
    'Overall' and in its gender-by-shift segment.
    """
    if segments is not None:
        names = [F.when(condition, F.lit(name)) for name, condition in segments.items()]
        return trips.withColumn("segment", F.explode(F.array_compact(F.array(*names))))
    seg = R.segment_name(R.is_male("gender"), R.is_day("pickup_time"))
    return trips.withColumn("segment", F.explode(F.array(F.lit("Overall"), seg)))


def segment_tagging(trips: DataFrame) -> DataFrame:
    return with_segments(trips).select("trip_id", "segment")


def round_to_int(raw: DataFrame) -> DataFrame:
    return raw.select("trip_id", "export_ts", "dropoff_colombo_id",
                      R.round_half_even("dropoff_colombo_id").alias("dropoff_rounded"))


def binary_flags(raw: DataFrame) -> DataFrame:
    return raw.select("trip_id", "export_ts", R.is_male("gender").alias("is_male"),
                      R.is_day("pickup_time").alias("is_day"))


def day_calendar(raw: DataFrame) -> DataFrame:
    return raw.select("trip_id", "export_ts", "trip_date", R.day_name("trip_date").alias("day_of_week"),
                      R.day_number("trip_date").alias("day_number"), R.is_weekend("trip_date").alias("is_weekend"))


def fare_target(trips: DataFrame) -> DataFrame:
    return trips.select("trip_id", R.fare().alias("fare"))


def tip_ratio(raw: DataFrame) -> DataFrame:
    return raw.select("trip_id", "export_ts", R.tip_ratio().alias("tip_ratio"))


def weekend_weekday_split(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("trip_date").isNotNull()).select(
        "trip_id", "export_ts", R.weekend_side("trip_date").alias("side"), "total_amount")


def sentinel_rows(trips: DataFrame) -> DataFrame:
    """Trips dropped off outside the city (zone 0), listed for audit; T is unchanged."""
    return trips.where(F.col("dropoff_colombo_id") == 0)


def guarded_log(df: DataFrame, group: str, value: str, key: str = "trip_id") -> DataFrame:
    """ln(value) per group, unless the group has a value <= 0; then values stay as they are.

    The guard is a per-group minimum joined back (null-safe), not a window, so a large
    group is not gathered into one task.
    """
    rows = df.where(F.col(value).isNotNull()).select(key, group, value)
    lows = rows.groupBy(group).agg(F.min(value).alias("__min"))
    joined = join_on(rows, lows, [group])
    logged = F.col("__min") > 0
    return joined.select(key, group, F.when(logged, F.log(F.col(value))).otherwise(F.col(value)).alias("value"),
                         logged.alias("logged"))


def run_prepare_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_trips(clean_trips(spark, data_dir))


def run_prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_model_input(clean_trips(spark, data_dir))


def run_segment_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_tagging(clean_trips(spark, data_dir))


def run_round_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_to_int(read_cab_trips(spark, data_dir))


def run_binary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_flags(read_cab_trips(spark, data_dir))


def run_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_calendar(read_cab_trips(spark, data_dir))


def run_fare_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_target(clean_trips(spark, data_dir))


def run_tip_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_ratio(read_cab_trips(spark, data_dir))


def run_weekend_weekday_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_weekday_split(read_cab_trips(spark, data_dir))


def run_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinel_rows(clean_trips(spark, data_dir))


def run_guarded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_exports(read_cab_trips(spark, data_dir))
    return guarded_log(latest, "pickup_colombo_id", "total_amount")
