"""Profiling: size and schema, numeric summaries, category counts, date range, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.operators.keys import rank_column
from tripstats.operators.ordering import ordered_positions
from tripstats.operators.quantiles import discrete_quantiles
from tripstats.plans.ingest import clean_trips
from tripstats.plans.prepare import prepare_trips
from tripstats.sources.tables import read_cab_trips

NUMERIC_COLUMNS = ["n_passengers", "duration_min", "tip", "total_amount"]
CATEGORY_COLUMNS = ["is_male", "is_day", "cab_driver_id", "pickup_colombo_id", "dropoff_colombo_id",
                    "day_of_week", "is_weekend", "trip_date"]
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Relative rank error of the approximate quartiles (1 / accuracy of percentile_approx).
APPROX_ACCURACY = 10_000
# log2 of the HLL sketch size for distinct counts (about 0.8% standard error, exact when small).
HLL_LG_K = 14


def dataset_info(df: DataFrame) -> DataFrame:
    """One row per column: position, name and simple type, with row and column counts."""
    fields = df.schema.fields
    described = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(fields)])
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.inline(described), F.col("row_count").cast("long"), F.lit(len(fields)).alias("column_count"))


def stack_columns(df: DataFrame, columns: Sequence[str], cast: str, name: str = "column_name",
                  value: str = "value") -> DataFrame:
    """Long form (column_name, value) of the given columns, all cast to one type."""
    return df.select(*[F.col(c).cast(cast).alias(c) for c in columns]).unpivot(
        [], list(columns), name, value)


def numeric_summary(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample stddev, min, discrete quartiles and max per numeric column."""
    long = stack_columns(df, columns, "double").where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = discrete_quantiles(long, ["column_name"], "value", QUARTILES).drop("n")
    return moments.join(quart, "column_name").select(
        "column_name", F.col("count").cast("long"), "mean", "stddev", "min", "q25", "q50", "q75", "max")


def approx_numeric_summary(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """As :func:`numeric_summary` with quartiles from one sketch pass (no sort)."""
    long = stack_columns(df, columns, "double").where(F.col("value").isNotNull())
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], APPROX_ACCURACY).alias("__q"))
    return agg.select("column_name", F.col("count").cast("long"), "mean", "stddev", "min",
                      F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"), "max")


def category_counts(prepared: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Value counts per categorical column, ranked by count, ties by the value text.

    Driver ids grow with the data, so values are ranked among those of equal count, and the
    few distinct counts give how many values come before.
    """
    long = stack_columns(prepared, columns, "string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("count"))
    higher = Window.partitionBy("column_name").orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, -1)
    before = (counts.groupBy("column_name", "count").agg(F.count(F.lit(1)).alias("__values"))
              .select("column_name", "count", F.coalesce(F.sum("__values").over(higher), F.lit(0)).alias("__before")))
    within = rank_column(["column_name", "count"], [F.asc_nulls_first("value")])
    return (counts.join(before, ["column_name", "count"])
            .select("column_name", "value", "count", (F.col("__before") + within).cast("int").alias("rank")))


def date_summary(raw: DataFrame, date: str = "trip_date") -> DataFrame:
    return raw.agg(F.min(date).alias("earliest_date"), F.max(date).alias("latest_date"),
                   F.count_distinct(date).cast("long").alias("distinct_dates"),
                   F.count(date).cast("long").alias("dated_rows"))


def approx_distinct_drivers(trips: DataFrame) -> DataFrame:
    """Trips and an HLL estimate of distinct drivers per pickup zone and trip month."""
    return (trips.withColumn("month", F.trunc("trip_date", "month"))
            .groupBy("pickup_colombo_id", "month")
            .agg(F.count(F.lit(1)).cast("long").alias("trips"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("cab_driver_id", HLL_LG_K)).cast("long").alias("drivers")))


def export_lag_hours(date: str = "trip_date", ts: str = "export_ts") -> F.Column:
    """Hours from the end of the trip day (next midnight) to the export."""
    day_end = F.date_add(F.col(date), 1).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", day_end, F.col(ts)).cast("double") / 3.6e9


def late_export_audit(raw: DataFrame, late_hours: float = 72.0) -> DataFrame:
    """Per trip day: rows, rows exported more than ``late_hours`` after the day ended,
    the largest lag and the distinct trips."""
    lag = export_lag_hours()
    return raw.withColumn("__lag", lag).groupBy("trip_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count(F.when(F.col("__lag") > late_hours, 1)).cast("long").alias("late_rows"),
        F.max("__lag").alias("max_lag_hours"),
        F.count_distinct("trip_id").cast("long").alias("distinct_trips"))


def preview(trips: DataFrame, n: int = 5) -> DataFrame:
    """The n trips with the smallest trip_id (a top-k, not a sort of the table)."""
    return trips.orderBy("trip_id").limit(n)


def sort_by_date(trips: DataFrame) -> DataFrame:
    """Every trip with its 1-based position in (trip_date, trip_id) order."""
    return ordered_positions(trips.select("trip_id", "trip_date"), [], "trip_date", "trip_id") \
        .select("trip_id", "trip_date", "position")


def run_dataset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset_info(read_cab_trips(spark, data_dir))


def run_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric_summary(clean_trips(spark, data_dir))


def run_approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_numeric_summary(clean_trips(spark, data_dir))


def run_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = clean_trips(spark, data_dir)
    flagged = prepare_trips(trips).select(
        "is_male", "is_day", "cab_driver_id", F.col("pickup_zone").alias("pickup_colombo_id"),
        F.col("dropoff_zone").alias("dropoff_colombo_id"), "day_of_week", "is_weekend", "trip_date")
    return category_counts(flagged)


def run_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_summary(read_cab_trips(spark, data_dir))


def run_approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_drivers(clean_trips(spark, data_dir))


def run_late_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_export_audit(read_cab_trips(spark, data_dir))


def run_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(clean_trips(spark, data_dir))


def run_sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_by_date(clean_trips(spark, data_dir))
