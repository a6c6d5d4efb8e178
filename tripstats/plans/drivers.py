"""Monthly statements per driver, and the history of every exported trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.plans.ingest import clean_trips
from tripstats.sources.tables import read_cab_trips


def monthly_statements(trips: DataFrame) -> DataFrame:
    """Per driver and month: trips, revenue, tips, revenue per hour, the commonest pickup zone
    (ties to the smaller one), and the revenue of the month before, null without trips then.

    Trips are first summed by zone, so a driver with very many of them is spread over tasks.
    """
    month = F.trunc("trip_date", "month").alias("month")
    by_zone = trips.groupBy("cab_driver_id", month, "pickup_colombo_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue"), F.sum("tip").alias("tips"),
        F.sum("duration_min").alias("minutes"))
    most = F.max(F.struct("n", (-F.col("pickup_colombo_id")).alias("zone")))["zone"]
    months = by_zone.groupBy("cab_driver_id", "month").agg(
        F.sum("n").alias("trips"), F.sum("revenue").alias("revenue"), F.sum("tips").alias("tips"),
        F.sum("minutes").alias("minutes"), (-most).alias("top_zone"))
    before = Window.partitionBy("cab_driver_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return months.select("cab_driver_id", "month", "trips", "revenue", "tips",
                         F.try_divide(F.col("revenue") * 60, "minutes").alias("hourly_revenue"), "top_zone",
                         F.when(follows, F.lag("revenue").over(before)).alias("previous_revenue"))


def version_history(raw: DataFrame) -> DataFrame:
    """Every exported version of every trip, with the time it was replaced and the columns it changed."""
    versions = raw.dropDuplicates(["trip_id", "export_ts"])
    in_order = Window.partitionBy("trip_id").orderBy("export_ts")
    version = F.row_number().over(in_order)
    changed = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(in_order)), F.lit(c)) for c in raw.columns if c not in ("trip_id", "export_ts")]
    return versions.select(*raw.columns, version.alias("version"), F.lead("export_ts").over(in_order).alias("valid_to"),
                           F.when(version > 1, F.array_compact(F.array(*changed)))
                           .otherwise(F.array().cast("array<string>")).alias("changed"))


def run_driver_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_statements(clean_trips(spark, data_dir))


def run_trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_history(read_cab_trips(spark, data_dir))
