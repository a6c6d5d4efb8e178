"""End-to-end runs that gather several analyses into one long report table.

Each analysis result is unpivoted to (analysis, key, metric, value) with the value as
text, and the pieces are unioned into one DataFrame. The many analyses of the exploratory
run read clean trips that were saved once, each only the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.plans import earnings, passengers, profiling, routes, tipping, zones
from tripstats.plans.ingest import clean_from_raw
from tripstats.plans.prepare import prepare_trips
from tripstats.session import scratch_path
from tripstats.sources.tables import read_cab_trips

REPORT_SCHEMA = "analysis string, key string, metric string, value string"


def to_report(df: DataFrame, analysis: str, keys: Sequence[str]) -> DataFrame:
    """Long form of a result: one row per (row key, metric column)."""
    metrics = [c for c in df.columns if c not in keys]
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]) if keys else F.lit("")
    long = df.select(key.alias("key"), *[F.col(c).cast("string").alias(c) for c in metrics]).unpivot(
        ["key"], metrics, "metric", "value")
    return long.select(F.lit(analysis).alias("analysis"), "key", "metric", "value")


def union_reports(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_statistics(raw: DataFrame) -> DataFrame:
    """Dataset size and schema, numeric summaries, category counts and the date range."""
    trips = clean_from_raw(raw)
    flagged = prepare_trips(trips).select(
        "is_male", "is_day", "cab_driver_id", F.col("pickup_zone").alias("pickup_colombo_id"),
        F.col("dropoff_zone").alias("dropoff_colombo_id"), "day_of_week", "is_weekend", "trip_date")
    return union_reports([
        to_report(profiling.dataset_info(raw), "dataset_info", ["position", "column_name"]),
        to_report(profiling.numeric_summary(trips), "numeric_summary", ["column_name"]),
        to_report(profiling.category_counts(flagged), "category_counts", ["column_name", "value"]),
        to_report(profiling.date_summary(raw), "date_summary", []),
    ])


def eda_workflow(raw: DataFrame) -> DataFrame:
    """Load, prepare, then profile and run the gender, weekend, zone, tipping, route and
    passenger analyses, all as one report."""
    clean, path = clean_from_raw(raw), scratch_path(raw.sparkSession, "clean_trips")
    clean.write.parquet(path)
    trips = raw.sparkSession.read.schema(clean.schema).parquet(path)
    return union_reports([
        to_report(profiling.dataset_info(raw), "dataset_info", ["position", "column_name"]),
        to_report(profiling.numeric_summary(trips), "numeric_summary", ["column_name"]),
        to_report(earnings.gender_earnings(trips), "gender_earnings", []),
        to_report(earnings.weekend_earnings(trips), "weekend_earnings", []),
        to_report(zones.zone_profitability(trips), "zone_profitability", ["pickup_colombo_id"]),
        to_report(tipping.tipping_analysis(trips), "tipping_analysis", ["pickup_colombo_id"]),
        to_report(routes.top_routes(trips), "route_analysis", ["route_rank"]),
        to_report(passengers.passenger_effect(trips), "passenger_effect", ["g1", "g2"]),
        to_report(earnings.passenger_stats(trips), "passenger_stats", ["n_passengers"]),
    ])


def run_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_statistics(read_cab_trips(spark, data_dir))


def run_eda_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return eda_workflow(read_cab_trips(spark, data_dir))
