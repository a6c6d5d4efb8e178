"""Where to wait for the next trips, counting where each trip leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.operators.keys import rank_column
from tripstats.plans.ingest import clean_trips
from tripstats.plans.prepare import with_segments
from tripstats.session import checkpoint_root


def zone_positioning(trips: DataFrame, next_trips: int = 5, segments: dict[str, Column] | None = None) -> DataFrame:
    """Per segment and pickup zone: expected amount, minutes and hourly amount of a driver's ``next_trips`` trips from there.

    The driver gets one of the segment's trips from the zone, each equally likely, and goes on from where
    it ends. The run is over early where no trip of the segment starts. Time between trips counts as none.
    Trips are summed by their two zones once; each further trip then adds a small join of those sums.
    """
    checkpoint_root(trips.sparkSession)
    sums = with_segments(trips, segments).groupBy("segment", F.col("pickup_colombo_id").alias("zone"), F.col("dropoff_colombo_id").alias("next_zone")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"), F.sum("duration_min").alias("minutes"))
    starts = F.sum("n").over(Window.partitionBy("segment", "zone"))
    legs = sums.select("segment", "zone", "next_zone", *[(F.col(c) / starts).alias(c) for c in ("n", "amount", "minutes")]).checkpoint(eager=True)
    first = run = legs.groupBy("segment", "zone").agg(F.sum("amount").alias("amount"), F.sum("minutes").alias("minutes"))
    for _ in range(next_trips - 1):
        later = run.select("segment", F.col("zone").alias("next_zone"), F.col("amount").alias("later_amount"), F.col("minutes").alias("later_minutes"))
        run = legs.join(later, ["segment", "next_zone"], "left").groupBy("segment", "zone").agg(*[
            F.sum(F.col(c) + F.col("n") * F.coalesce(f"later_{c}", F.lit(0.0))).alias(c) for c in ("amount", "minutes")])
    hourly = F.col("amount") * 60 / F.col("minutes")
    found = run.withColumn("hourly_amount", hourly).join(first.select("segment", "zone", hourly.alias("first_trip_hourly")), ["segment", "zone"])
    return found.select("segment", F.col("zone").alias("pickup_colombo_id"), F.col("amount").alias("expected_amount"),
                        F.col("minutes").alias("expected_minutes"), "hourly_amount", "first_trip_hourly",
                        rank_column(["segment"], [F.desc("hourly_amount"), F.asc("zone")]).alias("hourly_rank"))


def run_zone_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_positioning(clean_trips(spark, data_dir))
