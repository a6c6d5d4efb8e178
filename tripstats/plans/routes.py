"""Routes: ordered (pickup, drop-off) pairs, the most frequent ones and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.functions import recode as R
from tripstats.functions.distributions import chi_squared_upper_tail, normal_upper_tail
from tripstats.operators.keys import rank_column
from tripstats.plans.ingest import clean_trips
from tripstats.sources.tables import read_zones

PICKUP, DROPOFF = "pickup_colombo_id", "dropoff_colombo_id"
TOP_K = 10


def route_label(pickup=PICKUP, dropoff=DROPOFF) -> F.Column:
    return F.concat_ws(" → ", F.col(pickup).cast("string"), F.col(dropoff).cast("string"))


def route_stats(trips: DataFrame) -> DataFrame:
    return trips.groupBy(PICKUP, DROPOFF).agg(
        F.count(F.lit(1)).cast("long").alias("trips"), F.avg("total_amount").alias("mean_amount"),
        F.avg("duration_min").alias("mean_duration"), F.avg("tip").alias("mean_tip"))


def top_routes(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k routes with most trips (ties: smaller pickup, then smaller drop-off), ranked.

    Sort-and-limit on the aggregated routes plans as a top-k (each task keeps k rows), and
    the ranking window then runs on those k rows only.
    """
    order = [F.desc("trips"), F.asc(PICKUP), F.asc(DROPOFF)]
    top = route_stats(trips).orderBy(*order).limit(k)
    everything = Window.partitionBy()
    return top.select(rank_column([], order).alias("route_rank"), PICKUP, DROPOFF,
                      route_label().alias("route_label"), "trips", "mean_amount", "mean_duration", "mean_tip",
                      F.avg("trips").over(everything).alias("top_mean_trips"))


def route_highlights(top: DataFrame) -> DataFrame:
    """Per metric, the top route with the largest value (a tie goes to the better rank)."""
    metrics = ["mean_amount", "mean_duration", "mean_tip"]
    long = top.select("route_rank", PICKUP, DROPOFF, "route_label", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])))
    best = long.withColumn("__r", rank_column(["metric"], [F.desc("value"), F.asc("route_rank")]))
    return best.where(F.col("__r") == 1).select("metric", "route_rank", PICKUP, DROPOFF, "route_label", "value")


def route_endpoint_modes(top: DataFrame) -> DataFrame:
    """The commonest pickup and drop-off zone among the top routes, counted in routes;
    a tie goes to the zone seen first in rank order."""
    ends = top.select("route_rank", F.inline(F.array(
        F.struct(F.lit("pickup").alias("endpoint"), F.col(PICKUP).alias("zone")),
        F.struct(F.lit("dropoff").alias("endpoint"), F.col(DROPOFF).alias("zone")))))
    counted = ends.groupBy("endpoint", "zone").agg(F.count(F.lit(1)).cast("long").alias("routes"),
                                                   F.min("route_rank").alias("__first"))
    ranked = counted.withColumn("__r", rank_column(["endpoint"], [F.desc("routes"), F.asc("__first")]))
    return ranked.where(F.col("__r") == 1).select("endpoint", F.col("zone").cast("int"), "routes")


def distinct_routes(trips: DataFrame) -> DataFrame:
    return trips.select(PICKUP, DROPOFF).distinct().agg(F.count(F.lit(1)).cast("long").alias("routes"))


def zone_route_labels(top: DataFrame, zones: DataFrame) -> DataFrame:
    """Top routes with zone names. The zone list is a fixed reference table of one row per
    city zone, so broadcasting it is bounded."""
    names = F.broadcast(zones.select(F.col("zone_id").cast("int").alias("__id"), "zone_name", "in_city"))
    pick = names.select(F.col("__id").alias("__pid"), F.col("zone_name").alias("pickup_name"))
    drop = names.select(F.col("__id").alias("__did"), F.col("zone_name").alias("dropoff_name"),
                        (~F.col("in_city")).alias("outside_city"))
    out = top.join(pick, top[PICKUP] == pick["__pid"], "left").join(drop, top[DROPOFF] == drop["__did"], "left")
    return out.select("route_rank", PICKUP, DROPOFF, "trips", "pickup_name", "dropoff_name", "outside_city")


def popular_route_times(trips: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per route: whether it has more trips than its zones' traffic explains, and when it peaks.

    ``z`` compares the trips with those expected if drop-off zones did not depend on pickup zones.
    ``time_chi2`` compares the route's weekdays and shifts with those of all trips. Both tests share ``alpha``
    among the routes. Trips are counted by route, weekday and shift first; all else reads those counts.
    """
    slot = ["day_number", "is_day"]
    cells = trips.groupBy(PICKUP, DROPOFF, R.day_number("trip_date").alias("day_number"), R.is_day("pickup_time").alias("is_day")).agg(
        F.count(F.lit(1)).alias("here"))
    over = lambda *keys: Window.partitionBy(*keys)
    sums = {"n": (), "trips": (PICKUP, DROPOFF), "starts": (PICKUP,), "ends": (DROPOFF,), "in_slot": slot}
    cells = cells.select("*", *[F.sum("here").over(over(*keys)).alias(name) for name, keys in sums.items()],
                         F.size(F.collect_set(F.struct(PICKUP, DROPOFF)).over(over())).alias("routes"),
                         F.size(F.collect_set(F.struct(*slot)).over(over())).alias("slots"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    # Whole numbers, so that equal gaps are equal.
    gap = whole("here") * whole("n") - whole("trips") * whole("in_slot")
    expected = F.col("trips") * (F.col("in_slot") / F.col("n"))
    # A slot without a trip adds what it expects.
    unused = F.first("trips") * ((F.first("n") - F.sum("in_slot")) / F.first("n"))
    routes = cells.groupBy(PICKUP, DROPOFF).agg(
        *[F.first(c).alias(c) for c in ("n", "trips", "starts", "ends", "routes", "slots")],
        (F.sum((F.col("here") - expected)**2 / expected) + unused).alias("time_chi2"),
        F.max_by(F.struct(*slot), F.struct(gap, -F.col("day_number"), -F.col("is_day"))).alias("peak"))
    a, b, limit = F.col("starts") / F.col("n"), F.col("ends") / F.col("n"), alpha / F.col("routes")
    routes = routes.withColumn("expected_trips", F.col("starts") * b)
    z = F.when((a < 1) & (b < 1), (F.col("trips") - F.col("expected_trips")) / F.sqrt(F.col("expected_trips") * (1 - a) * (1 - b)))
    return routes.withColumn("z", z).select(
        PICKUP, DROPOFF, "trips", "expected_trips", "z", F.coalesce(normal_upper_tail("z") <= limit, F.lit(False)).alias("popular"), "time_chi2",
        F.coalesce(chi_squared_upper_tail("time_chi2", F.col("slots") - 1) <= limit, F.lit(False)).alias("time_dependent"),
        F.col("peak.day_number").alias("peak_day_number"), F.col("peak.is_day").alias("peak_is_day"))


def run_popular_route_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_route_times(clean_trips(spark, data_dir))


def run_route_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_routes(clean_trips(spark, data_dir))


def run_route_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_highlights(top_routes(clean_trips(spark, data_dir)))


def run_route_endpoint_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_endpoint_modes(top_routes(clean_trips(spark, data_dir)))


def run_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_routes(clean_trips(spark, data_dir))


def run_zone_route_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_route_labels(top_routes(clean_trips(spark, data_dir)), read_zones(spark, data_dir))
