"""How reported monthly revenue changed later, as late, corrected and withdrawn trips came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstats.plans.ingest import failed_rules, validity_rules
from tripstats.sources.tables import read_cab_trips


def revenue_restatement(raw: DataFrame) -> DataFrame:
    """Per closing day and month of trips: the revenue in the books, and what changed since the closing before.

    The books close on the first day of every month and hold each trip as it was last exported before
    that day, if it is valid. ``added`` is revenue of trips new to the month, ``removed`` the former revenue of
    trips that left it, ``corrected`` the change in trips that stayed. A trip is looked at only for closings
    after a month in which it was exported, so the work follows the exports and not their number times
    the closings. Amounts are added up in whole cents.
    """
    closing = F.add_months(F.trunc(F.to_date("export_ts"), "month"), 1)
    versions = (raw.repartition("trip_id").groupBy("trip_id", closing.alias("as_of"))
                .agg(F.max_by(F.struct(*validity_rules()), "export_ts").alias("latest")).select("trip_id", "as_of", "latest.*"))
    in_books = F.when(F.size(failed_rules()) == 0, F.struct(
        F.trunc("trip_date", "month").alias("month"), F.round(F.col("total_amount") * 100).cast("long").alias("cents")))
    books = versions.select("trip_id", "as_of", in_books.alias("now"))
    moves = books.withColumn("old", F.lag("now").over(Window.partitionBy("trip_id").orderBy("as_of")))
    stays = F.col("now.month").eqNullSafe(F.col("old.month"))

    def change(month: str, trips: int, **cents) -> F.Column:
        sums = [F.coalesce(cents.get(name, F.lit(0)), F.lit(0)).cast("long").alias(name) for name in ("added", "corrected", "removed")]
        return F.struct(F.col(month).alias("month"), F.lit(trips).alias("change"), *sums)

    changes = F.array_compact(F.array(
        F.when(stays, change("now.month", 0, corrected=F.col("now.cents") - F.col("old.cents"))),
        F.when(~stays & F.col("now").isNotNull(), change("now.month", 1, added=F.col("now.cents"))),
        F.when(~stays & F.col("old").isNotNull(), change("old.month", -1, removed=F.col("old.cents")))))
    names = ("change", "added", "corrected", "removed")
    # From here on there is one row for each closing and month.
    sums = moves.select("as_of", F.inline_outer(changes)).groupBy("as_of", "month").agg(*[F.sum(c).alias(c) for c in names])
    in_order = Window.partitionBy("month").orderBy("as_of")
    last = F.max("as_of").over(Window.partitionBy())
    until = F.coalesce(F.add_months(F.lead("as_of").over(in_order), -1), "last")
    running = sums.withColumn("last", last).select(
        "*", until.alias("until"), F.sum("change").over(in_order).alias("trips"),
        F.sum(F.col("added") + F.col("corrected") - F.col("removed")).over(in_order).alias("revenue")).where("month is not null")
    filled = running.withColumn("day", F.explode(F.sequence("as_of", "until", F.expr("interval 1 month"))))
    changed = F.col("day") == F.col("as_of")
    money = [F.when(changed, F.col(c) / 100).otherwise(0.0).alias(c) for c in names[1:]]
    return filled.where((F.col("trips") > 0) | (changed & (F.col("trips") > F.col("change")))).select(
        F.col("day").alias("as_of"), "month", "trips", (F.col("revenue") / 100).alias("revenue"), *money)


def run_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_restatement(read_cab_trips(spark, data_dir))
