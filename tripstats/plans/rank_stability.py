"""How sure the ranking of pickup zones by mean amount is."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstats.operators.keys import rank_column
from tripstats.operators.quantiles import value_frequencies
from tripstats.plans.ingest import clean_trips
from tripstats.plans.zones import AMOUNT, ZONE, segmented
from tripstats.session import checkpoint_root, ship_by_value

ship_by_value(__name__)

#: Different amounts of a zone that one task redraws at a time.
BLOCK_VALUES = 1000


def _block_sizes(redraws: int):
    @F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
    def drawn(seeds: pd.Series, sizes: pd.Series) -> pd.Series:
        """How many trips of each redraw fall into each block of amounts."""
        return pd.Series([np.random.default_rng(seed % 2**64).multinomial(n.sum(), n / n.sum(), redraws).T.tolist() for seed, n in zip(seeds, sizes)])

    return drawn


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _redrawn_sums(seeds: pd.Series, amounts: pd.Series, counts: pd.Series, drawn: pd.Series) -> pd.Series:
    """The summed amounts of each redraw in a block, from how many of its trips were drawn."""
    return pd.Series([np.random.default_rng(seed % 2**64).multinomial(n, count / count.sum()) @ amount
                      for seed, amount, count, n in zip(seeds, amounts, counts, drawn)])


def zone_rank_stability(trips: DataFrame, segments: dict[str, Column] | None = None, redraws: int = 2000) -> DataFrame:
    """Per segment and pickup zone: its rank by mean amount, its chance of being first and the range of its rank.

    A redraw replaces each zone's trips by as many of them drawn with replacement. ``rank_low`` and
    ``rank_high`` enclose the middle 95% of the ranks over ``redraws`` redraws; with 2,000, shares are off by
    about 0.01. Only how often each amount was drawn matters, so trips are counted by amount first. A
    zone's amounts are split into blocks: how many trips each block gets is drawn first, then
    the amounts within each block, in tasks of their own. Equal input gives equal draws.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    zone = ["segment", ZONE]
    amounts = value_frequencies(segmented(trips, segments), zone, AMOUNT).select(*zone, AMOUNT, "count").checkpoint(eager=True)
    sizes = amounts.groupBy(*zone).agg(F.sum("count").alias("trips"), F.sum(F.col(AMOUNT) * F.col("count")).alias("revenue"),
                                       F.ceil(F.count(F.lit(1)) / BLOCK_VALUES).alias("blocks"))
    ranked = sizes.withColumn("mean", F.col("revenue") / F.col("trips"))
    ranked = ranked.withColumn("mean_rank", rank_column(["segment"], [F.desc("mean"), F.asc(ZONE)]))
    blocks = amounts.join(sizes.select(*zone, "blocks"), zone).withColumn("block", F.pmod(F.xxhash64(AMOUNT), "blocks")).groupBy(*zone, "block").agg(
        F.sort_array(F.collect_list(F.struct(AMOUNT, "count"))).alias("amounts"), F.sum("count").alias("size"))
    shares = blocks.groupBy(*zone).agg(F.sort_array(F.collect_list(F.struct("block", "size"))).alias("of"))
    drawn = shares.select(*zone, F.explode(F.arrays_zip(F.col("of.block").alias("block"), _block_sizes(redraws)(
        F.xxhash64(*zone), "of.size").alias("drawn"))).alias("of")).select(*zone, "of.block", "of.drawn")
    # A fixed number of partitions, as these few rows carry the work.
    spread = blocks.join(drawn, [*zone, "block"]).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *zone, "block")
    sums = spread.select(*zone, F.posexplode(_redrawn_sums(F.xxhash64(*zone, "block", F.lit("amounts")), f"amounts.{AMOUNT}", "amounts.count", "drawn")).alias("redraw", "sum"))
    # Means are compared as multiples of the segment's, without the last digits that rounding leaves.
    scale = F.sum("revenue").over(Window.partitionBy("segment")) / F.sum("trips").over(Window.partitionBy("segment"))
    means = sums.groupBy(*zone, "redraw").agg(F.sum("sum").alias("sum")).join(ranked.select(*zone, "trips", scale.alias("scale")), zone).select(
        *zone, "redraw", F.round(F.col("sum") / F.col("trips") / F.col("scale"), 12).alias("mean"))
    ranks = means.withColumn("rank", rank_column(["segment", "redraw"], [F.desc("mean"), F.asc(ZONE)]))
    point = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY rank)").cast("int")
    found = ranks.groupBy(*zone).agg(F.avg((F.col("rank") == 1).cast("int")).alias("best_share"), point(0.025).alias("rank_low"), point(0.975).alias("rank_high"))
    return ranked.select(*zone, "trips", "mean_rank").join(found, zone)


def run_zone_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_rank_stability(clean_trips(spark, data_dir))
