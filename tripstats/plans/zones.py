"""Pickup-zone profitability: means, tests and rankings, per analysis segment.

Segments are 'Overall' and the four gender-by-shift combinations; each trip is in
'Overall' and in exactly one other segment, so one exploded table carries all five and
every statistic runs once with ``by=["segment"]`` instead of five separate jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.operators.anova import anova_from_moments, group_moments, levene, one_way_anova, weighted_moments
from tripstats.operators.keys import join_on, one_row_broadcast, rank_column, with_scope
from tripstats.operators.mann_whitney import group_pairs, mann_whitney_pairs
from tripstats.operators.quantiles import group_medians, value_frequencies
from tripstats.operators.shapiro import shapiro_wilk, summary_with_normality
from tripstats.plans.ingest import clean_trips
from tripstats.plans.prepare import with_segments

ZONE = "pickup_colombo_id"
AMOUNT = "total_amount"
ALPHA = 0.05
SEGMENT_COLUMNS = {"Overall": "overall", "Male Day": "male_day", "Male Night": "male_night",
                   "Female Day": "female_day", "Female Night": "female_night"}


def segmented(trips: DataFrame, segments: dict[str, Column] | None = None) -> DataFrame:
    return with_segments(trips, segments).select("segment", ZONE, AMOUNT)


def zone_means(trips: DataFrame, by=()) -> DataFrame:
    """Trips and mean amount per zone (within ``by``), with the rank by mean."""
    by = list(by)
    per_zone = trips.groupBy(*by, ZONE).agg(F.count(F.lit(1)).cast("long").alias("trips"),
                                            F.avg(AMOUNT).alias("mean_amount"))
    return per_zone.withColumn("mean_rank", rank_column(by, [F.desc("mean_amount"), F.asc(ZONE)]))


def zone_segment_means(trips: DataFrame) -> DataFrame:
    return zone_means(segmented(trips), ["segment"]).drop("mean_rank")


def zone_segment_pivot(trips: DataFrame) -> DataFrame:
    """Zone by segment matrix of means; the segment list is fixed, so the pivot needs no
    extra pass to discover it."""
    pivoted = segmented(trips).groupBy(ZONE).pivot("segment", list(SEGMENT_COLUMNS)).agg(F.avg(AMOUNT))
    return pivoted.select(ZONE, *[F.col(f"`{s}`").alias(c) for s, c in SEGMENT_COLUMNS.items()])


def segment_medians(trips: DataFrame) -> DataFrame:
    out = group_medians(segmented(trips), ["segment", ZONE], AMOUNT, "median_amount")
    return out.select("segment", ZONE, F.col("n").cast("long").alias("trips"), "median_amount")


def zone_value_frequencies(trips: DataFrame) -> DataFrame:
    return value_frequencies(trips, [ZONE], AMOUNT).select(ZONE, AMOUNT, F.col("count").cast("long"))


def segment_pairs(trips: DataFrame) -> DataFrame:
    return group_pairs(segmented(trips), ["segment"], ZONE, AMOUNT)


def segment_mann_whitney(trips: DataFrame) -> DataFrame:
    out = mann_whitney_pairs(segmented(trips), ["segment"], ZONE, AMOUNT, alpha=ALPHA)
    return out.select("segment", "g1", "g2", "median1", "median2", "statistic", "p_value_raw",
                      "p_value_corrected", "significant_after_correction")


def significant_pairs(pairs: DataFrame, alpha: float = ALPHA, by=("segment",)) -> DataFrame:
    """Pairs whose raw p is below alpha; the Bonferroni column is shown, not applied."""
    return pairs.where(F.col("p_value_raw") < alpha).select(
        *by, "g1", "g2", "p_value_raw", "p_value_corrected")


def significant_groups(sig_pairs: DataFrame, by=("segment",)) -> DataFrame:
    """Zones on either side of a significant pair, with how many such pairs they are in."""
    sides = sig_pairs.select(*by, F.explode(F.array("g1", "g2")).alias(ZONE))
    return sides.groupBy(*by, ZONE).agg(F.count(F.lit(1)).cast("long").alias("pairs"))


def rank_by_significance(sig_groups: DataFrame) -> DataFrame:
    return sig_groups.withColumn("significance_rank", rank_column(["segment"], [F.desc("pairs"), F.asc(ZONE)]))


def rank_by_median(trips_segmented: DataFrame, sig_groups: DataFrame) -> DataFrame:
    """Zones in any significant pair, ranked by their median amount within the segment."""
    rows = trips_segmented.join(sig_groups.select("segment", ZONE), ["segment", ZONE], "left_semi")
    med = group_medians(rows, ["segment", ZONE], AMOUNT, "median_amount").drop("n")
    return med.withColumn("median_rank", rank_column(["segment"], [F.desc("median_amount"), F.asc(ZONE)]))


def significance_tables(trips: DataFrame):
    """(segmented rows, pair tests, significant pairs, significant groups)."""
    seg = segmented(trips)
    pairs = mann_whitney_pairs(seg, ["segment"], ZONE, AMOUNT, alpha=ALPHA)
    sig = significant_pairs(pairs)
    return seg, pairs, sig, significant_groups(sig)


def zone_tests(rows: DataFrame, by) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per (by, zone): trips, mean and Shapiro-Wilk; per ``by``: Levene and ANOVA; and the
    Mann-Whitney pair table.

    One positioned frequency table per (by, zone) gives the moments, the median and the
    normality test in one aggregation; Levene's deviations are taken on the frequency
    table against those medians; both F tests are then assembled in one aggregation.
    """
    by = list(by)
    per_zone = summary_with_normality(rows, by + [ZONE], AMOUNT, ALPHA)
    freq = value_frequencies(rows, by + [ZONE], AMOUNT)
    deviations = join_on(freq, per_zone.select(*by, ZONE, "median"), by + [ZONE]).withColumn(
        "__dev", F.abs(F.col(AMOUNT) - F.col("median")))
    lev_moments = weighted_moments(deviations, by + [ZONE], "__dev").withColumn("__test", F.lit("levene"))
    aov_moments = per_zone.select(*by, ZONE, "n", "mean", "var").withColumn("__test", F.lit("anova"))
    tests = anova_from_moments(lev_moments.unionByName(aov_moments), by + ["__test"], 2, ALPHA)
    pick = lambda c, t: F.max(F.when(F.col("__test") == t, F.col(c)))
    per_key = tests.groupBy(*by).agg(
        pick("f_statistic", "levene").alias("levene_stat"), pick("p_value", "levene").alias("levene_p"),
        pick("f_statistic", "anova").alias("anova_f"), pick("p_value", "anova").alias("anova_p"),
        pick("significant", "anova").alias("anova_significant"))
    pairs = mann_whitney_pairs(rows, by, ZONE, AMOUNT, alpha=ALPHA)
    return per_zone, per_key, pairs


def _profitability(rows: DataFrame, by) -> DataFrame:
    per_zone, per_key, pairs = zone_tests(rows, by)
    groups = significant_groups(significant_pairs(pairs, by=by), by)
    out = per_zone.select(*by, ZONE, F.col("n").cast("long").alias("trips"), F.col("mean").alias("mean_amount"),
                          F.col("w").alias("sw_w"), F.col("p_value").alias("sw_p"), "is_normal")
    out = join_on(out, one_row_broadcast(per_key, by), by, "left")
    out = join_on(out, groups, by + [ZONE], "left").withColumn(
        "significant_pairs", F.coalesce(F.col("pairs"), F.lit(0)).cast("long")).drop("pairs")
    return out


def segment_profitability(trips: DataFrame, segments: dict[str, Column] | None = None) -> DataFrame:
    """Per segment and zone: trips, mean, Shapiro-Wilk; per segment: Levene, ANOVA; the
    zone's count of significant pairs; ranks by mean and by significant pairs.

    ``segments`` names the caller's own segments, each with its condition; trips loaded from
    CSV files or workbooks serve as well as ingested ones."""
    out = _profitability(segmented(trips, segments), ["segment"])
    ranked = out.withColumn("mean_rank", rank_column(["segment"], [F.desc("mean_amount"), F.asc(ZONE)]))
    ranked = ranked.withColumn("__has", F.col("significant_pairs") > 0)
    sig_rank = rank_column(["segment", "__has"], [F.desc("significant_pairs"), F.asc(ZONE)])
    ranked = ranked.withColumn("significance_rank", F.when(F.col("__has"), sig_rank)).drop("__has")
    return ranked.select("segment", ZONE, "trips", "mean_amount", "sw_w", "sw_p", "is_normal",
                         "levene_stat", "levene_p", "anova_f", "anova_p", "anova_significant",
                         "significant_pairs", "mean_rank", "significance_rank")


def zone_profitability(trips: DataFrame) -> DataFrame:
    """The same per-zone table over all trips (the 'Overall' segment only)."""
    out = _profitability(*with_scope(trips.select(ZONE, AMOUNT), []))
    return out.select(ZONE, "trips", "mean_amount", "sw_w", "sw_p", "is_normal", "levene_stat", "levene_p",
                      "anova_f", "anova_p", "anova_significant", "significant_pairs")


def segment_rank_alignment(trips: DataFrame) -> DataFrame:
    """Overall's significant zones (ranked by median) beside each other segment's median
    and rank by mean; zones significant only within a segment are not listed."""
    seg, _, _, groups = significance_tables(trips)
    overall_rank = rank_by_median(seg.where(F.col("segment") == "Overall"),
                                  groups.where(F.col("segment") == "Overall"))
    others = [s for s in SEGMENT_COLUMNS if s != "Overall"]
    listed = overall_rank.select(ZONE, F.col("median_rank").alias("overall_median_rank"),
                                 F.explode(F.array(*[F.lit(s) for s in others])).alias("segment"))
    medians = group_medians(seg.where(F.col("segment") != "Overall"), ["segment", ZONE], AMOUNT,
                            "segment_median").drop("n")
    ranks = zone_means(seg.where(F.col("segment") != "Overall"), ["segment"]).select(
        "segment", ZONE, F.col("mean_rank").alias("segment_mean_rank"))
    out = join_on(join_on(listed, medians, ["segment", ZONE], "left"), ranks, ["segment", ZONE], "left")
    return out.select("segment", ZONE, "overall_median_rank", "segment_median", "segment_mean_rank")


def driver_zone_anova(trips: DataFrame) -> DataFrame:
    """For every driver, ANOVA of the amount across the pickup zones the driver served.

    Moments per (driver, zone) are partially aggregated, so the pooled account's
    millions of trips become at most one row per zone before any shuffle.
    """
    mom = group_moments(trips, ["cab_driver_id", ZONE], AMOUNT)
    return anova_from_moments(mom, ["cab_driver_id"], 2, ALPHA)


def run_zone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_means(clean_trips(spark, data_dir))


def run_zone_segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_segment_means(clean_trips(spark, data_dir))


def run_zone_segment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_segment_pivot(clean_trips(spark, data_dir))


def run_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_medians(clean_trips(spark, data_dir))


def run_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_value_frequencies(clean_trips(spark, data_dir))


def run_group_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_pairs(clean_trips(spark, data_dir))


def run_mann_whitney_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_mann_whitney(clean_trips(spark, data_dir))


def run_significant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return significance_tables(clean_trips(spark, data_dir))[2]


def run_significant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return significance_tables(clean_trips(spark, data_dir))[3]


def run_rank_by_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_by_significance(significance_tables(clean_trips(spark, data_dir))[3])


def run_rank_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    seg, _, _, groups = significance_tables(clean_trips(spark, data_dir))
    return rank_by_median(seg, groups)


def run_shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    return shapiro_wilk(segmented(clean_trips(spark, data_dir)), ["segment", ZONE], AMOUNT, ALPHA)


def run_levene(spark: SparkSession, data_dir: str) -> DataFrame:
    return levene(segmented(clean_trips(spark, data_dir)), ["segment"], ZONE, AMOUNT, alpha=ALPHA)


def run_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_way_anova(segmented(clean_trips(spark, data_dir)), ["segment"], ZONE, AMOUNT, alpha=ALPHA)


def run_zone_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_profitability(clean_trips(spark, data_dir))


def run_segment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_profitability(clean_trips(spark, data_dir))


def run_segment_rank_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_rank_alignment(clean_trips(spark, data_dir))


def run_driver_zone_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_zone_anova(clean_trips(spark, data_dir))
