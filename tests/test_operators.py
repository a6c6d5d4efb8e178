"""Operators against hand-computed values on tiny samples, and edge cases.

Samples: A = 1..5, B = 2, 4, ..., 10, C = 5, 5, 6, 7, 20. Expected values were computed
independently (NumPy, pair counting for U, Commons Math for tails).
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstats.operators import anova, histogram, mann_whitney, quantiles, shapiro, ttest
from tripstats.operators.ordering import cumulative_counts, ordered_positions

SAMPLES = {"A": [1, 2, 3, 4, 5], "B": [2, 4, 6, 8, 10], "C": [5, 5, 6, 7, 20]}


def frame(spark, samples):
    rows = [(g, float(v)) for g, vs in samples.items() for v in vs]
    return spark.createDataFrame(rows, "grp string, value double")


@pytest.fixture(scope="module")
def abc(spark):
    return frame(spark, SAMPLES)


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_anova(abc):
    r = anova.one_way_anova(abc, [], "grp", "value").first()
    assert (r.groups, r.n, r.status) == (3, 15, "ok")
    assert close(r.f_statistic, 2.189591) and close(r.p_value, 0.154644)


def test_levene(abc):
    r = anova.levene(abc, [], "grp", "value").first()
    assert close(r.statistic, 0.469072) and close(r.p_value, 0.636584)
    r = anova.levene(abc.where("grp in ('A', 'B')"), [], "grp", "value").first()
    assert close(r.statistic, 2.057143) and close(r.p_value, 0.189404)


def test_ttests(abc):
    ab = abc.where("grp in ('A', 'B')")
    pooled = ttest.two_sample_ttest(ab, [], "grp", "value", "A", "B", "pooled").first()
    assert close(pooled.t_statistic, -1.897367) and close(pooled.df, 8) and close(pooled.p_value, 0.094350)
    welch = ttest.two_sample_ttest(ab, [], "grp", "value", "A", "B", "welch").first()
    assert close(welch.df, 5.882353) and close(welch.p_value, 0.107531)
    auto = ttest.two_sample_ttest(ab, [], "grp", "value", "A", "B", "auto").first()
    assert auto.equal_variances and close(auto.p_value, 0.094350)


def test_welch_chosen_for_unequal_spreads(spark):
    df = frame(spark, {"a": [10, 10.1, 9.9, 10.05, 9.95, 10.02], "b": [0, 40, -30, 55, 12, -20]})
    r = ttest.two_sample_ttest(df, [], "grp", "value", "a", "b", "auto").first()
    assert r.levene_p < 0.05 and not r.equal_variances
    welch = ttest.two_sample_ttest(df, [], "grp", "value", "a", "b", "welch").first()
    assert close(r.t_statistic, welch.t_statistic) and close(r.df, welch.df)


def test_one_sided(abc):
    ab = abc.where("grp in ('A', 'B')")
    two = ttest.two_sample_ttest(ab, [], "grp", "value", "A", "B", "pooled").first().p_value
    greater = ttest.two_sample_ttest(ab, [], "grp", "value", "A", "B", "pooled", "greater").first().p_value
    less = ttest.two_sample_ttest(ab, [], "grp", "value", "A", "B", "pooled", "less").first().p_value
    assert close(less, two / 2) and close(greater, 1 - two / 2)


def test_mann_whitney_matches_fixture(abc):
    rows = {(r.g1, r.g2): r for r in mann_whitney.mann_whitney_pairs(abc, [], "grp", "value").collect()}
    assert close(rows["A", "B"].statistic, 5) and close(rows["A", "B"].tie_term, 12)
    assert close(rows["A", "B"].p_value_raw, 0.141238)
    assert close(rows["A", "C"].p_value_raw, 0.020008) and close(rows["A", "C"].p_value_corrected, 0.060025)
    assert close(rows["B", "C"].statistic, 10.5) and rows["B", "C"].p_value_corrected == 1.0
    assert rows["A", "C"].median1 == 3.0 and rows["A", "C"].median2 == 6.0


def test_mann_whitney_exact(spark):
    df = frame(spark, {"x": [1, 2, 3], "y": [4, 5, 6]})
    r = mann_whitney.mann_whitney_pairs(df, [], "grp", "value").first()
    assert r.method == "exact" and r.statistic == 0 and close(r.p_value_raw, 0.1)


def test_exact_distribution_against_enumeration():
    from itertools import combinations

    n1, n2 = 4, 6
    counts = {}
    for chosen in combinations(range(n1 + n2), n1):
        u = sum(sum(1 for j in range(n1 + n2) if j not in chosen and j < i) for i in chosen)
        counts[u] = counts.get(u, 0) + 1
    total = sum(counts.values())
    for u in range(n1 * n2 + 1):
        low = min(u, n1 * n2 - u)
        expected = min(1.0, 2 * sum(c for k, c in counts.items() if k <= low) / total)
        got = mann_whitney.exact_two_sided_p(np.array([n1]), np.array([n2]), np.array([float(u)]))[0]
        assert close(got, expected, 1e-12)


def test_u_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(7)
    samples = {g: list(rng.integers(0, 12, size=n).astype(float)) for g, n in [("p", 23), ("q", 17), ("r", 30)]}
    rows = mann_whitney.mann_whitney_pairs(frame(spark, samples), [], "grp", "value").collect()
    assert len(rows) == 3
    for r in rows:
        a, b = samples[r.g1], samples[r.g2]
        brute = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
        assert r.statistic == brute
        assert close(r.statistic + sum((y > x) + 0.5 * (x == y) for x in a for y in b), len(a) * len(b))


def test_small_groups_are_left_out(spark):
    df = frame(spark, {**SAMPLES, "D": [3.0]})
    assert anova.one_way_anova(df, [], "grp", "value").first().groups == 3
    assert mann_whitney.mann_whitney_pairs(df, [], "grp", "value").count() == 3
    one = frame(spark, {"A": SAMPLES["A"], "D": [3.0]})
    r = anova.one_way_anova(one, [], "grp", "value").first()
    assert r.status == "too_few_groups" and r.f_statistic is None
    assert mann_whitney.mann_whitney_pairs(one, [], "grp", "value").count() == 0


def test_constant_measure_gives_undefined(spark):
    df = frame(spark, {"a": [3, 3, 3], "b": [3, 3]})
    r = anova.one_way_anova(df, [], "grp", "value").first()
    assert r.status == "undefined" and r.p_value is None


def test_shapiro_wilk(spark):
    samples = {**SAMPLES, "D": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236], "E": [1, 2], "K": [4, 4, 4]}
    rows = {r.grp: r for r in shapiro.shapiro_wilk(frame(spark, samples), ["grp"], "value").collect()}
    assert close(rows["A"].w, 0.986762) and close(rows["A"].p_value, 0.967174)
    assert close(rows["C"].w, 0.661324) and close(rows["C"].p_value, 0.003607)
    assert close(rows["D"].w, 0.788815) and close(rows["D"].p_value, 0.006704)
    assert rows["E"].status == "too_few" and rows["E"].w is None
    assert rows["K"].status == "constant" and rows["K"].p_value is None


def test_shapiro_wilk_large_sample_is_flagged(spark):
    values = np.random.default_rng(3).normal(size=6000)
    df = spark.createDataFrame([("g", float(v)) for v in values], "grp string, value double")
    r = shapiro.shapiro_wilk(df, ["grp"], "value").first()
    assert r.status == "large_n" and 0.99 < r.w <= 1.0 and r.p_value > 0.001


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    values = np.round(rng.gamma(2.0, 10.0, size=997), 2)
    df = spark.createDataFrame([("g", float(v)) for v in values], "grp string, value double")
    r = quantiles.interpolated_quantiles(df, ["grp"], "value", {"q1": 0.25, "med": 0.5, "q3": 0.75}).first()
    for name, q in [("q1", 0.25), ("med", 0.5), ("q3", 0.75)]:
        assert close(r[name], float(np.quantile(values, q)), 1e-12)
    d = quantiles.discrete_quantiles(df, ["grp"], "value", {"q1": 0.25}).first()
    assert d.q1 == float(np.quantile(values, 0.25, method="inverted_cdf"))


def test_positions_survive_many_buckets(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 500, size=3000).astype(float)
    freq = spark.createDataFrame([("g", float(v)) for v in values], "grp string, value double") \
        .groupBy("grp", "value").agg(F.count(F.lit(1)).alias("count"))
    small = cumulative_counts(freq, ["grp"], "value", "count", rows_per_bucket=7)
    big = cumulative_counts(freq, ["grp"], "value", "count")
    assert sorted(small.select("value", "below").collect()) == sorted(big.select("value", "below").collect())
    for r in small.collect():
        assert r.below == int((values < r.value).sum())


def test_extreme_values_leave_the_others_spread_over_tasks(spark):
    values = spark.range(4000).select(F.lit("g").alias("grp"), F.col("id").cast("double").alias("value"), F.lit(1).alias("count"))
    values = values.unionByName(spark.createDataFrame([("g", 1e12, 1)], values.schema))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        placed = cumulative_counts(values, ["grp"], "value", rows_per_bucket=500)
        rows = placed.select("value", "below", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert [r.below for r in sorted(rows)] == list(range(4001))
    tasks = [r.task for r in rows]
    assert max(map(tasks.count, set(tasks))) < 2000


def test_ordered_positions_with_small_buckets(spark):
    rows = [(i, f"2026-01-{1 + (i * 7) % 5:02d}") for i in range(200)]
    df = spark.createDataFrame(rows, "id long, d string").withColumn("d", F.to_date("d"))
    pos = ordered_positions(df, [], "d", "id", rows_per_bucket=3).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    got = sorted(pos, key=lambda r: r.position)
    assert [r.id for r in got] == [r[0] for r in expected]
    assert [r.position for r in got] == list(range(1, 201))


def test_histogram_rows_are_not_gathered_by_group(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        counted = histogram.equal_width_histogram(frame(spark, {"h": [0, 1, 2], "k": [3, 4]}), ["grp"], "value", 5)
        tagging = counted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in tagging


def test_histogram_and_box(spark):
    h = frame(spark, {"h": [0, 1, 2, 2, 5, 9, 10]})
    rows = histogram.equal_width_histogram(h, ["grp"], "value", 5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 2, 1, 0, 2]
    assert [r.edge_lo for r in rows] == [0, 2, 4, 6, 8] and rows[-1].edge_hi == 10
    values = np.random.default_rng(1).normal(30, 8, 500)
    df = spark.createDataFrame([("g", float(v)) for v in values], "grp string, value double")
    got = [r["count"] for r in histogram.equal_width_histogram(df, ["grp"], "value", 30).orderBy("bin").collect()]
    assert got == list(np.histogram(values, bins=30)[0])
    box = histogram.box_summary(frame(spark, {"C": SAMPLES["C"]}), ["grp"], "value").first()
    assert (box.q1, box.median, box.q3, box.whisker_lo, box.whisker_hi, box.outliers) == (5, 6, 7, 5, 7, 1)


def test_constant_group_histogram_uses_unit_range(spark):
    rows = histogram.equal_width_histogram(frame(spark, {"k": [4, 4, 4]}), ["grp"], "value", 4).collect()
    assert sum(r["count"] for r in rows) == 3 and min(r.edge_lo for r in rows) == 3.5


def test_auto_bins_match_numpy(spark):
    values = np.random.default_rng(2).exponential(20, 800)
    df = spark.createDataFrame([("g", float(v)) for v in values], "grp string, value double")
    rows = histogram.auto_bin_histogram(df, ["grp"], "value").orderBy("bin").collect()
    counts, edges = np.histogram(values, bins="auto")
    assert rows[0].bins == len(counts)
    assert [r["count"] for r in rows] == list(counts)


def test_null_group_is_a_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (None, 3.0), ("a", 5.0), ("a", 9.0), ("a", 7.0)],
                               "grp string, value double")
    r = anova.levene(df, [], "grp", "value").first()
    assert r.groups == 2 and r.status == "ok"
    med = {x.grp: x.median for x in quantiles.group_medians(df, ["grp"], "value").collect()}
    assert med == {None: 2.0, "a": 7.0}


def test_driver_against_rest_equals_two_sample_welch(spark):
    from tripstats.plans.earnings import driver_tip_ttest

    rng = np.random.default_rng(9)
    rows = [(int(d), float(round(t, 2))) for d, t in zip(rng.integers(1, 6, 300), rng.gamma(2.0, 1.0, 300))]
    rows += [(9, 1.0)]  # a driver with one trip gets no test
    trips = spark.createDataFrame(rows, "cab_driver_id long, tip double")
    got = {r.cab_driver_id: r for r in driver_tip_ttest(trips).collect()}
    assert got[9].t_statistic is None and got[9].trips == 1
    for driver in range(1, 6):
        sided = trips.withColumn("side", F.when(F.col("cab_driver_id") == driver, "a").otherwise("b"))
        ref = ttest.two_sample_ttest(sided, [], "side", "tip", "a", "b", "welch").first()
        r = got[driver]
        assert r.trips == ref.n_a and r.rest_trips == ref.n_b
        assert close(r.t_statistic, ref.t_statistic, 1e-9) and close(r.df, ref.df, 1e-9)
        assert close(r.p_value, ref.p_value, 1e-9)
