"""Invariants of the operators on generated samples."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripstats.operators import anova, histogram, mann_whitney, ttest
from tripstats.plans.fare_model import time_split

values = st.lists(st.integers(min_value=-20, max_value=20).map(float), min_size=3, max_size=25)
FEW = settings(max_examples=6, deadline=None)


def two_groups(spark, a, b):
    rows = [("a", v) for v in a] + [("b", v) for v in b]
    return spark.createDataFrame(rows, "grp string, value double")


@FEW
@given(a=values, b=values)
def test_u_statistics_sum_to_n1_n2(spark, a, b):
    df = two_groups(spark, a, b)
    forward = mann_whitney.mann_whitney_pairs(df, [], "grp", "value").first()
    flipped = mann_whitney.mann_whitney_pairs(df.withColumn("grp", F.when(F.col("grp") == "a", "z").otherwise("b")),
                                              [], "grp", "value").first()
    assert math.isclose(forward.statistic + flipped.statistic, len(a) * len(b))
    assert math.isclose(forward.p_value_raw, flipped.p_value_raw, rel_tol=1e-9)


@FEW
@given(a=values, b=values)
def test_two_group_f_equals_pooled_t_squared(spark, a, b):
    df = two_groups(spark, a, b)
    f = anova.one_way_anova(df, [], "grp", "value").first()
    t = ttest.two_sample_ttest(df, [], "grp", "value", "a", "b", "pooled").first()
    if f.status == "ok" and t.t_statistic is not None:
        assert math.isclose(f.f_statistic, t.t_statistic ** 2, rel_tol=1e-9)
        assert math.isclose(f.p_value, t.p_value, rel_tol=1e-7, abs_tol=1e-12)


@FEW
@given(a=values, bins=st.integers(min_value=1, max_value=12))
def test_histogram_counts_sum_to_n(spark, a, bins):
    df = two_groups(spark, a, [])
    rows = histogram.equal_width_histogram(df, ["grp"], "value", bins).collect()
    assert len(rows) == bins and sum(r["count"] for r in rows) == len(a)


@FEW
@given(days=st.lists(st.integers(min_value=1, max_value=9), min_size=1, max_size=40))
def test_split_is_disjoint_complete_and_ordered(spark, days):
    rows = [(i, f"2026-03-{d:02d}") for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "trip_id long, trip_date string").withColumn("trip_date", F.to_date("trip_date"))
    out = sorted(time_split(df).collect(), key=lambda r: (r.trip_date, r.trip_id))
    assert sorted(r.trip_id for r in out) == list(range(len(days)))
    parts = [r.part for r in out]
    assert parts.count("test") == math.floor(len(days) * 0.3)
    assert parts == sorted(parts, key=lambda p: p == "test")


@FEW
@given(a=values, b=values, partitions=st.integers(min_value=1, max_value=5))
def test_repartitioning_changes_nothing(spark, a, b, partitions):
    df = two_groups(spark, a, b)
    one = mann_whitney.mann_whitney_pairs(df, [], "grp", "value").first()
    many = mann_whitney.mann_whitney_pairs(df.repartition(partitions), [], "grp", "value").first()
    assert one.statistic == many.statistic and one.tie_term == many.tie_term
