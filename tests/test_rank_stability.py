"""Chances and ranges of zone ranks against all redraws of a few trips made up for the test."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripstats.plans import rank_stability
from tripstats.plans.rank_stability import zone_rank_stability

AMOUNTS = {1: [1.0, 5.0, 3.5], 2: [2.0, 4.0, 4.0], 3: [3.3], 7: [0.5, 9.0]}


def every_redraw():
    """Zone -> chance of each rank."""
    means = [[(sum(drawn) / len(drawn), zone) for drawn in itertools.product(amounts, repeat=len(amounts))] for zone, amounts in AMOUNTS.items()]
    ranks, total = {zone: Counter() for zone in AMOUNTS}, 0
    for case in itertools.product(*means):
        total += 1
        for rank, (_, zone) in enumerate(sorted(case, key=lambda m: (-round(m[0], 9), m[1])), 1):
            ranks[zone][rank] += 1
    return {zone: {r: n / total for r, n in counts.items()} for zone, counts in ranks.items()}


def point(chances, p):
    return next(r for r in sorted(chances) if sum(c for k, c in chances.items() if k <= r) >= p - 1e-12)


@pytest.mark.parametrize("block_values", [1000, 1])
def test_equals_all_redraws(spark, monkeypatch, block_values):
    monkeypatch.setattr(rank_stability, "BLOCK_VALUES", block_values)
    rows = [(zone, amount) for zone, amounts in AMOUNTS.items() for amount in amounts]
    trips = spark.createDataFrame(rows, "pickup_colombo_id int, total_amount double")
    found = zone_rank_stability(trips, {"All": F.lit(True), "One zone": F.col("pickup_colombo_id") == 2}).collect()
    assert [tuple(r) for r in found if r.segment == "One zone"] == [("One zone", 2, 3, 1, 1.0, 1, 1)]
    found = {r.pickup_colombo_id: r for r in found if r.segment == "All"}
    assert [z for z, r in sorted(found.items(), key=lambda item: item[1].mean_rank)] == [7, 2, 3, 1]
    for zone, chances in every_redraw().items():
        row = found[zone]
        assert row.trips == len(AMOUNTS[zone])
        assert row.best_share == pytest.approx(chances.get(1, 0.0), abs=0.05)
        assert point(chances, 0.01) <= row.rank_low <= point(chances, 0.04)
        assert point(chances, 0.96) <= row.rank_high <= point(chances, 0.99)


def test_no_trips(spark):
    assert zone_rank_stability(spark.createDataFrame([], "pickup_colombo_id int, total_amount double"), {"All": F.lit(True)}).count() == 0
