"""Analyses of loaded trips in segments that the caller names, and fares of trips without amounts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstats.plans import fare_model, zones
from tripstats.plans.ingest import clean_trips


def one_way_f(groups) -> float:
    every = np.concatenate(groups)
    between = sum(len(g) * (g.mean() - every.mean()) ** 2 for g in groups) / (len(groups) - 1)
    return between / (sum(((g - g.mean()) ** 2).sum() for g in groups) / (len(every) - len(groups)))


def test_profitability_of_named_segments(spark):
    # Made-up trips, with the columns that a load from CSV gives and no trip_id.
    random = np.random.default_rng(5)
    rows = [(zone, int(minutes), float(round(300 + 400 * zone + 5 * minutes + noise, 2)))
            for zone in (1, 2, 3) for minutes, noise in zip(random.integers(5, 60, 30), random.normal(0, 90, 30))]
    trips = spark.createDataFrame(rows, "pickup_colombo_id int, duration_min int, total_amount double")
    found = zones.segment_profitability(trips, {"All": F.lit(True), "Short": F.col("duration_min") < 30}).collect()
    assert len(found) == 6
    for name, most in (("All", 60), ("Short", 30)):
        groups = {zone: np.array([a for z, m, a in rows if z == zone and m < most]) for zone in (1, 2, 3)}
        for row in (r for r in found if r.segment == name):
            amounts = groups[row.pickup_colombo_id]
            assert row.trips == len(amounts) and row.mean_amount == pytest.approx(amounts.mean())
            assert row.anova_f == pytest.approx(one_way_f(list(groups.values())))
            assert row.levene_stat == pytest.approx(one_way_f([abs(g - np.median(g)) for g in groups.values()]))
            assert row.mean_rank == 4 - row.pickup_colombo_id and row.significant_pairs == 2


def test_fares_of_trips_without_amounts(spark, small_dir):
    trips = clean_trips(spark, small_dir)
    model = fare_model.fit_fare_model(trips)
    known = {row.trip_id: row.prediction for row in model.scored().select("trip_id", "prediction").collect()}
    new = model.score(trips.drop("tip", "total_amount"))
    assert "is_male" not in new.columns
    assert {row.trip_id: row.prediction for row in new.collect()} == pytest.approx(known)
