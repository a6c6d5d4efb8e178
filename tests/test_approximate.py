"""Approximate queries stay within their stated error against exact computations."""

import math

import numpy as np
from pyspark.sql import functions as F

from tripstats.jobs import JOBS
from tripstats.plans.ingest import clean_trips


def test_approx_quartiles_within_rank_error(spark, medium_dir):
    trips = clean_trips(spark, medium_dir)
    got = {r.column_name: r for r in JOBS["approx_numeric_summary"](spark, medium_dir).collect()}
    exact = {r.column_name: r for r in JOBS["numeric_summary"](spark, medium_dir).collect()}
    for column in ["n_passengers", "duration_min", "tip", "total_amount"]:
        values = np.sort(np.array([r[0] for r in trips.select(column).collect()], dtype=float))
        n = len(values)
        row = got[column]
        assert row["count"] == exact[column]["count"] and math.isclose(row.mean, exact[column].mean)
        assert row["min"] <= row.q25 <= row.q50 <= row.q75 <= row["max"]
        for q, value in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            target = math.ceil(q * n)
            first = np.searchsorted(values, value, side="left") + 1
            last = np.searchsorted(values, value, side="right")
            assert first <= target + 0.001 * n and last >= target - 0.001 * n, (column, q, value)


def test_approx_distinct_drivers_within_five_percent(spark, medium_dir):
    trips = clean_trips(spark, medium_dir).withColumn("month", F.trunc("trip_date", "month"))
    exact = {(r.pickup_colombo_id, r.month): (r.trips, r.drivers) for r in trips.groupBy("pickup_colombo_id", "month").agg(
        F.count("*").alias("trips"), F.count_distinct("cab_driver_id").alias("drivers")).collect()}
    got = JOBS["approx_distinct_drivers"](spark, medium_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        trips_n, drivers = exact[(r.pickup_colombo_id, r.month)]
        assert r.trips == trips_n
        if drivers < 100:
            assert r.drivers == drivers
        else:
            assert abs(r.drivers - drivers) <= 0.05 * drivers


def test_workflow_report_carries_the_analyses(spark, small_dir):
    report = JOBS["eda_workflow"](spark, small_dir)
    zones = report.where("analysis = 'zone_profitability' AND metric = 'trips'").collect()
    direct = {str(r.pickup_colombo_id): r.trips for r in JOBS["zone_profitability"](spark, small_dir).collect()}
    assert {r.key: int(r.value) for r in zones} == direct
    summary = JOBS["summary_statistics"](spark, small_dir)
    sections = {r.analysis for r in summary.select("analysis").distinct().collect()}
    assert sections == {"dataset_info", "numeric_summary", "category_counts", "date_summary"}
