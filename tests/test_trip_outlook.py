"""Restated revenue, popular routes and waiting zones against plain Python; the trips are made up for the tests."""

import datetime
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tripstats import schemas
from tripstats.functions.distributions import chi_squared_upper_tail
from tripstats.plans.ingest import clean_trips
from tripstats.plans.positioning import zone_positioning
from tripstats.plans.reference_sql import reference_sql
from tripstats.plans.restatement import revenue_restatement, run_revenue_restatement
from tripstats.plans.routes import popular_route_times


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    return clean_trips(spark, small_dir).checkpoint()


def export(trip, exported, day, amount, zone=1):
    return (trip, 7, "M", zone, 2.0, 1, datetime.date.fromisoformat(day), "Day", 10, 0.0, amount, datetime.datetime.fromisoformat(exported))


def test_restatement_equals_the_books_made_anew(spark, small_dir):
    assert assert_same(run_revenue_restatement(spark, small_dir), reference_sql()["revenue_restatement"], small_dir) > 0


def test_restatement_follows_late_corrected_moved_and_withdrawn_trips(spark):
    raw = spark.createDataFrame([
        export(1, "2026-01-31 23:59:59", "2026-01-30", 10.1), export(1, "2026-02-01 00:00:00", "2026-01-30", 12.3),
        export(2, "2026-01-20 00:00:00", "2026-01-19", 5.0), export(2, "2026-04-02 00:00:00", "2026-01-19", 5.0, zone=99),
        export(3, "2026-01-09 00:00:00", "2026-01-08", 7.0), export(3, "2026-02-09 00:00:00", "2026-02-08", 8.0),
        export(3, "2026-02-09 00:00:00", "2026-02-08", 8.0)], schemas.RAW_TRIPS)
    found = {(str(r.as_of)[:7], str(r.month)[:7]): tuple(r)[2:] for r in revenue_restatement(raw).collect()}
    assert found == {
        ("2026-02", "2026-01"): (3, 22.1, 22.1, 0.0, 0.0),
        ("2026-03", "2026-01"): (2, 17.3, 0.0, 2.2, 7.0), ("2026-03", "2026-02"): (1, 8.0, 8.0, 0.0, 0.0),
        ("2026-04", "2026-01"): (2, 17.3, 0.0, 0.0, 0.0), ("2026-04", "2026-02"): (1, 8.0, 0.0, 0.0, 0.0),
        ("2026-05", "2026-01"): (1, 12.3, 0.0, 0.0, 5.0), ("2026-05", "2026-02"): (1, 8.0, 0.0, 0.0, 0.0)}
    assert revenue_restatement(raw.limit(0)).count() == 0


def chi_squared_tail(x, df):
    """Upper tail by the recurrence over degrees of freedom."""
    at, tail = (0.5, math.erfc(math.sqrt(x / 2))) if df % 2 else (1.0, math.exp(-x / 2))
    while at < df / 2:
        tail += math.exp(at * math.log(x / 2) - x / 2 - math.lgamma(at + 1)) if x else 0.0
        at += 1
    return tail


def test_popular_routes_equal_counting_them(trips):
    rows = [(r.pickup_colombo_id, r.dropoff_colombo_id, (r.trip_date.isoweekday() % 7 + 1, int(r.pickup_time == "Day"))) for r in trips.collect()]
    n, routes, slots = len(rows), Counter(r[:2] for r in rows), Counter(r[2] for r in rows)
    starts, ends, cells = Counter(r[0] for r in rows), Counter(r[1] for r in rows), Counter(rows)
    found = popular_route_times(trips).collect()
    assert len(found) == len(routes)
    for r in found:
        route = (r.pickup_colombo_id, r.dropoff_colombo_id)
        a, b, count = starts[route[0]] / n, ends[route[1]] / n, routes[route]
        z = (count - n * a * b) / math.sqrt(n * a * b * (1 - a) * (1 - b))
        chi2 = sum((cells[(*route, s)] - count * k / n)**2 / (count * k / n) for s, k in slots.items())
        peak = min(slots, key=lambda s: (-(cells[(*route, s)] * n - count * slots[s]), s))
        assert (r.trips, r.peak_day_number, r.peak_is_day) == (count, *peak)
        assert [r.expected_trips, r.z, r.time_chi2] == pytest.approx([n * a * b, z, chi2])
        assert r.popular == (math.erfc(z / math.sqrt(2)) / 2 <= 0.05 / len(routes))
        assert r.time_dependent == (chi_squared_tail(chi2, len(slots) - 1) <= 0.05 / len(routes))


def test_a_single_route_is_neither_popular_nor_dependent_on_time(trips):
    one = trips.limit(1).withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2))))
    row = popular_route_times(one).first()
    assert (row.trips, row.z, row.popular, row.time_chi2, row.time_dependent) == (2, None, False, 0.0, False)
    assert popular_route_times(trips.limit(0)).count() == 0


def test_chi_squared_tail(spark):
    points = [(0.0, 1), (3.84, 1), (22.4, 13), (500.0, 13), (4.0, 4)]
    found = spark.createDataFrame(points, "x double, df int").select("x", "df", chi_squared_upper_tail("x", "df").alias("p")).collect()
    assert [r.p for r in found] == pytest.approx([chi_squared_tail(r.x, r.df) for r in found], rel=1e-9, abs=1e-300)


def test_positioning_equals_walking_every_chain_of_trips(trips):
    rows = [r for r in trips.collect() if r.gender == "M" and r.pickup_time == "Day"]
    from_zone = {}
    for r in rows:
        from_zone.setdefault(r.pickup_colombo_id, []).append(r)

    def walk(zone, left):
        here = from_zone.get(zone, []) if left else []
        later = {z: walk(z, left - 1) for z in {r.dropoff_colombo_id for r in here}}
        return [sum(getattr(r, c) + later[r.dropoff_colombo_id][i] for r in here) / max(len(here), 1) for i, c in enumerate(("total_amount", "duration_min"))]

    found = {r.pickup_colombo_id: r for r in zone_positioning(trips, 3).where("segment = 'Male Day'").collect()}
    assert found.keys() == from_zone.keys()
    for zone, r in found.items():
        amount, minutes = walk(zone, 3)
        once = walk(zone, 1)
        assert [r.expected_amount, r.expected_minutes, r.hourly_amount, r.first_trip_hourly] == pytest.approx(
            [amount, minutes, 60 * amount / minutes, 60 * once[0] / once[1]])
    best_first = sorted(found.values(), key=lambda r: r.hourly_rank)
    assert [r.hourly_rank for r in best_first] == list(range(1, len(found) + 1))
    assert best_first == sorted(found.values(), key=lambda r: (-r.hourly_amount, r.pickup_colombo_id))
    assert zone_positioning(trips.limit(0)).count() == 0
