"""Rankings and pair lists of zones and passenger counts, against plain Python over the collected trips."""

import datetime
import math
from collections import Counter, defaultdict
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from tripstats import schemas
from tripstats.plans import earnings, passengers, zones

SEGMENTS = ["Overall", "Male Day", "Male Night", "Female Day", "Female Night"]


def normal_p(a, b):
    """Two-sided Mann-Whitney p by comparing every value of ``a`` with every value of ``b``."""
    u = sum((x > y) + (x == y) / 2 for x in a for y in b)
    n1, n2, n = len(a), len(b), len(a) + len(b)
    ties = sum(c ** 3 - c for c in Counter(a + b).values())
    spread = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    return min(1.0, math.erfc((abs(u - n1 * n2 / 2) - 0.5) / spread / math.sqrt(2)))


@pytest.fixture(scope="module")
def trips(spark):
    """Made-up trips: five zones with 20 trips a segment, dearer from zone to zone but for 4 and 5."""
    rows = []
    for i in range(400):
        zone, sex, shift = i % 5 + 1, "MF"[i // 5 % 2], ["Day", "Night"][i // 10 % 2]
        amount = float(i * 37 % 41) + 12 * min(zone, 4) * (1 if shift == "Day" else 0.5)
        rows.append((i, i % 7, sex, zone, 2, i % 3 + 1 if zone < 4 else 4, datetime.date(2026, 1, 1 + i % 28), shift, 10, 1.0, amount))
    names = ["trip_id", "cab_driver_id", "gender", "pickup_colombo_id", "dropoff_colombo_id", "n_passengers",
             "trip_date", "pickup_time", "duration_min", "tip", "total_amount"]
    types = {f.name: f.dataType for f in schemas.CLEAN_TRIPS.fields}
    return spark.createDataFrame(rows, names).select(*[F.col(n).cast(types[n]) for n in names]).cache()


@pytest.fixture(scope="module")
def amounts(trips):
    """(segment, zone) -> amounts."""
    found = defaultdict(list)
    for r in trips.collect():
        own = f"{'Male' if r.gender == 'M' else 'Female'} {r.pickup_time}"
        for segment in ("Overall", own):
            found[segment, r.pickup_colombo_id].append(r.total_amount)
    return found


@pytest.fixture(scope="module")
def expected_pairs(amounts):
    p = {(s, a, b): normal_p(amounts[s, a], amounts[s, b]) for s in SEGMENTS for a in range(1, 6) for b in range(a + 1, 6)}
    return {k: v for k, v in p.items() if v < 0.05}


def ranks(scores):
    """1-based rank by falling score, ties to the smaller zone."""
    return {zone: i for i, zone in enumerate(sorted(scores, key=lambda z: (-scores[z], z)), 1)}


def test_significant_pairs_groups_and_ranks(trips, amounts, expected_pairs):
    seg, _, pairs, groups = zones.significance_tables(trips)
    found = {(r.segment, r.g1, r.g2): r for r in pairs.collect()}
    assert found.keys() == expected_pairs.keys() and 0 < len(found) < 50
    for key, p in expected_pairs.items():
        assert math.isclose(found[key].p_value_raw, p, rel_tol=1e-6, abs_tol=1e-12)
        assert math.isclose(found[key].p_value_corrected, min(1.0, 10 * p), rel_tol=1e-6, abs_tol=1e-12)

    counts = Counter((s, zone) for s, a, b in expected_pairs for zone in (a, b))
    by_count, by_median = {}, {}
    for s in SEGMENTS:
        listed = {zone: n for (segment, zone), n in counts.items() if segment == s}
        by_count |= {(s, z): (listed[z], r) for z, r in ranks(listed).items()}
        medians = {z: median(amounts[s, z]) for z in listed}
        by_median |= {(s, z): (medians[z], r) for z, r in ranks(medians).items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in zones.rank_by_significance(groups).collect()} == by_count
    assert {tuple(r)[:2]: tuple(r)[2:] for r in zones.rank_by_median(seg, groups).collect()} == by_median

    expected = {}
    for s in SEGMENTS[1:]:
        by_mean = ranks({z: fmean(amounts[s, z]) for z in range(1, 6)})
        expected |= {(s, z): (rank, median(amounts[s, z]), by_mean[z]) for (o, z), (_, rank) in by_median.items() if o == "Overall"}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in zones.segment_rank_alignment(trips).collect()} == expected


def test_passenger_effect_lists_significant_pairs(trips):
    by_count = defaultdict(list)
    for r in trips.collect():
        by_count[r.n_passengers].append(r.total_amount)
    p = {(a, b): normal_p(by_count[a], by_count[b]) for a in by_count for b in by_count if a < b}
    rows = {(r.g1, r.g2): r for r in passengers.passenger_effect(trips).collect()}
    assert rows and rows.keys() == {k for k, v in p.items() if v < 0.05}
    values = [v for group in by_count.values() for v in group]
    mean = fmean(values)
    between = sum(len(g) * (fmean(g) - mean) ** 2 for g in by_count.values())
    within = sum((v - fmean(g)) ** 2 for g in by_count.values() for v in g)
    f = between / (len(by_count) - 1) / (within / (len(values) - len(by_count)))
    for (a, b), r in rows.items():
        assert (r.trips1, r.trips2) == (len(by_count[a]), len(by_count[b]))
        assert [r.mean1, r.mean2, r.p_value_raw, r.anova_f] == pytest.approx([fmean(by_count[a]), fmean(by_count[b]), p[a, b], f])


def test_gender_and_weekend_earnings(trips):
    rows = trips.collect()
    night = defaultdict(list)
    for r in rows:
        if r.pickup_time != "Day":
            night[r.cab_driver_id].append(r.total_amount)
    male = [r.total_amount for r in rows if r.gender == "M"]
    female = [r.total_amount for r in rows if r.gender != "M"]
    weekend = [r.total_amount for r in rows if r.trip_date.weekday() >= 5]
    weekday = [r.total_amount for r in rows if r.trip_date.weekday() < 5]

    def t(a, b, pooled):
        va, vb = (sum((x - fmean(s)) ** 2 for x in s) / (len(s) - 1) for s in (a, b))
        if pooled:
            va = vb = ((len(a) - 1) * va + (len(b) - 1) * vb) / (len(a) + len(b) - 2)
        return (fmean(a) - fmean(b)) / math.sqrt(va / len(a) + vb / len(b))

    g = earnings.gender_earnings(trips).first()
    assert [g.night_trip_mean, g.night_driver_mean] == pytest.approx(
        [fmean(v for s in night.values() for v in s), fmean(fmean(s) for s in night.values())])
    assert (g.male_n, g.female_n) == (len(male), len(female))
    assert [g.male_mean, g.female_mean, g.t_statistic] == pytest.approx([fmean(male), fmean(female), t(male, female, g.equal_variances)])
    w = earnings.weekend_earnings(trips).first()
    assert (w.weekend_n, w.weekday_n) == (len(weekend), len(weekday))
    assert [w.weekend_mean, w.weekday_mean, w.t_statistic] == pytest.approx(
        [fmean(weekend), fmean(weekday), t(weekend, weekday, w.equal_variances)])
    assert g.equal_variances == (g.levene_p > 0.05) and w.equal_variances == (w.levene_p > 0.05)
