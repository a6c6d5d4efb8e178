"""The adjusted gender gap and the tip model against NumPy and their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_fare_checks import design_matrix
from tripstats.plans.driver_gap import gender_gap_adjusted
from tripstats.plans.fare_model import model_table, with_features
from tripstats.plans.ingest import clean_trips
from tripstats.plans.tip_model import tip_model


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    return clean_trips(spark, small_dir).checkpoint()


def test_gender_gap_equals_numpy_and_ignores_doubled_trips(trips):
    rows = with_features(trips).toPandas()
    x, y, male = design_matrix(rows), rows.total_amount.to_numpy(float), rows.is_male.to_numpy(float)
    others = np.delete(x, -3, axis=1)
    e = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    u = male - others @ np.linalg.lstsq(others, male, rcond=None)[0]
    within = rows.assign(s=u * e).groupby("cab_driver_id").s.sum()
    g = len(within)
    error = np.sqrt(g / (g - 1) * (within**2).sum()) / (u @ u)
    row = gender_gap_adjusted(trips).first()
    assert (row.male_n, row.female_n, row.drivers) == (male.sum(), (1 - male).sum(), g)
    assert [row.raw_gap, row.adjusted_gap, row.std_error, row.t_statistic] == pytest.approx(
        [y[male == 1].mean() - y[male == 0].mean(), u @ y / (u @ u), error, u @ y / (u @ u) / error], rel=1e-6)
    assert 0 <= row.p_value <= 1 and row.significant == (row.p_value < 0.05)
    twice = gender_gap_adjusted(trips.unionAll(trips)).first()
    assert (twice.male_n, twice.drivers) == (2 * row.male_n, row.drivers)
    assert list(twice[3:8]) == pytest.approx(list(row[3:8]), rel=1e-6)


def test_gender_gap_is_null_where_it_is_undefined(trips):
    assert tuple(gender_gap_adjusted(trips.limit(0)).first()) == (0, 0, 0, *[None] * 6)
    men = gender_gap_adjusted(trips.where("gender = 'M'")).first()
    assert men.male_n > 0 and tuple(men[3:]) == (None,) * 6
    # Men drive by day only and women by night only.
    told = trips.withColumn("pickup_time", F.when(F.col("gender") == "M", "Day").otherwise("Night"))
    row = gender_gap_adjusted(told).first()
    assert row.raw_gap is not None and tuple(row[4:]) == (None,) * 5


def test_tip_model_is_at_the_minimum_and_measured_on_later_trips(trips):
    rows = model_table(trips).toPandas()
    train, test = rows[rows.part == "train"], rows[rows.part == "test"]
    x, y = design_matrix(train), (train.tip > 0).to_numpy(float)
    found = tip_model(trips).collect()
    weights = {r.feature: np.log(r.odds_ratio) for r in found}
    names = [f"{name}={v}" for c, name in (("pickup_colombo_id",) * 2, ("dropoff_colombo_id",) * 2, ("n_passengers",) * 2, ("day_number", "day_of_week"))
             for v in sorted(train[c].unique())[:-1]] + ["is_male", "is_day", "duration_min"]
    assert sorted(weights) == sorted(names)
    w = np.array([weights[name] for name in names])
    # Only the intercept is not listed: it makes the chances add up to the tips.
    low, high = -50.0, 50.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if (1 / (1 + np.exp(-(x[:, 1:] @ w + middle)))).sum() < y.sum() else (low, middle)
    chance = 1 / (1 + np.exp(-(x[:, 1:] @ w + low)))
    assert np.abs(x[:, 1:].T @ (chance - y) + w).max() < 1e-5
    later, tipped = 1 / (1 + np.exp(-(design_matrix(test, train)[:, 1:] @ w + low))), (test.tip > 0).to_numpy()
    loss = -np.log(np.where(tipped, later, 1 - later)).mean()
    base = -np.log(np.where(tipped, y.mean(), 1 - y.mean())).mean()
    gaps = np.round(later[tipped][:, None] - later[~tipped], 12)
    assert [found[0].log_loss, found[0].base_log_loss] == pytest.approx([loss, base])
    assert found[0].auc == pytest.approx(((gaps > 0) + (gaps == 0) / 2).mean(), abs=1e-5)


def test_tip_model_needs_tipped_and_untipped_trips(trips):
    assert tip_model(trips.where("tip > 0")).count() == tip_model(trips.where("tip = 0")).count() == tip_model(trips.limit(0)).count() == 0
