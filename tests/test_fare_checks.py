"""Saved models, back-tests, audits and diagnostics of the fare model against NumPy and their laws."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripstats.operators.cell_regression import Design, fit_cells, fit_huber
from tripstats.operators.selection import first_rows
from tripstats.plans import fare_checks, fare_model
from tripstats.plans.ingest import clean_trips


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    return clean_trips(spark, small_dir).checkpoint()


def design_matrix(rows, known=None):
    """Indicators of all values but the largest of each category, flags, duration and a constant."""
    known = rows if known is None else known
    blocks = [np.ones(len(rows))]
    for c in fare_model.CODE_COLUMNS:
        blocks += [(rows[c] == v).to_numpy(float) for v in sorted(known[c].unique())[:-1]]
    return np.column_stack([*blocks, rows.is_male, rows.is_day, rows.duration_min])


def test_backtest_equals_refitting_each_month(trips):
    rows = fare_model.prepare_model_input(trips).toPandas()
    month = rows.trip_date.map(lambda d: d.replace(day=1))
    found = {row.month: row for row in fare_checks.fare_backtest(trips).collect()}
    assert sorted(found) == sorted(month.unique())[1:]
    for first, row in found.items():
        before, now = rows[month < first], rows[month == first]
        beta = np.linalg.lstsq(design_matrix(before), before.fare.to_numpy(float), rcond=None)[0]
        gap = design_matrix(now, before) @ beta - now.fare.to_numpy(float)
        assert (row.train_rows, row.test_rows) == (len(before), len(now))
        sst = ((now.fare - now.fare.mean())**2).sum()
        assert np.allclose([row.rmse, row.mae, row.mean_error, row.r2], [np.sqrt((gap**2).mean()), np.abs(gap).mean(), gap.mean(), 1 - (gap**2).sum() / sst], rtol=1e-6)


def test_later_trips_do_not_change_a_month(trips):
    cut = datetime.date(2026, 4, 1)
    early = lambda frame: fare_checks.fare_backtest(frame).where(F.col("month") < F.lit(cut)).orderBy("month").drop("month").toPandas()
    assert np.allclose(early(trips), early(trips.where(F.col("trip_date") < F.lit(cut))))


def test_one_month_has_no_backtest(trips):
    assert fare_checks.fare_backtest(trips.where("month(trip_date) = 2")).count() == 0
    assert fare_checks.fare_backtest(trips.limit(0)).count() == 0


def test_audit_is_at_the_minimum_and_ignores_how_wrong_a_fare_is(trips):
    """One trip's amount is moved far away, as a made-up entry error."""
    table = fare_model.prepare_model_input(trips)
    rows = table.toPandas()
    x, y = design_matrix(rows), rows.fare.to_numpy(float)
    judged = table.withColumn("expected", fit_huber(table.checkpoint(), fare_model.FARE_DESIGN).predict()).toPandas().set_index("trip_id").expected
    expected = judged[rows.trip_id].to_numpy()
    assert np.abs(x.T @ np.clip(y - expected, -1, 1)).max() < 1e-5 * len(rows)
    found = fare_checks.fare_audit(trips).toPandas()
    limit = 6 * np.median(np.abs(y - expected))
    assert set(found.trip_id) == set(rows.trip_id[np.abs(y - expected) > limit])
    worst = int(rows.trip_id[np.argmax(y - expected)])
    moved = trips.withColumn("total_amount", F.col("total_amount") + F.when(F.col("trip_id") == worst, 1e6).otherwise(0.0))
    again = fare_checks.fare_audit(moved).toPandas().set_index("trip_id").expected_fare
    assert np.allclose(again[found.trip_id], found.expected_fare, rtol=1e-6)


def test_a_saved_model_scores_in_another_session(spark, small_dir, trips, tmp_path):
    model = fare_model.fit_fare_model(trips)
    for version in ("1", "2"):
        fare_checks.save_model(spark, model.cells, str(tmp_path), version)
    other = spark.newSession()
    fit = fare_checks.load_model(other, str(tmp_path))
    new = other.createDataFrame(trips.limit(50).toPandas(), trips.schema)
    scored = fare_checks.score_new_trips(new, fit)
    wanted = {row.trip_id: row.prediction for row in model.score(trips).collect()}
    assert all(abs(row.prediction - wanted[row.trip_id]) < 1e-9 and not row.unseen for row in scored.collect())
    odd = new.limit(1).withColumn("n_passengers", F.lit(100_000))
    most = max(fit.categories["n_passengers"])
    baseline = fare_checks.score_new_trips(new.limit(1).withColumn("n_passengers", F.lit(most)), fit).first()
    assert fare_checks.score_new_trips(odd, fit).first()[-2:] == (baseline.prediction, True)
    with pytest.raises(ValueError):
        fare_checks.load_model(other, str(tmp_path), "3")


def test_all_csv_trips_are_scored(spark, small_dir):
    from tripstats.jobs import JOBS

    found, loaded = (JOBS[name](spark, small_dir) for name in ("score_new_trips", "csv_trip_load"))
    assert found.count() == loaded.count() and found.where("prediction is null or unseen is null").count() == 0


def test_scaled_effects(trips):
    model = fare_model.fit_fare_model(trips)
    found = {row.feature: row for row in fare_model.scaled_coefficients(model).collect()}
    train = model.table.where("part = 'train'").toPandas()
    assert found["duration_min"].stddev == pytest.approx(train.duration_min.std(), rel=1e-9)
    assert found["pickup_colombo_id=1"].stddev == pytest.approx((train.pickup_colombo_id == 1).std(), rel=1e-9)
    plain = {row.feature: row.coef for row in fare_model.coefficients(model).collect()}
    assert all(row.scaled_coef / row.stddev == pytest.approx(plain[name]) for name, row in found.items())
    ranked = sorted(found.values(), key=lambda row: row.importance_rank)
    assert [abs(row.scaled_coef) for row in ranked] == sorted((abs(row.scaled_coef) for row in ranked), reverse=True)


def test_density_counts_every_row_and_puts_edges_into_the_upper_bin(spark, trips):
    model = fare_model.fit_fare_model(trips)
    sizes = {row.part: row["count"] for row in model.table.groupBy("part").count().collect()}
    counts = {row.plot: row.n for row in fare_checks.prediction_density(model).groupBy("plot").agg(F.sum("count").alias("n")).collect()}
    assert counts == {"train_predicted_fare": sizes["train"], "train_fare_residual": sizes["train"], "test_predicted_fare": sizes["test"]}
    fares = [10 + 0.1 * i for i in range(41)]
    table = spark.createDataFrame([("train", fare) for fare in fares], "part string, fare double")
    cells = fare_checks.prediction_density(fare_model.FareModel(table, F.lit(5.0), {})).where("plot = 'train_predicted_fare'").collect()
    assert {row.y_bin: row["count"] for row in cells} == {i: 1 + (i == 39) for i in range(40)}
    assert {row.x_bin for row in cells} == {20} and {row.x_lo for row in cells} == {5.0}


def test_one_row_with_very_many_passengers_widens_nothing(spark):
    rows = [(i % 3 + 1, i % 2, float(i), 2.0 * i + (i % 3)) for i in range(60)] + [(100_000, 0, 5.0, 11.0)]
    frame = spark.createDataFrame(rows, "n int, flag int, x double, y double")
    fit = fit_cells(frame, Design(("n",), ("flag",), "x", "y"))
    assert len(fit.slots()) == 5 and fit.numbers["x"] == pytest.approx(2.0)
    plan = fit.predict()._jc.toString()
    assert len(plan) < 2000


@pytest.mark.parametrize("position", [0, 1, 7, 20, 21, 59, 60, 99])
def test_first_rows(spark, position):
    rows = [(None if i % 5 == 0 else i % 3, (i * 7919) % 100_003 - 50_000) for i in range(60)]
    frame = spark.createDataFrame(rows, "day int, id long")
    found = [tuple(row) for row in frame.where(first_rows(frame, "day", "id", position)).collect()]
    assert sorted(found, key=str) == sorted(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))[:position], key=str)
