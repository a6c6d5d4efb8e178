"""The fare model against an independent NumPy fit, and the split edge cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_result
from tripstats.jobs import JOBS
from tripstats.plans import fare_model
from tripstats.plans.reference_sql import SQL_DIR, _strip


def clean_table(data_dir):
    return duckdb_result(_strip((SQL_DIR / "clean_trips.sql").read_text()), data_dir)


def numpy_fit(data_dir):
    t = clean_table(data_dir).sort_values(["trip_date", "trip_id"]).reset_index(drop=True)
    n = len(t)
    test_n = math.floor(n * 0.3)
    train, test = t.iloc[: n - test_n], t.iloc[n - test_n:]
    day = lambda d: d["trip_date"].dt.dayofweek.map(lambda x: (x + 1) % 7 + 1).to_numpy()
    cols = {"pickup_colombo_id": lambda d: d["pickup_colombo_id"].to_numpy(),
            "dropoff_colombo_id": lambda d: d["dropoff_colombo_id"].to_numpy(),
            "n_passengers": lambda d: d["n_passengers"].to_numpy(), "day_number": day}
    sizes = {c: int(f(train).max()) for c, f in cols.items()}

    def design(d):
        blocks = []
        for c, f in cols.items():
            v = f(d)
            block = np.zeros((len(d), sizes[c]))
            inside = v < sizes[c]
            block[np.arange(len(d))[inside], v[inside]] = 1.0
            blocks.append(block)
        tail = np.column_stack([(d["gender"] == "M").to_numpy(float), (d["pickup_time"] == "Day").to_numpy(float),
                                d["duration_min"].to_numpy(float)])
        return np.column_stack([np.ones(len(d))] + blocks + [tail])

    y_train = (train["total_amount"] - train["tip"]).to_numpy()
    beta, *_ = np.linalg.lstsq(design(train), y_train, rcond=None)
    y_test = (test["total_amount"] - test["tip"]).to_numpy()
    pred = design(test) @ beta
    err = pred - y_test
    return {"rmse": float(np.sqrt(np.mean(err ** 2))), "mae": float(np.mean(np.abs(err))),
            "r2": float(1 - np.sum(err ** 2) / np.sum((y_test - y_test.mean()) ** 2)),
            "train_rows": len(train), "test_rows": len(test), "duration": float(beta[-1])}


def test_package_model_matches_numpy(spark, medium_dir):
    expected = numpy_fit(medium_dir)
    got = JOBS["fare_model"](spark, medium_dir).first()
    assert (got.train_rows, got.test_rows) == (expected["train_rows"], expected["test_rows"])
    for k in ("rmse", "mae", "r2"):
        assert math.isclose(got[k], expected[k], rel_tol=1e-8), (k, got[k], expected[k])
    coefs = {r.feature: r.coef for r in JOBS["fare_model_explain"](spark, medium_dir).collect()}
    assert math.isclose(coefs["duration_min"], expected["duration"], rel_tol=1e-8)


def test_notebook_model_predictions_are_least_squares(spark, small_dir):
    model = fare_model.fit_fare_model(fare_model.clean_trips(spark, small_dir), notebook=True)
    rows = model.scored().where("part = 'train'").select("features", "fare", "prediction").collect()
    x = np.column_stack([np.ones(len(rows)), np.array([r.features for r in rows])])
    y = np.array([r.fare for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(x @ beta, [r.prediction for r in rows], atol=1e-6)


def test_residuals_sum_to_zero(spark, small_dir):
    r = JOBS["train_residuals"](spark, small_dir).agg(F.sum("residual").alias("s"), F.count("*").alias("n")).first()
    assert abs(r.s) < 1e-6 * r.n


@pytest.mark.parametrize("n, test_rows, train_rows_notebook", [(11, 3, 7), (90, 27, 62)])
def test_split_sizes(spark, n, test_rows, train_rows_notebook):
    rows = [(i, f"2026-01-{1 + i % 3:02d}") for i in range(n)]
    df = spark.createDataFrame(rows, "trip_id long, trip_date string").withColumn("trip_date", F.to_date("trip_date"))
    parts = fare_model.time_split(df).groupBy("part").count().collect()
    assert {r.part: r["count"] for r in parts}["test"] == test_rows
    parts = fare_model.time_split_train_fraction(df).groupBy("part").count().collect()
    assert {r.part: r["count"] for r in parts}["train"] == train_rows_notebook
    ordered = fare_model.time_split(df).orderBy("trip_date", "trip_id").collect()
    seen_test = False
    for r in ordered:
        seen_test = seen_test or r.part == "test"
        assert not (seen_test and r.part == "train")
