"""What follows from a fitted fare model: saved models, back-tests, odd fares, diagnostic plots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats import schemas
from tripstats.functions import recode as R
from tripstats.operators.cell_regression import CellFit, collected, fit_huber, normal_equations, predicted, solve
from tripstats.operators.histogram import bin_index
from tripstats.operators.keys import merge_results
from tripstats.operators.quantiles import group_medians
from tripstats.operators.regression import regression_metrics
from tripstats.plans.fare_model import FARE_DESIGN, FareModel, fit_fare_model, with_features
from tripstats.plans.ingest import clean_trips
from tripstats.plans.prepare import prepare_model_input
from tripstats.session import checkpoint_root, scratch_path
from tripstats.sources.csv_lines import load_csv_lines
from tripstats.sources.tables import read_table

STORED = "intercept double, categories map<string,map<int,double>>, numbers map<string,double>, rows long"


def save_model(spark: SparkSession, fit: CellFit, path: str, version: str) -> None:
    """Add a fitted model to the table of models at ``path``; a version is written once."""
    row = (fit.intercept, fit.categories, fit.numbers, fit.rows)
    spark.createDataFrame([row], STORED).coalesce(1).write.parquet(f"{path}/version={version}")


def load_model(spark: SparkSession, path: str, version: str | None = None) -> CellFit:
    """A saved model, by default the last version in the order of their names."""
    models = spark.read.schema(STORED + ", version string").parquet(path)
    row = (models if version is None else models.where(F.col("version") == version)).orderBy(F.desc("version")).first()
    if row is None:
        raise ValueError(f"no fare model {version or ''} in {path}")
    return CellFit(row.intercept, row.categories, row.numbers, row.rows)


def score_new_trips(trips: DataFrame, fit: CellFit) -> DataFrame:
    """``trips`` with ``prediction`` and ``unseen``: whether a zone, passenger count or weekday is new to the model."""
    scored = with_features(trips)
    return scored.select(*trips.columns, fit.predict().alias("prediction"), fit.unseen().alias("unseen"))


def run_score_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fare model and save it; then load it and predict the fares of all exported CSV trips."""
    path = scratch_path(spark, "fare_models")
    save_model(spark, fit_fare_model(clean_trips(spark, data_dir)).cells, path, "1")
    trips = load_csv_lines(read_table(spark, data_dir, "trip_csv_lines", schemas.CSV_LINES))
    trips = trips.withColumn("dropoff_colombo_id", R.round_half_even("dropoff_colombo_id"))
    return score_new_trips(trips, load_model(spark, path)).select("file_name", "line_no", R.fare().alias("fare"), "prediction", "unseen")


def _model_input(trips: DataFrame) -> DataFrame:
    checkpoint_root(trips.sparkSession)
    return prepare_model_input(trips).checkpoint(eager=True)


def fare_backtest(trips: DataFrame) -> DataFrame:
    """Per month but the first: the model fitted on all earlier trips, measured on the month's.

    The sums behind a fit are taken once for each month and added up, so no refit reads trips again.
    """
    table = _model_input(trips).withColumn("month", F.trunc("trip_date", "month"))
    months = collected(normal_equations(table, FARE_DESIGN, by="month"))
    earlier, models = {}, []
    for month in sorted(months):
        if earlier:
            fit = solve(earlier, FARE_DESIGN)
            models.append((month, fit.intercept, fit.categories, fit.numbers, fit.rows))
        for pair, total in months[month].items():
            earlier[pair] = earlier.get(pair, 0.0) + total
    fitted = trips.sparkSession.createDataFrame(models, "fitted_for string, " + STORED).withColumn("fitted_for", F.to_date("fitted_for"))
    # One row a month.
    tested = table.join(F.broadcast(fitted), F.col("month") == F.col("fitted_for"))
    prediction = predicted(F.col("intercept"), {c: F.col("categories")[c] for c in FARE_DESIGN.categories},
                           {c: F.col("numbers")[c] for c in (*FARE_DESIGN.flags, FARE_DESIGN.measure)})
    scored = tested.select("month", "fare", "rows", prediction.alias("prediction"))
    others = scored.groupBy("month").agg(F.first("rows").alias("train_rows"), F.avg(F.col("prediction") - F.col("fare")).alias("mean_error"))
    measured = regression_metrics(scored, ["month"], "fare", "prediction").drop("mse")
    return merge_results([measured, others], ["month"]).select(
        "month", "train_rows", F.col("n").alias("test_rows"), "rmse", "mae", "r2", "mean_error")


def run_fare_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_backtest(clean_trips(spark, data_dir))


def fare_audit(trips: DataFrame, times_median: float = 6.0) -> DataFrame:
    """Trips whose fare is more than ``times_median`` median deviations from what such a trip costs.

    The expected fare comes from a fit on all trips in which a wrong record has the same small pull
    however wrong it is.
    """
    table = _model_input(trips)
    expected = fit_huber(table, FARE_DESIGN).predict()
    judged = table.select("trip_id", "duration_min", "fare", expected.alias("expected_fare")).withColumn(
        "deviation", F.col("fare") - F.col("expected_fare"))
    middle = group_medians(judged.select(F.abs("deviation").alias("deviation")), [], "deviation").first()
    return judged.where(F.abs("deviation") > times_median * (middle.median if middle else 0.0))


def run_fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_audit(clean_trips(spark, data_dir))


def _axis(value: Column, low, high, bins: int) -> tuple[Column, float, float]:
    """(bin, lower end, bin width) on an axis; whole cents are binned by whole numbers, so no edge is missed."""
    cents = isinstance(low, int)
    if low == high:
        low, high = (low - 50, high + 50) if cents else (low - 0.5, high + 0.5)
    if cents:
        place = F.least(F.floor((value - low) * bins / (high - low)), F.lit(bins - 1))
        return place.cast("int"), low / 100, (high - low) / 100 / bins
    return bin_index(value, F.lit(low), F.lit(high), F.lit(bins)).cast("int"), low, (high - low) / bins


def prediction_density(model: FareModel, bins: int = 40) -> DataFrame:
    """Diagnostic scatter plots as counts on a grid: prediction against fare, fare against residual."""
    cents = F.round(F.col("fare") * 100).cast("long")
    scored = model.scored().select("part", "prediction", cents.alias("cents")).withColumn("residual", F.col("cents") / 100 - F.col("prediction"))
    ends = {row.part: row for row in scored.groupBy("part").agg(
        *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("prediction", "cents", "residual")]).collect()}
    plots = [("train_predicted_fare", "train", "prediction", "cents"), ("train_fare_residual", "train", "cents", "residual"),
             ("test_predicted_fare", "test", "prediction", "cents")]
    cells = []
    for plot, part, *axes in plots:
        if part in ends:
            (x, x_low, x_width), (y, y_low, y_width) = (_axis(F.col(c), ends[part][f"min_{c}"], ends[part][f"max_{c}"], bins) for c in axes)
            cells.append(F.when(F.col("part") == part, F.struct(
                F.lit(plot).alias("plot"), x.alias("x_bin"), y.alias("y_bin"), (x_low + x * x_width).alias("x_lo"), (y_low + y * y_width).alias("y_lo"))))
    if not cells:
        return scored.sparkSession.createDataFrame([], "plot string, x_bin int, y_bin int, x_lo double, y_lo double, count long")
    counted = scored.select(F.inline(F.array_compact(F.array(*cells)))).groupBy("plot", "x_bin", "y_bin")
    return counted.agg(F.first("x_lo").alias("x_lo"), F.first("y_lo").alias("y_lo"), F.count(F.lit(1)).alias("count"))


def run_prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction_density(fit_fare_model(clean_trips(spark, data_dir)))
