"""The linear fare model: prepare, split by date, encode, fit, score, explain.

Two variants are kept:

* the package model (default): indicators taken straight from the integer values of
  pickup zone, drop-off zone, passengers and weekday number, each block as wide as the
  column's largest training value, which is the dropped baseline; then the male flag,
  the day flag and the duration. The test set is the last floor(0.3 n) trips by date.
* the notebook model: zones and weekday indexed by training frequency and one-hot
  encoded (the extra "unseen" index dropped), shift as its frequency index, passengers
  as a number. The training set is the first floor(0.7 n) trips by date. Its indicator
  blocks are collinear with the intercept; the minimum-norm solution is used, and its
  predictions equal those of any other least-squares solution on seen values.

Encodings are fitted on training rows only. The prepared trips are checkpointed once to the
shared checkpoint folder; the split finds the last training trip by counting (see
:mod:`tripstats.operators.selection`). The package model is fitted on cells of equal trips (see
:mod:`tripstats.operators.cell_regression`), so its width follows the values that occur.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.functions import recode as R
from tripstats.operators.cell_regression import CellFit, Design, fit_cells
from tripstats.operators.histogram import equal_width_histogram
from tripstats.operators.keys import join_on, merge_results, rank_column
from tripstats.operators.regression import fit_least_squares, regression_metrics
from tripstats.operators.selection import first_rows
from tripstats.plans.ingest import clean_trips
from tripstats.plans.prepare import prepare_model_input
from tripstats.session import checkpoint_root

CODE_COLUMNS = ["pickup_colombo_id", "dropoff_colombo_id", "n_passengers", "day_number"]
INDEX_COLUMNS = ["pickup_colombo_id", "dropoff_colombo_id", "pickup_time", "day_number"]
NAMED_BLOCKS = {"pickup_colombo_id": "pickup_colombo_id", "dropoff_colombo_id": "dropoff_colombo_id",
                "n_passengers": "n_passengers", "day_number": "day_of_week"}
#: What the package model reads.
FARE_DESIGN = Design(tuple(CODE_COLUMNS), ("is_male", "is_day"), "duration_min", "fare")
TEST_FRACTION = 0.3
TRAIN_FRACTION = 0.7


# ---- split -----------------------------------------------------------------------

def split_by_date(trips: DataFrame, fraction: float = TEST_FRACTION, cut_from_end: bool = True) -> DataFrame:
    """Add ``part``: in (trip_date, trip_id) order, the last floor(n * fraction) trips are
    'test' (``cut_from_end``), or the first floor(n * fraction) are 'train'."""
    total = trips.count()
    cut = math.floor(total * fraction)
    first = first_rows(trips, "trip_date", "trip_id", total - cut if cut_from_end else cut)
    return trips.withColumn("part", F.when(first, "train").otherwise("test"))


def _days(trips: DataFrame) -> DataFrame:
    checkpoint_root(trips.sparkSession)
    return trips.select("trip_id", "trip_date").checkpoint(eager=True)


def time_split(trips: DataFrame) -> DataFrame:
    return split_by_date(_days(trips), TEST_FRACTION, True).select("trip_id", "trip_date", "part")


def time_split_train_fraction(trips: DataFrame) -> DataFrame:
    return split_by_date(_days(trips), TRAIN_FRACTION, False).select("trip_id", "trip_date", "part")


def model_table(trips: DataFrame, notebook: bool = False) -> DataFrame:
    """Model input with its split, materialised once in the checkpoint folder."""
    checkpoint_root(trips.sparkSession)
    prepared = prepare_model_input(trips).join(trips.select("trip_id", "pickup_time"), "trip_id") \
        if notebook else prepare_model_input(trips)
    prepared = prepared.checkpoint(eager=True)
    return split_by_date(prepared, TRAIN_FRACTION, False) if notebook else split_by_date(prepared)


# ---- encodings -------------------------------------------------------------------

@dataclass
class IntegerCodes:
    """One-hot codes straight from integer values: block width = largest training value."""

    sizes: dict[str, int]

    @classmethod
    def fit(cls, train: DataFrame, columns=CODE_COLUMNS) -> IntegerCodes:
        row = train.agg(*[F.max(c).alias(c) for c in columns]).first()
        return cls({c: int(row[c] or 0) for c in columns})

    def slot(self, column: str) -> Column:
        v, size = F.col(column), self.sizes[column]
        return F.when((v >= 0) & (v < size), v).cast("int")

    def block(self, column: str) -> Column:
        size = self.sizes[column]
        if size <= 0:
            return F.array().cast("array<double>")
        slot = self.slot(column)
        return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                           lambda i: F.when(i == slot, F.lit(1.0)).otherwise(F.lit(0.0)))

    def names(self) -> list[str]:
        return [f"{NAMED_BLOCKS[c]}={v}" for c in self.sizes for v in range(self.sizes[c])]


@dataclass
class FrequencyIndex:
    """Values (as text) indexed by descending training frequency, ties by text; an
    unseen or null value gets the index len(labels)."""

    labels: dict[str, list[str]]

    @classmethod
    def fit(cls, train: DataFrame, columns=INDEX_COLUMNS) -> FrequencyIndex:
        rows = index_table(train, columns).where(F.col("value").isNotNull()).collect()
        labels = {c: [] for c in columns}
        for r in sorted(rows, key=lambda r: (r["column_name"], r["idx"])):
            labels[r["column_name"]].append(r["value"])
        return cls(labels)

    def index(self, column: str) -> Column:
        labels = self.labels[column]
        if not labels:
            return F.lit(0)
        mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
        return F.coalesce(F.element_at(mapping, F.col(column).cast("string")), F.lit(len(labels))).cast("int")

    def block(self, column: str) -> Column:
        size = len(self.labels[column])
        if size == 0:
            return F.array().cast("array<double>")
        idx = self.index(column)
        return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                           lambda i: F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0)))


def index_table(train: DataFrame, columns=INDEX_COLUMNS) -> DataFrame:
    """Per column and distinct training value: count and frequency index; plus a null row
    per column holding the index given to unseen or null values."""
    long = train.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("count"))
    seen = counts.where(F.col("value").isNotNull())
    ranked = seen.withColumn("idx", (rank_column(["column_name"], [F.desc("count"), F.asc("value")]) - 1).cast("int"))
    sizes = seen.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("idx"))
    nulls = counts.where(F.col("value").isNull()).select("column_name", "count")
    unseen = join_on(sizes, nulls, ["column_name"], "left").select(
        "column_name", F.lit(None).cast("string").alias("value"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "idx")
    return ranked.unionByName(unseen)


# ---- features and fits -----------------------------------------------------------

NUMERIC_TAIL = ["is_male", "is_day", "duration_min"]


def package_features(codes: IntegerCodes) -> tuple[Column, list[str]]:
    blocks = [codes.block(c) for c in CODE_COLUMNS]
    tail = F.array(*[F.col(c).cast("double") for c in NUMERIC_TAIL])
    return F.concat(*blocks, tail), codes.names() + NUMERIC_TAIL


def notebook_features(index: FrequencyIndex) -> tuple[Column, list[str]]:
    blocks = [index.block(c) for c in ["pickup_colombo_id", "dropoff_colombo_id", "day_number"]]
    names = [f"{NAMED_BLOCKS[c]}={lab}" for c in ["pickup_colombo_id", "dropoff_colombo_id", "day_number"]
             for lab in index.labels[c]]
    tail = F.array(F.col("is_male").cast("double"), F.col("n_passengers").cast("double"),
                   index.index("pickup_time").cast("double"), F.col("duration_min").cast("double"))
    return F.concat(*blocks, tail), names + ["is_male", "n_passengers", "pickup_time_index", "duration_min"]


@dataclass
class FareModel:
    """A fitted model: split table, prediction, and per feature its coefficient and training deviation.

    ``cells`` is the package model's fit, which can be saved; ``features`` the notebook model's vectors.
    """

    table: DataFrame
    prediction: Column
    coefficients: dict[str, float]
    spread: dict[str, float] = field(default_factory=dict)
    cells: CellFit | None = None
    features: Column | None = None

    def scored(self) -> DataFrame:
        table = self.table if self.features is None else self.table.withColumn("features", self.features)
        return table.withColumn("prediction", self.prediction)

    def score(self, trips: DataFrame) -> DataFrame:
        """``trips`` with the ``prediction`` of their fare; they need not have amounts yet.

        Zones, days and passenger counts beyond those of the training rows add nothing."""
        derived = with_features(trips)
        if self.features is not None:
            derived = derived.withColumn("features", self.features)
        return derived.withColumn("prediction", self.prediction).select(*trips.columns, "prediction")


def with_features(trips: DataFrame) -> DataFrame:
    """``trips`` with the flags and weekday that the model reads."""
    return trips.withColumns({"is_male": R.is_male("gender"), "is_day": R.is_day("pickup_time"), "day_number": R.day_number("trip_date")})


def feature_name(slot: tuple[str, int | None]) -> str:
    column, value = slot
    return column if value is None else f"{NAMED_BLOCKS[column]}={value}"


def fit_fare_model(trips: DataFrame, notebook: bool = False) -> FareModel:
    table = model_table(trips, notebook)
    train = table.where(F.col("part") == "train")
    if notebook:
        features, names = notebook_features(FrequencyIndex.fit(train))
        fit = fit_least_squares(train.withColumn("features", features), "features", "fare", len(names))
        coefs = {name: float(c) for name, c, ok in zip(names, fit.coefficients, fit.defined) if ok}
        return FareModel(table, fit.predict("features"), coefs, features=features)
    fit = fit_cells(train, FARE_DESIGN)
    return FareModel(table, fit.predict(), {feature_name(slot): coef for slot, coef in fit.slots().items()},
                     {feature_name(slot): spread for slot, spread in fit.spread.items()}, fit)


def test_metrics(model: FareModel) -> DataFrame:
    scored = model.scored()
    metrics = regression_metrics(scored.where(F.col("part") == "test"), [], "fare", "prediction")
    counts = model.table.groupBy().agg(F.count(F.when(F.col("part") == "train", 1)).cast("long").alias("train_rows"),
                                       F.count(F.when(F.col("part") == "test", 1)).cast("long").alias("test_rows"))
    return merge_results([metrics.select("rmse", "mse", "mae", "r2"), counts])


def coefficients(model: FareModel) -> DataFrame:
    """One row per defined coefficient: feature, coef, rank by coef descending (ties by name)."""
    spark = model.table.sparkSession
    df = spark.createDataFrame(list(model.coefficients.items()), "feature string, coef double")
    return df.withColumn("rank", rank_column([], [F.desc("coef"), F.asc("feature")]))


def top_positive_features(model: FareModel, k: int = 10) -> DataFrame:
    positive = coefficients(model).where(F.col("coef") > 0).drop("rank")
    return positive.orderBy(F.desc("coef"), F.asc("feature")).limit(k) \
        .withColumn("rank", rank_column([], [F.desc("coef"), F.asc("feature")]))


def train_residuals(model: FareModel) -> DataFrame:
    s = model.scored().where(F.col("part") == "train")
    return s.select("trip_id", "fare", "prediction", (F.col("fare") - F.col("prediction")).alias("residual"))


def test_predictions(model: FareModel) -> DataFrame:
    s = model.scored().where(F.col("part") == "test")
    return s.select("trip_id", "fare", "prediction", (F.col("prediction") - F.col("fare")).alias("prediction_error"))


def error_series(model: FareModel) -> DataFrame:
    """(series, value): training residuals (fare - prediction) and test errors
    (prediction - fare), of opposite sign on purpose."""
    s = model.scored()
    value = F.when(F.col("part") == "train", F.col("fare") - F.col("prediction")) \
        .otherwise(F.col("prediction") - F.col("fare"))
    series = F.when(F.col("part") == "train", "train_residual").otherwise("test_error")
    return s.select(series.alias("series"), value.alias("value"))


def residual_stats(model: FareModel) -> DataFrame:
    return error_series(model).groupBy("series").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))


def error_histogram(model: FareModel, bins: int = 20) -> DataFrame:
    return equal_width_histogram(error_series(model), ["series"], "value", bins).select(
        "series", "bin", "edge_lo", "edge_hi", "count")


def all_metrics(model: FareModel) -> DataFrame:
    out = regression_metrics(model.scored(), ["part"], "fare", "prediction")
    return out.select(F.col("part").alias("subset"), "n", "rmse", "mse", "mae", "r2")


def feature_vectors(trips: DataFrame) -> DataFrame:
    table = model_table(trips)
    codes = IntegerCodes.fit(table.where(F.col("part") == "train"))
    features, _ = package_features(codes)
    return table.select("trip_id", "part", features.alias("features"))


def standard_scale(trips: DataFrame) -> DataFrame:
    """Feature vectors divided slot-wise by the training sample standard deviation
    (0 where that deviation is 0); not centred. The deviations come from the fit's sums."""
    model = fit_fare_model(trips)
    features, names = package_features(IntegerCodes.fit(model.table.where(F.col("part") == "train")))
    stds = F.array(*[F.lit(model.spread.get(name, 0.0)) for name in names])
    scaled = F.zip_with(F.col("features"), stds, lambda x, s: F.when(s > 0, x / s).otherwise(F.lit(0.0)))
    return model.table.select("trip_id", "part", features.alias("features")).select(
        "trip_id", "part", scaled.alias("scaled"))


def scaled_coefficients(model: FareModel) -> DataFrame:
    """Per feature that varies in training: its standard deviation, the change in fare for one
    deviation, and the rank by the size of that change."""
    rows = [(name, model.spread[name], coef * model.spread[name]) for name, coef in model.coefficients.items() if model.spread[name] > 0]
    df = model.table.sparkSession.createDataFrame(rows, "feature string, stddev double, scaled_coef double")
    return df.withColumn("importance_rank", rank_column([], [F.desc(F.abs("scaled_coef")), F.asc("feature")]))


def one_hot_codes(trips: DataFrame) -> DataFrame:
    table = model_table(trips)
    codes = IntegerCodes.fit(table.where(F.col("part") == "train"))
    long = table.select("trip_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(codes.sizes[c]).alias("size"),
                 codes.slot(c).alias("slot"), (F.col(c) > codes.sizes[c]).alias("out_of_range"))
        for c in CODE_COLUMNS])))
    return long.select("trip_id", "column_name", F.col("size").cast("int"), "slot",
                       F.coalesce("out_of_range", F.lit(False)).alias("out_of_range"))


def one_hot_indexed(trips: DataFrame) -> DataFrame:
    table = model_table(trips, notebook=True)
    index = FrequencyIndex.fit(table.where(F.col("part") == "train"))
    cols = ["pickup_colombo_id", "dropoff_colombo_id", "day_number"]
    long = table.select("trip_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(len(index.labels[c])).alias("size"),
                 index.index(c).alias("__idx")) for c in cols])))
    return long.select("trip_id", "column_name", F.col("size").cast("int"),
                       F.when(F.col("__idx") < F.col("size"), F.col("__idx")).cast("int").alias("slot"))


def string_index(trips: DataFrame) -> DataFrame:
    table = model_table(trips, notebook=True)
    return index_table(table.where(F.col("part") == "train"))


def feature_names(trips: DataFrame) -> DataFrame:
    """Each trip's non-zero feature slots with their names, as a long table."""
    table = model_table(trips)
    codes = IntegerCodes.fit(table.where(F.col("part") == "train"))
    features, names = package_features(codes)
    named = F.array(*[F.lit(n) for n in names])
    long = table.select("trip_id", F.posexplode(features).alias("slot", "value")).where(F.col("value") != 0)
    return long.select("trip_id", F.col("slot").cast("int"), F.element_at(named, F.col("slot") + 1).alias("feature"),
                       "value")


def run_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_split(clean_trips(spark, data_dir))


def run_time_split_train_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_split_train_fraction(clean_trips(spark, data_dir))


def run_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_metrics(fit_fare_model(clean_trips(spark, data_dir)))


def run_fare_model_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_metrics(fit_fare_model(clean_trips(spark, data_dir), notebook=True))


def run_fare_model_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    return coefficients(fit_fare_model(clean_trips(spark, data_dir)))


def run_top_positive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_positive_features(fit_fare_model(clean_trips(spark, data_dir)))


def run_scaled_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare model's effects on one scale, so that they can be compared and ranked."""
    return scaled_coefficients(fit_fare_model(clean_trips(spark, data_dir)))


def run_train_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_residuals(fit_fare_model(clean_trips(spark, data_dir)))


def run_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_predictions(fit_fare_model(clean_trips(spark, data_dir)))


def run_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return residual_stats(fit_fare_model(clean_trips(spark, data_dir)))


def run_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_metrics(fit_fare_model(clean_trips(spark, data_dir)))


def run_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_histogram(fit_fare_model(clean_trips(spark, data_dir)))


def run_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_vectors(clean_trips(spark, data_dir))


def run_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return standard_scale(clean_trips(spark, data_dir))


def run_one_hot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_codes(clean_trips(spark, data_dir))


def run_one_hot_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_indexed(clean_trips(spark, data_dir))


def run_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return string_index(clean_trips(spark, data_dir))


def run_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_names(clean_trips(spark, data_dir))

