"""What makes a trip likely to be tipped, and how well that foretells the tips of later trips."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats.operators.cell_regression import fit_logistic
from tripstats.operators.keys import merge_results
from tripstats.operators.mann_whitney import mann_whitney_pairs
from tripstats.plans.fare_model import FARE_DESIGN, feature_name, model_table
from tripstats.plans.ingest import clean_trips

TIP_DESIGN = replace(FARE_DESIGN, label="tipped")


def tip_model(trips: DataFrame) -> DataFrame:
    """Per feature its odds ratio for being tipped; on every row how the model does on the later trips.

    Features and the split by date are those of the fare model. ``log_loss`` is to be held against
    ``base_log_loss``, which gives every trip the training share of tips. ``auc`` is the chance that a tipped
    trip is rated above an untipped one. There are no rows if all training trips were tipped, or none.
    """
    table = model_table(trips).withColumn("tipped", (F.col("tip") > 0).cast("int"))
    train, test = (table.where(F.col("part") == part) for part in ("train", "test"))
    share = train.agg(F.avg("tipped")).first()[0]
    schema = "feature string, odds_ratio double, log_loss double, base_log_loss double, auc double"
    if not share or share == 1:
        return trips.sparkSession.createDataFrame([], schema)
    fit = fit_logistic(train, TIP_DESIGN)
    scored = test.select("tipped", fit.predict().alias("log_odds"))
    tipped, log_odds = F.col("tipped"), F.col("log_odds")
    loss = F.greatest(log_odds, F.lit(0.0)) - tipped * log_odds + F.log1p(F.exp(-F.abs(log_odds)))
    losses = scored.agg(F.avg(loss).alias("log_loss"), F.avg(F.when(tipped == 1, -math.log(share)).otherwise(-math.log1p(-share))).alias("base_log_loss"))
    untipped_above = mann_whitney_pairs(scored, [], "tipped", "log_odds", min_size=1)
    auc = untipped_above.select((1 - F.col("statistic") / F.col("n1") / F.col("n2")).alias("auc"))
    measured = merge_results([losses, auc]).first()
    rows = [(feature_name(slot), math.exp(weight), *measured) for slot, weight in fit.slots().items()]
    return trips.sparkSession.createDataFrame(rows, schema)


def run_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_model(clean_trips(spark, data_dir))
