"""Raw exports to the clean trip table.

A trip can be exported several times: exact repeats, and later exports that correct the
tip and total. The latest export of each trip_id is the true one. Few trips have more than
one, so rows are dealt by trip_id first and aggregated once, after one shuffle and sort. The kept row
is then checked against the validity rules; failures go to a quarantine table with the
names of the rules they broke, never to the clean table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstats import schemas
from tripstats.functions.recode import round_half_even
from tripstats.session import scratch_path
from tripstats.sources.tables import read_cab_trips

ZONE_MIN, ZONE_MAX = 1, 15
DROPOFF_MIN = 0


def validity_rules() -> dict[str, Column]:
    """Rule name -> condition a valid row meets. A null never meets a condition."""
    dropoff = round_half_even("dropoff_colombo_id")
    total, tip = F.col("total_amount"), F.col("tip")
    return {
        "trip_date": F.col("trip_date").isNotNull(),
        "pickup_colombo_id": F.col("pickup_colombo_id").between(ZONE_MIN, ZONE_MAX),
        "dropoff_colombo_id": dropoff.between(DROPOFF_MIN, ZONE_MAX),
        "n_passengers": F.col("n_passengers") >= 1,
        "duration_min": F.col("duration_min") >= 1,
        "tip": tip >= 0,
        # A null tip fails only the tip rule; the total is then checked on its own.
        "total_amount": (total > 0) & (tip.isNull() | (total >= tip)),
    }


def failed_rules(rules: dict[str, Column] | None = None) -> Column:
    """Array of the names of the rules a row fails (empty when valid)."""
    rules = rules or validity_rules()
    return F.array_compact(F.array(*[
        F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]))


def latest_exports(raw: DataFrame) -> DataFrame:
    """One row per trip_id: its row with the greatest export_ts."""
    others = [c for c in raw.columns if c != "trip_id"]
    return (raw.repartition("trip_id").groupBy("trip_id")
            .agg(F.max_by(F.struct(*others), "export_ts").alias("__latest"))
            .select("trip_id", "__latest.*"))


def _clean_columns(df: DataFrame) -> DataFrame:
    return df.select(*[
        round_half_even("dropoff_colombo_id").alias("dropoff_colombo_id") if f.name == "dropoff_colombo_id"
        else F.col(f.name).cast(f.dataType) for f in schemas.CLEAN_TRIPS.fields])


def checked_trips(raw: DataFrame) -> DataFrame:
    """Latest export per trip with a ``failed_rules`` array column."""
    return latest_exports(raw).withColumn("failed_rules", failed_rules())


def clean_from_raw(raw: DataFrame) -> DataFrame:
    """The clean trip table T: latest valid export per trip, drop-off rounded to int."""
    return _clean_columns(checked_trips(raw).where(F.size("failed_rules") == 0))


def quarantine_from_raw(raw: DataFrame) -> DataFrame:
    """Latest exports that fail a rule, with the raw values and the reason."""
    checked = checked_trips(raw).where(F.size("failed_rules") > 0)
    return checked.select(*schemas.RAW_TRIPS.fieldNames(),
                          F.concat_ws(",", "failed_rules").alias("reason"))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """T, planned lazily from the raw table in ``data_dir``."""
    return clean_from_raw(read_cab_trips(spark, data_dir))


def write_trip_tables(raw: DataFrame, out_dir: str) -> None:
    """Write every trip once under ``out_dir``, valid ones to ``valid=true``, others to ``valid=false``.

    Both keep the raw values and the names of failed rules. A rerun overwrites what an earlier run
    left, so there is exactly one copy of each trip.
    """
    checked = checked_trips(raw).withColumn("valid", F.size("failed_rules") == 0)
    checked.write.mode("overwrite").partitionBy("valid").parquet(out_dir)


def run_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest job: write valid and quarantined trips, return the clean table read back."""
    out_dir = scratch_path(spark, "trip_ingest")
    write_trip_tables(read_cab_trips(spark, data_dir), out_dir)
    schema = T.StructType([*schemas.RAW_TRIPS.fields, T.StructField("valid", T.BooleanType())])
    return _clean_columns(spark.read.schema(schema).parquet(out_dir).where("valid"))


def run_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest exports that fail a validity rule, with the raw values and the reasons."""
    return quarantine_from_raw(read_cab_trips(spark, data_dir))


def zone_quarantine_summary(raw: DataFrame) -> DataFrame:
    """Per pickup zone as exported (null included) and failed rule: latest exports failing it,
    with the zone's checked rows, to see whether bad data concentrates in some zones."""
    checked = checked_trips(raw)
    per_zone = checked.groupBy("pickup_colombo_id").agg(F.count(F.lit(1)).cast("long").alias("checked"))
    failing = checked.select("pickup_colombo_id", F.explode("failed_rules").alias("rule")) \
        .groupBy("pickup_colombo_id", "rule").agg(F.count(F.lit(1)).cast("long").alias("failing"))
    return failing.join(per_zone, failing["pickup_colombo_id"].eqNullSafe(per_zone["pickup_colombo_id"])) \
        .select(failing["pickup_colombo_id"], "rule", "failing", "checked")


def run_zone_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_quarantine_summary(read_cab_trips(spark, data_dir))


def validation_report(raw: DataFrame) -> DataFrame:
    """Per rule: rows failing it, with the checked and valid row counts on every row."""
    rules = validity_rules()
    checked = latest_exports(raw)
    fails = [F.count(F.when(~F.coalesce(c, F.lit(False)), 1)).alias(name) for name, c in rules.items()]
    valid = F.count(F.when(F.size(failed_rules(rules)) == 0, 1)).alias("valid")
    counts = checked.agg(F.count(F.lit(1)).alias("checked"), valid, *fails)
    stacked = F.inline(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("failing"))
                                 for name in rules]))
    return counts.select(stacked, F.col("checked").cast("long"), F.col("valid").cast("long"))


def run_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_report(read_cab_trips(spark, data_dir))
