"""Trip exports read as a stream, in export order, kept exact under corrections and restarts.

All jobs use ``foreachBatch`` with a checkpoint, and every batch writes only into
folders named by its batch id, in overwrite mode. A batch replayed after a failure
therefore rewrites exactly what it wrote before: no trip is lost or counted twice.

* The clean table is an append-only change log (per batch, the latest export of each
  trip in that batch), resolved on read to the latest export per trip_id: an upsert by
  trip_id where the latest export wins, without rewriting the table per batch.
* Zone tipping keeps per-zone sums as signed deltas: a correction adds the new row's
  contribution and subtracts the one it replaces, found among earlier batches.
* Daily zone earnings close a trip day once the export stream has passed the end of
  its third following day. Spark's own watermark cannot express this (days are grouped
  by trip date but close by export time), so the job records the export-time high-water
  mark per batch and emits each newly closed day once.
* Late rows, which the daily earnings leave out, are counted per trip and day in each batch.
  Those counts add up, and a trip seen in several batches still counts once, so a batch
  never reads what earlier ones wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats import schemas
from tripstats.plans.ingest import _clean_columns, failed_rules, latest_exports
from tripstats.plans.tipping import zone_tipping
from tripstats.session import exists, scratch_path
from tripstats.sources.tables import table_path

LATE_DAYS = 3
# Longer waits whose effect the late-row counts show.
WIDER_DAYS = (7, 14, 30)


def read_trip_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip exports from ``source``: a parquet file, a folder of part files, or a glob of them."""
    reader = spark.readStream.schema(schemas.RAW_TRIPS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a plain path for a folder; a pattern may match a file or a folder.
    return reader.parquet(f"{source[:-1]}[{source[-1]}]" if source[-1].isalnum() else source)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(once=True)
    query = writer.start()
    query.awaitTermination()
    return query


def _read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches under ``path/batch_id=N`` (optionally N < before)."""
    schema = f"{schema}, batch_id long"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.where(F.col("batch_id") < before) if before is not None else df


RAW_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_TRIPS.fields)


# ---- clean table -------------------------------------------------------------------

def append_changes(batch: DataFrame, batch_id: int, root: str) -> None:
    latest_exports(batch).write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")


def resolved_trips(spark: SparkSession, root: str) -> DataFrame:
    """Latest export per trip over the whole change log, with its failed rules."""
    changes = _read_batches(spark, f"{root}/changes", RAW_DDL).drop("batch_id")
    return latest_exports(changes).withColumn("failed_rules", failed_rules())


def stream_clean_table(spark: SparkSession, root: str) -> DataFrame:
    return _clean_columns(resolved_trips(spark, root).where(F.size("failed_rules") == 0))


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    resolved = resolved_trips(spark, root).where(F.size("failed_rules") > 0)
    return resolved.select(*schemas.RAW_TRIPS.fieldNames(), F.concat_ws(",", "failed_rules").alias("reason"))


def run_stream_ingest(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    stream = read_trip_stream(spark, source, files_per_trigger)
    _run(stream, lambda batch, batch_id: append_changes(batch, batch_id, root), f"{root}/_checkpoint", available_now)
    stream_quarantine(spark, root).write.mode("overwrite").parquet(f"{root}/quarantine")
    return stream_clean_table(spark, root)


def run_trip_stream_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The clean table from the export stream; a run with an earlier run's ``state_dir`` resumes it.

    Invalid trips are written to ``quarantine`` in that folder, with their reasons.
    """
    return run_stream_ingest(spark, table_path(data_dir, "cab_trips"), state_dir or scratch_path(spark, "trip_stream"))


# ---- zone tipping with corrections ---------------------------------------------------

def _contribution(df: DataFrame, sign: int) -> DataFrame:
    valid = df.where(F.size(failed_rules()) == 0)
    return valid.select("pickup_colombo_id", F.lit(sign).alias("trips"), (F.col("tip") * sign).alias("tips"),
                        (F.col("total_amount") * sign).alias("totals"),
                        F.when(F.col("tip") > 0, sign).otherwise(0).alias("tipped"))


def tipping_deltas(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write this batch's signed per-zone changes and its rows to the change log."""
    spark = batch.sparkSession
    new = latest_exports(batch)
    earlier = _read_batches(spark, f"{root}/changes", RAW_DDL, before=batch_id).drop("batch_id")
    old = latest_exports(earlier.join(new.select("trip_id"), "trip_id", "left_semi"))
    paired = new.join(old.select("trip_id", F.col("export_ts").alias("__old_ts")), "trip_id", "left")
    newer = paired.where(F.col("__old_ts").isNull() | (F.col("export_ts") > F.col("__old_ts"))).drop("__old_ts")
    replaced = old.join(newer.select("trip_id"), "trip_id", "left_semi")
    deltas = _contribution(newer, 1).unionByName(_contribution(replaced, -1)).groupBy("pickup_colombo_id").agg(
        F.sum("trips").alias("trips"), F.sum("tips").alias("tips"), F.sum("totals").alias("totals"),
        F.sum("tipped").alias("tipped"))
    deltas.write.mode("overwrite").parquet(f"{root}/zone_deltas/batch_id={batch_id}")
    new.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")


def zone_tipping_from_deltas(spark: SparkSession, root: str) -> DataFrame:
    deltas = _read_batches(spark, f"{root}/zone_deltas",
                           "pickup_colombo_id int, trips long, tips double, totals double, tipped long")
    sums = deltas.groupBy("pickup_colombo_id").agg(
        F.sum("trips").alias("trips"), F.sum("tips").alias("tips"), F.sum("totals").alias("totals"),
        F.sum("tipped").alias("tipped")).where(F.col("trips") > 0)
    return sums.select("pickup_colombo_id", F.col("trips").cast("long"),
                       F.try_divide("tips", "totals").alias("tip_rate"), (F.col("tips") / F.col("trips")).alias("avg_tip"),
                       (F.col("tipped") / F.col("trips")).alias("tip_probability"))


def run_stream_tipping(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    stream = read_trip_stream(spark, source, files_per_trigger)
    _run(stream, lambda batch, batch_id: tipping_deltas(batch, batch_id, root), f"{root}/_checkpoint", available_now)
    return zone_tipping_from_deltas(spark, root)


def run_streaming_zone_tipping(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Zone tipping from the export stream; a run with an earlier run's ``state_dir`` resumes it."""
    return run_stream_tipping(spark, table_path(data_dir, "cab_trips"),
                              state_dir or scratch_path(spark, "zone_tipping_stream"))


def batch_zone_tipping(trips: DataFrame) -> DataFrame:
    """The same figures from a clean table, for comparison."""
    return zone_tipping(trips).select("pickup_colombo_id", "trips", "tip_rate", "avg_tip", "tip_probability")


# ---- daily zone earnings, days closed by export time ----------------------------------

def day_close(date: str = "trip_date") -> F.Column:
    """Midnight at the end of the third day after the trip day."""
    return F.date_add(F.col(date), LATE_DAYS + 1).cast("timestamp_ntz")


def daily_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    on_time = batch.where(F.col("trip_date").isNotNull() & (F.col("export_ts") < day_close()))
    latest_exports(on_time).write.mode("overwrite").partitionBy("trip_date").parquet(
        f"{root}/on_time/batch_id={batch_id}")
    batch.agg(F.max("export_ts").alias("high_water")).write.mode("overwrite").parquet(
        f"{root}/progress/batch_id={batch_id}")
    marks = _read_batches(spark, f"{root}/progress", "high_water timestamp_ntz")
    before, high_water = marks.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("high_water"))),
                                   F.max(F.when(F.col("batch_id") <= batch_id, F.col("high_water")))).first()
    if high_water is None:
        return
    rows = _read_batches(spark, f"{root}/on_time", RAW_DDL).where(F.col("batch_id") <= batch_id).drop("batch_id")
    closing = rows.where(day_close() <= F.lit(high_water))
    if before is not None:
        closing = closing.where(day_close() > F.lit(before))
    latest = latest_exports(closing).where(F.size(failed_rules()) == 0)
    days = latest.groupBy("trip_date", "pickup_colombo_id").agg(
        F.count(F.lit(1)).cast("long").alias("trips"), F.sum("total_amount").alias("revenue"),
        F.sum("tip").alias("tips"))
    days.write.mode("overwrite").parquet(f"{root}/days/batch_id={batch_id}")


def closed_days(spark: SparkSession, root: str) -> DataFrame:
    days = _read_batches(spark, f"{root}/days", "trip_date date, pickup_colombo_id int, trips long, "
                         "revenue double, tips double")
    return days.select("trip_date", "pickup_colombo_id", "trips", "revenue", "tips")


def run_stream_daily(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    stream = read_trip_stream(spark, source, files_per_trigger)
    _run(stream, lambda batch, batch_id: daily_batch(batch, batch_id, root), f"{root}/_checkpoint", available_now)
    return closed_days(spark, root)


def run_daily_zone_earnings_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Closed days from the export stream; a run with an earlier run's ``state_dir`` resumes it."""
    return run_stream_daily(spark, table_path(data_dir, "cab_trips"), state_dir or scratch_path(spark, "daily_zone_stream"))


# ---- rows that arrive after their day has closed ----------------------------------------

def day_end(days_later: int = 0) -> F.Column:
    """Midnight at the end of the trip day, or of a day that follows it."""
    return F.date_add("trip_date", days_later + 1).cast("timestamp_ntz")


def late_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write this batch's late rows, counted per trip day, zone and trip."""
    late = batch.where(F.col("export_ts") >= day_close())
    lag = F.timestamp_diff("MICROSECOND", day_end(), F.col("export_ts"))
    late.groupBy("trip_date", "pickup_colombo_id", "trip_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        *[F.count_if(F.col("export_ts") < day_end(k)).alias(f"within_{k}_days") for k in WIDER_DAYS],
        F.max(lag).alias("max_lag_us")).write.mode("overwrite").parquet(f"{root}/late/batch_id={batch_id}")


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per trip day and zone: late rows and trips, how many a longer wait would save, the longest lag."""
    saved = [f"within_{k}_days" for k in WIDER_DAYS]
    parts = _read_batches(spark, f"{root}/late", "trip_date date, pickup_colombo_id int, trip_id long, late_rows long, "
                          + "".join(f"{c} long, " for c in saved) + "max_lag_us long")
    sums = [F.sum(c).alias(c) for c in ["late_rows", *saved]] + [F.max("max_lag_us").alias("max_lag_us")]
    per_trip = parts.groupBy("trip_date", "pickup_colombo_id", "trip_id").agg(*sums)
    per_zone = per_trip.groupBy("trip_date", "pickup_colombo_id").agg(F.count("trip_id").alias("late_trips"), *sums)
    return per_zone.select("trip_date", "pickup_colombo_id", "late_rows", "late_trips", *saved,
                           (F.col("max_lag_us") / 3.6e9).alias("max_lag_hours"))


def run_stream_late(spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    stream = read_trip_stream(spark, source, files_per_trigger)
    _run(stream, lambda batch, batch_id: late_batch(batch, batch_id, root), f"{root}/_checkpoint", available_now)
    return late_rows(spark, root)


def run_stream_late_rows(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Late rows of the export stream; a run with an earlier run's ``state_dir`` resumes it."""
    return run_stream_late(spark, table_path(data_dir, "cab_trips"), state_dir or scratch_path(spark, "late_rows_stream"))
