"""Workbook rows of the trip sheet to typed trips, and the CSV folder written from them.

The rows arrive as (workbook, sheet_name, row_index, cells). Only the trip sheet is
read; row 2 is the header (fixed order) and data starts on row 3. Dates are spreadsheet
serial day numbers or ISO text; whole numbers may carry a '.0'. Drop-off ids are
rounded half to even. Unparseable rows go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats import schemas
from tripstats.functions.recode import round_half_even
from tripstats.session import scratch_path
from tripstats.sources.exports import TRIP_FIELDS, parse_decimal, parse_serial_or_iso_date, parse_whole
from tripstats.sources.tables import read_table

TRIP_SHEET = "Sheet 1 - Cab Trips"
FIRST_DATA_ROW = 3

WORKBOOK_TRIPS = "workbook string, row_index bigint, cab_driver_id bigint, gender string, " \
                 "pickup_colombo_id int, dropoff_colombo_id int, n_passengers int, trip_date date, " \
                 "pickup_time string, duration_min int, tip double, total_amount double"


def parse_sheet_rows(rows: DataFrame, sheet: str = TRIP_SHEET) -> DataFrame:
    """Data rows of the sheet with parsed fields and a ``reasons`` array (empty = loaded)."""
    data = rows.where((F.col("sheet_name") == sheet) & (F.col("row_index") >= FIRST_DATA_ROW))
    cells = F.slice(F.col("cells"), 1, 10)
    data = data.where(F.exists(cells, lambda c: c.isNotNull() & (F.trim(c) != "")))
    parsed, reasons = [], []
    for i, (name, _, kind) in enumerate(TRIP_FIELDS):
        text = F.get(F.col("cells"), i)
        if kind in ("long", "int"):
            value = parse_whole(text, kind, allow_point_zero=True)
        elif kind == "double":
            value = parse_decimal(text)
            if name == "dropoff_colombo_id":
                value = round_half_even(value)
        elif kind == "date":
            value = parse_serial_or_iso_date(text)
        else:
            value = text
        parsed.append(value.alias(name))
        if kind != "text":
            reasons.append(F.when(value.isNull(), F.lit(f"bad_{name}")))
    return data.select("workbook", "row_index", *parsed, F.array_compact(F.array(*reasons)).alias("reasons"))


def load_sheet_rows(rows: DataFrame) -> DataFrame:
    parsed = parse_sheet_rows(rows)
    return parsed.where(F.size("reasons") == 0).drop("reasons")


def quarantined_sheet_rows(rows: DataFrame) -> DataFrame:
    parsed = parse_sheet_rows(rows)
    return parsed.where(F.size("reasons") > 0).select("workbook", "row_index", F.concat_ws(",", "reasons").alias("reason"))


def write_sheet_tables(rows: DataFrame, out_dir: str) -> None:
    """Parse every row once and write it under ``out_dir``: to ``loaded=true``, or to ``loaded=false`` with its reasons."""
    parsed = parse_sheet_rows(rows).withColumn("loaded", F.size("reasons") == 0)
    parsed.withColumn("reason", F.concat_ws(",", "reasons")).drop("reasons").write.partitionBy("loaded").parquet(out_dir)


def read_sheet_tables(spark: SparkSession, out_dir: str, loaded: bool) -> DataFrame:
    """The loaded trips, or the quarantined rows, that :func:`write_sheet_tables` wrote."""
    rows = spark.read.schema(WORKBOOK_TRIPS + ", reason string, loaded boolean").parquet(out_dir).where(F.col("loaded") == loaded)
    return rows.drop("reason", "loaded") if loaded else rows.select("workbook", "row_index", "reason")


def run_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every workbook's trip sheet, write one CSV folder with a header, read it back.

    Rows that do not parse go to the quarantine table that the same pass writes."""
    from tripstats.sources.csv_sink import read_csv_folder, write_csv_folder

    out_dir, path = scratch_path(spark, "workbook_trips"), scratch_path(spark, "workbook_trips_csv")
    write_sheet_tables(read_table(spark, data_dir, "sheet_rows", schemas.SHEET_ROWS), out_dir)
    write_csv_folder(read_sheet_tables(spark, out_dir, loaded=True), path)
    return read_csv_folder(spark, path, WORKBOOK_TRIPS)


def run_workbook_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty trip-sheet rows that do not parse, with the reasons."""
    return quarantined_sheet_rows(read_table(spark, data_dir, "sheet_rows", schemas.SHEET_ROWS))
