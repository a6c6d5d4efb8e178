"""Analyses of the trips in exported CSV files and workbooks, taken together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstats import schemas
from tripstats.functions import recode as R
from tripstats.plans.ingest import failed_rules
from tripstats.plans.zones import segment_profitability
from tripstats.session import checkpoint_root
from tripstats.sources.csv_lines import load_csv_lines
from tripstats.sources.tables import read_table
from tripstats.sources.workbook import load_sheet_rows


def exported_trips(csv_lines: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The valid trips of all files, drop-off zones as whole numbers.

    The files have no trip numbers, so repeated rows all count. ``source`` is the file or workbook.
    """
    lines = load_csv_lines(csv_lines).withColumn("dropoff_colombo_id", R.round_half_even("dropoff_colombo_id"))
    sheets = load_sheet_rows(sheet_rows).withColumnRenamed("workbook", "file_name").drop("row_index")
    return lines.drop("line_no").unionByName(sheets).withColumnRenamed("file_name", "source").where(F.size(failed_rules()) == 0)


def run_file_segment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone profitability of all exported files for all trips, weekend nights, group rides and trips out of town."""
    trips = exported_trips(read_table(spark, data_dir, "trip_csv_lines", schemas.CSV_LINES),
                           read_table(spark, data_dir, "sheet_rows", schemas.SHEET_ROWS))
    checkpoint_root(spark)
    return segment_profitability(trips.checkpoint(eager=True), {
        "All": F.lit(True),
        "Weekend Night": (R.is_weekend("trip_date") == 1) & (R.is_day("pickup_time") == 0),
        "Group Ride": F.col("n_passengers") >= 3,
        "Out of Town": F.col("dropoff_colombo_id") == 0,
    })
