"""Exported files: what loads, what is quarantined in the same write, and both kinds analysed together."""

import numpy as np
from pyspark.sql import functions as F

from tripstats import schemas
from tripstats.jobs import JOBS
from tripstats.plans.exported_files import exported_trips
from tripstats.session import scratch_path
from tripstats.sources import csv_lines, workbook
from tripstats.sources.tables import read_table


def test_every_line_is_loaded_or_quarantined(spark, small_dir):
    lines, out = read_table(spark, small_dir, "trip_csv_lines", schemas.CSV_LINES), scratch_path(spark, "lines")
    csv_lines.write_line_tables(lines, out)
    for loaded, wanted in ((True, csv_lines.load_csv_lines(lines)), (False, csv_lines.quarantined_csv_lines(lines))):
        found = csv_lines.read_line_tables(spark, out, loaded)
        assert found.schema.simpleString() == wanted.schema.simpleString() and wanted.count() > 0
        assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0


def test_sheet_rows_keep_empty_texts(spark):
    """Made-up rows: an empty and a missing gender, and a broken duration."""
    cells = [["1", "", "1", "2.5", "1", "46023", "Day", "5", "0", "10"], ["1", None, "1", "2", "1", "46023", "Day", "5.0", "0", "10"],
             ["1", "M", "1", "2", "1", "46023", "Day", "45 min", "0", "10"]]
    rows = spark.createDataFrame([("w", workbook.TRIP_SHEET, i + 3, c) for i, c in enumerate(cells)], schemas.SHEET_ROWS)
    out = scratch_path(spark, "sheets")
    workbook.write_sheet_tables(rows, out)
    assert {row.row_index: row.gender for row in workbook.read_sheet_tables(spark, out, True).collect()} == {3: "", 4: None}
    assert [tuple(row) for row in workbook.read_sheet_tables(spark, out, False).collect()] == [("w", 5, "bad_duration_min")]


def test_segments_of_all_files(spark, small_dir):
    trips = exported_trips(read_table(spark, small_dir, "trip_csv_lines", schemas.CSV_LINES), read_table(spark, small_dir, "sheet_rows", schemas.SHEET_ROWS))
    rows = trips.toPandas()
    day = rows.trip_date.map(lambda d: d.isoweekday())
    segments = {"All": rows.total_amount > 0, "Weekend Night": (day >= 6) & (rows.pickup_time != "Day"), "Group Ride": rows.n_passengers >= 3,
                "Out of Town": rows.dropoff_colombo_id == 0}
    found = JOBS["file_segment_profitability"](spark, small_dir).toPandas()
    assert rows.source.str.contains("csv").any() and trips.where(F.col("pickup_colombo_id") > 15).count() == 0
    for name, chosen in segments.items():
        wanted = rows[chosen].groupby("pickup_colombo_id").total_amount.agg(["size", "mean"])
        own = found[found.segment == name].set_index("pickup_colombo_id").sort_index()
        assert own.trips.tolist() == wanted["size"].tolist() and np.allclose(own.mean_amount, wanted["mean"])
        assert sorted(own.mean_rank) == list(range(1, len(own) + 1))
