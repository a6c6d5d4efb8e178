"""Streaming jobs: exact final tables, and a stop-and-resume run equal to a straight run."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tripstats.plans.ingest import clean_trips
from tripstats.plans.reference_sql import reference_sql
from tripstats.sources.tables import read_cab_trips
from tripstats.streaming import trip_stream as S

SQL = reference_sql()


@pytest.fixture(scope="module")
def export_files(spark, small_dir):
    """cab_trips cut into five export files by export time, written in export order."""
    folder = tempfile.mkdtemp(prefix="export-stream-")
    raw = read_cab_trips(spark, small_dir)
    ranked = raw.withColumn("__part", F.ntile(5).over(Window.orderBy("export_ts", "trip_id")))
    for i in range(1, 6):
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return f"{folder}/part*"


def _ordered(rows):
    """Rows in order, nulls last in each column."""
    return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])


def _resume_equals_straight(spark, export_files, run):
    straight = run(spark, export_files, tempfile.mkdtemp(prefix="straight-"), 1, True)
    root = tempfile.mkdtemp(prefix="resumed-")
    run(spark, export_files, root, 1, False)
    run(spark, export_files, root, 1, False)
    resumed = run(spark, export_files, root, 1, True)
    a, b = _ordered(straight.collect()), _ordered(resumed.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u)), (x, y)
            else:
                assert u == v, (x, y)
    return a


def test_stream_ingest_resume_matches_batch(spark, export_files, small_dir):
    rows = _resume_equals_straight(spark, export_files, S.run_stream_ingest)
    batch = sorted(map(tuple, clean_trips(spark, small_dir).collect()))
    assert rows == batch


def test_stream_tipping_resume_matches_batch(spark, export_files, small_dir):
    rows = _resume_equals_straight(spark, export_files, S.run_stream_tipping)
    batch = sorted(map(tuple, S.batch_zone_tipping(clean_trips(spark, small_dir)).collect()))
    assert [r[:2] for r in rows] == [r[:2] for r in batch]
    for x, y in zip(rows, batch):
        assert all(abs(a - b) < 1e-9 for a, b in zip(x[2:], y[2:]))


def test_stream_daily_resume(spark, export_files, small_dir):
    rows = _resume_equals_straight(spark, export_files, S.run_stream_daily)
    assert rows


def test_late_rows_resume_and_order(spark, export_files, small_dir):
    rows = _resume_equals_straight(spark, export_files, S.run_stream_late)
    whole = S.run_stream_late_rows(spark, small_dir).collect()
    assert rows and rows == _ordered(whole)


def test_late_trip_repeated_in_later_batches_counts_once(spark, tmp_path):
    batches = [[(1, 3, "2026-01-01", "2026-01-05 00:00:00"), (2, 3, "2026-01-01", "2026-01-04 23:59:59")],
               [(1, 3, "2026-01-01", "2026-01-05 00:00:00"), (1, 3, "2026-01-01", "2026-01-09 00:00:00"),
                (3, None, "2026-01-01", "2026-03-01 12:00:00"), (4, 3, None, "2026-03-01 12:00:00")]]
    # The last batch is replayed, as after a failure.
    for number in (0, 1, 1):
        batch = spark.createDataFrame(batches[number], "trip_id long, pickup_colombo_id int, trip_date string, export_ts string")
        batch = batch.withColumn("trip_date", F.col("trip_date").cast("date")).withColumn(
            "export_ts", F.col("export_ts").cast("timestamp_ntz"))
        S.late_batch(batch, number, str(tmp_path))
    found = {r.pickup_colombo_id: tuple(r)[2:] for r in S.late_rows(spark, str(tmp_path)).collect()}
    assert found == {3: (3, 1, 2, 3, 3, 168.0), None: (1, 1, 0, 0, 0, 58 * 24 + 12.0)}


def test_table_as_a_folder_of_parts_and_caller_given_state(spark, small_dir, tmp_path):
    read_cab_trips(spark, small_dir).repartition(3).write.parquet(str(tmp_path / "cab_trips.parquet"))
    expected = clean_trips(spark, small_dir).count()
    for _ in range(2):
        assert S.run_trip_stream_ingest(spark, str(tmp_path), f"file://{tmp_path}/state").count() == expected
    assert spark.read.parquet(str(tmp_path / "state" / "quarantine")).where("reason = ''").count() == 0
    assert S.run_streaming_zone_tipping(spark, str(tmp_path)).count() > 0


def test_first_batch_with_only_late_rows(spark, tmp_path):
    row = (1, 2, "M", 3, 4.0, 1, "2026-01-01", "Day", 10, 1.0, 5.0, "2026-02-01 00:00:00")
    raw = spark.createDataFrame([row], "trip_id long, cab_driver_id long, gender string, pickup_colombo_id int, "
                                "dropoff_colombo_id double, n_passengers int, trip_date string, pickup_time string, "
                                "duration_min int, tip double, total_amount double, export_ts string")
    raw = raw.withColumn("trip_date", F.to_date("trip_date")).withColumn("export_ts", F.col("export_ts").cast("timestamp_ntz"))
    raw.write.parquet(str(tmp_path / "cab_trips.parquet"))
    assert S.run_daily_zone_earnings_stream(spark, str(tmp_path)).collect() == []
