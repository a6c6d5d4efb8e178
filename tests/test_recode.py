"""Per-row recodes and the clean-table rules on rows made up for the test."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tripstats import schemas
from tripstats.functions import recode as R
from tripstats.plans import earnings, ingest, prepare, tipping


def test_flags_and_rounding(spark):
    df = spark.createDataFrame([("M", "Day", 0.4), ("F", "day", 2.5), ("Male", None, 3.5), (None, "Day ", 0.25)],
                               "g string, s string, d double")
    rows = df.select(R.is_male("g").alias("m"), R.is_day("s").alias("day"), R.round_half_even("d").alias("r")).collect()
    assert [(r.m, r.day, r.r) for r in rows] == [(1, 1, 0), (0, 0, 2), (0, 0, 4), (0, 0, 0)]


def test_calendar_and_ratio(spark):
    df = spark.createDataFrame([(date(2026, 1, 3), 1.0, 10.0), (date(2026, 1, 5), 0.0, 0.0), (None, 1.0, -4.0)],
                               "d date, tip double, total double")
    rows = df.select(R.day_name("d").alias("n"), R.day_number("d").alias("k"), R.is_weekend("d").alias("w"),
                     R.weekend_side("d").alias("side"), R.tip_ratio("tip", "total").alias("ratio")).collect()
    assert [tuple(r) for r in rows] == [("Saturday", 7, 1, "weekend", 0.1), ("Monday", 2, 0, "weekday", None),
                                        (None, None, 0, None, -0.25)]


def raw_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_TRIPS)


def trip(tid, ts, **kw):
    base = dict(trip_id=tid, cab_driver_id=7, gender="M", pickup_colombo_id=3, dropoff_colombo_id=2.5,
                n_passengers=1, trip_date=date(2026, 1, 1), pickup_time="Day", duration_min=10, tip=1.0,
                total_amount=10.0, export_ts=datetime(2026, 1, 2, ts))
    base.update(kw)
    return tuple(base[f.name] for f in schemas.RAW_TRIPS.fields)


def test_latest_export_wins_and_invalid_rows_are_quarantined(spark):
    raw = raw_rows(spark, [
        trip(1, 1), trip(1, 1), trip(1, 5, tip=2.0, total_amount=12.0),      # repeat, then a correction
        trip(2, 1), trip(2, 3, total_amount=-5.0),                           # the latest export is a refund
        trip(3, 1, pickup_colombo_id=99), trip(4, 1, tip=None),
        trip(5, 1, dropoff_colombo_id=15.5),                                 # rounds to 16, outside
    ])
    clean = {r.trip_id: r for r in ingest.clean_from_raw(raw).collect()}
    assert set(clean) == {1}
    assert clean[1].tip == 2.0 and clean[1].dropoff_colombo_id == 2
    reasons = {r.trip_id: r.reason for r in ingest.quarantine_from_raw(raw).collect()}
    assert reasons == {2: "total_amount", 3: "pickup_colombo_id", 4: "tip", 5: "dropoff_colombo_id"}
    report = {r.rule: (r.failing, r.checked, r.valid) for r in ingest.validation_report(raw).collect()}
    assert report["tip"] == (1, 5, 1) and report["total_amount"] == (1, 5, 1)


def test_tip_rates_differ_by_definition(spark):
    rows = [trip(1, 1, tip=1.0, total_amount=10.0), trip(2, 1, tip=0.0, total_amount=30.0)]
    trips = ingest.clean_from_raw(raw_rows(spark, rows))
    assert tipping.zone_tipping(trips).first().tip_rate == 0.025
    assert tipping.tipping_mean_ratio(trips).first().mean_tip_ratio == 0.05


def test_constant_columns_give_null_correlation(spark):
    rows = [trip(i, 1, duration_min=10, total_amount=10.0 + i) for i in range(1, 5)]
    r = {x.x: x.r for x in earnings.pearson_correlation(ingest.clean_from_raw(raw_rows(spark, rows))).collect()}
    assert r["duration_min"] is None and r["n_passengers"] is None


def test_segments_cover_each_trip_twice(spark):
    rows = [trip(1, 1), trip(2, 1, gender=None, pickup_time="Night"), trip(3, 1, gender="F", pickup_time=None)]
    tags = prepare.segment_tagging(ingest.clean_from_raw(raw_rows(spark, rows))).collect()
    assert sorted((r.trip_id, r.segment) for r in tags) == [
        (1, "Male Day"), (1, "Overall"), (2, "Female Night"), (2, "Overall"), (3, "Female Night"), (3, "Overall")]


def test_guarded_log_skips_groups_with_non_positive_values(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (2, 1, 0.0), (3, 2, 5.0), (4, None, 2.0), (5, 2, None)],
                               "trip_id long, zone int, v double")
    rows = {r.trip_id: (r.value, r.logged) for r in prepare.guarded_log(df, "zone", "v").collect()}
    assert rows[1] == (10.0, False) and rows[2] == (0.0, False) and rows[3][1] and 5 not in rows
    assert rows[4][1] is True
