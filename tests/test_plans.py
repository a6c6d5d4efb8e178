"""Physical-plan checks: the work stays distributed and inside the JVM."""

import re

import pytest

from tripstats.jobs import JOBS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["segment_profitability", "mann_whitney_pairs", "shapiro_wilk", "levene",
                                  "time_split", "sort_by_date", "numeric_summary", "passenger_effect",
                                  "driver_zone_anova", "gender_earnings"])
def test_no_collected_lists_or_row_udfs(spark, small_dir, name):
    text = plan(JOBS[name](spark, small_dir))
    assert "collect_list" not in text and "collect_set" not in text
    assert "BatchEvalPython" not in text


def test_trip_level_windows_are_partitioned(spark, small_dir):
    text = plan(JOBS["sort_by_date"](spark, small_dir))
    windows = re.findall(r"Window \[[^\n]*", text)
    row_windows = [w for w in windows if "row_number" in w]
    assert row_windows and all("__bucket" in w for w in row_windows)


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(JOBS["date_summary"](spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert schema == "trip_date:date"


@pytest.mark.parametrize("name", ["time_split", "time_split_train_fraction", "scatter_density"])
def test_totals_are_not_joined_by_cartesian_product(spark, small_dir, name):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1")
    try:
        assert "CartesianProduct" not in plan(JOBS[name](spark, small_dir))
    finally:
        spark.conf.set(setting, before)


def test_python_only_on_pair_rows(spark, small_dir):
    text = plan(JOBS["mann_whitney_pairs"](spark, small_dir))
    assert text.count("ArrowEvalPython") <= 1


def test_exploratory_run_reads_saved_clean_trips(spark, small_dir):
    assert "max_by" not in plan(JOBS["eda_workflow"](spark, small_dir))
