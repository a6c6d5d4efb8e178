"""Catalogue of the trip jobs by name, each a function of (spark, data_dir) -> DataFrame.

Used by the command line (``python -m tripstats``) and by the tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripstats.sources import csv_lines, csv_sink, workbook
from tripstats.streaming import trip_stream
from tripstats.plans import (distributions, driver_gap, drivers, earnings, exported_files, fare_checks, fare_model, group_tests, ingest, passengers, positioning, prepare, profiling,
                             rank_stability, restatement, routes, tip_model, tipping, workflows, zones)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "trip_ingest": ingest.run_trip_ingest,
    "csv_trip_load": csv_lines.run_csv_trip_load,
    "workbook_ingest": workbook.run_workbook_ingest,
    "trip_csv_export": csv_sink.run_trip_csv_export,
    "trip_stream_ingest": trip_stream.run_trip_stream_ingest,
    "streaming_zone_tipping": trip_stream.run_streaming_zone_tipping,
    "daily_zone_earnings_stream": trip_stream.run_daily_zone_earnings_stream,
    "stream_late_rows": trip_stream.run_stream_late_rows,
    "validation_report": ingest.run_validation_report,
    "trip_quarantine": ingest.run_trip_quarantine,
    "zone_quarantine_summary": ingest.run_zone_quarantine_summary,
    "csv_line_quarantine": csv_lines.run_csv_line_quarantine,
    "workbook_quarantine": workbook.run_workbook_quarantine,
    "prepare_trips": prepare.run_prepare_trips,
    "prepare_model_input": prepare.run_prepare_model_input,
    "round_to_int": prepare.run_round_to_int,
    "binary_flags": prepare.run_binary_flags,
    "day_calendar": prepare.run_day_calendar,
    "fare_target": prepare.run_fare_target,
    "tip_ratio": prepare.run_tip_ratio,
    "segment_tagging": prepare.run_segment_tagging,
    "weekend_weekday_split": prepare.run_weekend_weekday_split,
    "sentinel_rows": prepare.run_sentinel_rows,
    "guarded_log": prepare.run_guarded_log,
    "dataset_info": profiling.run_dataset_info,
    "numeric_summary": profiling.run_numeric_summary,
    "approx_numeric_summary": profiling.run_approx_numeric_summary,
    "category_counts": profiling.run_category_counts,
    "date_summary": profiling.run_date_summary,
    "approx_distinct_drivers": profiling.run_approx_distinct_drivers,
    "late_export_audit": profiling.run_late_export_audit,
    "preview": profiling.run_preview,
    "sort_by_date": profiling.run_sort_by_date,
    "summary_statistics": workflows.run_summary_statistics,
    "eda_workflow": workflows.run_eda_workflow,
    "night_mean": earnings.run_night_mean,
    "driver_night_means": earnings.run_driver_night_means,
    "gender_earnings": earnings.run_gender_earnings,
    "gender_gap_adjusted": driver_gap.run_gender_gap_adjusted,
    "weekend_earnings": earnings.run_weekend_earnings,
    "ttest_pooled": earnings.run_ttest_pooled,
    "ttest_auto": earnings.run_ttest_auto,
    "driver_tip_ttest": earnings.run_driver_tip_ttest,
    "driver_monthly_statement": drivers.run_driver_monthly_statement,
    "trip_version_history": drivers.run_trip_version_history,
    "revenue_restatement": restatement.run_revenue_restatement,
    "group_mean_count": earnings.run_group_mean_count,
    "weekday_means": earnings.run_weekday_means,
    "passenger_stats": earnings.run_passenger_stats,
    "pearson_correlation": earnings.run_pearson_correlation,
    "duration_fare_fit": earnings.run_duration_fare_fit,
    "zone_means": zones.run_zone_means,
    "zone_segment_means": zones.run_zone_segment_means,
    "zone_segment_pivot": zones.run_zone_segment_pivot,
    "group_medians": zones.run_group_medians,
    "value_frequencies": zones.run_value_frequencies,
    "group_pairs": zones.run_group_pairs,
    "mann_whitney_pairs": zones.run_mann_whitney_pairs,
    "significant_pairs": zones.run_significant_pairs,
    "significant_groups": zones.run_significant_groups,
    "rank_by_significance": zones.run_rank_by_significance,
    "rank_by_median": zones.run_rank_by_median,
    "shapiro_wilk": zones.run_shapiro_wilk,
    "levene": zones.run_levene,
    "anova": zones.run_anova,
    "zone_profitability": zones.run_zone_profitability,
    "file_segment_profitability": exported_files.run_file_segment_profitability,
    "segment_profitability": zones.run_segment_profitability,
    "segment_rank_alignment": zones.run_segment_rank_alignment,
    "zone_rank_stability": rank_stability.run_zone_rank_stability,
    "driver_zone_anova": zones.run_driver_zone_anova,
    "lineitem_group_tests": group_tests.run_lineitem_group_tests,
    "tipping_analysis": tipping.run_tipping_analysis,
    "tipping_mean_ratio": tipping.run_tipping_mean_ratio,
    "tipping_overview": tipping.run_tipping_overview,
    "route_analysis": routes.run_route_analysis,
    "route_highlights": routes.run_route_highlights,
    "route_endpoint_modes": routes.run_route_endpoint_modes,
    "distinct_routes": routes.run_distinct_routes,
    "zone_route_labels": routes.run_zone_route_labels,
    "popular_route_times": routes.run_popular_route_times,
    "zone_positioning": positioning.run_zone_positioning,
    "passenger_effect": passengers.run_passenger_effect,
    "group_histogram": distributions.run_group_histogram,
    "auto_histogram": distributions.run_auto_histogram,
    "box_summary": distributions.run_box_summary,
    "scatter_density": distributions.run_scatter_density,
    "time_split": fare_model.run_time_split,
    "time_split_train_fraction": fare_model.run_time_split_train_fraction,
    "string_index": fare_model.run_string_index,
    "one_hot_codes": fare_model.run_one_hot_codes,
    "one_hot_indexed": fare_model.run_one_hot_indexed,
    "feature_vectors": fare_model.run_feature_vectors,
    "standard_scale": fare_model.run_standard_scale,
    "fare_model": fare_model.run_fare_model,
    "fare_model_notebook": fare_model.run_fare_model_notebook,
    "scaled_fare_model": fare_model.run_scaled_fare_model,
    "fare_audit": fare_checks.run_fare_audit,
    "fare_backtest": fare_checks.run_fare_backtest,
    "score_new_trips": fare_checks.run_score_new_trips,
    "prediction_density": fare_checks.run_prediction_density,
    "fare_model_explain": fare_model.run_fare_model_explain,
    "top_positive_features": fare_model.run_top_positive_features,
    "train_residuals": fare_model.run_train_residuals,
    "test_predictions": fare_model.run_test_predictions,
    "residual_stats": fare_model.run_residual_stats,
    "regression_metrics": fare_model.run_regression_metrics,
    "error_histogram": fare_model.run_error_histogram,
    "feature_names": fare_model.run_feature_names,
    "tip_model": tip_model.run_tip_model,
}
