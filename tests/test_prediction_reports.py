from datetime import datetime

from pyspark.sql import functions as F

from modelyard.functions.dates import (
    timestamp_ntz_literal,
    format_timestamp,
    parse_timestamp,
)
from modelyard.plans import monitoring, predictions
from modelyard.plans.monitoring.label_store import LabelStore
from tests.support import (
    add_file,
    read_arrow_table,
    assert_matches_sql,
    copy_tables,
    collect_records,
    settings,
    stopped_at,
)


def get_scan_details(df):
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return dict(
        line.split(": ", 1)
        for line in plan.splitlines()
        if line.startswith(("PushedFilters", "ReadSchema"))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    assert (
        "EqualTo(batch_id"
        in get_scan_details(predictions.prediction_latest_batch(spark, tiny_dir))[
            "PushedFilters"
        ]
    )
    assert (
        "GreaterThan(predicted"
        in get_scan_details(predictions.prediction_anomalies(spark, tiny_dir))[
            "PushedFilters"
        ]
    )
    pushed_filters = get_scan_details(
        predictions.prediction_filtered_recent(spark, tiny_dir)
    )["PushedFilters"]
    assert (
        "EqualTo(model_version" in pushed_filters
        and "LessThanOrEqual(prediction_timestamp" in pushed_filters
    )
    read_schema = get_scan_details(
        predictions.prediction_daily_volume(spark, tiny_dir)
    )["ReadSchema"]
    assert read_schema == "struct<batch_id:string,prediction_timestamp:timestamp_ntz>"


def test_filtered_recent_returns_latest_rows_without_filters(spark, odd_dir):
    stored_rows = read_arrow_table(odd_dir, "predictions").to_pylist()
    latest_first = sorted(
        ((row["prediction_timestamp"], row["prediction_id"]) for row in stored_rows),
        reverse=True,
    )
    result = collect_records(
        predictions.prediction_filtered_recent(spark, odd_dir, None, None, None, 9),
        "rank",
    )
    assert [row["prediction_id"] for row in result] == [
        prediction_id for _, prediction_id in latest_first[:9]
    ]


def test_unknown_batch_returns_no_rows(spark, odd_dir):
    assert predictions.prediction_batch_lookup(spark, odd_dir, "20250215").count() == 0


def test_duration_distribution_excludes_rows_outside_report_window(spark, tmp_path):
    duration_by_day = {2: 5.0, 3: 15.0, 10: 25.0, 11: 35.0}
    rows = [
        {
            "prediction_timestamp": datetime(2025, 1, day),
            "predicted_duration_minutes": duration_by_day[day],
        }
        for day in duration_by_day
    ]
    report = predictions.prediction_duration_distribution(
        spark, add_file(tmp_path, "predictions", rows), "2025-01-10"
    )
    assert sorted(report.collect()) == [("10-20 min", 1, 50.0), ("20-30 min", 1, 50.0)]


def test_version_stats_support_numeric_ordering(spark, tmp_path):
    mean_by_version = {"2": 1.0, "10": 4.0, "unknown": 9.0}
    rows = [
        {"model_version": version, "predicted_duration_minutes": mean}
        for version, mean in mean_by_version.items()
    ]
    report = predictions.prediction_version_stats(
        spark, add_file(tmp_path, "predictions", rows), True
    )
    assert dict(report.select("model_version", "change_vs_previous").collect()) == {
        "2": None,
        "10": 3,
        "unknown": 5,
    }


def test_batch_id_timestamp_round_trips(spark):
    timestamp = datetime(2025, 3, 9, 2, 0, 9)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        formatted_df = spark.range(1).select(
            format_timestamp(
                timestamp_ntz_literal(timestamp.replace(microsecond=5))
            ).alias("stamp")
        )
        assert formatted_df.select(
            "stamp", parse_timestamp(F.col("stamp"))
        ).first() == ("20250309_020009", timestamp)


def test_actuals_merge_handles_interruption_and_late_arriving_reports(
    spark, odd_dir, tmp_path
):
    data_dir = copy_tables(odd_dir, tmp_path / "data", "predictions")
    output_dir = f"{tmp_path}/out"
    late_data_dir = copy_tables(odd_dir, tmp_path / "late", "predictions")
    reports = read_arrow_table(odd_dir, "trip_actuals").sort_by("reported_at")
    add_file(data_dir, "trip_actuals", reports.slice(300))
    add_file(late_data_dir, "trip_actuals", reports.slice(0, 350))
    with stopped_at(LabelStore, "merge_reports", call=3):
        monitoring.actuals_merge(spark, data_dir, output_dir)
    monitoring.actuals_merge(spark, data_dir, output_dir, portions=2)
    assert_matches_sql(
        monitoring.actuals_merge(spark, late_data_dir, output_dir, portions=1),
        "actuals_merge",
        odd_dir,
    )
