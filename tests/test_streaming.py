"""Tests that streaming jobs converge to the batch result regardless of arrival order or failure point."""

import os
import random
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from modelyard import catalog, streaming
from modelyard.ml.route_regression import compute_route_moments, fit_from_moments
from modelyard.operators.actuals import ACTUAL_COL, join_actuals
from modelyard.sources.deliveries import DeliveryDataset
from modelyard.sources.tables import read_table
from modelyard.streaming import sinks
from modelyard.streaming.actuals import IncrementalActualsJoin
from modelyard.streaming.sinks import WindowSink
from modelyard.streaming.training import IncrementalTrainer
from tests.odd_tables import make_trip
from tests.support import (
    add_file,
    read_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    stopped_at,
)

# Each job's source tables, and a failure injection point at which a micro-batch is partially written.
STREAMS = {
    "stream_batch_scoring": (["batch_inputs"], (DeliveryDataset, "write", 2)),
    "stream_prediction_volume": (["predictions"], (WindowSink, "upsert", 2)),
    "stream_input_quality": (["batch_inputs"], (sinks, "replace_partitions")),
    "stream_distance_drift": (["predictions"], (WindowSink, "upsert")),
    "stream_service_errors": (["api_requests"], (sinks, "replace_partitions")),
    "stream_match_actuals": (
        ["predictions", "trip_actuals"],
        (DeliveryDataset, "write", 3),
    ),
    "stream_volume_alerts": (["predictions"], (sinks, "replace_partitions")),
    "stream_prediction_anomalies": (["predictions"], None),
}


def add_random_half(source_dir, data_dir, tables, half_index):
    """Append a random half of each table, so events arrive out of order and duplicates span files."""
    for table in tables:
        rows = read_arrow_table(source_dir, table)
        shuffled_indices = random.Random(table).sample(range(len(rows)), len(rows))
        add_file(data_dir, table, rows.take(shuffled_indices[half_index::2]))


def test_anomaly_threshold_stays_fixed_across_restarts(spark, tmp_path):
    data_dir = add_file(tmp_path / "data", "trips", [make_trip(seconds=600)])
    output_dir = f"{tmp_path}/out"
    for prediction_id in range(2):
        add_file(
            data_dir,
            "predictions",
            [{"prediction_id": prediction_id, "predicted_duration_minutes": 11.0}],
        )
        alerts_df = streaming.stream_prediction_anomalies(spark, data_dir, output_dir)
        add_file(data_dir, "trips", [make_trip(seconds=3000)])
    assert [row.upper_limit for row in alerts_df.collect()] == [10, 10]


def test_files_are_processed_regardless_of_modification_time(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = f"{tmp_path}/out"
    seen_files = set()
    for request_id, mtime in enumerate([1.7e9, 1e9]):
        add_file(
            data_dir,
            "api_requests",
            [{"request_id": request_id, "received_at": datetime(2025, 3, 1)}],
        )
        [new_file] = set(data_dir.rglob("*.parquet/*")) - seen_files
        os.utime(new_file, (mtime, mtime))
        seen_files.add(new_file)
        windows_df = streaming.stream_service_errors(spark, str(data_dir), output_dir)
    assert [row.request_count for row in windows_df.collect()] == [2, 2, 2]


def test_watermark_drops_only_rows_beyond_allowed_lateness(spark, tmp_path, caplog):
    now = datetime(2025, 3, 1)
    for batch_id, days_late in enumerate([0, 0, 1, 9]):
        event_time = now - timedelta(days=days_late)
        row = {
            "batch_id": str(batch_id),
            "prediction_timestamp": event_time,
            "predicted_duration_minutes": 5.0,
        }
        data_dir = add_file(tmp_path / "data", "predictions", [row])
        hourly_df = streaming.stream_prediction_volume(
            spark, data_dir, f"{tmp_path}/out", lateness="3 days"
        )
    assert dict(hourly_df.select("window_start", "total_predictions").collect()) == {
        now: 2,
        now - timedelta(1): 1,
    }
    assert caplog.text.count("had 1 rows or groups of rows that came too late") == 1


def test_watermarked_join_matches_batch_result_within_allowed_lateness(spark, odd_dir):
    joined_df = streaming.stream_match_actuals(
        spark, odd_dir, files_per_trigger=1, lateness="60 days"
    )
    assert_matches_sql(joined_df, "stream_match_actuals", odd_dir)


def test_actuals_join_spreads_skewed_key_across_partitions(
    spark, tmp_path, as_if_large
):
    add_file(tmp_path, "predictions", [{"prediction_id": i} for i in range(3)])
    add_file(
        tmp_path,
        "trip_actuals",
        [{"prediction_id": 1, ACTUAL_COL: float(i)} for i in range(2000)],
    )
    predictions_df, actuals_df = (
        read_table(spark, str(tmp_path), table)
        for table in ("predictions", "trip_actuals")
    )
    join = IncrementalActualsJoin(predictions_df, actuals_df, f"{tmp_path}/out")
    partition_sizes = [
        row[1]
        for row in join.new_pairs(join.stream, 0)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 800


def test_incremental_training_matches_full_batch_fit(spark, odd_dir, tmp_path):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    tables = ["predictions", "trip_actuals"]
    add_random_half(odd_dir, data_dir, tables, 0)
    streaming.stream_incremental_training(
        spark, data_dir, output_dir, versions_per_delivery=2
    )
    add_random_half(odd_dir, data_dir, tables, 1)
    with stopped_at(DeliveryDataset, "write", call=5):
        streaming.stream_incremental_training(
            spark, data_dir, output_dir, versions_per_delivery=1
        )
    versions = collect_records(
        streaming.stream_incremental_training(
            spark, data_dir, output_dir, versions_per_delivery=1
        )
    )

    predictions_df, actuals_df = (read_table(spark, odd_dir, table) for table in tables)
    labelled_df = join_actuals(predictions_df, actuals_df).filter(
        f"{ACTUAL_COL} BETWEEN 1 AND 60 AND trip_distance > 0"
    )
    assert {row["model_version"]: row["training_rows"] for row in versions}[
        3
    ] == labelled_df.count()
    assert len(versions) == 3
    models = IncrementalTrainer(spark, f"{output_dir}/stream_training").load(
        3
    ), fit_from_moments(compute_route_moments(labelled_df, ACTUAL_COL))
    assert_same_rows(
        *(collect_records(model.transform(predictions_df)) for model in models)
    )
