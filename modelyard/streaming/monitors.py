"""Streaming monitors that incrementally update stored tables from predictions, batch files and requests.

Results match the batch jobs regardless of arrival order. Running aggregates and deduplication keys are held
in Spark's streaming state. Setting ``lateness`` adds a watermark that bounds both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import deviation_pct, bin_index, percent
from modelyard.functions.trips import INPUT_VALIDATORS, MODEL_INPUT_COLUMNS
from modelyard.operators.drift import PSI_BINS, bin_counts, psi_from_counts
from modelyard.operators.predictions import ANOMALY_FACTOR, PREDICTED_COL, SAVED_AT_COL
from modelyard.operators.profiling import MAX_NULL_PCT
from modelyard.operators.quantiles import quantile_bins
from modelyard.operators.requests import service_rates, status_counts
from modelyard.operators.reshape import aggregate_columns, value_counts
from modelyard.operators.trips import TRAIN_MONTH, filter_valid_trips, filter_by_month
from modelyard.session import resolve_output_dir
from modelyard.sources.files import read_dataset, write_dataset
from modelyard.sources.filesystem import exists
from modelyard.sources.tables import read_table, stream_table
from modelyard.streaming.runner import (
    run_micro_batches,
    run_stream,
    window_start,
    with_event_time,
    deduplicate_stream,
)
from modelyard.streaming.sinks import WindowSink

_HOURLY_BATCH_SCHEMA = (
    "window_start timestamp_ntz, batch_id string, predictions bigint, minutes double"
)
_VOLUME_SCHEMA = """
    window_start timestamp_ntz, window_end timestamp_ntz,
    total_predictions bigint, total_batches bigint, avg_duration double
"""
_DRIFT_SCHEMA = "prediction_date date, row_count bigint, psi double"
_QUALITY_SCHEMA = """
    window_start timestamp_ntz, feature string, row_count bigint,
    null_pct double, out_of_range_pct double, high_nulls boolean
"""
_ERRORS_SCHEMA = """
    window_start timestamp_ntz, request_count bigint, requests_per_second double,
    client_errors bigint, server_errors bigint, error_rate double
"""


def stream_prediction_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain hourly prediction counts, batch counts and mean predicted duration.

    Streaming aggregations don't support exact distinct counts, so the stream aggregates by hour and batch,
    and the hours updated by each micro-batch are re-aggregated from those rows.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_volume"
    batch_sink = WindowSink(
        spark, f"{job_dir}/batches", _HOURLY_BATCH_SCHEMA, ["window_start", "batch_id"]
    )
    hourly_sink = WindowSink(
        spark, f"{job_dir}/hours", _VOLUME_SCHEMA, ["window_start"]
    )

    def upsert_micro_batch(updates_df: DataFrame, micro_batch_id: int) -> None:
        batch_sink.upsert(updates_df, micro_batch_id)
        affected_df = batch_sink.read().join(updates_df, "window_start", "left_semi")
        totals_df = affected_df.groupBy("window_start").agg(
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            F.sum("predictions").alias("total_predictions"),
            F.count("*").alias("total_batches"),
            (F.sum("minutes") / F.sum("predictions")).alias("avg_duration"),
        )
        hourly_sink.upsert(totals_df, micro_batch_id)

    predictions = stream_table(spark, data_dir, "predictions", files_per_trigger)
    aggregated_df = (
        with_event_time(predictions, SAVED_AT_COL, lateness)
        .groupBy(F.window("event_time", "1 hour"), "batch_id")
        .agg(F.count("*").alias("predictions"), F.sum(PREDICTED_COL).alias("minutes"))
        .select(window_start(), "batch_id", "predictions", "minutes")
    )
    run_micro_batches(aggregated_df, upsert_micro_batch, job_dir, interval)
    return hourly_sink.read()


def stream_distance_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
    lateness: str | None = None,
    train_month: str = TRAIN_MONTH,
) -> DataFrame:
    """Maintain the daily population stability index (PSI) of scored trip distances against the training month."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_drift"

    def compute_training_bins() -> DataFrame:
        trips = filter_by_month(
            filter_valid_trips(read_table(spark, data_dir, "trips")), train_month
        )
        return quantile_bins(value_counts(trips, ["trip_distance"]), [], PSI_BINS)

    bin_edges, training_counts = _load_or_compute_stats(
        spark, f"{job_dir}/bins", compute_training_bins
    )
    distance_bin = bin_index(
        F.col("trip_distance"), (F.lit(edge).cast("double") for edge in bin_edges)
    )
    psi = psi_from_counts(F.lit(training_counts).cast("array<bigint>"), F.col("counts"))
    predictions = stream_table(spark, data_dir, "predictions", files_per_trigger)
    aggregated_df = (
        with_event_time(predictions, SAVED_AT_COL, lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(
            F.count("*").alias("row_count"),
            bin_counts(distance_bin, F.lit(1), PSI_BINS).alias("counts"),
        )
        .select(
            F.to_date(window_start()).alias("prediction_date"),
            "row_count",
            psi.alias("psi"),
        )
    )
    daily_sink = WindowSink(
        spark, f"{job_dir}/days", _DRIFT_SCHEMA, ["prediction_date"]
    )
    run_micro_batches(aggregated_df, daily_sink.upsert, job_dir, interval)
    return daily_sink.read()


def stream_prediction_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
    train_month: str = TRAIN_MONTH,
) -> DataFrame:
    """Write one alert for each prediction above the anomaly threshold derived from the training durations."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_anomalies"

    def compute_training_threshold() -> DataFrame:
        trips = filter_by_month(
            filter_valid_trips(read_table(spark, data_dir, "trips")), train_month
        )
        threshold = F.avg("duration") + ANOMALY_FACTOR * F.stddev_pop("duration")
        return trips.agg(
            F.avg("duration").alias("mean"), threshold.alias("upper_limit")
        )

    mean, threshold = (
        F.lit(value).cast("double")
        for value in _load_or_compute_stats(
            spark, f"{job_dir}/limit", compute_training_threshold
        )
    )
    alerts = (
        stream_table(spark, data_dir, "predictions", files_per_trigger)
        .filter(F.col(PREDICTED_COL) > threshold)
        .select("prediction_id", "batch_id", SAVED_AT_COL, PREDICTED_COL)
        .withColumns(
            {
                "upper_limit": threshold,
                "deviation_pct": deviation_pct(F.col(PREDICTED_COL), mean),
            }
        )
    )
    run_stream(
        alerts.writeStream.format("parquet").option("path", f"{job_dir}/alerts"),
        job_dir,
        interval,
    )
    return read_dataset(spark, f"{job_dir}/alerts", alerts.schema)


def stream_input_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain hourly null and out-of-range percentages for each model input in incoming files."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_quality"

    def build_quality_metrics(col_name: str) -> dict[str, Column]:
        value, row_count = F.col(col_name), F.count("*")
        null_pct = percent(F.count_if(value.isNull()), row_count)
        return {
            "row_count": row_count,
            "null_pct": null_pct,
            "out_of_range_pct": percent(
                F.count_if(~INPUT_VALIDATORS[col_name](value)), row_count
            ),
            "high_nulls": null_pct > MAX_NULL_PCT,
        }

    inputs_df = stream_table(spark, data_dir, "batch_inputs", files_per_trigger).drop(
        "batch_id"
    )
    trips = deduplicate_stream(inputs_df, "row_id", "modified_at", lateness)
    windowed_df = trips.withColumn("window", F.window("event_time", "1 hour"))
    aggregated_df = (
        aggregate_columns(
            windowed_df, MODEL_INPUT_COLUMNS, build_quality_metrics, ["window"]
        )
        .select(window_start(), "*")
        .drop("window")
    )
    hourly_sink = WindowSink(
        spark, f"{job_dir}/hours", _QUALITY_SCHEMA, ["window_start", "feature"]
    )
    run_micro_batches(aggregated_df, hourly_sink.upsert, job_dir, interval)
    return hourly_sink.read()


def stream_service_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
    window_minutes: int = 15,
    slide_minutes: int = 5,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain the service's request rate and HTTP error rate over sliding windows."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_errors"
    requests_df = stream_table(spark, data_dir, "api_requests", files_per_trigger)
    aggregated_df = (
        deduplicate_stream(
            requests_df.select("request_id", "received_at", "status_code"),
            "request_id",
            "received_at",
            lateness,
        )
        .groupBy(
            F.window(
                "event_time", f"{window_minutes} minutes", f"{slide_minutes} minutes"
            )
        )
        .agg(*status_counts())
        .withColumns(
            {"window_start": window_start(), **service_rates(60 * window_minutes)}
        )
        .drop("window")
    )
    window_sink = WindowSink(
        spark, f"{job_dir}/windows", _ERRORS_SCHEMA, ["window_start"]
    )
    run_micro_batches(aggregated_df, window_sink.upsert, job_dir, interval)
    return window_sink.read()


def _load_or_compute_stats(
    spark: SparkSession, path: str, compute_stats: Callable[[], DataFrame]
) -> Row:
    """Return one row of statistics, computed on the stream's first run and loaded from ``path`` on restarts."""
    if not exists(spark, f"{path}/_SUCCESS"):
        write_dataset(compute_stats(), path)
    return spark.read.parquet(path).first()
