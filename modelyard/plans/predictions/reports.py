"""Reports and lookup queries on the prediction store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import predictions
from modelyard.operators.registry import model_lineage, audit_prediction_stages
from modelyard.sources.tables import read_table


def prediction_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions and batches per day."""
    return predictions.daily_volume(read_table(spark, data_dir, "predictions"))


def prediction_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scoring job's summary statistics for every stored batch, to help spot anomalous batches."""
    return predictions.batch_stats(read_table(spark, data_dir, "predictions"))


def prediction_duration_distribution(
    spark: SparkSession, data_dir: str, as_of: str | None = None, days: int = 7
) -> DataFrame:
    """Compute the distribution of recent predictions across four duration ranges.

    The report time ``as_of`` defaults to the latest prediction's timestamp, so reruns are deterministic.
    """
    return predictions.duration_distribution(
        read_table(spark, data_dir, "predictions"), as_of, days
    )


def prediction_version_stats(
    spark: SparkSession, data_dir: str, numeric_order: bool = False
) -> DataFrame:
    """Summarise each model version's predictions, including the change in mean from the previous version."""
    return predictions.version_stats(
        read_table(spark, data_dir, "predictions"), numeric_order
    )


def prediction_anomalies(
    spark: SparkSession, data_dir: str, factor: float = predictions.ANOMALY_FACTOR
) -> DataFrame:
    """List outliers above the mean prediction, using a variance threshold and a standard deviation threshold."""
    return predictions.find_anomalies(
        read_table(spark, data_dir, "predictions"), factor
    )


def prediction_store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the store's size, batches, model versions and prediction distribution."""
    return predictions.store_stats(read_table(spark, data_dir, "predictions"))


def prediction_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all predictions in the most recently saved batch."""
    predictions_df = read_table(spark, data_dir, "predictions")
    return predictions.filter_by_batch(
        predictions_df, predictions.get_latest_batch_id(predictions_df)
    )


def prediction_batch_lookup(
    spark: SparkSession, data_dir: str, batch_id: str = "20250215_020000"
) -> DataFrame:
    """Return all predictions in the given batch, or no rows if the batch is unknown."""
    return predictions.filter_by_batch(
        read_table(spark, data_dir, "predictions"), batch_id
    )


def prediction_filtered_recent(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2025-02-23 00:00:00",
    end: str | None = "2025-02-27 06:00:00",
    model_version: str | None = "7",
    limit: int = 1000,
) -> DataFrame:
    """Return the latest predictions for a time range and model version. Pass None to disable a filter."""
    predictions_df = read_table(spark, data_dir, "predictions").drop("run_id")
    return predictions.get_recent_predictions(
        predictions_df, start, end, model_version, limit
    )


def prediction_top_routes(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Find the most frequently scored routes."""
    return predictions.top_routes(read_table(spark, data_dir, "predictions"), limit)


def prediction_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each served version to its registration and training run, and report lineage coverage counts."""
    tables = ("predictions", "registry_events", "experiment_runs")
    return model_lineage(*(read_table(spark, data_dir, name) for name in tables))


def prediction_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each prediction against the point-in-time registry state to find archived or unregistered versions."""
    return audit_prediction_stages(
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "registry_events"),
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of scored routes, to monitor feature cardinality."""
    return predictions.estimate_distinct_routes(
        read_table(spark, data_dir, "predictions")
    )
