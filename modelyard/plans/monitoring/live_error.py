"""Live error metrics and retraining signals for served models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.numeric import percent, bin_label
from modelyard.functions.trips import ZONE_COLUMNS
from modelyard.operators.actuals import ACTUAL_COL, join_actuals
from modelyard.operators.binning import histogram
from modelyard.operators.drift import effective_sample_size, ks_test
from modelyard.operators.metrics import regression_metric_exprs, regression_metrics
from modelyard.operators.predictions import PREDICTED_COL, VERSION_KEY, prediction_date
from modelyard.operators.reshape import stack_rows, value_counts
from modelyard.operators.retraining import RetrainPolicy
from modelyard.operators.trips import TRAIN_MONTH, filter_by_month
from modelyard.session import checkpoint
from modelyard.sources.tables import read_table

_DISTANCE_EDGES = (1, 3, 10)
_DISTANCE_RANGES = ("under 1", "1 to 3", "3 to 10", "10 and over")


def live_error_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each served model version against the actual durations."""
    metrics = (
        "labelled",
        "mae",
        "rmse",
        "r2",
        "mape",
        "zero_actuals",
        "within_5_pct",
        "within_10_pct",
    )
    return regression_metrics(
        _read_labelled_predictions(spark, data_dir, "inner"),
        ACTUAL_COL,
        PREDICTED_COL,
        VERSION_KEY,
        metrics,
    )


def live_error_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction error metrics. Rising error with stable inputs suggests concept drift."""
    metric_exprs = regression_metric_exprs(F.col(ACTUAL_COL), F.col(PREDICTED_COL))
    error_metrics = (
        metric_exprs[name].alias(name)
        for name in ("labelled", "mean_error", "mae", "rmse")
    )
    previous_day_window = Window.orderBy(F.unix_date("prediction_date")).rangeBetween(
        -1, -1
    )
    return (
        _read_labelled_predictions(spark, data_dir, "left")
        .groupBy(prediction_date())
        .agg(F.count("*").alias("prediction_count"), *error_metrics)
        .withColumn(
            "rmse_change", F.col("rmse") - F.max("rmse").over(previous_day_window)
        )
    )


def live_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each version's error by zone and by distance range to find underperforming segments.

    ``rmse_ratio`` is the segment's RMSE relative to the version's overall RMSE, and ``error_share_pct`` is its
    share of the version's total squared error. Both are null for a version with zero error.
    """
    segments = {zone: {"segment": F.col(zone).cast("string")} for zone in ZONE_COLUMNS}
    segments["trip_distance"] = {
        "segment": bin_label(F.col("trip_distance"), _DISTANCE_EDGES, _DISTANCE_RANGES)
    }
    segmented = _read_labelled_predictions(spark, data_dir, "inner").select(
        *VERSION_KEY, ACTUAL_COL, PREDICTED_COL, stack_rows(segments, "feature")
    )
    metrics = ("labelled", "mean_error", "mae", "rmse")
    version_window = Window.partitionBy(*VERSION_KEY, "feature")
    squared_error = F.col("labelled") * F.pow("rmse", 2)
    total_squared_error = F.sum(squared_error).over(version_window)
    return regression_metrics(
        segmented,
        ACTUAL_COL,
        PREDICTED_COL,
        [*VERSION_KEY, "feature", "segment"],
        metrics,
    ).withColumns(
        {
            "rmse_ratio": F.try_divide(
                "rmse",
                F.sqrt(total_squared_error / F.sum("labelled").over(version_window)),
            ),
            "error_share_pct": percent(squared_error, total_squared_error),
        }
    )


def live_residual_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a histogram of each model version's residuals to reveal bias and long tails."""
    counts = histogram(
        _read_labelled_predictions(spark, data_dir, "inner"),
        ["error"],
        bins,
        VERSION_KEY,
    )
    return counts.drop("feature").withColumnRenamed("n", "residual_count")


def retrain_signal(
    spark: SparkSession,
    data_dir: str,
    train_month: str = TRAIN_MONTH,
    max_age_days: int = RetrainPolicy.max_age_days,
    max_error_growth: float = RetrainPolicy.max_error_growth,
) -> DataFrame:
    """Decide whether to retrain each served version, based on its age, trip distance drift and error growth."""
    predictions = read_table(spark, data_dir, "predictions")
    training_trips = filter_by_month(read_table(spark, data_dir, "trips"), train_month)
    distance_drift = ks_test(
        value_counts(training_trips, ["trip_distance"]),
        checkpoint(value_counts(predictions, ["trip_distance"], VERSION_KEY)),
        VERSION_KEY,
    )
    labelled = _read_labelled_predictions(spark, data_dir, "left").withColumn(
        "day", prediction_date()
    )
    daily_rmse = regression_metrics(
        labelled, ACTUAL_COL, PREDICTED_COL, [*VERSION_KEY, "day"], ["rmse"]
    )
    labelled_day = F.when(F.col("rmse").isNotNull(), F.col("day"))
    history = daily_rmse.groupBy(*VERSION_KEY).agg(
        F.min("day").alias("first_day"),
        F.min_by("rmse", labelled_day).alias("first_rmse"),
        F.max_by("rmse", labelled_day).alias("last_rmse"),
    )
    latest_date = predictions.agg(F.max(prediction_date())).scalar()
    version_metrics = history.join(distance_drift, list(VERSION_KEY)).select(
        *VERSION_KEY,
        F.datediff(latest_date, "first_day").alias("age_days"),
        F.col("statistic").alias("ks_statistic"),
        "first_rmse",
        "last_rmse",
        effective_sample_size().alias("effective_rows"),
    )
    return RetrainPolicy(max_age_days, max_error_growth).decide(version_metrics)


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, how: str
) -> DataFrame:
    predictions, actuals = (
        read_table(spark, data_dir, name) for name in ("predictions", "trip_actuals")
    )
    return join_actuals(predictions, actuals, how)
