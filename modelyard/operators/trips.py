"""Filter and prepare trips for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.trips import (
    MODEL_INPUT_COLUMNS,
    has_model_inputs,
    trip_duration,
    is_valid_duration,
)

# Default month for training and for baseline comparisons.
TRAIN_MONTH = "2025-01"


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Append a ``duration`` column in minutes and keep the trips whose duration is valid."""
    return trips.withColumn("duration", trip_duration()).filter(
        is_valid_duration(F.col("duration"))
    )


def preprocess_trips(trips: DataFrame) -> DataFrame:
    """Return valid trips without the vendor ID or the two timestamps. The timestamps would leak the target."""
    return filter_valid_trips(trips).drop(
        "vendor_id", "pickup_datetime", "dropoff_datetime"
    )


def select_modeling_trips(trips: DataFrame) -> DataFrame:
    """Select the month, model inputs and duration of valid trips that have all model inputs."""
    return (
        filter_valid_trips(trips)
        .filter(has_model_inputs())
        .select("file_month", *MODEL_INPUT_COLUMNS, "duration")
    )


def filter_by_month(trips: DataFrame, month: str) -> DataFrame:
    """Filter on ``file_month``, regardless of the rows' own timestamps, and drop that column."""
    return trips.filter(F.col("file_month") == month).drop("file_month")


def list_months(trips: DataFrame) -> list[str]:
    """Return the distinct months in ascending order. Their low cardinality makes them safe to collect."""
    return sorted(
        row.file_month for row in trips.select("file_month").distinct().collect()
    )
