"""Join predictions with actual durations, which arrive late and may be corrected afterwards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.predictions import PREDICTED_COL

ACTUAL_COL = "actual_duration_minutes"
REPORT_COLUMNS = ("prediction_id", ACTUAL_COL, "reported_at")


def prediction_error() -> Column:
    """Return the actual duration minus the predicted duration."""
    return F.col(ACTUAL_COL) - F.col(PREDICTED_COL)


def get_latest_actuals(
    reports: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest report with a non-null duration for each prediction, breaking ties by longest duration.

    A max aggregation is order-independent and idempotent, and it partially aggregates hot keys before
    the shuffle. ``passthrough_cols`` lists prediction-level columns to keep in the output.
    """
    latest_report = F.max(F.struct("reported_at", ACTUAL_COL)).alias("winner")
    return (
        reports.filter(F.col(ACTUAL_COL).isNotNull())
        .groupBy("prediction_id", *passthrough_cols)
        .agg(latest_report)
        .select(
            "prediction_id",
            f"winner.{ACTUAL_COL}",
            "winner.reported_at",
            *passthrough_cols,
        )
    )


def join_actuals(
    predictions: DataFrame, reports: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the latest actual duration, its report timestamp and the ``error`` to each prediction."""
    joined = predictions.join(get_latest_actuals(reports), "prediction_id", how)
    return joined.withColumn("error", prediction_error())
