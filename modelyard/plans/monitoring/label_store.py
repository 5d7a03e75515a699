"""Predictions and actual durations, stored in co-bucketed tables so they can be joined without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.trips import MODEL_INPUT_COLUMNS, is_valid_duration
from modelyard.operators.actuals import ACTUAL_COL, get_latest_actuals, join_actuals
from modelyard.operators.predictions import PREDICTED_COL, SAVED_AT_COL
from modelyard.operators.reshape import split_by_time
from modelyard.session import resolve_output_dir
from modelyard.sources.bucketed import BucketedTable
from modelyard.sources.schemas import PREDICTIONS_SCHEMA, TRIP_ACTUALS_SCHEMA
from modelyard.sources.tables import read_table

_JOIN_KEY = "prediction_id"


class LabelStore:
    """Predictions and actuals tables, bucketed identically by prediction ID. Rows are shuffled only on ingestion.

    Both tables are append-only and skip existing rows, so writes are idempotent and safe to retry after a failure.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._predictions = BucketedTable(
            spark, f"{path}/predictions", PREDICTIONS_SCHEMA, _JOIN_KEY, buckets
        )
        self._reports = BucketedTable(
            spark,
            f"{path}/actuals",
            TRIP_ACTUALS_SCHEMA,
            _JOIN_KEY,
            self._predictions.buckets,
        )

    def add_predictions(self, predictions: DataFrame) -> None:
        """Append the predictions whose IDs are not already stored."""
        self._predictions.append(
            predictions.join(self._predictions.read(), _JOIN_KEY, "left_anti")
        )

    def merge_reports(self, actuals: DataFrame) -> None:
        """Append each prediction's latest actual if it is new or supersedes the stored one.

        The prediction itself need not be stored yet. Each call appends at most one row per prediction, so
        frequent corrections don't skew its bucket.
        """
        sort_key = F.struct("reported_at", ACTUAL_COL)
        stored = get_latest_actuals(self._reports.read()).select(
            _JOIN_KEY, sort_key.alias("stored")
        )
        joined = get_latest_actuals(actuals).join(stored, _JOIN_KEY, "left")
        self._reports.append(
            joined.filter(F.col("stored").isNull() | (sort_key > F.col("stored")))
        )

    def labelled(self, how: str = "left") -> DataFrame:
        """Return predictions with their actual duration and ``error``; an 'inner' join drops unlabelled ones."""
        return join_actuals(
            self._predictions.read().hint("merge"), self._reports.read(), how
        )


def actuals_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    portions: int = 3,
    buckets: int | None = None,
) -> DataFrame:
    """Merge late-arriving and corrected actual durations into the label store, and return one row per prediction.

    Actuals are applied in ``portions`` time-based batches, each of which writes only new or updated durations.
    The merge is order-independent and idempotent. An actual that arrives before its prediction is retained and
    joined once the prediction arrives.
    """
    labelled = _update_store(spark, data_dir, output_dir, portions, buckets).labelled()
    return labelled.select(
        _JOIN_KEY,
        "model_version",
        "batch_id",
        PREDICTED_COL,
        ACTUAL_COL,
        "reported_at",
        "error",
    )


def labelled_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Return the scored trips that have a valid actual duration, for use as retraining data.

    Updates the label store shared with ``actuals_merge``, then runs a bucketed join of its two tables.
    """
    labelled = _update_store(spark, data_dir, output_dir, 1, buckets).labelled("inner")
    valid_trips = labelled.filter(is_valid_duration(F.col(ACTUAL_COL)))
    return valid_trips.select(
        _JOIN_KEY,
        SAVED_AT_COL,
        *MODEL_INPUT_COLUMNS,
        F.col(ACTUAL_COL).alias("duration"),
        "error",
    )


def _update_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    portions: int,
    buckets: int | None,
) -> LabelStore:
    store = LabelStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/labelled_predictions", buckets
    )
    store.add_predictions(read_table(spark, data_dir, "predictions"))
    for batch in split_by_time(
        read_table(spark, data_dir, "trip_actuals"), "reported_at", portions
    ):
        store.merge_reports(batch)
    return store
