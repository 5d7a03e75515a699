"""Stream-stream join of predictions with actual trip durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.operators.actuals import ACTUAL_COL, REPORT_COLUMNS, prediction_error
from modelyard.operators.joins import salted_join
from modelyard.operators.predictions import PREDICTED_COL, SAVED_AT_COL
from modelyard.session import resolve_output_dir
from modelyard.sources.deliveries import DELIVERY_COL, DeliveryDataset
from modelyard.sources.files import read_dataset
from modelyard.sources.tables import stream_table
from modelyard.streaming.runner import (
    run_micro_batches,
    run_stream,
    demultiplex_stream,
    multiplex_streams,
    with_event_time,
)

_MATCHED_PAIRS_SCHEMA = """
    prediction_id bigint, reported_at timestamp_ntz, actual_duration_minutes double, model_version string,
    prediction_timestamp timestamp_ntz, predicted_duration_minutes double, error double
"""


class IncrementalActualsJoin:
    """Incrementally joins predictions with deduplicated actuals, however far apart they arrive.

    Both sides are stored as Parquet, and each micro-batch reads only the row groups within its ID range.
    Spark's built-in stream-stream join would keep every row in state indefinitely and send all actuals of a
    frequently corrected prediction to one task. Salting spreads these skewed keys across tasks.
    """

    def __init__(self, predictions: DataFrame, actuals: DataFrame, job_dir: str):
        spark = predictions.sparkSession
        self.stream = multiplex_streams(
            prediction=predictions, report=actuals.dropDuplicates(list(REPORT_COLUMNS))
        )
        self._predictions = DeliveryDataset(
            spark, f"{job_dir}/predictions", predictions.schema.toDDL()
        )
        self._reports = DeliveryDataset(
            spark, f"{job_dir}/reports", actuals.schema.toDDL()
        )

    def new_pairs(self, micro_batch_df: DataFrame, micro_batch_id: int) -> DataFrame:
        """Store a micro-batch of ``self.stream`` and return its new matches. Each pair is emitted exactly once."""
        join_keys = ["prediction_id"]
        predictions = demultiplex_stream(micro_batch_df, "prediction")
        actuals = demultiplex_stream(micro_batch_df, "report")
        self._predictions.write(
            predictions.sortWithinPartitions(join_keys), micro_batch_id
        )
        self._reports.write(actuals.sortWithinPartitions(join_keys), micro_batch_id)
        prior_actuals = (
            self._reports.numbered()
            .filter(F.col(DELIVERY_COL) < micro_batch_id)
            .drop(DELIVERY_COL)
        )
        candidate_actuals = _filter_to_id_range(prior_actuals, predictions)
        candidate_predictions = _filter_to_id_range(self._predictions.read(), actuals)
        return salted_join(
            actuals, candidate_predictions, join_keys, "inner"
        ).unionByName(salted_join(candidate_actuals, predictions, join_keys, "inner"))


def stream_match_actuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
    within_hours: int = 24,
    lateness: str | None = None,
) -> DataFrame:
    """Join each distinct actual to its prediction and store the pairs reported within ``within_hours``.

    Matching uses event time only, so either side may arrive first and with any delay. If the delay has a known
    bound, pass it as ``lateness`` to use a watermarked stream-stream join that stores neither input.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_pairs"
    predictions = stream_table(spark, data_dir, "predictions", files_per_trigger)
    actuals = stream_table(spark, data_dir, "trip_actuals", files_per_trigger)
    predictions = predictions.select(
        "prediction_id", "model_version", SAVED_AT_COL, PREDICTED_COL
    )
    actuals = actuals.filter(F.col(ACTUAL_COL).isNotNull())
    if lateness is not None:
        pairs = _join_with_watermarks(predictions, actuals, within_hours, lateness)
        sink_path = f"{job_dir}/watermarked/pairs"
        run_stream(
            pairs.writeStream.format("parquet").option("path", sink_path),
            f"{job_dir}/watermarked",
            interval,
        )
        return read_dataset(spark, sink_path, _MATCHED_PAIRS_SCHEMA)

    incremental_join = IncrementalActualsJoin(predictions, actuals, job_dir)
    pairs_dataset = DeliveryDataset(spark, f"{job_dir}/pairs", _MATCHED_PAIRS_SCHEMA)

    def write_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        matched_df = incremental_join.new_pairs(micro_batch_df, micro_batch_id).filter(
            _is_within_hours(within_hours, SAVED_AT_COL, "reported_at")
        )
        pairs_dataset.write(
            matched_df.withColumn("error", prediction_error()), micro_batch_id
        )

    run_micro_batches(incremental_join.stream, write_micro_batch, job_dir, interval)
    return pairs_dataset.read()


def _filter_to_id_range(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    min_id, max_id = incoming_df.agg(
        F.min("prediction_id"), F.max("prediction_id")
    ).first()
    return stored_df.filter(F.col("prediction_id").between(min_id, max_id))


def _join_with_watermarks(
    predictions: DataFrame, actuals: DataFrame, within_hours: int, lateness: str
) -> DataFrame:
    return (
        with_event_time(actuals, "reported_at", lateness, "report_time")
        .dropDuplicatesWithinWatermark(list(REPORT_COLUMNS))
        .join(
            with_event_time(predictions, SAVED_AT_COL, lateness, "prediction_time"),
            "prediction_id",
        )
        .filter(_is_within_hours(within_hours, "prediction_time", "report_time"))
        .withColumn("error", prediction_error())
        .select(*StructType.fromDDL(_MATCHED_PAIRS_SCHEMA).names)
    )


def _is_within_hours(hours: int, start_col: str, time_col: str) -> Column:
    return F.col(time_col).between(
        F.col(start_col), F.col(start_col) + F.expr(f"INTERVAL {int(hours)} HOURS")
    )
