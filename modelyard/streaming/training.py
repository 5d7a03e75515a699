"""Incremental training of the linear duration model as actual durations arrive.

The model state is stored as per-route moments. New labels are merged in and superseded labels are
subtracted, so every version equals a full refit on the latest labels while only processing new rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.trips import (
    MAX_DISTANCE,
    MAX_DURATION,
    MIN_DURATION,
    MODEL_INPUT_COLUMNS,
)
from modelyard.ml.learners import with_prediction
from modelyard.ml.route_regression import (
    MOMENTS_SCHEMA,
    merge_moments,
    compute_route_moments,
    fit_from_moments,
    negate_moments,
)
from modelyard.operators.actuals import ACTUAL_COL, REPORT_COLUMNS, get_latest_actuals
from modelyard.operators.metrics import regression_metric_exprs
from modelyard.operators.predictions import PREDICTED_COL
from modelyard.operators.reshape import split_by_time
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.deliveries import DELIVERY_COL, DeliveryDataset
from modelyard.sources.files import save_model
from modelyard.sources.schemas import TRIP_ACTUALS_SCHEMA
from modelyard.sources.tables import create_small_dataframe, stream_table
from modelyard.streaming.actuals import IncrementalActualsJoin
from modelyard.streaming.runner import run_micro_batches

# Least squares is sensitive to outliers, so out-of-range durations and distances are excluded from training by default.
VALID_LABEL_CONDITION = f"{ACTUAL_COL} BETWEEN {MIN_DURATION} AND {MAX_DURATION} AND trip_distance > 0 AND trip_distance <= {MAX_DISTANCE}"

_TRIP_COLUMNS = (*MODEL_INPUT_COLUMNS, PREDICTED_COL)
_LABELS_SCHEMA = f"""
    {TRIP_ACTUALS_SCHEMA}, pu_location_id bigint, do_location_id bigint, trip_distance double,
    predicted_duration_minutes double
"""
_VERSIONS_SCHEMA = """
    model_version int, reported_until timestamp_ntz, new_labels bigint, rejected_labels bigint,
    training_rows bigint, served_rmse double, previous_rmse double, fitted_rmse double
"""


class IncrementalTrainer:
    """Manages the labels, route moments and saved versions of an incrementally trained model."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        label_filter: str | None = VALID_LABEL_CONDITION,
    ):
        self.spark = spark
        self.folder = base_dir
        self._is_learned = F.coalesce(F.expr(label_filter or "true"), F.lit(False))
        self._labels = DeliveryDataset(spark, f"{base_dir}/labels", _LABELS_SCHEMA)
        self._moments = DeliveryDataset(spark, f"{base_dir}/moments", MOMENTS_SCHEMA)
        self._versions = DeliveryDataset(
            spark, f"{base_dir}/versions", _VERSIONS_SCHEMA
        )

    def versions(self) -> DataFrame:
        """Return one row per saved model version."""
        return self._versions.read()

    def load(self, version: int) -> PipelineModel:
        """Load a saved model version, which adds a ``prediction`` column to raw trips."""
        return PipelineModel.load(self._path_of(version))

    def learn(self, labeled_df: DataFrame) -> None:
        """Train on actuals joined to their trips, and save a new version if any label changed.

        The changed labels are written last to make retries idempotent. Before that write, a retry reuses the
        step number and overwrites the same partitions. After it, a retry finds no changes and is a no-op.
        """
        stored_df = self._labels.read()
        incoming_df = labeled_df.select(*stored_df.columns)
        incoming_ids_df = incoming_df.select("prediction_id").distinct()
        previous_df = checkpoint(
            get_latest_actuals(
                stored_df.join(incoming_ids_df, "prediction_id", "left_semi"),
                _TRIP_COLUMNS,
            )
        )
        latest_df = get_latest_actuals(
            previous_df.unionByName(incoming_df), _TRIP_COLUMNS
        )
        changed_df = checkpoint(
            latest_df.join(previous_df, list(REPORT_COLUMNS), "left_anti")
        )
        if changed_df.isEmpty():
            return
        step = self._labels.next_number()
        valid_df = changed_df.filter(self._is_learned)
        superseded_df = previous_df.join(
            changed_df, "prediction_id", "left_semi"
        ).filter(self._is_learned)
        deltas_df = compute_route_moments(valid_df, ACTUAL_COL).unionByName(
            negate_moments(compute_route_moments(superseded_df, ACTUAL_COL))
        )
        self._moments.write(
            merge_moments(self._moments.read(step - 1), deltas_df), step
        )
        self._save_version(changed_df, step)
        self._labels.write(changed_df, step)

    def _save_version(self, changed_df: DataFrame, step: int) -> None:
        moments_df = self._moments.read(step)
        training_rows = moments_df.agg(F.sum("trips")).first()[0]
        if not training_rows:
            return
        version = (
            self._versions.numbered().filter(F.col(DELIVERY_COL) < step).count() + 1
        )
        model = fit_from_moments(moments_df)
        save_model(self.spark, model, self._path_of(version))
        scored_df = with_prediction(changed_df, model, "fitted").withColumnRenamed(
            PREDICTED_COL, "served"
        )
        if version > 1:
            scored_df = with_prediction(scored_df, self.load(version - 1), "previous")
        rmse_exprs = (
            regression_metric_exprs(F.col(ACTUAL_COL), F.col(name))["rmse"].alias(
                f"{name}_rmse"
            )
            for name in {"served", "previous", "fitted"} & set(scored_df.columns)
        )
        count_exprs = F.count("*").alias("new_labels"), F.count_if(
            ~self._is_learned
        ).alias("rejected_labels")
        metrics_df = scored_df.agg(
            F.max("reported_at").alias("reported_until"), *count_exprs, *rmse_exprs
        )
        version_record = {
            "model_version": version,
            "training_rows": training_rows,
            **metrics_df.first().asDict(),
        }
        self._versions.write(
            create_small_dataframe(self.spark, [version_record], _VERSIONS_SCHEMA), step
        )

    def _path_of(self, version: int) -> str:
        return f"{self.folder}/models/v{version}"


def stream_incremental_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
    versions_per_delivery: int = 3,
    label_filter: str | None = VALID_LABEL_CONDITION,
) -> DataFrame:
    """Incrementally train the linear duration model on streaming actuals, saving a version at each step.

    Each micro-batch is processed in time order, in up to ``versions_per_delivery`` steps. Returns one row
    per version with three RMSEs over all of its new labels: for the served predictions, for the previous
    version (not trained on those labels), and for the version itself. Labels that fail the SQL condition
    ``label_filter`` are evaluated and counted as ``rejected_labels``, but excluded from training.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_training"
    predictions_df = stream_table(spark, data_dir, "predictions", files_per_trigger)
    actuals_df = stream_table(
        spark, data_dir, "trip_actuals", files_per_trigger
    ).dropna(subset=ACTUAL_COL)
    actuals_join = IncrementalActualsJoin(
        predictions_df.select("prediction_id", *_TRIP_COLUMNS), actuals_df, job_dir
    )
    trainer = IncrementalTrainer(spark, job_dir, label_filter)

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        labeled_df = checkpoint(actuals_join.new_pairs(batch_df, batch_id))
        for chunk_df in split_by_time(labeled_df, "reported_at", versions_per_delivery):
            trainer.learn(chunk_df)

    run_micro_batches(actuals_join.stream, train_on_batch, job_dir, interval)
    return trainer.versions()
