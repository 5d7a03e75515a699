"""Save and reload training artifacts by run ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import next_month, utc_now
from modelyard.ml.duration import MODEL_NAME, TrainingSet, rmse_of
from modelyard.ml.learners import with_prediction
from modelyard.ml.run_log import Run, RunLog, run_id_for
from modelyard.operators.profiling import content_checksum
from modelyard.operators.trips import filter_by_month, select_modeling_trips
from modelyard.session import checkpoint, resolve_output_dir, run_concurrently
from modelyard.sources.files import read_dataset
from modelyard.sources.tables import read_table, create_small_dataframe

_PREDICTIONS_SCHEMA = """
    pu_location_id bigint, do_location_id bigint, trip_distance double, duration double, prediction double
"""
_REPORT_SCHEMA = """
    train_month string, run_id string, artifacts array<string>, prediction_rows bigint, mean_duration double,
    logged_rmse double, artifact_rmse double, reloaded_rmse double, baseline_rmse double
"""


def run_artifacts_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> DataFrame:
    """Train and log a model for each month whose next month has data, then verify the artifacts by run ID.

    Each run saves its model, preprocessor and predictions for the next month. Run IDs are derived from the
    data and hyperparameters, so a rerun trains only new or changed months.
    """
    trips = select_modeling_trips(read_table(spark, data_dir, "trips"))
    run_log = RunLog(spark, f"{resolve_output_dir(spark, output_dir)}/run_log")
    run_log.import_runs(read_table(spark, data_dir, "experiment_runs"))
    params = {"rounds": rounds, "max_depth": max_depth, "learning_rate": learning_rate}
    checksums = dict(
        trips.groupBy("file_month").agg(content_checksum(trips.columns)).collect()
    )
    run_ids = {
        month: run_id_for(
            "monthly", checksums[month], checksums[next_month(month)], params
        )
        for month in sorted(checksums)
        if next_month(month) in checksums
    }

    def read_logged_metrics() -> dict[str, dict]:
        matching_runs = run_log.read().filter(
            F.col("run_id").isin(list(run_ids.values()))
        )
        return dict(matching_runs.select("run_id", "metrics").collect())

    def train_and_log(month: str) -> None:
        started_at = utc_now()
        validation = filter_by_month(trips, next_month(month))
        training_set = TrainingSet.by_route(filter_by_month(trips, month))
        model = training_set.fit_boosted(**params)
        scored = checkpoint(with_prediction(validation, model, "prediction"))
        metrics = {
            "rmse": rmse_of(scored),
            "baseline_rmse": training_set.baseline_rmse(scored),
        }
        artifact_tags = run_log.save_artifacts(
            run_ids[month], model, predictions=scored
        )
        tags = {"model_family": "boosted_trees", "train_month": month, **artifact_tags}
        run_log.log(
            [
                Run(
                    run_ids[month],
                    MODEL_NAME,
                    f"monthly_{month}",
                    started_at,
                    params,
                    metrics,
                    tags,
                )
            ]
        )

    existing_runs = read_logged_metrics()
    run_concurrently(
        spark,
        train_and_log,
        [month for month, run_id in run_ids.items() if run_id not in existing_runs],
    )
    metrics = read_logged_metrics()

    def verify_artifacts(month: str) -> tuple:
        run_id = run_ids[month]
        paths = run_log.artifacts(run_id)
        saved_predictions = read_dataset(
            spark, paths["predictions"], _PREDICTIONS_SCHEMA, "csv"
        )
        rescored = run_log.load_model(run_id).transform(
            filter_by_month(trips, next_month(month))
        )
        rmses = (
            metrics[run_id]["rmse"],
            rmse_of(saved_predictions),
            rmse_of(rescored),
            metrics[run_id]["baseline_rmse"],
        )
        return (
            month,
            run_id,
            list(paths),
            *saved_predictions.agg(F.count("*"), F.avg("duration")).first(),
            *rmses,
        )

    return create_small_dataframe(
        spark, run_concurrently(spark, verify_artifacts, run_ids), _REPORT_SCHEMA
    )
