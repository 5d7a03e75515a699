"""Roll out a newly trained model to replace the current batch scoring model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import next_month
from modelyard.functions.trips import MODEL_INPUT_COLUMNS, has_model_inputs
from modelyard.ml.deployment import Deployment, find_latest_model_dir
from modelyard.ml.duration import MODEL_NAME, TrainingSet, rmse_of
from modelyard.ml.model_registry import ModelRegistry
from modelyard.ml.run_log import run_id_for
from modelyard.ml.serving import package_deployed_export
from modelyard.operators.joins import LookupTable
from modelyard.operators.ordering import with_row_numbers
from modelyard.operators.predictions import PREDICTED_COL
from modelyard.operators.profiling import fingerprint
from modelyard.operators.trips import (
    TRAIN_MONTH,
    filter_by_month,
    select_modeling_trips,
)
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.files import (
    read_dataset,
    rebalance_for_write,
    replace_partitions,
)
from modelyard.sources.schemas import BATCH_INPUTS_SCHEMA
from modelyard.sources.tables import read_table

_SCORED_SCHEMA = f"""
    {BATCH_INPUTS_SCHEMA}, {PREDICTED_COL} double,
    model_name string, model_version string, model_stage string, run_id string, model_rmse double
"""


class DeployedScorer:
    """A batch scorer that depends only on a deployment and an output directory. Its model is pinned at construction."""

    def __init__(self, spark: SparkSession, deployment_dir: str, output_dir: str):
        self.model = Deployment(spark, deployment_dir).model()
        self._spark = spark
        self._scored = f"{output_dir}/scored"
        self._rejected = f"{output_dir}/rejected"

    def stored(self) -> DataFrame:
        """Read all stored predictions with their model metadata."""
        return read_dataset(self._spark, self._scored, _SCORED_SCHEMA)

    def catch_up(self, batch_inputs: DataFrame) -> None:
        """Score the batches not yet stored, atomically per batch. Rows with missing model inputs are quarantined."""
        scored_batches = self.stored().select("batch_id").distinct()
        pending_batches = LookupTable(
            batch_inputs.select("batch_id")
            .distinct()
            .join(scored_batches, "batch_id", "left_anti")
        )
        if pending_batches.row_count:
            trips = checkpoint(
                rebalance_for_write(
                    pending_batches.attach(
                        batch_inputs, ["batch_id"], "left_semi"
                    ).distinct(),
                    "batch_id",
                )
            )
            metadata_columns = {
                **self.model.stamp(),
                "model_rmse": F.lit(self.model.rmse).cast("double"),
            }
            replace_partitions(
                trips.filter(~has_model_inputs()), self._rejected, "batch_id"
            )
            predictions = self.model.score(
                trips.filter(has_model_inputs())
            ).withColumns(metadata_columns)
            replace_partitions(predictions, self._scored, "batch_id")


def duration_model_rollout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_new_batch: str | None = None,
    train_month: str = TRAIN_MONTH,
    rounds: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Score the early batches with the old model, then train and deploy a new model to score the remaining ones.

    The old model scores the batches before ``first_new_batch`` (the first half by default). Returns all stored
    predictions. Stored predictions are immutable, and a retry resumes from the interrupted step.
    """
    rollout_dir = f"{resolve_output_dir(spark, output_dir)}/rollout"
    batch_inputs = read_table(spark, data_dir, "batch_inputs")
    deployment = Deployment(spark, f"{rollout_dir}/deployment")
    if deployment.current() is None:
        package_deployed_export(spark, data_dir, f"{rollout_dir}/exported_model")
        deployment.deploy(f"{rollout_dir}/exported_model")
    pre_rollout_inputs = batch_inputs.filter(
        F.col("batch_id") < F.lit(first_new_batch or _middle_batch(batch_inputs))
    )
    DeployedScorer(spark, deployment.path, rollout_dir).catch_up(pre_rollout_inputs)

    registry = ModelRegistry(
        spark, f"{rollout_dir}/registry", read_table(spark, data_dir, "registry_events")
    )
    hyperparams = {
        "rounds": rounds,
        "max_depth": max_depth,
        "learning_rate": learning_rate,
    }
    run_id = _train_and_register(
        select_modeling_trips(read_table(spark, data_dir, "trips")),
        train_month,
        hyperparams,
        registry,
    )
    deployment.deploy(find_latest_model_dir(spark, registry.models_of(MODEL_NAME)))

    new_scorer = DeployedScorer(spark, deployment.path, rollout_dir)
    new_scorer.catch_up(batch_inputs)
    lineage_columns = (
        (F.col("run_id") == run_id).alias("after_rollout"),
        "model_version",
        "model_rmse",
    )
    return new_scorer.stored().select(
        "row_id", "batch_id", *MODEL_INPUT_COLUMNS, *lineage_columns, PREDICTED_COL
    )


def _middle_batch(batch_inputs: DataFrame) -> str | None:
    """Return the first batch id in the second half of the batches. For an odd count, this is the median batch."""
    numbered_batches = with_row_numbers(
        batch_inputs.select("batch_id").distinct(), [], ["batch_id"], "place", "batches"
    )
    return (
        numbered_batches.filter(2 * F.col("place") > F.col("batches"))
        .agg(F.min("batch_id"))
        .first()[0]
    )


def _train_and_register(
    trips: DataFrame, month: str, hyperparams: dict, registry: ModelRegistry
) -> str:
    """Train and register a model on one month of trips, unless the run is already registered. Return the run id."""
    train = filter_by_month(trips, month)
    validation = filter_by_month(trips, next_month(month))
    run_id = run_id_for(
        "rollout", month, fingerprint(train), fingerprint(validation), hyperparams
    )
    if registry.version_of_run(run_id) is None:
        model = TrainingSet.by_route(train).fit_boosted(**hyperparams)
        rmse = rmse_of(model.transform(validation))
        input_example = train.select(*MODEL_INPUT_COLUMNS)
        registry.register(
            MODEL_NAME,
            model,
            run_id,
            input_example,
            rmse,
            stage="Production",
            archive_existing=True,
        )
    return run_id
