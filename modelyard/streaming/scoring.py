"""Streaming inference on incoming trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.trips import has_model_inputs
from modelyard.ml.serving import load_serving_model
from modelyard.operators.predictions import PREDICTED_COL, duration_statistics
from modelyard.session import resolve_output_dir
from modelyard.sources.deliveries import DeliveryDataset
from modelyard.sources.schemas import BATCH_INPUTS_SCHEMA
from modelyard.sources.tables import stream_table
from modelyard.streaming.runner import run_micro_batches, deduplicate_stream

_SCORED_SCHEMA = f"""
    {BATCH_INPUTS_SCHEMA}, predicted_duration_minutes double,
    model_name string, model_version string, model_stage string, run_id string
"""


def stream_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
    registry_dir: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Score incoming trips, write the results exactly once, and summarise each batch from the stored results.

    Rows are deduplicated by ID, and those missing a model input are written to a separate rejected dataset.
    The serving model is reloaded for each micro-batch, so a running stream picks up model promotions.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/stream_scoring"
    scored_dataset = DeliveryDataset(spark, f"{job_dir}/scored", _SCORED_SCHEMA)
    rejected_dataset = DeliveryDataset(
        spark, f"{job_dir}/rejected", BATCH_INPUTS_SCHEMA
    )

    def score_micro_batch(trips: DataFrame, micro_batch_id: int) -> None:
        model = load_serving_model(spark, data_dir, registry_dir)
        scored_dataset.write(
            model.score(trips.filter(has_model_inputs())).withColumns(model.stamp()),
            micro_batch_id,
        )
        rejected_dataset.write(trips.filter(~has_model_inputs()), micro_batch_id)

    inputs_df = stream_table(spark, data_dir, "batch_inputs", files_per_trigger)
    run_micro_batches(
        deduplicate_stream(inputs_df, "row_id", "modified_at", lateness),
        score_micro_batch,
        job_dir,
        interval,
    )
    return (
        scored_dataset.read()
        .unionByName(rejected_dataset.read(), allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.count(PREDICTED_COL).alias("records_saved"),
            F.count_if(F.col(PREDICTED_COL).isNull()).alias("rejected"),
            *duration_statistics(),
        )
    )
