"""Score pending trip batches and write the results to the prediction store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.trips import has_model_inputs, route_key
from modelyard.ml.serving import load_serving_model
from modelyard.operators.joins import LookupTable
from modelyard.operators.predictions import (
    duration_statistics,
    get_latest_batch_id,
    filter_by_batch,
)
from modelyard.operators.profiling import content_checksum
from modelyard.plans.serving.prediction_store import PredictionStore
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.files import (
    FILE_LISTING_SCHEMA,
    list_files,
    read_dataset,
    rebalance_for_write,
    replace_partitions,
)
from modelyard.sources.filesystem import escape_glob
from modelyard.sources.tables import read_table, create_small_dataframe

_FINISHED_SCHEMA = "batch_id string, checksum string"
_SUMMARY_SCHEMA = """
    batch_id string, trips_read bigint, rejected bigint, records_saved bigint,
    model_name string, model_version string, model_rmse double,
    avg_duration double, min_duration double, max_duration double, std_duration double,
    total_predictions bigint, unique_batches bigint
"""


def batch_scoring_flow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score one batch (the latest by default), save it to a copy of the prediction store, and return a summary.

    Rows with missing model inputs are quarantined. Retries overwrite the batch and keep its prediction ids.
    """
    output_root = resolve_output_dir(spark, output_dir)
    model = load_serving_model(spark, data_dir, registry_dir)
    batch_inputs = read_table(spark, data_dir, "batch_inputs")
    batch_id = batch_id or get_latest_batch_id(batch_inputs, "modified_at")
    batch = checkpoint(filter_by_batch(batch_inputs, batch_id).distinct())
    trips_read = batch.count()
    if trips_read == 0:
        raise LookupError(f"There are no trips to score in batch {batch_id}.")

    replace_partitions(
        batch.filter(~has_model_inputs()), f"{output_root}/rejected_trips", "batch_id"
    )
    store = PredictionStore(
        spark,
        f"{output_root}/prediction_store",
        read_table(spark, data_dir, "predictions"),
    )
    store.save(batch.filter(has_model_inputs()), [batch_id], model)

    saved_count, *statistics = (
        store.read([batch_id]).agg(F.count("*"), *duration_statistics()).first()
    )
    counts = (trips_read, trips_read - saved_count, saved_count)
    row = (
        batch_id,
        *counts,
        model.model_name,
        model.model_version,
        model.rmse,
        *statistics,
        *store.totals(),
    )
    summary = create_small_dataframe(spark, [row], _SUMMARY_SCHEMA)
    replace_partitions(summary, f"{output_root}/batch_summaries", "batch_id", "json")
    return summary


def batch_scoring_backlog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Incrementally score all new batches and batches with new rows in one pass, and return all stored predictions.

    Only batches with rows in unprocessed files are checked, and only those whose row id checksum has changed are
    scored. Files and checksums are recorded after the rows are written, and rewriting a batch overwrites its
    partition. A restart therefore reprocesses only unfinished batches, and a run with no new data writes nothing.
    """
    output_root = resolve_output_dir(spark, output_dir)
    model = load_serving_model(spark, data_dir, registry_dir)
    batch_inputs = read_table(spark, data_dir, "batch_inputs")

    def score_trips(trips: DataFrame) -> DataFrame:
        valid_trips = (
            trips.filter(has_model_inputs())
            .drop("modified_at")
            .withColumn("route", route_key())
        )
        return model.score(valid_trips).withColumns(model.stamp())

    processed_files = read_dataset(
        spark, f"{output_root}/finished_files", FILE_LISTING_SCHEMA
    )
    new_files = checkpoint(
        list_files(spark, f"{data_dir}/batch_inputs.parquet").join(
            processed_files, processed_files.columns, "left_anti"
        )
    )
    if paths := [escape_glob(file.path) for file in new_files.select("path").collect()]:
        affected_batches = LookupTable(
            spark.read.schema(batch_inputs.schema)
            .parquet(*paths)
            .select("batch_id")
            .distinct()
        )
        # The range predicate is pushed down to the scan, which skips the row groups of older batches.
        min_batch_id, max_batch_id = affected_batches.table.agg(
            F.min("batch_id"), F.max("batch_id")
        ).first()
        recent_inputs = batch_inputs.filter(
            F.col("batch_id").between(min_batch_id, max_batch_id)
        )
        trips = checkpoint(
            affected_batches.attach(recent_inputs, ["batch_id"], "left_semi")
            .select(*batch_inputs.columns)
            .distinct()
        )
        checksums = trips.groupBy("batch_id").agg(
            content_checksum(["row_id"]).alias("checksum")
        )
        processed_batches = read_dataset(
            spark, f"{output_root}/finished_batches", _FINISHED_SCHEMA
        )
        pending_batches = LookupTable(
            checksums.join(processed_batches, checksums.columns, "left_anti")
        )
        if pending_batches.row_count:
            pending_trips = rebalance_for_write(
                pending_batches.attach(trips, ["batch_id"], "left_semi"), "batch_id"
            )
            replace_partitions(
                score_trips(pending_trips), f"{output_root}/scored_trips", "batch_id"
            )
            replace_partitions(
                pending_trips.filter(~has_model_inputs()),
                f"{output_root}/rejected_trips",
                "batch_id",
            )
            pending_batches.table.write.parquet(
                f"{output_root}/finished_batches", mode="append"
            )
        new_files.write.parquet(f"{output_root}/finished_files", mode="append")
    return read_dataset(
        spark, f"{output_root}/scored_trips", score_trips(batch_inputs).schema
    )
