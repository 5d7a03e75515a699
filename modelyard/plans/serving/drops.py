"""Write, discover and score batch file drops: one file or directory of unscored trips per batch."""

from __future__ import annotations

import re
from collections.abc import Sequence
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.trips import ZONE_COLUMNS, has_model_inputs
from modelyard.ml.serving import load_serving_model
from modelyard.operators.predictions import duration_statistics, get_latest_batch_id
from modelyard.operators.saved_models import TripScorer
from modelyard.plans.serving.prediction_store import PredictionStore
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.files import (
    find_latest_file,
    write_and_reload,
    read_dataset,
    rebalance_for_write,
    replace_partitions,
)
from modelyard.sources.filesystem import escape_glob, exists, glob_paths
from modelyard.sources.schemas import BATCH_INPUTS_SCHEMA
from modelyard.sources.tables import read_table, create_small_dataframe

BATCH_FILE_PREFIX = "taxi_batch_"

# The batch id is in the name of either the file or its parent directory.
_BATCH_ID_PATTERN = rf".*{BATCH_FILE_PREFIX}(\d{{8}}_\d{{6}})(?:\.parquet)?(?:/[^/]*)?$"
_INDEX_SCHEMA = "batch_id string, modified_at timestamp_ntz"


def batch_drop_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pending trips as one Parquet partition per batch, and return summary statistics for each batch.

    Rewriting a batch overwrites only its own partition. The summary is saved alongside the batches as an index.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/batch_drops"
    trips = read_table(spark, data_dir, "batch_inputs").distinct()
    partition_name = F.concat(F.lit(BATCH_FILE_PREFIX), "batch_id")
    replace_partitions(
        rebalance_for_write(trips, "batch_id").withColumn("drop_name", partition_name),
        path,
        "drop_name",
    )
    stored_trips = read_dataset(spark, path, f"{BATCH_INPUTS_SCHEMA}, drop_name string")
    pickup, dropoff = map(F.col, ZONE_COLUMNS)
    batch_stats = stored_trips.groupBy("batch_id", "drop_name").agg(
        F.count("*").alias("trip_count"),
        F.avg("trip_distance").alias("avg_distance"),
        F.count_if(pickup == dropoff).alias("same_zone_trips"),
        F.max("modified_at").alias("modified_at"),
    )
    batch_index = checkpoint(write_and_reload(batch_stats, f"{path}_index"))
    return batch_index.withColumn(
        "is_newest",
        F.col("batch_id") == F.lit(get_latest_batch_id(batch_index, "modified_at")),
    )


def batch_drop_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drops_dir: str | None = None,
    paths: Sequence[str] = (),
    registry_dir: str | None = None,
) -> DataFrame:
    """Score the latest batch in ``drops_dir`` and any batches in ``paths``, and summarise the stored predictions.

    If neither is given, ``batch_drop_files`` writes the pending trips and all batches are scored, starting with
    the latest. Rescoring a batch does not duplicate its predictions.
    """
    output_root = resolve_output_dir(spark, output_dir)
    if drops_dir is None and not paths:
        batch_drop_files(spark, data_dir, output_root)
        paths = list_batch_paths(spark, drops_dir := f"{output_root}/batch_drops")
    if missing_paths := [path for path in paths if not exists(spark, path)]:
        raise FileNotFoundError(f"There is no drop at {', '.join(missing_paths)}.")
    latest_batch = {
        parse_batch_id(path): path
        for path in ([find_latest_batch_path(spark, drops_dir)] if drops_dir else [])
    }
    other_batches = {
        parse_batch_id(path): path
        for path in paths
        if parse_batch_id(path) not in latest_batch
    }

    model = load_serving_model(spark, data_dir, registry_dir)
    store = PredictionStore(spark, f"{output_root}/drop_predictions")
    reports = [
        _score_batches(
            batch_paths, selection_method, model, store, f"{output_root}/rejected_trips"
        )
        for selection_method, batch_paths in {
            "newest": latest_batch,
            "path": other_batches,
        }.items()
        if batch_paths
    ]
    return reports[0] if len(reports) == 1 else reports[0].union(reports[1])


def parse_batch_id(path: str) -> str:
    """Extract the batch id from a batch file or directory path."""
    if not (match := re.match(_BATCH_ID_PATTERN, path)):
        raise ValueError(
            f"A drop is named {BATCH_FILE_PREFIX}<yyyyMMdd_HHmmss>, which {path} isn't."
        )
    return match[1]


def input_file_batch_id() -> Column:
    """Return a column with the batch id extracted from each row's source file path."""
    return F.regexp_extract("_metadata.file_path", _BATCH_ID_PATTERN, 1)


def deduplicate_by_row_id(trips: DataFrame) -> DataFrame:
    """Deduplicate identical rows that have a ``row_id``. Rows without one may be distinct trips, so all are kept."""
    has_id = F.col("row_id").isNotNull()
    return trips.filter(has_id).distinct().union(trips.filter(~has_id))


def list_batch_paths(spark: SparkSession, directory: str) -> list[str]:
    """List the batch paths in a directory, ordered by name."""
    return [
        path
        for path in glob_paths(spark, directory, "[^._]*")
        if re.match(_BATCH_ID_PATTERN, basename(path))
    ]


def find_latest_batch_path(spark: SparkSession, directory: str) -> str:
    """Return the last modified batch path, using the index if it covers all batches, else file modification times."""
    batch_paths = {
        parse_batch_id(path): path for path in list_batch_paths(spark, directory)
    }
    if not batch_paths:
        raise FileNotFoundError(f"There are no drops in {directory}.")
    batch_index = read_dataset(
        spark, f"{directory.rstrip('/')}_index", _INDEX_SCHEMA
    ).filter(F.col("batch_id").isin(list(batch_paths)))
    if batch_index.count() == len(batch_paths):
        return batch_paths[get_latest_batch_id(batch_index, "modified_at")]
    return batch_paths[
        parse_batch_id(find_latest_file(spark, list(batch_paths.values())))
    ]


def _score_batches(
    batch_paths: dict[str, str],
    selection_method: str,
    model: TripScorer,
    store: PredictionStore,
    rejected_path: str,
) -> DataFrame:
    spark = store.spark
    raw_trips = spark.read.schema(BATCH_INPUTS_SCHEMA).parquet(
        *map(escape_glob, batch_paths.values())
    )
    trips = checkpoint(
        deduplicate_by_row_id(raw_trips.withColumn("batch_id", input_file_batch_id()))
    )
    replace_partitions(
        rebalance_for_write(trips.filter(~has_model_inputs()), "batch_id"),
        rejected_path,
        "batch_id",
    )
    store.save(trips.filter(has_model_inputs()), list(batch_paths), model)

    rejected_count = F.count_if(~has_model_inputs()).alias("rejected")
    input_counts = trips.groupBy("batch_id").agg(
        F.count("*").alias("trips_read"), rejected_count
    )
    prediction_stats = (
        store.read(list(batch_paths))
        .groupBy("batch_id")
        .agg(F.count("*").alias("records_saved"), *duration_statistics())
    )
    count_columns = ["trips_read", "rejected", "records_saved"]
    batches = create_small_dataframe(spark, zip(batch_paths), "batch_id string")
    report = (
        batches.join(input_counts, "batch_id", "left")
        .join(prediction_stats, "batch_id", "left")
        .fillna(0, count_columns)
    )
    return checkpoint(
        report.withColumns(model.stamp()).select(
            F.concat(F.lit(BATCH_FILE_PREFIX), "batch_id").alias("drop_name"),
            F.lit(selection_method).alias("picked_by"),
            *count_columns,
            "model_name",
            "model_version",
            "avg_duration",
            "min_duration",
            "max_duration",
        )
    )
