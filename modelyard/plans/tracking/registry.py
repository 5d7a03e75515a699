"""Query and update the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.ml.model_registry import ModelRegistry, build_rmse_tags
from modelyard.operators.predictions import VERSION_KEY
from modelyard.operators.profiling import fingerprint
from modelyard.operators.registry import (
    alias_events,
    created_versions,
    current_versions,
    registered_models,
    summarize_aliases,
    with_training_run,
)
from modelyard.operators.reshape import split_by_time
from modelyard.operators.runs import best_runs
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.deliveries import DeliveryDataset
from modelyard.sources.files import write_and_reload, read_dataset, write_dataset
from modelyard.sources.tables import read_table

_ALIAS_EVENT_SCHEMA = """
    model_name string, alias_name string, model_version int, set_at timestamp_ntz, event_id bigint
"""


class AliasTable:
    """A persistent table of model aliases, updated from registry events regardless of their order or batching."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._current = f"{path}/current"
        self._seen = DeliveryDataset(spark, f"{path}/events", _ALIAS_EVENT_SCHEMA)

    def apply(self, events: DataFrame) -> None:
        """Append new alias events to the event log, then rebuild the alias table from the full log.

        The rebuild also recovers from an earlier call that was interrupted after the append.
        """
        new_events = (
            alias_events(events)
            .distinct()
            .join(self._seen.read(), "event_id", "left_anti")
        )
        self._seen.write(new_events, self._seen.next_number())
        write_dataset(summarize_aliases(self._seen.read()), self._current)

    def read(self) -> DataFrame:
        """Return each alias with its version, last update time and update count."""
        return read_dataset(
            self._spark, self._current, f"{_ALIAS_EVENT_SCHEMA}, times_set bigint"
        ).drop("event_id")


def registry_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered models with the version each stage resolves to, showing which versions are served."""
    return registered_models(read_table(spark, data_dir, "registry_events"))


def registry_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every model version with its stage, whether it is the latest, and its training run."""
    versions = current_versions(read_table(spark, data_dir, "registry_events"))
    return with_training_run(versions, read_table(spark, data_dir, "experiment_runs"))


def registry_alias_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, portions: int = 3
) -> DataFrame:
    """Upsert registry events into the alias table in time-based batches, and resolve each alias to its run."""
    events = read_table(spark, data_dir, "registry_events")
    table = AliasTable(spark, f"{resolve_output_dir(spark, output_dir)}/aliases")
    for event_batch in split_by_time(events, "event_time", portions):
        table.apply(event_batch)
    aliases = table.read()
    return aliases.join(created_versions(events), list(VERSION_KEY), "left").select(
        *aliases.columns, "run_id"
    )


def model_register_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each experiment's best run in a copy of the registry, and promote it to Production.

    Superseded versions are archived. A fingerprint of the best runs serves as the idempotency key, so
    rerunning the job registers nothing until those runs change.
    """
    output_root = resolve_output_dir(spark, output_dir)
    registry = ModelRegistry(
        spark, f"{output_root}/registry", read_table(spark, data_dir, "registry_events")
    )
    top_runs = best_runs(read_table(spark, data_dir, "experiment_runs"))
    candidates = checkpoint(top_runs.withColumnRenamed("experiment", "model_name"))
    registered = registry.register_all(
        candidates.withColumn("tags", build_rmse_tags(F.col("rmse"))),
        f"promotion-{fingerprint(candidates)}",
        stage="Production",
        archive_existing=True,
    )
    new_versions = registered.select(*VERSION_KEY).join(
        candidates.drop("run_id"), "model_name"
    )
    is_new = F.col("rmse").isNotNull().alias("is_new")
    versions = registry.versions().join(new_versions, list(VERSION_KEY), "left")
    return write_and_reload(
        versions.select(*VERSION_KEY, "run_id", "stage", is_new, "rmse"),
        f"{output_root}/current_versions",
    )
