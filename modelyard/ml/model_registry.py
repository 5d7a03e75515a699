"""Model registry: a log of version, stage, alias, tag and description events, plus a directory per saved version.

::

    <path>/events/                                   the event log: Parquet, one partition per change
    <path>/models/<name>/v<version>_<yyyyMMdd_HHmmss>/
        model/      preprocessing, vocabulary and model, as one Spark ML pipeline
        example/    sample input rows
        metadata/   a JSON document; written last, so it marks the directory as complete

Each change is appended atomically under a change ID. Reusing an ID is a no-op, so registration is
idempotent across job retries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from datetime import timedelta
from posixpath import dirname
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import (
    PYTHON_TIMESTAMP_FORMAT,
    timestamp_ntz_literal,
    utc_now,
)
from modelyard.operators.ordering import with_row_numbers
from modelyard.operators.predictions import VERSION_KEY
from modelyard.operators.registry import (
    STAGES,
    created_versions,
    current_aliases,
    current_versions,
)
from modelyard.session import checkpoint
from modelyard.sources.deliveries import DeliveryDataset
from modelyard.sources.files import save_model, write_dataset
from modelyard.sources.filesystem import glob_paths
from modelyard.sources.schemas import MODEL_METADATA, REGISTRY_EVENTS
from modelyard.sources.tables import create_small_dataframe

EXAMPLE_ROWS = 50

# Alias of the model version to serve.
CHAMPION = "champion"


def build_rmse_tags(rmse: Column) -> Column:
    """Build a version's tag map with its RMSE formatted to four decimal places."""
    return F.create_map(F.lit("rmse"), F.format_string("%.4f", rmse))


class ModelRegistry:
    """A file-backed model registry. An empty registry is seeded from ``history_df``, if provided."""

    def __init__(
        self, spark: SparkSession, path: str, history_df: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path
        self._log = DeliveryDataset(spark, f"{path}/events", REGISTRY_EVENTS)
        if history_df is not None and not self.events().inputFiles():
            self._log.write(history_df, "history")

    def events(self) -> DataFrame:
        """Return the full event log."""
        return self._log.read()

    def versions(self, name: str | None = None) -> DataFrame:
        """Return the versions of all models, or of the named model, with their current stages."""
        return current_versions(
            self.events() if name is None else self._events_of(name)
        )

    def register_all(
        self,
        candidates_df: DataFrame,
        change_id: str,
        stage: str | None = None,
        archive_existing: bool = False,
        alias: str | None = None,
    ) -> DataFrame:
        """Register each candidate as the next version of its model and return the versions this change created.

        Each candidate must have a unique ``model_name``, a ``run_id`` and ``tags``. The new versions
        are also transitioned to ``stage`` and assigned ``alias``, if provided.
        """
        max_versions_df = (
            self.events()
            .groupBy("model_name")
            .agg(F.max("model_version").alias("model_version"))
        )
        new_versions_df = candidates_df.join(
            max_versions_df, "model_name", "left"
        ).withColumn("model_version", F.coalesce("model_version", F.lit(0)) + 1)
        events = [_build_event("create", run_id=F.col("run_id"), tags=F.col("tags"))]
        if stage is not None:
            events.append(_stage_event(stage, archive_existing))
        if alias is not None:
            events.append(_build_event("alias", alias_name=F.lit(alias)))
        self._append(new_versions_df, events, change_id)
        return created_versions(self._log.read(change_id))

    def register(
        self,
        name: str,
        model: PipelineModel,
        run_id: str,
        example_df: DataFrame,
        rmse: float | None = None,
        tags: Mapping[str, str] | None = None,
        **options,
    ) -> int:
        """Save and register a run's model idempotently; ``options`` are passed to ``register_all``.

        The files are written before the events, so a version never points at a missing model.
        """
        change_id = f"run-{run_id}"
        if not self._log.has(change_id):
            version = (
                self._events_of(name).agg(F.max("model_version")).first()[0] or 0
            ) + 1
            self._save(name, version, model, run_id, example_df, rmse)
            version_tags = {
                **(tags or {}),
                **({} if rmse is None else {"rmse": f"{rmse:.4f}"}),
            }
            schema = "model_name string, run_id string, tags map<string, string>"
            self.register_all(
                create_small_dataframe(
                    self.spark, [(name, run_id, version_tags)], schema
                ),
                change_id,
                **options,
            )
        return self.version_of_run(run_id)

    def version_of_run(self, run_id: str) -> int | None:
        """Return the version that ``register`` assigned to a run, or None if it has not assigned one."""
        if not self._log.has(f"run-{run_id}"):
            return None
        return (
            self.events()
            .filter(F.col("run_id") == run_id)
            .agg(F.max_by("model_version", "event_id"))
            .first()[0]
        )

    def set_stage(
        self,
        name: str,
        version: int,
        stage: str,
        change_id: str,
        archive_existing: bool = False,
    ) -> None:
        """Transition a version to a stage, optionally archiving the other versions in that stage."""
        self._append(
            self._one_version(name, version),
            [_stage_event(stage, archive_existing)],
            change_id,
        )

    def set_alias(self, name: str, version: int, alias: str, change_id: str) -> None:
        """Point an alias at a version."""
        self._append(
            self._one_version(name, version),
            [_build_event("alias", alias_name=F.lit(alias))],
            change_id,
        )

    def annotate(
        self,
        name: str,
        version: int,
        change_id: str,
        description: str | None = None,
        **tags: str,
    ) -> None:
        """Set a version's description or upsert its tags. Other tags are preserved."""
        events = (
            [
                _build_event(
                    "tag",
                    tags=F.map_from_arrays(
                        F.lit(list(tags)), F.lit(list(tags.values()))
                    ),
                )
            ]
            if tags
            else []
        )
        events += (
            [] if description is None else [_description_event(F.lit(description))]
        )
        if events:
            self._append(self._one_version(name, version), events, change_id)

    def crown(self, name: str, version: int, replaced_version: int) -> None:
        """Promote a version to champion and sole Production version. Idempotent per ``replaced_version``."""
        change_id = f"crown-{hashlib.sha256(name.encode()).hexdigest()[:16]}-{replaced_version}-{version}"
        self._append(self._one_version(name, version), _promotion_events(), change_id)

    def roll_back(self, models_df: DataFrame, change_id: str) -> None:
        """Roll each model back from its ``current`` to its ``previous`` version, and tag and describe both."""
        restored_df = models_df.selectExpr(
            "model_name",
            "previous AS model_version",
            "true AS restored",
            "current AS other",
        )
        withdrawn_df = models_df.selectExpr(
            "model_name", "current", "false", "previous"
        ).dropna(subset="current")
        versions_df = checkpoint(restored_df.union(withdrawn_df))
        is_restored = F.col("restored")
        action = F.when(is_restored, "restored").otherwise("withdrawn")
        reason = F.when(is_restored, "Restored from version ").otherwise(
            "Withdrawn for version "
        )
        events = [
            *(F.when(is_restored, event) for event in _promotion_events()),
            _build_event("tag", tags=F.create_map(F.lit("rollback"), action)),
            _description_event(F.concat(reason, F.col("other").cast("string"))),
        ]
        if not versions_df.isEmpty():
            self._append(versions_df, events, change_id)

    def resolve(
        self,
        name: str,
        version: int | None = None,
        alias: str | None = None,
        stage: str | None = None,
    ) -> int:
        """Return the model's highest version that matches the given version number, alias and stage."""
        matches_df = self.versions(name)
        if version is not None:
            matches_df = matches_df.filter(F.col("model_version") == version)
        if stage is not None:
            matches_df = matches_df.filter(F.col("stage") == stage)
        if alias is not None:
            aliases_df = current_aliases(self._events_of(name)).filter(
                F.col("alias_name") == alias
            )
            matches_df = matches_df.join(aliases_df, list(VERSION_KEY), "left_semi")
        resolved_version = matches_df.agg(F.max("model_version")).first()[0]
        if resolved_version is None:
            raise LookupError(
                f"Model {name!r} has no version with {version=}, {alias=} and {stage=}."
            )
        return resolved_version

    def models_of(self, name: str) -> str:
        """Return the parent directory of a model's version directories."""
        return f"{self.path}/models/{quote(name, safe='')}"

    def folder(self, name: str, version: int) -> str:
        """Return the latest fully written directory for a version."""
        success_markers = glob_paths(
            self.spark, self.models_of(name), f"v{version}_*/metadata/_SUCCESS"
        )
        if not success_markers:
            raise LookupError(
                f"Version {version} of model {name!r} has no saved files in {self.path}."
            )
        return dirname(dirname(success_markers[-1]))

    def load(self, name: str, **selector) -> PipelineModel:
        """Load the model version selected by ``resolve``."""
        return PipelineModel.load(
            f"{self.folder(name, self.resolve(name, **selector))}/model"
        )

    def _events_of(self, name: str) -> DataFrame:
        return self.events().filter(F.col("model_name") == name)

    def _one_version(self, name: str, version: int) -> DataFrame:
        row = (name, self.resolve(name, version))
        return create_small_dataframe(
            self.spark, [row], "model_name string, model_version int"
        )

    def _save(
        self,
        name: str,
        version: int,
        model: PipelineModel,
        run_id: str,
        example_df: DataFrame,
        rmse: float | None,
    ) -> None:
        timestamp = utc_now().strftime(PYTHON_TIMESTAMP_FORMAT)
        version_dir = f"{self.models_of(name)}/v{version}_{timestamp}"
        save_model(self.spark, model, f"{version_dir}/model")
        write_dataset(example_df.limit(EXAMPLE_ROWS), f"{version_dir}/example")
        signature = (
            example_df.schema.toDDL(),
            model.transform(example_df).select("prediction").schema.toDDL(),
        )
        metadata = (
            name,
            str(version),
            run_id,
            rmse,
            timestamp,
            f"{version_dir}/model",
            *signature,
        )
        schema = f"{MODEL_METADATA}, input_schema string, output_schema string"
        write_dataset(
            create_small_dataframe(self.spark, [metadata], schema),
            f"{version_dir}/metadata",
            "json",
        )

    def _append(
        self, versions_df: DataFrame, events: list[Column], change_id: str
    ) -> None:
        """Append the non-null events for each version, with IDs and a timestamp that sort after all existing events."""
        if self._log.has(change_id):
            return
        last_id, last_time = (
            self.events().agg(F.max("event_id"), F.max("event_time")).first()
        )
        event_time = (
            utc_now()
            if last_time is None
            else max(utc_now(), last_time + timedelta(seconds=1))
        )
        events_df = with_row_numbers(versions_df, [], VERSION_KEY, "_place").select(
            *VERSION_KEY,
            "_place",
            F.posexplode(F.array(*events)).alias("_step", "_event"),
        )
        event_id = (
            (last_id or 0) + (F.col("_place") - 1) * len(events) + F.col("_step") + 1
        )
        ordering_cols = event_id.alias("event_id"), timestamp_ntz_literal(
            event_time
        ).alias("event_time")
        self._log.write(
            events_df.dropna(subset="_event").select(
                *ordering_cols, *VERSION_KEY, "_event.*"
            ),
            change_id,
        )


def _build_event(event_type: str, **values: Column) -> Column:
    field_types = {
        "run_id": "string",
        "tags": "map<string, string>",
        "stage": "string",
        "archive_existing": "boolean",
        "alias_name": "string",
    }
    fields = (
        values.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in field_types.items()
    )
    return F.struct(F.lit(event_type).alias("event_type"), *fields)


def _description_event(description: Column) -> Column:
    return _build_event(
        "describe", tags=F.create_map(F.lit("description"), description)
    )


def _promotion_events() -> list[Column]:
    return [
        _stage_event("Production", archive_existing=True),
        _build_event("alias", alias_name=F.lit(CHAMPION)),
    ]


def _stage_event(stage: str, archive_existing: bool) -> Column:
    if stage not in STAGES:
        raise ValueError(f"The stage must be one of {', '.join(STAGES)}: {stage!r}")
    return _build_event(
        "stage", stage=F.lit(stage), archive_existing=F.lit(archive_existing)
    )
