"""Derive the state of the model registry from its event log.

Events are ordered by time, then by id. No model's history is replayed in a single task: every result
is a max over events, which Spark partially aggregates before the shuffle and which duplicates don't affect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.intervals import point_in_time_max
from modelyard.operators.joins import LookupTable
from modelyard.operators.ordering import with_running_min
from modelyard.operators.predictions import SAVED_AT_COL, VERSION_KEY
from modelyard.operators.runs import get_metric
from modelyard.session import checkpoint

STAGES = ("None", "Staging", "Production", "Archived")
ALIAS_KEY = ("model_name", "alias_name")


def created_versions(events: DataFrame) -> DataFrame:
    """Return one row per version with its creation time, creation event id and source run id."""
    create_events = events.filter(F.col("event_type") == "create")
    return create_events.select(
        *VERSION_KEY, F.col("event_time").alias("created_at"), "event_id", "run_id"
    ).distinct()


def current_versions(events: DataFrame) -> DataFrame:
    """Return every version with its current ``stage`` and an ``is_latest`` flag for its model's newest version.

    A version keeps the stage set by its own last event, unless another version later transitioned to
    that stage with ``archive_existing``. Only the last such transition into each stage therefore matters.
    """
    is_creation = F.col("event_type") == "create"
    is_transition = (F.col("event_type") == "stage") & F.col("stage").isNotNull()
    event_order = F.struct("event_time", "event_id")
    stage = F.when(is_creation, "None").otherwise(F.col("stage"))
    version_states = (
        events.filter(is_creation | is_transition)
        .groupBy(*VERSION_KEY)
        .agg(
            F.max(F.when(is_creation, event_order)).alias("created"),
            F.max(F.when(is_creation, F.col("run_id"))).alias("run_id"),
            F.max(event_order).alias("moved"),
            F.max_by(stage, event_order).alias("stage"),
        )
        .filter(F.col("created").isNotNull())
    )
    archivals_by_stage = events.filter(
        is_transition & F.col("archive_existing")
    ).groupBy("model_name", "stage")
    creations_by_model = events.filter(is_creation).groupBy("model_name")
    with_last_archival = LookupTable(
        archivals_by_stage.agg(F.max(event_order).alias("swept"))
    ).attach(version_states, ["model_name", "stage"])
    return (
        LookupTable(creations_by_model.agg(F.max(event_order).alias("last_created")))
        .attach(with_last_archival, ["model_name"], "inner")
        .select(
            *VERSION_KEY,
            F.col("created.event_time").alias("created_at"),
            F.when(F.col("swept") > F.col("moved"), "Archived")
            .otherwise(F.col("stage"))
            .alias("stage"),
            (F.col("created") == F.col("last_created")).alias("is_latest"),
            "run_id",
        )
    )


def registered_models(events: DataFrame) -> DataFrame:
    """Return each model's version count, latest version, and highest Production and Staging versions."""

    def max_version_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("model_version")))

    versions = current_versions(events)
    return versions.groupBy("model_name").agg(
        F.count("*").alias("version_count"),
        F.min("created_at").alias("registered_at"),
        max_version_where(F.col("is_latest")).alias("latest_version"),
        max_version_where(F.col("stage") == "Production").alias("production_version"),
        max_version_where(F.col("stage") == "Staging").alias("staging_version"),
    )


def latest_promotions(events: DataFrame) -> DataFrame:
    """Return the ``current`` and ``previous`` Production versions of each model in Production.

    ``current`` is the most recently promoted version still in Production. ``previous`` is the last
    other version promoted before it, regardless of its stage now, or null if there is none.
    """
    event_order = F.struct("event_time", "event_id", "model_version").alias("moment")
    promotions = events.filter("event_type = 'stage' AND stage = 'Production'").select(
        *VERSION_KEY, event_order
    )
    production_versions = current_versions(events).filter("stage = 'Production'")
    active_promotions = (
        promotions.groupBy(*VERSION_KEY)
        .agg(F.max("moment").alias("moment"))
        .join(production_versions, list(VERSION_KEY), "left_semi")
    )
    current_lookup = LookupTable(
        active_promotions.groupBy("model_name").agg(F.max("moment").alias("last"))
    )
    is_earlier = (F.col("moment") < F.col("last")) & (
        F.col("model_version") != F.col("last.model_version")
    )
    return (
        current_lookup.attach(promotions, ["model_name"], "inner")
        .groupBy("model_name", F.col("last.model_version").alias("current"))
        .agg(
            F.max(F.when(is_earlier, F.col("moment")))["model_version"].alias(
                "previous"
            )
        )
    )


def version_annotations(events: DataFrame) -> DataFrame:
    """Return each version's latest ``tags`` and ``description``, and the ``later_tags`` set after its creation."""
    event_type = F.col("event_type")
    event_order = F.struct("event_time", "event_id")
    latest_values = (
        events.filter(event_type.isin("create", "tag", "describe"))
        .select(
            *VERSION_KEY,
            "event_type",
            "event_time",
            "event_id",
            F.explode_outer("tags"),
        )
        .groupBy(*VERSION_KEY, (event_type == "describe").alias("describes"), "key")
        .agg(
            F.max_by("value", event_order).alias("value"),
            F.max(event_type == "tag").alias("is_later"),
        )
    )

    def collect_tags_where(condition: Column) -> Column:
        is_tag = ~F.col("describes") & F.col("value").isNotNull()
        return F.map_from_entries(
            F.collect_list(F.when(is_tag & condition, F.struct("key", "value")))
        )

    return latest_values.groupBy(*VERSION_KEY).agg(
        collect_tags_where(F.lit(True)).alias("tags"),
        collect_tags_where(F.col("is_later")).alias("later_tags"),
        F.max(F.when(F.col("describes"), F.col("value"))).alias("description"),
    )


def stage_history(events: DataFrame) -> DataFrame:
    """Return each version's ``stage`` intervals, from ``valid_from`` to ``valid_until`` (null for the current one).

    An interval ends at the version's next transition. If another version enters the stage with
    ``archive_existing`` first, the interval ends there and an Archived interval fills the gap.
    """
    is_creation = F.col("event_type") == "create"
    transitions = checkpoint(
        events.filter(
            is_creation
            | ((F.col("event_type") == "stage") & F.col("stage").isNotNull())
        )
        .select(
            *VERSION_KEY,
            F.when(is_creation, "None").otherwise(F.col("stage")).alias("stage"),
            F.struct("event_time", "event_id").alias("moment"),
            (~is_creation & F.col("archive_existing")).alias("sweeps"),
        )
        .distinct()
    )

    def with_next_event(
        df: DataFrame, markers: DataFrame, by: list[str], output_column: str
    ) -> DataFrame:
        combined = df.unionByName(
            markers.withColumn("_mark", F.col("moment")), allowMissingColumns=True
        )
        is_marker = F.col("_mark").isNotNull()
        return (
            with_running_min(
                combined, by, [F.desc("moment"), is_marker], "_mark", output_column
            )
            .filter(~is_marker)
            .drop("_mark")
        )

    with_end_events = with_next_event(transitions, transitions, [*VERSION_KEY], "moved")
    with_end_events = with_next_event(
        with_end_events, transitions.filter("sweeps"), ["model_name", "stage"], "swept"
    )
    intervals = with_end_events.select(
        *VERSION_KEY,
        "stage",
        "moment.event_time",
        F.least("moved", "swept")["event_time"],
    )
    archived = with_end_events.filter(
        F.col("swept").isNotNull()
        & (F.col("moved").isNull() | (F.col("swept") < F.col("moved")))
    )
    history = intervals.union(
        archived.select(
            *VERSION_KEY, F.lit("Archived"), "swept.event_time", "moved.event_time"
        )
    )
    return history.toDF(*VERSION_KEY, "stage", "valid_from", "valid_until")


def audit_prediction_stages(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Return each prediction with its version's registry stage and the Production version as of its save time."""
    lookup_keys = checkpoint(predictions.select(*VERSION_KEY, SAVED_AT_COL).distinct())
    served_model_events = LookupTable(
        lookup_keys.select("model_name").distinct()
    ).attach(events, ["model_name"], "left_semi")
    history = checkpoint(stage_history(served_model_events))
    stage_intervals = history.withColumn(
        "model_version", F.col("model_version").cast("string")
    )
    stage_intervals = stage_intervals.withColumnRenamed("stage", "registry_stage")
    production_intervals = history.filter("stage = 'Production'").withColumnRenamed(
        "model_version", "production_version"
    )
    stage_lookup = LookupTable(
        point_in_time_max(
            lookup_keys, stage_intervals, VERSION_KEY, SAVED_AT_COL, "registry_stage"
        )
    )
    production_lookup = LookupTable(
        point_in_time_max(
            lookup_keys,
            production_intervals,
            ["model_name"],
            SAVED_AT_COL,
            "production_version",
        )
    )
    return production_lookup.attach(
        stage_lookup.attach(predictions, [*VERSION_KEY, SAVED_AT_COL]),
        ["model_name", SAVED_AT_COL],
    ).select(
        "prediction_id",
        "batch_id",
        *VERSION_KEY,
        "model_stage",
        "registry_stage",
        "production_version",
        F.coalesce(F.col("registry_stage") == F.col("model_stage"), F.lit(False)).alias(
            "stage_matches"
        ),
    )


def alias_events(events: DataFrame) -> DataFrame:
    """Return the events that assign an alias to a version, including duplicates."""
    assignments = events.filter(
        (F.col("event_type") == "alias") & F.col("alias_name").isNotNull()
    )
    return assignments.select(
        *ALIAS_KEY, "model_version", F.col("event_time").alias("set_at"), "event_id"
    )


def summarize_aliases(assignments: DataFrame) -> DataFrame:
    """Build the alias table from deduplicated ``alias_events``, keeping the latest assignment per alias."""
    latest_assignment = F.max(F.struct("set_at", "event_id", "model_version")).alias(
        "winner"
    )
    per_alias = assignments.groupBy(*ALIAS_KEY).agg(
        latest_assignment, F.count("*").alias("times_set")
    )
    return per_alias.select(*ALIAS_KEY, "winner.*", "times_set")


def current_aliases(events: DataFrame) -> DataFrame:
    """Return each alias's current version, when it was last set, and how many times it was set."""
    return summarize_aliases(alias_events(events).distinct())


def with_training_run(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the training run's ``experiment`` and ``rmse`` by ``run_id``, null if the run is not in the log."""
    run_details = runs.select("run_id", "experiment", get_metric("rmse").alias("rmse"))
    return (
        LookupTable(run_details)
        .attach(versions, ["run_id"])
        .select(*versions.columns, "experiment", "rmse")
    )


def model_lineage(
    predictions: DataFrame, events: DataFrame, runs: DataFrame
) -> DataFrame:
    """Report whether each served version is registered and how many predictions reference its training run."""
    registered_versions = created_versions(events).select(
        "model_name",
        F.col("model_version").cast("string"),
        "run_id",
        F.lit(True).alias("registered"),
    )
    prediction_counts = predictions.groupBy(
        *VERSION_KEY, "batch_id", F.col("run_id").alias("claimed_run_id")
    ).count()
    traced_count = F.when(
        F.col("claimed_run_id") == F.col("run_id"), F.col("count")
    ).otherwise(0)
    per_version = (
        prediction_counts.join(registered_versions, list(VERSION_KEY), "left")
        .groupBy(
            *VERSION_KEY, "run_id", F.col("registered").isNotNull().alias("registered")
        )
        .agg(
            F.sum("count").alias("prediction_count"),
            F.count_distinct("batch_id").alias("batch_count"),
            F.sum(traced_count).alias("traced_count"),
        )
    )
    return with_training_run(per_version, runs).select(
        *VERSION_KEY,
        "prediction_count",
        "batch_count",
        "registered",
        F.col("run_id").alias("registry_run_id"),
        "traced_count",
        "experiment",
        F.col("rmse").alias("training_rmse"),
    )
