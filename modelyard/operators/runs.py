"""Search and summarise the run log, which may be heavily skewed towards one experiment or study."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import improvement_pct, nan_to_null
from modelyard.operators.ordering import with_row_numbers, with_running_min, top_n_rows
from modelyard.operators.reshape import stack_rows

# Lower is better for error metrics; higher is better for score metrics.
ERROR_METRICS = ("rmse", "mae")
SCORE_METRICS = ("r2", "accuracy", "f1_macro")
METRICS = (*ERROR_METRICS, *SCORE_METRICS)

BEST_TRIAL_TAGS = {"best_trial": "true", "rank": "1"}


def get_metric(name: str) -> Column:
    """Return a run's metric, or null if it is missing or NaN."""
    return nan_to_null(F.col("metrics")[name])


def upsert_map_entries(map_column: Column, updates: Mapping[str, str]) -> Column:
    """Upsert entries into a map column, overwriting existing keys."""
    unchanged_entries = F.map_filter(map_column, lambda key, _: ~key.isin(*updates))
    return F.map_concat(
        unchanged_entries,
        F.map_from_arrays(F.lit(list(updates)), F.lit(list(updates.values()))),
    )


def search_runs(
    runs: DataFrame,
    order_by: Sequence[str],
    limit: int,
    experiments: Sequence[str] | None = None,
    tags: Mapping[str, str] | None = None,
    show_tags: Sequence[str] = (),
    show_params: Sequence[str] = (),
) -> DataFrame:
    """Return the top runs per experiment and ordering, with metrics, tags and parameters as columns.

    An ordering is a metric name (best first), optionally followed by 'asc' or 'desc'. Runs without the
    metric are excluded, and ties go to the latest start time. ``experiments`` and ``tags`` filter the runs.
    """
    if experiments is not None:
        runs = runs.filter(F.col("experiment").isin(list(experiments)))
    for key, value in (tags or {}).items():
        runs = runs.filter(F.col("tags")[key] == value)
    output_columns = [
        *(get_metric(name).alias(name) for name in METRICS),
        *(F.col("tags")[key].alias(key) for key in show_tags),
        *(F.col("params")[key].alias(key) for key in show_params),
    ]
    sort_keys = stack_rows(
        {ordering: {"_sort_key": _sort_key(ordering)} for ordering in order_by},
        "order_by",
    )
    candidates = runs.select(
        "experiment", "run_id", "run_status", "start_time", *output_columns, sort_keys
    )
    sort_order = ["_sort_key", F.desc("start_time"), "run_id"]
    return top_n_rows(
        candidates.dropna(subset="_sort_key"),
        sort_order,
        limit,
        ["experiment", "order_by"],
    ).select(
        "experiment",
        "order_by",
        "rank",
        "run_id",
        "run_status",
        *METRICS,
        *show_tags,
        *show_params,
    )


def experiment_catalog(runs: DataFrame) -> DataFrame:
    """Return each experiment's run counts by status, trial and study counts, and first and last start times."""
    status = F.col("run_status")
    return runs.groupBy("experiment").agg(
        F.count("*").alias("run_count"),
        F.count_if(_is_finished()).alias("finished_count"),
        F.count_if(status.isin("FAILED", "KILLED")).alias("aborted_count"),
        F.count("parent_run_id").alias("trial_count"),
        F.count_distinct("parent_run_id").alias("study_count"),
        F.min("start_time").alias("first_started"),
        F.max("start_time").alias("last_started"),
    )


def best_runs(runs: DataFrame) -> DataFrame:
    """Return the finished run with the lowest ``rmse`` for each experiment that has one."""
    return search_runs(runs.filter(_is_finished()), ["rmse"], 1).select(
        "experiment", "run_id", "rmse"
    )


def get_trials(runs: DataFrame) -> DataFrame:
    """Return the runs that belong to a study. ``rmse`` is null unless the trial finished with a score."""
    return runs.filter(F.col("parent_run_id").isNotNull()).select(
        "run_id",
        F.col("parent_run_id").alias("study_id"),
        F.col("tags")["trial_number"].try_cast("int").alias("trial_number"),
        F.when(_is_finished(), get_metric("rmse")).alias("rmse"),
        "params",
    )


def get_latest_study_id(
    runs: DataFrame, experiment: str, model_family: str
) -> str | None:
    """Return the id of the most recently started matching run that has trials. Ties go to the lowest id."""
    matching_runs = runs.filter(
        (F.col("experiment") == experiment)
        & (F.col("tags")["model_family"] == model_family)
    )
    parent_ids = runs.select(F.col("parent_run_id").alias("run_id")).distinct()
    latest_study = (
        matching_runs.join(parent_ids, "run_id", "left_semi")
        .orderBy(F.desc("start_time"), "run_id")
        .first()
    )
    return latest_study and latest_study.run_id


def rank_trials(runs: DataFrame) -> DataFrame:
    """Return each scored trial's ``rank`` within its study and the study's running best score."""
    scored_trials = get_trials(runs).dropna(subset="rmse").drop("params")
    ranked_trials = with_row_numbers(
        scored_trials, ["study_id"], ["rmse", *_trial_order()], "rank"
    )
    return with_running_min(
        ranked_trials, ["study_id"], _trial_order(), "rmse", "best_so_far"
    ).select(
        *scored_trials.columns,
        F.col("rank").cast("int"),
        (F.col("rank") == 1).alias("is_best"),
        "best_so_far",
    )


def study_summary(runs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each study's trial counts, best score and hyperparameters, and the ids of its ``top_n`` runs."""
    all_trials = get_trials(runs)
    counts = all_trials.groupBy("study_id").agg(
        F.count("*").alias("trial_count"), F.count("rmse").alias("scored_count")
    )
    formatted_params = F.transform(
        F.map_entries("params"), lambda entry: F.concat_ws("=", entry.key, entry.value)
    )
    top_trials = (
        top_n_rows(
            all_trials.dropna(subset="rmse"),
            ["rmse", *_trial_order()],
            top_n,
            ["study_id"],
        )
        .groupBy("study_id")
        .agg(
            F.min_by("rmse", "rank").alias("best_rmse"),
            F.min_by("trial_number", "rank").alias("best_trial_number"),
            F.min_by(F.sort_array(formatted_params), "rank").alias("best_params"),
            F.sort_array(F.collect_list(F.struct("rank", "run_id")))["run_id"].alias(
                "top_run_ids"
            ),
        )
    )
    empty_array = F.array().cast("array<string>")
    return counts.join(top_trials, "study_id", "left").withColumn(
        "top_run_ids", F.coalesce("top_run_ids", empty_array)
    )


def compare_with_baseline(runs: DataFrame) -> DataFrame:
    """Compare the metrics of each experiment's latest finished top-level run with its previous and first runs."""
    scores = F.struct(*(get_metric(name).alias(name) for name in METRICS)).alias(
        "scores"
    )
    top_level_runs = runs.filter(_is_finished() & F.col("parent_run_id").isNull())
    candidates = top_level_runs.select("experiment", "run_id", "start_time", scores)
    baseline_runs = top_n_rows(candidates, ["start_time", "run_id"], 1, ["experiment"])
    last_two_runs = (
        top_n_rows(
            candidates, [F.desc("start_time"), F.desc("run_id")], 2, ["experiment"]
        )
        .groupBy("experiment")
        .agg(
            F.min_by("run_id", "rank").alias("current_run_id"),
            F.min_by("scores", "rank").alias("current"),
            F.max_by("scores", "rank").alias("previous"),
            F.count("*").alias("runs"),
        )
        .filter(F.col("runs") == 2)
    )
    run_labels = ("current", "previous", "baseline")
    metric_values = {
        name: {f"{label}_value": F.col(label)[name] for label in run_labels}
        for name in METRICS
    }
    improvement = improvement_pct(
        F.col("current_value"),
        F.col("baseline_value"),
        F.col("metric").isin(*ERROR_METRICS),
    )
    return (
        last_two_runs.join(
            baseline_runs.select("experiment", F.col("scores").alias("baseline")),
            "experiment",
        )
        .select("experiment", "current_run_id", stack_rows(metric_values, "metric"))
        .dropna(subset="current_value")
        .select(
            "experiment",
            "metric",
            "current_run_id",
            *(f"{label}_value" for label in run_labels),
        )
        .withColumn("improvement_pct", improvement)
    )


def _is_finished() -> Column:
    return F.col("run_status") == "FINISHED"


def _trial_order() -> list[Column | str]:
    return [F.asc_nulls_last("trial_number"), "run_id"]


def _sort_key(ordering: str) -> Column:
    name, _, direction = ordering.partition(" ")
    if direction.lower() not in ("", "asc", "desc"):
        raise ValueError(
            f"Order by a metric, optionally followed by 'asc' or 'desc': {ordering!r}"
        )
    ascending = direction.lower() == "asc" if direction else name in ERROR_METRICS
    return get_metric(name) if ascending else -get_metric(name)
