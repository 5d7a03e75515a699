"""Reports on logged experiment runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard.ml.run_log import RunLog
from modelyard.operators.runs import (
    BEST_TRIAL_TAGS,
    compare_with_baseline,
    experiment_catalog,
    rank_trials,
    search_runs,
    study_summary,
)
from modelyard.session import resolve_output_dir
from modelyard.sources.tables import read_table


def run_experiment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the experiments with their run counts and activity, to help scope run searches."""
    return experiment_catalog(read_table(spark, data_dir, "experiment_runs"))


def run_search_top(
    spark: SparkSession,
    data_dir: str,
    order_by: Sequence[str] = ("rmse", "accuracy", "f1_macro"),
    limit: int = 5,
    experiments: Sequence[str] | None = None,
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each experiment's top runs for each metric, with run details flattened into columns."""
    runs = read_table(spark, data_dir, "experiment_runs")
    return search_runs(
        runs, order_by, limit, experiments, tags, ["model_family"], ["max_depth"]
    )


def run_trial_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each study's trials, track its running best score, and tag its best trial in a copy of the run log."""
    runs = read_table(spark, data_dir, "experiment_runs")
    ranking = rank_trials(runs)
    run_log = RunLog(spark, f"{resolve_output_dir(spark, output_dir)}/run_log")
    run_log.import_runs(runs)
    run_log.set_tags(ranking.filter("is_best"), BEST_TRIAL_TAGS)
    return ranking


def run_study_summary(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Summarise each tuning study's trials, best score, best hyperparameters and top runs."""
    return study_summary(read_table(spark, data_dir, "experiment_runs"), top)


def run_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each experiment's current run with its first and previous runs on each metric."""
    return compare_with_baseline(read_table(spark, data_dir, "experiment_runs"))
