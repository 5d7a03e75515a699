"""Experiment tracking and model registry jobs."""

from modelyard.plans.tracking.registry import (
    model_register_and_promote,
    registry_alias_upsert,
    registry_current_versions,
    registry_model_catalog,
)
from modelyard.plans.tracking.runs import (
    run_baseline_comparison,
    run_experiment_catalog,
    run_search_top,
    run_study_summary,
    run_trial_ranking,
)

__all__ = [
    "model_register_and_promote",
    "registry_alias_upsert",
    "registry_current_versions",
    "registry_model_catalog",
    "run_baseline_comparison",
    "run_experiment_catalog",
    "run_search_top",
    "run_study_summary",
    "run_trial_ranking",
]
