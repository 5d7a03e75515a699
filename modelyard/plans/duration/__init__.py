"""The trip-duration model: experiments, scheduled training and retraining."""

from modelyard.plans.duration.artifacts import run_artifacts_reload
from modelyard.plans.duration.experiments import (
    duration_early_stopping,
    duration_forest_search,
    duration_linear_model,
    duration_register_and_reload,
    duration_tracked_runs,
)
from modelyard.plans.duration.matrices import duration_matrix_training
from modelyard.plans.duration.retraining import retrain_on_signal_loop

__all__ = [
    "duration_early_stopping",
    "duration_forest_search",
    "duration_linear_model",
    "duration_matrix_training",
    "duration_register_and_reload",
    "duration_tracked_runs",
    "retrain_on_signal_loop",
    "run_artifacts_reload",
]
