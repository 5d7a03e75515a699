"""Batch and request scoring with saved models."""

from modelyard.plans.serving.admission import model_signature_enforcement
from modelyard.plans.serving.batches import batch_scoring_backlog, batch_scoring_flow
from modelyard.plans.serving.drops import batch_drop_files, batch_drop_scoring
from modelyard.plans.serving.requests import (
    request_linear_scoring,
    request_scoring,
    request_validation,
    weather_first_forecast,
)
from modelyard.plans.serving.rollout import duration_model_rollout
from modelyard.plans.serving.saved_models import (
    saved_model_backtest,
    saved_model_catalog,
)

__all__ = [
    "batch_drop_files",
    "batch_drop_scoring",
    "batch_scoring_backlog",
    "batch_scoring_flow",
    "duration_model_rollout",
    "model_signature_enforcement",
    "request_linear_scoring",
    "request_scoring",
    "request_validation",
    "saved_model_backtest",
    "saved_model_catalog",
    "weather_first_forecast",
]
