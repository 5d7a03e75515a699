"""Monitoring jobs for drift, live prediction error and service health."""

from modelyard.plans.monitoring.batch_drift import (
    prediction_batch_drift,
    prediction_drift_alerts,
)
from modelyard.plans.monitoring.drift import (
    approx_daily_prediction_drift,
    drift_chi_square,
    drift_jensen_shannon,
    drift_ks_report,
    drift_moment_shift,
    drift_psi,
    drift_serving_report,
    drift_unseen_routes,
    drift_zone_shift,
    prediction_drift_by_version,
)
from modelyard.plans.monitoring.label_store import actuals_merge, labelled_trips
from modelyard.plans.monitoring.live_error import (
    live_error_by_day,
    live_error_by_segment,
    live_error_by_version,
    live_residual_histogram,
    retrain_signal,
)
from modelyard.plans.monitoring.service import (
    approx_latency_percentiles,
    service_hourly_rates,
)

__all__ = [
    "actuals_merge",
    "approx_daily_prediction_drift",
    "approx_latency_percentiles",
    "drift_chi_square",
    "drift_jensen_shannon",
    "drift_ks_report",
    "drift_moment_shift",
    "drift_psi",
    "drift_serving_report",
    "drift_unseen_routes",
    "drift_zone_shift",
    "labelled_trips",
    "live_error_by_day",
    "live_error_by_segment",
    "live_error_by_version",
    "live_residual_histogram",
    "prediction_batch_drift",
    "prediction_drift_alerts",
    "prediction_drift_by_version",
    "retrain_signal",
    "service_hourly_rates",
]
