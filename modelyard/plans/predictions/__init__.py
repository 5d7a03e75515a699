"""Reports and lookups for the prediction store."""

from modelyard.plans.predictions.reports import (
    approx_distinct_routes,
    prediction_anomalies,
    prediction_batch_lookup,
    prediction_batch_stats,
    prediction_daily_volume,
    prediction_duration_distribution,
    prediction_filtered_recent,
    prediction_latest_batch,
    prediction_lineage,
    prediction_stage_audit,
    prediction_store_stats,
    prediction_top_routes,
    prediction_version_stats,
)

__all__ = [
    "approx_distinct_routes",
    "prediction_anomalies",
    "prediction_batch_lookup",
    "prediction_batch_stats",
    "prediction_daily_volume",
    "prediction_duration_distribution",
    "prediction_filtered_recent",
    "prediction_latest_batch",
    "prediction_lineage",
    "prediction_stage_audit",
    "prediction_store_stats",
    "prediction_top_routes",
    "prediction_version_stats",
]
