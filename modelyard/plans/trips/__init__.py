"""Ingestion, data quality and feature encoding jobs for trip files."""

from modelyard.plans.trips.features import (
    trip_feature_matrices,
    trip_period_pairs,
    trip_route_vocabulary,
)
from modelyard.plans.trips.quality import (
    approx_trip_quantiles,
    trip_distinct_codes,
    trip_duration_histogram,
    trip_null_rates,
    trip_quality_report,
)
from modelyard.plans.trips.raw_files import (
    trip_month_checks,
    trip_raw_files_audit,
    trip_raw_files_load,
    trip_raw_files_sync,
)

__all__ = [
    "approx_trip_quantiles",
    "trip_distinct_codes",
    "trip_duration_histogram",
    "trip_feature_matrices",
    "trip_month_checks",
    "trip_null_rates",
    "trip_period_pairs",
    "trip_quality_report",
    "trip_raw_files_audit",
    "trip_raw_files_load",
    "trip_raw_files_sync",
    "trip_route_vocabulary",
]
