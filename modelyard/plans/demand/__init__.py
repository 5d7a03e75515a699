"""Daily demand dataset preparation, analysis and forecasting."""

from modelyard.plans.demand.analysis import (
    demand_calendar_baseline,
    demand_describe,
    demand_lag_correlation,
    demand_seasonal_profile,
)

__all__ = [
    "demand_calendar_baseline",
    "demand_describe",
    "demand_lag_correlation",
    "demand_seasonal_profile",
]
