"""Column definitions and derived features for e-commerce users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORICAL_COLUMNS = ("age_group", "user_location", "device_type", "subscription_type")
NUMERIC_COLUMNS = (
    "days_since_registration",
    "total_purchases",
    "avg_order_value",
    "last_purchase_days",
    "sessions_last_30_days",
    "time_on_site_minutes",
    "pages_per_session",
    "cart_abandonment_rate",
    "purchase_frequency",
)
LABEL_COLUMN = "give_promotion"

# Value of last_purchase_days for users with no purchases.
NO_PURCHASE_SENTINEL = 999


def purchase_features(sentinel_to_null: bool = False) -> dict[str, Column]:
    """Return purchases per day and per 30 days, and the days from registration to the last purchase.

    ``NO_PURCHASE_SENTINEL`` is treated as a regular day count unless ``sentinel_to_null`` is set.
    """
    tenure_days = F.col("days_since_registration")
    purchases = F.col("total_purchases")
    recency_days = F.col("last_purchase_days")
    if sentinel_to_null:
        recency_days = F.nullif(recency_days, F.lit(NO_PURCHASE_SENTINEL))
    return {
        "purchases_per_day": purchases / F.greatest(tenure_days, F.lit(1)),
        "purchases_per_month": F.bround(
            30.0 * purchases / F.greatest(tenure_days, F.lit(30)), 2
        ),
        "purchase_span_days": F.try_subtract(tenure_days, recency_days),
    }
