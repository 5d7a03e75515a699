"""Column expressions for trip duration, route features and range validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.dates import MICROSECONDS_PER_MINUTE, microseconds_between

# Valid ranges: duration in minutes, zone ids, and distance in miles.
MIN_DURATION, MAX_DURATION = 1, 60
MIN_ZONE, MAX_ZONE = 1, 265
MAX_DISTANCE = 100

ZONE_COLUMNS = ("pu_location_id", "do_location_id")
MODEL_INPUT_COLUMNS = (*ZONE_COLUMNS, "trip_distance")

# Feature name prefixes used in vocabularies and saved models.
ROUTE_PREFIX = "PU_DO="
ZONE_SOURCE_COLUMNS = {
    "pu_location_id": "PULocationID",
    "do_location_id": "DOLocationID",
}


def trip_duration() -> Column:
    """Return the time from pickup to dropoff in fractional minutes."""
    return (
        microseconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))
        / MICROSECONDS_PER_MINUTE
    )


def route_key() -> Column:
    """Return ``<pickup zone>_<dropoff zone>``, or null if either zone is null."""
    pickup, dropoff = (F.col(zone).cast("string") for zone in ZONE_COLUMNS)
    return F.concat(pickup, F.lit("_"), dropoff)


def route_feature() -> Column:
    """Return the one-hot feature name for a trip's route."""
    return F.concat(F.lit(ROUTE_PREFIX), route_key())


def has_model_inputs() -> Column:
    """Check that both zones and the distance are non-null."""
    has_pickup, has_dropoff, has_distance = (
        F.col(name).isNotNull() for name in MODEL_INPUT_COLUMNS
    )
    return has_pickup & has_dropoff & has_distance


def is_valid_duration(minutes: Column) -> Column:
    """Check that a duration is within the valid range. Returns null for null input."""
    return minutes.between(MIN_DURATION, MAX_DURATION)


def valid_zone(zone: Column) -> Column:
    """Check that a zone id is within the valid range. Returns null for null input."""
    return zone.between(MIN_ZONE, MAX_ZONE)


def valid_distance(miles: Column) -> Column:
    """Check that a distance is within the valid range. Returns null for null input."""
    return (miles > 0) & (miles <= MAX_DISTANCE)


INPUT_VALIDATORS = {
    "pu_location_id": valid_zone,
    "do_location_id": valid_zone,
    "trip_distance": valid_distance,
}
