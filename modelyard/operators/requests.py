"""Parse and validate logged prediction requests, build responses, and compute request and error rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.trips import (
    INPUT_VALIDATORS,
    MODEL_INPUT_COLUMNS,
    ZONE_SOURCE_COLUMNS,
    ZONE_COLUMNS,
)
from modelyard.operators.documents import (
    is_object,
    parse_json_integer,
    parse_json_number,
    with_parsed_json,
)
from modelyard.operators.predictions import PREDICTED_COL

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
MAX_TRIPS = 1000

# Rejection reason for each input field, reported when any trip in a request fails its validator.
FIELD_REASONS = {
    "pu_location_id": "pu_zone",
    "do_location_id": "do_zone",
    "trip_distance": "distance",
}

_RAW_TRIP_SCHEMA = (
    "struct<PULocationID: string, DOLocationID: string, trip_distance: string>"
)


def parse_requests(
    request_log: DataFrame, endpoints: Sequence[str] = (SINGLE_ENDPOINT, BATCH_ENDPOINT)
) -> DataFrame:
    """Return one row per request to the endpoints, with its parsed ``trips`` (null if the body is malformed).

    A trip field is null if it is missing or is not a number of the expected type.
    """
    requests = (
        request_log.filter(F.col("endpoint").isin(*endpoints))
        .select("request_id", "endpoint", "body")
        .distinct()
    )

    def parse_trip(trip: Column) -> Column:
        zones = (
            parse_json_integer(trip[key]).alias(zone)
            for zone, key in ZONE_SOURCE_COLUMNS.items()
        )
        return F.struct(
            *zones, parse_json_number(trip["trip_distance"]).alias("trip_distance")
        )

    def extract_trips(document: Column) -> Column:
        raw_trips = F.when(
            F.col("endpoint") == BATCH_ENDPOINT,
            F.try_variant_get(document, "$.trips", f"array<{_RAW_TRIP_SCHEMA}>"),
        ).when(
            is_object(document),
            F.array(F.try_variant_get(document, "$", _RAW_TRIP_SCHEMA)),
        )
        return F.transform(raw_trips, parse_trip)

    return with_parsed_json(requests, "body", "trips", extract_trips)


def validate_requests(parsed_requests: DataFrame) -> DataFrame:
    """Add ``trip_count``, ``bad_trips``, the sorted rejection ``reasons``, and ``is_valid``."""

    def get_trip_errors(trip: Column) -> Column:
        checks = (
            F.when(validator(trip[name]), None).otherwise(FIELD_REASONS[name])
            for name, validator in INPUT_VALIDATORS.items()
        )
        return F.array_compact(F.array(*checks))

    trip_count = F.array_size("trips")
    size_errors = F.array_compact(
        F.array(
            F.when(trip_count == 0, "empty"), F.when(trip_count > MAX_TRIPS, "too_many")
        )
    )
    reasons = F.sort_array(F.array_union(F.flatten("_faults"), size_errors))
    return (
        parsed_requests.withColumn("_faults", F.transform("trips", get_trip_errors))
        .select(
            *parsed_requests.columns,
            trip_count.alias("trip_count"),
            F.array_size(F.filter("_faults", lambda errors: F.size(errors) > 0)).alias(
                "bad_trips"
            ),
            F.coalesce(reasons, F.lit(["malformed"])).alias("reasons"),
        )
        .withColumn("is_valid", F.size("reasons") == 0)
    )


def explode_trips(validated_requests: DataFrame) -> DataFrame:
    """Explode valid requests into one row per trip, with its zero-based ``position`` in the body."""
    trips = validated_requests.filter("is_valid").select(
        "request_id", F.posexplode("trips").alias("position", "trip")
    )
    zones = (F.col("trip")[zone].cast("bigint").alias(zone) for zone in ZONE_COLUMNS)
    return trips.select("request_id", "position", *zones, "trip.trip_distance")


def rejected_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the invalid requests with their raw bodies and rejection reasons."""
    return validated_requests.filter(~F.col("is_valid")).select(
        "request_id", "endpoint", "body", "reasons"
    )


def collect_responses(scored_trips: DataFrame) -> DataFrame:
    """Return one row per request with its ``predictions`` in body order. Validation caps the array size."""
    prediction = F.struct(
        *MODEL_INPUT_COLUMNS, F.round(PREDICTED_COL, 2).alias(PREDICTED_COL)
    )
    sorted_predictions = F.sort_array(
        F.collect_list(F.struct("position", prediction.alias("answer")))
    )
    return scored_trips.groupBy("request_id").agg(
        F.count("*").cast("int").alias("total"),
        sorted_predictions["answer"].alias("predictions"),
    )


def status_counts() -> list[Column]:
    """Return aggregates that count all requests, client errors (4xx) and server errors (5xx) in a request log."""
    status = F.col("status_code")
    return [
        F.count("*").alias("request_count"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
    ]


def service_rates(window_seconds: int) -> dict[str, Column]:
    """Return the ``status_counts`` columns plus the request rate and error rate for a window of this length."""
    request_count, client_errors, server_errors = map(
        F.col, ("request_count", "client_errors", "server_errors")
    )
    return {
        "request_count": request_count,
        "requests_per_second": request_count / window_seconds,
        "client_errors": client_errors,
        "server_errors": server_errors,
        "error_rate": (client_errors + server_errors) / request_count,
    }
