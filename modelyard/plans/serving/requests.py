"""Validate and score logged JSON requests, and parse logged API responses, in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.trips import has_model_inputs, route_key
from modelyard.ml.serving import load_serving_model
from modelyard.operators.documents import with_json_number
from modelyard.operators.requests import (
    SINGLE_ENDPOINT,
    collect_responses,
    parse_requests,
    rejected_requests,
    explode_trips,
    validate_requests,
)
from modelyard.operators.saved_models import load_deployed_model
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.files import write_and_reload, write_dataset
from modelyard.sources.tables import read_table


def request_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each prediction request against the input rules, and report the reasons for any failure.

    Writes the trips from valid requests, and quarantines invalid requests with their bodies and failure reasons.
    """
    output_root = resolve_output_dir(spark, output_dir)
    requests = _validate_and_quarantine(spark, data_dir, output_root)
    write_dataset(explode_trips(requests), f"{output_root}/requested_trips")
    return requests.select(
        "request_id", "trip_count", "bad_trips", "reasons", "is_valid"
    )


def request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score each valid request with the deployed model, and write the responses as JSON Lines.

    Any validation error quarantines the entire request.
    """
    output_root = resolve_output_dir(spark, output_dir)
    model = load_serving_model(spark, data_dir, registry_dir)
    trips = explode_trips(_validate_and_quarantine(spark, data_dir, output_root))
    responses = collect_responses(model.score(trips)).withColumns(model.stamp())
    columns = ("request_id", "total", "model_name", "model_version", "predictions")
    return write_and_reload(
        responses.select(*columns), f"{output_root}/responses", "json"
    )


def request_linear_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each single-trip request with the linear model, without range checks.

    A request missing any of the three numeric inputs is kept, with nulls in every column except its id.
    """
    model = load_deployed_model(read_table(spark, data_dir, "saved_models"), "linear")
    requests = parse_requests(
        read_table(spark, data_dir, "api_requests"), [SINGLE_ENDPOINT]
    )
    trips = requests.select("request_id", F.inline_outer("trips"))
    return model.score(trips, "duration", known_flag="route_known").select(
        "request_id",
        F.when(has_model_inputs(), route_key()).alias("route"),
        F.when(has_model_inputs(), F.col("trip_distance")).alias("trip_distance"),
        "route_known",
        "duration",
    )


def weather_first_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first hourly temperature from each stored forecast response, or null if it has none."""
    responses = read_table(spark, data_dir, "weather_responses")
    forecasts = with_json_number(
        responses, "body", "$.hourly.temperature_2m[0]", "forecast_temperature"
    )
    return forecasts.select("fetch_id", "latitude", "longitude", "forecast_temperature")


def _validate_and_quarantine(
    spark: SparkSession, data_dir: str, output_root: str
) -> DataFrame:
    """Parse and validate each request once, and quarantine invalid ones. Only their raw bodies are retained."""
    validated = validate_requests(
        parse_requests(read_table(spark, data_dir, "api_requests"))
    )
    requests = checkpoint(
        validated.withColumn("body", F.when(~F.col("is_valid"), F.col("body")))
    )
    write_dataset(rejected_requests(requests), f"{output_root}/quarantined_requests")
    return requests
