"""Declared schemas of the input tables. Timestamps are timezone-naive (``timestamp_ntz``)."""

TRIPS_SCHEMA = """
    file_month string, vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    store_and_fwd_flag string, rate_code int, pu_location_id bigint, do_location_id bigint,
    passenger_count int, trip_distance double, fare_amount double, tip_amount double,
    payment_type int, trip_type double
"""

BATCH_INPUTS_SCHEMA = """
    row_id bigint, batch_id string, modified_at timestamp_ntz,
    pu_location_id bigint, do_location_id bigint, trip_distance double
"""

SAVED_MODELS_SCHEMA = """
    model_dir string, modified_at timestamp_ntz, kind string, metadata_json string, base_value double,
    weights array<struct<feature: string, weight: double>>,
    nodes array<struct<tree_no: int, node_no: int, feature: string, threshold: double,
                       low_node: int, high_node: int, leaf_value: double>>
"""

PREDICTIONS_SCHEMA = """
    prediction_id bigint, pu_location_id bigint, do_location_id bigint, trip_distance double,
    predicted_duration_minutes double, model_name string, model_version string, model_stage string,
    batch_id string, prediction_timestamp timestamp_ntz, run_id string
"""

TRIP_ACTUALS_SCHEMA = (
    "prediction_id bigint, actual_duration_minutes double, reported_at timestamp_ntz"
)

API_REQUESTS_SCHEMA = """
    request_id bigint, received_at timestamp_ntz, endpoint string, body string,
    status_code int, latency_ms double
"""

WEATHER_RESPONSES_SCHEMA = """
    fetch_id bigint, fetched_at timestamp_ntz, latitude double, longitude double, body string
"""

PROMO_USERS = """
    user_id string, age_group string, user_location string, device_type string, subscription_type string,
    days_since_registration int, total_purchases int, avg_order_value double, last_purchase_days int,
    sessions_last_30_days int, time_on_site_minutes double, pages_per_session double,
    cart_abandonment_rate double, purchase_frequency double, give_promotion int
"""

PROMO_SCORES = "score_id bigint, user_id string, model_version string, probability double, outcome int"

DAILY_DEMAND = """
    series_id bigint, sale_date date, units_sold int, temperature double, has_campaign int,
    campaign_spend double, avg_catalog_price double
"""

EXPERIMENT_RUNS = """
    run_id string, experiment string, parent_run_id string, run_name string, run_status string,
    start_time timestamp_ntz, end_time timestamp_ntz,
    params map<string, string>, metrics map<string, double>, tags map<string, string>
"""

REGISTRY_EVENTS = """
    event_id bigint, event_time timestamp_ntz, model_name string, model_version int, event_type string,
    run_id string, tags map<string, string>, stage string, archive_existing boolean, alias_name string
"""

# Schema of the JSON metadata stored alongside a saved model. Numeric versions are read as strings.
MODEL_METADATA = """
    model_name string, version string, run_id string, rmse double, timestamp string, model_path string
"""

TABLES = {
    "trips": TRIPS_SCHEMA,
    "batch_inputs": BATCH_INPUTS_SCHEMA,
    "saved_models": SAVED_MODELS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "trip_actuals": TRIP_ACTUALS_SCHEMA,
    "api_requests": API_REQUESTS_SCHEMA,
    "weather_responses": WEATHER_RESPONSES_SCHEMA,
    "promo_users": PROMO_USERS,
    "promo_scores": PROMO_SCORES,
    "daily_demand": DAILY_DEMAND,
    "experiment_runs": EXPERIMENT_RUNS,
    "registry_events": REGISTRY_EVENTS,
}
