"""Tests for strict JSON parsing, request validation rules, and the output of the request jobs."""

import json

import pytest

from modelyard.operators.documents import with_json_number
from modelyard.operators.requests import parse_requests, validate_requests
from modelyard.plans import serving
from modelyard.sources.tables import create_small_dataframe
from tests.support import add_file, copy_tables, collect_records, settings

# All request bodies here are synthetic, and most are intentionally invalid.
VALID_BODY = '{"PULocationID": 7, "DOLocationID": 7, "trip_distance": 2.5}'
OTHER_VALID_BODY = '{"PULocationID": 1, "DOLocationID": 2, "trip_distance": 9}'
ALL_FIELDS = ["distance", "do_zone", "pu_zone"]


def make_body_with_member(member):
    return f"{VALID_BODY[:-1]}, {member}}}"


SINGLE_BODIES = {
    VALID_BODY: [],
    f" \n{VALID_BODY}\t": [],
    make_body_with_member('"PULocationID": 1e2'): [],
    make_body_with_member('"PULocationID": "7.0"'): [],
    make_body_with_member('"note": {"a": 1, "a": [2]}'): [],
    '{"trip_distance": null, ' + VALID_BODY[1:]: [],
    VALID_BODY.replace("PULocationID", "PU\\u004cocationID"): [],
    make_body_with_member('"PULocationID": 0'): ["pu_zone"],
    make_body_with_member('"PULocationID": true'): ["pu_zone"],
    make_body_with_member('"PULocationID": "7\\n"'): ["pu_zone"],
    make_body_with_member('"DOLocationID": 1e300'): ["do_zone"],
    make_body_with_member('"trip_distance": 1e999'): ["distance"],
    make_body_with_member('"trip_distance": "NaN"'): ["distance"],
    make_body_with_member('"trip_distance": "+2"'): ["distance"],
    make_body_with_member('"trip_distance": ".5"'): ["distance"],
    VALID_BODY.lower(): ["do_zone", "pu_zone"],
    "{}": ALL_FIELDS,
    **dict.fromkeys(
        [
            None,
            "",
            "null",
            "7",
            json.dumps(VALID_BODY),
            f"[{VALID_BODY}]",
            f"{VALID_BODY} x",
            f"{VALID_BODY}]",
            f"{VALID_BODY}, 1]",
            f"{VALID_BODY}, {VALID_BODY}",
            VALID_BODY + VALID_BODY,
            VALID_BODY[:-1],
            VALID_BODY.replace('"', "'"),
            make_body_with_member(""),
            make_body_with_member('"x": NaN'),
            make_body_with_member('"x": 01'),
            make_body_with_member('"x": "tab\there"'),
            make_body_with_member('"x": 1 /* comment */'),
        ],
        ["malformed"],
    ),
}
BATCH_BODIES = {
    f'{{"trips": 1, "trips": [{VALID_BODY}]}}': [],
    f'{{"trips": [{VALID_BODY}], "trips": 1}}': ["malformed"],
    json.dumps({"trips": f"[{VALID_BODY}]"}): ["malformed"],
    json.dumps({"trips": [VALID_BODY]}): ALL_FIELDS,
    f'{{"trips": [[{VALID_BODY}], {VALID_BODY}]}}': ALL_FIELDS,
    '{"trips": []}': ["empty"],
    json.dumps({"trips": [None] * 1001}): [*ALL_FIELDS, "too_many"],
}


@pytest.mark.parametrize(
    ("endpoint", "cases"),
    [("/predict", SINGLE_BODIES), ("/predict/batch", BATCH_BODIES)],
)
def test_validation_reports_rejection_reasons_per_body(spark, endpoint, cases):
    rows = [(request_id, endpoint, body) for request_id, body in enumerate(cases)]
    requests_df = create_small_dataframe(
        spark, rows, "request_id bigint, endpoint string, body string"
    )
    assert {
        row.body: row.reasons
        for row in validate_requests(parse_requests(requests_df)).collect()
    } == cases


def test_duplicate_json_keys_use_last_value_at_every_nesting_level(spark):
    cases = {
        '{"a": {"b": [1]}, "a": {"b": [2], "b": [3]}}': 3,
        '{"a": {"b": [1]}, "a": null}': None,
        '{"a": {"b": [-1.5e1, "later values are not looked at"]}}': -15,
    }
    responses_df = create_small_dataframe(
        spark, ([body] for body in cases), "body string"
    )
    assert (
        dict(with_json_number(responses_df, "body", "$.a.b[0]", "number").collect())
        == cases
    )


def test_json_parsing_preserves_allow_duplicate_keys_config(spark):
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    responses_df = create_small_dataframe(spark, [['{"a": 1, "a": 2}']], "body string")
    with settings(spark, {conf_key: "false"}):
        parsed_df = with_json_number(responses_df, "body", "$.a", "number")
        assert spark.conf.get(conf_key) == "false"
        assert [row.number for row in parsed_df.union(parsed_df).collect()] == [2, 2]
        spark.conf.unset(conf_key)
        assert (
            with_json_number(responses_df, "body", "$.a", "number").first().number == 2
        )
        assert spark.conf.get(conf_key, None) is None


@pytest.fixture
def log_dir(odd_dir, tmp_path):
    bodies = {
        1: f'{{"trips": [{OTHER_VALID_BODY}, {VALID_BODY}, {OTHER_VALID_BODY}]}}',
        2: f'{{"trips": [{VALID_BODY}, {{}}]}}',
    }
    rows = [
        {"request_id": request_id, "endpoint": "/predict/batch", "body": body}
        for request_id, body in bodies.items()
    ]
    add_file(tmp_path / "data", "api_requests", rows * 2)
    return copy_tables(odd_dir, tmp_path / "data", "saved_models")


def test_validation_writes_valid_trips_and_quarantines_invalid_requests(
    spark, log_dir, tmp_path
):
    serving.request_validation(spark, log_dir, str(tmp_path))
    trips = sorted(spark.read.parquet(f"{tmp_path}/requested_trips").collect())
    assert trips == [(1, 0, 1, 2, 9.0), (1, 1, 7, 7, 2.5), (1, 2, 1, 2, 9.0)]
    [rejected] = spark.read.parquet(f"{tmp_path}/quarantined_requests").collect()
    assert (rejected.request_id, rejected.reasons) == (
        2,
        ALL_FIELDS,
    ) and VALID_BODY in rejected.body


def test_scoring_writes_one_json_response_per_accepted_request(
    spark, log_dir, tmp_path
):
    result = serving.request_scoring(spark, log_dir, str(tmp_path))
    lines = [
        line
        for file in tmp_path.glob("responses/*.json")
        for line in file.read_text().splitlines()
    ]
    [response] = map(json.loads, lines)
    assert [response] == collect_records(result)
    assert [prediction["pu_location_id"] for prediction in response["predictions"]] == [
        1,
        7,
        1,
    ]
