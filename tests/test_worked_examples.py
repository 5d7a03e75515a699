"""Test report jobs on small tables against hand-computed expected values."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from modelyard import catalog
from modelyard.operators import saved_models
from tests.odd_tables import make_trip
from tests.support import add_file, collect_records

NOON = datetime(2025, 3, 3, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends rows to the named tables, runs a job, and returns the filtered rows as sorted tuples."""

    def run_job(job_name, condition="true", **tables):
        for table, rows in tables.items():
            add_file(tmp_path, table, rows)
        result_df = catalog.get_jobs()[job_name](spark, str(tmp_path)).filter(condition)
        rows = (row.values() for row in collect_records(result_df, *result_df.columns))
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_job


def prediction(
    prediction_id, minutes, batch_id="b1", version="2", run_id=None, pickup=1
):
    model = {
        "model_name": "eta",
        "model_version": version,
        "run_id": run_id,
        "predicted_duration_minutes": minutes,
    }
    route = {"pu_location_id": pickup, "do_location_id": 2}
    return {
        "prediction_id": prediction_id,
        "batch_id": batch_id,
        "prediction_timestamp": NOON,
        **model,
        **route,
    }


def make_experiment_run(
    run_id, offset_hours, parent_run_id=None, status="FINISHED", trial=None, **metrics
):
    run_info = {
        "run_id": run_id,
        "experiment": "eta",
        "parent_run_id": parent_run_id,
        "run_status": status,
    }
    run_data = {
        "params": {"depth": run_id, "b": "1"},
        "metrics": metrics,
        "tags": {"trial_number": trial or ""},
    }
    return {**run_info, "start_time": NOON + timedelta(hours=offset_hours), **run_data}


def make_saved_models():
    """Build a linear model and a newer boosted model, both with a base value of 5.

    The linear model adds 2 per mile, plus 1 on route 1_2. The boosted model has two
    decision stumps: one adds 2 or 6 depending on distance, the other adds 3 on route 1_2.
    """

    def make_model(model_dir, kind, offset_hours, metadata, **overrides):
        metadata_json = json.dumps(
            {
                "model_name": "eta",
                "rmse": 4.5,
                "timestamp": "20250102_030405",
                **metadata,
            },
            indent=1,
        )
        artifact_info = {
            "model_dir": model_dir,
            "modified_at": NOON + timedelta(hours=offset_hours),
            "kind": kind,
        }
        return {
            **artifact_info,
            "metadata_json": metadata_json,
            "base_value": 5.0,
            "weights": [],
            "nodes": [],
            **overrides,
        }

    def make_stump(tree_no, feature, threshold, low_value, high_value):
        split = {
            "node_no": 0,
            "feature": feature,
            "threshold": threshold,
            "low_node": 1,
            "high_node": 2,
        }
        leaves = [
            {"node_no": 1, "leaf_value": low_value},
            {"node_no": 2, "leaf_value": high_value},
        ]
        return [{"tree_no": tree_no, **node} for node in (split, *leaves)]

    weights = [
        {"feature": "trip_distance", "weight": 2.0},
        {"feature": "PU_DO=1_2", "weight": 1.0},
    ]
    nodes = make_stump(0, "trip_distance", 2.5, 2.0, 6.0) + make_stump(
        1, "PU_DO=1_2", 0.5, 0.0, 3.0
    )
    linear_model = make_model("line", "linear", 0, {"version": 10}, weights=weights)
    return [
        linear_model,
        make_model("trees", "boosted", 1, {"version": "9", "run_id": "r"}, nodes=nodes),
    ]


@pytest.mark.parametrize("table_bytes", [saved_models.TABLE_BYTES, 0])
def test_saved_model_backtest_takes_high_branch_at_split_threshold(
    run, monkeypatch, table_bytes
):
    monkeypatch.setattr(saved_models, "TABLE_BYTES", table_bytes)
    # Both trips take 10 minutes. The linear model predicts 11 and 9; the boosted model, 5 + 6 + 3 = 14 and 5 + 2 + 0 = 7.
    trips = [make_trip(miles=2.5), make_trip(pickup=2, dropoff=1, miles=2.0)]
    assert run(
        "saved_model_backtest", saved_models=make_saved_models(), trips=trips
    ) == [
        ("line", "2025-01", 2, 1, 1, 0),
        ("trees", "2025-01", 2, 3.5, math.sqrt(12.5), 100 * (1 - math.sqrt(12.5))),
    ]


def test_saved_model_catalog_deploys_latest_model_per_kind(run):
    linear_model, boosted_model = make_saved_models()
    trained_at = datetime(2025, 1, 2, 3, 4, 5)
    assert run(
        "saved_model_catalog",
        saved_models=[
            linear_model,
            {**linear_model, "model_dir": "early"},
            boosted_model,
        ],
    ) == [
        ("early", "linear", "eta", "10", "local", 4.5, trained_at, False),
        ("line", "linear", "eta", "10", "local", 4.5, trained_at, True),
        ("trees", "boosted", "eta", "9", "r", 4.5, trained_at, True),
    ]


def test_request_linear_scoring_accepts_only_integer_zone_ids(run):
    zones = ["1", '"1.0"', "3e2", "1.00000000000000000001", "15e-1"]
    bodies = [
        f'{{"PULocationID": {zone}, "DOLocationID": 2, "trip_distance": -4}}'
        for zone in zones
    ]
    requests = [
        {"request_id": n, "endpoint": "/predict", "body": body}
        for n, body in enumerate(bodies)
    ]
    assert run(
        "request_linear_scoring",
        saved_models=make_saved_models(),
        api_requests=requests * 2,
    ) == [
        (0, "1_2", -4, True, -2),
        (1, "1_2", -4, True, -2),
        (2, "300_2", -4, False, -3),
        (3, None, None, None, None),
        (4, None, None, None, None),
    ]


def test_drift_chi_square_with_unequal_sample_sizes(run):
    # Observed counts (30, 10, 0) and (10, 5, 5) give expected counts (80/3, 10, 10/3) and (40/3, 5, 5/3).
    counts = {"2025-01": (30, 10, 0), "2025-02": (10, 5, 5)}
    trips = [
        make_trip(month, pickup=zone)
        for month in counts
        for zone, n in enumerate(counts[month])
        for _ in range(n)
    ]
    statistic = 5 / 12 + 10 / 3 + 5 / 6 + 20 / 3
    assert run("drift_chi_square", "feature LIKE '%location_id'", trips=trips) == [
        ("2025-02", "do_location_id", 1, 0, 1, False),
        ("2025-02", "pu_location_id", 3, statistic, math.exp(-statistic / 2), True),
    ]


def test_drift_psi_with_unequal_sample_sizes(run):
    trips = [make_trip(miles=float(miles)) for miles in range(1, 11)] * 2
    trips += [make_trip("2025-02", miles=miles) for miles in (1.0, 1.5, 9.5, 50.0)]
    psi = (
        2 * 0.15 * math.log(2.5)
        + 0.4 * math.log(5)
        + 7 * (0.0001 - 0.1) * math.log(0.001)
    )
    bin_counts = [1, 1, 0, 0, 0, 0, 0, 0, 0, 2]
    actual = run("drift_psi", "feature = 'trip_distance'", trips=trips)
    assert actual == [("2025-02", "trip_distance", [2] * 10, bin_counts, psi)]


def test_drift_moment_shift_and_drift_zone_shift(run):
    trips = [
        make_trip(miles=1.0),
        make_trip(miles=3.0),
        make_trip(pickup=5, miles=None),
        make_trip("2025-02", miles=5.0),
    ]
    trips += [
        make_trip("2025-02", pickup=999, miles=None),
        make_trip("2025-02", pickup=None, miles=None),
    ]
    actual = run("drift_moment_shift", "feature = 'trip_distance'", trips=trips)
    assert actual == [("2025-02", "trip_distance", 2, 5, math.sqrt(2), None, 150)]
    assert [row[2:] for row in run("drift_zone_shift", "side = 'pickup'")] == [
        (1, 2, 1, "both"),
        (5, 1, 0, "reference_only"),
        (999, 0, 1, "current_only"),
    ]


def test_trip_quality_report(run):
    # A default test trip has non-null values in 5 of its 13 columns.
    december_trips = [
        make_trip("2024-12", 59, 0, 266, 0.0),
        make_trip("2024-12", 3600, 1, 265, 100.0),
    ]
    december_trips += [
        make_trip("2024-12", 3601, 1, 1, 101.0),
        make_trip("2024-12", None, None, None, None),
    ]
    assert run("trip_quality_report", trips=[*december_trips, make_trip()]) == [
        (
            "2024-12",
            4,
            100 * (3 * 8 + 12) / 52,
            25,
            50,
            50,
            None,
            ["size", "nulls"],
            False,
        ),
        ("2025-01", 1, 100 * 8 / 13, 0, 0, 0, 0.25, ["size", "nulls", "volume"], False),
    ]


def test_trip_distinct_codes_and_trip_null_rates(run):
    non_null_fields = {
        "passenger_count": 0,
        "fare_amount": 0.0,
        "tip_amount": 0.0,
        "payment_type": 1,
        "store_and_fwd_flag": "",
    }
    trips = [
        make_trip(rate_code=10, **non_null_fields),
        make_trip(rate_code=2, miles=None, **non_null_fields),
        make_trip(seconds=1, **non_null_fields),
    ]
    assert [row[1:] for row in run("trip_distinct_codes", trips=trips)] == [
        ("passenger_count", [0], False),
        ("payment_type", [1], False),
        ("rate_code", [2, 10], True),
        ("trip_type", [], True),
    ]
    null_rates = [
        row[1:] for row in run("trip_null_rates", "rank IN (1, 2, 3, 10, 11)")
    ]
    assert null_rates == [
        ("do_location_id", 0, 0, 3),
        ("store_and_fwd_flag", 0, 0, 10),
        ("trip_distance", 1, 0.5, 2),
        ("trip_type", 2, 1, 1),
    ]


def test_trip_route_vocabulary_and_trip_period_pairs(run):
    trips = [
        make_trip("2024-12"),
        make_trip("2024-12"),
        make_trip("2024-12", pickup=10),
        make_trip(),
        make_trip(pickup=3),
        make_trip(pickup=3),
    ]
    feature_names = ["PU_DO=10_2", "PU_DO=1_2", "trip_distance"]
    actual = run("trip_route_vocabulary", "file_month = '2024-12'", trips=trips)
    assert [row[1:] for row in actual] == list(
        zip(feature_names, (0, 1, 2), (1, 2, 3), strict=True)
    )
    assert run("trip_period_pairs") == [
        ("2024-12", "2025-01", 3, 3, 3, feature_names, 1, 2),
        (
            "2025-01",
            "2025-02",
            3,
            0,
            3,
            ["PU_DO=1_2", "PU_DO=3_2", "trip_distance"],
            0,
            0,
        ),
    ]


def test_users_binary_encode_indexes_only_training_categories(run):
    # The MD5 of 'a' starts with 0cc1, which puts that user in the test split; the other hashes sort after 3333.
    locations = {"a": "new", "b": "Zug", "c": "aachen", "d": None, "e": "Bern"}
    users = [
        {"user_id": user_id, "user_location": location}
        for user_id, location in locations.items()
    ]
    assert [
        row[2:]
        for row in run(
            "users_binary_encode", "column_name = 'user_location'", promo_users=users
        )
    ] == [
        ("test", 0, [0, 0, 0]),
        ("train", 3, [0, 1, 1]),
        ("train", 4, [1, 0, 0]),
        ("train", 2, [0, 1, 0]),
        ("train", 1, [0, 0, 1]),
    ]


def test_promo_confusion_matrix_treats_probability_at_threshold_as_positive(run):
    cases = enumerate([(0.5, 1), (0.9, 1), (0.49, 1), (0.5, 0), (None, 1), (0.1, None)])
    scores = [
        {"score_id": n, "model_version": "1", "probability": p, "outcome": outcome}
        for n, (p, outcome) in cases
    ]
    actual = run("promo_confusion_matrix", promo_scores=scores * 2)
    assert actual == [("1", 0, 0, 0), ("1", 0, 1, 1), ("1", 1, 0, 1), ("1", 1, 1, 2)]


def test_demand_calendar_baseline_and_demand_seasonal_profile(run):
    # Day offsets from a Monday in January: 10 is a Thursday, 30 a Wednesday and 70 a Monday.
    units_by_offset = {0: 100, 10: 0, 30: 200, 70: 201}
    demand_rows = [
        {
            "series_id": 1,
            "sale_date": date(2024, 1, 15) + timedelta(n),
            "units_sold": units_by_offset[n],
        }
        for n in units_by_offset
    ]
    baseline = run("demand_calendar_baseline", daily_demand=demand_rows * 2)
    assert [row[2:7] for row in baseline] == [
        (0, -20, -30, 150, -50),
        (1.5, 10, -30, 182, -182),
        (4.5, 0, -15, 190, 10),
        (10.5, -20, 0, 190, 11),
    ]
    assert baseline[0][7] == 12
    assert [row[1:] for row in run("demand_seasonal_profile", "period < 3")] == [
        ("month", 1, 2, 50),
        ("month", 2, 1, 200),
        ("weekday", 0, 2, 150.5),
        ("weekday", 2, 1, 200),
    ]


def test_demand_lag_correlation_with_alternating_series(run):
    demand_rows = [
        {
            "series_id": 1,
            "sale_date": date(2024, 1, 1) + timedelta(3 * n),
            "units_sold": n % 2,
        }
        for n in range(34)
    ]
    assert {
        row[1]: row[2:]
        for row in run("demand_lag_correlation", daily_demand=demand_rows)
    } == {
        **dict.fromkeys(["lag_1", "lag_7", "rolling_7"], (4, -1)),
        **dict.fromkeys(["lag_14", "lag_30"], (4, 1)),
        **dict.fromkeys(["rolling_14", "rolling_30"], (4, None)),
    }


def test_prediction_store_stats_prediction_batch_stats_and_drift_unseen_routes(run):
    predictions = [
        prediction(1, 2.0),
        prediction(2, 6.0, pickup=9),
        prediction(3, 10.0, "b2", "10", pickup=9),
    ]
    assert run("prediction_store_stats", predictions=predictions) == [
        (3, 2, ["10", "2"], 6, 2, 10, math.sqrt(32 / 3))
    ]
    assert [row[-4:] for row in run("prediction_batch_stats")] == [
        (4, 2, 6, 2),
        (10, 10, 10, 0),
    ]
    assert [row[:3] for row in run("drift_unseen_routes", trips=[make_trip()])] == [
        (9, 2, 2)
    ]


def test_prediction_lineage_and_registry_model_catalog(run):
    predictions = [
        prediction(1, 1.0, run_id="r"),
        prediction(2, 1.0, "b2", run_id="local"),
    ]
    predictions += [prediction(3, 1.0, version="02")]
    changes = [
        (2, "create", None),
        (2, "stage", "Production"),
        (1, "create", None),
        (1, "stage", "Staging"),
    ]
    common_fields = {"event_time": NOON, "model_name": "eta", "run_id": "r"}
    columns = ("event_id", "model_version", "event_type", "stage")
    events = [
        common_fields | dict(zip(columns, (event_id, *change), strict=True))
        for event_id, change in enumerate(changes)
    ]
    tables = {
        "predictions": predictions,
        "registry_events": events * 2,
        "experiment_runs": [make_experiment_run("r", 0, rmse=4.0)],
    }
    assert run("prediction_lineage", **tables) == [
        ("eta", "02", 1, 1, False, None, 0, None, None),
        ("eta", "2", 2, 2, True, "r", 1, "eta", 4),
    ]
    assert run("registry_model_catalog") == [("eta", 2, NOON, 1, 2, 1)]


def test_service_hourly_rates(run):
    cases = enumerate(
        [
            (0, 399, 10.0),
            (10, 400, 30.0),
            (59, 599, None),
            (59, None, None),
            (60, 600, None),
        ]
    )
    columns = ("request_id", "endpoint", "received_at", "status_code", "latency_ms")
    rows = [
        (n, "/predict", NOON + timedelta(minutes=minute), *rest)
        for n, (minute, *rest) in cases
    ]
    assert run(
        "service_hourly_rates",
        api_requests=[dict(zip(columns, row, strict=True)) for row in rows * 2],
    ) == [
        (NOON, "/predict", 4, 4 / 3600, 1, 1, 0.5, 20, 30),
        (NOON + timedelta(hours=1), "/predict", 1, 1 / 3600, 0, 0, 0, None, None),
    ]


def test_run_baseline_comparison_run_study_summary_and_run_experiment_catalog(run):
    top_level_runs = [
        make_experiment_run("a", 0, rmse=8.0, r2=-0.5),
        make_experiment_run("b", 1, rmse=7.0),
        make_experiment_run("c", 2, rmse=6.0, r2=0.25),
    ]
    trial_runs = [
        make_experiment_run("t1", 3, "c", trial="7", rmse=5.0),
        make_experiment_run("t2", 3, "c", trial="2", rmse=5.0),
    ]
    failed_runs = [
        make_experiment_run("d", 4, status="FAILED", rmse=1.0),
        make_experiment_run("t3", 3, "c", "KILLED", rmse=1.0),
    ]
    assert run(
        "run_baseline_comparison",
        experiment_runs=top_level_runs + trial_runs + failed_runs,
    ) == [
        ("eta", "r2", "c", 0.25, None, -0.5, 150),
        ("eta", "rmse", "c", 6, 7, 8, 25),
    ]
    assert run("run_study_summary") == [
        ("c", 3, 2, 5, 2, ["b=1", "depth=t2"], ["t2", "t1"])
    ]
    assert run("run_experiment_catalog") == [
        ("eta", 7, 5, 2, 3, 1, NOON, NOON + timedelta(hours=4))
    ]


def make_served_prediction(
    prediction_id, minutes, offset_days=0, version="2", **overrides
):
    return {
        **prediction(prediction_id, minutes, version=version),
        "prediction_timestamp": NOON + timedelta(offset_days),
        **overrides,
    }


def make_actual_report(prediction_id, minutes, offset_hours=0):
    return {
        "prediction_id": prediction_id,
        "actual_duration_minutes": minutes,
        "reported_at": NOON + timedelta(hours=offset_hours),
    }


def kolmogorov_tail_probability(x):
    return 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 100)
    )


def test_live_error_by_day_handles_date_gaps_unlabeled_days_and_tied_reports(run):
    predictions = [
        make_served_prediction(prediction_id, 10.0, day)
        for prediction_id, day in enumerate([0, 0, 0, 1, 3, 4, 5])
    ]
    tied_reports = [
        make_actual_report(0, 9.0),
        make_actual_report(0, 17.0),
        make_actual_report(0, None, 5),
    ]
    corrected_reports = [make_actual_report(1, 50.0), make_actual_report(1, 9.0, 200)]
    reports = [
        *tied_reports,
        *corrected_reports,
        *[make_actual_report(3, 12.0)] * 2,
        make_actual_report(4, 7.0),
        make_actual_report(6, 11.0),
        make_actual_report(99, 1.0),
    ]
    assert run("live_error_by_day", predictions=predictions, trip_actuals=reports) == [
        (date(2025, 3, 3), 3, 2, 3, 4, 5, None),
        (date(2025, 3, 4), 1, 1, 2, 2, 2, -3),
        (date(2025, 3, 6), 1, 1, -3, 3, 3, None),
        (date(2025, 3, 7), 1, 0, None, None, None, None),
        (date(2025, 3, 8), 1, 1, 1, 1, 1, None),
    ]


def test_live_error_by_version_and_live_residual_histogram(run):
    predictions = [
        make_served_prediction(0, 10.0),
        make_served_prediction(1, 15.0),
        make_served_prediction(2, 0.0),
        make_served_prediction(3, 8.0, 0, "3"),
        make_served_prediction(4, 1.0, 0, "4"),
    ]
    reports = [
        make_actual_report(0, 0.0),
        make_actual_report(1, 20.0),
        make_actual_report(2, 40.0),
        make_actual_report(3, 10.0),
    ]
    assert run(
        "live_error_by_version", predictions=predictions, trip_actuals=reports
    ) == [
        (
            "eta",
            "2",
            3,
            55 / 3,
            math.sqrt(575),
            1 - 1725 / 800,
            62.5,
            1,
            100 / 3,
            200 / 3,
        ),
        ("eta", "3", 1, 2, 2, None, 20, 0, 100, 100),
    ]
    assert [
        row[1:] for row in run("live_residual_histogram", "residual_count > 0")
    ] == [
        ("2", 0, -10, -9, 1),
        ("2", 15, 5, 6, 1),
        ("2", 49, 39, 40, 1),
        ("3", 25, 2, 2.02, 1),
    ]


def test_retrain_signal_triggers_on_each_condition_independently(run):
    predictions = [
        make_served_prediction(0, 10.0, 0, "aged", trip_distance=2.5),
        make_served_prediction(1, 10.0, 1, "fine", trip_distance=2.5),
    ]
    predictions += [
        make_served_prediction(prediction_id, 10.0, day, "worse", trip_distance=2.5)
        for prediction_id, day in ((2, 5), (3, 6), (4, 7))
    ]
    predictions += [
        make_served_prediction(prediction_id, 10.0, 30, "moved", trip_distance=9.0)
        for prediction_id in range(5, 9)
    ]
    tables = {
        "predictions": predictions,
        "trip_actuals": [make_actual_report(2, 12.0), make_actual_report(3, 12.25)],
        "trips": [make_trip()] * 4,
    }
    assert [row[1:] for row in run("retrain_signal", **tables)] == [
        ("aged", 30, 0, None, None, True, False, False, True),
        ("fine", 29, 0, None, None, False, False, False, False),
        ("moved", 0, 1, None, None, False, True, False, True),
        ("worse", 25, 0, 2, 2.25, False, False, True, True),
    ]


def test_prediction_drift_by_version_orders_by_first_served_and_includes_rollbacks(run):
    predictions = [
        make_served_prediction(0, 1.0, 0, "9"),
        make_served_prediction(1, 2.0, 9, "9"),
        make_served_prediction(2, 2.0, 1, "10"),
        make_served_prediction(3, 3.0, 1, "10"),
    ]
    assert run("prediction_drift_by_version", predictions=predictions) == [
        ("eta", "10", "9", 2, 2, 0.5, kolmogorov_tail_probability(0.5), False)
    ]


def test_drift_ks_report_drift_jensen_shannon_and_drift_serving_report(run):
    trips = [
        make_trip(miles=1.0),
        make_trip(miles=2.0, pickup=5),
        make_trip(seconds=30, miles=99.0),
    ]
    trips += [
        make_trip("2025-02", 630, miles=3.0),
        make_trip("2025-02", 630, miles=None),
    ]
    assert [row[1:] for row in run("drift_ks_report", trips=trips)] == [
        ("do_location_id", 2, 2, 0, 1, False),
        ("duration", 2, 2, 1, kolmogorov_tail_probability(1), False),
        ("pu_location_id", 2, 2, 0.5, kolmogorov_tail_probability(0.5), False),
        (
            "trip_distance",
            2,
            1,
            1,
            kolmogorov_tail_probability(math.sqrt(2 / 3)),
            False,
        ),
    ]
    js_divergence = (math.log(2 / 3) / 2 + math.log(2) / 2 + math.log(4 / 3)) / 2
    assert [row[1:] for row in run("drift_jensen_shannon")] == [
        ("do_location_id", 1, 0),
        ("duration", 1, 0),
        ("pu_location_id", 2, js_divergence),
        ("route", 2, js_divergence),
    ]
    assert run(
        "drift_serving_report",
        predictions=[
            make_served_prediction(n, 9.0, trip_distance=2.0) for n in range(8)
        ],
    ) == [
        ("do_location_id", "chi_square", 2, 8, 0, 1, False),
        (
            "pu_location_id",
            "chi_square",
            2,
            8,
            40 / 9,
            math.erfc(math.sqrt(20 / 9)),
            True,
        ),
        (
            "trip_distance",
            "ks",
            2,
            8,
            0.5,
            kolmogorov_tail_probability(0.5 * math.sqrt(1.6)),
            False,
        ),
    ]


def test_promo_roc_auc_and_promo_threshold_report(run):
    cases = [(0.9, 1), (0.5, 1), (0.5, 0), (0.2, 0), (0.1, 0), (0.7, None), (None, 1)]
    rows = [
        {"score_id": n, "model_version": "1", "probability": p, "outcome": y}
        for n, (p, y) in enumerate(cases)
    ]
    assert run("promo_roc_auc", promo_scores=rows + rows[:2]) == [("1", 2, 3, 5.5 / 6)]
    assert [row[2:] for row in run("promo_threshold_report", "threshold = 0.5")] == [
        ("0", 1, 2 / 3, 0.8, 3, 0.8),
        ("1", 2 / 3, 1, 0.8, 2, 0.8),
        ("macro", 5 / 6, 5 / 6, 0.8, 5, 0.8),
        ("weighted", 13 / 15, 0.8, 0.8, 5, 0.8),
    ]


def test_weather_first_forecast_extracts_first_temperature_from_valid_json(run):
    # Synthetic responses, some deliberately truncated or with incorrectly cased keys.
    arrays = [
        "[21.5, 3]",
        '[7, "x"]',
        '["8.25"]',
        "[null, 4]",
        "[]",
        "5",
        '[1], "temperature_2m": [2]',
    ]
    bodies = [f'{{"hourly": {{"temperature_2m": {array}}}}}' for array in arrays]
    bodies += [bodies[0][:-1], bodies[0].title(), None]
    actual = run(
        "weather_first_forecast",
        weather_responses=[{"fetch_id": n, "body": b} for n, b in enumerate(bodies)],
    )
    assert [row[3] for row in actual] == [
        21.5,
        7,
        8.25,
        None,
        None,
        None,
        2,
        None,
        None,
        None,
    ]


def test_users_describe_and_users_measure_histograms_exclude_nulls(run):
    users = [(1.0, 0), (2.0, 0), (4.0, 1), (11.0, 1), (None, 1)]
    rows = [
        {"user_id": str(value), "avg_order_value": value, "give_promotion": label}
        for value, label in users
    ]
    assert run("users_describe", "feature = 'avg_order_value'", promo_users=rows) == [
        (
            "avg_order_value",
            4,
            1,
            4.5,
            math.sqrt(61 / 3),
            1,
            1.75,
            3,
            5.75,
            11,
            6 / math.sqrt(61),
        )
    ]
    bin_counts = [1, 1, 0, 1, 0, 0, 0, 0, 0, 1]
    assert run("users_measure_histograms") == [
        ("avg_order_value", n, n + 1, n + 2, bin_counts[n]) for n in range(10)
    ]
