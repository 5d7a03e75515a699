"""Small input tables covering edge cases that production data may contain.

All data is synthetic. Each table is skewed so that one key holds about a third of the rows, and the data
includes nulls, duplicates, ties, gaps and groups too small or too uniform for their statistics to be defined.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support import add_file

# The last two values sort in opposite order by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "Unknown",
    "a",
    "A",
    "a ",
    "café",
    "café",
    'x,"y"\n\\z',
    "～",
    "\U0001f695",
]
ZONES = [7, 7, 7, 7, 1, 2, 10, 118, 265, 266, -1]

# Shortly before some time zones skip an hour for daylight saving time.
DST_TRANSITION = datetime(2025, 3, 9, 1, 30)


def write_edge_case_tables(data_dir):
    """Write each edge-case table as two files, with its rows in random order."""
    draw = random.Random(7)
    for table, build in BUILDERS.items():
        rows = build(draw)
        draw.shuffle(rows)
        add_file(data_dir, table, rows[::2])
        add_file(data_dir, table, rows[1::2])
    return str(data_dir)


def write_learnable_tables(data_dir):
    """Write the edge-case tables plus enough regular rows for a model to learn a synthetic signal."""
    draw = random.Random(8)
    learnable_builders = {
        "trips": _build_learnable_trips,
        "promo_users": _build_learnable_users,
        "daily_demand": _build_learnable_demand,
        "registry_events": _build_duration_model_events,
    }
    for table, build in learnable_builders.items():
        add_file(data_dir, table, build(draw))
    return write_edge_case_tables(data_dir)


def make_trip(
    month="2025-01", seconds=600, pickup=1, dropoff=2, miles=2.5, **overrides
):
    """Build a trip record. Extra keyword arguments add or override columns."""
    return {
        "file_month": month,
        "pickup_datetime": DST_TRANSITION,
        "dropoff_datetime": (
            None if seconds is None else DST_TRANSITION + timedelta(seconds=seconds)
        ),
        "pu_location_id": pickup,
        "do_location_id": dropoff,
        "trip_distance": miles,
        **overrides,
    }


def _randomly_null(draw, value, null_probability=0.1):
    return None if draw.random() < null_probability else value


def _with_duplicates(draw, rows):
    return rows + draw.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)


def _build_trips(draw):
    def make_random_trip(month, **overrides):
        seconds = draw.choice(
            [
                60,
                3600,
                59.999999,
                3600.000001,
                -5,
                None,
                414,
                *draw.sample(range(60, 3600), 20),
            ]
        )
        miles = draw.choice(
            [
                0.0,
                -1.5,
                100.0,
                250.0,
                2.0,
                2.0,
                2.0,
                *(draw.randrange(900) / 100 for _ in range(9)),
            ]
        )
        row = make_trip(
            month,
            seconds,
            *(_randomly_null(draw, draw.choice(ZONES)) for _ in range(2)),
            _randomly_null(draw, miles),
        )
        codes = {
            name: _randomly_null(draw, draw.randrange(4))
            for name in ("rate_code", "payment_type", "vendor_id")
        }
        flag = _randomly_null(draw, draw.choice(["Y", "n ", ""]))
        fare = _randomly_null(draw, draw.uniform(-5, 60))
        return {
            **row,
            **codes,
            "store_and_fwd_flag": flag,
            "fare_amount": fare,
            "trip_type": 1.0,
            **overrides,
        }

    return _with_duplicates(
        draw,
        [
            make_trip("2025-01", 414, 7, 7, 2.0),
            *(
                make_random_trip(month)
                for month in ("2025-01", "2025-02")
                for _ in range(150)
            ),
            *(
                make_random_trip("2024-12", trip_distance=None, payment_type=None)
                for _ in range(30)
            ),
            make_trip("2025-02", pickup=99, dropoff=98),
            make_trip("2025-04", seconds=30),
            make_trip("2025-05"),
        ],
    )


def _build_batch_inputs(draw):
    def make_row(row_id, batch_id, hours, miles):
        zones = {
            column: _randomly_null(draw, draw.choice(ZONES))
            for column in ("pu_location_id", "do_location_id")
        }
        modified_at = DST_TRANSITION + timedelta(hours=hours)
        return {
            "row_id": row_id,
            "batch_id": batch_id,
            "modified_at": modified_at,
            "trip_distance": miles,
            **zones,
        }

    batch_ids = ["20250215_020000", "20250301_000000", "20250302_000000"]
    distances = [None, 0.0, -0.0, -2.0, 2.0, 3.5, 5.0, 100.0, 100.5]
    rows = [
        make_row(
            n * 100_000,
            draw.choice(batch_ids),
            draw.randrange(3),
            draw.choice(distances),
        )
        for n in range(90)
    ]
    return _with_duplicates(draw, [*rows, make_row(-1, "20250401_000000", 1, None)])


def _build_saved_models(draw):
    def build_tree(tree_no, depth, nodes):
        node = {"tree_no": tree_no, "node_no": len(nodes)}
        nodes.append(node)
        if depth == 0:
            node["leaf_value"] = draw.uniform(-3, 3)
            return nodes
        if draw.random() < 0.5:
            node |= {
                "feature": "trip_distance",
                "threshold": draw.choice([0.0, 2.0, 3.5, 7.25]),
            }
        else:
            node |= {
                "feature": f"PU_DO=7_{draw.choice(ZONES)}",
                "threshold": draw.choice([0.5, 0.5, 1, 0, 2]),
            }
        for child_key in ("low_node", "high_node"):
            node[child_key] = len(nodes)
            build_tree(tree_no, depth - 1, nodes)
        return nodes

    def make_model(model_dir, kind, hours, **extra_metadata):
        metadata = {
            "model_name": kind,
            "rmse": 4,
            "timestamp": "20250309_023000",
            **extra_metadata,
        }
        features = (
            ["trip_distance", "PU_DO=7_7", "PU_DO=1_2", "PU_DO=-1_266"]
            if kind == "linear"
            else []
        )
        depths = [0, 4, 5, 3] if kind == "boosted" else []
        return {
            "model_dir": model_dir,
            "modified_at": DST_TRANSITION + timedelta(hours=hours),
            "kind": kind,
            "metadata_json": json.dumps(metadata, indent=2),
            "base_value": draw.uniform(5, 15),
            "weights": [
                {"feature": feature, "weight": draw.uniform(-3, 3)}
                for feature in features
            ],
            "nodes": [
                node
                for tree_no, depth in enumerate(depths)
                for node in build_tree(tree_no, depth, [])
            ][::-1],
        }

    return [
        make_model("v9", "boosted", 1, version=9, run_id=None),
        make_model("v10", "boosted", 1, version="10", run_id="run-1"),
        make_model("v2", "linear", 0, version="2"),
        make_model("v1", "linear", 0, version=1, run_id="run-2"),
    ]


def _predictions(draw):
    def make_row(index):
        day_offset = draw.choice([-36, -35, -33, -14, -13, -12, 0, 0, 0, 0, 1])
        return {
            "prediction_id": index * 50_000,
            "pu_location_id": draw.choice(ZONES),
            "do_location_id": draw.choice([*ZONES, 500]),
            "trip_distance": draw.choice([2.0, draw.randrange(1200) / 100]),
            "predicted_duration_minutes": (
                draw.choice([10.0, 10.0, draw.uniform(-1, 32)]) if index else 4000.0
            ),
            "model_name": (
                draw.choice(["eta", "eta", "eta", "ETA"]) if index else "unknown"
            ),
            "model_version": (
                draw.choice(["7", "7", "7", "1", "2", "10", "01", ""])
                if index
                else "unknown"
            ),
            "model_stage": "Production",
            "batch_id": draw.choice(
                ["20250215_020000", "20250215_020000 ", "20250302_000000", "", "a/b=c%"]
            ),
            "prediction_timestamp": DST_TRANSITION
            + timedelta(days=day_offset, minutes=draw.choice([0, 30, 45])),
            "run_id": draw.choice([None, "local", "run-1", "run-2"]),
        }

    return [make_row(index) for index in range(240)]


def _build_trip_actuals(draw):
    def make_row(index):
        day_offset = draw.choice([-35, -13, -12, 0, 1, 1, 2])
        return {
            "prediction_id": index * 50_000,
            "actual_duration_minutes": draw.choice(
                [None, 0.0, 15.0, draw.uniform(1, 40), draw.uniform(1, 40)]
            ),
            "reported_at": DST_TRANSITION
            + timedelta(days=day_offset, minutes=draw.choice([0, 30])),
        }

    return _with_duplicates(
        draw,
        [
            make_row(draw.choice([5, draw.randrange(260), draw.randrange(260)]))
            for _ in range(400)
        ],
    )


def _build_api_requests(draw):
    def make_trip_payload():
        zones = [*ZONES[:8] * 4, 266, 0, 7.0, 7.5, "7", "07", " 7", True, None, [7]]
        distances = [*[2.0, 3.5, 8, 100] * 5, 0, 100.01, "2.5", "1e1", "far", None]
        body = {"PULocationID": draw.choice(zones), "DOLocationID": draw.choice(zones)}
        return draw.choice(
            [*[{**body, "trip_distance": draw.choice(distances)}] * 15, body, None, 3]
        )

    def make_row(index, endpoint, body):
        return {
            "request_id": index * 100_000,
            "received_at": DST_TRANSITION
            + timedelta(minutes=draw.choice([0, 5, 29.99, 30, 45, 200])),
            "endpoint": endpoint,
            "body": body,
            "status_code": draw.choice([200, 200, 399, 400, 499, 500, 599, 600, None]),
            "latency_ms": (
                None
                if endpoint == "/health"
                else _randomly_null(draw, draw.expovariate(0.05))
            ),
        }

    valid_trip = {"PULocationID": 7, "DOLocationID": 7, "trip_distance": 2.0}
    batches = [
        {"trips": [make_trip_payload() for _ in range(draw.randrange(4))]}
        for _ in range(40)
    ]
    batches += [
        {"trips": [valid_trip] * 1000},
        {"trips": [valid_trip] * 1001},
        {"trips": valid_trip},
        {"Trips": [valid_trip]},
        valid_trip,
    ]
    requests = [
        ("/predict", json.dumps(body))
        for body in (
            valid_trip,
            [valid_trip],
            *(make_trip_payload() for _ in range(60)),
        )
    ]
    requests += [("/predict/batch", json.dumps(body)) for body in batches]
    requests += [
        (path, text)
        for path in ("/predict", "/Predict", "/health")
        for text in (None, "", "{'a': 1", "{}x")
    ]
    return _with_duplicates(
        draw, [make_row(index, *request) for index, request in enumerate(requests)]
    )


def _build_weather_responses(draw):
    series = [
        [1.5, 2],
        [3],
        ["4.25"],
        [None, 1],
        [],
        ["warm", 1],
        [[1]],
        [-2e1, "x", {}],
        5,
        "[6]",
        {"0": 1},
    ]
    bodies = [json.dumps({"hourly": {"temperature_2m": values}}) for values in series]
    bodies += [
        None,
        "",
        "<html>",
        bodies[0][:-1],
        bodies[0] + "}",
        f"[{bodies[0]}]",
        bodies[0].upper(),
    ]
    common_fields = {
        "fetched_at": DST_TRANSITION,
        "latitude": draw.uniform(-90, 90),
        "longitude": 0.0,
    }
    return [
        {"fetch_id": fetch_id, "body": body, **common_fields}
        for fetch_id, body in enumerate(bodies)
    ]


def _build_promo_users(draw):
    def make_row(index):
        return {
            "user_id": f"USER-{index:06d}",
            "age_group": _randomly_null(draw, draw.choice(["18-25", "55+"])),
            "user_location": draw.choice(
                [None, *EDGE_CASE_TEXTS, *["big city"] * 8, f"village {index}"]
            ),
            "device_type": _randomly_null(draw, draw.choice(["Mobile", "mobile", ""])),
            "subscription_type": "Free",
            "days_since_registration": draw.choice([0, 1, 30, 48, 80, 240, 400]),
            "total_purchases": draw.randrange(8),
            "avg_order_value": draw.choice(
                [None, 10.0, 40.0, 70.0, 100.0, draw.uniform(10, 100)]
            ),
            "last_purchase_days": draw.choice([None, 999, draw.randrange(100)]),
            "sessions_last_30_days": draw.randrange(30),
            "time_on_site_minutes": _randomly_null(draw, draw.uniform(1, 120)),
            "pages_per_session": _randomly_null(draw, 0.1),
            "cart_abandonment_rate": None,
            "purchase_frequency": _randomly_null(draw, draw.uniform(0, 5), 0.7),
            "give_promotion": int(draw.random() < 0.3),
        }

    return [make_row(index) for index in range(203)]


def _build_promo_scores(draw):
    def make_row(score_id):
        version = draw.choice(["1", "1", "1", "10", "flat", "one outcome", "unscored"])
        fixed_scores = {"flat": 0.5, "unscored": None}
        score = fixed_scores.get(
            version,
            draw.choice([0.0, 0.3, 0.5, 0.7, 1.0, None, draw.random(), draw.random()]),
        )
        outcome = (
            1 if version == "one outcome" else _randomly_null(draw, draw.randrange(2))
        )
        return {
            "score_id": score_id,
            "user_id": "u",
            "model_version": version,
            "probability": score,
            "outcome": outcome,
        }

    return _with_duplicates(draw, [make_row(score_id) for score_id in range(200)])


def _build_daily_demand(draw):
    def make_row(series_id, day_offset):
        return {
            "series_id": series_id,
            "sale_date": date(2023, 11, 1) + timedelta(days=day_offset),
            "units_sold": 7 if series_id == 1 else draw.randrange(300),
            "temperature": _randomly_null(draw, draw.uniform(-5, 30)),
            "has_campaign": draw.randrange(2),
            "campaign_spend": _randomly_null(draw, 0.0),
            "avg_catalog_price": None,
        }

    lengths = [160, 50, 1, 30, 31, 35, 36, 47, 95]
    rows = [
        make_row(series_id, day_offset)
        for series_id, length in enumerate(lengths)
        for day_offset in draw.sample(range(430), length)
    ]
    return _with_duplicates(draw, rows)


def _build_experiment_runs(draw):
    def make_row(index):
        metric_values = [
            0.0,
            -0.5,
            2.0,
            2.0,
            math.nan,
            draw.uniform(0, 9),
            draw.uniform(0, 9),
        ]
        metric_names = ["rmse", "mae", "r2", "accuracy", "f1_macro", "RMSE"]
        trial = draw.choice([*map(str, range(12)), "-1", "x", "1.5", ""])
        tags = {
            "trial_number": trial,
            "model_family": draw.choice(EDGE_CASE_TEXTS),
            "rank": "9",
        }
        params = {"max_depth": "3", "max": "z", "max-x": "1"}
        return {
            "run_id": f"run-{index}",
            "experiment": draw.choice(
                ["eta", "eta", "eta", "ETA", "", "new", f"lone {index}"]
            ),
            "parent_run_id": draw.choice(
                [None, None, None, "run-1", "run-1", "run-1", "gone", f"lone {index}"]
            ),
            "run_status": draw.choice([*["FINISHED"] * 6, "FAILED", "RUNNING"]),
            "start_time": DST_TRANSITION + timedelta(hours=draw.randrange(6)),
            "params": dict(draw.sample(sorted(params.items()), draw.randrange(4))),
            "metrics": {
                name: draw.choice(metric_values)
                for name in metric_names
                if draw.random() < 0.8
            },
            "tags": {key: value for key, value in tags.items() if draw.random() < 0.8},
        }

    return [make_row(index) for index in range(180)]


def _build_registry_events(draw):
    rows, versions_by_model = [], {}
    for index in range(240):
        model_name = draw.choice(["eta", "eta", "ETA", "", "other"])
        versions = versions_by_model.setdefault(model_name, [])
        event_type = (
            draw.choice(["create", "stage", "stage", "alias", "note"])
            if versions
            else "create"
        )
        if event_type == "create":
            versions.append(
                draw.choice(sorted(set(range(1, len(versions) + 4)) - set(versions)))
            )
        rows.append(
            {
                # Event IDs decrease across timestamps but increase within the same timestamp.
                "event_id": 10_000_000 - index // 4 * 100_000 + index % 4,
                "event_time": DST_TRANSITION + timedelta(minutes=index // 4),
                "model_name": model_name,
                "model_version": (
                    versions[-1] if event_type == "create" else draw.choice(versions)
                ),
                "event_type": event_type,
                "run_id": draw.choice(
                    [None, "gone", "run-1", "run-1", "run-2", "run-3"]
                ),
                "stage": draw.choice(
                    [None, "None", "Staging", "Production", "Production", "Archived"]
                ),
                "archive_existing": draw.choice([None, False, False, True]),
                "alias_name": draw.choice([None, "champion", "champion", "Champion"]),
            }
        )
    return _with_duplicates(draw, rows)


def _build_learnable_trips(draw):
    def make_row(month):
        pickup = draw.choice(ZONES)
        dropoff = draw.choice([2, draw.randrange(300)])
        miles = draw.randrange(1500) / 100
        minutes = 4 + 3 * miles + 5 * (pickup == 7) + draw.gauss(0, 1)
        return make_trip(month, round(60 * minutes), pickup, dropoff, miles)

    return [
        make_row(month)
        for month in ("2024-12", "2025-01", "2025-02")
        for _ in range(1500)
    ]


def _build_learnable_users(draw):
    def make_row(user, copy_index):
        device, mean_minutes = draw.choice(
            [("Mobile", 20), ("Mobile", 20), ("mobile", 60), ("", 100)]
        )
        return {
            **user,
            "user_id": f"{user['user_id']}-{copy_index}",
            "device_type": device,
            "time_on_site_minutes": _randomly_null(draw, draw.gauss(mean_minutes, 10)),
            "give_promotion": int(
                user["sessions_last_30_days"] + draw.gauss(0, 7) > 17
            ),
        }

    return [
        make_row(user, copy_index)
        for copy_index in range(5)
        for user in _build_promo_users(draw)
    ]


def _build_learnable_demand(draw):
    def make_row(series_id, day_offset):
        units = round(series_id * (1 + day_offset % 7) + draw.gauss(0, 10))
        sale_date = date(2024, 1, 1) + timedelta(days=day_offset)
        return {
            "series_id": series_id,
            "sale_date": sale_date,
            "units_sold": units,
            "has_campaign": 0,
        }

    return [
        make_row(series_id, day_offset)
        for series_id in range(50, 110, 10)
        for day_offset in range(300)
    ]


def _build_duration_model_events(draw):
    common_fields = {
        "event_time": DST_TRANSITION,
        "model_name": "trip-duration",
        "model_version": draw.randrange(9, 20),
    }
    return [
        {**common_fields, "event_id": 1, "event_type": "create"},
        {**common_fields, "event_id": 2, "event_type": "stage", "stage": "Production"},
    ]


BUILDERS = {
    "trips": _build_trips,
    "batch_inputs": _build_batch_inputs,
    "saved_models": _build_saved_models,
    "predictions": _predictions,
    "trip_actuals": _build_trip_actuals,
    "api_requests": _build_api_requests,
    "weather_responses": _build_weather_responses,
    "promo_users": _build_promo_users,
    "promo_scores": _build_promo_scores,
    "daily_demand": _build_daily_demand,
    "experiment_runs": _build_experiment_runs,
    "registry_events": _build_registry_events,
}
