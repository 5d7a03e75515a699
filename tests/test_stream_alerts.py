"""Tests for volume alerts and latency rollups with late data, failures and restarts."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from modelyard import streaming
from modelyard.streaming import sinks
from modelyard.streaming.latency import get_hourly_latency_sink, roll_up_latency
from modelyard.streaming.volume_alerts import read_alert_changes
from tests.support import (
    add_file,
    read_arrow_table,
    assert_matches_sql,
    collect_records,
    settings,
    stopped_at,
)


def add_hourly_predictions(data_dir, start, counts_by_hour):
    timestamps = (
        start + timedelta(hours=hour, minutes=59)
        for hour, count in counts_by_hour.items()
        for _ in range(count)
    )
    return add_file(
        data_dir,
        "predictions",
        ({"prediction_timestamp": timestamp} for timestamp in timestamps),
    )


def test_alert_is_raised_once_across_restart_and_retracted_by_late_data(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = f"{tmp_path}/out"
    start = datetime(1969, 12, 29, 22)

    def run_stream():
        return collect_records(
            streaming.stream_volume_alerts(spark, str(data_dir), output_dir),
            "window_start",
        )

    def collect_alert_changes():
        rows = collect_records(
            read_alert_changes(spark, output_dir), "delivery", "window_start"
        )
        return [
            ((row["window_start"] - start) // timedelta(hours=1), row["alert"])
            for row in rows
        ]

    add_hourly_predictions(
        data_dir, start, {hour: 4 for hour in range(25) if hour != 3} | {25: 1}
    )
    assert [row["alert"] for row in run_stream()] == [None] * 3 + ["silent"] + [
        None
    ] * 22

    # Hour 26 has exactly half its expected count, hour 27 has an expected count of zero, and hour 28 has no rows.
    add_hourly_predictions(data_dir, start, {26: 2, 27: 1, 29: 1})
    with stopped_at(sinks, "replace_partitions", call=2):
        run_stream()
    hourly_rows = run_stream()
    assert [
        (row["prediction_count"], row["expected_count"]) for row in hourly_rows[23:]
    ] == [(4, None), (4, 4), (1, 4), (2, 4), (1, 0), (0, 4), (1, 4)]
    assert collect_alert_changes() == [(3, "silent"), (25, "low"), (28, "silent")]

    add_hourly_predictions(data_dir, start, {-2: 1, 3: 9, 25: 1, 28: 1})
    assert_matches_sql(
        streaming.stream_volume_alerts(spark, str(data_dir), output_dir),
        "stream_volume_alerts",
        data_dir,
    )
    assert collect_alert_changes()[3:] == [
        (-1, "silent"),
        (3, None),
        (25, None),
        (27, "low"),
        (28, "low"),
    ]


def test_single_file_raises_alerts_across_multiple_micro_batches(
    spark, tiny_dir, tmp_path
):
    hourly_df = streaming.stream_volume_alerts(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(hourly_df, "stream_volume_alerts", tiny_dir)
    alert_changes = read_alert_changes(spark, str(tmp_path)).collect()
    assert (
        len(alert_changes) == hourly_df.dropna(subset="alert").count()
        and len({row.delivery for row in alert_changes}) >= 3
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streaming.stream_volume_alerts, "predictions"),
        (streaming.stream_latency_rollup, "api_requests"),
    ],
)
def test_empty_table_returns_no_rows(spark, tiny_dir, tmp_path, job, table):
    pq.write_table(
        read_arrow_table(tiny_dir, table).slice(0, 0), tmp_path / f"{table}.parquet"
    )
    assert job(spark, str(tmp_path)).collect() == []


def is_within_rank_error(estimate, sorted_values, quantile):
    n = len(sorted_values)
    min_rank, max_rank = np.clip(
        [math.floor((quantile - 0.005) * n), math.ceil((quantile + 0.005) * n + 1)],
        1,
        n,
    )
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_within_rank_error(rollup_df, data_dir, grains):
    truncation_fields = {"hour": {}, "day": {"hour": 0}, "month": {"hour": 0, "day": 1}}
    latencies = defaultdict(list)
    for row in {
        row["request_id"]: row
        for row in read_arrow_table(data_dir, "api_requests").to_pylist()
    }.values():
        for grain in grains if row["latency_ms"] is not None else ():
            period_start = row["received_at"].replace(
                minute=0, second=0, microsecond=0, **truncation_fields[grain]
            )
            latencies[grain, period_start, row["endpoint"]].append(row["latency_ms"])
    rows = collect_records(rollup_df)
    assert sorted(
        (row["grain"], row["period_start"], row["endpoint"]) for row in rows
    ) == sorted(latencies)
    for row in rows:
        values = sorted(latencies[row["grain"], row["period_start"], row["endpoint"]])
        n = len(values)
        assert (row["request_count"], row["max_ms"]) == (n, values[-1])
        assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"] <= row["max_ms"]
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            assert is_within_rank_error(row[column], values, quantile)


def test_hourly_sketches_stay_small_and_roll_up_within_rank_error_across_restart(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = f"{tmp_path}/out"
    rng = np.random.default_rng(0)
    hours = rng.choice([0, 1, 2, 25], 90_000, p=[0.7, 0.2, 0.0001, 0.0999]).tolist()
    rows = [
        {
            "request_id": n,
            "received_at": datetime(2025, 3, 9, 1, n % 60) + timedelta(hours=hour),
        }
        | {
            "endpoint": "/predict" if n % 9 else "/Predict",
            "latency_ms": latency if n % 50 else None,
        }
        for n, (hour, latency) in enumerate(
            zip(hours, rng.lognormal(np.mod(hours, 4), 1).tolist(), strict=True)
        )
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        streaming.stream_latency_rollup(
            spark, add_file(data_dir, "api_requests", rows[40_000:]), output_dir
        )
        add_file(data_dir, "api_requests", [*rows[:50_000], *[rows[1]] * 30_000])
        with stopped_at(sinks, "replace_partitions"):
            streaming.stream_latency_rollup(spark, str(data_dir), output_dir)
        assert_within_rank_error(
            streaming.stream_latency_rollup(spark, str(data_dir), output_dir),
            data_dir,
            ["hour", "day"],
        )

    hourly_df = get_hourly_latency_sink(spark, output_dir).read()
    assert max(len(row.sketch) for row in hourly_df.collect()) < 50_000
    monthly_df = roll_up_latency(hourly_df, "month")
    assert all("/hours/current/" in file for file in monthly_df.inputFiles())
    assert_within_rank_error(monthly_df, data_dir, ["month"])


def test_sample_log_rollup_is_within_rank_error(spark, small_dir):
    assert_within_rank_error(
        streaming.stream_latency_rollup(spark, small_dir), small_dir, ["hour", "day"]
    )


def test_latency_alert_compares_each_hour_to_trailing_baseline(spark, tmp_path):
    start = datetime(2025, 3, 9, 1)
    output_dir = f"{tmp_path}/out"
    latencies_by_hour = {
        0: [10] * 100,
        1: [15] * 20,
        2: [90] * 2,
        4: [200] * 20,
        5: [300] * 20,
        9: [999] * 20,
    }
    requests = [
        (hour, "/predict", latency)
        for hour, latencies in latencies_by_hour.items()
        for latency in latencies
    ] + [(1, "/other", 500)] * 20
    rows = [
        {
            "request_id": n,
            "received_at": start + timedelta(hours=hour),
            "endpoint": endpoint,
            "latency_ms": latency,
        }
        for n, (hour, endpoint, latency) in enumerate(requests)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        streaming.stream_latency_rollup(
            spark, add_file(tmp_path, "api_requests", rows * 2), output_dir
        )
        alerts_df = streaming.service_latency_alerts(
            spark, f"{tmp_path}/no_log", rollup_dir=output_dir, usual_hours=3
        )
        actual = [
            tuple(row.values())
            for row in collect_records(alerts_df, "endpoint", "window_start")
        ]
    assert [
        ((hour - start) // timedelta(hours=1), *rest) for hour, _, *rest in actual
    ] == [
        (1, 20, 500, 0, None, None),
        (0, 100, 10, 0, None, None),
        (1, 20, 15, 100, 10, False),
        (2, 2, 90, 120, 15, None),
        (4, 20, 200, 22, 90, True),
        (5, 20, 300, 22, 200, False),
        (9, 20, 999, 0, None, None),
    ]


def test_sample_log_baseline_latency_is_within_rank_error(spark, small_dir):
    requests_pdf = (
        read_arrow_table(small_dir, "api_requests")
        .to_pandas()
        .drop_duplicates("request_id")
        .dropna(subset="latency_ms")
    )
    alerts = collect_records(streaming.service_latency_alerts(spark, small_dir))
    assert sum(row["request_count"] for row in alerts) == len(requests_pdf)
    for row in alerts:
        in_baseline_window = requests_pdf.received_at.between(
            row["window_start"] - timedelta(days=1), row["window_start"], "left"
        )
        baseline = sorted(
            requests_pdf.latency_ms[
                in_baseline_window & (requests_pdf.endpoint == row["endpoint"])
            ]
        )
        assert row["usual_count"] == len(baseline)
        assert (
            is_within_rank_error(row["usual_p95_ms"], baseline, 0.95)
            if baseline
            else row["usual_p95_ms"] is None
        )
