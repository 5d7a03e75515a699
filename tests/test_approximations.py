"""Tests that the sketch-based reports stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from modelyard.plans import monitoring, predictions, trips
from tests.support import add_file, read_arrow_table, collect_records


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile, rank_error):
    sorted_values, n = sorted(values), len(values)
    min_rank = math.floor((quantile - rank_error) * n)
    max_rank = math.ceil((quantile + rank_error) * n + 1)
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def load_daily_predictions(data_dir):
    predictions_pdf = read_arrow_table(data_dir, "predictions").to_pandas()
    return predictions_pdf.assign(day=predictions_pdf.prediction_timestamp.dt.date)


def test_trip_quartiles(spark, data_dir):
    samples = {}
    for trip in read_arrow_table(data_dir, "trips").to_pylist():
        start = trip["pickup_datetime"]
        end = trip["dropoff_datetime"]
        trip["duration"] = (end - start).total_seconds() / 60 if start and end else 0
        for feature in ("duration", "trip_distance"):
            if 1 <= trip["duration"] <= 60 and trip[feature] is not None:
                samples.setdefault(
                    (trip["file_month"], trip["pu_location_id"], feature), []
                ).append(trip[feature])
    result = {
        row[:3]: row for row in trips.approx_trip_quantiles(spark, data_dir).collect()
    }
    assert result.keys() == samples.keys()
    for group, values in samples.items():
        row = result[group]
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for estimate, quantile in ((row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)):
            assert_near_rank(estimate, values, quantile, 0.01)


def test_latency_percentiles(spark, data_dir):
    requests_pdf = (
        read_arrow_table(data_dir, "api_requests")
        .to_pandas()
        .drop_duplicates()
        .dropna(subset="latency_ms")
    )
    samples = dict(
        list(
            requests_pdf.groupby(
                [requests_pdf.received_at.dt.date, "endpoint"]
            ).latency_ms
        )
    )
    result = {
        row[:2]: row
        for row in monitoring.approx_latency_percentiles(spark, data_dir).collect()
    }
    assert result.keys() == samples.keys()
    for group, values in samples.items():
        row = result[group]
        assert (row.request_count, row.max_ms) == (len(values), values.max())
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert_near_rank(estimate, values, quantile, 0.002)


def test_distinct_routes(spark, data_dir):
    result = collect_records(
        predictions.approx_distinct_routes(spark, data_dir), "prediction_date"
    )
    seen_routes = set()
    for row, (day, daily_pdf) in zip(
        result, load_daily_predictions(data_dir).groupby("day"), strict=True
    ):
        routes = set(
            zip(daily_pdf.pu_location_id, daily_pdf.do_location_id, strict=True)
        )
        seen_routes |= routes
        assert (row["prediction_date"], row["prediction_count"]) == (
            day,
            len(daily_pdf),
        )
        assert row["routes_today"] == pytest.approx(len(routes), rel=0.05, abs=2)
        assert row["routes_so_far"] == pytest.approx(len(seen_routes), rel=0.05, abs=2)


def test_route_estimates_ignore_row_order_and_duplicates(spark, tmp_path):
    day = pd.Timestamp("2025-02-01")
    rows = [
        {
            "pu_location_id": n // 200,
            "do_location_id": n % 200,
            "prediction_timestamp": day,
        }
        for n in range(30000)
    ]
    add_file(tmp_path / "again", "predictions", rows[:9000])
    data_dirs = add_file(tmp_path / "once", "predictions", rows), add_file(
        tmp_path / "again", "predictions", rows[::-1]
    )
    baseline, with_duplicates = (
        predictions.approx_distinct_routes(spark, path).first() for path in data_dirs
    )
    assert (
        baseline.routes_today
        == with_duplicates.routes_today
        == with_duplicates.routes_so_far
        == pytest.approx(30000, rel=0.05)
    )


def test_daily_prediction_drift(spark, data_dir):
    predictions_pdf = load_daily_predictions(data_dir)
    in_first_week = predictions_pdf.day < predictions_pdf.day.min() + pd.Timedelta(
        days=7
    )
    baseline = np.sort(predictions_pdf.predicted_duration_minutes[in_first_week])
    result = collect_records(
        monitoring.approx_daily_prediction_drift(spark, data_dir), "prediction_date"
    )
    for row, (day, daily_pdf) in zip(
        result, predictions_pdf[~in_first_week].groupby("day"), strict=True
    ):
        values = np.sort(daily_pdf.predicted_duration_minutes)
        points = np.concatenate([baseline, values])
        baseline_cdf, current_cdf = (
            np.searchsorted(sample, points, "right") / len(sample)
            for sample in (baseline, values)
        )
        assert list(row.values())[:3] == [day, len(baseline), len(values)]
        assert (
            -1e-12
            <= np.abs(baseline_cdf - current_cdf).max() - row["statistic"]
            <= 1.2 / 250
        )
