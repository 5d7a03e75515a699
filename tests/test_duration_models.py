import json
import math
import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from modelyard.functions.trips import MODEL_INPUT_COLUMNS
from modelyard.ml.learners import boosted_trees
from modelyard.operators.trips import filter_by_month, select_modeling_trips
from modelyard.plans import duration
from modelyard.plans.trips import trip_feature_matrices
from modelyard.session import checkpoint
from modelyard.sources.tables import read_table
from tests.odd_tables import make_trip
from tests.support import add_file, assert_same_rows, get_file_mtimes, collect_records

TRIPS_SCHEMA = "pu_location_id bigint, do_location_id bigint, trip_distance double, duration double"


def rmse(actual, predicted):
    return math.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2))


def month(spark, data_dir, file_month):
    return filter_by_month(
        select_modeling_trips(read_table(spark, data_dir, "trips")), file_month
    )


@pytest.fixture(scope="module")
def baseline_rmse(spark, learnable_dir):
    train_pdf, validation_pdf = (
        month(spark, learnable_dir, file_month).toPandas()
        for file_month in ("2025-01", "2025-02")
    )
    return rmse(validation_pdf.duration, train_pdf.duration.mean())


def collect_predictions(model, trips_df):
    return [
        row["prediction"]
        for row in collect_records(
            model.transform(trips_df)[[*MODEL_INPUT_COLUMNS, "prediction"]],
            *MODEL_INPUT_COLUMNS,
        )
    ]


def test_each_boosting_round_shrinks_error_by_learning_rate(spark):
    rows = [(Vectors.dense(a, b), 10.0 * a + b) for a in (0, 1) for b in (0, 1)]
    train_df = spark.createDataFrame(rows, ["features", "y"])
    mse_by_round = (
        boosted_trees("y", 3, 1, 0.3)
        .fit(train_df)
        .evaluateEachIteration(train_df, "squared")
    )
    assert np.sqrt(mse_by_round) == pytest.approx([0.5, 0.5 * 0.7, 0.5 * 0.7**2])


def test_linear_model_matches_least_squares_solution(spark, odd_dir, tmp_path):
    duration.duration_linear_model(spark, odd_dir, str(tmp_path))
    model = PipelineModel.load(f"{tmp_path}/duration_linear/model")
    scored_pdf = model.transform(month(spark, odd_dir, "2025-01")).toPandas()
    route_ids = scored_pdf.groupby(["pu_location_id", "do_location_id"]).ngroup()
    design_matrix = np.column_stack(
        [np.eye(route_ids.max() + 1)[route_ids], scored_pdf.trip_distance]
    )
    weights = np.linalg.lstsq(design_matrix, scored_pdf.duration)[0]
    assert list(scored_pdf.prediction) == pytest.approx(design_matrix @ weights)


def test_slope_is_zero_when_distance_is_constant_per_route(spark, tmp_path):
    rows = [make_trip(miles=0.1), make_trip(seconds=1200, miles=0.1)] * 3 + [
        make_trip(pickup=5, seconds=300, miles=7.7)
    ]
    add_file(tmp_path, "trips", [*rows, make_trip("2025-02", pickup=9)])
    row = duration.duration_linear_model(spark, str(tmp_path)).first()
    assert (row.slope, row.route_known, row.predicted_duration) == (0, False, 10)


def test_early_stopping_keeps_best_round(spark, learnable_dir, baseline_rmse, tmp_path):
    curve = duration.duration_early_stopping(
        spark, learnable_dir, str(tmp_path), patience=3
    ).toPandas()
    [best] = curve[curve.is_best].itertuples()
    assert list(curve.round_no) == list(range(1, best.round_no + 4))
    assert curve.train_rmse.is_monotonic_decreasing
    assert 0.7 * baseline_rmse < curve.validation_rmse[0] < baseline_rmse
    assert best.validation_rmse == curve.validation_rmse.min() < 0.85 * baseline_rmse
    assert best.baseline_rmse == pytest.approx(baseline_rmse)
    saved_model = PipelineModel.load(f"{tmp_path}/duration_early_stopping/model")
    scored_pdf = saved_model.transform(
        month(spark, learnable_dir, "2025-02")
    ).toPandas()
    assert rmse(scored_pdf.duration, scored_pdf.prediction) == pytest.approx(
        best.validation_rmse
    )


def test_loop_retrains_only_when_signal_fires(spark, tmp_path):
    def make_monthly_trips(file_month, pace):
        return [
            make_trip(file_month, 200 + pace * (n % 9) + n % 61, miles=n % 9 + 0.5)
            for n in range(500)
        ]

    monthly_paces = [
        ("2025-01", 120),
        ("2025-02", 120),
        ("2025-03", 200),
        ("2025-04", 200),
        ("2025-07", 200),
    ]
    data_dir = add_file(
        tmp_path / "data",
        "trips",
        [
            row
            for file_month, pace in monthly_paces
            for row in make_monthly_trips(file_month, pace)
        ],
    )
    add_file(data_dir, "trips", [make_trip("2025-08", 3000, miles=40.0)] * 20)
    add_file(data_dir, "registry_events", [])

    def run_retrain_loop():
        return collect_records(
            duration.retrain_on_signal_loop(
                spark, data_dir, f"{tmp_path}/out", rounds=2
            ),
            "file_month",
        )

    history = run_retrain_loop()
    assert [row["new_version"] for row in history] == [
        1,
        None,
        2,
        None,
        3,
        4,
    ] and history[-1]["low_volume"]
    assert [row["serving_version"] for row in history] == [None, 1, 1, 2, 2, 3]
    signals = [
        [name for name in ("by_age", "by_drift", "by_error") if row[name]]
        for row in history
    ]
    assert signals == [[], [], ["by_error"], [], ["by_age"], ["by_drift", "by_error"]]
    registry_mtimes = get_file_mtimes(tmp_path / "out" / "registry")
    assert_same_rows(run_retrain_loop(), history)
    assert get_file_mtimes(tmp_path / "out" / "registry") == registry_mtimes
