"""Tests for threshold selection, calibration and per-segment errors against hand-computed values."""

from datetime import datetime

import pytest

from modelyard.operators.actuals import ACTUAL_COL
from modelyard.operators.predictions import PREDICTED_COL
from modelyard.plans import monitoring, promo
from tests.support import add_file

SCORES_BY_VERSION = {
    "a": [(1.0, 1), (0.8, 0), (0.5, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.9, None)],
    "b": [(0.2, 0), (0.3, 0)],
}


@pytest.fixture
def offers_dir(spark, tmp_path):
    offers = [
        (version, *offer)
        for version, scores in SCORES_BY_VERSION.items()
        for offer in scores
    ]
    columns = ("score_id", "model_version", "probability", "outcome")
    rows = [
        dict(zip(columns, (score_id, *offer), strict=True))
        for score_id, offer in enumerate(offers)
    ]
    return add_file(tmp_path, "promo_scores", [*rows, rows[0]])


def test_best_threshold_includes_all_tied_scores(spark, offers_dir, as_if_large):
    mixed_outcomes, without_positives = sorted(
        map(tuple, promo.promo_best_threshold(spark, offers_dir).collect())
    )
    assert mixed_outcomes == pytest.approx(
        ("a", 0.5, 5, 3 / 5, 1, 6 / 8, (1 + 3 / 5 + 3 / 5) / 3)
    )
    assert without_positives == ("b", 0.3, 1, 0, 0, 0, None)


def test_calibration_bins_are_left_closed_and_last_bin_includes_one(spark, offers_dir):
    a_low_bin, a_high_bin, b_low_bin = sorted(
        map(tuple, promo.promo_calibration_report(spark, offers_dir, bins=2).collect())
    )
    brier = (0.64 + 3 * 0.25 + 0.01) / 6
    calibration_error = (0.1 + 5 * 0.06) / 6
    assert a_low_bin == pytest.approx(("a", 0, 1, 0.1, 0, brier, calibration_error))
    assert a_high_bin == pytest.approx(("a", 1, 5, 0.66, 0.6, brier, calibration_error))
    assert b_low_bin == pytest.approx(("b", 0, 2, 0.25, 0, 0.065, 0.25))


def test_squared_error_is_broken_down_by_segment(spark, tmp_path):
    for prediction_id, (pickup, miles, error) in enumerate(
        [(1, 0.5, 1.0), (1, 1.0, -1.0), (2, 1.0, 5.0), (3, 20.0, None)]
    ):
        key = {"prediction_id": prediction_id}
        trip = {"pu_location_id": pickup, "do_location_id": 9, "trip_distance": miles}
        add_file(tmp_path, "predictions", [{**key, **trip, PREDICTED_COL: 0.0}])
        add_file(
            tmp_path,
            "trip_actuals",
            [{**key, ACTUAL_COL: error, "reported_at": datetime(2025, 3, 1)}],
        )
    metrics_by_segment = {
        row[2:4]: row[4:]
        for row in monitoring.live_error_by_segment(spark, str(tmp_path)).collect()
    }
    assert metrics_by_segment == {
        ("pu_location_id", "1"): pytest.approx((2, 0, 1, 1, 1 / 3, 200 / 27)),
        ("pu_location_id", "2"): pytest.approx((1, 5, 5, 5, 5 / 3, 2500 / 27)),
        ("do_location_id", "9"): pytest.approx((3, 5 / 3, 7 / 3, 3, 1, 100)),
        ("trip_distance", "under 1"): pytest.approx((1, 1, 1, 1, 1 / 3, 100 / 27)),
        ("trip_distance", "1 to 3"): pytest.approx(
            (2, 2, 3, 13**0.5, 13**0.5 / 3, 2600 / 27)
        ),
    }
