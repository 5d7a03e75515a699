"""Tests for batch drift detection with exact and asymptotic Kolmogorov-Smirnov p-values."""

import itertools
import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest
from modelyard.operators.drift import with_q_values
from modelyard.plans.monitoring import prediction_batch_drift, prediction_drift_alerts
from modelyard.sources.tables import create_small_dataframe
from tests.odd_tables import DST_TRANSITION
from tests.support import (
    add_file,
    assert_matches_sql,
    collect_records,
    settings,
    count_shuffled_rows,
)


def enumerate_ks_statistics(n, m):
    """Count the splits of n + m values by KS statistic, expressed as a multiple of 1 / (n * m)."""
    splits = itertools.combinations(range(n + m), n)
    cdf_diffs = (
        itertools.accumulate(m if rank in sample else -n for rank in range(n + m))
        for sample in splits
    )
    return Counter(max(map(abs, diffs)) for diffs in cdf_diffs)


def reference_ks_p_value(n, m, scaled_statistic):
    row = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            row[j] = (
                row[j] + (row[j - 1] if j else 0)
                if abs(i * m - j * n) < scaled_statistic
                else 0
            )
    return 1 - Fraction(row[m], math.comb(n + m, n))


def batches(data_dir, **samples):
    rows = (
        {"batch_id": batch_id, "predicted_duration_minutes": float(value)}
        | {"prediction_timestamp": DST_TRANSITION + timedelta(hours=hour + 50 * index)}
        for batch_id, (hour, values) in samples.items()
        for index, value in enumerate(values)
    )
    return add_file(data_dir, "predictions", rows)


def test_drift_orders_batches_by_earliest_timestamp_and_handles_ties(spark, tmp_path):
    data_dir = batches(
        tmp_path, z=(0, [1, 2, 3]), B=(1, [4, 5, 5, 6]), a=(1, [4, 5, 5, 6]), c=(2, [5])
    )
    batches(tmp_path, d=(3, range(6, 45)))
    actual = [
        tuple(row.values())
        for row in collect_records(prediction_batch_drift(spark, data_dir), "batch_id")
    ]

    def approx_psi(*proportions):
        return pytest.approx(
            sum((curr - prev) * math.log(curr / prev) for prev, curr in proportions)
        )

    assert actual == [
        (
            "B",
            "z",
            3,
            4,
            1.0,
            pytest.approx(2 / 35),
            False,
            approx_psi(*[(1 / 3, 1e-4)] * 3, (1e-4, 1)),
        ),
        ("a", "B", 4, 4, 0.0, 1.0, False, 0.0),
        (
            "c",
            "a",
            4,
            1,
            0.25,
            1.0,
            False,
            approx_psi((0.25, 1e-4), (0.5, 1), (0.25, 1e-4)),
        ),
        ("d", "c", 1, 39, 1.0, 2 / 40, False, approx_psi((1, 1e-4), (1e-4, 1))),
    ]


def test_exact_method_detects_small_batch_drift_missed_by_limiting_method(
    spark, tmp_path
):
    data_dir = batches(tmp_path, a=(0, [1, 2]))
    assert prediction_batch_drift(spark, data_dir).collect() == []
    batches(tmp_path, b=(1, range(3, 13)))
    exact, limiting = (
        prediction_batch_drift(spark, data_dir, method).first()
        for method in ("exact", "limiting")
    )
    assert (exact.p_value, exact.drifted, limiting.drifted) == (
        pytest.approx(2 / 66),
        True,
        False,
    )


@pytest.mark.parametrize("hot_rows", [0, 5000])
def test_small_batches_are_shuffled_once_per_sort(spark, tmp_path, hot_rows):
    samples = {f"b{hour}": (hour, range(hour, hour + 300)) for hour in range(40)} | {
        "hot": (20, range(hot_rows))
    }
    data_dir = batches(tmp_path, **samples)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        # Each value is shuffled to be counted, sorted in two batch pairs and sorted for binning.
        # Large pairs need two shuffles per sort.
        assert (
            count_shuffled_rows(spark, prediction_batch_drift, data_dir)
            < 4.5 * 40 * 300 + 7 * hot_rows
        )
        assert_matches_sql(
            prediction_batch_drift(spark, data_dir), "prediction_batch_drift", data_dir
        )


@pytest.mark.parametrize("method", ["exact", "limiting"])
@pytest.mark.parametrize("buffered_rows", ["4096", "1"], ids=["whole", "sliced"])
def test_drift_handles_null_duplicate_and_non_finite_values(
    spark, as_if_large, tmp_path, buffered_rows, method
):
    # Synthetic edge cases: a null batch ID, a batch with only null predictions, and values no model would produce.
    edge_values = [-0.0, 0.0, math.inf, math.nan]
    samples = {
        "a": [1.0],
        None: [2.0],
        "b": [1.0, None],
        "c": [None],
        "d": edge_values,
        "e": edge_values * 2,
        "f": [0.0, math.nan],
    }
    rows = [
        {
            "batch_id": name,
            "predicted_duration_minutes": value,
            "prediction_timestamp": DST_TRANSITION + timedelta(day),
        }
        for day, (name, values) in enumerate(samples.items())
        for value in values
    ]
    rows.append({"batch_id": "timeless", "predicted_duration_minutes": 5.0})
    with settings(
        spark, {"spark.sql.windowExec.buffer.in.memory.threshold": buffered_rows}
    ):
        assert (
            prediction_batch_drift(
                spark, add_file(tmp_path, "predictions", []), method
            ).collect()
            == []
        )
        drift_df = prediction_batch_drift(
            spark, add_file(tmp_path, "predictions", rows), method
        )
        actual = [
            tuple(row.values())
            for row in collect_records(drift_df.drop("p_value"), "batch_id")
        ]
    assert actual == [
        ("a", "timeless", 1, 1, 1.0, False, 0.0),
        ("b", None, 0, 1, None, None, None),
        ("c", "b", 1, 0, None, None, None),
        ("d", "c", 0, 4, None, None, None),
        ("e", "d", 4, 8, 0.0, False, 0.0),
        (
            "f",
            "e",
            8,
            2,
            0.25,
            False,
            pytest.approx(0.25 * math.log(2) + (0.25 - 1e-4) * math.log(2500)),
        ),
    ]


def test_q_values_are_computed_per_family_and_monotonic(spark, as_if_large):
    rows = [
        ("a", None, None),
        ("a", 0.01, 0.05),
        ("a", 0.03, 0.05),
        ("a", 0.04, 0.05),
        ("a", 0.04, 0.05),
    ]
    rows += [("a", 0.9, 0.9), ("b", 0.0, 0.0), ("b", 0.04, 0.06), ("b", 1.0, 1.0)]
    p_values_df = create_small_dataframe(
        spark, [row[:2] for row in rows], "family string, p_value double"
    )
    actual = collect_records(
        with_q_values(p_values_df, ["family"]), "family", "p_value"
    )
    assert [row["q_value"] for row in actual] == pytest.approx([row[2] for row in rows])


def test_alerts_report_drift_cause_and_suppress_false_discoveries(spark, tmp_path):
    # Each batch has 20 consecutive predictions and distances starting at these values.
    # A shift of 9 has a p-value of 0.034.
    batch_specs = [
        (0, 0, "1"),
        (0, 0, "1"),
        (9, 0, "1"),
        (50, 50, "1"),
        (90, 90, "2"),
        (0, 90, "2"),
        *[(0, 0, "3")] * 2,
    ]
    rows = [
        {
            "batch_id": f"b{hour}",
            "prediction_timestamp": DST_TRANSITION + timedelta(hours=hour),
            "model_name": "eta",
        }
        | {
            "model_version": version,
            "predicted_duration_minutes": minutes + offset,
            "trip_distance": miles + offset,
        }
        for hour, (minutes, miles, version) in enumerate(batch_specs)
        for offset in map(float, range(20))
    ]
    assert (
        prediction_drift_alerts(
            spark, add_file(tmp_path, "predictions", rows[:20])
        ).collect()
        == []
    )
    alerts = collect_records(
        prediction_drift_alerts(spark, add_file(tmp_path, "predictions", rows[20:])),
        "batch_id",
    )
    assert [row["alert"] for row in alerts] == [
        None,
        None,
        "inputs",
        "model",
        "unexplained",
        None,
        None,
    ]
    assert [row["batch_id"] for row in alerts if row["model_changed"]] == ["b4", "b6"]
    p_value = float(reference_ks_p_value(20, 20, 9 * 20))
    assert p_value < 0.05 and (
        alerts[1]["p_value"],
        alerts[1]["q_value"],
    ) == pytest.approx((p_value, p_value * 7 / 4))
