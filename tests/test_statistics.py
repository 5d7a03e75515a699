"""Check quantiles, histograms, metrics and drift tests against brute-force results and known values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.functions.distributions import chi_square_sf, kolmogorov_sf
from modelyard.operators import drift
from modelyard.operators.binning import histogram, with_bin_index
from modelyard.operators.metrics import (
    classification_report,
    regression_metrics,
    roc_auc,
)
from modelyard.operators.quantiles import exact_quantiles
from modelyard.operators.reshape import value_counts
from modelyard.sources.tables import create_small_dataframe
from tests.support import collect_records


def column(spark, values):
    return create_small_dataframe(spark, ([value] for value in values), "x double")


def counts(spark, values):
    return value_counts(column(spark, values), ["x"])


def test_quantiles_match_numpy_interpolation(spark, as_if_large):
    rng = np.random.default_rng(0)
    groups = {
        1: [5.0],
        2: [1.0, 2.0, 3.0, 10.0],
        3: [*rng.normal(size=300), *[0.25] * 200],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"low": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "high": 1.0}
    counts_df = value_counts(
        create_small_dataframe(spark, rows, "g int, x double"), ["x"], ["g"]
    )
    for group, *quantiles in exact_quantiles(counts_df, ["g"], probabilities).collect():
        assert quantiles == pytest.approx(
            np.quantile(groups[group], list(probabilities.values()))
        )


@pytest.mark.parametrize(
    "values",
    [np.random.default_rng(1).exponential(size=500), np.arange(21.0), [3.0] * 4],
)
def test_histogram_matches_numpy(spark, values):
    bins = collect_records(histogram(column(spark, [*values, None]), ["x"], 10), "bin")
    expected_counts, edges = np.histogram(values, 10)
    assert [row["n"] for row in bins] == list(expected_counts)
    assert [row["lower_edge"] for row in bins] + [
        bins[-1]["upper_edge"]
    ] == pytest.approx(edges)


def test_bin_index_counts_edges_at_or_below_value(spark):
    df = column(spark, [-5.0, -0.0, 0.0, 1.0, 2.0, 9.0, None])
    assert [
        row.step for row in with_bin_index(df, "x", [0.0, 2.0], "step").collect()
    ] == [0, 1, 1, 1, 2, 2, None]
    assert [row.step for row in with_bin_index(df, "x", [], "step").collect()] == [
        0,
        0,
        0,
        0,
        0,
        0,
        None,
    ]


def test_tail_probabilities_match_published_tables(spark):
    kolmogorov_cases = {
        0.0: 1.0,
        0.5: 0.963945,
        1.0: 0.270000,
        1.358099: 0.05,
        1.627624: 0.01,
        50.0: 0.0,
    }
    chi_square_cases = {
        (3.841459, 1): 0.05,
        (9.210340, 2): 0.01,
        (124.342113, 100): 0.05,
        (0.0, 0): 1.0,
    }
    p_values = [kolmogorov_sf(F.lit(x)) for x in kolmogorov_cases]
    p_values += [
        chi_square_sf(F.lit(statistic), F.lit(dof))
        for statistic, dof in chi_square_cases
    ]
    expected = [*kolmogorov_cases.values(), *chi_square_cases.values()]
    assert spark.range(1).select(F.array(*p_values)).first()[0] == pytest.approx(
        expected, abs=1e-6
    )


def test_identical_distributions_show_no_drift(spark):
    values = [1.0, 1.0, 2.0, 5.0, None]
    sample = counts(spark, values)
    doubled = counts(spark, values * 2)
    for drift_test in (drift.ks_test, drift.chi_square_test):
        assert drift_test(sample, doubled).select(
            "statistic", "p_value", "drifted"
        ).first() == (0, 1, False)
    assert drift.jensen_shannon(sample, doubled).first().divergence == 0
    assert drift.population_stability(sample, doubled).first().psi == 0


def test_shifted_samples_show_symmetric_drift(spark, as_if_large):
    rng = np.random.default_rng(2)
    reference = rng.exponential(3.0, 1000).round(1)
    current = rng.exponential(5.5, 700).round(1)
    expected_statistic = max(
        abs((reference <= x).mean() - (current <= x).mean())
        for x in [*reference, *current]
    )
    pairs = [
        (counts(spark, reference), counts(spark, current)),
        (counts(spark, current), counts(spark, reference)),
    ]
    for pair in pairs:
        result = drift.ks_test(*pair).first()
        assert (result.statistic, result.p_value, result.drifted) == (
            pytest.approx(expected_statistic),
            0,
            True,
        )
    forward_divergence, reverse_divergence = (
        drift.jensen_shannon(*pair).first().divergence for pair in pairs
    )
    assert 0 < forward_divergence == pytest.approx(reverse_divergence)


def test_disjoint_samples_show_maximum_drift(spark):
    low = counts(spark, [1.0, 2.0])
    high = counts(spark, [3.0])
    assert drift.ks_test(low, high).first().statistic == 1
    assert drift.jensen_shannon(low, high).first().divergence == pytest.approx(
        math.log(2)
    )


def test_roc_auc_equals_fraction_of_concordant_pairs(spark, as_if_large):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 300)
    noisy_scores = (labels + rng.normal(size=300)).round(1)
    scores = {"noisy": noisy_scores, "perfect": labels * 1.0, "constant": np.zeros(300)}
    rows = [
        (name, *pair)
        for name, values in scores.items()
        for pair in zip(labels, values, strict=True)
    ]
    scored_df = create_small_dataframe(
        spark, [*rows, ("one class", 1, 0.3)], "model string, label int, score double"
    )
    pairwise_diffs = noisy_scores[labels == 1][:, None] - noisy_scores[labels == 0]
    expected = {
        "noisy": (np.sign(pairwise_diffs).mean() + 1) / 2,
        "perfect": 1,
        "constant": 0.5,
        "one class": None,
    }
    auc_df = roc_auc(scored_df, "label", "score", ["model"]).select("model", "roc_auc")
    assert dict(auc_df.collect()) == pytest.approx(expected)


def test_classification_report_includes_classes_without_support_or_predictions(spark):
    cells = [(1, "a", "a", 3), (1, "a", "c", 1), (1, "macro", "a", 2)]
    confusion_df = create_small_dataframe(
        spark, cells, "run int, actual string, predicted string, n bigint"
    )
    report = classification_report(confusion_df, ["run"]).collect()
    assert {
        (row.kind, row.label): (row.precision_score, row.recall_score, row.support)
        for row in report
    } == {
        ("class", "a"): (0.6, 0.75, 4),
        ("class", "macro"): (0, 0, 2),
        ("class", "c"): (0, 0, 0),
        ("macro", "macro"): pytest.approx((0.2, 0.25, 6)),
        ("weighted", "weighted"): pytest.approx((0.4, 0.5, 6)),
    }
    assert {row.accuracy for row in report} == {0.5}


def test_regression_metrics_skip_rows_with_null_label_or_prediction(spark):
    scored_df = create_small_dataframe(
        spark,
        [(0.0, 1.0), (4.0, 1.0), (9.0, None), (None, 9.0)],
        "y double, guess double",
    )
    metrics = regression_metrics(
        scored_df, "y", "guess", [], ["labelled", "mae", "rmse", "r2", "mape"]
    ).first()
    assert list(metrics) == pytest.approx([2, 2, math.sqrt(5), -0.25, 75])
