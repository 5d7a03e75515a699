"""Tests comparing tree training on binned blocks, used for large datasets, with Spark ML."""

import gc
import weakref
from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)

from modelyard.ml import binned, boosting, forests, tree_models
from modelyard.ml.binned import Bins, BinnedBlock, binned_blocks, fit_bins
from modelyard.ml.learners import (
    boosted_trees,
    build_forest_classifier,
    compute_gain_importances,
    fit_without_summary,
    build_forest_regressor,
)
from modelyard.ml.trees import RoutingTable, build_histogram
from modelyard.plans.duration import duration_matrix_training, duration_tracked_runs
from modelyard.session import checkpoint
from modelyard.sources.filesystem import glob_paths
from modelyard.sources.tables import create_small_dataframe

FEATURE_NAMES = ["miles", "offset", "constant", *(f"zone_{zone}" for zone in range(12))]


def generate_training_df(spark, seed, num_rows=3000):
    """Generate synthetic trips with positive, signed and constant features and a one-hot zone that may be missing."""
    rng = np.random.default_rng(seed)
    miles = rng.gamma(2, 2, num_rows)
    offset = rng.normal(size=num_rows).round(1)
    zone = rng.integers(13, size=num_rows)
    duration = (
        3 * miles
        + 4 * np.sin(2 * offset)
        + 2.5 * (zone % 4)
        + rng.normal(size=num_rows)
    )
    matrix = np.column_stack(
        [miles, offset, np.full(num_rows, 7), np.eye(13)[zone, :12], duration]
    )
    df = create_small_dataframe(
        spark,
        matrix.tolist(),
        ", ".join(f"{name} double" for name in [*FEATURE_NAMES, "duration"]),
    )
    assembled_df = VectorAssembler(
        inputCols=FEATURE_NAMES, outputCol="features"
    ).transform(df)
    pace_expr = "double(int(duration > 10) + int(duration > 20)) AS pace"
    return checkpoint(
        assembled_df.selectExpr("features", "duration", pace_expr).coalesce(3)
    )


@pytest.fixture(scope="module")
def rows(spark):
    return generate_training_df(spark, 1)


@pytest.fixture(scope="module")
def later(spark):
    return generate_training_df(spark, 2)


def run_with_large_fit_forced(func):
    """Return ``func()`` with the large-dataset training path forced and Spark ML's own tree fits patched to fail."""
    failing_fit = mock.Mock(
        side_effect=AssertionError("Spark ML was asked to fit many rows.")
    )
    with (
        mock.patch.object(tree_models, "MANY_ROWS", 0),
        mock.patch.object(GBTRegressor, "_fit", failing_fit),
        mock.patch.object(RandomForestRegressor, "_fit", failing_fit),
        mock.patch.object(RandomForestClassifier, "_fit", failing_fit),
    ):
        return func()


def collect_predictions(model, df):
    return np.array(
        [row.prediction for row in model.transform(df).select("prediction").collect()]
    )


def test_large_fit_boosting_matches_spark_ml(rows):
    estimator = boosted_trees("duration", 4, 5, 0.3)
    expected = estimator.fit(rows)
    model = run_with_large_fit_forced(lambda: estimator.fit(rows))
    assert type(model) is type(expected) and model.numFeatures == len(FEATURE_NAMES)
    assert collect_predictions(model, rows) == pytest.approx(
        collect_predictions(expected, rows)
    )


def test_deep_boosted_tree_matches_spark_ml(rows):
    estimator = boosted_trees("duration", 1, 10, 0.3, maxBins=300)
    expected = estimator.fit(rows)
    model = run_with_large_fit_forced(lambda: estimator.fit(rows))
    assert model.totalNumNodes > 500 and collect_predictions(
        model, rows
    ) == pytest.approx(collect_predictions(expected, rows))


def test_boosting_is_independent_of_task_count(rows):
    estimator = boosted_trees("duration", 2, 3, 0.3, row_share=0.7, column_share=0.6)
    with mock.patch.object(boosting, "_LEAST_ROWS_PER_TASK", 1000), mock.patch.object(
        boosting, "_MOST_HISTOGRAMS", 2
    ):
        multi_task_model = run_with_large_fit_forced(lambda: estimator.fit(rows))
    assert list(collect_predictions(multi_task_model, rows)) == list(
        collect_predictions(
            run_with_large_fit_forced(lambda: estimator.fit(rows)), rows
        )
    )


def test_deep_forest_is_independent_of_histogram_chunking(rows, monkeypatch):
    estimator = build_forest_regressor(
        "duration", 2, 9, featureSubsetStrategy="all", minInstancesPerNode=4
    )
    unchunked_model = run_with_large_fit_forced(lambda: estimator.fit(rows))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    with mock.patch.multiple(
        forests, ENTRIES_PER_RUN=3000, ENTRIES_PER_JOB=9000, _LEAST_ROWS_PER_TASK=1000
    ):
        chunked_model = run_with_large_fit_forced(lambda: estimator.fit(rows))
    assert list(collect_predictions(chunked_model, rows)) == list(
        collect_predictions(unchunked_model, rows)
    )


def test_large_fit_importances_match_small_fit(rows):
    estimator = boosted_trees("duration", 3, 3, 0.3)
    importances = compute_gain_importances(
        run_with_large_fit_forced(lambda: estimator.fit(rows)), rows
    )
    assert importances == pytest.approx(
        compute_gain_importances(estimator.fit(rows), rows)
    )


def test_long_boosting_run_cleans_up_caches_and_checkpoints(spark, rows):
    def get_checkpoints_and_cached_rdds():
        sc = spark.sparkContext
        return {
            *glob_paths(spark, sc.getCheckpointDir(), "rdd-*"),
            *sc._jsc.getPersistentRDDs(),
        }

    estimator = boosted_trees(
        "duration", 2 * boosting.ROUNDS_PER_CHECKPOINT + 2, 1, 0.3
    )
    before = get_checkpoints_and_cached_rdds()
    model = run_with_large_fit_forced(lambda: estimator.fit(rows))
    assert get_checkpoints_and_cached_rdds() <= before and collect_predictions(
        model, rows
    ) == pytest.approx(collect_predictions(estimator.fit(rows), rows))


def test_large_fit_classifier_approximates_spark_ml_probabilities(rows, later):
    estimator = build_forest_classifier("pace", 200, 6)
    expected, actual = (
        np.array(
            [row.probability.toArray() for row in model.transform(later).collect()]
        )
        for model in (
            fit_without_summary(estimator, rows),
            run_with_large_fit_forced(lambda: estimator.fit(rows)),
        )
    )
    assert actual.shape == (3000, 3) and np.abs(actual - expected).mean() < 0.03


def test_large_fit_matrix_training_avoids_row_by_row_scoring(spark, tiny_dir):
    with mock.patch.object(
        RandomForestRegressionModel, "_transform", side_effect=AssertionError
    ):
        ranked_df = run_with_large_fit_forced(
            lambda: duration_matrix_training(
                spark, tiny_dir, n_estimators=2, max_depth=3
            )
        )
    best = ranked_df.filter("rank = 1").first()
    assert best.feature == "trip_distance" and best.rmse < 0.85 * best.baseline_rmse


@pytest.mark.parametrize("classes", [0, 3])
def test_histogram_accumulates_low_cardinality_features_in_one_call(classes):
    rng = np.random.default_rng(3)
    bin_counts = (7, 2, 12, 32)
    bins = Bins([np.arange(num_bins - 1.0) for num_bins in bin_counts])
    codes = np.array(
        [rng.integers(num_bins, size=500) for num_bins in bin_counts], np.uint8
    )
    labels, node_indices, weights = rng.integers(3, size=(3, 500))
    expected = np.zeros((2, bins.cells, classes or 2))
    for row_codes, label, node_index, weight in zip(
        codes.T, labels, node_indices, weights, strict=True
    ):
        if node_index > 0:
            cells = [0, *(bins.starts[:-1] - 1 + row_codes)[row_codes > 0]]
            expected[node_index - 1, cells] += weight * (
                np.eye(classes)[label] if classes else np.array([1, label])
            )
    block = BinnedBlock((0, 0), bins.starts - 1, codes, labels.astype(float))
    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        histogram = build_histogram(
            [(block, node_indices, weights)], range(1, 3), bins.cells, classes
        )
    assert add_spy.at.call_count == 1 and np.array_equal(histogram, expected)


def test_large_fit_importances_reuse_training_blocks(rows):
    estimator = boosted_trees("duration", 3, 3, 0.3, row_share=0.7)
    model = run_with_large_fit_forced(lambda: estimator.fit(rows))
    expected = compute_gain_importances(model.copy(), rows)
    with (
        mock.patch.object(
            GBTRegressionModel, "evaluateEachIteration", side_effect=AssertionError
        ),
        mock.patch.object(binned, "_unwrapped", side_effect=AssertionError),
    ):
        assert compute_gain_importances(model, rows) == pytest.approx(expected)


def test_block_is_freed_without_gc_after_leaf_assignment():
    stump = RoutingTable(
        np.array([1, 1, 2]), np.array([2, 0, 0]), np.array([1, 0, 0]), (0, 1)
    )
    block = BinnedBlock(
        (0, 0), np.array([0, 2]), np.array([[0, 1, 2]], np.uint8), np.zeros(3)
    )
    codes_ref = weakref.ref(block.codes)
    gc.disable()
    try:
        assert stump.leaves(block).tolist() == [1, 1, 2]
        del block
        assert codes_ref() is None
    finally:
        gc.enable()


def test_dense_vectors_unwrap_without_null_arrays_and_bin_like_sparse_vectors(spark):
    vectors = [
        Vectors.dense(0, 2),
        Vectors.sparse(2, {1: 2}),
        Vectors.sparse(2, {}),
        Vectors.dense(-1, 0),
    ]
    mixed_df = spark.createDataFrame(
        [(vector, 1.0) for vector in vectors], ["features", "duration"]
    ).coalesce(1)
    assert [
        row.vector.indices for row in binned._unwrapped(mixed_df, "duration").collect()
    ] == [[], [1], [], []]
    (block,) = binned_blocks(
        mixed_df, "duration", fit_bins(mixed_df, "duration", 32), 1
    ).collect()
    assert block.codes.tolist() == [[1, 1, 1, 0], [1, 1, 0, 0]]
