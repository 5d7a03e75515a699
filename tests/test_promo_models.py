import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from modelyard.functions.users import CATEGORICAL_COLUMNS, LABEL_COLUMN, NUMERIC_COLUMNS
from modelyard.operators.validation import QualityObserver
from modelyard.plans import promo
from modelyard.sources.files import read_dataset
from modelyard.sources.tables import read_table
from tests.support import read_arrow_table, collect_records


def fit_reference_logistic_model(users):
    """Fit an L2-regularised logistic regression with pandas and Newton's method.

    Return the feature names and the predicted probability for each user in the test split.
    """
    is_train = users.user_id.map(
        lambda user_id: hashlib.md5(user_id.encode()).hexdigest() >= "3333"
    )
    features = {}
    for name in NUMERIC_COLUMNS:
        non_null_values = users[name][is_train].dropna()
        values = users[name].fillna(
            non_null_values.median() if len(non_null_values) else 0
        )
        stddev = values[is_train].std(ddof=0) if values[is_train].nunique() > 1 else 1
        features[name] = (values - values[is_train].mean()) / stddev
    for name in CATEGORICAL_COLUMNS:
        values = users[name].fillna("Unknown")
        features |= {
            f"{name}_{value}": values == value
            for value in sorted(set(values[is_train]))[1:]
        }
    design_matrix = pd.DataFrame({**features, "intercept": 1}).to_numpy(float)
    x = design_matrix[is_train]
    y = users[LABEL_COLUMN][is_train].to_numpy()
    weights = np.zeros(x.shape[1])
    penalty = np.diag([*[1.0] * len(features), 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty, x.T @ (p - y) + penalty @ weights
        )
    probabilities = 1 / (1 + np.exp(-design_matrix[~is_train] @ weights))
    return list(features), dict(
        zip(users.user_id[~is_train], probabilities, strict=True)
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_classifier_matches_reference_logistic_regression(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    feature_names, expected = fit_reference_logistic_model(
        read_arrow_table(data_dir, "promo_users").to_pandas()
    )
    scored = promo.promo_classifier_training(spark, data_dir, str(tmp_path)).toPandas()
    assert dict(zip(scored.user_id, scored.probability, strict=True)) == pytest.approx(
        expected, abs=1e-6
    )
    assert (
        set(scored.feature_count) == {len(feature_names)}
        and (scored.predicted == (scored.probability >= 0.5)).all()
    )
    pairwise_diffs = (
        scored.probability[scored[LABEL_COLUMN] == 1].to_numpy()[:, None]
        - scored.probability[scored[LABEL_COLUMN] == 0].to_numpy()
    )
    assert scored.roc_auc[0] == pytest.approx((np.sign(pairwise_diffs).mean() + 1) / 2)

    artifact_dir = f"{tmp_path}/promo_classifier"
    saved_names = read_dataset(
        spark,
        f"{artifact_dir}/feature_names",
        "feature_index int, feature string",
        "csv",
    )
    assert sorted(saved_names.collect()) == list(enumerate(feature_names))
    assert spark.read.csv(f"{artifact_dir}/threshold_report", header=True).count() == 12
    raw_users = read_table(spark, data_dir, "promo_users").drop(LABEL_COLUMN)
    rescored = dict(
        PipelineModel.load(f"{artifact_dir}/model")
        .transform(raw_users)["user_id", "probability"]
        .collect()
    )
    assert [rescored[user_id][1] for user_id in scored.user_id] == list(
        scored.probability
    )


def test_cross_validation_holds_out_each_user_once(spark, learnable_dir):
    folds = promo.promo_cross_validation(spark, learnable_dir).toPandas()
    labels = read_arrow_table(learnable_dir, "promo_users")[LABEL_COLUMN].to_pylist()
    assert sorted(folds.fold) == [1, 2, 3, 4, 5]
    for class_name, label in (("positives", 1), ("negatives", 0)):
        assert (
            folds[f"test_{class_name}"].sum()
            == folds[f"total_{class_name}"][0]
            == labels.count(label)
        )
        assert np.ptp(folds[f"test_{class_name}"]) <= 1
    assert (folds.mean_auc[0], folds.std_auc[0]) == pytest.approx(
        (folds.roc_auc.mean(), folds.roc_auc.std(ddof=0))
    )
    assert 0.65 <= folds.mean_auc[0] <= 0.92


def test_grid_search_saves_best_random_forest(spark, learnable_dir, tmp_path):
    grid = collect_records(
        promo.promo_forest_grid_search(
            spark, learnable_dir, str(tmp_path), [5, 15], [1, 5], folds=2
        )
    )
    [best] = [row for row in grid if row["is_best"]]
    assert (
        len(grid) == 4
        and 0.62 <= best["mean_auc"] == max(row["mean_auc"] for row in grid) <= 0.92
    )
    assert all(
        row["mean_auc"] == pytest.approx(np.mean(row["fold_auc"])) for row in grid
    )
    forest = PipelineModel.load(f"{tmp_path}/promo_forest/model").stages[-1]
    assert (len(forest.treeWeights), forest.getMaxDepth()) == (
        best["n_estimators"],
        best["max_depth"],
    )


@pytest.fixture
def after_validation(spark):
    """Collect observed metrics in the session first, as a monthly load does."""
    observer = QualityObserver(spark.range(3))
    observer.rows.collect()
    assert observer.findings().row_count == 3


def test_classifier_scores_after_session_has_observed_metrics(
    spark, after_validation, learnable_dir
):
    rows = promo.promo_classifier_training(spark, learnable_dir).collect()
    assert rows and all(0 < row.probability < 1 for row in rows)


def test_grid_search_scores_folds_after_session_has_observed_metrics(
    spark, after_validation, learnable_dir
):
    [row] = collect_records(
        promo.promo_forest_grid_search(spark, learnable_dir, None, [3], [2], folds=2)
    )
    assert row["is_best"] and len(row["fold_auc"]) == 2
