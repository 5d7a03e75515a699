"""Training of shop user classifiers for promotion targeting and device type prediction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import utc_now
from modelyard.functions.sampling import holdout_split
from modelyard.functions.users import CATEGORICAL_COLUMNS, LABEL_COLUMN, NUMERIC_COLUMNS
from modelyard.ml.learners import (
    build_forest_classifier,
    encode_for_training,
    fit_with_encoder,
    fit_without_summary,
    build_logistic_regression,
)
from modelyard.ml.model_registry import ModelRegistry
from modelyard.ml.run_log import Run, RunLog, run_id_for
from modelyard.ml.stages import TabularEncoder, feature_names
from modelyard.ml.tuning import (
    Learner,
    cross_predict,
    grid,
    held_out_roles,
    rank_candidates,
)
from modelyard.operators.metrics import (
    THRESHOLDS,
    classification_report,
    classify,
    confusion_matrices,
    roc_auc,
    with_fold_summary,
)
from modelyard.operators.profiling import fingerprint
from modelyard.operators.splits import random_folds
from modelyard.session import checkpoint, resolve_output_dir, run_concurrently
from modelyard.sources.files import save_model, write_dataset
from modelyard.sources.tables import read_table

DEVICE_MODEL = "device-classifier"
DEVICE_NUMERIC_FEATURES = (
    "sessions_last_30_days",
    "time_on_site_minutes",
    "pages_per_session",
    "cart_abandonment_rate",
)


def promo_classifier_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the logistic promotion classifier on the training set and score the holdout set.

    Saves the model, which accepts raw user rows, along with its feature names, confusion matrices and report.
    """
    artifact_dir = f"{resolve_output_dir(spark, output_dir)}/promo_classifier"
    train, test = _train_test_split(read_table(spark, data_dir, "promo_users"))
    encoder = TabularEncoder(
        NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, standardize=True
    ).fit(train)
    model = fit_with_encoder(encoder, _build_logistic_regression(train), train)
    save_model(spark, model, f"{artifact_dir}/model")
    write_dataset(feature_names(spark, model), f"{artifact_dir}/feature_names", "csv")

    scored = checkpoint(
        model.transform(test).select(
            "user_id", LABEL_COLUMN, _positive_class_probability()
        )
    )
    confusion = checkpoint(
        confusion_matrices(scored, LABEL_COLUMN, "probability", thresholds=THRESHOLDS)
    )
    write_dataset(confusion, f"{artifact_dir}/confusion_matrices", "csv")
    write_dataset(
        classification_report(confusion, ["threshold"]),
        f"{artifact_dir}/threshold_report",
        "csv",
    )
    return scored.withColumns(
        {
            "predicted": classify(F.col("probability")),
            "feature_count": F.lit(model.stages[-1].numFeatures),
            "roc_auc": roc_auc(scored, LABEL_COLUMN, "probability")
            .select("roc_auc")
            .scalar(),
        }
    )


def promo_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Estimate the promotion classifier's ROC AUC and its standard deviation using stratified cross-validation."""
    users = _read_users_with_folds(spark, data_dir, folds)
    fold_auc = _compute_fold_auc(
        users,
        folds,
        TabularEncoder(NUMERIC_COLUMNS, CATEGORICAL_COLUMNS, standardize=True),
        [_build_logistic_regression],
    )
    class_counts = users.agg(
        F.count_if(F.col(LABEL_COLUMN) == 1), F.count_if(F.col(LABEL_COLUMN) == 0)
    ).first()
    return with_fold_summary(fold_auc, "roc_auc", "auc", ["candidate"]).select(
        "fold",
        F.col("positives").alias("test_positives"),
        F.col("negatives").alias("test_negatives"),
        F.lit(class_counts[0]).cast("long").alias("total_positives"),
        F.lit(class_counts[1]).cast("long").alias("total_negatives"),
        "roc_auc",
        "mean_auc",
        "std_auc",
    )


def promo_forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_estimators: Sequence[int] = (50, 100),
    max_depth: Sequence[int] = (4, 8),
    folds: int = 5,
) -> DataFrame:
    """Grid-search a random forest promotion classifier with cross-validation, then refit on all users and save it."""
    users = _read_users_with_folds(spark, data_dir, folds)
    encoder = TabularEncoder(NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)
    candidates = grid(n_estimators=sorted(n_estimators), max_depth=sorted(max_depth))
    forests = [build_forest_classifier(LABEL_COLUMN, **params) for params in candidates]
    fold_auc = _compute_fold_auc(users, folds, encoder, forests).withColumnRenamed(
        "roc_auc", "auc"
    )
    ranking = checkpoint(
        rank_candidates(fold_auc, candidates, "auc", greater_is_better=True)
    )
    best_estimator = forests[ranking.filter("is_best").first().candidate]
    model = fit_with_encoder(encoder.fit(users), best_estimator, users)
    save_model(
        spark, model, f"{resolve_output_dir(spark, output_dir)}/promo_forest/model"
    )
    user_count = F.lit(users.count()).cast("long").alias("user_count")
    return ranking.select(
        *candidates[0], user_count, "fold_auc", "mean_auc", "std_auc", "is_best"
    )


def device_classifier_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inverse_strength: float = 0.3,
    n_estimators: int = 200,
    max_depth: int = 7,
) -> DataFrame:
    """Compare logistic regression and random forest device classifiers on the holdout set, logging a run for each.

    Saves both models and their predictions, and registers the logistic regression model.
    """
    artifact_dir = resolve_output_dir(spark, output_dir)
    started_at = utc_now()
    users = read_table(spark, data_dir, "promo_users").select(
        "user_id", "device_type", *DEVICE_NUMERIC_FEATURES
    )
    train, test = _train_test_split(users.filter(F.col("device_type").isNotNull()))
    indexer = StringIndexer(
        inputCol="device_type", outputCol="class", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
    )
    encoder = TabularEncoder(DEVICE_NUMERIC_FEATURES).fit(train)
    params = {
        "logistic": {"inverse_strength": inverse_strength},
        "random_forest": {"n_estimators": n_estimators, "max_depth": max_depth},
    }
    learners = {
        "logistic": build_logistic_regression(
            "class", train.count(), inverse_strength
        ).setFamily("multinomial"),
        "random_forest": build_forest_classifier("class", n_estimators, max_depth),
    }
    dataset_fingerprint = fingerprint(users)
    encoded_train = encode_for_training(
        encoder, indexer_model.transform(train), "class"
    )

    def fit_and_score(family: str) -> tuple[Run, PipelineModel, DataFrame]:
        model = PipelineModel(
            [
                *encoder.stages,
                fit_without_summary(learners[family], encoded_train),
                label_decoder,
            ]
        )
        save_model(spark, model, f"{artifact_dir}/device_classifiers/{family}")
        scored = model.transform(test).withColumn("model_family", F.lit(family))
        scored = checkpoint(
            scored.select("model_family", "user_id", "device_type", "predicted")
        )
        metrics = _macro_metrics(scored)
        run_id = run_id_for(DEVICE_MODEL, family, params[family], dataset_fingerprint)
        tags = {"model_family": family, "dataset": dataset_fingerprint}
        run = Run(
            run_id, DEVICE_MODEL, family, started_at, params[family], metrics, tags
        )
        metric_cols = {
            name: F.lit(value).cast("double") for name, value in metrics.items()
        }
        return run, model, scored.withColumns(metric_cols)

    runs, models, scored_dfs = zip(
        *run_concurrently(spark, fit_and_score, learners), strict=True
    )
    result = reduce(DataFrame.unionByName, scored_dfs)
    write_dataset(
        result.drop(*runs[0].metrics), f"{artifact_dir}/device_predictions", "csv"
    )
    RunLog(spark, f"{artifact_dir}/run_log").log(runs)
    registry = ModelRegistry(spark, f"{artifact_dir}/registry")
    input_example = train.select(*DEVICE_NUMERIC_FEATURES)
    registry.register(
        DEVICE_MODEL, models[0], runs[0].run_id, input_example, tags=runs[0].tags
    )
    return result


def _train_test_split(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = holdout_split("user_id")
    return users.filter(split == "train"), users.filter(split == "test")


def _read_users_with_folds(spark: SparkSession, data_dir: str, folds: int) -> DataFrame:
    users = read_table(spark, data_dir, "promo_users")
    return checkpoint(random_folds(users, ["user_id"], folds, strata=[LABEL_COLUMN]))


def _build_logistic_regression(train: DataFrame) -> Estimator:
    return build_logistic_regression(LABEL_COLUMN, train.count())


def _positive_class_probability() -> Column:
    """Return the probability of class 1, defaulting to 0 because a model trained only on class 0 omits it."""
    return F.coalesce(
        F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
    ).alias("probability")


def _compute_fold_auc(
    users: DataFrame, folds: int, encoder: Estimator, learners: Sequence[Learner]
) -> DataFrame:
    scored = cross_predict(
        users,
        held_out_roles("fold", folds),
        encoder,
        LABEL_COLUMN,
        learners,
        [LABEL_COLUMN, _positive_class_probability()],
    )
    return roc_auc(scored, LABEL_COLUMN, "probability", ["candidate", "fold"])


def _macro_metrics(scored: DataFrame) -> dict[str, float | None]:
    grouped = scored.groupBy(
        "model_family", F.col("device_type").alias("actual"), "predicted"
    )
    report = classification_report(
        grouped.agg(F.count("*").alias("n")), ["model_family"]
    )
    metric_names = {
        "accuracy": "accuracy",
        "f1_score": "f1_macro",
        "precision_score": "precision_macro",
    }
    macro = report.filter(F.col("kind") == "macro")
    return (
        macro.agg(*(F.max(column).alias(name) for column, name in metric_names.items()))
        .first()
        .asDict()
    )
