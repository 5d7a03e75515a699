"""Spark ML estimators configured with conventional data science hyperparameters."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.sampling import DEFAULT_SEED
from modelyard.ml.binned import ROWS_PER_BLOCK, choose_num_tasks
from modelyard.ml.tree_models import (
    BoostedTrees,
    ClassificationForest,
    RegressionForest,
    apply_model,
    squared_error_by_round,
)
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.tables import create_small_dataframe

# Training runs hundreds of short jobs, so tasks must be large enough to justify their overhead yet fit in memory.
_LEAST_VALUES_PER_TASK = 100_000
_MAX_VALUES_PER_TASK = 30_000_000


def repartition_for_training(rows: DataFrame, concurrent_fits: int = 1) -> DataFrame:
    """Repartition rows with assembled ``features`` evenly, sort them deterministically and checkpoint them.

    Estimators sample per partition. Partitioning that depends only on the data makes training
    reproducible regardless of input file layout, task retries and core count. Concurrent fits need
    fewer partitions each.
    """
    return _distribute_rows(_count_duplicates(rows), rows.count(), concurrent_fits)


def assemble_for_training(
    assembler: VectorAssembler, rows: DataFrame, label: str
) -> DataFrame:
    """Assemble the feature vectors and partition the result as ``repartition_for_training`` does.

    Duplicates are counted before assembly because grouping by vectors is slow.
    """
    counts_df = assembler.transform(
        _count_duplicates(rows.select(*assembler.getInputCols(), label))
    )
    return _distribute_rows(
        counts_df.select("features", label, "_copies"), rows.count(), concurrent_fits=1
    )


def _count_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))


def _require_non_empty(count: int) -> int:
    if count == 0:
        raise ValueError("There are no rows to train or to validate on.")
    return count


def _distribute_rows(
    counts_df: DataFrame, row_count: int, concurrent_fits: int
) -> DataFrame:
    columns = counts_df.drop("_copies").columns
    num_values = _require_non_empty(
        row_count * counts_df.schema["features"].metadata["ml_attr"]["num_attrs"]
    )
    target_tasks = math.sqrt(num_values / (_LEAST_VALUES_PER_TASK * concurrent_fits))
    num_tasks = math.ceil(max(target_tasks, num_values / _MAX_VALUES_PER_TASK))

    # Salt each distinct row to spread its duplicates round-robin across partitions, then expand them after the shuffle.
    row_hash = F.xxhash64(*columns)
    salt = F.col("_turn")
    num_copies = F.col("_copies")
    salted_df = counts_df.withColumn(
        "_turn", F.explode(F.sequence(F.lit(1), F.least(num_copies, F.lit(num_tasks))))
    )
    partition_id = ((F.pmod(row_hash, F.lit(num_tasks)) + salt) % num_tasks).cast("int")
    copy_index = F.explode(F.sequence(salt, num_copies, F.lit(num_tasks)))
    partitioned_df = salted_df.repartitionById(
        num_tasks, partition_id
    ).sortWithinPartitions(row_hash)
    return checkpoint(partitioned_df.withColumn("_copy", copy_index).select(*columns))


def encode_for_training(
    encoder: PipelineModel, rows: DataFrame, label: str, concurrent_fits: int = 1
) -> DataFrame:
    """Encode the rows and return ``features`` and the label, partitioned for training.

    The result is checkpointed because an estimator scans it several times and multiple fits may share it.
    """
    return repartition_for_training(
        encoder.transform(rows).select("features", label), concurrent_fits
    )


def encode_for_validation(
    encoder: PipelineModel, rows: DataFrame, label: str
) -> DataFrame:
    """Encode rows like ``encode_for_training``, but skip its partitioning since no estimator samples them.

    Rows are repartitioned and sorted before encoding to avoid grouping, shuffling or sorting vectors.
    """
    num_tasks = choose_num_tasks(
        rows.sparkSession, _require_non_empty(rows.count()), ROWS_PER_BLOCK
    )
    partitioned_df = rows.repartition(num_tasks).sortWithinPartitions(
        F.xxhash64(*rows.columns)
    )
    return checkpoint(encoder.transform(partitioned_df).select("features", label))


def fit_without_summary(estimator: Estimator, rows: DataFrame) -> Model:
    """Fit an estimator and return the model without its training summary.

    The summary references the session, which can't be serialized to executors once it has observed any
    query's metrics. Saving and reloading the model drops the summary.
    """
    model = estimator.fit(rows)
    if not getattr(model, "hasSummary", False):
        return model
    path = resolve_output_dir(rows.sparkSession, None)
    model.save(path)
    return type(model).load(path)


def fit_with_encoder(
    encoder: PipelineModel, estimator: Estimator, train_df: DataFrame
) -> PipelineModel:
    """Fit an estimator on the output of a fitted encoder and return both as a single pipeline."""
    return PipelineModel(
        [
            *encoder.stages,
            fit_without_summary(
                estimator,
                encode_for_training(encoder, train_df, estimator.getLabelCol()),
            ),
        ]
    )


def with_prediction(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the model's prediction as ``output_col``, dropping any intermediate columns."""
    return apply_model(model, df).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


def boosted_trees(
    label: str,
    rounds: int,
    max_depth: int,
    learning_rate: float,
    row_share: float = 1.0,
    column_share: float = 1.0,
    seed: int = DEFAULT_SEED,
    **spark_params,
) -> GBTRegressor:
    """Build a squared-error GBT regressor in which each round corrects ``learning_rate`` of the residual.

    Spark fits each tree to twice the residual, so its step size is half the learning rate. It
    initializes from the first tree's predictions rather than from the mean.
    """
    return BoostedTrees(
        labelCol=label,
        maxIter=rounds,
        maxDepth=max_depth,
        stepSize=learning_rate / 2,
        seed=seed,
        **subsampling_params(row_share, column_share),
        **spark_params,
    )


def subsampling_params(
    row_share: float = 1.0, column_share: float = 1.0
) -> dict[str, float | str]:
    """Return the Spark parameters for sampling a fraction of the rows per tree and of the features per split."""
    return {
        "subsamplingRate": row_share,
        "featureSubsetStrategy": "all" if column_share == 1 else str(column_share),
    }


def build_forest_regressor(
    label: str,
    n_estimators: int,
    max_depth: int,
    seed: int = DEFAULT_SEED,
    **spark_params,
) -> RandomForestRegressor:
    """Build a random forest regressor."""
    return RegressionForest(
        labelCol=label,
        numTrees=n_estimators,
        maxDepth=max_depth,
        cacheNodeIds=True,
        seed=seed,
        **spark_params,
    )


def build_forest_classifier(
    label: str, n_estimators: int, max_depth: int, seed: int = DEFAULT_SEED
) -> RandomForestClassifier:
    """Build a random forest classifier for zero-based class labels."""
    return ClassificationForest(
        labelCol=label,
        numTrees=n_estimators,
        maxDepth=max_depth,
        cacheNodeIds=True,
        seed=seed,
    )


def build_logistic_regression(
    label: str, num_train_rows: int, inverse_strength: float = 1.0
) -> LogisticRegression:
    """Build a logistic regression that minimises ``sum(log_loss) + sum(weights ** 2) / (2 * inverse_strength)``.

    Spark averages the loss instead of summing it, so the L2 penalty is divided by the number of rows.
    """
    return LogisticRegression(
        labelCol=label,
        regParam=1 / (inverse_strength * num_train_rows),
        standardization=False,
        maxIter=1000,
        tol=1e-9,
    )


def rank_feature_importances(
    spark: SparkSession, forest: PipelineModel, names: Sequence[str]
) -> DataFrame:
    """Return each ``feature`` with its impurity-based ``importance`` in the forest and its ``rank``."""
    importances = zip(
        names, forest.stages[-1].featureImportances.toArray(), strict=True
    )
    sorted_importances = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    rows = ((*pair, rank) for rank, pair in enumerate(sorted_importances, start=1))
    return create_small_dataframe(
        spark, rows, "feature string, importance double, rank int"
    ).coalesce(1)


def compute_gain_importances(
    model: GBTRegressionModel, encoded_train_df: DataFrame
) -> np.ndarray:
    """Return each feature's share of the model's squared-error reduction on the training data.

    Spark's built-in importances ignore the step size and so overweight every tree after the first. Here
    each tree's split gains are weighted by its actual error reduction.
    """
    variance = encoded_train_df.agg(F.var_pop(model.getLabelCol())).first()[0]
    tree_gains = -np.diff([variance, *squared_error_by_round(model, encoded_train_df)])
    feature_gains = tree_gains.clip(min=0) @ np.array(
        [tree.featureImportances.toArray() for tree in model.trees]
    )
    return feature_gains / (feature_gains.sum() or 1.0)
