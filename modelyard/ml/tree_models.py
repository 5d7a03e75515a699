"""Spark ML tree estimators for large datasets: the same parameters and model classes, trained on binned blocks.

Spark ML keeps one object per row, with a value for every feature and, in a forest, two for every tree, and it scans
all of them at each level. That is only faster on small datasets.
"""

from __future__ import annotations

import json
import math
import re
import time
import weakref
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.ml.binned import Bins, fit_bins, map_binned
from modelyard.ml.boosting import Residuals
from modelyard.ml.forests import fit_forest
from modelyard.ml.trees import Ensemble, Growth, Tree
from modelyard.session import resolve_output_dir
from modelyard.sources.tables import create_small_dataframe

# Row count at which the per-row savings outweigh the overhead of starting Python in every task.
MANY_ROWS = 100_000

# Only Spark ML's native fit supports these parameters.
_SPARK_ONLY_PARAMS = (
    "weightCol",
    "validationIndicatorCol",
    "lossType",
    "impurity",
    "minInfoGain",
    "bootstrap",
)

_NODE_DATA_EXPR = """
    struct(
        id, prediction, impurity, impurityStats, rawCount, gain, leftChild, rightChild,
        struct(
            featureIndex, if(leftChild < 0, array(), array(threshold)) AS leftCategoriesOrThreshold, -1 AS numCategories
        ) AS split
    ) AS nodeData
"""

# The array-based ensemble of each block-trained regression model, cached for as long as the model is referenced.
_ensemble_cache: weakref.WeakKeyDictionary[Model, Ensemble] = (
    weakref.WeakKeyDictionary()
)


class BoostedTrees(GBTRegressor):
    """A ``GBTRegressor`` that bins a large dataset once and then trains only on the binned values."""

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        if not supports_block_training(self, dataset):
            return super()._fit(dataset)
        bins = fit_bins(dataset, self.getLabelCol(), self.getMaxBins())
        trees = []
        tree_weights = [1.0, *[2 * self.getStepSize()] * (self.getMaxIter() - 1)]
        with Residuals(dataset, self.getLabelCol(), bins) as residuals:
            for weight in tree_weights:
                trees.append(residuals.grow_tree(get_growth_params(self, bins)))
                residuals.correct(trees[-1:], [weight])
        return to_spark_model(
            dataset.sparkSession, GBTRegressionModel, self, bins, trees, tree_weights
        )


class RegressionForest(RandomForestRegressor):
    """A ``RandomForestRegressor`` that keeps large datasets sparse and stores no per-row state for each tree."""

    def _fit(self, dataset: DataFrame) -> RandomForestRegressionModel:
        if not supports_block_training(self, dataset):
            return super()._fit(dataset)
        return fit_forests([self], dataset)[0]


class ClassificationForest(RandomForestClassifier):
    """A ``RandomForestClassifier`` that keeps large datasets sparse and stores no per-row state for each tree."""

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        if not supports_block_training(self, dataset):
            return super()._fit(dataset)
        return fit_forests([self], dataset)[0]


def supports_block_training(learner: Estimator, rows: DataFrame) -> bool:
    """Return whether the dataset is large, has no nominal features, and no Spark-only parameter is set."""
    nominal_attrs = (
        rows.schema["features"]
        .metadata.get("ml_attr", {})
        .get("attrs", {})
        .get("nominal")
    )
    needs_spark_ml = any(
        learner.hasParam(name) and learner.isSet(name) for name in _SPARK_ONLY_PARAMS
    )
    return not nominal_attrs and not needs_spark_ml and rows.count() >= MANY_ROWS


def get_growth_params(learner: Estimator, bins: Bins, num_classes: int = 0) -> Growth:
    """Derive the tree growth parameters from an estimator's params."""
    width = len(bins.thresholds)
    strategy = learner.getFeatureSubsetStrategy()
    if strategy == "auto":
        is_forest = learner.hasParam("numTrees") and learner.getNumTrees() > 1
        strategy = ("sqrt" if num_classes else "onethird") if is_forest else "all"
    subset_size = {
        "all": width,
        "sqrt": math.sqrt(width),
        "log2": math.log2(width),
        "onethird": width / 3,
    }.get(strategy)
    if subset_size is None:
        subset_size = int(strategy) if strategy.isdigit() else float(strategy) * width
    row_params = learner.getSubsamplingRate(), learner.getMinInstancesPerNode()
    return Growth(
        learner.getMaxDepth(),
        max(math.ceil(subset_size), 1),
        learner.getSeed(),
        *row_params,
        num_classes,
    )


def to_spark_model(
    spark: SparkSession,
    kind: type[Model],
    learner: Estimator,
    bins: Bins,
    trees: list[Tree],
    weights: list[float],
) -> Model:
    """Convert weighted trees to a Spark ML model by saving and loading them, as Spark ML has no constructor for it."""
    model_dir = resolve_output_dir(spark, None)
    params = _get_params_by_name(learner)
    common = {
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "defaultParamMap": {},
    }
    sizes = {
        "numFeatures": len(bins.thresholds),
        "numTrees": len(trees),
        "numClasses": trees[0].growth.classes,
    }
    model_class = (
        f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}"
    )
    metadata = json.dumps(
        {
            "class": model_class,
            "uid": learner.uid,
            "paramMap": params,
            **common,
            **sizes,
        }
    )
    create_small_dataframe(spark, [[metadata]], "value string").coalesce(1).write.text(
        f"{model_dir}/metadata"
    )
    tree_class = re.sub("GBT|RandomForest", "DecisionTree", model_class)
    tree_metadata = (
        (
            tree_id,
            json.dumps(
                {
                    "class": tree_class,
                    "uid": f"tree_{tree_id}",
                    "paramMap": {},
                    **common,
                }
            ),
            weight,
        )
        for tree_id, weight in enumerate(weights)
    )
    tree_metadata_df = create_small_dataframe(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{model_dir}/treesMetadata")
    nodes = pa.concat_tables(
        _build_node_table(tree_id, tree, bins) for tree_id, tree in enumerate(trees)
    )
    spark.createDataFrame(nodes).selectExpr("treeID", _NODE_DATA_EXPR).write.parquet(
        f"{model_dir}/data"
    )
    model = kind.load(model_dir)
    if not trees[0].growth.classes:
        _ensemble_cache[model] = Ensemble(
            bins, trees, weights, 1 if kind is GBTRegressionModel else len(trees)
        )
    return model


def apply_model(model: Model, rows: DataFrame) -> DataFrame:
    """Return the result of ``model.transform``, scoring block-trained regression models one block at a time.

    Spark ML passes one row at a time through all trees and repeats the sparse vector lookup at every node.
    """
    if isinstance(model, PipelineModel):
        for stage in model.stages:
            rows = apply_model(stage, rows)
        return rows
    if (
        (ensemble := _ensemble_cache.get(model)) is None
        or model.getLeafCol()
        or model.getFeaturesCol() != "features"
    ):
        return model.transform(rows)
    return rows.withColumn(
        model.getPredictionCol(), map_binned(ensemble.bins, ensemble.predictor())
    )


def squared_error_by_round(model: GBTRegressionModel, rows: DataFrame) -> list[float]:
    """Return the mean squared error on ``rows`` after each boosting round, using blocks for block-trained models."""
    if (ensemble := _ensemble_cache.get(model)) is None:
        return model.evaluateEachIteration(rows, "squared")
    with Residuals(rows, model.getLabelCol(), ensemble.bins) as residuals:
        residuals.correct(ensemble.trees, ensemble.weights)
        return [rmse**2 for rmse in residuals.rmse_by_round()]


def are_nested_forests(learners: Sequence[Estimator], rows: DataFrame) -> bool:
    """Return whether all estimators are block-trainable forests that differ only in tree count and depth."""
    if {type(learner) for learner in learners} not in (
        {RegressionForest},
        {ClassificationForest},
    ):
        return False
    # A single tree considers all features at each split, so it isn't a subset of a larger forest.
    param_maps = [
        {
            **_get_params_by_name(est),
            "numTrees": est.getNumTrees() > 1,
            "maxDepth": None,
        }
        for est in learners
    ]
    return all(
        params == param_maps[0] for params in param_maps
    ) and supports_block_training(learners[0], rows)


def fit_forests(learners: Sequence[Estimator], rows: DataFrame) -> list[Model]:
    """Fit forests that differ only in size by training one large forest and pruning its first trees for each."""
    first, kind, num_classes = learners[0], RandomForestRegressionModel, 0
    label = first.getLabelCol()
    sizes = [(learner.getNumTrees(), learner.getMaxDepth()) for learner in learners]
    if isinstance(first, RandomForestClassifier):
        kind, num_classes = RandomForestClassificationModel, _count_classes(
            rows, F.col(label)
        )
    bins, (max_trees, max_depth) = fit_bins(rows, label, first.getMaxBins()), map(
        max, zip(*sizes, strict=True)
    )
    trees = fit_forest(
        rows,
        label,
        bins,
        replace(get_growth_params(first, bins, num_classes), max_depth=max_depth),
        max_trees,
    )
    return [
        to_spark_model(
            rows.sparkSession,
            kind,
            learner,
            bins,
            [tree.pruned(depth) for tree in trees[:n]],
            [1.0] * n,
        )
        for learner, (n, depth) in zip(learners, sizes, strict=True)
    ]


def _count_classes(rows: DataFrame, label: Column) -> int:
    max_label, invalid_count = rows.agg(
        F.max(label), F.count_if((label < 0) | (label != F.floor(label)))
    ).first()
    if invalid_count:
        raise ValueError("Classes must be whole numbers from 0.")
    return int(max_label) + 1


def _get_params_by_name(learner: Estimator) -> dict[str, object]:
    return {param.name: value for param, value in learner.extractParamMap().items()}


def _build_node_table(number: int, tree: Tree, bins: Bins) -> pa.Table:
    """Build a table of a tree's nodes. Regression impurity is NaN, since split selection needs no squared labels."""
    left = tree.routes.left
    cell = tree.routes.cell
    stats = tree.stats
    weight = tree.growth.weight(tree.stats)
    ids = np.arange(len(left), dtype=np.int32)
    if tree.growth.classes:
        prediction = stats.argmax(axis=1).astype(float)
        impurity = 1 - np.square(stats / np.maximum(weight, 1)[:, None]).sum(axis=1)
    else:
        prediction = tree.means
        impurity = np.full(len(ids), np.nan)
        stats = np.column_stack([stats, impurity])
    columns = {
        "treeID": np.full(len(ids), number, np.int32),
        "id": ids,
        "prediction": prediction,
        "impurity": impurity,
        "impurityStats": pa.ListArray.from_arrays(
            np.arange(0, stats.size + 1, stats.shape[1]), stats.ravel()
        ),
        "rawCount": weight.astype(np.int64),
        "gain": np.where(left == ids, -1.0, tree.gain),
        "leftChild": np.where(left == ids, -1, left),
        "rightChild": np.where(left == ids, -1, left + 1),
        "featureIndex": np.where(left == ids, -1, bins.feature[cell]).astype(np.int32),
        "threshold": bins.threshold[cell],
    }
    return pa.table(columns)
