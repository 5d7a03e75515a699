"""Evaluation of past promotion classifier versions against observed offer acceptance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators.metrics import (
    THRESHOLDS,
    find_best_threshold,
    calibration_curve,
    classification_report,
    confusion_matrices,
    roc_auc,
)
from modelyard.sources.tables import read_table


def promo_confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix for each classifier version."""
    offers = _read_labelled_offers(spark, data_dir)
    confusion = confusion_matrices(
        offers, "outcome", "probability", ["model_version"], [threshold]
    )
    return confusion.drop("threshold").withColumnsRenamed(
        {"actual": "outcome", "n": "offer_count"}
    )


def promo_threshold_report(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Report precision, recall, F1 and accuracy at several thresholds, to help select a decision threshold."""
    offers = _read_labelled_offers(spark, data_dir)
    confusion = confusion_matrices(
        offers, "outcome", "probability", ["model_version"], thresholds
    )
    return classification_report(confusion, ["model_version", "threshold"]).drop("kind")


def promo_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each classifier version."""
    return roc_auc(
        _read_labelled_offers(spark, data_dir),
        "outcome",
        "probability",
        ["model_version"],
    )


def promo_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each classifier version's F1-optimal threshold across all its scores, and its average precision."""
    return find_best_threshold(
        _read_labelled_offers(spark, data_dir),
        "outcome",
        "probability",
        ["model_version"],
    )


def promo_calibration_report(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compare each version's probabilities with observed acceptance rates, to check they are reliable for budgeting."""
    report = calibration_curve(
        _read_labelled_offers(spark, data_dir),
        "outcome",
        "probability",
        ["model_version"],
        bins,
    )
    return report.withColumnRenamed("n", "offer_count")


def _read_labelled_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated offers that have both a score and an outcome."""
    return (
        read_table(spark, data_dir, "promo_scores").drop("user_id").dropna().distinct()
    )
