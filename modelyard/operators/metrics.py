"""Model evaluation metrics: regression errors, classification reports and ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.numeric import percent, divide_or_zero
from modelyard.operators.ordering import with_running_totals
from modelyard.operators.reshape import alias_columns, stack_rows

THRESHOLDS = (0.3, 0.5, 0.7)
SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def regression_metric_exprs(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return aggregate expressions for the error ``actual - predicted``, ignoring rows where either is null.

    ``r2`` is null if the actuals are constant. ``mape`` excludes the rows counted in ``zero_actuals``.
    """
    error = actual - predicted
    actual = F.when(error.isNotNull(), actual)
    mse = F.avg(F.pow(error, 2))
    return {
        "labelled": F.count(error),
        "mean_error": F.avg(error),
        "mae": F.avg(F.abs(error)),
        "rmse": F.sqrt(mse),
        "r2": F.when(
            F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ),
        "mape": 100 * F.avg(F.abs(F.try_divide(error, actual))),
        "zero_actuals": F.count_if(actual == 0),
        "within_5_pct": percent(F.count_if(F.abs(error) <= 5), F.count(error)),
        "within_10_pct": percent(F.count_if(F.abs(error) <= 10), F.count(error)),
    }


def regression_metrics(
    df: DataFrame,
    actual: str,
    predicted: str,
    by: Sequence[str] = (),
    metrics: Sequence[str] = ("mae", "rmse", "r2"),
) -> DataFrame:
    """Compute the selected metrics from ``regression_metric_exprs`` for each group."""
    metric_exprs = regression_metric_exprs(
        F.col(actual).cast("double"), F.col(predicted)
    )
    return df.groupBy(*by).agg(*(metric_exprs[name].alias(name) for name in metrics))


def classify(probability: Column, threshold: Column | float = 0.5) -> Column:
    """Return 1 if the probability is at or above the threshold, and 0 if it is below."""
    return (probability >= threshold).cast("int")


def confusion_matrices(
    df: DataFrame,
    label: str,
    probability: str,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = (0.5,),
) -> DataFrame:
    """Return the count ``n`` per ``threshold``, ``actual`` class and ``predicted`` class, including zero counts."""
    cells = (
        F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.count_if(
                (F.col(label) == actual)
                & (classify(F.col(probability), threshold) == predicted)
            ).alias("n"),
        )
        for threshold in thresholds
        for actual in (0, 1)
        for predicted in (0, 1)
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*cells).alias("_cells"))
        .select(*by, F.inline("_cells"))
    )


def classification_report(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1, support and accuracy from counts ``n`` by ``actual`` and ``predicted``.

    Returns one row of ``kind`` 'class' per class in either column, plus a 'macro' row with the unweighted
    average and a 'weighted' row with the support-weighted average. 0/0 is treated as 0.
    """
    n, zero = F.col("n"), F.lit(0).cast("long")
    correct = F.when(F.col("actual") == F.col("predicted"), n).otherwise(zero)
    sides = {
        "actual": {
            "label": F.col("actual"),
            "support": n,
            "claims": zero,
            "hits": correct,
        },
        "predicted": {
            "label": F.col("predicted"),
            "support": zero,
            "claims": n,
            "hits": zero,
        },
    }
    true_positives = F.sum("hits")
    support = F.sum("support")
    predicted_positives = F.sum("claims")
    class_metrics = (
        confusion.select(*by, stack_rows(sides, "side"))
        .groupBy(*by, "label")
        .agg(
            divide_or_zero(true_positives, predicted_positives).alias(
                "precision_score"
            ),
            divide_or_zero(true_positives, support).alias("recall_score"),
            divide_or_zero(2 * true_positives, support + predicted_positives).alias(
                "f1_score"
            ),
            support.alias("support"),
            true_positives.alias("hits"),
        )
    )
    window = Window.partitionBy(*by)
    accuracy = divide_or_zero(F.sum("hits").over(window), F.sum("support").over(window))
    one = F.lit(1).cast("long")
    row_kinds = {
        "class": {"label": F.col("label").cast("string"), "weight": one},
        "macro": {"label": F.lit("macro"), "weight": one},
        "weighted": {"label": F.lit("weighted"), "weight": F.col("support")},
    }
    means = {
        name: divide_or_zero(F.sum(F.col(name) * F.col("weight")), F.sum("weight"))
        for name in SCORE_COLUMNS
    }
    return (
        class_metrics.withColumn("accuracy", accuracy)
        .select(
            *by, *SCORE_COLUMNS, "support", "accuracy", stack_rows(row_kinds, "kind")
        )
        .groupBy(*by, "kind", "label")
        .agg(
            *alias_columns(means),
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact area under the ROC curve, counting ties as half; null unless both classes are present.

    AUC is the fraction of positive-negative pairs ranked correctly. The pairs are never materialized:
    the positives at each distinct score are multiplied by the running total of lower-scoring negatives.
    """
    label_counts = _count_labels_by_score(df, label, score, by)
    concordant_pairs = F.sum(
        F.col("ones") * (F.col("zeros_so_far") - F.col("zeros") / 2)
    )
    return (
        with_running_totals(label_counts, by, [score], "zeros")
        .groupBy(*by)
        .agg(
            F.sum("ones").alias("positives"),
            F.sum("zeros").alias("negatives"),
            F.try_divide(
                concordant_pairs, F.sum("ones").cast("double") * F.sum("zeros")
            ).alias("roc_auc"),
        )
    )


def find_best_threshold(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the observed score that maximizes F1 as ``threshold``, with its metrics. Ties go to the highest score.

    ``average_precision`` is the area under the full precision-recall curve; null if there are no positives.
    """
    curve = with_running_totals(
        _count_labels_by_score(df, label, score, by),
        by,
        [F.desc(score)],
        "ones",
        "zeros",
    )
    true_positives = F.col("ones_so_far")
    positives = F.col("ones_total")
    predicted_positives = true_positives + F.col("zeros_so_far")
    metric_exprs = {
        "f1_score": divide_or_zero(2 * true_positives, predicted_positives + positives),
        "threshold": F.col(score),
        "selected": predicted_positives,
        "precision_score": divide_or_zero(true_positives, predicted_positives),
        "recall_score": divide_or_zero(true_positives, positives),
    }
    average_precision = F.try_divide(
        F.sum(F.col("ones") * metric_exprs["precision_score"]), F.sum("ones")
    )
    best = curve.groupBy(*by).agg(
        F.max(F.struct(*alias_columns(metric_exprs))).alias("_best"),
        average_precision.alias("average_precision"),
    )
    return best.select(
        *by,
        *(f"_best.{name}" for name in ("threshold", "selected", *SCORE_COLUMNS)),
        "average_precision",
    )


def calibration_curve(
    df: DataFrame, label: str, probability: str, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute the mean probability and ``observed_rate`` of class 1 for each non-empty, equal-width ``bin``.

    Each row also includes its group's ``brier_score`` and ``calibration_error``, the count-weighted mean
    absolute difference between mean probability and observed rate.
    """
    if bins < 1:
        raise ValueError("There must be at least one bin.")
    bin_id = (
        F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1))
        .cast("int")
        .alias("bin")
    )
    binned = (
        df.dropna(subset=[label, probability])
        .groupBy(*by, bin_id)
        .agg(
            F.count("*").alias("n"),
            F.avg(probability).alias("mean_probability"),
            F.avg(label).alias("observed_rate"),
            F.avg(F.pow(F.col(probability) - F.col(label), 2)).alias("brier_score"),
        )
    )

    def weighted_mean(value: Column) -> Column:
        window = Window.partitionBy(*by)
        return F.sum(value * F.col("n")).over(window) / F.sum("n").over(window)

    abs_error = F.abs(F.col("mean_probability") - F.col("observed_rate"))
    brier = F.col("brier_score")
    return binned.withColumns(
        {
            "brier_score": weighted_mean(brier),
            "calibration_error": weighted_mean(abs_error),
        }
    )


def with_fold_summary(
    folds: DataFrame, score: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a score's ``mean_<name>`` and population ``std_<name>`` to a DataFrame with one row per fold."""
    window = Window.partitionBy(*by)
    return folds.withColumns(
        {
            f"mean_{name}": F.avg(score).over(window),
            f"std_{name}": F.stddev_pop(score).over(window),
        }
    )


def _count_labels_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    class_counts = F.count_if(F.col(label) == 1).alias("ones"), F.count_if(
        F.col(label) == 0
    ).alias("zeros")
    return df.dropna(subset=[label, score]).groupBy(*by, score).agg(*class_counts)
