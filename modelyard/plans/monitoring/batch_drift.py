"""Prediction drift detection between consecutive scored batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.drift import (
    PSI_BINS,
    SIGNIFICANCE,
    ks_test,
    population_stability,
    with_q_values,
)
from modelyard.operators.joins import LookupTable
from modelyard.operators.ordering import find_large_groups, with_row_numbers
from modelyard.operators.predictions import PREDICTED_COL, SAVED_AT_COL
from modelyard.operators.reshape import stack_rows
from modelyard.session import checkpoint
from modelyard.sources.tables import read_table


class SampleSequence:
    """Pairs of consecutive samples, ordered by earliest ``time_col`` and then by name, built in a single scan.

    ``pairs`` lists every sample except the first, with its predecessor in ``previous_<sample_col>``.
    ``before`` and ``after`` hold each pair's value counts per ``feature``, in the format the drift tests expect.
    ``sizes`` lists the pairs with their ``size``, the combined row count in ``before`` and ``after``.
    """

    def __init__(
        self, rows: DataFrame, sample_col: str, time_col: str, features: Sequence[str]
    ):
        previous_col = f"previous_{sample_col}"
        agg_exprs = (F.count("*").alias("n"), F.min(time_col).alias("_since"))
        values = stack_rows(
            {name: {"value": F.col(name).cast("double")} for name in features},
            "feature",
        )
        counts = checkpoint(
            rows.select(sample_col, time_col, values)
            .groupBy(sample_col, "feature", "value")
            .agg(*agg_exprs)
        )
        sample_stats = counts.groupBy(sample_col).agg(
            F.min("_since").alias("_since"), F.count("*").alias("_size")
        )
        ranked = with_row_numbers(sample_stats, [], ["_since", sample_col], "_place")
        lagged = ranked.select(sample_col, "_size", F.col("_place") + 1).toDF(
            previous_col, "_previous_size", "_place"
        )
        size = (F.col("_size") + F.col("_previous_size")).alias("size")
        self.sizes = checkpoint(
            ranked.join(lagged, "_place").select(sample_col, previous_col, size)
        )
        pairs = LookupTable(self.sizes.drop("size"))
        self.pairs = pairs.table
        self.before = pairs.attach(
            counts.withColumnRenamed(sample_col, previous_col), [previous_col], "inner"
        )
        self.after = pairs.attach(counts, [sample_col], "inner")


def successive_drift(
    rows: DataFrame,
    sample_col: str,
    time_col: str,
    value_col: str,
    method: str = "exact",
    bins: int = PSI_BINS,
) -> DataFrame:
    """Compare each sample with its predecessor using the Kolmogorov-Smirnov test and population stability index.

    Returns one row per ``SampleSequence`` pair, with the ``bins`` derived from the earlier sample. Large samples
    are never sorted in a single task.
    """
    samples = SampleSequence(rows, sample_col, time_col, [value_col])
    large_groups = find_large_groups(samples.sizes, [sample_col], "size")
    return pair_drift(
        samples.before, samples.after, sample_col, method, bins, large_groups
    )


def pair_drift(
    before: DataFrame,
    after: DataFrame,
    sample_col: str,
    method: str,
    bins: int = PSI_BINS,
    large_groups: DataFrame | None = None,
) -> DataFrame:
    """Compute the KS test and PSI for each (``sample_col``, ``previous_<sample_col>``) pair from its value counts.

    Each sample has one predecessor, so ``sample_col`` alone is the pair's key, for sorting and in ``large_groups``.
    """
    previous_col = f"previous_{sample_col}"
    ks_results = ks_test(
        before, after, on=[sample_col], method=method, large=large_groups
    )
    psi_results = population_stability(
        before, after, by=[previous_col], on=[sample_col], bins=bins, large=large_groups
    )
    joined = ks_results.join(psi_results, sample_col).select(
        sample_col, previous_col, *ks_results.drop(sample_col).columns, "psi"
    )
    return joined.withColumnRenamed("reference_rows", "previous_rows")


def prediction_batch_drift(
    spark: SparkSession, data_dir: str, method: str = "exact"
) -> DataFrame:
    """Test each batch's predictions against the previous batch, with p-values that are exact even for small batches.

    The limiting distribution overestimates the p-value for a few dozen rows, which masks drift. Set ``method``
    to 'limiting' when two consecutive batches both contain many millions of rows.
    """
    return successive_drift(
        read_table(spark, data_dir, "predictions"),
        "batch_id",
        SAVED_AT_COL,
        PREDICTED_COL,
        method,
    )


def prediction_drift_alerts(
    spark: SparkSession,
    data_dir: str,
    false_discovery_rate: float = SIGNIFICANCE,
    method: str = "exact",
) -> DataFrame:
    """Flag batch-to-batch drift that is significant after multiple-testing correction, and label its likely cause.

    Uncorrected tests at 5% raise about one false alarm a day on hourly batches, so p-values are adjusted across
    all batches, separately for predictions and trip distances. When the predictions' ``q_value`` is at most
    ``false_discovery_rate``, ``alert`` is 'model' if the set of serving versions changed, 'inputs' if not but the
    distances also drifted, and 'unexplained' otherwise. It is null for other batches. The first batch has no row.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("The false discovery rate must lie between 0 and 1.")
    predictions = read_table(spark, data_dir, "predictions")
    batches = SampleSequence(
        predictions, "batch_id", SAVED_AT_COL, [PREDICTED_COL, "trip_distance"]
    )
    pair_cols = batches.pairs.columns
    ks_results = with_q_values(
        ks_test(
            batches.before, batches.after, on=[*pair_cols, "feature"], method=method
        ),
        ["feature"],
    )

    def get_feature_metric(feature: str, name: str) -> Column:
        return F.max(F.when(F.col("feature") == feature, F.col(name)))

    prediction_metrics = (
        get_feature_metric(PREDICTED_COL, name).alias(name)
        for name in ("statistic", "p_value", "q_value")
    )
    pair_results = ks_results.groupBy(*pair_cols).agg(
        *prediction_metrics,
        get_feature_metric("trip_distance", "q_value").alias("distance_q_value"),
    )
    versions = F.sort_array(F.collect_set(F.struct("model_name", "model_version")))
    batch_versions = predictions.groupBy("batch_id").agg(versions.alias("now"))
    joined = pair_results.join(batch_versions, "batch_id").join(
        batch_versions.toDF("previous_batch_id", "before"), "previous_batch_id"
    )
    model_changed = F.col("now") != F.col("before")

    def is_significant(q_value_col: str) -> Column:
        return F.round(q_value_col, 12) <= false_discovery_rate

    cause = (
        F.when(model_changed, "model")
        .when(is_significant("distance_q_value"), "inputs")
        .otherwise("unexplained")
    )
    alert = F.when(is_significant("q_value"), cause).alias("alert")
    return joined.select(
        *pair_results.columns, model_changed.alias("model_changed"), alert
    )
