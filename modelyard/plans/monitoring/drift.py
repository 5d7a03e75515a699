"""Drift detection for a model's inputs, target and predictions relative to its training data."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.trips import MODEL_INPUT_COLUMNS, ZONE_COLUMNS, route_key
from modelyard.operators import drift
from modelyard.operators.binning import with_bin_index
from modelyard.operators.encoding import find_unseen_categories
from modelyard.operators.joins import LookupTable
from modelyard.operators.predictions import (
    PREDICTED_COL,
    SAVED_AT_COL,
    VERSION_KEY,
    prediction_date,
)
from modelyard.operators.reshape import value_counts
from modelyard.operators.trips import (
    TRAIN_MONTH,
    filter_valid_trips,
    list_months,
    filter_by_month,
    select_modeling_trips,
)
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.files import write_and_reload
from modelyard.sources.tables import read_table, create_small_dataframe

NUMERIC_FEATURES = ("trip_distance", "duration", "fare_amount")

_MONTH_KEY = ("file_month",)
_TEST_RESULT_COLUMNS = ("statistic", "p_value", "drifted")


def drift_ks_report(
    spark: SparkSession, data_dir: str, train_month: str = TRAIN_MONTH
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test of each month's model inputs and target against the training month."""
    trips = filter_valid_trips(read_table(spark, data_dir, "trips"))
    return drift.ks_test(
        *_counts_by_month(trips, [*MODEL_INPUT_COLUMNS, "duration"], train_month),
        _MONTH_KEY,
    )


def drift_chi_square(
    spark: SparkSession, data_dir: str, train_month: str = TRAIN_MONTH
) -> DataFrame:
    """Run a chi-square test of each month's zones, payment types and trip types against the training month."""
    trips = filter_valid_trips(read_table(spark, data_dir, "trips"))
    counts = _counts_by_month(
        trips, [*ZONE_COLUMNS, "payment_type", "trip_type"], train_month
    )
    return drift.chi_square_test(*counts, _MONTH_KEY).select(
        "file_month", "feature", "categories", *_TEST_RESULT_COLUMNS
    )


def drift_psi(
    spark: SparkSession, data_dir: str, train_month: str = TRAIN_MONTH
) -> DataFrame:
    """Compute the population stability index of each month's numeric features against the training month."""
    trips = filter_valid_trips(read_table(spark, data_dir, "trips"))
    return drift.population_stability(
        *_counts_by_month(trips, NUMERIC_FEATURES, train_month), _MONTH_KEY
    )


def drift_jensen_shannon(
    spark: SparkSession, data_dir: str, train_month: str = TRAIN_MONTH
) -> DataFrame:
    """Compute each month's Jensen-Shannon divergence from the training month for route, zones and floored duration."""
    trips = filter_valid_trips(read_table(spark, data_dir, "trips"))
    categorized = trips.withColumns(
        {"route": route_key(), "duration": F.floor("duration")}
    )
    counts = _counts_by_month(
        categorized, ["route", *ZONE_COLUMNS, "duration"], train_month, "string"
    )
    return drift.jensen_shannon(*counts, _MONTH_KEY)


def drift_moment_shift(
    spark: SparkSession, data_dir: str, train_month: str = TRAIN_MONTH
) -> DataFrame:
    """Compare the mean and spread of each month's numeric features with the training month."""
    trips = filter_valid_trips(read_table(spark, data_dir, "trips"))
    current_trips = trips.filter(F.col("file_month") != train_month)
    return drift.moment_shift(
        filter_by_month(trips, train_month), current_trips, NUMERIC_FEATURES, _MONTH_KEY
    )


def drift_zone_shift(
    spark: SparkSession, data_dir: str, train_month: str = TRAIN_MONTH
) -> DataFrame:
    """Report which zones are new, missing or still present in each month, compared with the training month."""
    trips = filter_valid_trips(read_table(spark, data_dir, "trips"))
    baseline, current = _counts_by_month(trips, ZONE_COLUMNS, train_month, "bigint")
    months = F.lit(list_months(current)).cast("array<string>")
    expected = baseline.withColumn("file_month", F.explode(months)).withColumnRenamed(
        "n", "expected"
    )
    reference_count = F.col("expected")
    current_count = F.col("n")
    presence = (
        F.when(current_count.isNull(), "reference_only")
        .when(reference_count.isNull(), "current_only")
        .otherwise("both")
    )
    return (
        expected.dropna()
        .join(current.dropna(), ["file_month", "feature", "value"], "full")
        .select(
            "file_month",
            F.when(F.col("feature") == ZONE_COLUMNS[0], "pickup")
            .otherwise("dropoff")
            .alias("side"),
            F.col("value").alias("zone_id"),
            F.zeroifnull(reference_count).alias("reference_trips"),
            F.zeroifnull(current_count).alias("current_trips"),
            presence.alias("presence"),
        )
    )


def drift_unseen_routes(
    spark: SparkSession, data_dir: str, train_month: str = TRAIN_MONTH
) -> DataFrame:
    """List scored routes not seen in the training month, for which the model can rely only on distance."""
    training_trips = filter_by_month(
        select_modeling_trips(read_table(spark, data_dir, "trips")), train_month
    )
    unseen = find_unseen_categories(
        training_trips, read_table(spark, data_dir, "predictions"), ZONE_COLUMNS
    )
    return unseen.withColumnRenamed("n", "prediction_count")


def drift_serving_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_month: str = TRAIN_MONTH,
) -> DataFrame:
    """Write a training-serving drift report, using Kolmogorov-Smirnov for distance and chi-square for zones."""
    training_trips = filter_by_month(
        filter_valid_trips(read_table(spark, data_dir, "trips")), train_month
    )
    serving_counts = value_counts(
        read_table(spark, data_dir, "predictions"), MODEL_INPUT_COLUMNS
    )
    # Zero-count placeholder rows keep every input in the report even when the prediction store is empty.
    placeholders = create_small_dataframe(
        spark, [(name, None, 0) for name in MODEL_INPUT_COLUMNS], serving_counts.schema
    )
    counts = checkpoint(value_counts(training_trips, MODEL_INPUT_COLUMNS)), checkpoint(
        serving_counts.unionByName(placeholders)
    )

    def run_drift_test(test_name: str, features: Sequence[str]) -> DataFrame:
        test_fn = drift.ks_test if test_name == "ks" else drift.chi_square_test
        results = test_fn(
            *(df.filter(F.col("feature").isin(*features)) for df in counts)
        )
        return results.select(
            "feature",
            F.lit(test_name).alias("test"),
            "reference_rows",
            "current_rows",
            *_TEST_RESULT_COLUMNS,
        )

    report = run_drift_test("ks", ["trip_distance"]).unionByName(
        run_drift_test("chi_square", ZONE_COLUMNS)
    )
    return write_and_reload(
        report, f"{resolve_output_dir(spark, output_dir)}/serving_drift", "json"
    )


def prediction_drift_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for prediction drift between consecutive versions of each model, ordered by when they were first served."""
    predictions = read_table(spark, data_dir, "predictions")
    version_window = Window.partitionBy("model_name").orderBy(
        "first_served", "model_version"
    )
    version_pairs = LookupTable(
        predictions.groupBy(*VERSION_KEY)
        .agg(F.min(SAVED_AT_COL).alias("first_served"))
        .select(
            *VERSION_KEY,
            F.lag("model_version").over(version_window).alias("previous_version"),
        )
        .dropna()
    )
    counts = checkpoint(
        value_counts(predictions, [PREDICTED_COL], VERSION_KEY).drop("feature")
    )
    previous_counts = counts.withColumnRenamed("model_version", "previous_version")
    ks_results = drift.ks_test(
        version_pairs.attach(
            previous_counts, ["model_name", "previous_version"], "inner"
        ),
        version_pairs.attach(counts, VERSION_KEY, "inner"),
        on=[*VERSION_KEY, "previous_version"],
    )
    row_count_cols = F.col("reference_rows").alias("previous_rows"), "current_rows"
    return ks_results.select(
        *VERSION_KEY, "previous_version", *row_count_cols, *_TEST_RESULT_COLUMNS
    )


def approx_daily_prediction_drift(
    spark: SparkSession, data_dir: str, baseline_days: int = 7, steps: int = 250
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance between each day's predictions and the first ``baseline_days`` days.

    Values are binned by the baseline's quantiles, so each day shuffles only a few hundred counts regardless
    of its size. The result never overestimates, and underestimates by at most ``1.2 / steps``.
    """
    predictions = read_table(spark, data_dir, "predictions").select(
        prediction_date(), PREDICTED_COL
    )
    first_day = F.lit(predictions.agg(F.min("prediction_date")).first()[0]).cast("date")
    in_baseline = F.col("prediction_date") < F.date_add(first_day, baseline_days)
    quantiles_expr = F.percentile_approx(
        PREDICTED_COL, F.lit(np.linspace(0, 1, steps + 1)), 10 * steps
    )
    quantiles = predictions.filter(in_baseline).agg(quantiles_expr).first()[0] or []
    # Give each quantile its own bin so that a frequent value isn't merged with neighbouring values.
    edges = sorted(
        {
            edge
            for quantile in quantiles
            for edge in (quantile, math.nextafter(quantile, math.inf))
        }
    )
    binned = with_bin_index(predictions, PREDICTED_COL, edges, "step")
    counts = checkpoint(value_counts(binned, ["step"], ["prediction_date"]))
    ks_results = drift.ks_test(
        counts.filter(in_baseline), counts.filter(~in_baseline), ["prediction_date"]
    )
    return ks_results.select(
        "prediction_date", "reference_rows", "current_rows", "statistic"
    )


def _counts_by_month(
    trips: DataFrame,
    features: Sequence[str],
    train_month: str,
    value_type: str = "double",
) -> tuple[DataFrame, DataFrame]:
    """Return the value counts for the training month and for all other months, computed in a single scan."""
    counts = checkpoint(value_counts(trips, features, _MONTH_KEY, value_type))
    return filter_by_month(counts, train_month), counts.filter(
        F.col("file_month") != train_month
    )
