"""Reports and lookup queries over the prediction store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.dates import timestamp_ntz_literal
from modelyard.functions.numeric import deviation_pct, percent, bin_label
from modelyard.functions.trips import MODEL_INPUT_COLUMNS, ZONE_COLUMNS
from modelyard.operators.ordering import top_n_rows
from modelyard.operators.reshape import alias_columns, stack_rows

PREDICTED_COL = "predicted_duration_minutes"
SAVED_AT_COL = "prediction_timestamp"
VERSION_KEY = ("model_name", "model_version")

# Bins for the duration report: upper edges in minutes, and their labels.
DURATION_EDGES = (10, 20, 30)
DURATION_RANGES = ("0-10 min", "10-20 min", "20-30 min", "30+ min")

# Anomaly threshold, as a number of variances or standard deviations above the mean.
ANOMALY_FACTOR = 3.0


def prediction_date() -> Column:
    """Return the calendar date on which a prediction was saved."""
    return F.to_date(SAVED_AT_COL).alias("prediction_date")


def duration_statistics() -> list[Column]:
    """Return aggregates for the mean, min, max and population standard deviation of the predictions."""
    return alias_columns(
        {
            "avg_duration": F.avg(PREDICTED_COL),
            "min_duration": F.min(PREDICTED_COL),
            "max_duration": F.max(PREDICTED_COL),
            "std_duration": F.stddev_pop(PREDICTED_COL),
        }
    )


def daily_volume(predictions: DataFrame) -> DataFrame:
    """Count predictions and distinct batches per day."""
    return predictions.groupBy(prediction_date()).agg(
        F.count("*").alias("total_predictions"),
        F.count_distinct("batch_id").alias("total_batches"),
    )


def batch_stats(predictions: DataFrame) -> DataFrame:
    """Return the row count, latest save time and duration statistics of each batch."""
    return predictions.groupBy("batch_id").agg(
        F.count("*").alias("prediction_count"),
        F.max(SAVED_AT_COL).alias("saved_at"),
        *duration_statistics(),
    )


def duration_distribution(
    predictions: DataFrame, as_of: datetime | str | None = None, days: int = 7
) -> DataFrame:
    """Return the count and percentage per duration bin over the ``days`` up to ``as_of`` (default: latest timestamp)."""
    end = (
        predictions.agg(F.max(SAVED_AT_COL)).scalar()
        if as_of is None
        else timestamp_ntz_literal(as_of)
    )
    label = bin_label(F.col(PREDICTED_COL), DURATION_EDGES, DURATION_RANGES)
    count = F.col("prediction_count")
    return (
        predictions.filter(
            F.col(SAVED_AT_COL).between(end - F.make_dt_interval(F.lit(days)), end)
        )
        .groupBy(label.alias("duration_range"))
        .agg(F.count("*").alias("prediction_count"))
        .withColumn(
            "pct", F.round(percent(count, F.sum(count).over(Window.partitionBy())), 2)
        )
    )


def version_stats(predictions: DataFrame, numeric_order: bool = False) -> DataFrame:
    """Return the count, mean, min and max per version, and the change in mean from the previous version.

    Versions are strings, so '10' sorts before '2' unless ``numeric_order`` is set.
    """
    numeric_sort_keys = (
        [F.col("model_version").try_cast("bigint").asc_nulls_last()]
        if numeric_order
        else []
    )
    mean = F.col("avg_duration")
    change = mean - F.lag(mean).over(
        Window.orderBy(*numeric_sort_keys, "model_version")
    )
    return (
        predictions.groupBy("model_version")
        .agg(F.count("*").alias("total_predictions"), *duration_statistics())
        .select(
            "model_version",
            "total_predictions",
            *(
                F.round(name, 2).alias(name)
                for name in ("avg_duration", "min_duration", "max_duration")
            ),
            F.round(change, 2).alias("change_vs_previous"),
        )
    )


def find_anomalies(predictions: DataFrame, factor: float = ANOMALY_FACTOR) -> DataFrame:
    """Return predictions above the mean plus ``factor`` variances (rule 'variance') or standard deviations ('stddev')."""
    moments = predictions.agg(F.avg(PREDICTED_COL), F.var_pop(PREDICTED_COL)).first()
    mean, variance = (F.lit(value).cast("double") for value in moments)
    limits = {
        "variance": mean + factor * variance,
        "stddev": mean + factor * F.sqrt(variance),
    }
    columns = ["prediction_id", "batch_id", *MODEL_INPUT_COLUMNS, PREDICTED_COL]
    # The limits are constants, so the first filter is pushed down to the scan and skips whole row groups.
    return (
        predictions.filter(F.col(PREDICTED_COL) > F.least(*limits.values()))
        .select(
            *columns,
            stack_rows(
                {rule: {"upper_limit": limit} for rule, limit in limits.items()}, "rule"
            ),
        )
        .filter(F.col(PREDICTED_COL) > F.col("upper_limit"))
        .select(
            "rule",
            *columns,
            "upper_limit",
            deviation_pct(F.col(PREDICTED_COL), mean).alias("deviation_pct"),
        )
    )


def store_stats(predictions: DataFrame) -> DataFrame:
    """Summarise the store in one row: row count, batch count, model versions and duration statistics."""
    versions = (
        predictions.select("model_version")
        .distinct()
        .agg(F.sort_array(F.collect_list("model_version")))
    )
    return predictions.agg(
        F.count("*").alias("total_predictions"),
        F.count_distinct("batch_id").alias("unique_batches"),
        versions.scalar().alias("model_versions"),
        *duration_statistics(),
    )


def filter_by_batch(predictions: DataFrame, batch_id: str | None) -> DataFrame:
    """Return all rows of one batch. Partition pruning applies if the store is partitioned by batch."""
    return predictions.filter(F.col("batch_id") == F.lit(batch_id))


def get_latest_batch_id(df: DataFrame, time_column: str = SAVED_AT_COL) -> str | None:
    """Return the batch id of the latest row, or None if there are no rows. Ties go to the highest id."""
    latest_row = (
        df.select(time_column, "batch_id")
        .orderBy(F.desc(time_column), F.desc("batch_id"))
        .first()
    )
    return latest_row.batch_id if latest_row else None


def get_recent_predictions(
    predictions: DataFrame,
    start: datetime | str | None = None,
    end: datetime | str | None = None,
    model_version: str | None = None,
    limit: int = 1000,
) -> DataFrame:
    """Return the most recent predictions that match the optional filters, with their ``rank``."""
    if start is not None:
        predictions = predictions.filter(
            F.col(SAVED_AT_COL) >= timestamp_ntz_literal(start)
        )
    if end is not None:
        predictions = predictions.filter(
            F.col(SAVED_AT_COL) <= timestamp_ntz_literal(end)
        )
    if model_version is not None:
        predictions = predictions.filter(F.col("model_version") == model_version)
    return top_n_rows(
        predictions, [F.desc(SAVED_AT_COL), F.desc("prediction_id")], limit
    )


def top_routes(predictions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequently scored routes, with their mean prediction and ``rank``."""
    routes = predictions.groupBy(*ZONE_COLUMNS).agg(
        F.count("*").alias("prediction_count"),
        F.avg(PREDICTED_COL).alias("avg_duration"),
    )
    return top_n_rows(routes, [F.desc("prediction_count"), *ZONE_COLUMNS], limit)


def estimate_distinct_routes(
    predictions: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct route counts from one HyperLogLog sketch per day.

    With 14 bits a sketch takes 8 kB and has a standard error of 0.8%.
    """
    daily_sketches = predictions.groupBy(prediction_date()).agg(
        F.count("*").alias("prediction_count"),
        F.hll_sketch_agg(F.xxhash64(*ZONE_COLUMNS), precision_bits).alias("sketch"),
    )
    cumulative_window = Window.orderBy("prediction_date").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def estimate_cardinality(sketch_column: str) -> Column:
        # Union the sketch with itself: only merged sketches are estimated from their registers alone,
        # which makes the result independent of row order.
        return F.hll_sketch_estimate(F.hll_union(sketch_column, sketch_column))

    return daily_sketches.withColumn(
        "merged", F.hll_union_agg("sketch").over(cumulative_window)
    ).select(
        "prediction_date",
        "prediction_count",
        estimate_cardinality("sketch").alias("routes_today"),
        estimate_cardinality("merged").alias("routes_so_far"),
    )
