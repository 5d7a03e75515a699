"""Profiling and data quality checks for the monthly trip files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.dates import MICROSECONDS_PER_MINUTE, shift_month
from modelyard.functions.numeric import percent
from modelyard.functions.trips import (
    ZONE_COLUMNS,
    trip_duration,
    valid_distance,
    is_valid_duration,
    valid_zone,
)
from modelyard.operators.binning import histogram
from modelyard.operators.ordering import top_n_rows
from modelyard.operators.profiling import (
    MAX_NULL_PCT,
    MIN_ROWS,
    distinct_codes,
    null_cell_pct,
    null_rates,
)
from modelyard.operators.quantiles import QUARTILES, approximate_quantiles
from modelyard.operators.reshape import aggregate_columns
from modelyard.operators.trips import filter_valid_trips, preprocess_trips
from modelyard.sources.tables import read_table

CODE_COLUMNS = ("trip_type", "rate_code", "payment_type", "passenger_count")

# A month fails the volume check if its row count is below this fraction of the previous month's.
MIN_VOLUME_RATIO = 0.5


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw month's row count, null rate, out-of-range values and volume drop in a single pass."""
    trips = read_table(spark, data_dir, "trips")
    row_count = F.count("*")

    def failure_pct(rule: Column) -> Column:
        return percent(F.count_if(~rule), row_count)

    valid_pickup, valid_dropoff = (valid_zone(F.col(zone)) for zone in ZONE_COLUMNS)
    monthly_stats = trips.groupBy("file_month").agg(
        row_count.alias("row_count"),
        null_cell_pct(trips.drop("file_month").columns).alias("null_pct"),
        failure_pct(valid_pickup & valid_dropoff).alias("bad_zone_pct"),
        failure_pct(valid_distance(F.col("trip_distance"))).alias("bad_distance_pct"),
        failure_pct(is_valid_duration(trip_duration())).alias("bad_duration_pct"),
    )
    month_window = Window.orderBy("file_month")
    is_consecutive = F.lag("file_month").over(month_window) == shift_month(
        F.col("file_month"), -1
    )
    volume_ratio = F.when(
        is_consecutive, F.col("row_count") / F.lag("row_count").over(month_window)
    )
    failed_checks = F.array(
        F.when(F.col("row_count") < MIN_ROWS, "size"),
        F.when(F.col("null_pct") > MAX_NULL_PCT, "nulls"),
        F.when(F.col("volume_ratio") < MIN_VOLUME_RATIO, "volume"),
    )
    return (
        monthly_stats.withColumn("volume_ratio", volume_ratio)
        .withColumn("failed_checks", F.array_compact(failed_checks))
        .withColumn("passed", F.size("failed_checks") == 0)
    )


def trip_null_rates(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank the columns of each preprocessed month by null rate."""
    trips = preprocess_trips(read_table(spark, data_dir, "trips"))
    rates = null_rates(trips, trips.drop("file_month").columns, ["file_month"])
    return top_n_rows(
        rates, [F.desc("null_count"), "column_name"], limit, ["file_month"]
    )


def trip_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of each code column per month, to detect new or missing codes."""
    return distinct_codes(
        read_table(spark, data_dir, "trips"), CODE_COLUMNS, ["file_month"]
    )


def trip_duration_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a monthly histogram of trip duration, the training target.

    Durations are binned in whole microseconds, so rounding errors can't move a value on a bin edge to the wrong bin.
    """
    trips = filter_valid_trips(read_table(spark, data_dir, "trips"))
    durations_us = trips.select(
        "file_month",
        F.rint(F.col("duration") * MICROSECONDS_PER_MINUTE).alias("length"),
    )
    counts = histogram(
        durations_us,
        ["length"],
        bins,
        ["file_month"],
        padding=MICROSECONDS_PER_MINUTE / 2,
    )
    edges = (
        (F.col(edge) / MICROSECONDS_PER_MINUTE).alias(edge)
        for edge in ("lower_edge", "upper_edge")
    )
    return counts.select("file_month", "bin", *edges, F.col("n").alias("trip_count"))


def approx_trip_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the quartiles of duration and distance per month and pickup zone, using quantile sketches."""

    def build_aggregations(name: str) -> dict[str, Column]:
        quartiles = approximate_quantiles(name, QUARTILES, rank_error)
        return {
            "value_count": F.count(name),
            "min_value": F.min(name),
            **quartiles,
            "max_value": F.max(name),
        }

    trips = filter_valid_trips(read_table(spark, data_dir, "trips"))
    group_cols = ["file_month", "pu_location_id"]
    return aggregate_columns(
        trips, ["duration", "trip_distance"], build_aggregations, group_cols
    ).filter("value_count > 0")
