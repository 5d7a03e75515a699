"""Exploratory analysis of demand: distribution, seasonality and autocorrelation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import expected_demand, seasonal_temperature
from modelyard.operators.profiling import correlations, describe
from modelyard.operators.reshape import alias_columns, stack_rows
from modelyard.plans.demand.dataset import (
    KEY,
    SERIES,
    TARGET,
    WARM_UP_ROWS,
    read_demand,
)
from modelyard.session import checkpoint


def demand_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns: counts, moments, exact quartiles and date range."""
    demand = read_demand(spark, data_dir)
    # Moments and quartiles each scan the data. Checkpoint it so the deduplication shuffle runs only once.
    profile = describe(checkpoint(demand), demand.drop(*KEY).columns, "sale_date")
    return profile.withColumnRenamed("feature", "column_name")


def demand_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean demand by weekday (Monday = 0) and by month."""
    seasons = {
        "weekday": {"period": F.weekday("sale_date")},
        "month": {"period": F.month("sale_date")},
    }
    return (
        read_demand(spark, data_dir)
        .select("series_id", TARGET, stack_rows(seasons, "season"))
        .groupBy("series_id", "season", "period")
        .agg(F.count("*").alias("day_count"), F.avg(TARGET).alias("avg_units"))
    )


def demand_lag_correlation(
    spark: SparkSession,
    data_dir: str,
    lags: Sequence[int] = (1, 7, 14, 30),
    window_sizes: Sequence[int] = (7, 14, 30),
) -> DataFrame:
    """Compute the correlation of each lag and rolling mean with daily demand, per series."""
    sales = read_demand(spark, data_dir).select(*KEY, TARGET)
    features = SERIES.drop_warm_up(
        SERIES.with_history(sales, TARGET, lags, window_sizes), WARM_UP_ROWS
    )
    return correlations(
        features, features.drop(*sales.columns).columns, TARGET, ["series_id"]
    )


def demand_calendar_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's baseline demand from trend, weekday and month alone, along with the residual."""
    expected = expected_demand(F.col("sale_date"), F.col("days_since_start"))
    return SERIES.with_days_since_start(read_demand(spark, data_dir)).select(
        *KEY,
        *alias_columns(expected),
        (F.col(TARGET) - expected["expected_units"]).alias("residual"),
        seasonal_temperature(F.col("sale_date")).alias("normal_temperature"),
    )
