"""Health metrics for the prediction service, computed from its gateway log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.quantiles import approximate_quantiles
from modelyard.operators.requests import service_rates, status_counts
from modelyard.operators.reshape import alias_columns
from modelyard.sources.tables import read_table

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def service_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly request rate, HTTP errors and latency for each endpoint."""
    latency_aggs = {
        "avg_latency_ms": F.avg("latency_ms"),
        "max_latency_ms": F.max("latency_ms"),
    }
    return (
        _read_requests(spark, data_dir)
        .groupBy(
            F.window("received_at", "1 hour").start.alias("hour_start"), "endpoint"
        )
        .agg(*status_counts(), *alias_columns(latency_aggs))
        .select(
            "hour_start", "endpoint", *alias_columns(service_rates(3600)), *latency_aggs
        )
    )


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate the daily median and tail latency for each endpoint."""
    percentiles = approximate_quantiles("latency_ms", LATENCY_QUANTILES, rank_error)
    return (
        _read_requests(spark, data_dir)
        .filter(F.col("latency_ms").isNotNull())
        .groupBy(F.to_date("received_at").alias("request_date"), "endpoint")
        .agg(
            F.count("*").alias("request_count"),
            *alias_columns(percentiles),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests").drop("body").distinct()
