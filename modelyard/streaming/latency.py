"""Hourly service latency sketches from the request log stream, and coarser rollups built from those sketches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.reshape import alias_columns
from modelyard.operators.sketches import SUMMARY_SCHEMA, QuantileSummary
from modelyard.plans.monitoring.service import LATENCY_QUANTILES
from modelyard.session import resolve_output_dir
from modelyard.streaming.runner import (
    run_micro_batches,
    stream_table_in_chunks,
    window_start,
    deduplicate_stream,
)
from modelyard.streaming.sinks import WindowSink

GRAINS = ("hour", "day", "week", "month")


def get_hourly_latency_sink(spark: SparkSession, output_dir: str) -> WindowSink:
    """Return the sink in which ``stream_latency_rollup`` stores one quantile sketch per hour and endpoint."""
    schema = f"window_start timestamp_ntz, endpoint string, {SUMMARY_SCHEMA}"
    return WindowSink(
        spark,
        f"{output_dir}/stream_latency/hours",
        schema,
        ["window_start", "endpoint"],
    )


def roll_up_latency(
    hourly_df: DataFrame, grain: str, sketch: QuantileSummary = QuantileSummary()
) -> DataFrame:
    """Return the request count, latency quantiles and maximum per endpoint and period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"The grain must be one of {', '.join(GRAINS)}: {grain!r}")
    rollup_df = hourly_df
    if grain != "hour":
        day = F.to_date("window_start")
        period_start = (day if grain == "day" else F.trunc(day, grain)).cast(
            "timestamp_ntz"
        )
        rollup_df = hourly_df.groupBy(
            period_start.alias("window_start"), "endpoint"
        ).agg(*sketch.merged())
    return rollup_df.select(
        F.lit(grain).alias("grain"),
        F.col("window_start").alias("period_start"),
        "endpoint",
        F.col("value_count").alias("request_count"),
        *alias_columns(sketch.quantiles(LATENCY_QUANTILES)),
        F.col("greatest").alias("max_ms"),
    )


def with_baseline_latency(
    hourly_df: DataFrame,
    lookback_hours: int,
    sketch: QuantileSummary = QuantileSummary(),
) -> DataFrame:
    """Return hourly ``request_count`` and ``p95_ms`` with the endpoint's baseline over the prior ``lookback_hours``.

    The baseline merges the hourly sketches, because percentiles can't be averaged. Hours without requests have
    no row but still count towards the lookback window. If the whole window is empty, ``usual_count`` is 0.
    """
    if lookback_hours < 1:
        raise ValueError("The usual latency must span at least one hour.")
    keys = ["window_start", "endpoint"]
    p95 = sketch.quantiles(LATENCY_QUANTILES)["p95_ms"]
    exploded_df = hourly_df.withColumn(
        "_by", F.explode(F.sequence(F.lit(1), F.lit(lookback_hours)))
    )
    shifted_df = exploded_df.withColumn(
        "window_start", F.col("window_start") + F.col("_by") * F.expr("INTERVAL 1 HOUR")
    )
    merged_df = shifted_df.groupBy(*keys).agg(*sketch.merged())
    baseline_df = merged_df.select(
        *keys, F.col("value_count").alias("usual_count"), p95.alias("usual_p95_ms")
    )
    current_df = hourly_df.select(
        *keys, F.col("value_count").alias("request_count"), p95.alias("p95_ms")
    )
    return current_df.join(baseline_df, keys, "left").fillna({"usual_count": 0})


def stream_latency_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
    portions: int = 3,
    lateness: str | None = None,
    grains: Sequence[str] = ("hour", "day"),
    rank_error: float = QuantileSummary.rank_error,
) -> DataFrame:
    """Maintain an hourly latency sketch per endpoint and roll the stored sketches up to each of ``grains``.

    Requests are deduplicated, and those without a latency are dropped. Counts and maxima are exact; the median
    and tail quantiles are within ``rank_error`` of their true ranks at every grain.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    sketch = QuantileSummary(rank_error)
    job_dir = f"{output_dir}/stream_latency"
    hourly_sink = get_hourly_latency_sink(spark, output_dir)
    requests_df = stream_table_in_chunks(
        spark,
        data_dir,
        "api_requests",
        "received_at",
        job_dir,
        portions,
        files_per_trigger,
    )
    latencies_df = requests_df.select(
        "request_id", "received_at", "endpoint", "latency_ms"
    ).dropna(subset="latency_ms")
    aggregated_df = (
        deduplicate_stream(latencies_df, "request_id", "received_at", lateness)
        .groupBy(F.window("event_time", "1 hour"), "endpoint")
        .agg(*sketch.of("latency_ms"))
        .select(window_start(), "*")
        .drop("window")
    )
    run_micro_batches(aggregated_df, hourly_sink.upsert, job_dir, interval)
    return reduce(
        DataFrame.union,
        (roll_up_latency(hourly_sink.read(), grain, sketch) for grain in grains),
    )


def service_latency_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rollup_dir: str | None = None,
    usual_hours: int = 24,
    slowdown: float = 1.5,
    min_requests: int = 20,
) -> DataFrame:
    """Flag hours in which an endpoint's p95 latency is far above its trailing baseline, using stored sketches.

    ``rollup_dir`` is the output directory of ``stream_latency_rollup``. If given, the request log isn't read;
    otherwise that job runs first. An hour is ``slow`` if its p95 exceeds ``slowdown`` times the p95 of the
    preceding ``usual_hours``. The flag is null if the hour or its baseline has fewer than ``min_requests`` requests.
    """
    if rollup_dir is None:
        stream_latency_rollup(
            spark, data_dir, rollup_dir := resolve_output_dir(spark, output_dir)
        )
    comparison_df = with_baseline_latency(
        get_hourly_latency_sink(spark, rollup_dir).read(), usual_hours
    )
    has_enough_requests = F.least("request_count", "usual_count") >= min_requests
    return comparison_df.withColumn(
        "slow",
        F.when(has_enough_requests, F.col("p95_ms") > slowdown * F.col("usual_p95_ms")),
    )
