"""Helpers for running streaming queries, either over the available data or indefinitely."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from modelyard.functions.dates import (
    EPOCH,
    to_utc_timestamp_ntz,
    timestamp_ntz_literal,
    microseconds_between,
)
from modelyard.operators.reshape import split_by_time
from modelyard.session import checkpoint
from modelyard.sources.files import write_dataset
from modelyard.sources.filesystem import exists, is_file, glob_paths
from modelyard.sources.tables import read_table, stream_table

logger = logging.getLogger(__name__)

MicroBatchHandler = Callable[[DataFrame, int], None]

_REPORT_INTERVAL_SECONDS = 10


def run_stream(writer: DataStreamWriter, job_dir: str, interval: str | None) -> None:
    """Run a streaming query, resuming from the checkpoint under ``job_dir``.

    Without an ``interval``, process all available data and return, which suits scheduled runs. With
    one, such as '1 hour', poll for new files at that interval and block indefinitely.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    query = (
        writer.option("checkpointLocation", f"{job_dir}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        terminated, last_logged_id = False, -1
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            last_logged_id = _warn_about_late_rows(query, last_logged_id)
    finally:
        query.stop()


def _warn_about_late_rows(query: StreamingQuery, last_logged_id: int) -> int:
    """Log watermark drop counts for micro-batches after ``last_logged_id`` and return the last ID logged."""
    for progress in query.recentProgress:
        dropped_count = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if dropped_count and progress.batchId > last_logged_id:
            last_logged_id = progress.batchId
            logger.warning(
                "Delivery %d had %d rows or groups of rows that came too late.",
                last_logged_id,
                dropped_count,
            )
    return last_logged_id


def run_micro_batches(
    stream: DataFrame, handler: MicroBatchHandler, job_dir: str, interval: str | None
) -> None:
    """Call ``handler(df, micro_batch_id)`` for each micro-batch. Aggregations emit only the updated groups.

    A micro-batch replayed after a restart has the same rows and the same ID, so a handler that overwrites the
    partition for that ID achieves exactly-once writes.
    """
    # Evaluating the micro-batch commits the streaming state, so materialise it once, whatever the handler does.
    writer = stream.writeStream.foreachBatch(
        lambda df, micro_batch_id: handler(checkpoint(df), micro_batch_id)
    )
    run_stream(writer.outputMode("update"), job_dir, interval)


def stream_table_in_chunks(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    time_col: str,
    job_dir: str,
    num_chunks: int,
    files_per_trigger: int | None,
) -> DataFrame:
    """Stream a table, splitting a single file into ``num_chunks`` by ``time_col``. Directories are streamed as is.

    A single file would be one micro-batch, with no intermediate results and no checkpoint to resume from. The first
    run therefore stages a copy under ``job_dir``, one time range at a time.
    """
    if num_chunks == 1 or not is_file(spark, f"{data_dir}/{table_name}.parquet"):
        return stream_table(spark, data_dir, table_name, files_per_trigger)
    staging_path = f"{job_dir}/portions/{table_name}.parquet"
    if not exists(spark, f"{staging_path}/1_to_go/_SUCCESS"):
        chunks = list(
            split_by_time(read_table(spark, data_dir, table_name), time_col, num_chunks)
        )
        for index, chunk in enumerate(chunks):
            write_dataset(
                chunk.hint("rebalance"), f"{staging_path}/{len(chunks) - index}_to_go"
            )
    files_per_chunk = math.ceil(
        len(glob_paths(spark, staging_path, "*/*.parquet")) / num_chunks
    )
    return stream_table(
        spark,
        f"{job_dir}/portions",
        table_name,
        files_per_trigger or files_per_chunk,
        subfolders=True,
    )


def deduplicate_stream(
    stream: DataFrame, key_col: str, time_col: str, lateness: str | None
) -> DataFrame:
    """Add ``event_time`` and keep the first row per ``key_col``. Rows that share a key must be identical.

    Without ``lateness``, keys stay in the state store indefinitely, so duplicates are dropped however late they are.
    """
    return with_event_time(stream, time_col, lateness).dropDuplicates(
        [key_col, "event_time"]
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so that they advance together. Use ``demultiplex_stream`` to split a micro-batch again."""
    wrapped_streams = (
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        wrapped_streams,
    )


def demultiplex_stream(df: DataFrame, stream_name: str) -> DataFrame:
    """Extract the rows of one input stream from the output of ``multiplex_streams``."""
    return df.filter(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")


def with_event_time(
    stream: DataFrame,
    time_col: str,
    lateness: str | None,
    output_col: str = "event_time",
) -> DataFrame:
    """Add an event-time column that interprets ``time_col`` as UTC, since watermarks don't accept ``timestamp_ntz``.

    With ``lateness``, such as '3 days', a watermark evicts older state and drops rows that arrive later than
    that; the number dropped is logged as a warning. Without it, late rows are never dropped.
    """
    epoch_micros = microseconds_between(timestamp_ntz_literal(EPOCH), F.col(time_col))
    timestamped_df = stream.withColumn(output_col, F.timestamp_micros(epoch_micros))
    return (
        timestamped_df
        if lateness is None
        else timestamped_df.withWatermark(output_col, lateness)
    )


def window_start() -> Column:
    """Return the start of an event-time ``window`` as a ``timestamp_ntz``."""
    return to_utc_timestamp_ntz(F.col("window.start")).alias("window_start")
