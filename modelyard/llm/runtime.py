"""Helpers for running vectorized code in Spark tasks, with memory usage independent of partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import ragged
from modelyard.session import checkpoint
from modelyard.shipping import ship_package

# Maximum bytes of text that vectorized code processes at a time. A longer text is processed on its own.
BATCH_BYTES = 2 * 1024 * 1024

# Approximate size of the Arrow batches Spark sends to a worker. Buffers double as they fill, and a batch ends only
# after the row that exceeds the limit, so the limit is set slightly below a power of two.
ARROW_MAX_BATCH_BYTES = 2 * BATCH_BYTES - 256 * 1024
ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set the session's Arrow batch byte limit, unless it is already set.

    By default a batch is 10,000 rows or 64 MB. Each task holds several copies of it off-heap, where Spark neither
    tracks nor spills them. The setting is not restored, because Spark reads it only when a plan executes.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_MAX_BATCH_BYTES_KEY, ARROW_MAX_BATCH_BYTES)


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and remove its upstream shuffle files without waiting for garbage collection."""
    checkpointed_df = checkpoint(df)
    df.rdd.cleanShuffleDependencies()
    return checkpointed_df


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches, which Spark sizes mainly by row count, to about ``limit`` bytes of ``column`` each."""
    for batch in batches:
        for row_slice in ragged.balanced_slices(ragged.unpack(batch[column])[1], limit):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive Arrow batches while their total size fits within ``limit`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch.nbytes > limit:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def streaming_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = BATCH_BYTES
) -> Callable[[Column], Column]:
    """Create an iterator Arrow UDF over one string or binary column that yields a result per ``limit`` input bytes."""
    prepare_text_workers(SparkSession.active())

    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in ragged.balanced_slices(ragged.unpack(values)[1], limit):
                yield func(values[row_slice])

    return F.arrow_udf(apply_in_batches, return_type)


def batched_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF over string or binary columns. Multiple calls in one ``select`` share a Python worker."""
    ship_package(SparkSession.active())

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        row_slices = ragged.balanced_slices(
            sum(ragged.unpack(values)[1] for values in columns), limit
        )
        return pa.concat_arrays(
            [
                func(*(values[row_slice] for values in columns))
                for row_slice in row_slices
            ]
            or [func(*columns)]
        )

    return F.arrow_udf(apply_in_batches, return_type)
