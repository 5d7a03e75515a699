"""Tests for shuffle file cleanup after checkpointing and for size limits on the Arrow batches sent to workers."""

import time
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from modelyard.llm.runtime import (
    ARROW_MAX_BATCH_BYTES_KEY,
    checkpoint_and_clean_shuffles,
    coalesce_batches,
    streaming_udf,
)
from modelyard.session import checkpoint
from tests.support import settings


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_checkpoint_cleanup_removes_shuffle_files_and_preserves_rows(spark):
    control_df, cleanup_df = (
        spark.range(size).repartition(3, "id") for size in (999, 1000)
    )
    initial_files = list_shuffle_files(spark)
    checkpoint(control_df)
    control_files = list_shuffle_files(spark) - initial_files
    checkpointed_df = checkpoint_and_clean_shuffles(cleanup_df)
    deadline = time.monotonic() + 10
    while (
        list_shuffle_files(spark) - initial_files != control_files
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    assert (
        control_files
        and list_shuffle_files(spark) - initial_files == control_files
        and checkpointed_df.count() == 1000
    )


def measure_peak_bytes(spark):
    texts = spark.range(3000, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 10_000, "x").alias("text")
    )
    batch_bytes = streaming_udf(
        lambda batch: pa.array([batch.get_total_buffer_size()] * len(batch)), "long"
    )("text")
    sizes = [size for (size,) in texts.select(batch_bytes).collect()]
    assert len(sizes) == 3000
    return max(sizes)


def test_default_batch_size_is_bounded_for_large_partition(spark):
    spark.conf.unset(ARROW_MAX_BATCH_BYTES_KEY)
    assert measure_peak_bytes(spark) < 4 * 2**20


def test_respects_session_batch_size_limit(spark):
    with settings(spark, {ARROW_MAX_BATCH_BYTES_KEY: "10m"}):
        assert 9 * 2**20 < measure_peak_bytes(spark) < 11 * 2**20


def test_coalesces_small_batches_in_order_and_keeps_large_batch_separate():
    sizes = [2, 2, 2, 50, 1, 1]
    batches = [pa.record_batch({"number": [i] * size}) for i, size in enumerate(sizes)]
    coalesced = list(coalesce_batches(batches, limit=40))
    assert list(map(len, coalesced)) == [4, 2, 50, 2]
    assert pa.concat_batches(coalesced) == pa.concat_batches(batches) and not list(
        coalesce_batches([], limit=40)
    )
