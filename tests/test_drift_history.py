"""Tests that streaming drift results match a full recompute and that only changed batch pairs are retested."""

from datetime import timedelta
from pathlib import Path

import pytest

from modelyard.plans.monitoring import prediction_batch_drift
from modelyard.streaming import batch_drift, stream_batch_drift
from modelyard.streaming.batch_drift import DriftHistory
from tests.odd_tables import DST_TRANSITION
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    collect_records,
    stopped_at,
)


def add_batch_file(data_dir, **batches):
    """Write one predictions file from batches given as ``batch_id=(hour, values)``."""
    rows = (
        {
            "batch_id": batch_id,
            "prediction_timestamp": DST_TRANSITION + timedelta(hours=hour),
        }
        | {"predicted_duration_minutes": float(value)}
        for batch_id, (hour, values) in batches.items()
        for value in values
    )
    return add_file(data_dir, "predictions", rows)


def get_tested_pairs(history, micro_batch_id):
    return sorted(
        row.previous_batch_id + row.batch_id
        for row in history.tests.read(micro_batch_id).collect()
    )


def test_incremental_results_match_sql_over_full_store(spark, tiny_dir, tmp_path):
    assert_matches_sql(
        stream_batch_drift(spark, tiny_dir, str(tmp_path)),
        "prediction_batch_drift",
        tiny_dir,
    )
    assert DriftHistory(spark, str(tmp_path)).tests.next_number() == 3


def test_late_rows_and_batches_retest_only_adjacent_pairs(spark, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    history = DriftHistory(spark, output_dir)

    def ingest_and_verify(**batches):
        assert_matches_sql(
            stream_batch_drift(spark, add_batch_file(data_dir, **batches), output_dir),
            "prediction_batch_drift",
            data_dir,
        )

    ingest_and_verify(
        a=(0, [1, 2, 3]), b=(2, [2, 2, 5]), c=(4, [7]), d=(6, range(9)), e=(8, [1, 1])
    )
    ingest_and_verify(b=(50, [2, 6]), x=(7, [3, 4]))
    assert get_tested_pairs(history, 1) == ["ab", "bc", "dx", "xe"]
    # An earlier timestamp makes x the first batch, so the original result for the pair (d, e) is valid again.
    ingest_and_verify(x=(-1, [3]), f=(9, [5, 6]))
    assert get_tested_pairs(history, 2) == ["ef", "xa"]

    # Corrupt the older counts to verify that the next batch reads only the counts for f.
    for file in Path(history.counts.path).glob("delivery=[01]/*.parquet"):
        file.write_text("corrupted")
    ingest_and_verify(g=(10, [5, 8, 9]))
    mtimes_before = get_file_mtimes(history.tests.path)
    assert (
        stream_batch_drift(spark, str(data_dir), output_dir).count() == 7
        and get_file_mtimes(history.tests.path) == mtimes_before
    )


def test_interrupted_or_replayed_micro_batch_is_counted_once(
    spark, tmp_path, as_if_large
):
    data_dir = add_batch_file(
        tmp_path / "in", a=(0, [1, 2]), b=(0, [*range(3, 13), 3, 3])
    )
    output_dir = str(tmp_path / "out")
    with stopped_at(batch_drift, "pair_drift"):
        stream_batch_drift(spark, data_dir, output_dir, method="limiting")
    history = DriftHistory(spark, output_dir, "limiting")
    assert history.counts.has(0) and history.current().isEmpty()
    # Simulate a micro-batch that finished just before the failure but was not committed to the checkpoint.
    history.add(spark.read.parquet(f"{data_dir}/predictions.parquet"), 0)
    resumed_df = stream_batch_drift(spark, data_dir, output_dir, method="limiting")
    assert_same_rows(
        collect_records(resumed_df),
        collect_records(prediction_batch_drift(spark, data_dir, "limiting")),
    )


def test_fewer_than_two_batches_return_no_rows_and_unknown_method_raises(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    assert (
        stream_batch_drift(spark, add_batch_file(tmp_path), output_dir).collect() == []
    )
    assert (
        stream_batch_drift(
            spark, add_batch_file(tmp_path, a=(0, [1])), output_dir
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="method must be"):
        stream_batch_drift(spark, str(tmp_path), output_dir, method="rough")
