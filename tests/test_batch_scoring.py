import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from modelyard.functions.trips import MODEL_INPUT_COLUMNS
from modelyard.plans import monitoring, serving
from modelyard.plans.serving import batches, prediction_store
from modelyard.plans.serving.prediction_store import PredictionStore
from tests.odd_tables import DST_TRANSITION
from tests.support import (
    add_file,
    read_arrow_table,
    assert_matches_sql,
    copy_tables,
    get_file_mtimes,
    collect_records,
    stopped_at,
    count_parquet_rows,
)

STORED_BATCH = "20250302_000000"
ALL_REJECTED_BATCH = "20250401_000000"


def make_batch_input(row_id, zone, batch_id=STORED_BATCH):
    inputs = dict(zip(MODEL_INPUT_COLUMNS, (zone, zone, 1.0), strict=True))
    return {
        "row_id": row_id,
        "batch_id": batch_id,
        "modified_at": DST_TRANSITION,
        **inputs,
    }


def test_retried_batch_is_stored_once_with_new_ids(spark, odd_dir, tmp_path):
    with stopped_at(PredictionStore, "totals"):
        serving.batch_scoring_flow(spark, odd_dir, str(tmp_path))
    summary_df = serving.batch_scoring_flow(spark, odd_dir, str(tmp_path))
    assert_matches_sql(summary_df, "batch_scoring_flow", odd_dir)

    summary = summary_df.first()
    stored = collect_records(
        PredictionStore(spark, f"{tmp_path}/prediction_store").read()
    )
    batch_rows = [row for row in stored if row["batch_id"] == STORED_BATCH]
    assert summary.batch_id == STORED_BATCH and len(batch_rows) == summary.records_saved
    assert (
        len({row["prediction_id"] for row in stored})
        == len(stored)
        == summary.total_predictions
    )
    assert len({row["prediction_timestamp"] for row in batch_rows}) == 1
    assert {
        column for row in stored for column, value in row.items() if value is None
    } == {"run_id"}
    assert spark.read.parquet(f"{tmp_path}/rejected_trips").count() == summary.rejected
    assert (
        spark.read.json(f"{tmp_path}/batch_summaries").first().records_saved
        == summary.records_saved
    )


def test_fully_rejected_batch_saves_no_predictions(spark, odd_dir):
    summary = serving.batch_scoring_flow(
        spark, odd_dir, batch_id=ALL_REJECTED_BATCH
    ).first()
    assert (
        summary.trips_read,
        summary.rejected,
        summary.records_saved,
        summary.avg_duration,
    ) == (1, 1, 0, None)
    assert summary.total_predictions == len(read_arrow_table(odd_dir, "predictions"))


def test_scoring_raises_on_missing_model_or_batch(spark, odd_dir, tmp_path):
    with pytest.raises(LookupError, match="no saved boosted model"):
        serving.batch_scoring_flow(spark, add_file(tmp_path, "saved_models", []))
    with pytest.raises(LookupError, match="no trips to score"):
        serving.batch_scoring_flow(spark, odd_dir, batch_id="19990101_000000")


def test_rewriting_batch_overwrites_only_its_drop_partition(spark, odd_dir, tmp_path):
    def write_drops(data_dir):
        return dict(
            serving.batch_drop_files(spark, data_dir, str(tmp_path))[
                "batch_id", "trip_count"
            ].collect()
        )

    initial_counts = write_drops(odd_dir)
    one_row = (
        read_arrow_table(odd_dir, "batch_inputs")
        .filter(pc.field("batch_id") == STORED_BATCH)
        .slice(0, 1)
    )
    assert write_drops(add_file(tmp_path / "data", "batch_inputs", one_row)) == {
        **initial_counts,
        STORED_BATCH: 1,
    }
    drop_df = spark.read.parquet(
        f"{tmp_path}/batch_drops/drop_name=taxi_batch_{STORED_BATCH}"
    )
    assert collect_records(drop_df) == one_row.to_pylist()


def test_backlog_scores_late_row_with_same_timestamp_and_skips_duplicate(
    spark, odd_dir, tmp_path
):
    data_dir = copy_tables(odd_dir, tmp_path / "data", "saved_models")
    output_dir = f"{tmp_path}/out"
    for row_id, expected in ((1, [1]), (2, [1, 2]), (2, [1, 2])):
        mtimes_before = get_file_mtimes(f"{output_dir}/scored_trips")
        add_file(data_dir, "batch_inputs", [make_batch_input(row_id, 7)])
        assert [
            row["row_id"]
            for row in collect_records(
                serving.batch_scoring_backlog(spark, data_dir, output_dir), "row_id"
            )
        ] == expected
    assert get_file_mtimes(f"{output_dir}/scored_trips") == mtimes_before


def test_rescoring_never_reassigns_ids_or_reads_other_partitions(
    spark, odd_dir, tmp_path
):
    data_dir = copy_tables(odd_dir, tmp_path / "data", "saved_models", "predictions")
    output_dir = tmp_path / "out"

    def score_and_get_zones_by_id():
        serving.batch_scoring_flow(spark, data_dir, str(output_dir))
        stored_df = PredictionStore(spark, f"{output_dir}/prediction_store").read(
            [STORED_BATCH]
        )
        return dict(stored_df.select("prediction_id", "pu_location_id").collect())

    max_id = max(read_arrow_table(odd_dir, "predictions")["prediction_id"].to_pylist())
    add_file(data_dir, "batch_inputs", [make_batch_input(5, 200)])
    assert (
        score_and_get_zones_by_id() == score_and_get_zones_by_id() == {max_id + 1: 200}
    )
    # Corrupt the other batches' files so that reading any of them fails the test.
    for path in output_dir.glob("prediction_store/*/*.parquet"):
        if path.parent.name != f"batch_id={STORED_BATCH}":
            path.write_text("corrupted")
    add_file(data_dir, "batch_inputs", [make_batch_input(4, 1)])
    with stopped_at(prediction_store, "replace_partitions"):
        score_and_get_zones_by_id()
    assert score_and_get_zones_by_id() == {max_id + 2: 1, max_id + 3: 200}


def test_drop_scoring_retry_after_failure_writes_no_duplicates(
    spark, odd_dir, tmp_path
):
    with stopped_at(PredictionStore, "save", call=2):
        serving.batch_drop_scoring(spark, odd_dir, str(tmp_path))
    report_df = serving.batch_drop_scoring(spark, odd_dir, str(tmp_path))
    assert_matches_sql(report_df, "batch_drop_scoring", odd_dir)
    ids = [
        row.prediction_id
        for row in PredictionStore(spark, f"{tmp_path}/drop_predictions")
        .read()
        .collect()
    ]
    assert sorted(ids) == list(
        range(1, sum(row.records_saved for row in report_df.collect()) + 1)
    )


def test_single_file_drops_are_selected_by_modification_time(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no drops in"):
        serving.batch_drop_scoring(spark, odd_dir, f"{tmp_path}/out", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no drop at"):
        serving.batch_drop_scoring(
            spark, odd_dir, f"{tmp_path}/out", paths=[f"{tmp_path}/missing"]
        )
    assert not list(tmp_path.iterdir())

    newer_path, older_path = (
        tmp_path / f"taxi_batch_2025010{day}_000000.parquet" for day in (1, 2)
    )
    pq.write_table(
        pa.table(
            dict(
                zip(
                    MODEL_INPUT_COLUMNS,
                    ([7, 7, 7], [1, 1, None], [2.0] * 3),
                    strict=True,
                )
            )
        ),
        newer_path,
    )
    # Deliberately invalid Parquet: a drop that is not selected must not be opened.
    older_path.write_text("corrupted")
    os.utime(older_path, (1e9, 1e9))
    [row] = serving.batch_drop_scoring(
        spark, odd_dir, f"{tmp_path}/out", str(tmp_path)
    ).collect()
    assert row[:5] == ("taxi_batch_20250101_000000", "newest", 3, 1, 2)


def test_actuals_merge_writes_only_changes_and_retains_early_arriving_reports(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    increments_dir = tmp_path / "later"
    monitoring.actuals_merge(spark, odd_dir, output_dir)
    mtimes_before = get_file_mtimes(output_dir)
    row_count = count_parquet_rows(output_dir)
    assert_matches_sql(
        monitoring.actuals_merge(spark, odd_dir, output_dir), "actuals_merge", odd_dir
    )
    assert get_file_mtimes(output_dir) == mtimes_before

    report = {
        "prediction_id": 77,
        "actual_duration_minutes": 12.0,
        "reported_at": DST_TRANSITION,
    }
    monitoring.actuals_merge(
        spark,
        add_file(
            add_file(increments_dir / "1", "predictions", []), "trip_actuals", [report]
        ),
        output_dir,
    )
    assert count_parquet_rows(output_dir) == row_count + 1
    add_file(
        increments_dir / "2",
        "predictions",
        [{"prediction_id": 77, "predicted_duration_minutes": 10.0}],
    )
    merged_df = monitoring.actuals_merge(
        spark, add_file(increments_dir / "2", "trip_actuals", []), output_dir
    )
    assert merged_df.filter("prediction_id = 77").first().error == 2
