"""Tests that bucketed predictions and actuals join without a shuffle, including in a new session."""

import pytest

from modelyard.operators.actuals import ACTUAL_COL, join_actuals
from modelyard.plans.monitoring.label_store import LabelStore
from modelyard.sources.bucketed import BucketedTable
from modelyard.sources.schemas import TRIP_ACTUALS_SCHEMA
from modelyard.sources.tables import read_table, create_small_dataframe
from tests.odd_tables import DST_TRANSITION
from tests.support import assert_same_rows, collect_records, count_parquet_rows


def drop_catalog_tables(spark):
    """Drop the modelyard tables to simulate a new session. They are external, so their data files remain."""
    for table in spark.catalog.listTables(pattern="modelyard_*"):
        spark.sql(f"DROP TABLE {table.name}")


def test_bucketed_join_has_no_exchange_and_matches_unbucketed_join(
    spark, odd_dir, tmp_path
):
    predictions_df, actuals_df = (
        read_table(spark, odd_dir, name) for name in ("predictions", "trip_actuals")
    )
    path = f"{tmp_path}/it's a 100% store"
    for split in (0, 1):
        store = LabelStore(spark, path, None if split else 5)
        store.add_predictions(
            predictions_df.filter(f"pmod(hash(prediction_id), 2) = {split}")
        )
        store.merge_reports(actuals_df.filter(f"pmod(hash(reported_at), 2) = {split}"))
        drop_catalog_tables(spark)
    for how in ("left", "inner"):
        joined_df = LabelStore(spark, path).labelled(how)
        assert_same_rows(
            collect_records(joined_df),
            collect_records(join_actuals(predictions_df, actuals_df, how)),
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert (
            "Exchange" not in plan
            and "SortMergeJoin" in plan
            and joined_df.rdd.getNumPartitions() == 5
        )


def test_merge_deduplicates_corrections_to_one_row_per_prediction(spark, tmp_path):
    store = LabelStore(spark, str(tmp_path))
    corrections = [
        {"prediction_id": 1, ACTUAL_COL: float(minutes), "reported_at": DST_TRANSITION}
        for minutes in range(500)
    ]
    store.merge_reports(create_small_dataframe(spark, corrections, TRIP_ACTUALS_SCHEMA))
    store.merge_reports(
        create_small_dataframe(spark, corrections[:100], TRIP_ACTUALS_SCHEMA)
    )
    assert count_parquet_rows(tmp_path) == 1


def test_bucket_count_is_fixed_and_key_lookup_prunes_buckets(spark, tmp_path):
    BucketedTable(spark, str(tmp_path), "id bigint", "id", 4).append(spark.range(100))
    assert len(list(tmp_path.glob("4_buckets/*.parquet"))) == 4
    with pytest.raises(ValueError, match="has 4 buckets, not 8"):
        BucketedTable(spark, str(tmp_path), "id bigint", "id", 8)
    lookup_df = (
        BucketedTable(spark, str(tmp_path), "id bigint", "id")
        .read()
        .filter("id = 7")
        .groupBy("id")
        .count()
    )
    assert (
        lookup_df.collect() == [(7, 1)]
        and "1 out of 4" in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
