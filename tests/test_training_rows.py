"""Tests that training and validation rows are all retained, without grouping by feature vector."""

from collections import Counter
from unittest import mock

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from modelyard.ml import learners
from modelyard.ml.learners import (
    assemble_for_training,
    encode_for_training,
    encode_for_validation,
)
from modelyard.plans.duration import duration_early_stopping
from modelyard.sources.tables import create_small_dataframe


@pytest.fixture
def trips(spark):
    """Return synthetic trips, both unique and heavily duplicated, that assemble into dense and sparse vectors."""
    varied_rows = [(n, n % 7 / 2, n % 3 - 1.0, n % 11 + 1.0) for n in range(300)]
    duplicate_rows = [(n, 0.0, zero, 5.0) for n in range(200) for zero in (0.0, -0.0)]
    return create_small_dataframe(
        spark,
        varied_rows + duplicate_rows,
        "number long, miles double, delay double, duration double",
    )


@pytest.fixture
def assembler(spark):
    return VectorAssembler(inputCols=["miles", "delay"], outputCol="features")


def test_early_stopping_never_groups_by_feature_vector(spark, tiny_dir):
    dataframe_cls = type(spark.range(0))
    with mock.patch.object(
        dataframe_cls, "groupBy", autospec=True, side_effect=dataframe_cls.groupBy
    ) as group_by_spy:
        learning_curve = duration_early_stopping(
            spark, tiny_dir, max_rounds=2
        ).collect()
    group_keys = {
        key
        for call in group_by_spy.call_args_list
        for key in call.args[1:]
        if isinstance(key, str)
    }
    assert (
        [row.round_no for row in learning_curve] == [1, 2]
        and "duration" in group_keys
        and "features" not in group_keys
    )


def test_counting_duplicates_before_assembly_preserves_partitioning_and_order(
    trips, assembler, monkeypatch
):
    monkeypatch.setattr(learners, "_LEAST_VALUES_PER_TASK", 100)
    expected_df = encode_for_training(PipelineModel([assembler]), trips, "duration")
    actual_df = assemble_for_training(assembler, trips, "duration")
    expected_rows, actual_rows = (
        df.withColumn("task", F.spark_partition_id()).collect()
        for df in (expected_df, actual_df)
    )
    assert actual_df.schema == expected_df.schema and actual_rows == expected_rows
    assert len(actual_rows) == 700 and {row.task for row in actual_rows} == {0, 1, 2, 3}


def test_validation_encoding_keeps_duplicates_and_rejects_empty_input(
    trips, assembler, monkeypatch
):
    monkeypatch.setattr(learners, "ROWS_PER_BLOCK", 100)
    encoder = PipelineModel([assembler])
    rows = encode_for_validation(encoder, trips, "duration").collect()
    assert len(rows) == 700 and Counter(rows) == Counter(
        encode_for_training(encoder, trips, "duration").collect()
    )
    with pytest.raises(ValueError, match="no rows"):
        encode_for_validation(encoder, trips.limit(0), "duration")
