"""Tests for median, mean and constant imputation of numeric columns, fitted on training rows only."""

from unittest import mock

import numpy as np
import pytest

from modelyard import catalog
from modelyard.ml.stages import TabularEncoder
from modelyard.operators.encoding import Imputation
from modelyard.sources.tables import create_small_dataframe


@pytest.mark.parametrize(
    ("strategy", "fills"),
    [("median", [2.5, 7]), ("mean", [4, 7]), ("constant", [-1, -1])],
)
def test_encoder_applies_imputation_strategy_before_scaling(spark, strategy, fills):
    rows = [
        (1, 7.0, None),
        (2, 7.0, None),
        (3, 7.0, None),
        (10, 7.0, None),
        (None, None, None),
    ]
    df = create_small_dataframe(spark, rows, "varied int, alike double, absent double")
    encoders = (
        TabularEncoder(df.columns, [], standardize, Imputation(strategy, -1))
        for standardize in (False, True)
    )
    unscaled_df, scaled_df = (encoder.fit(df).transform(df) for encoder in encoders)
    expected = np.array([[*row[:2], 0] for row in [*rows[:4], fills]])
    assert np.array(
        [row.features.toArray() for row in unscaled_df.collect()]
    ) == pytest.approx(expected)
    standardized = (expected - expected.mean(0)) / np.where(
        expected.std(0) > 0, expected.std(0), 1
    )
    assert np.array(
        [row.features.toArray() for row in scaled_df.collect()]
    ) == pytest.approx(standardized)


def test_median_imputation_skips_computing_moments(spark):
    df = create_small_dataframe(
        spark, [(1, None), (2, None), (None, None)], "varied int, absent double"
    )
    with mock.patch(
        "modelyard.operators.encoding.describe", side_effect=AssertionError
    ):
        encoder = TabularEncoder(df.columns).fit(df)
    assert [
        row.features.toArray().tolist() for row in encoder.transform(df).collect()
    ] == [[1, 0], [2, 0], [1.5, 0]]


def test_unknown_strategy_raises():
    with pytest.raises(ValueError, match="one of median, mean, constant"):
        Imputation("mode")
