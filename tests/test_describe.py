"""Tests that the demand profile deduplicates rows once before computing summary statistics."""

import math
from datetime import date, timedelta

import pytest

from modelyard.plans.demand import demand_describe
from tests.support import add_file, assert_matches_sql, count_shuffled_rows

DAYS = [date(2024, 1, 1) + timedelta(day) for day in range(100)]


def profile_demand(spark, data_dir, rows):
    return {
        column: stats
        for column, *stats in demand_describe(
            spark, add_file(data_dir, "daily_demand", rows)
        ).collect()
    }


def test_demand_rows_are_shuffled_only_once(spark, tmp_path):
    rows = [
        {
            "series_id": series_id,
            "sale_date": day,
            "units_sold": series_id + day.day,
            "has_campaign": series_id % 2,
        }
        for series_id in range(30)
        for day in DAYS
    ]
    data_dir = add_file(tmp_path, "daily_demand", rows + rows[:150])
    assert count_shuffled_rows(spark, demand_describe, data_dir) < 1.5 * len(rows)
    assert_matches_sql(demand_describe(spark, data_dir), "demand_describe", data_dir)


def test_empty_table_returns_one_row_per_column(spark, tmp_path):
    assert (
        list(profile_demand(spark, tmp_path, []).values()) == [[0, 0, *[None] * 9]] * 5
    )


def test_deduplicates_rows_including_null_keys(spark, as_if_large, tmp_path):
    # Synthetic edge cases: one row with a null series_id and one with a null sale_date.
    rows = [
        {"series_id": 1, "sale_date": DAYS[0], "units_sold": 2, "campaign_spend": 4.0},
        {
            "series_id": None,
            "sale_date": DAYS[1],
            "units_sold": 4,
            "campaign_spend": 8.0,
        },
        {"series_id": 1, "sale_date": None, "units_sold": 6, "temperature": 1.5},
    ]
    profile = profile_demand(spark, tmp_path, rows * 2)
    assert profile["units_sold"] == [
        3,
        0,
        4,
        pytest.approx(2),
        2,
        3,
        4,
        5,
        6,
        *DAYS[:2],
    ]
    assert profile["campaign_spend"] == [
        2,
        1,
        6,
        pytest.approx(math.sqrt(8)),
        4,
        5,
        6,
        7,
        8,
        *DAYS[:2],
    ]
    assert profile["temperature"] == [1, 2, 1.5, None, *[1.5] * 5, None, None]
    assert profile["avg_catalog_price"] == [0, 3, *[None] * 9]
