import hashlib
import json
import re
import shutil

import pytest

from modelyard.functions.dates import next_month
from modelyard.plans import trips
from tests.odd_tables import make_trip
from tests.support import add_file


def test_next_month_handles_year_rollover():
    assert [next_month(month) for month in ("2024-12", "2025-01", "2024-02")] == [
        "2025-01",
        "2025-02",
        "2024-03",
    ]


def test_duration_on_bin_edge_falls_in_upper_bin(spark, tmp_path):
    add_file(
        tmp_path, "trips", [make_trip(seconds=61 + 7 * step) for step in range(51)]
    )
    bins = sorted(
        trips.trip_duration_histogram(spark, str(tmp_path))
        .select("bin", "trip_count")
        .collect()
    )
    assert [count for _, count in bins] == [1] * 49 + [2]


def test_zones_can_be_encoded_as_numeric_features(spark, tmp_path):
    add_file(
        tmp_path,
        "trips",
        [make_trip(), make_trip("2025-02", pickup=8, dropoff=9, miles=0.0)],
    )
    features_df = trips.trip_feature_matrices(
        spark, str(tmp_path), str(tmp_path), numeric_zones=True
    )
    assert features_df.filter("split = 'validation'").first().feature_values == [
        9,
        8,
        0,
    ]
    vocabulary = dict(spark.read.parquet(f"{tmp_path}/trip_vocabulary").collect())
    assert vocabulary == {"DOLocationID": 0, "PULocationID": 1, "trip_distance": 2}
