"""Tests that sampling is deterministic and well distributed, and that encoders are fit on training rows only."""

import itertools
import math
from collections import Counter

import pytest

from modelyard.functions.users import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from modelyard.operators.encoding import CategoryEncoder, impute_and_scale
from modelyard.plans import users
from modelyard.plans.users.sampling import GROUP_WEIGHTS, NULL_RATES
from modelyard.sources.schemas import PROMO_USERS
from modelyard.sources.tables import create_small_dataframe
from tests.support import add_file, read_arrow_table, large_input_paths, collect_records


def assert_binomial(count, n, p):
    assert abs(count - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1


@pytest.mark.parametrize(
    "job",
    [
        users.users_random_split,
        users.users_stratified_folds,
        users.users_weighted_assignment,
        users.users_inject_nulls,
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, tiny_dir, tmp_path, job
):
    rows = read_arrow_table(tiny_dir, "promo_users").to_pylist()[::-1]
    for file_index in range(3):
        add_file(tmp_path, "promo_users", rows[file_index::3])
    with large_input_paths(spark):
        reordered_result = collect_records(job(spark, str(tmp_path)), "user_id")
    assert reordered_result == collect_records(job(spark, tiny_dir), "user_id")
    assert reordered_result != collect_records(job(spark, tiny_dir, seed=1), "user_id")


def test_random_split_is_uniform_across_user_ids(spark, small_dir):
    rows = collect_records(users.users_random_split(spark, small_dir), "user_id")
    first_half = rows[: len(rows) // 2]
    assert (
        abs(sum(row["split"] == "test" for row in first_half) - len(first_half) / 5)
        <= 2 * math.sqrt(len(first_half)) + 1
    )


@pytest.mark.parametrize("folds", [5, 7])
def test_folds_are_balanced_overall_and_per_label(spark, odd_dir, as_if_large, folds):
    rows = users.users_stratified_folds(spark, odd_dir, folds).collect()
    for labels in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(row.fold for row in rows if row.give_promotion in labels)
        assert sorted(fold_sizes) == list(range(1, folds + 1))
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    assert {row.give_promotion: row.class_rows for row in rows} == Counter(
        row.give_promotion for row in rows
    )


def test_group_assignment_follows_weights_and_is_independent_of_other_users(
    spark, small_dir, tiny_dir
):
    group_by_user = dict(
        sorted(users.users_weighted_assignment(spark, small_dir).collect())
    )
    assignments = list(group_by_user.values())
    for sample in (
        assignments,
        assignments[: len(assignments) // 2],
        assignments[len(assignments) // 2 :],
    ):
        for group, weight in GROUP_WEIGHTS.items():
            assert_binomial(sample.count(group), len(sample), weight)
    tiny_group_by_user = dict(
        users.users_weighted_assignment(spark, tiny_dir).collect()
    )
    assert tiny_group_by_user.keys() & group_by_user.keys()
    assert all(
        group_by_user.get(user_id, group) == group
        for user_id, group in tiny_group_by_user.items()
    )


def test_zero_weight_group_is_never_assigned(spark, tiny_dir):
    assignments_df = users.users_weighted_assignment(
        spark, tiny_dir, {"never": 0, "x": 2, "y": 6, "nor": 0}
    )
    assert {row.assigned_group for row in assignments_df.collect()} == {"x", "y"}


def test_nulls_are_injected_independently_at_configured_rates(spark, small_dir):
    before = (
        read_arrow_table(small_dir, "promo_users")
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    after = (
        users.users_inject_nulls(spark, small_dir)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    non_null_mask = before.notna()
    injected_mask = before.notna() & after.isna()
    assert (after.isna() | (after == before)).all(axis=None)
    assert not injected_mask.drop(columns=list(NULL_RATES)).any(axis=None)
    for col_a, col_b in itertools.combinations_with_replacement(NULL_RATES, 2):
        joint_rate = NULL_RATES[col_a] * (1 if col_a == col_b else NULL_RATES[col_b])
        assert_binomial(
            (injected_mask[col_a] & injected_mask[col_b]).sum(),
            (non_null_mask[col_a] & non_null_mask[col_b]).sum(),
            joint_rate,
        )


def test_saved_encoders_apply_to_new_users(spark, odd_dir, tmp_path):
    num_features = users.users_one_hot(spark, odd_dir, str(tmp_path)).first().width
    users.users_impute_and_scale(spark, odd_dir, str(tmp_path))
    new_user_df = create_small_dataframe(
        spark,
        [{"user_id": "new", "age_group": "55+", "user_location": "Mars"}],
        PROMO_USERS,
    )

    encoder = CategoryEncoder(
        spark.read.parquet(f"{tmp_path}/user_categories"), CATEGORICAL_COLUMNS
    )
    encoded_row = encoder.one_hot(new_user_df).first()
    feature_names = dict(encoder.feature_names().collect())
    assert encoded_row.unseen_columns == ["user_location", "subscription_type"]
    assert encoded_row.active_names == ["age_group_55+", "device_type_Unknown"]
    assert [
        feature_names[index] for index in encoded_row.active_indices
    ] == encoded_row.active_names
    assert sorted(feature_names) == list(range(num_features))

    stats_df = spark.read.parquet(f"{tmp_path}/user_statistics")
    imputed_df = impute_and_scale(new_user_df, stats_df, NUMERIC_COLUMNS, []).select(
        "feature", "median_filled"
    )
    assert dict(imputed_df.collect()) == dict(
        stats_df.select("feature", "median").collect()
    )


def test_never_purchased_sentinel_can_be_treated_as_null(spark, tmp_path):
    add_file(
        tmp_path,
        "promo_users",
        [{"user_id": "a", "days_since_registration": 9, "last_purchase_days": 999}],
    )
    assert (
        users.users_derived_features(spark, str(tmp_path)).first().purchase_span_days
        == -990
    )
    assert (
        users.users_derived_features(spark, str(tmp_path), True)
        .first()
        .purchase_span_days
        is None
    )


def test_csv_export_overwrites_previous_output(spark, tiny_dir, odd_dir, tmp_path):
    users.users_csv_round_trip(spark, tiny_dir, str(tmp_path))
    second_export_df = users.users_csv_round_trip(spark, odd_dir, str(tmp_path))
    assert second_export_df.count() == len(read_arrow_table(odd_dir, "promo_users"))
