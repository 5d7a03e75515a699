"""Reproducible random splits, group assignment and null injection for users."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.sampling import DEFAULT_SEED, mask_at_random, weighted_choice
from modelyard.functions.users import LABEL_COLUMN
from modelyard.operators.joins import LookupTable
from modelyard.operators.splits import random_folds, random_split
from modelyard.sources.tables import read_table

GROUP_WEIGHTS = {"a": 0.40, "b": 0.30, "c": 0.25, "d": 0.05}

# Fraction of each column's values to replace with null when testing with missing data.
NULL_RATES = {
    "age_group": 0.05,
    "user_location": 0.03,
    "device_type": 0.02,
    "subscription_type": 0.01,
    "avg_order_value": 0.08,
    "last_purchase_days": 0.15,
    "time_on_site_minutes": 0.10,
    "pages_per_session": 0.10,
    "cart_abandonment_rate": 0.12,
    "purchase_frequency": 0.08,
}


def users_random_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the users into training and test sets of exact sizes."""
    users = read_table(spark, data_dir, "promo_users").select("user_id", LABEL_COLUMN)
    return random_split(users, ["user_id"], test_share, seed)


def users_stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the users to cross-validation folds, stratified by label."""
    users = read_table(spark, data_dir, "promo_users").select("user_id", LABEL_COLUMN)
    class_sizes = LookupTable(
        users.groupBy(LABEL_COLUMN).agg(F.count("*").alias("class_rows"))
    )
    fold_assignments = random_folds(
        users, ["user_id"], folds, seed, strata=[LABEL_COLUMN]
    )
    return class_sizes.attach(fold_assignments, [LABEL_COLUMN]).select(
        "user_id", LABEL_COLUMN, "class_rows", "fold"
    )


def users_weighted_assignment(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = GROUP_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each user to a weighted random group. Assignments are stable when other users are added or removed."""
    group = weighted_choice(weights, seed, "user_id")
    return read_table(spark, data_dir, "promo_users").select(
        "user_id", group.alias("assigned_group")
    )


def users_inject_nulls(
    spark: SparkSession,
    data_dir: str,
    rates: Mapping[str, float] = NULL_RATES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace values with null at the given rates, to test imputers and quality checks on real data."""
    masked_columns = {
        name: mask_at_random(name, rate, seed, "user_id")
        for name, rate in rates.items()
    }
    return read_table(spark, data_dir, "promo_users").withColumns(masked_columns)
