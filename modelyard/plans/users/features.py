"""Feature engineering for shop users. Imputers, scalers and encoders are fitted on the training split only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.numeric import equal_width_bin_label
from modelyard.functions.sampling import holdout_split
from modelyard.functions.users import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    purchase_features,
)
from modelyard.operators.encoding import (
    CategoryEncoder,
    fit_categories,
    fit_numeric_statistics,
    impute_and_scale,
)
from modelyard.operators.reshape import alias_columns
from modelyard.session import resolve_output_dir
from modelyard.sources.files import write_and_reload
from modelyard.sources.tables import read_table

ORDER_VALUE_BUCKETS = ("low", "medium", "high")


def users_derived_features(
    spark: SparkSession, data_dir: str, sentinel_to_null: bool = False
) -> DataFrame:
    """Derive each user's purchase rates, purchase span and order-value bucket."""
    users = read_table(spark, data_dir, "promo_users")
    order_value = F.col("avg_order_value")
    min_value, max_value = (
        F.lit(bound).cast("double")
        for bound in users.agg(F.min(order_value), F.max(order_value)).first()
    )
    bucket = equal_width_bin_label(
        order_value, min_value, max_value, ORDER_VALUE_BUCKETS
    ).alias("order_value_bucket")
    return users.select(
        "user_id", *alias_columns(purchase_features(sentinel_to_null)), bucket
    )


def users_impute_and_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and scale the numeric columns for all users, and save the fitted statistics for use on new data."""
    users = _read_users_with_split(spark, data_dir)
    fitted_statistics = fit_numeric_statistics(
        users.filter("split = 'train'"), NUMERIC_COLUMNS
    )
    statistics = write_and_reload(
        fitted_statistics, f"{resolve_output_dir(spark, output_dir)}/user_statistics"
    )
    return impute_and_scale(
        users, statistics, NUMERIC_COLUMNS, ["user_id", "split"]
    ).select(
        "user_id",
        "feature",
        "split",
        "median_filled",
        "mean_filled",
        "standardized",
        "min_max",
    )


def users_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns for all users, and save the fitted categories for use on new data."""
    users = _read_users_with_split(spark, data_dir)
    fitted_categories = fit_categories(
        users.filter("split = 'train'"), CATEGORICAL_COLUMNS
    )
    categories = write_and_reload(
        fitted_categories, f"{resolve_output_dir(spark, output_dir)}/user_categories"
    )
    encoded = CategoryEncoder(categories, CATEGORICAL_COLUMNS).one_hot(users)
    return encoded.select(
        "user_id", "split", "width", "active_indices", "active_names", "unseen_columns"
    )


def users_binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary encode the categorical columns for all users, which keeps high-cardinality features compact."""
    users = _read_users_with_split(spark, data_dir)
    encoder = CategoryEncoder(
        fit_categories(users.filter("split = 'train'"), CATEGORICAL_COLUMNS),
        CATEGORICAL_COLUMNS,
    )
    return encoder.binary(users).select(
        "user_id", "column_name", "split", "code", "bits"
    )


def _read_users_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "promo_users").withColumn(
        "split", holdout_split("user_id")
    )
