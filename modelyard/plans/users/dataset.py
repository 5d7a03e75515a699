"""Export and exploratory profiling of the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.functions.users import LABEL_COLUMN, NUMERIC_COLUMNS
from modelyard.operators.binning import histogram
from modelyard.operators.profiling import correlations, describe
from modelyard.session import resolve_output_dir
from modelyard.sources.files import write_and_reload
from modelyard.sources.tables import read_table


def users_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the users as CSV, overwriting any previous export, and return the reloaded data."""
    users = read_table(spark, data_dir, "promo_users")
    return write_and_reload(
        users, f"{resolve_output_dir(spark, output_dir)}/users_export", "csv"
    )


def users_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column before modelling: nulls, moments, quartiles and correlation with the label."""
    users = read_table(spark, data_dir, "promo_users")
    label_correlations = correlations(users, NUMERIC_COLUMNS, LABEL_COLUMN).drop(
        "row_count"
    )
    return describe(users, NUMERIC_COLUMNS).join(label_correlations, "feature")


def users_measure_histograms(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of each numeric column, to reveal skew and sentinel values before scaling."""
    counts = histogram(
        read_table(spark, data_dir, "promo_users"), NUMERIC_COLUMNS, bins
    )
    return counts.withColumnRenamed("n", "user_count")
