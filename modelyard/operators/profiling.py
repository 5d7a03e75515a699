"""Data profiling: null rates, summary statistics, quartiles, correlations and content checksums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numeric import percent, total
from modelyard.operators.quantiles import QUARTILES, exact_quantiles
from modelyard.operators.reshape import aggregate_columns, value_counts

# Data quality thresholds: minimum row count and maximum percentage of null cells.
MIN_ROWS = 1000
MAX_NULL_PCT = 10.0


def null_cell_pct(columns: Sequence[str]) -> Column:
    """Return an aggregate for the percentage of null cells in the given columns."""
    nulls_per_row = total(F.col(name).isNull().cast("int") for name in columns)
    return percent(F.sum(nulls_per_row), F.count(nulls_per_row) * len(columns))


def null_rates(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the null count and null rate per group and ``column_name``."""

    def build_aggregates(name: str) -> dict[str, Column]:
        null_count = F.count("*") - F.count(name)
        return {
            "null_count": null_count,
            "null_rate": F.try_divide(null_count, F.count("*")),
        }

    return aggregate_columns(df, columns, build_aggregates, by, "column_name")


def distinct_codes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the sorted distinct ``codes`` of each numeric code column, and whether it contains nulls."""
    return (
        value_counts(df, columns, by)
        .groupBy(*by, F.col("feature").alias("column_name"))
        .agg(
            F.sort_array(F.collect_list("value")).alias("codes"),
            F.bool_or(F.col("value").isNull()).alias("has_null"),
        )
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    date_column: str | None = None,
    with_quartiles: bool = True,
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per numeric ``feature``.

    Without quartiles this is a single aggregation that shuffles no raw values.
    If ``date_column`` is given, also return the first and last date on which the feature is non-null.
    """

    def build_date_aggregates(name: str) -> dict[str, Column]:
        if date_column is None:
            return {}
        observed_date = F.when(F.col(name).isNotNull(), F.col(date_column))
        return {"first_date": F.min(observed_date), "last_date": F.max(observed_date)}

    def build_aggregates(name: str) -> dict[str, Column]:
        value = F.col(name).cast("double")
        return {
            "value_count": F.count(value),
            "null_count": F.count("*") - F.count(value),
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            **build_date_aggregates(name),
        }

    if not with_quartiles:
        return aggregate_columns(df, columns, build_aggregates)
    quartiles = exact_quantiles(value_counts(df, columns), ["feature"], QUARTILES)
    leading_columns = [
        "feature",
        "value_count",
        "null_count",
        "mean",
        "std",
        "min_value",
    ]
    return (
        aggregate_columns(df, columns, build_aggregates)
        .join(quartiles, "feature", "left")
        .select(
            *leading_columns,
            *QUARTILES,
            "max_value",
            *build_date_aggregates(columns[0]),
        )
    )


def correlations(
    df: DataFrame, columns: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ``feature`` with the target, over rows where both are non-null.

    The result is null if either column is constant, and 0 if it is within floating-point error of zero.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        denominator = F.sqrt(F.regr_sxx(target, name) * F.regr_syy(target, name))
        pearson = F.try_divide(F.regr_sxy(target, name), denominator)
        return {
            "row_count": F.regr_count(target, name),
            "correlation": F.when(F.abs(pearson) < 1e-9, 0.0).otherwise(pearson),
        }

    return aggregate_columns(df, columns, build_aggregates, by)


def content_checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate for a 64-digit hex checksum that is independent of row order and partitioning.

    Two independent hashes of each row are summed, so duplicate rows add up instead of cancelling
    out, and the sums are hashed with SHA-256. Spark's row hash skips nulls, so each value is hashed
    together with its null flag. This detects accidental changes, not deliberate tampering.
    """
    hash_inputs = [
        expr for name in columns for expr in (F.col(name).isNull(), F.col(name))
    ]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(salt), *hash_inputs).cast("decimal(20, 0)"))
        for salt in ("first", "second")
    )
    return F.sha2(
        F.concat_ws(":", F.lit(",".join(columns)), F.count("*"), *hash_sums), 256
    )


def fingerprint(df: DataFrame) -> str:
    """Return a short content hash that jobs use to detect input they have already processed."""
    return df.agg(content_checksum(df.columns)).first()[0][:20]


def build_manifest(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a dataset version manifest for each group, with its row count, columns and checksum."""
    columns = [name for name in df.columns if name not in by]
    return df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.lit(len(columns)).alias("column_count"),
        F.lit(columns).alias("column_names"),
        content_checksum(columns).alias("checksum"),
    )
