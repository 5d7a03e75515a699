"""Categorical encoding, imputation and scaling of model inputs, fitted on training data only.

Vocabularies are stored as DataFrames and applied with joins, so they can grow with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import LookupTable, join_null_safe
from modelyard.operators.ordering import with_row_numbers
from modelyard.operators.profiling import describe
from modelyard.operators.quantiles import exact_quantiles
from modelyard.operators.reshape import alias_columns, stack_rows, value_counts
from modelyard.sources.tables import create_small_dataframe

UNKNOWN = "Unknown"
IMPUTATION_STRATEGIES = ("median", "mean", "constant")


@dataclass(frozen=True)
class Imputation:
    """Strategy for imputing missing numeric values: the exact training 'median', the 'mean', or a 'constant'."""

    strategy: str = "median"
    constant: float = 0.0

    def __post_init__(self):
        if self.strategy not in IMPUTATION_STRATEGIES:
            raise ValueError(
                f"The strategy must be one of {', '.join(IMPUTATION_STRATEGIES)}: {self.strategy!r}"
            )

    def fit(self, train: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the ``fill`` value and post-imputation ``center`` and ``scale`` of each non-empty ``feature``."""
        fill_exprs = {
            "median": F.col("p50"),
            "mean": F.col("mean"),
            "constant": F.lit(float(self.constant)),
        }
        summary = describe(
            train, columns, with_quartiles=self.strategy == "median"
        ).filter("value_count > 0")
        return summary.select(
            "feature",
            fill_exprs[self.strategy].alias("fill"),
            *_standard_scaler_params(fill_exprs[self.strategy]),
        )

    def fills(self, train: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return only ``feature`` and ``fill`` from ``fit``. The median strategy skips the pass to compute moments."""
        if self.strategy == "median":
            return exact_quantiles(
                value_counts(train, columns), ["feature"], {"fill": 0.5}
            )
        return self.fit(train, columns).select("feature", "fill")


def fit_numeric_statistics(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``median``, the ``mean`` and the median-imputed scaler parameters of each ``feature``.

    Standard scaling uses ``center`` and ``scale`` (the population standard deviation); min-max scaling uses
    ``least`` and ``span``. Zero divisors are replaced with 1. All statistics are null for an all-null feature.
    """
    span = F.col("max_value") - F.col("min_value")
    return describe(train, columns).select(
        "feature",
        F.col("p50").alias("median"),
        "mean",
        *_standard_scaler_params(F.col("p50")),
        F.col("min_value").alias("least"),
        F.when(span == 0, 1.0).otherwise(span).alias("span"),
    )


def _standard_scaler_params(fill_value: Column) -> list[Column]:
    """Derive a column's post-imputation ``center`` and ``scale`` from its ``describe`` statistics."""
    value_count = F.col("value_count")
    null_count = F.col("null_count")
    null_fraction = F.try_divide(null_count, value_count + null_count)
    delta = fill_value - F.col("mean")
    # Imputation adds a group of identical values, so the moments can be updated without a second pass.
    sum_of_squares = (
        F.coalesce(F.pow("std", 2), F.lit(0.0)) * (value_count - 1)
        + delta * delta * value_count * null_fraction
    )
    is_constant = (F.col("min_value") == F.col("max_value")) & (
        (fill_value == F.col("min_value")) | (delta * null_count == 0)
    )
    center = F.when(is_constant, F.col("min_value")).otherwise(
        F.col("mean") + delta * null_fraction
    )
    scale = F.when(is_constant, 1.0).otherwise(
        F.sqrt(F.try_divide(sum_of_squares, value_count + null_count))
    )
    return alias_columns({"center": center, "scale": scale})


def impute_and_scale(
    df: DataFrame,
    statistics: DataFrame,
    columns: Sequence[str],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Return median-imputed, mean-imputed, standardized and min-max scaled values per input row and ``feature``."""
    values = {name: {"value": F.col(name).cast("double")} for name in columns}
    # Safe to broadcast: one row per feature.
    feature_stats = F.broadcast(statistics.filter(F.col("feature").isin(*columns)))
    imputed = F.coalesce("value", "median")
    return (
        df.select(*passthrough_columns, stack_rows(values, "feature"))
        .join(feature_stats, "feature", "left")
        .select(
            *passthrough_columns,
            "feature",
            imputed.alias("median_filled"),
            F.coalesce("value", "mean").alias("mean_filled"),
            ((imputed - F.col("center")) / F.col("scale")).alias("standardized"),
            ((imputed - F.col("least")) / F.col("span")).alias("min_max"),
        )
    )


def fill_unknown(column: str) -> Column:
    """Cast a categorical column to string, replacing nulls with 'Unknown'."""
    return F.coalesce(F.col(column).cast("string"), F.lit(UNKNOWN))


def fit_categories(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each ``category`` of each ``column_name`` a 1-based ``code`` in code point order."""
    values = {name: {"category": fill_unknown(name)} for name in columns}
    categories = train.select(stack_rows(values, "column_name")).distinct()
    return with_row_numbers(
        categories, ["column_name"], ["category"], "code"
    ).withColumn("code", F.col("code").cast("int"))


def fit_categories_by_frequency(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign codes like ``fit_categories``, but by descending frequency, so code 1 is the most frequent."""
    values = {name: {"category": fill_unknown(name)} for name in columns}
    counts = (
        train.select(stack_rows(values, "column_name"))
        .groupBy("column_name", "category")
        .count()
    )
    ranked = with_row_numbers(
        counts, ["column_name"], [F.desc("count"), "category"], "code"
    )
    return ranked.select("column_name", "category", F.col("code").cast("int"))


class CategoryEncoder:
    """Encodes columns using a lookup table from ``fit_categories``. Unseen categories get code 0."""

    def __init__(self, table: DataFrame, columns: Sequence[str]):
        self._lookup = LookupTable(table)
        self.table = self._lookup.table
        cardinalities = dict(self.table.groupBy("column_name").count().collect())
        self.sizes = {name: cardinalities.get(name, 0) for name in columns}

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each column."""
        for name in self.sizes:
            codes = self.table.filter(F.col("column_name") == name).select(
                F.col("category").alias("_category"),
                F.col("code").alias(f"{name}_code"),
            )
            keyed = df.withColumn("_category", fill_unknown(name))
            df = self._lookup.attach(keyed, ["_category"], part=codes).drop("_category")
        return df.fillna(0, [f"{name}_code" for name in self.sizes])

    def feature_names(self) -> DataFrame:
        """Return the ``feature_index`` and name (``<column>_<category>``) of each one-hot feature."""
        offsets = self._one_hot_starts()[:-1]
        offset = F.map_from_arrays(F.lit(list(self.sizes)), F.lit(offsets))[
            F.col("column_name")
        ]
        return self.table.filter(F.col("code") > 1).select(
            (offset + F.col("code") - 2).alias("feature_index"),
            F.concat_ws("_", "column_name", "category").alias("feature"),
        )

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add a sparse one-hot encoding: ``width``, ``active_indices``, ``active_names``, ``unseen_columns``.

        Each column's first category is dropped, so both it and unseen values encode as all zeros.
        """
        *offsets, width = self._one_hot_starts()
        indices, names, unseen = [], [], []
        for name, offset in zip(self.sizes, offsets, strict=True):
            code = F.col(f"{name}_code")
            indices.append(F.when(code > 1, offset + code - 2))
            names.append(
                F.when(code > 1, F.concat(F.lit(f"{name}_"), fill_unknown(name)))
            )
            unseen.append(F.when(code == 0, name))
        return self.with_codes(df).select(
            *df.columns,
            F.lit(width).alias("width"),
            F.array_compact(F.array(*indices)).alias("active_indices"),
            F.array_compact(F.array(*names)).alias("active_names"),
            F.array_compact(F.array(*unseen)).alias("unseen_columns"),
        )

    def binary(self, df: DataFrame) -> DataFrame:
        """Return the ``code`` and its ``bits`` (most significant first) per input row and ``column_name``."""

        def encode_column(name: str) -> dict[str, Column]:
            code = F.col(f"{name}_code")
            bit_positions = reversed(range(self.sizes[name].bit_length()))
            return {
                "code": code,
                "bits": F.array(
                    *(F.getbit(code, F.lit(k)) for k in bit_positions)
                ).cast("array<int>"),
            }

        stacked = stack_rows(
            {name: encode_column(name) for name in self.sizes}, "column_name"
        )
        return self.with_codes(df).select(*df.columns, stacked)

    def _one_hot_starts(self) -> list[int]:
        """Return the index of each column's first one-hot feature, followed by the total feature count."""
        return list(
            accumulate((max(size - 1, 0) for size in self.sizes.values()), initial=0)
        )


def find_unseen_categories(
    train: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the value combinations that occur in ``new_df`` but not in ``train``, with their row count ``n``."""
    counts = new_df.groupBy(*columns).agg(F.count("*").alias("n"))
    return join_null_safe(
        counts, train.select(*columns).distinct(), columns, "left_anti"
    )


def index_features(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based ``feature_index`` within each group, ordering ``feature`` names by code point."""
    numbered = with_row_numbers(features, by, ["feature"], "feature_index")
    return numbered.withColumn(
        "feature_index", (F.col("feature_index") - 1).cast("int")
    )


def fit_vocabulary(
    train: DataFrame,
    categorical_features: Sequence[Column],
    numeric_features: Sequence[str],
) -> DataFrame:
    """Build the vocabulary of a sparse matrix, mapping each ``feature`` name to a ``feature_index``.

    ``categorical_features`` evaluate to each row's one-hot feature names; ``numeric_features`` are fixed names.
    """
    categorical_df = train.select(
        F.explode(F.array(*categorical_features).cast("array<string>")).alias("feature")
    ).dropna()
    numeric_df = create_small_dataframe(
        train.sparkSession, ([name] for name in numeric_features), "feature string"
    )
    return index_features(categorical_df.unionByName(numeric_df).distinct())


def vectorize(
    df: DataFrame,
    vocabulary: DataFrame,
    categorical_features: Sequence[Column],
    numeric_features: Mapping[str, Column],
) -> DataFrame:
    """Add a sparse vector: ``width``, ascending ``feature_indices`` and their ``feature_values``.

    Categorical features encode as 1 and numeric features keep their value. Nulls and out-of-vocabulary
    features are omitted.
    """
    lookup = LookupTable(
        vocabulary.select(F.col("feature").alias("_feature"), "feature_index")
    )
    numeric_indices = dict(
        lookup.table.filter(F.col("_feature").isin(*numeric_features)).collect()
    )
    pairs = [
        (F.lit(numeric_indices.get(name)).cast("int"), value.cast("double"))
        for name, value in numeric_features.items()
    ]
    encoded = df
    for i, name in enumerate(categorical_features):
        joined = lookup.attach(encoded.withColumn("_feature", name), ["_feature"])
        encoded = joined.withColumnRenamed("feature_index", f"_index_{i}")
        pairs.append((F.col(f"_index_{i}"), F.lit(1.0)))
    entries = (
        F.when(
            index.isNotNull() & value.isNotNull(),
            F.struct(index.alias("index"), value.alias("value")),
        )
        for index, value in pairs
    )
    return encoded.withColumn(
        "_entries", F.sort_array(F.array_compact(F.array(*entries)))
    ).select(
        *df.columns,
        F.lit(lookup.row_count).cast("int").alias("width"),
        F.col("_entries.index").alias("feature_indices"),
        F.col("_entries.value").alias("feature_values"),
    )
