"""Compute histograms and assign values to bins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import LookupTable
from modelyard.operators.reshape import value_counts
from modelyard.session import checkpoint


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    by: Sequence[str] = (),
    padding: float = 0.5,
) -> DataFrame:
    """Compute equal-width histograms from the minimum to the maximum value, per group and ``feature``.

    Returns ``bin``, ``lower_edge``, ``upper_edge`` and the count ``n``, including empty bins. Each bin
    includes its lower edge, and the last one also includes its upper edge. If all values are equal, the
    range is widened by ``padding`` on both sides. Rows with a null value or group key are dropped.
    """
    group_cols = [*by, "feature"]
    counts = checkpoint(value_counts(df, columns, by).dropna())
    min_value = F.min("value")
    max_value = F.max("value")
    margin = F.when(min_value == max_value, padding).otherwise(0.0)
    ranges = LookupTable(
        counts.groupBy(*group_cols).agg(
            (min_value - margin).alias("low"),
            (max_value + margin).alias("high"),
            (min_value == max_value).alias("constant"),
        )
    )
    bin_counts = (
        ranges.attach(counts, group_cols, "inner")
        .groupBy(
            *group_cols,
            F.when(F.col("constant"), num_bins // 2)
            .otherwise(_bin_index(num_bins))
            .alias("bin"),
        )
        .agg(F.sum("n").alias("n"))
    )
    all_bins = ranges.table.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    return all_bins.join(bin_counts, [*group_cols, "bin"], "left").select(
        *group_cols,
        "bin",
        _bin_edge(F.col("bin"), num_bins).alias("lower_edge"),
        _bin_edge(F.col("bin") + 1, num_bins).alias("upper_edge"),
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def with_bin_index(
    df: DataFrame, column: str, edges: Sequence[float], output_col: str
) -> DataFrame:
    """Add the number of ``edges`` at or below ``column``, using binary search. Edges must be strictly increasing."""
    if len(edges) == 0:
        return df.withColumn(output_col, F.when(F.col(column).isNotNull(), 0))
    # Adding 0.0 normalizes -0.0 to 0.0; the binary search would otherwise treat them as different values.
    splits = [-math.inf, *(float(edge) + 0.0 for edge in edges), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_searched", outputCol="_found")
    bucketed = bucketizer.transform(df.withColumn("_searched", F.col(column) + 0.0))
    return bucketed.select(*df.columns, F.col("_found").cast("int").alias(output_col))


def _bin_edge(index: Column, num_bins: int) -> Column:
    low, high = F.col("low"), F.col("high")
    return F.when(index == num_bins, high).otherwise(
        low + (high - low) * index / num_bins
    )


def _bin_index(num_bins: int) -> Column:
    """Compute the bin index by division, correcting rounding errors so that it agrees with the reported edges."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    index = F.floor((value - low) * num_bins / (high - low))
    corrected = (
        index
        - (value < _bin_edge(index, num_bins)).cast("int")
        + (value >= _bin_edge(index + 1, num_bins)).cast("int")
    )
    return F.least(corrected, F.lit(num_bins - 1)).cast("int")
