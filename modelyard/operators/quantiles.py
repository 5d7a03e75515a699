"""Quantile operators that scale to high-cardinality columns.

Spark's exact ``percentile`` collects a group's distinct values in one task. The exact operators here
take value counts (columns ``value`` and ``n``) and locate the target ranks with a distributed running sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.ordering import with_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of each group, interpolating linearly between adjacent values."""

    def quantile(probability: float) -> Column:
        position = probability * (F.col("n_total") - 1)
        lower = _min_value_where(F.col("n_so_far") > F.floor(position))
        upper = _min_value_where(F.col("n_so_far") > F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        _with_cumulative_counts(counts, by)
        .groupBy(*by)
        .agg(*(quantile(p).alias(name) for name, p in quantiles.items()))
    )


def quantile_bins(
    counts: DataFrame,
    by: Sequence[str],
    num_bins: int,
    large_groups: DataFrame | None = None,
) -> DataFrame:
    """Return the inner ``edges`` and the ``counts`` of equal-frequency bins. Ties can make the bins uneven.

    Edge k is the smallest value whose cumulative frequency reaches k/num_bins, and belongs to the lower bin.
    Passing ``large_groups`` avoids a shuffle for the other groups, as in ``with_running_totals``.
    """
    edge_conditions = [
        F.col("n_so_far") * num_bins >= F.col("n_total") * k for k in range(1, num_bins)
    ]
    cumulative_counts = [
        F.lit(0),
        *(F.min(F.when(condition, F.col("n_so_far"))) for condition in edge_conditions),
        F.max("n_total"),
    ]
    edges = F.array(*map(_min_value_where, edge_conditions))
    bin_counts = F.array(
        *(upper - lower for lower, upper in pairwise(cumulative_counts))
    )
    return (
        _with_cumulative_counts(counts, by, large_groups)
        .groupBy(*by)
        .agg(edges.alias("edges"), bin_counts.alias("counts"))
    )


def approximate_quantiles(
    column: str, quantiles: Mapping[str, float], rank_error: float
) -> dict[str, Column]:
    """Return aggregates that estimate the named quantiles from a single mergeable sketch of bounded size."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), round(1 / rank_error)
    )
    return {name: estimates[index] for index, name in enumerate(quantiles)}


def _with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], large_groups: DataFrame | None = None
) -> DataFrame:
    non_null_counts = counts.filter(F.col("value").isNotNull()).select(
        *by, "value", "n"
    )
    return with_running_totals(non_null_counts, by, ["value"], "n", large=large_groups)


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))
