"""Arithmetic and binning expressions. Division by zero returns null instead of raising an error."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, terms)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return F.try_divide(100.0 * numerator, denominator)


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if undefined, following the convention for precision and recall."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def deviation_pct(value: Column, mean: Column) -> Column:
    """Return the signed percentage deviation of ``value`` from ``mean``, rounded to two decimals."""
    return F.round(percent(value - mean, mean), 2)


def improvement_pct(
    current: Column, baseline: Column, lower_is_better: Column
) -> Column:
    """Return the improvement as a percentage of the absolute baseline. Positive always means better."""
    improvement = F.when(lower_is_better, baseline - current).otherwise(
        current - baseline
    )
    return percent(improvement, F.abs(baseline))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None).cast("double"))


def bin_label(
    value: Column, upper_edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bin whose upper edge exceeds ``value``. The last bin is unbounded."""
    if len(labels) != len(upper_edges) + 1:
        raise ValueError("There must be one label more than there are edges.")
    return F.get(
        F.lit(list(labels)), total((value >= edge).cast("int") for edge in upper_edges)
    )


def bin_index(value: Column, edges: Iterable[Column]) -> Column:
    """Return the index of the right-closed bin containing ``value``, i.e. the number of edges strictly below it."""
    return total((edge < value).cast("int") for edge in edges)


def equal_width_bin_label(
    value: Column, min_value: Column, max_value: Column, labels: Sequence[str]
) -> Column:
    """Label ``value`` using equal-width bins over a range. Inner edges belong to the lower bin.

    If the range has zero width, every non-null value gets the middle label.
    """
    num_bins = len(labels)
    edges = [
        min_value + (max_value - min_value) * i / num_bins for i in range(1, num_bins)
    ]
    label_index = F.when(min_value < max_value, bin_index(value, edges)).when(
        value.isNotNull(), num_bins // 2
    )
    return F.get(F.lit(list(labels)), label_index)
