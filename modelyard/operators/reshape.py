"""Helpers for unpivoting and aggregating many columns in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.dates import timestamp_ntz_literal

AggregateBuilder = Callable[[str], Mapping[str, Column]]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def stack_rows(rows: Mapping[str, Mapping[str, Column]], label: str) -> Column:
    """Return a generator expression that emits one row per entry: its key in column ``label``, then its expressions."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(key).alias(label), *alias_columns(row))
                for key, row in rows.items()
            )
        )
    )


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: AggregateBuilder,
    by: Sequence[str] = (),
    label: str = "feature",
) -> DataFrame:
    """Compute ``build_aggregates(column)`` for all columns in one aggregation, with one row per group and column."""
    structs = (
        F.struct(F.lit(name).alias(label), *alias_columns(build_aggregates(name)))
        for name in columns
    )
    return (
        df.groupBy(*by)
        .agg(F.array(*structs).alias("_rows"))
        .select(*by, F.inline("_rows"))
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` per group and ``feature``, including nulls.

    Exact quantiles and drift tests all start from these counts, so that a frequent value is reduced
    to one row before any sort or join.
    """
    values = {name: {"value": F.col(name).cast(value_type)} for name in columns}
    long_df = df.select(*by, stack_rows(values, "feature"))
    return long_df.groupBy(*by, "feature", "value").agg(F.count("*").alias("n"))


def split_by_time(df: DataFrame, column: str, num_splits: int) -> Iterator[DataFrame]:
    """Split a log into ``num_splits`` time ranges of equal length, oldest first, that together cover every row."""
    if num_splits < 1:
        raise ValueError("There must be at least one portion.")
    min_time, max_time = df.agg(F.min(column), F.max(column)).first()
    remaining_df = df
    for index in range(1, num_splits if min_time is not None else 1):
        boundary = timestamp_ntz_literal(
            min_time + (max_time - min_time) * index / num_splits
        )
        yield remaining_df.filter(F.col(column) < boundary)
        remaining_df = df.filter(F.col(column) >= boundary)
    yield remaining_df
