"""Ranking and running aggregates that scale to arbitrarily large groups.

A standard window sorts each group in a single task. This module range-partitions rows into slices
instead, distributing a large group across many tasks. Each slice evaluates its own window and then
applies the group's offset from preceding slices. The sort order should be unique within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from modelyard.operators.joins import join_null_safe
from modelyard.session import checkpoint

SortOrder = Sequence[Column | str]

# A group is large if it exceeds this fraction of the rows per shuffle partition. Smaller groups don't cause skew.
LARGE_GROUP_FRACTION = 0.25

_SLICE_COL = "_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class _WindowMeasure(NamedTuple):
    name: str
    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    whole_group: bool = False
    with_ties: bool = False


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    *columns: str,
    with_ties: bool = False,
    large: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_so_far``, the running sum including the current row, and the group's ``<column>_total``.

    With ``with_ties``, the running sum includes rows tied with the current row, so ``order`` needn't be unique.

    Slicing shuffles each row twice. If ``large`` lists the large groups, keyed by some or all of the ``by``
    columns, only those are sliced and the rest are shuffled once. ``df`` is then read once for each path, so it
    must be deterministic. Which groups are listed (see ``find_large_groups``) doesn't affect the result.
    """
    running_sums = [
        _running_sum(f"{name}_so_far", F.col(name))._replace(with_ties=with_ties)
        for name in columns
    ]
    measures = [
        *running_sums,
        *(_group_total(f"{name}_total", F.col(name)) for name in columns),
    ]
    if large is None:
        return _with_window_measures(df, by, order, measures)
    large_df, small_df = (
        join_null_safe(df, F.broadcast(large), large.columns, how)
        for how in ("semi", "anti")
    )
    # Range partitioning balances rows across tasks, which hash partitioning by group wouldn't.
    small_totals = small_df.repartitionByRange(*by).withColumns(
        _window_exprs(Window.partitionBy(*by).orderBy(*order), measures)
    )
    return small_totals.unionByName(
        _with_window_measures(large_df, by, order, measures)
    )


def find_large_groups(
    group_sizes: DataFrame, by: Sequence[str], size_column: str
) -> DataFrame:
    """Return the keys of the groups large enough to need slicing, given one row per group with its size.

    The result has fewer than ``1 / LARGE_GROUP_FRACTION`` groups per shuffle partition, regardless of the total
    number of groups. Groups that fit in Spark's in-memory window buffer are never considered large.
    """
    conf = group_sizes.sparkSession.conf
    skew_threshold = (
        F.sum(size_column)
        * LARGE_GROUP_FRACTION
        / int(conf.get("spark.sql.shuffle.partitions"))
    )
    buffer_threshold = F.lit(
        int(conf.get("spark.sql.windowExec.buffer.in.memory.threshold"))
    )
    threshold = group_sizes.agg(F.greatest(skew_threshold, buffer_threshold)).scalar()
    return checkpoint(group_sizes.filter(F.col(size_column) > threshold).select(*by))


def with_row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    name: str,
    size_name: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group and, if ``size_name`` is given, the group's size."""
    size_measures = [_group_total(size_name, F.lit(1))] if size_name else []
    return _with_window_measures(
        df, by, order, [_running_sum(name, F.lit(1)), *size_measures]
    )


def with_running_min(
    df: DataFrame, by: Sequence[str], order: SortOrder, column: str, name: str
) -> DataFrame:
    """Add the running minimum of ``column``, including the current row."""
    return _with_window_measures(
        df, by, order, [_WindowMeasure(name, F.col(column), F.min, F.least)]
    )


def top_n_rows(
    df: DataFrame, order: SortOrder, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows, overall or per group, with a 1-based ``rank``.

    For small limits, Spark keeps only each task's top rows before the shuffle.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_row_numbers(df, by, order, "rank")
    else:
        candidates = df if by else df.orderBy(*order).limit(limit)
        ranked = candidates.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    return ranked.filter(F.col("rank") <= limit).withColumn(
        "rank", F.col("rank").cast("int")
    )


def _running_sum(name: str, value: Column) -> _WindowMeasure:
    return _WindowMeasure(
        name,
        value,
        F.sum,
        lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
    )


def _group_total(name: str, value: Column) -> _WindowMeasure:
    return _WindowMeasure(
        name,
        value,
        F.sum,
        lambda slice_sum, group_sum: F.coalesce(group_sum, slice_sum),
        True,
    )


def _window_exprs(
    window: WindowSpec, measures: Sequence[_WindowMeasure]
) -> dict[str, Column]:
    def build_frame(measure: _WindowMeasure) -> WindowSpec:
        between = window.rangeBetween if measure.with_ties else window.rowsBetween
        return between(_FIRST, _LAST if measure.whole_group else Window.currentRow)

    return {m.name: m.aggregate(m.value).over(build_frame(m)) for m in measures}


def _with_window_measures(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    measures: Sequence[_WindowMeasure],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads below and task retries.
    sliced = checkpoint(
        df.repartitionByRange(*by, *order).withColumn(
            _SLICE_COL, F.spark_partition_id()
        )
    )
    num_slices = max(sliced.rdd.getNumPartitions(), 1)
    slice_window = Window.partitionBy(_SLICE_COL, *by).orderBy(*order)
    result = sliced.repartitionById(num_slices, F.col(_SLICE_COL)).withColumns(
        _window_exprs(slice_window, measures)
    )
    if num_slices > 1:
        offsets = F.broadcast(_compute_slice_offsets(sliced, by, measures))
        result = join_null_safe(result, offsets, [_SLICE_COL, *by], "left").withColumns(
            {
                m.name: m.combine(F.col(m.name), F.col(f"_carried_{m.name}"))
                for m in measures
            }
        )
    return result.select(*df.columns, *(m.name for m in measures))


def _compute_slice_offsets(
    sliced: DataFrame, by: Sequence[str], measures: Sequence[_WindowMeasure]
) -> DataFrame:
    """Compute cross-slice aggregates for groups that span a slice boundary. Returns at most two rows per slice."""
    group_window = Window.partitionBy(*by).orderBy(_SLICE_COL)
    preceding_slices = group_window.rowsBetween(_FIRST, -1)
    all_slices = group_window.rowsBetween(_FIRST, _LAST)
    offset_exprs = (
        m.aggregate(F.col(m.name))
        .over(all_slices if m.whole_group else preceding_slices)
        .alias(f"_carried_{m.name}")
        for m in measures
    )
    return (
        sliced.groupBy(_SLICE_COL, *by)
        .agg(*(m.aggregate(m.value).alias(m.name) for m in measures))
        .select(
            _SLICE_COL,
            *by,
            *offset_exprs,
            F.count("*").over(all_slices).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
    )
