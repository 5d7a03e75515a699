"""Point-in-time lookups against validity intervals, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.dates import timestamp_ntz_literal, microseconds_between
from modelyard.operators.joins import LookupTable

# Enough bits to represent 10,000 years in microseconds.
_LEVELS = 59
_MAX_MICROSECONDS = 2**_LEVELS


def point_in_time_max(
    events: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    time_column: str,
    value_column: str,
) -> DataFrame:
    """Return the maximum ``value_column`` over the intervals containing each distinct key and timestamp, if any.

    Intervals are half-open, ``[valid_from, valid_until)``, and a null ``valid_until`` means open-ended.
    Each interval is decomposed into dyadic blocks of 2^n microseconds, at most two per level n, and a timestamp
    falls in one block per level. The lookup is therefore an equi-join, regardless of how many intervals a key
    has or how much they overlap.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS)))
    start_block = _block_index(_to_microseconds("valid_from") - 1) + 1
    stop_block = _block_index(
        F.coalesce(_to_microseconds("valid_until"), F.lit(_MAX_MICROSECONDS))
    )
    # Only the first and last block can lack a sibling to merge with into a block at the next level.
    boundary_blocks = F.array_compact(
        F.array(
            F.when(start_block % 2 == 1, start_block),
            F.when(stop_block % 2 == 1, stop_block - 1),
        )
    )
    interval_blocks = (
        intervals.withColumn("_level", level)
        .filter(start_block < stop_block)
        .withColumn("_block", F.explode(boundary_blocks))
        .groupBy(*on, "_level", "_block")
        .agg(F.max(value_column).alias(value_column))
    )
    event_blocks = (
        events.select(*on, time_column).distinct().withColumn("_level", level)
    )
    event_blocks = event_blocks.withColumn(
        "_block", _block_index(_to_microseconds(time_column))
    )
    matched = LookupTable(interval_blocks).attach(
        event_blocks, [*on, "_level", "_block"], "inner"
    )
    return matched.groupBy(*on, time_column).agg(
        F.max(value_column).alias(value_column)
    )


def _to_microseconds(column: str) -> Column:
    return microseconds_between(timestamp_ntz_literal("0001-01-01"), F.col(column))


def _block_index(microseconds: Column) -> Column:
    return F.call_function("shiftright", microseconds, F.col("_level"))
