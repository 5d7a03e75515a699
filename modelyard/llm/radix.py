"""Exact deduplication by most-significant-digit radix partitioning. Comparing bytes rules out hash collisions.

A text's first digit is its length, and the remaining digits are consecutive byte ranges of increasing width. Each
group is split on its next digit until it has one row or its texts are exhausted. Bytes are dropped once compared,
and most rows are unique after the first few digits, so only candidate duplicates are shuffled.

Groups too large for one task are split by counting their digits, which aggregates duplicates before the shuffle.
Smaller groups are shuffled once and fully resolved within a partition. Both strategies produce the same groups.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.joins import LookupTable
from modelyard.operators.reshape import alias_columns
from modelyard.session import checkpoint

# Initial digit width in bytes, growth factor per digit, and maximum width in bytes.
FIRST_DIGIT = 64
GROWTH = 8
WIDEST_DIGIT = 2 * 1024 * 1024

# A group is processed in a single task only if it is within both limits.
GROUP_ROWS, GROUP_BYTES = 256, 16 * 1024 * 1024

_RESOLVED_COLUMNS = ("row", "carried", "size", "winner")


def find_duplicate_groups(
    docs: DataFrame,
    text: Column | str = "text",
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, the group's ``keep_id``, ``group_size`` and a ``kept`` flag for each input row.

    Among rows with equal ``text``, which may be a normalising expression, the one with the highest id is kept.
    ``carry`` names extra columns to pass through. Null text equals empty text, and long texts are compared in full.
    Null ids sort lowest. Repeated rows all count towards the group size, and exactly one row per group is kept even
    if ids tie. Other columns are ignored, and empty input gives empty output.
    """
    passthrough = F.struct(
        F.lit(0).alias("_nothing"), *alias_columns(carry or {})
    ).alias("carried")
    text_bytes = F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )
    row_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("number"),
    )
    rows = docs.select(
        row_key.alias("row"), passthrough, text_bytes.alias("rest")
    ).withColumn("group", F.length("rest"))

    resolved_dfs = []
    for depth, width in enumerate(_digit_widths()):
        split_df = checkpoint(_split_by_counting(rows, width))
        # Generated row IDs are only stable after a checkpoint, so the first pass can't pick the row to keep.
        is_unresolved = (F.col("size") > 1) & (
            (F.length("rest") > 0) | F.lit(depth == 0)
        )
        fits_in_task = (F.col("size") <= GROUP_ROWS) & (
            F.col("size") * F.length("rest") <= GROUP_BYTES
        )
        max_length, has_oversized = split_df.agg(
            F.max(F.when(is_unresolved & fits_in_task, F.length("rest"))),
            F.some(is_unresolved & ~fits_in_task),
        ).first()
        resolved_dfs.append(split_df.filter(~is_unresolved).select(*_RESOLVED_COLUMNS))
        if max_length is not None:
            resolved_dfs.append(
                _split_within_partitions(
                    split_df.filter(is_unresolved & fits_in_task), depth + 1, max_length
                ).select(*_RESOLVED_COLUMNS)
            )
        if not has_oversized:
            break
        rows = split_df.filter(is_unresolved & ~fits_in_task).drop("size", "winner")

    return reduce(DataFrame.union, resolved_dfs).select(
        "row.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row.number") == F.col("winner.number")).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in carry or {}),
    )


def drop_exact_duplicates(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """Return one unchanged row per distinct text, as chosen by ``find_duplicate_groups``."""
    return (
        find_duplicate_groups(docs, text, {"document": F.struct("*")})
        .filter("kept")
        .select("document.*")
    )


def _digit_widths(start: int = 0) -> Iterator[int]:
    return (
        min(FIRST_DIGIT * GROWTH**depth, WIDEST_DIGIT)
        for depth in itertools.count(start)
    )


def _with_digit(rows: DataFrame, width: int) -> DataFrame:
    return rows.withColumn("digit", F.substring("rest", 1, width))


def _consume_digit(rows: DataFrame, width: int) -> DataFrame:
    """Drop the bytes that were just compared, and all remaining bytes of rows known to be unique."""
    remaining_bytes = F.substring("rest", F.lit(width + 1), F.length("rest") - width)
    return rows.withColumn(
        "rest", F.when(F.col("size") > 1, remaining_bytes).otherwise(F.lit(b""))
    ).drop("digit")


def _split_by_counting(rows: DataFrame, width: int) -> DataFrame:
    """Split groups of any size on one digit, without shuffling a whole group into one partition."""
    keyed_df = _with_digit(rows, width)
    join_keys = ["group", "digit"]
    counts_df = keyed_df.groupBy(*join_keys).agg(
        F.count("*").alias("size"), F.max("row").alias("winner")
    )
    subgroup_lookup = LookupTable(
        counts_df.filter(F.col("size") > 1).withColumn(
            "subgroup", F.monotonically_increasing_id()
        )
    )
    # A salted join derives its salt from the scalar columns, so expose doc_id as a top-level column.
    joined_df = subgroup_lookup.attach(
        keyed_df.withColumn("doc_id", F.col("row.doc_id")), join_keys
    ).withColumns(
        {
            "group": F.col("subgroup"),
            "size": F.coalesce("size", F.lit(1)),
            "winner": F.coalesce("winner", "row"),
        }
    )
    return _consume_digit(joined_df.drop("subgroup", "doc_id"), width)


def _split_within_partitions(rows: DataFrame, depth: int, max_length: int) -> DataFrame:
    """Split small groups on successive digits until ``max_length`` bytes are compared, using a single shuffle."""
    rows = rows.withColumn("bucket", F.col("group")).repartition("bucket")
    bytes_compared = 0
    subgroup_window = Window.partitionBy("bucket", "group", "digit")
    for width in _digit_widths(depth):
        subgroup_stats = {
            "size": F.count("*").over(subgroup_window),
            "winner": F.max("row").over(subgroup_window),
        }
        rows = _consume_digit(
            _with_digit(rows, width).withColumns(subgroup_stats), width
        )
        rows = rows.withColumn("group", F.col("winner.number"))
        bytes_compared = bytes_compared + width
        if bytes_compared >= max_length:
            return rows
