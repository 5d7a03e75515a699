"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from modelyard.functions.numeric import total
from modelyard.session import checkpoint

BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if it exceeds this fraction of the rows, so there are always fewer than 1,000 hot keys.
HOT_KEY_FRACTION = 0.001
MAX_SALTS = 256


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match, as they do in ``groupBy``."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


class LookupTable:
    """A lookup table, such as a vocabulary, to be joined to a much larger DataFrame.

    The table is checkpointed once and its size is estimated. Small tables are broadcast. Larger ones
    use a salted shuffle join, which distributes the rows of hot keys across many tasks.
    """

    def __init__(self, table: DataFrame):
        self.table = checkpoint(table)
        self.row_count, size_bytes = self.table.agg(
            F.count("*"), F.sum(_estimate_row_bytes(table))
        ).first()
        self._small = (size_bytes or 0) <= BROADCAST_BYTES

    def attach(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        part: DataFrame | None = None,
    ) -> DataFrame:
        """Join the table to ``df``. If ``part``, a subset of ``self.table``, is given, join that instead."""
        table = self.table if part is None else part
        if self._small:
            return df.join(F.broadcast(table), list(on), how)
        return salted_join(df, table, list(on), how)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: 16 bytes per value, plus the string length of non-numeric values."""
    non_numeric_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    lengths = (
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in non_numeric_columns
    )
    return total([F.lit(16 * len(df.columns)).cast("long"), *lengths])


def salted_join(df: DataFrame, table: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join with each hot key split across up to ``MAX_SALTS`` salts, replicating its ``table`` rows per salt."""
    key_hash = F.xxhash64(*on).alias("_digest")
    key_counts = checkpoint(df.groupBy(key_hash).count())
    hot_keys = key_counts.filter(
        F.col("count") > HOT_KEY_FRACTION * key_counts.agg(F.sum("count")).scalar()
    )
    salt_counts = F.broadcast(
        hot_keys.select(
            "_digest", F.least("count", F.lit(MAX_SALTS)).cast("int").alias("_salts")
        )
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        return (
            side.select("*", key_hash)
            .join(salt_counts, "_digest", "left")
            .fillna({"_salts": 1})
        )

    # The partition ID distinguishes duplicate rows and is stable across task retries.
    hash_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hash_columns), F.col("_salts")
    ).cast("int")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    left = with_salt_count(df).select(*df.columns, salt.alias("_salt"))
    right = with_salt_count(table).select(*table.columns, exploded_salts.alias("_salt"))
    return left.join(right, [*on, "_salt"], how).drop("_salt")
