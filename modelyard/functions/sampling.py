"""Deterministic, hash-based sampling.

``rand()`` depends on how rows are partitioned, so a rerun or a retried task would produce different values.
These functions hash the seed with the row's key, and depend on nothing else.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.numeric import bin_label

DEFAULT_SEED = 42


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts give independent values."""
    key_hash = F.xxhash64(F.lit(seed), F.lit(salt), *key_cols)
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)


def weighted_choice(
    weights: Mapping[str, float], seed: int, *key_cols: Column | str
) -> Column:
    """Sample one label from ``weights`` for each key, with probability proportional to its weight."""
    total_weight = sum(weights.values())
    if len(weights) < 2 or total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError("Give two or more weights, none negative and not all zero.")
    edges = [
        cumulative_weight / total_weight
        for cumulative_weight in accumulate(weights.values())
    ]
    return bin_label(uniform(seed, "choice", *key_cols), edges[:-1], list(weights))


def mask_at_random(
    column: str, rate: float, seed: int, *key_cols: Column | str
) -> Column:
    """Replace each value in the column with null with probability ``rate``."""
    return F.when(uniform(seed, f"hide {column}", *key_cols) >= rate, F.col(column))


def holdout_split(key: Column | str) -> Column:
    """Assign 'test' to keys whose MD5 is in the lowest 20% of the hash range, and 'train' to the rest.

    A key's assignment is stable as the table grows.
    """
    return F.when(F.md5(key) < "3333", "test").otherwise("train")
