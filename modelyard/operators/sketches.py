"""Quantile sketches that can be persisted and later merged to cover longer periods."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "value_count bigint, greatest double, sketch binary"


@dataclass(frozen=True)
class QuantileSummary:
    """A column summary with an exact count, an exact maximum and a KLL sketch (Karnin, Lang and Liberty, 2016).

    The rank error stays below ``rank_error`` regardless of how many summaries are merged. The sketch retains a few
    times ``capacity`` values for any input size. It is randomized, so estimates may differ between runs.
    """

    rank_error: float = 0.005

    def __post_init__(self):
        if not 0.0002 <= self.rank_error <= 0.5:
            raise ValueError("The rank error must lie from 0.0002 to 0.5.")

    @property
    def capacity(self) -> int:
        """The KLL ``k``, set from the published fit so that 99% of estimates are within ``rank_error / 3``."""
        return math.ceil((2.296 / (self.rank_error / 3)) ** (1 / 0.9723))

    def of(self, column: str) -> list[Column]:
        """Return aggregate expressions that summarize a column's non-null values as ``SUMMARY_SCHEMA``."""
        value = F.col(column).cast("double")
        sketch = F.kll_sketch_agg_double(value, self.capacity)
        return [
            F.count(value).alias("value_count"),
            F.max(value).alias("greatest"),
            sketch.alias("sketch"),
        ]

    def merged(self) -> list[Column]:
        """Return aggregate expressions that merge ``SUMMARY_SCHEMA`` rows into a single summary."""
        sketch = F.kll_merge_agg_double("sketch", self.capacity)
        return [
            F.sum("value_count").alias("value_count"),
            F.max("greatest").alias("greatest"),
            sketch.alias("sketch"),
        ]

    @staticmethod
    def quantiles(probabilities: Mapping[str, float]) -> dict[str, Column]:
        """Return the named quantile estimates. Each is an observed value, or null if the summary is empty."""
        return {
            name: F.when(
                F.col("value_count") > 0,
                F.kll_sketch_get_quantile_double("sketch", F.lit(probability)),
            )
            for name, probability in probabilities.items()
        }
