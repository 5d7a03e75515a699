"""Collect data quality metrics during an existing action, so validation needs no extra scan."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from modelyard.operators.profiling import MAX_NULL_PCT, MIN_ROWS

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ObservedMetrics:
    """The row count, per-column null counts and custom metrics collected by a ``QualityObserver``."""

    row_count: int
    nulls: Mapping[str, int]
    measures: Mapping[str, object]

    @property
    def null_pct(self) -> float | None:
        """The percentage of null cells, or None if there are no cells."""
        cell_count = self.row_count * len(self.nulls)
        return 100 * sum(self.nulls.values()) / cell_count if cell_count else None

    @property
    def emptiest_column(self) -> str | None:
        """The column with the most nulls, with ties broken by name, or None if there are no nulls."""
        return (
            max(sorted(self.nulls), key=self.nulls.get)
            if any(self.nulls.values())
            else None
        )

    def verdict(
        self, dataset: str, min_rows: int = MIN_ROWS, max_null_pct: float = MAX_NULL_PCT
    ) -> dict[str, object]:
        """Return ``null_pct``, ``low_volume`` and ``high_nulls``, and log a warning for each failed check."""
        low_volume = self.row_count < min_rows
        high_nulls = (self.null_pct or 0) > max_null_pct
        logger.info(
            "%s has %d rows, and %.2f%% null cells.",
            dataset,
            self.row_count,
            self.null_pct or 0,
        )
        if low_volume:
            logger.warning("%s has only %d rows.", dataset, self.row_count)
        if high_nulls:
            logger.warning(
                "%s has %.1f%% null cells, most in %s.",
                dataset,
                self.null_pct,
                self.emptiest_column,
            )
        return {
            "null_pct": self.null_pct,
            "low_volume": low_volume,
            "high_nulls": high_nulls,
        }


class QualityObserver:
    """Collect the row count and the null counts of ``columns`` during the first action on ``rows``.

    Rows pass through unchanged, and ``measures`` are additional aggregates. Attach the observer after the last
    shuffle: Spark counts each task of a job's final stage exactly once, even if there are retries.
    """

    def __init__(
        self, rows: DataFrame, columns: Sequence[str] = (), **measures: Column
    ):
        self._observation = Observation()
        self._columns = list(columns)
        self._measures = list(measures)
        aggregates = [
            F.count("*"),
            *(F.count_if(F.col(name).isNull()) for name in columns),
            *measures.values(),
        ]
        self.rows = rows.observe(
            self._observation,
            *(expr.alias(f"_{i}") for i, expr in enumerate(aggregates)),
        )

    def findings(self) -> ObservedMetrics:
        """Return the observed metrics, blocking until an action has read all of ``rows``."""
        row_count, *values = self._observation.get.values()
        null_counts = values[: len(self._columns)]
        measure_values = values[len(self._columns) :]
        return ObservedMetrics(
            row_count,
            dict(zip(self._columns, null_counts)),
            dict(zip(self._measures, measure_values)),
        )
