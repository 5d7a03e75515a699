"""Parquet sink for streaming aggregations that maintains the latest row per group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.sources.deliveries import DELIVERY_COL, get_latest_records
from modelyard.sources.files import (
    read_dataset,
    read_partitions,
    rebalance_for_write,
    replace_partitions,
)


@dataclass(frozen=True)
class WindowSink:
    """A change log and a current snapshot, partitioned by the week of the first ``key`` column (a timestamp).

    ``<path>/changes`` stores the rows changed by each micro-batch, and ``<path>/current`` the latest row per key.
    A micro-batch only touches the weeks it has rows for. Replays are idempotent: they overwrite the same partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write the updated rows to the change log and rebuild the affected weekly partitions of the snapshot."""
        week_start = F.coalesce(
            F.trunc(F.to_date(self.key[0]), "week").cast("string"), F.lit("none")
        )
        changes_df = updates_df.withColumns(
            {"week": week_start, DELIVERY_COL: F.lit(batch_id)}
        )
        if weeks := [
            row.week for row in changes_df.select("week").distinct().collect()
        ]:
            writer = rebalance_for_write(changes_df, "week").write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(f"{self.path}/changes", "overwrite", ["week", DELIVERY_COL])
            schema = f"{self.schema}, week string, {DELIVERY_COL} bigint"
            history_df = read_partitions(
                self.spark, f"{self.path}/changes", schema, "week", weeks
            )
            replace_partitions(
                rebalance_for_write(get_latest_records(history_df, self.key), "week"),
                f"{self.path}/current",
                "week",
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return read_dataset(self.spark, f"{self.path}/current", self.schema)

    def changes(self) -> DataFrame:
        """Return the full change log, with each row's micro-batch in the ``delivery`` column."""
        return read_dataset(
            self.spark, f"{self.path}/changes", f"{self.schema}, {DELIVERY_COL} bigint"
        )
