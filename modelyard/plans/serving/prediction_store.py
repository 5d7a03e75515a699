"""The prediction store: a Parquet table partitioned by batch, and a metadata ledger with one row per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import timestamp_ntz_literal, utc_now
from modelyard.functions.trips import MODEL_INPUT_COLUMNS
from modelyard.operators.ordering import with_row_numbers
from modelyard.operators.predictions import SAVED_AT_COL
from modelyard.operators.profiling import content_checksum
from modelyard.operators.saved_models import TripScorer
from modelyard.sources.deliveries import DeliveryDataset
from modelyard.sources.files import (
    read_dataset,
    read_partitions,
    rebalance_for_write,
    replace_partitions,
)
from modelyard.sources.schemas import PREDICTIONS_SCHEMA
from modelyard.sources.tables import create_small_dataframe

# Each batch reserves the prediction id range (``ids_after``, ``last_id``] for the trips that match ``checksum``.
_LEDGER_SCHEMA = "batch_id string, stored_rows bigint, checksum string, ids_after bigint, last_id bigint"
_TRIP_COLUMNS = ("row_id", *MODEL_INPUT_COLUMNS)


class PredictionStore:
    """A persistent table of predictions. A new store is initialised from ``history``, if provided.

    The ledger tracks each batch's row count and id range, so saving a batch does not read other partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path
        self._ledger = DeliveryDataset(spark, f"{path}_ledger", _LEDGER_SCHEMA)
        if not self._ledger.has(0):
            if history is not None:
                replace_partitions(
                    rebalance_for_write(history, "batch_id"), path, "batch_id"
                )
            agg_exprs = F.count("*").alias("stored_rows"), F.max("prediction_id").alias(
                "last_id"
            )
            batch_stats = self.read().groupBy("batch_id").agg(*agg_exprs)
            self._ledger.write(
                batch_stats.unionByName(self._ledger.read(0), allowMissingColumns=True),
                0,
            )

    def read(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        """Read all predictions, or only those in the given batches."""
        if batch_ids is not None:
            return read_partitions(
                self.spark, self.path, PREDICTIONS_SCHEMA, "batch_id", batch_ids
            )
        # Spark reads an empty partition value as null. Restore the empty string, since batch_id is never null.
        return read_dataset(self.spark, self.path, PREDICTIONS_SCHEMA).fillna(
            {"batch_id": ""}
        )

    def totals(self) -> tuple[int, int]:
        """Return the number of predictions and the number of non-empty batches."""
        row_count, batch_count = (
            self._batches()
            .agg(F.sum("stored_rows"), F.count_if(F.col("stored_rows") > 0))
            .first()
        )
        return row_count or 0, batch_count

    def save(
        self, trips: DataFrame, batch_ids: Sequence[str], model: TripScorer
    ) -> None:
        """Score the trips and overwrite the given batches with the results, atomically per batch.

        Actual durations are reported by prediction id, so an id is never reassigned to another trip. A batch
        whose trips are unchanged keeps its ids. New or changed batches get ids above the high-water mark, which
        are reserved in the ledger before any rows are written.
        """
        stats_rows = (
            trips.groupBy("batch_id")
            .agg(F.count("*"), content_checksum(_TRIP_COLUMNS))
            .collect()
        )
        batch_stats = dict.fromkeys(batch_ids, (0, "")) | {
            batch_id: (row_count, checksum)
            for batch_id, row_count, checksum in stats_rows
        }
        entries = self._reserve_ids(batch_stats)
        self._ledger.upsert(
            create_small_dataframe(self.spark, entries, _LEDGER_SCHEMA).coalesce(1),
            ["batch_id"],
        )

        final_entries = [
            {**entry, "stored_rows": entry["last_id"] - entry["ids_after"]}
            for entry in entries
        ]
        ledger_updates = create_small_dataframe(
            self.spark, final_entries, _LEDGER_SCHEMA
        ).coalesce(1)
        numbered_trips = with_row_numbers(
            trips, ["batch_id"], _TRIP_COLUMNS, "_place"
        ).join(F.broadcast(ledger_updates), "batch_id")
        metadata_columns = {
            "prediction_id": F.col("ids_after") + F.col("_place"),
            SAVED_AT_COL: timestamp_ntz_literal(utc_now()),
        }
        predictions = model.score(numbered_trips).withColumns(
            {**metadata_columns, **model.stamp()}
        )
        replace_partitions(
            predictions.select(*self.read([]).columns),
            self.path,
            "batch_id",
            covering=batch_ids,
        )
        self._ledger.upsert(ledger_updates, ["batch_id"])

    def _batches(self) -> DataFrame:
        return self._ledger.latest(["batch_id"])

    def _reserve_ids(self, batch_stats: dict[str, tuple[int, str]]) -> list[dict]:
        matching_entries_expr = F.collect_list(
            F.when(F.col("batch_id").isin(list(batch_stats)), F.struct("*"))
        )
        last_id, existing_entries = (
            self._batches()
            .agg(F.coalesce(F.max("last_id"), F.lit(0)), matching_entries_expr)
            .first()
        )
        entries = {entry.batch_id: entry.asDict() for entry in existing_entries}
        for batch_id, (row_count, checksum) in sorted(batch_stats.items()):
            entry = entries.setdefault(
                batch_id, {"batch_id": batch_id, "stored_rows": 0}
            )
            if entry.get("checksum") != checksum:
                entry |= {
                    "checksum": checksum,
                    "ids_after": last_id,
                    "last_id": (last_id := last_id + row_count),
                }
        return list(entries.values())
