"""Incremental drift detection between prediction batches. Cost scales with new data, not the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators.drift import KS_METHODS
from modelyard.operators.joins import LookupTable
from modelyard.operators.ordering import with_row_numbers
from modelyard.operators.predictions import PREDICTED_COL, SAVED_AT_COL
from modelyard.plans.monitoring.batch_drift import pair_drift
from modelyard.session import checkpoint, resolve_output_dir
from modelyard.sources.deliveries import DELIVERY_COL, DeliveryDataset
from modelyard.sources.files import read_partitions
from modelyard.streaming.runner import run_micro_batches, stream_table_in_chunks

_BATCH_PAIR_KEY = ["batch_id", "previous_batch_id"]

# Batches are append-only, so a pair with unchanged row counts has unchanged values.
_PAIR_VERSION_KEY = [*_BATCH_PAIR_KEY, "previous_rows", "current_rows"]
_DRIFT_TESTS_SCHEMA = """
    batch_id string, previous_batch_id string, previous_rows bigint, current_rows bigint,
    statistic double, p_value double, drifted boolean, psi double
"""


class DriftHistory:
    """Incrementally maintained drift tests of each prediction batch against its predecessor.

    Each micro-batch stores its value ``counts``, a summary row for each of its prediction ``batches``, and the
    ``tests`` it triggered. Tests run for new batches, for batches that gained rows and their successors, and for
    batches whose predecessor changed because of a late batch. Each ``method`` has a separate history.
    """

    def __init__(self, spark: SparkSession, output_dir: str, method: str = "exact"):
        if method not in KS_METHODS:
            raise ValueError(
                f"The method must be one of {', '.join(KS_METHODS)}: {method!r}"
            )
        self._spark, self._method = spark, method
        self.path = f"{output_dir}/stream_batch_drift/{method}"
        self.counts = DeliveryDataset(
            spark, f"{self.path}/counts", "batch_id string, value double, n bigint"
        )
        self.batches = DeliveryDataset(
            spark,
            f"{self.path}/batches",
            "batch_id string, since timestamp_ntz, n bigint",
        )
        self.tests = DeliveryDataset(spark, f"{self.path}/tests", _DRIFT_TESTS_SCHEMA)

    def add(self, predictions: DataFrame, micro_batch_id: int) -> None:
        """Ingest new predictions and test the affected batch pairs. Replaying the last micro-batch is idempotent."""
        grouped = predictions.groupBy("batch_id", F.col(PREDICTED_COL).alias("value"))
        counts = checkpoint(
            grouped.agg(
                F.count(PREDICTED_COL).alias("n"), F.min(SAVED_AT_COL).alias("since")
            )
        )
        self.counts.write(counts, micro_batch_id)
        self.batches.write(_aggregate_batch_totals(counts), micro_batch_id)
        prior_tests = self.tests.numbered().filter(F.col(DELIVERY_COL) < micro_batch_id)
        pending_pairs = LookupTable(
            self._pairs()
            .join(prior_tests, _PAIR_VERSION_KEY, "left_anti")
            .select(*_BATCH_PAIR_KEY)
        )
        if pending_pairs.row_count:
            stored_counts = self._counts_of(pending_pairs.table)
            previous_counts = pending_pairs.attach(
                stored_counts.withColumnRenamed(*_BATCH_PAIR_KEY),
                ["previous_batch_id"],
                "inner",
            )
            current_counts = pending_pairs.attach(stored_counts, ["batch_id"], "inner")
            self.tests.write(
                pair_drift(previous_counts, current_counts, "batch_id", self._method),
                micro_batch_id,
            )

    def current(self) -> DataFrame:
        """Return the test results that are not stale. Pairs affected by an in-progress micro-batch are omitted."""
        return self.tests.read().join(self._pairs(), _PAIR_VERSION_KEY, "left_semi")

    def _pairs(self) -> DataFrame:
        """Return each pair of consecutive batches with both row counts, totalled over all micro-batches."""
        ranked_df = with_row_numbers(
            _aggregate_batch_totals(self.batches.read()),
            [],
            ["since", "batch_id"],
            "place",
        )
        current_df = ranked_df.select(
            "place", "batch_id", F.col("n").alias("current_rows")
        )
        previous_df = ranked_df.select(F.col("place") + 1, "batch_id", "n").toDF(
            "place", "previous_batch_id", "previous_rows"
        )
        return current_df.join(previous_df, "place").select(*_PAIR_VERSION_KEY)

    def _counts_of(self, pairs: DataFrame) -> DataFrame:
        """Return the value counts of the batches in ``pairs``, reading only the partitions that contain them."""
        batch_lookup = LookupTable(
            pairs.select(
                F.explode(F.array(*_BATCH_PAIR_KEY)).alias("batch_id")
            ).distinct()
        )
        partitions_df = (
            batch_lookup.attach(self.batches.numbered(), ["batch_id"], "left_semi")
            .select(DELIVERY_COL)
            .distinct()
        )
        partition_values = [
            str(micro_batch_id) for [micro_batch_id] in partitions_df.collect()
        ]
        counts_df = read_partitions(
            self._spark,
            self.counts.path,
            self.counts.schema,
            DELIVERY_COL,
            partition_values,
        )
        filtered_df = batch_lookup.attach(counts_df, ["batch_id"], "left_semi")
        return checkpoint(
            filtered_df.groupBy("batch_id", "value").agg(F.sum("n").alias("n"))
        )


def stream_batch_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    files_per_trigger: int | None = None,
    portions: int = 3,
    method: str = "exact",
) -> DataFrame:
    """Maintain a drift test of each batch against its predecessor, retesting only the pairs that new rows affect.

    The result matches ``prediction_batch_drift`` on all rows so far, regardless of late data, chunking or
    restarts. Rows are not deduplicated, and each is read from the source table only once.
    """
    history = DriftHistory(spark, resolve_output_dir(spark, output_dir), method)
    predictions = stream_table_in_chunks(
        spark,
        data_dir,
        "predictions",
        SAVED_AT_COL,
        history.path,
        portions,
        files_per_trigger,
    )
    run_micro_batches(
        predictions.select("batch_id", SAVED_AT_COL, PREDICTED_COL),
        history.add,
        history.path,
        interval,
    )
    return history.current()


def _aggregate_batch_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("batch_id").agg(
        F.min("since").alias("since"), F.sum("n").alias("n")
    )
