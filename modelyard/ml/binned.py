"""Encode training rows as blocks of bin indices for histogram-based tree training.

Each feature takes one byte per row, and adjacent mutually exclusive features, such as one-hot columns, are bundled
into one slot. The cost of a pass therefore scales with the number of non-zero values rather than the vector size.
"""

from __future__ import annotations

import math
import pickle
import threading
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.shipping import ship_package

# Sized so that a block's intermediate arrays fit in the CPU cache.
ROWS_PER_BLOCK = 50_000
_MAX_ROWS_PER_TASK = 3_000_000

# Maximum distinct values a task reports per feature. Above this, adjacent values are merged into a quantile summary.
_MAX_SUMMARY_VALUES = 10_000


class Bins:
    """Split thresholds for each feature and the layout of the histogram cells.

    Cell 0 holds the total over all rows. Each threshold then has one cell for the bin just above it, so a cell index
    also identifies a split. The last cell collects the rows in the lowest bins, which can be derived from the rest.
    """

    def __init__(self, thresholds: Sequence[np.ndarray]):
        self.thresholds = list(thresholds)
        sizes = [len(feature_thresholds) for feature_thresholds in thresholds]
        self.starts = 1 + np.cumsum([0, *sizes])
        self.cells = int(self.starts[-1]) + 1
        self.feature = np.concatenate(
            [[0], np.repeat(np.arange(len(sizes)), sizes), [0]]
        )
        self.threshold = np.concatenate([[0.0], *thresholds, [0.0]])
        # A split at cell i routes the cells in [i, end[i]) to the right child.
        self.end = np.concatenate(
            [[0], self.starts[self.feature[1:-1] + 1], [self.cells - 1]]
        )


@dataclass(frozen=True)
class BinnedBlock:
    """A block of binned rows and their ``labels``. In each slot of ``codes``, a code k > 0 maps to cell base + k."""

    key: tuple[int, int]
    bases: np.ndarray
    codes: np.ndarray
    labels: np.ndarray


def _memoize_across_fits(build: Callable) -> Callable:
    """Memoize ``build`` by DataFrame and arguments so that trials and candidate models share one result."""
    caches = weakref.WeakKeyDictionary()
    lock = threading.Lock()

    @wraps(build)
    def wrapper(rows: DataFrame, *args):
        with lock:
            df_lock, df_cache = caches.setdefault(rows, (threading.Lock(), {}))
        with df_lock:
            if args not in df_cache:
                df_cache[args] = build(rows, *args)
            return df_cache[args]

    return wrapper


@_memoize_across_fits
def fit_bins(rows: DataFrame, label: str, max_bins: int) -> Bins:
    """Compute equal-frequency bins for each feature in ``features`` from the value counts of all rows."""
    ship_package(rows.sparkSession)
    num_features = rows.select("features").first()[0].size

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = [[] for _ in range(num_features)]
        for table in _iter_blocks(batches):
            for feature_counts, (_, values) in zip(
                partial_counts, _columns(table, num_features), strict=True
            ):
                feature_counts += [
                    np.unique(values, return_counts=True),
                    ([0.0], [len(table) - len(values)]),
                ]
        if partial_counts[0]:
            values, counts = zip(*map(_merge_value_counts, partial_counts), strict=True)
            yield pa.record_batch(
                {
                    "feature": np.arange(num_features),
                    "values": list(values),
                    "counts": list(counts),
                }
            )

    def compute_thresholds(summaries: pa.Table) -> pa.Table:
        value_counts = [
            summaries[name].combine_chunks().flatten().to_numpy()
            for name in ("values", "counts")
        ]
        thresholds = pa.array(
            [_find_split_thresholds(*_merge_value_counts([value_counts]), max_bins)],
            pa.list_(pa.float64()),
        )
        return pa.table({"feature": summaries["feature"][:1], "thresholds": thresholds})

    summaries_df = _unwrapped(rows, label).mapInArrow(
        summarize_partition, "feature long, values array<double>, counts array<long>"
    )
    thresholds_by_feature = dict(
        summaries_df.groupBy("feature")
        .applyInArrow(compute_thresholds, "feature long, thresholds array<double>")
        .collect()
    )
    return Bins(
        [
            np.array(thresholds_by_feature[feature], float)
            for feature in range(num_features)
        ]
    )


@_memoize_across_fits
def binned_blocks(
    rows: DataFrame, label: str, bins: Bins, tasks: int
) -> RDD[BinnedBlock]:
    """Encode rows as blocks, distributed round-robin across ``tasks`` partitions.

    Block contents depend only on the partitioning and order of the input rows.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_index, table in enumerate(_iter_blocks(batches)):
            block = BinnedBlock(
                (partition_id, block_index),
                *_encode_slots(table, bins),
                table["label"].to_numpy(),
            )
            yield pa.record_batch(
                {
                    "turn": [partition_id + block_index * num_partitions],
                    "block": [pickle.dumps(block)],
                }
            )

    num_partitions = rows.rdd.getNumPartitions()
    blocks_df = _unwrapped(rows, label).mapInArrow(
        encode_partition, "turn long, block binary"
    )
    repartitioned_df = blocks_df.repartitionById(
        tasks, (F.col("turn") % tasks).cast("int")
    )
    return repartitioned_df.rdd.map(lambda row: pickle.loads(row.block))


def map_binned(bins: Bins, func: Callable[[BinnedBlock], np.ndarray]) -> Column:
    """Return a column with one value per row by applying ``func`` to blocks of binned ``features`` with zero labels."""

    @F.arrow_udf("double")
    def apply_to_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            func(
                BinnedBlock(
                    (0, 0),
                    *_encode_slots(pa.table({"vector": vectors}), bins),
                    np.zeros(len(vectors)),
                )
            )
        )

    return apply_to_batch(_vector())


def choose_num_tasks(
    spark: SparkSession, row_count: int, least_rows: int, concurrent_fits: int = 1
) -> int:
    """Choose one task per core, keeping about ``least_rows`` or more per task and adding waves to bound memory use.

    Concurrent fits each use twice their share of the cores, because a fit leaves its cores idle between jobs.
    """
    cores = math.ceil(
        spark.sparkContext.defaultParallelism * min(2 / concurrent_fits, 1)
    )
    return min(
        math.ceil(row_count / least_rows),
        cores * math.ceil(row_count / (cores * _MAX_ROWS_PER_TASK)),
    )


@_memoize_across_fits
def label_grid(rows: DataFrame, label: str) -> tuple[int, float]:
    """Return the row count and the label quantization step, a power of two near 2^-48 times the sum of absolute labels.

    Multiples of the step sum without rounding error, so the fitted trees don't depend on the number of tasks.
    """
    row_count, non_null_count, abs_sum = rows.agg(
        F.count("*"), F.count(label), F.sum(F.abs(F.col(label).cast("double")))
    ).first()
    if non_null_count < row_count or abs_sum is None or not math.isfinite(abs_sum):
        raise ValueError("There must be rows, and each needs a finite label.")
    return row_count, math.ldexp(1.0, math.frexp(abs_sum)[1] - 48)


def _unwrapped(rows: DataFrame, label: str) -> DataFrame:
    return rows.select(
        _vector().alias("vector"), F.col(label).cast("double").alias("label")
    )


def _vector() -> Column:
    """Unwrap ``features`` into a struct of ``indices`` and ``values``.

    Dense vectors get an empty index list, because converting null lists to Arrow is quadratic in the batch size.
    """
    vector = F.unwrap_udt("features")
    indices = F.coalesce(vector["indices"], F.array().cast("array<int>"))
    return F.struct(indices.alias("indices"), vector["values"].alias("values"))


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= ROWS_PER_BLOCK:
            yield buffer[:ROWS_PER_BLOCK]
            buffer = buffer[ROWS_PER_BLOCK:]
    if buffer:
        yield buffer


def _columns(
    table: pa.Table, num_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and stored values of each feature, without densifying sparse vectors."""
    vectors = table["vector"].combine_chunks()
    values = vectors.field("values").flatten().to_numpy()
    lengths = vectors.field("values").value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(table)), lengths)
    feature_indices = (
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices]
    )
    is_sparse = vectors.field("indices").value_lengths().to_numpy() > 0
    feature_indices[is_sparse[row_indices]] = (
        vectors.field("indices").flatten().to_numpy()
    )
    order = np.argsort(
        feature_indices.astype(np.min_scalar_type(num_features)), kind="stable"
    )
    end_offsets = np.cumsum(np.bincount(feature_indices, minlength=num_features))
    return (
        (row_indices[positions], values[positions])
        for positions in np.split(order, end_offsets[:-1])
    )


def _merge_value_counts(
    parts: Sequence[Sequence[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    values, counts = map(np.concatenate, zip(*parts, strict=True))
    values, inverse = np.unique(values[counts > 0], return_inverse=True)
    cumulative_counts = np.cumsum(np.bincount(inverse, counts[counts > 0])).astype(
        np.int64
    )
    if len(values) > _MAX_SUMMARY_VALUES:
        quantile_indices = np.unique(
            np.searchsorted(
                cumulative_counts,
                np.linspace(0, cumulative_counts[-1], _MAX_SUMMARY_VALUES),
            )
        )
        values = values[quantile_indices]
        cumulative_counts = cumulative_counts[quantile_indices]
    return values, np.diff(cumulative_counts, prepend=0)


def _find_split_thresholds(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return the midpoints that Spark ML would choose as split thresholds for these values."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    split_indices = []
    stride = target = cumulative_counts[-1] / max_bins
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            split_indices.append(i)
            target += stride
    return midpoints[split_indices]


def _encode_slots(table: pa.Table, bins: Bins) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's slot bases, with the last threshold's cell appended as a sentinel, and its bin codes."""
    bases, slots = [], []
    columns = _columns(table, len(bins.thresholds))
    for start, thresholds, (row_indices, values) in zip(
        bins.starts[:-1], bins.thresholds, columns, strict=True
    ):
        bin_indices = np.searchsorted(thresholds, values)
        if zero_bin := np.searchsorted(thresholds, 0.0):
            dense_bin_indices = np.full(len(table), zero_bin)
            dense_bin_indices[row_indices] = bin_indices
            row_indices = np.arange(len(table))
            bin_indices = dense_bin_indices
        row_indices = row_indices[bin_indices > 0]
        bin_indices = bin_indices[bin_indices > 0]
        if not slots or slots[-1][row_indices].any():
            bases.append(start - 1)
            slots.append(np.zeros(len(table), np.int32))
        slots[-1][row_indices] = bin_indices + (start - 1 - bases[-1])
    bases = np.array([*bases, bins.cells - 2])
    return bases, np.array(slots, np.min_scalar_type(np.diff(bases).max() + 1))
