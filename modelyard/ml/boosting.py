"""Gradient boosting with squared-error loss over cached blocks of binned rows.

Each tree level is one Spark job. Tasks build a histogram only for the smaller node of each sibling pair; the other
is derived by subtraction from the parent. Tasks return only histograms, whose size is independent of the row count.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from modelyard.ml.binned import (
    Bins,
    BinnedBlock,
    binned_blocks,
    label_grid,
    choose_num_tasks,
)
from modelyard.ml.trees import Growth, Tree, build_histogram
from modelyard.session import delete_checkpoint, get_shared_dir

# The per-row cost of a level is so low that startup overhead would dominate smaller tasks.
_LEAST_ROWS_PER_TASK = 700_000

# Cached residuals are checkpointed at this interval, so losing an executor recomputes fewer rounds than this.
ROUNDS_PER_CHECKPOINT = 10

# Above this many tasks, histograms are pre-aggregated on the executors with treeReduce.
_MOST_HISTOGRAMS = 32


@dataclass(frozen=True)
class _ResidualBlock(BinnedBlock):
    """A block whose labels are residuals. ``squares`` holds the sum of squared residuals after each round."""

    squares: tuple[float, ...] = ()


class Residuals:
    """Binned rows and their residuals: the label minus ``start`` and the predictions so far. Use as a context manager."""

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        bins: Bins,
        start: float = 0.0,
        concurrent_fits: int = 1,
    ):
        self._spark, self.bins = rows.sparkSession, bins
        get_shared_dir(self._spark)
        self.row_count, self._grid = label_grid(rows, label)
        self._tasks, grid_step = (
            choose_num_tasks(
                self._spark, self.row_count, _LEAST_ROWS_PER_TASK, concurrent_fits
            ),
            self._grid,
        )
        self._cached = []
        self._stored = []
        self.rounds = 0
        self._next_checkpoint = 0

        def init_residuals(block: BinnedBlock) -> _ResidualBlock:
            return _ResidualBlock(
                block.key,
                block.bases,
                block.codes,
                np.rint((block.labels - start) / grid_step) * grid_step,
            )

        self._keep(binned_blocks(rows, label, bins, self._tasks).map(init_residuals))

    def __enter__(self) -> Residuals:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def grow_tree(self, params: Growth) -> Tree:
        """Fit a tree to the current residuals."""
        tree = Tree(params)
        bins = self.bins
        parent_histograms = None
        while len(tree.open):
            if parent_histograms is None:
                histograms = self._histogram(tree, tree.open)
            else:
                smaller_siblings = 2 * np.arange(len(parent_histograms)) + tree.stats[
                    tree.open, 0
                ].reshape(-1, 2).argmin(axis=1)
                histograms = np.repeat(parent_histograms, 2, axis=0)
                histograms[smaller_siblings] = self._histogram(
                    tree, tree.open[smaller_siblings]
                )
                histograms[smaller_siblings ^ 1] -= histograms[smaller_siblings]
            feature_mask = params.allowed_columns(
                len(bins.thresholds), len(histograms), self.rounds, tree.open[0]
            )
            splits = params.best_splits(
                histograms, bins.end, feature_mask[:, bins.feature]
            )
            tree.grow(splits, bins.end)
            parent_histograms = histograms[splits.gain > 0]
        return tree

    def correct(self, trees: Sequence[Tree], learning_rates: Sequence[float]) -> None:
        """Lazily subtract each tree's prediction, scaled by its learning rate, from the residuals."""
        updates = [
            (tree.routes, np.rint(learning_rate * tree.means / self._grid) * self._grid)
            for tree, learning_rate in zip(trees, learning_rates, strict=True)
        ]

        def update_residuals(block: _ResidualBlock) -> _ResidualBlock:
            residuals = block.labels
            sse_by_round = block.squares
            for routes, leaf_values in updates:
                residuals = residuals - leaf_values.take(routes.leaves(block))
                sse_by_round += (float(np.square(residuals).sum()),)
            return replace(block, labels=residuals, squares=sse_by_round)

        self._release(keep=1)
        self.rounds += len(updates)
        self._keep(self._blocks.map(update_residuals))

    def rmse_by_round(self) -> list[float]:
        """Return the RMSE after each completed round, computed in a single job."""
        sse_by_block = self._blocks.map(lambda block: block.squares).collect()
        return [
            math.sqrt(math.fsum(round_sse) / self.row_count)
            for round_sse in zip(*sse_by_block, strict=True)
        ]

    def _histogram(self, tree: Tree, nodes: np.ndarray) -> np.ndarray:
        routes = tree.routes
        params = tree.growth
        num_cells = self.bins.cells
        round_index = self.rounds
        node_positions = np.full(
            len(routes.left), len(nodes), np.min_scalar_type(len(nodes))
        )
        node_positions[nodes] = np.arange(len(nodes))

        def draw_subsample_mask(block: BinnedBlock) -> np.ndarray | None:
            if params.row_share == 1:
                return None
            return (
                params.random(1, round_index, *block.key).random(
                    len(block.labels), np.float32
                )
                < params.row_share
            )

        def build_partition_histogram(
            blocks: Iterator[BinnedBlock],
        ) -> Iterator[np.ndarray]:
            _freeze_worker_gc()
            routed_blocks = (
                (
                    block,
                    node_positions.take(routes.leaves(block)),
                    draw_subsample_mask(block),
                )
                for block in blocks
            )
            yield build_histogram(routed_blocks, range(len(nodes)), num_cells)

        histograms_rdd = self._blocks.mapPartitions(build_partition_histogram)
        return (
            histograms_rdd.treeReduce(np.add)
            if self._tasks > _MOST_HISTOGRAMS
            else sum(histograms_rdd.collect())
        )

    def _keep(self, blocks: RDD[_ResidualBlock]) -> None:
        # The blocks are already bytes. A serialized storage level would compress them and decompress on every pass.
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached.append(blocks)
        if self.rounds >= self._next_checkpoint:
            blocks.checkpoint()
            self._stored.append(blocks)
            self._next_checkpoint = self.rounds + ROUNDS_PER_CHECKPOINT

    def _release(self, keep: int) -> None:
        """Unpersist cached RDDs and delete completed checkpoints, retaining the latest ``keep`` of each."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        checkpointed = [blocks for blocks in self._stored if blocks.isCheckpointed()]
        for blocks in checkpointed[: max(len(checkpointed) - keep, 0)]:
            self._stored.remove(blocks)
            delete_checkpoint(self._spark, blocks)


@cache
def _freeze_worker_gc() -> None:
    """Exclude existing objects from the worker's post-task GC. Scanning imported modules takes as long as a tree level."""
    gc.freeze()
