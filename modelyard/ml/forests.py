"""Random forests over cached blocks of binned rows.

A job grows a level of many trees. Tasks count the histograms of their own rows, and a shuffle by tree and run of
nodes adds them up and finds the splits. A row's weight in a tree is drawn again from the seed in every pass, and its
node is looked up again, so nothing is stored per row and tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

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
from modelyard.ml.trees import Ensemble, Growth, Splits, Tree, build_histogram

_LEAST_ROWS_PER_TASK = 100_000

# The most histogram entries that a task counts at once, and about the most that one job covers.
ENTRIES_PER_RUN = 1_000_000
ENTRIES_PER_JOB = 64_000_000


def fit_forest(
    rows: DataFrame, label: str, bins: Bins, growth: Growth, tree_count: int
) -> list[Tree]:
    """Grow each tree on a bootstrap sample of all rows."""
    row_count, grid = label_grid(rows, label)
    blocks = binned_blocks(
        rows,
        label,
        bins,
        choose_num_tasks(rows.sparkSession, row_count, _LEAST_ROWS_PER_TASK),
    )
    blocks = blocks.map(
        lambda block: replace(block, labels=np.rint(block.labels / grid) * grid)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    trees = [Tree(growth) for _ in range(tree_count)]
    entries_per_node = bins.cells * (growth.classes or 2)
    try:
        while growing := [
            number for number, tree in enumerate(trees) if len(tree.open)
        ]:
            entries = np.cumsum(
                [len(trees[number].open) * entries_per_node for number in growing]
            )
            chosen = {
                number: trees[number]
                for number in growing[: 1 + np.searchsorted(entries, ENTRIES_PER_JOB)]
            }
            found = _find_level_splits(
                blocks,
                chosen,
                bins,
                growth,
                max(ENTRIES_PER_RUN // entries_per_node, 1),
            )
            for number, tree in chosen.items():
                runs = (splits for (own, _), splits in found if own == number)
                tree.grow(
                    Splits(*map(np.concatenate, zip(*runs, strict=True))), bins.end
                )
    finally:
        blocks.unpersist()
    return trees


def forest_rmse(
    trees: list[Tree], rows: DataFrame, label: str, bins: Bins
) -> float | None:
    """The root mean squared error of the trees' mean prediction over all rows; None without rows."""
    if not (row_count := rows.count()):
        return None
    predict = Ensemble(bins, trees, [1.0] * len(trees), len(trees)).predictor()

    def squared_error(block: BinnedBlock) -> float:
        return float(np.square(block.labels - predict(block)).sum())

    blocks = binned_blocks(
        rows,
        label,
        bins,
        choose_num_tasks(rows.sparkSession, row_count, _LEAST_ROWS_PER_TASK),
    )
    return math.sqrt(math.fsum(blocks.map(squared_error).collect()) / row_count)


def _find_level_splits(
    blocks: RDD[BinnedBlock],
    trees: dict[int, Tree],
    bins: Bins,
    growth: Growth,
    run_length: int,
) -> list[tuple[tuple[int, int], Splits]]:
    """The best splits of the trees' open nodes, by tree and first node of a run, in that order."""
    routes = {number: tree.routes for number, tree in trees.items()}
    runs = {number: tree.open[::run_length].tolist() for number, tree in trees.items()}
    turns = {
        key: turn
        for turn, key in enumerate(
            (number, first) for number in runs for first in runs[number]
        )
    }

    def nodes_and_cells(number: int, first: int) -> tuple[range, np.ndarray]:
        nodes = range(first, min(first + run_length, len(routes[number].left)))
        allowed = growth.allowed_columns(
            len(bins.thresholds), len(nodes), number, first
        )[:, bins.feature]
        allowed[:, 0] = True
        return nodes, allowed

    def count(own: Iterator[BinnedBlock]) -> Iterator[tuple]:
        own = list(own)
        draws = _poisson_quantiles(growth.row_share)
        for number, firsts in runs.items():
            placed = []
            for block in own:
                chances = growth.random(1, number, *block.key).integers(
                    len(draws), size=len(block.labels), dtype="u2"
                )
                placed.append(
                    (block, routes[number].leaves(block), draws.take(chances))
                )
            for first in firsts:
                nodes, allowed = nodes_and_cells(number, first)
                counted = build_histogram(placed, nodes, bins.cells, growth.classes)
                used = np.flatnonzero(allowed & (growth.weight(counted) > 0))
                yield (number, first), (
                    used.astype(np.int32),
                    counted.reshape(allowed.size, -1).take(used, axis=0),
                )

    def split(
        run: tuple[tuple[int, int], Iterable[tuple]],
    ) -> tuple[tuple[int, int], Splits]:
        key, parts = run
        _, allowed = nodes_and_cells(*key)
        counted = np.zeros((growth.classes or 2, allowed.size))
        for used, stats in parts:
            for total, own in zip(counted, stats.T, strict=True):
                total[used] += own
        return key, growth.best_splits(
            counted.T.reshape(*allowed.shape, -1), bins.end, allowed
        )

    grouped = blocks.mapPartitions(count).groupByKey(
        min(blocks.getNumPartitions(), len(turns)), turns.get
    )
    return sorted(grouped.map(split).collect(), key=lambda found: found[0])


def _poisson_quantiles(mean: float) -> np.ndarray:
    """How often a row is in a bootstrap sample, for each 16-bit random number."""
    shares = np.cumsum(
        [math.exp(-mean) * mean**times / math.factorial(times) for times in range(16)]
    )
    return np.searchsorted(shares, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)
