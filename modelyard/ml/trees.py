"""Level-wise decision tree training from histograms, which tasks compute over their blocks and Spark aggregates.

A histogram has one entry per node, cell and statistic. The statistics are the weight and the weighted label sum
for regression, or the weight of each class when ``classes`` is nonzero.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from modelyard.ml.binned import Bins, BinnedBlock

# Up to this many nodes, evaluating every split on every row is faster than looking up each row's own split.
_TOP_NODES = 128

# A joint histogram with this many entries fits in the CPU cache and can be indexed with 16 bits.
_MAX_JOINT_ENTRIES = 2**15 + 2**12


class Splits(NamedTuple):
    """The best split of each node in a batch: its ``cell`` and ``gain``, and the statistics of all the node's rows
    and of those routed right. The gain is 0 if there is no valid split."""

    cell: np.ndarray
    gain: np.ndarray
    total: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class Growth:
    """Tree hyperparameters, including maximum depth, row subsampling and the number of candidate features per split."""

    max_depth: int
    columns: int
    seed: int
    row_share: float = 1.0
    least_leaf: int = 1
    classes: int = 0

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a generator that is deterministic for ``stream_key`` across tasks and retries."""
        return np.random.default_rng([self.seed % 2**63, len(stream_key), *stream_key])

    def allowed_columns(
        self, num_features: int, num_nodes: int, *stream_key: int
    ) -> np.ndarray:
        """Return a random boolean mask of the features each node may split on."""
        return self.random(0, *stream_key).permuted(
            np.tile(np.arange(num_features) < self.columns, (num_nodes, 1)), axis=1
        )

    def weight(self, stats: np.ndarray) -> np.ndarray:
        """Return the weighted row count of ``stats``."""
        return stats.sum(axis=-1) if self.classes else stats[..., 0]

    def best_splits(
        self, histogram: np.ndarray, end: np.ndarray, allowed: np.ndarray
    ) -> Splits:
        """Find each node's allowed split with the largest variance or Gini impurity reduction; ties go to the first."""
        cumulative = np.cumsum(histogram, axis=1)
        weights = self.weight(histogram)
        # A split just above an empty bin partitions the rows the same way as the previous split.
        is_first = np.diff(end, prepend=0) > 0
        is_split = end > np.arange(len(end))
        node, cell = np.nonzero(
            allowed & is_split & (is_first | np.roll(weights > 0, 1, axis=1))
        )
        right = cumulative[node, end[cell] - 1] - cumulative[node, cell - 1]
        left = histogram[node, 0] - right
        n_left = self.weight(left)
        n_right = self.weight(right)
        mean_diffs = (
            left / np.maximum(n_left, 1)[:, None]
            - right / np.maximum(n_right, 1)[:, None]
        )
        gain = (
            (mean_diffs**2).sum(axis=1)
            * (n_left * n_right)
            / np.maximum(n_left + n_right, 1) ** 2
        )
        gains = np.zeros(weights.shape)
        gains[node, cell] = np.where(
            np.minimum(n_left, n_right) >= self.least_leaf, gain, 0
        )
        node = np.arange(len(gains))
        cell = gains.argmax(axis=1)
        right = cumulative[node, end[cell] - 1] - cumulative[node, cell - 1]
        return Splits(cell, gains[node, cell], histogram[node, 0], right)


class RoutingTable(NamedTuple):
    """Arrays that route rows to leaves. ``left`` is each node's left child, and the right child is ``left + 1``.
    Rows in the ``span`` cells starting at ``cell`` go right. A leaf is its own left child.
    """

    left: np.ndarray
    cell: np.ndarray
    span: np.ndarray
    level_starts: tuple[int, ...]

    def leaves(self, block: BinnedBlock) -> np.ndarray:
        """Return the leaf index of each row."""
        codes, num_rows = block.codes, len(block.labels)
        slot = np.maximum(np.searchsorted(block.bases, self.cell) - 1, 0)
        # Codes are unsigned, so subtracting ``first`` from a smaller code wraps around to beyond the span.
        first = (self.cell - block.bases[slot]).astype(codes.dtype)
        span = self.span.astype(codes.dtype)
        top_levels = (
            sum(end <= _TOP_NODES for end in (*self.level_starts[1:], len(self.left)))
            - 1
        )

        def goes_right(node: int) -> np.ndarray:
            return (codes[slot[node]] - first[node] < span[node]).view(np.uint8)

        nodes = np.broadcast_to(
            self._below(0, self.level_starts[top_levels], goes_right), num_rows
        ).astype(np.intp)
        if remaining_levels := len(self.level_starts) - 1 - top_levels:
            rows = np.arange(num_rows)
            offset = slot * num_rows
            left = self.left.astype(np.intp)
            for _ in range(remaining_levels):
                row_codes = codes.take(offset.take(nodes) + rows)
                nodes = left.take(nodes) + (
                    row_codes - first.take(nodes) < span.take(nodes)
                )
        return nodes

    def _below(
        self, node: int, end: int, goes_right: Callable[[int], np.ndarray]
    ) -> np.ndarray:
        """Return the node each row reaches from ``node``, applying only the splits of nodes before ``end``.

        A recursive nested function would create a reference cycle and keep all of a task's blocks in memory.
        """
        if node >= end or self.left[node] == node:
            return np.uint8(node)
        left, right = (
            self._below(self.left[node] + side, end, goes_right) for side in (0, 1)
        )
        return left ^ (goes_right(node) * (left ^ right))


class Tree:
    """A decision tree with nodes numbered in level order. ``open`` holds the nodes that may still be split."""

    def __init__(self, growth: Growth):
        self.growth = growth
        self.open = np.zeros(1, np.intp)
        self.routes = RoutingTable(*np.zeros((3, 1), np.int32), (0,))
        self.gain = np.zeros(1)
        self.stats = np.zeros((1, growth.classes or 2))

    def grow(self, splits: Splits, end: np.ndarray) -> None:
        """Add a level, given the best split of each open node."""
        self.stats[self.open] = splits.total
        depth = len(self.routes.level_starts)
        num_nodes = len(self.gain)
        should_split = (splits.gain > 0) & (depth <= self.growth.max_depth)
        parents, (cell, gain, total, right) = self.open[should_split], (
            arr[should_split] for arr in splits
        )
        children = np.arange(num_nodes, num_nodes + 2 * len(parents))
        self.open = children if depth < self.growth.max_depth else children[:0]
        if len(parents):
            left, cells, spans, self.gain = (
                np.pad(arr, (0, len(children))) for arr in (*self.routes[:3], self.gain)
            )
            left[children], left[parents] = children, children[::2]
            cells[parents], spans[parents], self.gain[parents] = (
                cell,
                end[cell] - cell,
                gain,
            )
            self.routes = RoutingTable(
                left, cells, spans, (*self.routes.level_starts, num_nodes)
            )
            self.stats = np.vstack(
                [
                    self.stats,
                    np.hstack([total - right, right]).reshape(len(children), -1),
                ]
            )

    def pruned(self, max_depth: int) -> Tree:
        """Return the trained tree truncated to ``max_depth``."""
        starts = self.routes.level_starts
        tree = Tree(self.growth)
        if max_depth + 1 >= len(starts):
            return self
        cutoff, size = starts[max_depth : max_depth + 2]
        left, cell, span, tree.gain = (
            np.pad(arr[:cutoff], (0, size - cutoff))
            for arr in (*self.routes[:3], self.gain)
        )
        left[cutoff:] = range(cutoff, size)
        tree.routes = RoutingTable(left, cell, span, starts[: max_depth + 1])
        tree.stats, tree.open = self.stats[:size], self.open[:0]
        return tree

    @property
    def means(self) -> np.ndarray:
        """The mean label of each node of a regression tree."""
        return self.stats[:, 1] / np.maximum(self.stats[:, 0], 1)


class Ensemble(NamedTuple):
    """Regression trees over ``bins``. The prediction is the weighted sum of the leaf means, divided by ``divisor``."""

    bins: Bins
    trees: list[Tree]
    weights: list[float]
    divisor: int

    def predictor(self) -> Callable[[BinnedBlock], np.ndarray]:
        """Return a scoring function for executors whose closure captures only what prediction needs."""
        members = [
            (tree.routes, weight * tree.means)
            for tree, weight in zip(self.trees, self.weights, strict=True)
        ]
        divisor = self.divisor
        return (
            lambda block: sum(
                values.take(routes.leaves(block)) for routes, values in members
            )
            / divisor
        )


def build_histogram(
    assignments: Iterable[tuple[BinnedBlock, np.ndarray, np.ndarray | None]],
    nodes: range,
    num_cells: int,
    num_classes: int = 0,
) -> np.ndarray:
    """Build the histogram of ``nodes`` from ``(block, node_ids, weights)`` tuples. Weights of ``None`` mean all 1."""
    stride = num_classes or 1
    # Packing the weight and label into one complex number accumulates both in a single operation.
    histogram, joint_tables, bases = (
        np.zeros((len(nodes) * stride, num_cells), float if num_classes else complex),
        [],
        None,
    )
    for block, node_ids, weights in assignments:
        if bases != block.bases.tolist():
            _add_marginals(histogram, joint_tables, bases)
            bases = block.bases.tolist()
            joint_tables = [
                np.zeros((len(histogram), *sizes), histogram.dtype)
                for sizes in _group_slots(bases, len(histogram))
            ]
        in_range = (node_ids >= nodes.start) & (node_ids < nodes.stop)
        rows = np.flatnonzero(in_range if weights is None else in_range & (weights > 0))
        take_rows = (
            np.asarray
            if len(rows) == len(node_ids)
            else partial(np.take, indices=rows, mode="clip")
        )
        index_dtype = np.min_scalar_type(max(table.size for table in joint_tables))
        hist_rows = (take_rows(node_ids) - nodes.start).astype(index_dtype)
        labels = take_rows(block.labels)
        increments = np.empty(len(rows), histogram.dtype)
        increments.real = 1 if weights is None else take_rows(weights)
        if num_classes:
            hist_rows = hist_rows * num_classes + labels.astype(index_dtype)
        else:
            increments.imag = labels if weights is None else increments.real * labels
        slots = iter(block.codes)
        for table in joint_tables:
            codes = next(slots)
            for size in table.shape[2:]:
                codes = codes * np.uint16(size) + next(slots)
            np.add.at(
                table.reshape(-1),
                (hist_rows * table[0].size + take_rows(codes)).astype(np.intp),
                increments,
            )
    _add_marginals(histogram, joint_tables, bases)
    by_cell = np.ascontiguousarray(
        histogram.reshape(len(nodes), stride, num_cells).swapaxes(1, 2)
    )
    return by_cell.view(float).reshape(len(nodes), num_cells, -1)


def _group_slots(bases: list[int], num_hist_rows: int) -> list[list[int]]:
    """Return the slot sizes in consecutive groups that share a joint histogram, so a row is added once per group."""
    groups = []
    for base, last in pairwise(bases):
        size = last - base + 1
        if (
            groups
            and num_hist_rows * math.prod(groups[-1]) * size <= _MAX_JOINT_ENTRIES
        ):
            groups[-1].append(size)
        else:
            groups.append([size])
    return groups


def _add_marginals(
    histogram: np.ndarray, joint_tables: list[np.ndarray], bases: list[int] | None
) -> None:
    """Add the per-slot marginals and overall totals of ``joint_tables`` to ``histogram`` in place."""
    spans = pairwise(bases or ())
    for table in joint_tables:
        for size in table.shape[1:]:
            (base, last), table = next(spans), table.reshape(len(histogram), size, -1)
            histogram[:, base + 1 : last + 1] += (
                table[:, 1:, 0] if table.shape[2] == 1 else table[:, 1:].sum(axis=2)
            )
            table = table.sum(axis=1)
    if joint_tables:
        histogram[:, 0] += table[:, 0]
