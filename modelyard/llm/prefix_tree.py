"""A prefix tree of ordered, weighted sets, used as the per-task index of the Jaccard similarity join."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np


class OrderedSet(NamedTuple):
    """``ranks`` lists the shared elements in ascending order. ``size`` also counts the shingles unique to this set."""

    label: int
    size: int
    ranks: np.ndarray


@dataclass(slots=True)
class _Node:
    """A path-compressed node: a segment of ``ranks`` shared by all sets in its subtree."""

    ranks: np.ndarray
    children: dict[int, _Node] = field(default_factory=dict)
    members: list[OrderedSet] = field(default_factory=list)
    least_size: int = 0
    longest_rest: int = 0
    # A label that every set in this subtree is known to be connected to, if any.
    connected_to: int | None = None


class PrefixTree:
    """Finds the indexed sets whose Jaccard similarity with a probe is at least ``threshold_pct`` percent.

    The overlap along a path is computed once for all sets with that prefix. A subtree is pruned if it would miss
    the threshold even with a full match of the shorter of the probe's suffix and the subtree's longest suffix.
    """

    def __init__(
        self, sets: Sequence[OrderedSet], weights: np.ndarray, threshold_pct: int
    ):
        self._weights = weights
        self._percent = threshold_pct
        self._probe_weights = np.zeros_like(weights)
        self._parents: dict[int, int] = {}
        self._root = _Node(np.empty(0, np.int64))
        self.visited_nodes = 0
        for member in sorted(sets, key=lambda member: member.size):
            self._insert(member)
        nodes = list(self._root.children.values())
        for node in nodes:
            nodes.extend(node.children.values())
        for node in reversed(nodes):
            children = node.children.values()
            node.least_size = min(
                [member.size for member in node.members]
                + [child.least_size for child in children]
            )
            suffix_weights = [
                int(weights[child.ranks].sum()) + child.longest_rest
                for child in children
            ]
            node.longest_rest = max(suffix_weights, default=0)
            self._note_if_connected(node)

    def similar_to(self, probe: OrderedSet) -> list[tuple[OrderedSet, int]]:
        """Return every indexed set that is similar to the probe, with the size of their intersection."""
        return list(self._search(probe, [], skip_connected=False))

    def connect(self, probe: OrderedSet) -> None:
        """Union the probe's label with those of all similar sets, skipping subtrees already in its component."""
        visited: list[_Node] = []
        for member, _ in self._search(probe, visited, skip_connected=True):
            min_root, max_root = sorted(
                (self._find(probe.label), self._find(member.label))
            )
            if min_root != max_root:
                self._parents[max_root] = min_root
        for node in reversed(visited):
            self._note_if_connected(node)

    def connections(self) -> list[tuple[int, int]]:
        """Return each label that ``connect`` merged into a smaller one, with the smallest label in its component."""
        return [(label, self._find(label)) for label in self._parents]

    def _search(
        self, probe: OrderedSet, visited: list[_Node], skip_connected: bool
    ) -> Iterator[tuple[OrderedSet, int]]:
        def meets_threshold(overlap: int, size: int) -> bool:
            return 100 * overlap >= self._percent * (probe.size + size - overlap)

        weights = self._probe_weights[probe.ranks] = self._weights[probe.ranks]
        ranks = probe.ranks.tolist()
        suffix_weights = [*weights[::-1].cumsum()[::-1].tolist(), 0]
        stack = [(child, 0) for child in reversed(self._root.children.values())]
        while stack:
            node, overlap = stack.pop()
            if skip_connected and self._find(node.connected_to) == self._find(
                probe.label
            ):
                continue
            visited.append(node)
            overlap += int(self._probe_weights.take(node.ranks).sum())
            suffix_weight = suffix_weights[bisect_right(ranks, int(node.ranks[-1]))]
            if meets_threshold(
                overlap + min(suffix_weight, node.longest_rest), node.least_size
            ):
                yield from (
                    (member, overlap)
                    for member in node.members
                    if meets_threshold(overlap, member.size)
                )
                stack += [
                    (child, overlap) for child in reversed(node.children.values())
                ]
        self._probe_weights[probe.ranks] = 0
        self.visited_nodes += len(visited)

    def _insert(self, member: OrderedSet) -> None:
        node, suffix = self._root, member.ranks
        while len(suffix):
            child = node.children.setdefault(int(suffix[0]), _Node(suffix))
            length = min(len(child.ranks), len(suffix))
            prefix_length = int(
                np.argmax(np.append(child.ranks[:length] != suffix[:length], True))
            )
            if prefix_length < len(child.ranks):
                split_node = _Node(
                    child.ranks[:prefix_length],
                    {int(child.ranks[prefix_length]): child},
                )
                child.ranks = child.ranks[prefix_length:]
                child = node.children[int(suffix[0])] = split_node
            node, suffix = child, suffix[prefix_length:]
        node.members.append(member)

    def _note_if_connected(self, node: _Node) -> None:
        if node.connected_to is None:
            labels = [member.label for member in node.members]
            labels += [child.connected_to for child in node.children.values()]
            if len(set(map(self._find, labels))) == 1:
                node.connected_to = labels[0]

    def _find(self, label: int | None) -> int | None:
        while label in self._parents:
            parent = self._parents[label]
            self._parents[label] = self._parents.get(parent, parent)
            label = parent
        return label
