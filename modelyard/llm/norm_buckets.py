"""Top-k inner product search over sparse, non-negative integer vectors, based on LEMP (Teflioudi et al., 2015).

Vectors are processed in buckets, by descending norm. A query skips a bucket whose maximum norm is too small to reach
its current k-th score, by Cauchy-Schwarz. Within a bucket, coordinate bounds prune most vectors, and only the
remaining candidates are scored. Bounds are floating-point numbers with a safety margin; scores are exact integers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from modelyard.llm import ragged

# Much larger than the rounding error of any bound, but too small to weaken pruning.
_ROUNDING_MARGIN = 1 + 1e-7

# Fraction of the threshold that skipped coordinates may contribute. Near 1, almost no match would be pruned.
WEAK_SHARE = 0.5


class SparseVectors(NamedTuple):
    """CSR layout: vector ``i`` has ``values`` at the distinct ``coordinates`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    coordinates: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def squared_norms(self) -> np.ndarray:
        return np.bincount(
            ragged.segment_ids(self.offsets),
            self.values.astype(float) ** 2,
            len(self.offsets) - 1,
        )

    def of(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[index], self.offsets[index + 1])
        return self.coordinates[entries], self.values[entries]


class NormBucket:
    """An inverted index over vectors of similar norm, with the maximum value of each coordinate."""

    def __init__(self, vectors: SparseVectors, dimensions: int):
        self._vectors = vectors
        self._squares = vectors.squared_norms()
        self.longest = np.sqrt(self._squares.max())
        order = np.argsort(
            vectors.coordinates.astype(np.min_scalar_type(dimensions)), kind="stable"
        )
        self._holders = ragged.segment_ids(vectors.offsets)[order]
        self._held = vectors.values[order].astype(float)
        self._counts = np.bincount(vectors.coordinates, minlength=dimensions)
        self._starts, has_postings = (
            ragged.lengths_to_offsets(self._counts)[:-1],
            self._counts > 0,
        )
        self._peaks = np.zeros(dimensions)
        self._peaks[has_postings] = np.maximum.reduceat(
            self._held, self._starts[has_postings]
        )
        self._dense_query = np.zeros(dimensions, np.int64)

    def survivors(
        self, coordinates: np.ndarray, weights: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return the indices of the vectors whose score upper bound reaches ``threshold``, which must be positive.

        The query's lowest-contributing (weak) coordinates are skipped while their combined bound stays below
        ``WEAK_SHARE`` of the threshold. A candidate must therefore match some of the remaining coordinates, and
        those must make up the rest of the threshold.
        """
        max_contributions = weights * self._peaks[coordinates]
        order = np.argsort(max_contributions)
        coordinates = coordinates[order]
        weights = weights[order].astype(float)
        weak_bounds = np.append(0, max_contributions[order].cumsum())
        weak_norms = np.sqrt(np.append(0, (weights**2).cumsum()))
        num_weak = (
            np.searchsorted(
                np.minimum(weak_bounds, weak_norms * self.longest) * _ROUNDING_MARGIN,
                WEAK_SHARE * threshold,
            )
            - 1
        )

        counts = self._counts[coordinates[num_weak:]]
        postings = ragged.concat_ranges(self._starts[coordinates[num_weak:]], counts)
        vector_ids = self._holders[postings]
        values = self._held[postings]
        num_vectors = len(self._squares)
        partial_scores = np.bincount(
            vector_ids, values * np.repeat(weights[num_weak:], counts), num_vectors
        )
        residual_norms = np.sqrt(
            self._squares * _ROUNDING_MARGIN
            - np.bincount(vector_ids, values**2, num_vectors)
        )
        upper_bounds = partial_scores + np.minimum(
            weak_bounds[num_weak], weak_norms[num_weak] * residual_norms
        )
        return np.flatnonzero(
            (partial_scores > 0) & (upper_bounds * _ROUNDING_MARGIN >= threshold)
        )

    def scores(
        self, candidates: np.ndarray, coordinates: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the exact inner products of a query with the candidate vectors, which must all be non-empty."""
        starts = self._vectors.offsets[candidates]
        lengths = self._vectors.offsets[candidates + 1] - starts
        entries = ragged.concat_ranges(starts, lengths)
        self._dense_query[coordinates] = weights
        products = (
            self._dense_query[self._vectors.coordinates[entries]]
            * self._vectors.values[entries]
        )
        self._dense_query[coordinates] = 0
        return np.add.reduceat(products, ragged.lengths_to_offsets(lengths)[:-1])


class TopKInnerProducts:
    """Tracks the running top ``k`` vectors for each query.

    A hit is a row of the negated score followed by the vector's keys, so the best hits sort first.
    ``cutoffs`` holds the worst acceptable hit for each query; its score must be positive.
    """

    def __init__(
        self, queries: SparseVectors, dimensions: int, k: int, cutoffs: np.ndarray
    ):
        self._queries = queries
        self._dimensions = dimensions
        self._k = k
        self._limits = cutoffs.copy()
        self._norms = np.sqrt(queries.squared_norms())
        self.hits = [cutoffs[:0]] * len(cutoffs)
        self.buckets_opened = self.vectors_scored = 0

    def within_reach(self, norm: float) -> np.ndarray:
        """Return the indices of the queries for which a vector with this norm could still be a hit."""
        return np.flatnonzero(
            self._norms * norm * _ROUNDING_MARGIN >= -self._limits[:, 0]
        )

    def offer(self, vectors: SparseVectors, keys: np.ndarray) -> None:
        """Search one bucket and update the hits. ``keys`` has one row per vector and breaks ties between scores."""
        bucket = NormBucket(vectors, self._dimensions)
        for query_idx in self.within_reach(bucket.longest):
            coordinates, weights = self._queries.of(query_idx)
            candidates = bucket.survivors(
                coordinates, weights, -self._limits[query_idx, 0]
            )
            self.buckets_opened += 1
            self.vectors_scored += len(candidates)
            if len(candidates):
                negated_scores = -bucket.scores(candidates, coordinates, weights)
                if (meets_cutoff := negated_scores <= self._limits[query_idx, 0]).any():
                    self._admit(
                        query_idx,
                        np.column_stack(
                            [
                                negated_scores[meets_cutoff],
                                keys[candidates[meets_cutoff]],
                            ]
                        ),
                    )

    def _admit(self, query_idx: int, new_hits: np.ndarray) -> None:
        # The sort is stable, so the cutoff row follows any equal rows and only the rows before it qualify.
        rows = np.vstack([self.hits[query_idx], new_hits, self._limits[query_idx]])
        order = np.lexsort(rows.T[::-1])
        self.hits[query_idx] = rows[order[: min(order.argmax(), self._k)]]
        if len(self.hits[query_idx]) == self._k:
            self._limits[query_idx] = self.hits[query_idx][-1]
