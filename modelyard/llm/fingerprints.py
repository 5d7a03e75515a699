"""Document fingerprinting with closed syncmers, and position-aware fingerprint comparison.

A k-mer (``k`` consecutive code points) is a closed syncmer if its minimum-hash ``s``-mer is its first or its
last. This depends only on the k-mer itself, so a passage has the same anchors in every text that contains
it, and an edit changes only the anchors that overlap it. Anchors are never more than ``k - s`` apart, so a
shared passage of ``2k - s - 1`` code points contains at least one.
"""

from __future__ import annotations

import binascii
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from modelyard.llm import ragged
from modelyard.llm.corpus import sanitize_text
from modelyard.llm.runtime import batched_udf

# An anchor is stored as its k-mer hash and its end position, delta-encoded against the previous anchor's end.
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("step", "u1")])

# Small enough for the intermediate arrays to fit in the CPU cache.
_BATCH_BYTES = 256 * 1024


class SharedSpans(NamedTuple):
    """Spans shared by pairs of texts, in zero-based code point offsets, ordered by ``row`` and ``start``."""

    row: np.ndarray
    start: np.ndarray
    other_start: np.ndarray
    length: np.ndarray


@dataclass(frozen=True)
class Syncmers:
    """Column functions for syncmer fingerprints. Only fingerprints with the same ``k`` and ``s`` are comparable."""

    k: int = 24
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k < 256:
            raise ValueError("The lengths must satisfy 0 < s < k < 256.")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the text's anchors in order, base64-encoded. Identical texts have identical fingerprints.

        The first and last k-mers are added to the syncmers so that the anchors cover the whole text. A text
        shorter than ``k`` has one anchor. A null or empty text has none and returns ''. Long texts are not
        truncated. Rows are processed independently, so duplicates get the same result and empty input gives no rows.
        """
        return batched_udf(self.fingerprint_batch, "string", _BATCH_BYTES)(
            sanitize_text(text)
        )

    def likeness(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Return the similarity, from 0 to 1, as the fraction of both texts in shared spans. Two empty texts give 1."""
        return batched_udf(self.likeness_batch, "double", _BATCH_BYTES)(
            fingerprint, other
        )

    def shared_spans(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Return the shared spans, each with ``start`` in one text, ``other_start`` in the other, and ``length``.

        The n-th occurrence of an anchor in one text is matched with the n-th in the other. Adjacent or overlapping
        matches with the same relative offset are merged into one span, which may be shorter than the true span by
        less than ``k - s`` at each end.
        """
        return_type = "array<struct<start: long, other_start: long, length: long>>"
        return batched_udf(self.shared_spans_batch, return_type, _BATCH_BYTES)(
            fingerprint, other
        )

    def fingerprint_batch(self, texts: pa.Array) -> pa.StringArray:
        code_points, offsets = ragged.code_points(texts)
        lengths = np.diff(offsets)
        # Pad short texts to one k-mer, and the end of the batch, with a sentinel outside the Unicode range.
        padding = np.where(lengths > 0, np.maximum(self.k - lengths, 0), 0)
        code_points = np.insert(
            code_points,
            np.repeat([*offsets[1:], len(code_points)], [*padding, self.k]),
            0x110000,
        )
        offsets = ragged.lengths_to_offsets(lengths + padding)
        first_kmer_starts = offsets[:-1][lengths > 0]
        last_kmer_starts = offsets[1:][lengths > 0] - self.k

        smer_hashes = self.inner_hashes(code_points)
        min_hashes = _sliding_minimum(smer_hashes, self.k - self.s + 1)[:-1]
        is_anchor = (min_hashes == smer_hashes[: len(min_hashes)]) | (
            min_hashes == smer_hashes[self.k - self.s : -1]
        )
        is_anchor[first_kmer_starts] = is_anchor[last_kmer_starts] = True
        is_anchor[(last_kmer_starts[:, None] + np.arange(1, self.k)).ravel()] = False

        starts = np.flatnonzero(is_anchor)
        bounds = np.searchsorted(starts, offsets)
        hashes = np.zeros(len(starts), np.uint64)
        for shift in (*range(0, self.k - self.s, self.s), self.k - self.s):
            hashes = hashes * 0x9E3779B97F4A7C15 + smer_hashes[shift:].take(starts)
        anchors = np.empty(len(starts), _ANCHOR_DTYPE)
        anchors["hash"], anchors["step"] = ragged.splitmix64(hashes) >> 32, np.diff(
            starts, prepend=0
        )
        anchors["step"][bounds[:-1][lengths > 0]] = np.minimum(
            lengths[lengths > 0], self.k
        )
        packed = ragged.to_python_list(ragged.pack(anchors, bounds))
        return pa.array(
            [binascii.b2a_base64(value, newline=False) for value in packed], pa.binary()
        ).view(pa.string())

    def inner_hashes(self, code_points: np.ndarray) -> np.ndarray:
        """Hash the s-mer at each position. The hashes define the s-mer ordering."""
        count = len(code_points) - self.s + 1
        hashes = np.zeros(count, np.uint32)
        for shift in range(self.s):
            hashes += code_points[shift : shift + count]
            hashes *= 0x9E3779B1
            hashes ^= hashes >> 15
        return hashes

    def likeness_batch(
        self, fingerprints: pa.Array, others: pa.Array
    ) -> pa.DoubleArray:
        left = Anchors.parse(fingerprints)
        right = Anchors.parse(others)
        spans = self._match(left, right)
        starts = spans.start, spans.other_start
        shared_length = sum(
            _count_covered_positions(spans.row, start, spans.length, len(others))
            for start in starts
        )
        total_length = left.text_lengths + right.text_lengths
        return pa.array(
            np.where(total_length > 0, shared_length / np.maximum(total_length, 1), 1.0)
        )

    def shared_spans_batch(
        self, fingerprints: pa.Array, others: pa.Array
    ) -> pa.ListArray:
        spans = self._match(Anchors.parse(fingerprints), Anchors.parse(others))
        span_structs = pa.StructArray.from_arrays(
            list(map(pa.array, spans[1:])), SharedSpans._fields[1:]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(spans.row, np.arange(len(others) + 1)), span_structs
        )

    def _match(self, left: Anchors, right: Anchors) -> SharedSpans:
        (left_order, left_keys), (right_order, right_keys) = (
            left.sorted_by_hash(),
            right.sorted_by_hash(),
        )
        positions = np.searchsorted(right_keys, left_keys) + ragged.concat_ranges(
            0, np.diff(ragged.run_offsets(left_keys))
        )
        is_matched = np.append(right_keys, -1).take(positions, mode="clip") == left_keys
        left_to_right = np.full(len(left_keys), -1)
        left_to_right[left_order[is_matched]] = right_order[positions[is_matched]]

        left_indices = np.flatnonzero(left_to_right >= 0)
        row = left.row[left_indices]
        end = left.end[left_indices]
        other_end = right.end[left_to_right[left_indices]]
        run_offsets = ragged.run_offsets(
            row, end - other_end, np.cumsum(np.diff(end, prepend=0) > self.k)
        )
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        width = np.minimum(np.minimum(end[first], other_end[first]), self.k)
        return SharedSpans(
            row[first],
            end[first] - width,
            other_end[first] - width,
            end[last] - end[first] + width,
        )


class Anchors(NamedTuple):
    """Decoded anchors and their end positions for a batch of fingerprints. Null fingerprints are treated as empty."""

    row: np.ndarray
    hash: np.ndarray
    end: np.ndarray
    text_lengths: np.ndarray

    @classmethod
    def parse(cls, fingerprints: pa.Array) -> Anchors:
        packed = [
            binascii.a2b_base64(value or "")
            for value in ragged.to_python_list(fingerprints)
        ]
        bounds = ragged.lengths_to_offsets(
            [len(value) // _ANCHOR_DTYPE.itemsize for value in packed]
        )
        anchors = np.frombuffer(b"".join(packed), _ANCHOR_DTYPE)
        row = ragged.segment_ids(bounds)
        end_offsets = ragged.lengths_to_offsets(anchors["step"])
        return cls(
            row,
            anchors["hash"],
            end_offsets[1:] - end_offsets[bounds][row],
            np.diff(end_offsets[bounds]),
        )

    def sorted_by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        keys = self.row << 32 | self.hash
        order = np.argsort(keys, kind="stable")
        return order, keys[order]


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum by repeatedly doubling the window, up to ``window_size``."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _count_covered_positions(
    row: np.ndarray, start: np.ndarray, length: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the positions in each row that are covered by at least one span."""
    start_keys = row << 32 | start
    order = np.argsort(start_keys)
    running_max_end = np.maximum.accumulate(np.append(0, (start_keys + length)[order]))
    return np.bincount(
        row[order],
        running_max_end[1:] - np.maximum(start_keys[order], running_max_end[:-1]),
        num_rows,
    )
