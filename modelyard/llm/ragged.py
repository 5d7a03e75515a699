"""Vectorized operations on ragged arrays: variable-length sequences stored as one flat array with offsets.

Sequence ``i`` is ``flat[offsets[i]:offsets[i + 1]]``, the same layout that Arrow uses for strings and lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. Nulls are treated as empty."""
    binary = values.cast(pa.large_binary())
    binary = binary.fill_null(b"") if binary.null_count else binary
    _, offsets_buffer, data_buffer = binary.buffers()
    if not len(binary) or data_buffer is None:
        return np.empty(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap each sequence as one binary value, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * flat.itemsize),
        pa.py_buffer(flat.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of ``texts`` and each text's offset into them."""
    data, offsets = unpack(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return points, offsets - np.searchsorted(
        np.flatnonzero(is_continuation_byte(data)), offsets
    )


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements that are equal in all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def balanced_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences totalling up to ``limit`` elements. Longer sequences get their own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value that is stable across machines."""
    items = to_python_list(values.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def ngram_hashes(
    item_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``size`` item hashes. A shorter sequence has one n-gram, and an empty one none."""
    lengths = np.diff(offsets)
    ngram_counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    # Zero-pad each sequence so that n-grams don't cross sequence boundaries.
    starts = offsets[:-1] + size * np.arange(len(lengths))
    padded = np.zeros(len(item_hashes) + size * (len(lengths) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = item_hashes
    window_hashes = np.zeros(len(padded) - size, np.uint64)
    for shift in range(size):
        window_hashes = (
            window_hashes ^ (window_hashes >> 29)
        ) * 0x9E3779B97F4A7C15 + padded[shift : shift - size]
    return splitmix64(
        window_hashes[concat_ranges(starts, ngram_counts)]
    ), lengths_to_offsets(ngram_counts)
