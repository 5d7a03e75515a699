"""Hilbert curve sort keys for randomly projected and shifted vectors."""

from __future__ import annotations

import numpy as np

_KEY_BITS = 60
_MAX_BITS_PER_AXIS = 20

# Half-width of the grid, in standard deviations from the centre.
_GRID_EXTENT = 4


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of grid cells with shape (axis, cell), using Skilling's algorithm (2004)."""
    x = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in range(len(x)):
            is_bit_set = (x[axis] >> bit & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (x[0] ^ x[axis]) & low_mask)
            x[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            x[axis] ^= swap_mask
    x = np.bitwise_xor.accumulate(x, axis=0)
    reflection_mask = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        reflection_mask ^= (x[-1] >> bit & 1) * ((1 << bit) - 1)
    keys = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis_bits in x ^ reflection_mask:
            keys = keys << 1 | axis_bits >> bit & 1
    return keys


class HilbertCurves:
    """An ensemble of Hilbert curves, each giving a locality-preserving ordering of the vectors.

    Each curve has its own projection and shift, so neighbours split by a cell boundary on one curve usually share
    a cell on another. ``sample`` is only used to rotate, centre and scale the grids.
    """

    def __init__(self, sample: np.ndarray, curves: int, axes: int, seed: int):
        rng = np.random.default_rng(seed)
        axes = min(axes, sample.shape[1], _KEY_BITS)
        self._bits = min(_KEY_BITS // axes, _MAX_BITS_PER_AXIS)
        self._centre = np.median(sample, axis=0)
        directions = rng.standard_normal((curves, sample.shape[1], axes))
        self._projections = _towards_main_axes(directions, sample - self._centre)
        scale = np.quantile(
            np.abs((sample - self._centre) @ self._projections),
            0.68,
            axis=(1, 2),
            keepdims=True,
        )
        self._projections /= np.where(scale > 0, scale, 1)
        self._shifts = rng.uniform(-0.5, 0.5, (curves, 1, axes))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return Hilbert keys with shape (vector, curve). Vectors outside the grid are clipped to its boundary."""
        shifted = (vectors - self._centre) @ self._projections + self._shifts
        cells = np.clip(
            np.nan_to_num(shifted / _GRID_EXTENT + 1) * 2 ** (self._bits - 1),
            0,
            2**self._bits - 1,
        )
        return hilbert_keys(cells.T, self._bits)


def _towards_main_axes(directions: np.ndarray, centred: np.ndarray) -> np.ndarray:
    """Return orthonormal axes biased towards the principal components, so that few key bits encode noise.

    A single step of subspace iteration is enough and keeps the curves distinct. Vectors are normalized first so
    that outliers don't dominate.
    """
    max_abs = np.abs(centred).max(axis=1, keepdims=True)
    normalized = centred / np.where(max_abs > 0, max_abs, 1)
    return np.linalg.qr(normalized.T @ (normalized @ directions)).Q
