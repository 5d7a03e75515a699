"""Tests that PieceCache returns the same token IDs as the encoder with low memory overhead."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from modelyard.llm.token_ids import CACHE_BYTES, PieceCache


def backwards(pieces):
    return [piece[:0:-1] for piece in pieces]


def test_memory_overhead_per_entry_is_small():
    batches = [
        pa.array([b"%08d" % n for n in range(start, 100_000, 10)], pa.large_binary())
        for start in range(10)
    ]
    PieceCache().ids_of(batches[0], backwards)
    cache = PieceCache()
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for pieces in batches:
            cache.ids_of(pieces, backwards)
        used_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert used_bytes < 50 * 100_000
    for pieces in batches:
        ids = cache.ids_of(
            pieces, lambda _: pytest.fail("A known piece was encoded again.")
        )
        assert ids.to_pylist() == backwards(pieces.to_pylist())


@pytest.mark.parametrize("capacity", [0, 5000, CACHE_BYTES])
def test_cached_ids_match_encoder_across_many_small_batches(capacity):
    rng = random.Random(0)
    cache = PieceCache(capacity)
    for _ in range(600):
        pieces = [
            bytes(rng.choices(b"\0ab\xff", k=rng.randrange(6)))
            for _ in range(rng.randrange(12))
        ]
        assert cache.ids_of(
            pa.array(pieces, pa.large_binary()), backwards
        ).to_pylist() == backwards(pieces)
