"""Byte-level BPE encoding and decoding, as column functions that need no shuffle."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import ragged
from modelyard.llm.corpus import sanitize_text
from modelyard.llm.pretokenize import piece_offsets
from modelyard.llm.runtime import streaming_udf
from modelyard.llm.token_ids import TOKEN_ID_DTYPE, PieceCache

_NO_RANK = 2**31 - 1

# Vectorized merging needs one iteration per merge, so longer pieces use a heap instead.
_MAX_VECTORIZED_PIECE_BYTES = 96

# A task that both encodes and decodes runs two Python workers, so keep memory per worker low. Cache misses are cheap.
_CACHE_BYTES = 24 * 1024 * 1024
_BATCH_BYTES = 1024 * 1024


class BytePairCodec:
    """Encodes text and decodes token ids using a BPE rank table, which must contain all 256 single bytes.

    The table is broadcast, since its size depends only on the vocabulary and not on the corpus.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode text as a struct of packed token ``ids`` and the byte ``offsets`` at which the tokens start.

        Null and empty texts have no tokens. Special tokens are encoded as ordinary text, and long texts are not
        truncated. Rows are encoded independently, so duplicates get the same result and empty input gives no rows.
        """
        vocabulary = self._vocabulary
        schema = "ids binary, offsets array<int>"
        return streaming_udf(
            lambda texts: vocabulary.value.encode(texts), schema, _BATCH_BYTES
        )(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. Returns null if the input is null or has a truncated or unknown id."""
        vocabulary = self._vocabulary
        return streaming_udf(
            lambda values: vocabulary.value.decode(values), "binary", _BATCH_BYTES
        )(ids)


def decode_span(
    text: Column | str, offsets: Column | str, start: Column | int, stop: Column | int
) -> Column:
    """Return the bytes of tokens ``start`` to ``stop - 1`` by slicing the source text, without the vocabulary."""
    data = sanitize_text(text).cast("binary")
    start_byte, end_byte = (
        F.coalesce(F.get(offsets, index), F.length(data)) for index in (start, stop)
    )
    return F.substr(data, start_byte + 1, end_byte - start_byte)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Vocabulary:
    """Executor-side BPE encoder and decoder for Arrow batches. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = {rank: token for token, rank in ranks.items()}
        # Unknown ids map to empty bytes. Out-of-range ids are clipped to the extra last entry.
        self._tokens = pa.array(
            [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        self._token_lengths = np.diff(ragged.unpack(self._tokens)[1])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK])
        self._cache = PieceCache(_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, text_offsets = ragged.unpack(texts)
        split_offsets = piece_offsets(texts)
        packed, piece_bounds = ragged.unpack(
            self._cache.ids_of(ragged.pack(data, split_offsets), self._merge)
        )
        ids = packed.view(TOKEN_ID_DTYPE)
        bounds = (
            piece_bounds[np.searchsorted(split_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        starts = ragged.lengths_to_offsets(self._token_lengths.take(ids))[
            :-1
        ] - np.repeat(text_offsets[:-1], np.diff(bounds))
        offsets = pa.ListArray.from_arrays(bounds, starts.astype(np.int32))
        return pa.StructArray.from_arrays(
            [ragged.pack(ids, bounds).cast(pa.binary()), offsets], ["ids", "offsets"]
        )

    def decode(self, values: pa.Array) -> pa.BinaryArray:
        data, offsets = ragged.unpack(values)
        counts, remainders = np.divmod(np.diff(offsets), TOKEN_ID_DTYPE.itemsize)
        if remainders.any():
            data = data[
                ragged.concat_ranges(offsets[:-1], counts * TOKEN_ID_DTYPE.itemsize)
            ]
        ids = np.minimum(data.view(TOKEN_ID_DTYPE), len(self._tokens) - 1)
        bounds = ragged.lengths_to_offsets(counts)
        decoded, token_offsets = ragged.unpack(self._tokens.take(ids))
        is_invalid = (remainders > 0) | values.is_null().to_numpy(zero_copy_only=False)
        is_invalid[
            np.searchsorted(
                bounds, np.flatnonzero(np.diff(token_offsets) == 0), "right"
            )
            - 1
        ] = True
        row_indices = pa.array(np.arange(len(values)), mask=is_invalid)
        return (
            ragged.pack(decoded, token_offsets[bounds])
            .take(row_indices)
            .cast(pa.binary())
        )

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's packed token ids: its rank if it is in the vocabulary, else the result of BPE merging."""
        short_pieces = [
            piece
            for piece in pieces
            if len(piece) <= _MAX_VECTORIZED_PIECE_BYTES and piece not in self._ranks
        ]
        merged = dict(
            zip(
                short_pieces,
                ragged.to_python_list(self._merge_in_lockstep(short_pieces)),
                strict=True,
            )
        )
        return [
            merged.get(piece)
            or np.array(self._merge_one(piece), TOKEN_ID_DTYPE).tobytes()
            for piece in pieces
        ]

    def _merge_in_lockstep(self, pieces: list[bytes]) -> pa.LargeBinaryArray:
        """Run vectorized BPE on all pieces. Each iteration merges the leftmost lowest-rank pair in every piece."""
        data, offsets = ragged.unpack(pa.array(pieces, pa.large_binary()))
        ids = self._byte_ids[data]
        positions = np.arange(len(data))
        lengths = np.diff(offsets)
        final_ids = np.full(len(data), -1)
        while len(ids):
            bounds = ragged.lengths_to_offsets(lengths)
            ranks = self._pair_ranks[
                self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            ranks[bounds[1:] - 1] = _NO_RANK
            best_indices = (
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), bounds[:-1])
                & 0xFFFFFFFF
            )
            can_merge = ranks[best_indices] != _NO_RANK
            is_active = np.repeat(can_merge, lengths)
            final_ids[positions[~is_active]] = ids[~is_active]
            ids[best_indices] = ranks[best_indices]
            is_active[best_indices[can_merge] + 1] = False
            ids = ids[is_active]
            positions = positions[is_active]
            lengths = lengths[can_merge] - 1
        starts = np.flatnonzero(final_ids >= 0)
        return ragged.pack(
            final_ids[starts].astype(TOKEN_ID_DTYPE), np.searchsorted(starts, offsets)
        )

    def _merge_one(self, piece: bytes) -> list[int]:
        """Run BPE on one piece in O(n log n). Tokens are indexed by start offset; stale heap entries are skipped."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        size = len(piece)
        token_ends: list[int | None] = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            if left >= 0 and (right := token_ends[left]) < size:
                if (
                    rank := self._ranks.get(piece[left : token_ends[right]])
                ) is not None:
                    heapq.heappush(heap, (rank, left, right, token_ends[right]))

        for position in range(size):
            push_candidate(position)
        while heap:
            _, left, right, end = heapq.heappop(heap)
            if token_ends[left] == right and token_ends[right] == end:
                token_ends[left], token_ends[right], prev_starts[end] = end, None, left
                push_candidate(prev_starts[left])
                push_candidate(left)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(token_ends[:size])
            if end
        ]
