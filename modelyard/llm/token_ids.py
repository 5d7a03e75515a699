"""The storage format for token ids, and a cache of the ids of repeated text pieces.

A text's ids are packed into one binary value of little-endian unsigned 32-bit integers, the layout that trainers
memory-map. Built-in Spark functions can measure, slice, concatenate and hash these values.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.llm import ragged
from modelyard.llm.runtime import streaming_udf

TOKEN_ID_DTYPE = np.dtype("<u4")

CACHE_BYTES = 96 * 1024 * 1024

# Overhead charged per entry on top of its content. This also bounds the number of entries scanned per batch.
_BYTES_PER_ENTRY = 120
_CACHE_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})

# Each batch appends a chunk to the cache. Compact above this limit so that tiny batches don't slow down later lookups.
_MAX_CHUNKS = 256


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Give the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(directory, name)


def count_token_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return F.shiftright(F.octet_length(ids), 2).cast("long")


def unpack_token_ids(ids: Column | str) -> Column:
    """Unpack token ids into an integer array. Null yields an empty array."""

    def unpack_batch(values: pa.Array) -> pa.Array:
        data, offsets = ragged.unpack(values)
        return pa.ListArray.from_arrays(
            offsets // TOKEN_ID_DTYPE.itemsize, data.view("<i4")
        )

    return streaming_udf(unpack_batch, "array<int>")(ids)


class PieceCache:
    """Cache the token ids of text pieces, since a few frequent words make up most of any corpus.

    Entries are stored in an Arrow table, which takes a fraction of the memory of Python objects. The cache is
    cleared when its estimated size exceeds ``capacity`` bytes; frequent pieces are repopulated within one batch.
    """

    def __init__(self, capacity: int = CACHE_BYTES):
        self._capacity = capacity
        self._known = _CACHE_SCHEMA.empty_table()
        self._bytes = 0

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[list[bytes]], list[bytes]]
    ) -> pa.LargeBinaryArray:
        """Return the token ids of each piece. ``encode`` is called at most once, with the distinct cache misses."""
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.cast(pa.large_binary())
        # Build the hash table on the batch's pieces, the smaller side, and probe it with the cache entries.
        positions = pc.index_in(self._known["piece"], distinct_pieces)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(distinct_pieces)), hit_indices)
        missing_pieces = distinct_pieces.take(miss_indices)
        new_ids = pa.array(
            (
                encode(ragged.to_python_list(missing_pieces))
                if len(missing_pieces)
                else []
            ),
            pa.large_binary(),
        )
        self._remember(missing_pieces, new_ids)
        row_indices = np.empty(len(distinct_pieces), np.int32)
        row_indices[np.append(hit_indices, miss_indices)] = np.arange(
            len(distinct_pieces)
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            pa.array(row_indices).take(dict_encoded.indices)
        )

    def _remember(self, pieces: pa.LargeBinaryArray, ids: pa.LargeBinaryArray) -> None:
        self._known = pa.concat_tables(
            [self._known, pa.table([pieces, ids], schema=_CACHE_SCHEMA)]
        )
        self._bytes += (
            pieces.total_values_length
            + ids.total_values_length
            + _BYTES_PER_ENTRY * len(pieces)
        )
        if self._bytes > self._capacity:
            self._known, self._bytes = _CACHE_SCHEMA.empty_table(), 0
        elif self._known["piece"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
