"""Vectorized Unicode character classification and word tokenization."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm import ragged

LETTER, NUMBER, OTHER, BLANK = range(4)

# The code points with Unicode's White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_SPLIT_BYTES = 512 * 1024


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts: ``index`` points into ``distinct``, ``offsets`` delimit texts."""

    distinct: pa.LargeStringArray
    index: np.ndarray
    offsets: np.ndarray


@cache
def class_table() -> np.ndarray:
    """Build a lookup table from code point to character class: category L, category N, whitespace or other."""
    table = np.full(0x110000, OTHER, np.uint8)
    for code_points in np.array_split(
        np.r_[0:0xD800, 0xE000:0x110000].astype("<u4"), 17
    ):
        data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
        offsets = np.append(
            np.flatnonzero(~ragged.is_continuation_byte(data)), len(data)
        )
        characters = ragged.pack(data, offsets).view(pa.large_string())
        table[
            code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
        ] = LETTER
        table[
            code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
        ] = NUMBER
    table[list(WHITESPACE_CODE_POINTS)] = BLANK
    return table


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of UTF-8 text to the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(class_table()[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        str(data[non_ascii], "utf-8").encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = np.repeat(
        class_table()[code_points],
        2 + (code_points >= 0x800).astype(int) + (code_points >= 0x10000),
    )
    return classes


def split_words(texts: pa.Array, symbols: bool = False) -> TokenizedWords:
    """Split texts into lowercased runs of letters or digits, plus other non-whitespace runs if ``symbols`` is set."""
    word_chunks = [pa.array([], pa.large_binary()).dictionary_encode()]
    word_counts = [np.empty(0, np.int64)]
    for row_slice in ragged.balanced_slices(ragged.unpack(texts)[1], _SPLIT_BYTES):
        data, offsets = ragged.unpack(texts[row_slice])
        classes = classify_bytes(data)
        is_run_start = np.ones(len(data) + 1, bool)
        is_run_start[1:-1] = classes[1:] != classes[:-1]
        is_run_start[offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        word_indices = np.flatnonzero(
            classes[run_offsets[:-1]] < (BLANK if symbols else OTHER)
        )
        word_chunks.append(
            ragged.pack(data, run_offsets).take(word_indices).dictionary_encode()
        )
        word_counts.append(np.diff(np.searchsorted(run_offsets[word_indices], offsets)))
    encoded = pa.concat_arrays(word_chunks)
    distinct = pc.utf8_lower(encoded.dictionary.view(pa.large_string()))
    return TokenizedWords(
        distinct,
        encoded.indices.to_numpy(),
        ragged.lengths_to_offsets(np.concatenate(word_counts)),
    )
