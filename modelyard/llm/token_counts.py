"""Count tokens with a pretrained tokenizer file, matching the output of its library exactly."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from modelyard.llm import ragged
from modelyard.llm.characters import BLANK, LETTER, classify_bytes
from modelyard.llm.corpus import sanitize_text
from modelyard.llm.runtime import BATCH_BYTES, streaming_udf
from modelyard.llm.token_ids import TOKEN_ID_DTYPE, PieceCache

# Split modes, ordered from finest-grained to no splitting.
AT_WORDS, AT_SPACES, WITHOUT_SPACES, NOWHERE = range(4)

_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))
_TOKENIZER_BATCH_BYTES = 32 * 1024

# Covers every type of split point, adjacent to the inputs that tokenizers handle differently.
_PROBE_TEXT = (
    " One  two,three. It's 3.5 x 10!? <s> a </s> <|endoftext|> b<|endoftext|>, ▁ c▁ ▁d ΟΔΟΣ. é \u0301x e.\u0301 "
    "f\n\ng.\n h \n\ti\r\nj\u00a0 k \u00a0l 東京 は。 of the in the New York a:b;c$d%e&f*g#h...   "
)


def count_tokens(
    spark: SparkSession, text: Column | str, tokenizer_path: Path | str
) -> Column:
    """Count the tokens in each text, without added special tokens, truncation or padding.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file. Null is treated as empty.
    Long texts are counted in full, duplicate rows get the same count, and empty input yields empty output.
    The Python workers return only the counts, and no shuffle is required.
    """
    tokenizer = spark.sparkContext.broadcast(FileTokenizer(tokenizer_path))
    return streaming_udf(
        lambda texts: pa.array(tokenizer.value.lengths(texts)), "long"
    )(sanitize_text(text))


class FileTokenizer:
    """A broadcastable tokenizer, loaded from a file, that encodes Arrow batches on the executors.

    Texts are split at boundaries that no token can span, which keeps batch sizes even regardless of text length
    and lets repeated segments be encoded once. Safe boundaries depend on the tokenizer, so the finest split mode
    that preserves the token ids of a probe text is used. A text with no safe boundary is encoded in one piece.
    """

    def __init__(self, path: Path | str):
        self._kind = Path(path).suffix
        if self._kind not in (".model", ".json"):
            raise ValueError(
                f"Expected a .model or a .json tokenizer file, not {path}."
            )
        self._content = Path(path).read_bytes()
        self._cache = PieceCache()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        segments, text_offsets = _split_into_segments(texts, self.safe_cuts)
        byte_lengths = [np.diff(offsets) for _, offsets in self._batches(segments)]
        return (
            np.diff(
                ragged.lengths_to_offsets(np.concatenate([[], *byte_lengths]))[
                    text_offsets
                ]
            )
            // TOKEN_ID_DTYPE.itemsize
        )

    def ids(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        segments, text_offsets = _split_into_segments(texts, self.safe_cuts)
        batches = [ragged.unpack(segments[:0]), *self._batches(segments)]
        offsets = ragged.lengths_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in batches])
        )
        return ragged.to_python_list(
            ragged.pack(
                np.concatenate([data for data, _ in batches]), offsets[text_offsets]
            )
        )

    @cached_property
    def safe_cuts(self) -> int:
        """The finest split mode that leaves the token ids of the probe text unchanged."""
        modes = (AT_WORDS, AT_SPACES, WITHOUT_SPACES, NOWHERE)
        ids = [
            b"".join(
                self._encode(
                    ragged.to_python_list(
                        _split_into_segments(pa.array([_PROBE_TEXT]), mode)[0]
                    )
                )
            )
            for mode in modes
        ]
        return modes[ids.index(ids[-1])]

    def _batches(self, segments: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        encode = self._encode_words_together if len(self._word_ends) else self._encode
        for batch_slice in ragged.balanced_slices(
            ragged.unpack(segments)[1], BATCH_BYTES
        ):
            yield ragged.unpack(self._cache.ids_of(segments[batch_slice], encode))

    @cached_property
    def _word_ends(self) -> np.ndarray:
        """End-of-word token ids. Empty unless the vocabulary marks them and the split mode is ``AT_WORDS``."""
        model = (
            json.loads(self._content)["model"]
            if self._kind == ".json" and self.safe_cuts == AT_WORDS
            else {}
        )
        suffix = model.get("end_of_word_suffix")
        return np.array(
            (
                [
                    token_id
                    for token, token_id in model["vocab"].items()
                    if token.endswith(suffix)
                ]
                if suffix
                else []
            ),
            int,
        )

    def _encode_words_together(self, segments: list[bytes]) -> list[bytes]:
        """Like ``_encode``, but concatenate single words into one input, as per-input overhead is half the cost.

        The resulting ids are split at end-of-word tokens. If the tokenizer treats any word as several words,
        that batch falls back to encoding each word separately.
        """
        words = [
            segment
            for segment in segments
            if segment[:1] in b" \n" and segment[1:].decode().isalpha()
        ]
        ids_by_segment = {}
        for batch_slice in _tokenizer_batch_slices(words):
            ids = np.array(
                self._library([b"".join(batch := words[batch_slice]).decode()])[0],
                TOKEN_ID_DTYPE,
            )
            end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
            if len(end_offsets) == len(batch):
                ids_by_segment.update(
                    zip(
                        batch,
                        ragged.to_python_list(
                            ragged.pack(ids, np.append(0, end_offsets))
                        ),
                        strict=True,
                    )
                )
        remaining = [segment for segment in segments if segment not in ids_by_segment]
        ids_by_segment.update(zip(remaining, self._encode(remaining), strict=True))
        return list(map(ids_by_segment.get, segments))

    def _encode(self, segments: list[bytes]) -> list[bytes]:
        return [
            array("I", ids).tobytes()
            for batch_slice in _tokenizer_batch_slices(segments)
            for ids in self._library(list(map(bytes.decode, segments[batch_slice])))
        ]

    @cached_property
    def _library(self) -> Callable[[list[str]], list[list[int]]]:
        """The library's batch encoder, single-threaded because Spark allocates one core per task."""
        if self._kind == ".model":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self._content)
            return lambda texts: processor.encode(texts, num_threads=1)

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


def _tokenizer_batch_slices(segments: list[bytes]) -> Iterator[slice]:
    return ragged.balanced_slices(
        ragged.lengths_to_offsets(np.fromiter(map(len, segments), np.int64)),
        _TOKENIZER_BATCH_BYTES,
    )


def _split_into_segments(
    texts: pa.Array, mode: int
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split texts and return the flattened segments with each text's offsets into them.

    ``AT_SPACES`` splits before a space that follows a non-whitespace character. ``AT_WORDS`` also splits before
    a newline in that position, and between a letter and punctuation. ``WITHOUT_SPACES`` drops the space at each
    split, for tokenizers that prepend one to every input.
    """
    data, offsets = ragged.unpack(texts)
    if mode == NOWHERE or not len(data):
        return ragged.pack(data, offsets), np.arange(len(offsets))
    char_classes = classify_bytes(data)
    is_split = np.zeros(len(data) + 1, bool)
    is_separator = (
        (data == ord(" ")) | (data == ord("\n"))
        if mode == AT_WORDS
        else data == ord(" ")
    )
    is_split[1:-1] = is_separator[1:] & (char_classes[:-1] != BLANK)
    if mode == AT_WORDS:
        word_ends = (
            np.flatnonzero(
                (char_classes[:-1] == LETTER)
                & (char_classes[1:] != LETTER)
                & ~is_separator[1:]
            )
            + 1
        )
        # Outside Latin-1, normalising a letter can produce a combining mark that merges with the punctuation.
        is_latin_1 = (data[word_ends - 1] < 0x80) | (data[word_ends - 2] == 0xC3)
        is_split[word_ends] = _IS_PUNCTUATION[data[word_ends]] & is_latin_1
    is_split[offsets] = False
    if mode != WITHOUT_SPACES:
        is_split[offsets] = True
        boundaries = np.flatnonzero(is_split)
        return ragged.pack(data, boundaries), np.searchsorted(boundaries, offsets)

    # Don't split at a trailing space, since tokenizers add no prefix space to empty input, or after the
    # space marker (U+2581), since it merges with the spaces that follow it.
    is_split[offsets - 1] = False
    is_split[1:] &= data != "▁".encode()[-1]
    is_boundary = is_split | np.roll(is_split, 1)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segment_indices = np.flatnonzero(~is_split[boundaries[:-1]])
    return ragged.pack(data, boundaries).take(segment_indices), np.searchsorted(
        boundaries[segment_indices], offsets
    )
