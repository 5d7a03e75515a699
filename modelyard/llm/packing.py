"""Pack tokenized documents into fixed-length training sequences using sum-of-squares bin packing.

Each task tokenizes and packs its own partition in a streaming pass, so there is no shuffle and a retried task
produces the same sequences.
"""

from __future__ import annotations

import itertools
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.llm.corpus import select_id_and_text
from modelyard.llm.runtime import prepare_text_workers, split_batches_by_bytes
from modelyard.llm.token_counts import FileTokenizer
from modelyard.llm.token_ids import TOKEN_ID_DTYPE

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)

# A task flushes its partially filled windows whenever their total capacity exceeds this many tokens.
_OPEN_TOKENS = 2**24
_TOKENS_PER_BATCH = 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: Path | str,
    end_id: int,
    window: int = 4096,
    max_padding: float = 0.002,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its binary ``ids`` and its position in a sequence.

    A document is its token ids followed by ``end_id``, ``doc_tokens`` in total; null or empty text gives only ``end_id``.
    A piece holds ``length`` tokens from ``start``, and is placed at ``offset`` in sequence ``sequence_id``.
    Duplicate rows and rows with a null id are packed like any other, and empty input gives an empty result.

    A document is split if it is longer than ``window``, or if padding would otherwise exceed the fraction
    ``max_padding`` of a task's tokens. A sequence whose length is a power of two counts as unpadded. A task splits
    its final tokens into such short sequences only if its whole padding budget can't pad them to a full window,
    which never happens once it has at least ``window / max_padding`` tokens.
    """
    if window < 1 or max_padding < 0:
        raise ValueError(
            "The window must be positive, and the share of padding can't be negative."
        )
    prepare_text_workers(docs.sparkSession)
    tokenizer = docs.sparkSession.sparkContext.broadcast(FileTokenizer(tokenizer_path))
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, group in itertools.groupby(
            split_batches_by_bytes(batches), lambda batch: batch["partition"][0].as_py()
        ):
            documents = (
                DocumentPiece(
                    doc_id, 0, len(ids) // TOKEN_ID_DTYPE.itemsize + 1, ids + end_bytes
                )
                for batch in group
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(),
                    tokenizer.value.ids(batch["text"]),
                    strict=True,
                )
            )
            sequences = enumerate(
                SequencePacker(window, max_padding).pack(documents), partition_id << 32
            )
            while chunk := list(
                itertools.islice(sequences, _TOKENS_PER_BATCH // window + 1)
            ):
                yield _to_record_batch(chunk)
                # Otherwise Arrow's allocator retains the freed pages between the cache's chunks.
                pa.default_memory_pool().release_unused()

    # Sort so that the result doesn't depend on the order in which a shuffle delivers a partition's rows.
    sorted_docs = (
        select_id_and_text(docs)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("partition", F.spark_partition_id())
    )
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, the pieces' start offsets as ``boundaries``, and the padded ``ids``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(window - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    boundaries = F.col("pieces.offset").alias("boundaries")
    return sequences.select(
        "sequence_id", "n_tokens", boundaries, F.concat(ids, padding).alias("ids")
    )


class DocumentPiece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, stop: int) -> DocumentPiece:
        return self._replace(
            start=self.start + start,
            ids=self.ids[
                start * TOKEN_ID_DTYPE.itemsize : stop * TOKEN_ID_DTYPE.itemsize
            ],
        )


class SequencePacker:
    """Online bin packing that greedily minimizes the sum of the squared counts of open windows per fill level.

    Spreading windows across fill levels keeps many gap sizes available, so more later documents fit one exactly.
    """

    def __init__(self, window: int, max_padding: float):
        self._window = window
        self._max_padding = max_padding
        self._padding_left = 0.0
        # Empty and full windows aren't counted, so the first and last entries stay zero.
        self.level_counts = np.zeros(window + 1, np.int32)
        self._open: dict[int, list[list[DocumentPiece]]] = defaultdict(list)

    def pack(self, documents: Iterable[DocumentPiece]) -> Iterator[list[DocumentPiece]]:
        """Pack the documents, yielding each sequence as soon as it is full."""
        for document in documents:
            self._padding_left += self._max_padding * document.length
            for start in range(0, document.length, self._window):
                if full_sequence := self.place(
                    document.part(start, start + self._window)
                ):
                    yield full_sequence
            if int(self.level_counts.sum()) * self._window > _OPEN_TOKENS:
                yield from self._close_all()
        yield from self._close_all()

    def place(self, piece: DocumentPiece) -> list[DocumentPiece] | None:
        """Add a piece to the lowest-cost window, and return that window if it is now full."""
        level = self._best_level(piece.length)
        pieces = self._open[level].pop() if level else []
        pieces.append(piece)
        self.level_counts[level] -= level > 0
        if level + piece.length == self._window:
            return pieces
        self.level_counts[level + piece.length] += 1
        self._open[level + piece.length].append(pieces)
        return None

    def _best_level(self, length: int) -> int:
        """Return the fill level at which adding ``length`` tokens costs least. Ties go to the highest level."""
        source_counts = self.level_counts[: self._window - length + 1]
        target_counts = self.level_counts[length:]
        cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, 2**30)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def _close_all(self) -> Iterator[list[DocumentPiece]]:
        """Flush all open windows: pad the fullest while the budget lasts, and fill the rest from the emptiest.

        Only as many windows are split up as are needed to fill the gaps, so the others keep their original packing.
        """
        # Emitting whole windows takes this much padding, plus any multiple of the window size. Rounding the budget down
        # to such a value first ensures that what remains after padding the fullest windows covers the last sequence.
        min_padding = (
            -sum(level * len(windows) for level, windows in self._open.items())
            % self._window
        )
        reserved_padding = max(int(self._padding_left) - min_padding, 0) % self._window
        self._padding_left -= reserved_padding
        unfilled: deque[tuple[int, list[DocumentPiece]]] = deque()
        for level in sorted(self._open, reverse=True):
            for pieces in self._open.pop(level):
                if level.bit_count() > 1 and self._may_pad(level):
                    yield pieces
                else:
                    unfilled.append((level, pieces))
        self.level_counts[:] = 0
        self._padding_left += reserved_padding
        pending_pieces: deque[DocumentPiece] = deque()
        pending_tokens = 0
        while unfilled or pending_tokens:
            if unfilled:
                level, pieces = unfilled.popleft()
                pending_pieces.extendleft(reversed(pieces))
                pending_tokens += level
            while unfilled and pending_tokens < self._window:
                level, pieces = unfilled.pop()
                pending_pieces.extend(pieces)
                pending_tokens += level
            length = min(pending_tokens, self._window)
            length = length if self._may_pad(length) else 1 << (length.bit_length() - 1)
            pending_tokens -= length
            yield _take_tokens(pending_pieces, length)

    def _may_pad(self, length: int) -> bool:
        """Return whether the padding budget covers a sequence of this length, and deduct its padding if so."""
        padding = 0 if length.bit_count() == 1 else self._window - length
        if padding > self._padding_left:
            return False
        self._padding_left -= padding
        return True


def _take_tokens(pieces: deque[DocumentPiece], length: int) -> list[DocumentPiece]:
    taken = []
    while length:
        piece = pieces.popleft()
        if piece.length > length:
            pieces.appendleft(piece.part(length, piece.length))
        taken.append(piece.part(0, length))
        length -= taken[-1].length
    return taken


def _to_record_batch(
    sequences: list[tuple[int, list[DocumentPiece]]],
) -> pa.RecordBatch:
    rows = [
        (
            piece.doc_id,
            piece.start,
            piece.length,
            piece.doc_tokens,
            sequence_id,
            end - piece.length,
            piece.ids,
        )
        for sequence_id, pieces in sequences
        for piece, end in zip(
            pieces, itertools.accumulate(piece.length for piece in pieces), strict=True
        )
    ]
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], _PIECE_SCHEMA
    )
