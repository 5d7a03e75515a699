"""Tests that sum-of-squares sequence packing places every token exactly once with little padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm import packing
from modelyard.llm.packing import (
    SequencePacker,
    DocumentPiece,
    assemble_sequences,
    pack_documents,
)
from modelyard.llm.token_counts import FileTokenizer
from modelyard.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from modelyard.session import checkpoint
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_records

TOKENIZER = "word_bpe_49k.json"


def make_sequential_pieces(lengths):
    return [
        DocumentPiece(n, 0, length, np.arange(length, dtype=TOKEN_ID_DTYPE).tobytes())
        for n, length in enumerate(lengths)
    ]


def count_padding_tokens(sequences, window):
    lengths = [sum(piece.length for piece in pieces) for pieces in sequences]
    assert all(0 < length <= window for length in lengths)
    return sum(window - length for length in lengths if length.bit_count() > 1)


@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimises_sum_of_squares(lengths):
    def sum_of_squares(levels):
        return sum(
            count**2 for level, count in Counter(levels).items() if 0 < level < 12
        )

    packer = SequencePacker(12, 0)
    for piece in make_sequential_pieces(lengths):
        levels = [0, *np.repeat(np.arange(13), packer.level_counts).tolist()]
        candidate_bins = [
            i for i, level in enumerate(levels) if level + piece.length <= 12
        ]
        min_cost = min(
            sum_of_squares([*levels[:i], levels[i] + piece.length, *levels[i + 1 :]])
            for i in candidate_bins
        )
        packer.place(piece)
        assert np.square(packer.level_counts).sum() == min_cost


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 150), max_size=40),
    st.sampled_from([1, 48, 64]),
    st.sampled_from([0, 0.02, 1]),
)
def test_every_token_is_packed_once_within_padding_budget(lengths, window, max_padding):
    documents = make_sequential_pieces(lengths)
    sequences = list(SequencePacker(window, max_padding).pack(documents))
    reassembled = defaultdict(bytes)
    for piece in sorted(piece for pieces in sequences for piece in pieces):
        assert piece.length and piece.start * TOKEN_ID_DTYPE.itemsize == len(
            reassembled[piece.doc_id]
        )
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == {document.doc_id: document.ids for document in documents}
    assert count_padding_tokens(sequences, window) <= max_padding * sum(lengths) + 1e-9


def test_sum_of_squares_rule_keeps_padding_low_without_splitting():
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(4, 1)) + 1, 512) for _ in range(5000)]
    sequences = list(SequencePacker(512, 1).pack(make_sequential_pieces(lengths)))
    assert sum(map(len, sequences)) == len(lengths)
    assert count_padding_tokens(sequences, 512) < 0.02 * sum(lengths)


def test_flush_keeps_open_windows_and_splits_only_to_fill_gaps():
    sequences = SequencePacker(100, 0).pack(make_sequential_pieces([90, 85, 70, 55]))
    placements = [
        [(piece.doc_id, piece.length) for piece in pieces] for pieces in sequences
    ]
    assert placements == [[(0, 90), (3, 10)], [(1, 85), (3, 15)], [(2, 70), (3, 30)]]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 150), max_size=60),
    st.sampled_from([48, 64]),
    st.integers(0, 200),
)
def test_no_fragments_when_padding_budget_covers_last_window(
    lengths, window, extra_padding
):
    max_padding = (-sum(lengths) % window + extra_padding + 0.5) / max(sum(lengths), 1)
    sequences = SequencePacker(window, max_padding).pack(
        make_sequential_pieces(lengths)
    )
    sizes = [sum(piece.length for piece in pieces) for pieces in sequences]
    assert not [size for size in sizes[:-1] if size < window and size.bit_count() == 1]


def test_open_windows_stay_bounded_when_no_two_documents_fit_together(monkeypatch):
    monkeypatch.setattr(packing, "_OPEN_TOKENS", 64 * 10)
    packer = SequencePacker(64, 0)
    open_window_counts = []

    def stream_documents():
        for document in make_sequential_pieces([40] * 200):
            open_window_counts.append(packer.level_counts.sum())
            yield document

    assert count_padding_tokens(list(packer.pack(stream_documents())), 64) == 0
    assert max(open_window_counts) == 10


@pytest.mark.parametrize("word", ["plain", "ΟΔΟΣ", "東京", "İstanbul", "\u0958a"])
def test_batch_encoding_preserves_token_ids_per_word(word):
    """Normalisation splits each of the last two words into three parts."""
    texts = [
        f"{generate_text(50, 1)} {word} {generate_text(50, 2)}\n{word}",
        f" {word}",
        generate_text(50, 2),
        "",
    ]
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    actual = [
        np.frombuffer(ids, TOKEN_ID_DTYPE)
        for ids in FileTokenizer(resolve_tokenizer_path(TOKENIZER)).ids(pa.array(texts))
    ]
    assert [ids.tolist() for ids in actual] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_documents_round_trip_through_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3000, 0),
        *(generate_text(length, length) for length in range(5, 90)),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, texts), "ids", "partition", "length", "offset"
    )
    pieces = checkpoint(
        pack_documents(
            docs,
            resolve_tokenizer_path(TOKENIZER),
            end_id=2,
            window=256,
            max_padding=0.02,
        )
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(pieces, pad_id=7, window=256))
    }

    reassembled = defaultdict(list)
    boundaries = defaultdict(list)
    for piece in collect_records(pieces, "doc_id", "start"):
        assert piece["start"] == len(reassembled[piece["doc_id"], piece["doc_tokens"]])
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], TOKEN_ID_DTYPE)
        reassembled[piece["doc_id"], piece["doc_tokens"]] += ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
        boundaries[piece["sequence_id"]].append(piece["offset"])
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert reassembled == {
        (doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)
    }
    for sequence_id, row in sequences.items():
        pad_length = 0 if row["n_tokens"].bit_count() == 1 else 256 - row["n_tokens"]
        assert (
            np.frombuffer(row["ids"], TOKEN_ID_DTYPE)[row["n_tokens"] :].tolist()
            == [7] * pad_length
        )
        assert row["boundaries"] == sorted(boundaries[sequence_id])


def test_packing_is_order_independent_with_duplicates_and_null_ids(spark):
    rows = [(1, "the cat"), (1, "the cat"), (None, "a dog"), (None, None), (0, "a")]

    def pack_rows(input_rows):
        docs = create_documents_df(spark, input_rows).coalesce(1)
        return collect_records(
            pack_documents(docs, resolve_tokenizer_path(TOKENIZER), 2, window=4),
            "sequence_id",
            "offset",
        )

    pieces = pack_rows(rows)
    assert pieces == pack_rows(rows[::-1])
    assert Counter(
        piece["doc_id"] for piece in pieces for _ in range(piece["length"])
    ) == {1: 6, None: 4, 0: 2}
