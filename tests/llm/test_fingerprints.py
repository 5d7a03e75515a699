"""Tests that fingerprint anchors are closed syncmers and locate the passages shared by two texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.fingerprints import Anchors, Syncmers
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_records

SCHEME = Syncmers()


def compute_fingerprints(*texts, scheme=SCHEME):
    return scheme.fingerprint_batch(pa.array(texts, pa.string()))


def likeness(text, other):
    return SCHEME.likeness_batch(
        compute_fingerprints(text), compute_fingerprints(other)
    )[0].as_py()


def reference_anchor_ends(text, scheme):
    def is_closed_syncmer(kmer):
        smer_hashes = scheme.inner_hashes(np.array(list(map(ord, kmer)), np.uint32))
        return smer_hashes.min() in (smer_hashes[0], smer_hashes[-1])

    syncmer_ends = {
        end
        for end in range(scheme.k, len(text) + 1)
        if is_closed_syncmer(text[end - scheme.k : end])
    }
    return sorted(syncmer_ends | {min(scheme.k, len(text)), len(text)}) if text else []


@settings(deadline=None)
@given(st.lists(st.text("abc é🙂", max_size=50), max_size=4))
def test_anchors_depend_only_on_their_kmer(texts):
    scheme = Syncmers(k=8, s=3)
    anchors = Anchors.parse(compute_fingerprints(*texts, scheme=scheme))
    assert anchors.text_lengths.tolist() == list(map(len, texts))
    for row, text in enumerate(texts):
        ends = anchors.end[anchors.row == row]
        assert ends.tolist() == reference_anchor_ends(text, scheme)
        assert (np.diff(ends) <= scheme.k - scheme.s).all()
    kmers = [
        texts[row][:end][-scheme.k :]
        for row, end in zip(anchors.row, anchors.end, strict=True)
    ]
    assert (
        len(set(kmers))
        == len(set(anchors.hash))
        == len(set(zip(kmers, anchors.hash, strict=True)))
    )


@settings(deadline=None)
@given(st.text("ab", max_size=120), st.text("ab", max_size=120))
def test_similarity_is_symmetric_and_between_zero_and_one(text, other):
    assert likeness(text, text) == 1
    assert (
        0
        <= likeness(text + other, other + text * 2)
        == likeness(other + text * 2, text + other)
        <= 1
    )


@pytest.mark.parametrize("share", [0, 0.25, 0.5, 0.75])
def test_similarity_approximates_fraction_of_shared_text(share):
    text = generate_text(900, 1)[:4000]
    other = generate_text(900, 2)[:4000]
    shared_length = int(share * 4000)
    assert likeness(
        text, other[shared_length:] + text[:shared_length]
    ) == pytest.approx(share, abs=0.01)


def test_shared_spans_locate_moved_passages_in_both_texts():
    first = generate_text(60, 3)
    second = generate_text(80, 4)
    text = f"{generate_text(50, 5)}§{first}§{second}"
    other = f"{second}¶{generate_text(200, 6)}¶{first}¶é"
    spans = SCHEME.shared_spans_batch(
        compute_fingerprints("", text), compute_fingerprints("x", other)
    ).to_pylist()
    assert spans[0] == []
    for span, passage in zip(spans[1], (first, second), strict=True):
        matched_text = text[span["start"] :][: span["length"]]
        assert matched_text == other[span["other_start"] :][: span["length"]]
        assert matched_text in passage and len(matched_text) > len(passage) - 2 * (
            SCHEME.k - SCHEME.s
        )


def test_column_functions_handle_edge_case_duplicate_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(2000, 7) * 100]
    docs_df = with_clashing_columns(
        create_documents_df(spark, texts), "print"
    ).withColumn("print", SCHEME.fingerprint("text"))
    result_df = docs_df.select(
        "doc_id",
        "print",
        SCHEME.likeness("print", "print").alias("likeness"),
        SCHEME.shared_spans("print", "print").alias("spans"),
    )
    for row, text in zip(collect_records(result_df, "doc_id"), texts, strict=True):
        assert (
            row["print"] == compute_fingerprints(text)[0].as_py()
            and row["likeness"] == 1
        )
        assert row["spans"] == (
            [{"start": 0, "other_start": 0, "length": len(text)}] if text else []
        )


@settings(deadline=None)
@given(
    st.text("abc", max_size=80),
    st.text("abc", max_size=80),
    st.text("abc", max_size=80),
)
def test_similarity_equals_fraction_covered_by_matched_anchors(prefix, shared, suffix):
    scheme = Syncmers(6, 2)
    texts = (prefix + shared, shared + suffix)

    def index_anchors(text):
        spans_by_kmer = {}
        for end in reference_anchor_ends(text, scheme):
            start = max(end - scheme.k, 0)
            spans_by_kmer.setdefault(text[start:end], []).append(range(start, end))
        return spans_by_kmer

    def get_covered_positions(index, other_index):
        return {
            pos
            for kmer, spans in index.items()
            for span in spans[: len(other_index.get(kmer, []))]
            for pos in span
        }

    left, right = map(index_anchors, texts)
    expected = (
        (
            len(get_covered_positions(left, right))
            + len(get_covered_positions(right, left))
        )
        / sum(map(len, texts))
        if any(texts)
        else 1
    )
    actual = scheme.likeness_batch(
        *(compute_fingerprints(text, scheme=scheme) for text in texts)
    )
    assert actual[0].as_py() == pytest.approx(expected)
