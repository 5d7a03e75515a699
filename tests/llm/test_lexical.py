"""Tests that the pruned BM25 search exactly matches brute-force scoring of every query-document pair."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.llm import lexical, ragged
from modelyard.llm.corpus import TABLE_SCHEMAS
from modelyard.llm.norm_buckets import SparseVectors, TopKInnerProducts
from modelyard.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def terms_of(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased)


def brute_force_bm25(queries, docs, k, k1=200, b=50):
    doc_term_counts = [
        (doc_id, counts) for doc_id, text in docs if (counts := Counter(terms_of(text)))
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    for item_id, text in queries:
        query_terms[item_id].update(terms_of(text))
    for item_id, terms in query_terms.items():
        hits = []
        for doc_id, counts in doc_term_counts:
            length_norm = 100 - b + b * counts.total() * n_docs // total_terms
            impacts = {
                t: 10**9 * counts[t] // (1000 * counts[t] + k1 // 10 * length_norm)
                for t in terms & counts.keys()
            }
            hits.append(
                (
                    -sum(idf[t] * impact for t, impact in impacts.items()),
                    doc_id is not None,
                    doc_id,
                )
            )
        top_hits = sorted(hit for hit in hits if hit[0])[:k]
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(top_hits, start=1)
        )


def make_edge_case_tables():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.choice([3, 30, 300]), seed) for seed in range(300)),
        *[generate_text(20, 5)] * 150,
    ]
    rng.shuffle(texts)
    docs = list(
        enumerate([*texts, generate_text(2000, 1) * 250 + " Needle"], start=-100)
    )
    docs += [
        (None, generate_text(20, 5)),
        (None, generate_text(20, 5)),
        (-(2**63), generate_text(20, 5)),
        *docs[:40],
    ]
    queries = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "NEEDLE",
                "unheard0f",
                *(generate_text(4 * seed, seed) for seed in range(1, 12)),
            ]
        )
    )
    return [
        *queries,
        queries[-1],
        (20, "word two"),
        (None, generate_text(6, 77)),
        (None, "a"),
    ], docs


@given(
    st.lists(st.none() | st.text() | st.text("aZ09 _-/:@[`{\x7f\x80É\x00"), max_size=5)
)
def test_split_terms_matches_reference_regex(texts):
    terms, offsets = lexical.split_terms(pa.array(["x", *texts], pa.string())[1:])
    decoded_terms = [term.decode() for term in terms.to_pylist()]
    assert [
        decoded_terms[start:stop] for start, stop in zip(offsets, offsets[1:])
    ] == list(map(terms_of, texts))


def test_search_matches_brute_force(spark):
    queries, docs = make_edge_case_tables()
    queries_df = with_clashing_columns(
        create_small_dataframe(spark, queries, TABLE_SCHEMAS["benchmark"]).coalesce(2),
        "doc_id",
        "term",
    )
    result_df = lexical.search(
        queries_df,
        with_clashing_columns(
            create_documents_df(spark, docs), "item_id", "terms", "norm", "query"
        ),
    )
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_bm25(queries, docs, 50)
    )


def test_query_blocks_pilot_search_and_small_buckets_do_not_affect_results(
    spark, monkeypatch, as_if_large
):
    for name, value in {
        "QUERY_BLOCK_BYTES": 8000,
        "BUCKET_IMPACTS": 150,
        "PILOT_RATIO": 2,
    }.items():
        monkeypatch.setattr(lexical, name, value)
    queries, docs = make_edge_case_tables()
    queries_df = create_small_dataframe(
        spark, queries, TABLE_SCHEMAS["benchmark"]
    ).coalesce(2)
    docs_df = create_documents_df(spark, docs).repartition(4)
    result_df = lexical.search(queries_df, docs_df, 7, lexical.BM25Params(120, 75))
    assert Counter(map(tuple, result_df.collect())) == Counter(
        brute_force_bm25(queries, docs, 7, 120, 75)
    )


@pytest.mark.parametrize(
    ("items", "docs"),
    [([], ["a"]), (["a"], []), (["a"], [None, "!"]), (["a"], ["a"] * 600)],
)
def test_search_returns_no_hits_without_discriminative_terms(spark, items, docs):
    queries_df = create_small_dataframe(
        spark, enumerate(items), TABLE_SCHEMAS["benchmark"]
    )
    assert lexical.search(queries_df, create_documents_df(spark, docs)).collect() == []


def to_sparse_vectors(matrix):
    rows, coordinates = np.nonzero(matrix)
    return SparseVectors(
        coordinates,
        matrix[rows, coordinates],
        ragged.lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
    )


def bucketed_top_k(queries, vectors, k, bucket_size):
    top_k = TopKInnerProducts(
        to_sparse_vectors(queries),
        vectors.shape[1],
        k,
        np.tile([-1, len(vectors)], (len(queries), 1)),
    )
    indices_by_norm_desc = np.argsort(-np.linalg.norm(vectors, axis=1))
    for bucket in np.split(indices_by_norm_desc, len(vectors) // bucket_size):
        top_k.offer(to_sparse_vectors(vectors[bucket]), bucket[:, None])
    for hits, scores in zip(top_k.hits, queries @ vectors.T, strict=True):
        assert (
            hits.tolist()
            == sorted(
                [-score, index] for index, score in enumerate(scores.tolist()) if score
            )[:k]
        )
    return top_k


def test_norm_and_coordinate_bounds_prune_most_buckets_and_vectors():
    rng = np.random.default_rng(0)
    scales = rng.lognormal(6, 1.5, (4000, 1))
    vectors = (rng.random((4000, 40)) * (rng.random((4000, 40)) < 0.2) * scales).astype(
        np.int64
    )
    queries = rng.integers(1, 9000, (30, 40)) * (rng.random((30, 40)) < 0.2)
    top_k = bucketed_top_k(queries, vectors, 10, 100)
    first_bucket_pairs = len(queries) * 100
    assert top_k.buckets_opened < 0.25 * len(queries) * 40
    assert top_k.vectors_scored - first_bucket_pairs < 0.1 * (
        top_k.buckets_opened * 100 - first_bucket_pairs
    )


@pytest.mark.parametrize("seed", range(20))
def test_pruning_preserves_ties_when_bounds_are_tight(seed):
    rng = np.random.default_rng(seed)
    directions = rng.integers(0, 4, (6, 3)) + [1, 0, 0]
    vectors = directions[rng.integers(0, 6, 120)] * rng.choice(
        [333_331, 999_983], (120, 1)
    )
    bucketed_top_k(directions * 7919, vectors, 15, 4)
