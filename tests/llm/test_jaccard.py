"""Tests that the Jaccard similarity join finds the same pairs and connected components as a brute-force comparison."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import jaccard
from modelyard.llm.components import connected_components
from modelyard.llm.prefix_tree import OrderedSet, PrefixTree
from modelyard.llm.shingles import shingle_hashes
from modelyard.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_records


def shingles(text, size=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_similar_pairs(sets, threshold_percent):
    overlaps = (
        (a, b, len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
    )
    return {
        (a, b, n)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_percent * (len(sets[a]) + len(sets[b]) - n)
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_near_duplicate_texts():
    """Generate edit chains near the similarity threshold, truncations, exact duplicates and texts sharing a passage."""
    rng = random.Random(5)
    shared_passage = generate_words(40, seed=99)
    texts = list(EDGE_CASE_TEXTS)
    for cluster in range(12):
        variants = [generate_words(rng.choice([7, 30, 90, 200]), seed=cluster + 1)]
        for _ in range(60 if cluster < 2 else 12):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(["x", "Y", "y"])
            variants.append(words[: len(words) - rng.choice([0, 0, len(words) // 6])])
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    texts += [
        " ".join(shared_passage + generate_words(rng.randint(1, 14), seed=200 + n))
        for n in range(60)
    ]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.text("aAb \n\x0b\x1c É", max_size=25), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_shingle_hashes_preserve_overlap(texts, size):
    hashes, row_indices = shingle_hashes(pa.array(["skipped", *texts])[1:], size)
    for a, b in itertools.combinations_with_replacement(range(len(texts)), 2):
        overlap = np.isin(hashes[row_indices == a], hashes[row_indices == b]).sum()
        assert overlap == len(shingles(texts[a], size) & shingles(texts[b], size))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 3)),
        max_size=12,
    ),
    st.integers(30, 100),
)
def test_prefix_tree_matches_brute_force(set_specs, threshold_percent):
    weights = np.array([1, 1, 2, 1, 5, 1, 3, 9])
    expanded_sets = {
        label: {(rank, n) for rank in ranks for n in range(weights[rank])}
        | {(-1 - label, n) for n in range(num_unique)}
        for label, (ranks, num_unique) in enumerate(set_specs)
    }
    sets = [
        OrderedSet(n, len(expanded_sets[n]), np.array(sorted(ranks)))
        for n, (ranks, _) in enumerate(set_specs)
    ]
    tree = PrefixTree(sets, weights, threshold_percent)
    expected_pairs = brute_force_similar_pairs(expanded_sets, threshold_percent)
    actual_pairs = {
        (probe.label, other.label, overlap)
        for probe in sets
        for other, overlap in tree.similar_to(probe)
    }
    assert {pair for pair in actual_pairs if pair[0] < pair[1]} == expected_pairs
    for probe in sets:
        tree.connect(probe)
    assert {label: label for label in expanded_sets} | dict(
        tree.connections()
    ) == reference_connected_components(expanded_sets, expected_pairs)


def test_prefix_tree_prunes_non_matching_and_already_connected_subtrees():
    near_duplicates = [
        OrderedSet(n, 299, np.delete(np.arange(300), 100 + n)) for n in range(200)
    ]
    tree = PrefixTree(near_duplicates, np.ones(300, int), 80)
    assert (
        tree.similar_to(OrderedSet(-1, 300, np.arange(90, 300))) == []
        and tree.visited_nodes == 1
    )
    for probe in near_duplicates:
        tree.connect(probe)
    assert len(tree.connections()) == 199 and tree.visited_nodes <= 2 * len(
        near_duplicates
    )


@pytest.mark.parametrize(
    ("size", "percent", "small_trees"), [(5, 80, False), (5, 80, True), (2, 55, True)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, size, percent, small_trees
):
    if small_trees:
        monkeypatch.setattr(jaccard, "ELEMENTS_PER_TREE", 1500)
        monkeypatch.setattr(jaccard, "LARGE_COMPONENT", 4)
        monkeypatch.setattr("modelyard.llm.shingles.BATCH_BYTES", 5000)
    texts = generate_near_duplicate_texts()
    sets = {doc_id: shingles(text, size) for doc_id, text in enumerate(texts)}
    labels = reference_connected_components(
        sets, brute_force_similar_pairs(sets, percent)
    )
    actual = collect_records(
        jaccard.find_near_duplicate_groups(
            create_documents_df(spark, texts), size, percent
        ),
        "doc_id",
    )
    assert [tuple(row.values()) for row in actual] == [
        (n, len(sets[n]), labels[n]) for n in sets
    ]


def test_similar_pairs_match_brute_force_on_distinct_sets(spark, as_if_large):
    texts = generate_near_duplicate_texts()
    sets = list(map(shingles, texts))
    pairs_df, members_df = jaccard.find_similar_pairs(create_documents_df(spark, texts))
    representatives = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert [
        row["representative"] for row in collect_records(members_df, "doc_id")
    ] == representatives
    expected = brute_force_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in representatives}, 80
    )
    assert sorted(tuple(row.values()) for row in collect_records(pairs_df)) == sorted(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    nine_words = generate_words(9, seed=1)
    long_text = generate_text(400_000, 2)
    expected_rows = [
        (1, " ".join(nine_words)),
        (3, " ".join(nine_words[3:])),
        (4, None),
        (5, None),
        (6, ""),
        (7, long_text),
        (9, "two texts"),
    ]
    expected_rows += [(-(2**63), "short text"), (None, "short text"), (None, None)]
    # Document 2 shares four of document 1's five shingles, which is exactly at the threshold.
    duplicate_rows = [
        (2, " ".join(nine_words[:8])),
        expected_rows[0],
        (8, "new " + long_text),
        (9, "under one id"),
        (2**63 - 1, "SHORT\ntext"),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, duplicate_rows + expected_rows),
        "component_id",
        "stays",
    )
    result_df = jaccard.drop_near_duplicates(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_records(result_df)
    ) == Counter(expected_rows)


def test_connected_components_merge_chains_and_hubs_across_tasks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(150), 150)
    edges = [
        *itertools.pairwise(chain),
        *((400, leaf) for leaf in range(300, 500)),
        (600, 600),
        (601, 602),
        (602, 601),
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        create_small_dataframe(spark, [*edges, (None, 1)], "a long, b long"),
        links_per_task=100,
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
