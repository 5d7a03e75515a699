"""Tests for Hilbert curve nearest-neighbour search, compared against brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm import hilbert, neighbours
from modelyard.llm.corpus import TABLE_SCHEMAS
from modelyard.llm.hilbert import HilbertCurves, hilbert_keys
from modelyard.llm.neighbours import find_nearest_neighbours
from modelyard.sources.tables import create_small_dataframe
from tests.llm.samples import with_clashing_columns
from tests.support import collect_records


def table(spark, rows):
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["embeddings"])


def brute_force_neighbours(vectors, query_id, k):
    distances = (
        (float(np.linalg.norm(np.subtract(v, vectors[query_id]))), n)
        for n, v in vectors.items()
        if n != query_id
    )
    return [vec_id for _, vec_id in sorted(distances)[:k]]


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_curve_visits_each_cell_once_in_adjacent_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_principal_axis_bias_halves_required_window_on_noisy_data(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = 0.15 * rng.standard_normal((5000, 256))
    matrix[:, :4] += rng.standard_normal((5000, 4))
    matrix[1] *= 1e12
    true_neighbours = {
        n: np.argsort(np.linalg.norm(matrix - matrix[n], axis=1))[1:11]
        for n in range(0, 5000, 50)
    }

    def compute_required_window():
        positions = (
            HilbertCurves(matrix[:2048], curves=6, axes=12, seed=1)
            .keys(matrix)
            .argsort(axis=0)
            .argsort(axis=0)
        )
        gaps = [
            np.abs(positions[neighbour_ids] - positions[n]).min(axis=1)
            for n, neighbour_ids in true_neighbours.items()
        ]
        return np.quantile(gaps, 0.97)

    biased_window = compute_required_window()
    monkeypatch.setattr(
        hilbert,
        "_towards_main_axes",
        lambda directions, centred: np.linalg.qr(directions).Q,
    )
    assert 2 * biased_window < compute_required_window()


def test_equal_vectors_get_equal_keys():
    keys = HilbertCurves(np.ones((5, 8)), curves=3, axes=4, seed=1).keys(
        np.ones((2, 8))
    )
    assert keys.shape == (2, 3) and (keys[0] == keys[1]).all()


@pytest.mark.parametrize(("cluster_spread", "widest_window"), [(8, 150), (0, 3000)])
def test_recall_holds_for_out_of_sample_queries(
    spark, monkeypatch, cluster_spread, widest_window
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 200)
    rng = np.random.default_rng(1)
    centres = cluster_spread * rng.standard_normal((60, 24))
    matrix = centres[rng.integers(60, size=3000)] + rng.standard_normal((3000, 24))
    vectors = table(spark, enumerate(matrix.tolist()))
    queries = vectors.filter("vec_id % 20 = 0")
    results = collect_records(
        find_nearest_neighbours(queries, vectors, sample_queries=40), "query_id", "rank"
    )

    hits = 0
    for query_id, rows in itertools.groupby(results, lambda row: row["query_id"]):
        rows, distances = list(rows), np.linalg.norm(matrix - matrix[query_id], axis=1)
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, 11)) and len(
            {query_id, *ids}
        ) == 11
        assert [row["score"] for row in rows] == pytest.approx(
            sorted(distances[ids]), rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits >= 0.9 * 150 * 10
    assert results[0]["sample_recall"] >= 0.97 and results[0]["window"] <= widest_window


def test_handles_ties_duplicates_and_invalid_vectors(spark, as_if_large):
    valid_vectors = {n: [1.0, 1.0] for n in range(100, 160)} | {
        1: [1.0, 2.0],
        2: [2.0, 1.0],
        3: [1.0, 3.0],
        4: [1e9, 1e9],
    }
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (3, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(edge_cases, 10),
    ]
    vectors = with_clashing_columns(table(spark, rows), "point", "position", "curve")
    results = collect_records(
        find_nearest_neighbours(vectors, vectors, k=3), "query_id", "rank"
    )
    expected = [
        (query_id, vec_id)
        for query_id in sorted(valid_vectors)
        for vec_id in brute_force_neighbours(valid_vectors, query_id, 3)
    ]
    assert [(row["query_id"], row["vec_id"]) for row in results] == expected


def test_external_queries_return_all_candidates_when_fewer_than_k(spark):
    candidates = table(spark, [(1, [3.0, 5.0]), (2, [0.0, 2.0])])
    queries = table(spark, [(9, [0.0, 1.0])])
    result_df = find_nearest_neighbours(queries, candidates).select(
        "query_id", "rank", "vec_id", "score"
    )
    assert sorted(map(tuple, result_df.collect())) == [(9, 1, 2, 1.0), (9, 2, 1, 5.0)]
    assert (
        find_nearest_neighbours(queries, candidates.filter(F.lit(False))).count() == 0
    )


def test_distances_use_double_precision(spark):
    candidates = table(spark, [(1, [1 + 2.0**-40]), (2, [1 + 2.0**-41])])
    queries = table(spark, [(9, [1.0])])
    result_df = find_nearest_neighbours(queries, candidates, curves=2).select(
        "rank", "vec_id", "score"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 2, 2.0**-41),
        (2, 1, 2.0**-40),
    ]


def test_matches_only_vectors_of_same_dimension(spark):
    rows = [(1, [1.0]), (2, [3.0]), (3, [4.0]), (4, [0.0, 1.0]), (5, [3.0, 5.0])]
    result_df = find_nearest_neighbours(
        table(spark, rows), table(spark, rows), k=1, curves=1
    )["query_id", "vec_id", "score"]
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 2, 2),
        (2, 3, 1),
        (3, 2, 1),
        (4, 5, 5),
        (5, 4, 5),
    ]
