"""Test top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from flatmart.llm import search
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            n: sum(map(math.prod, zip(vectors[query_id], vectors[n]))) for n in vectors
        }
        scores = {
            n: max(min(score, 2**63 - 1), 1 - 2**63) for n, score in scores.items()
        }
        top_ids = sorted(set(scores) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return rows


@pytest.mark.parametrize(("width", "largest"), [(2, 4), (24, 1000)])
def test_top_k_is_exact_with_ties_duplicates_and_multiple_blocks(spark, width, largest):
    rng = np.random.default_rng(width)
    matrix = rng.integers(-largest, largest, (900, width)) * rng.integers(
        1, 4, (900, 1)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    corpus = with_conflicting_columns(
        make_df(spark, vectors.items(), VECTORS_SCHEMA), "score", "distances", "column"
    )
    actual = search.top_k(
        corpus.filter("vec_id % 4 = 0"), corpus, 5, pivots=6, block_rows=200
    )
    assert_same_rows(actual, brute_force_top_k(vectors, range(0, 900, 4), 5))


def test_upper_bounds_hold_and_prune_most_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.integers(-1000, 1000, (20, 16)), (100, 1))
    vectors += rng.integers(-20, 20, vectors.shape)
    pivot_distances = np.linalg.norm(vectors[:, None] - vectors[:20], axis=2)
    bounds = search.compute_upper_bounds(
        vectors[50:60], pivot_distances[50:60], vectors, pivot_distances
    )
    exact_scores = vectors[50:60] @ vectors.T
    assert (bounds >= exact_scores).all()

    scored_batches, original_einsum = [], np.einsum

    def einsum_spy(*operands):
        scored_batches.append(original_einsum(*operands))
        return scored_batches[-1]

    monkeypatch.setattr(np, "einsum", einsum_spy)
    actual = search.score_with_pruning(vectors[50:60], vectors, bounds, 10)
    assert (np.sort(actual)[:, -10:] == np.sort(exact_scores)[:, -10:]).all()
    assert 0 < sum(batch.size for batch in scored_batches) < exact_scores.size / 10


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [1, 2],
        2: [],
        3: [5],
        4: [0, 1, 9],
        5: [2**40, 1],
        6: [2**40],
        7: [-(2**40)],
    }
    ignored_rows = [(1, [1, 2]), (1, [9, 9]), (None, [1, 1]), (8, None), (9, [1, None])]
    corpus = make_df(spark, [*valid_vectors.items(), *ignored_rows], VECTORS_SCHEMA)
    assert_same_rows(
        search.top_k(corpus, corpus),
        brute_force_top_k(valid_vectors, valid_vectors, 10),
    )
    assert search.top_k(corpus, corpus.limit(0)).isEmpty()
    assert search.top_k(corpus.limit(0), corpus).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [None], [math.nan], [1.0, -math.inf]]
    actual = make_df(spark, zip(vectors), "x array<float>").select(
        search.quantize("x", 1024)
    )
    assert [row[0] for row in actual.collect()] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]
