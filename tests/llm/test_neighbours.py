"""Tests for approximate nearest-neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from sandtable.llm import neighbours
from sandtable.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tests.llm.corpora import corpus, with_clashing_columns
from tests.support.compare import assert_rows_equal, to_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_recall_scores_and_ranking_with_skewed_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.1, 9, (3000, 1))
    matrix[::6] = matrix[0]
    matrix[3::6] = matrix[3] + rng.normal(size=(500, 24)) / 100
    vectors_df = corpus(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)

    result_df = neighbours.search(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), bucket_rows=24, sample=100
    )

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    matches = defaultdict(list)
    for query_id, rank, neighbour_id, score, _ in sorted(to_tuples(result_df)):
        assert rank == len(matches[query_id]) + 1 and score == pytest.approx(
            cosines[query_id, neighbour_id], abs=1e-12
        )
        matches[query_id].append((-score, neighbour_id))
    assert len(matches) == 600 and all(
        len(top_k) == 5 and top_k == sorted(top_k) for top_k in matches.values()
    )
    assert [neighbour_id for _, neighbour_id in matches[30]] == [0, 6, 12, 18, 24]
    top_k_cutoffs = np.sort(cosines, axis=1)[:, -5] - 1e-12
    assert (
        np.mean(
            [
                -score >= top_k_cutoffs[query_id]
                for query_id in matches
                for score, _ in matches[query_id]
            ]
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    edge_case_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [3.0, -4.0]),
    ] * 2
    rows += [*enumerate(edge_case_vectors, start=10), (None, [1.0, 0.0])]
    vectors_df = with_clashing_columns(corpus(spark, rows, VECTOR_SCHEMA))
    result_df = neighbours.search(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10"), recall=0.1
    )
    assert_rows_equal(
        result_df.select("query_id", "vec_id", "score"),
        [(1, 2, -0.6), (1, 3, -0.6), (1, 0, -1.0)],
    )


def test_mixed_dimension_vectors_match_within_same_dimension(spark):
    rows = [(n, [1.0, float(n)]) for n in range(3)] + [
        (50, [3.0, 0.0, 4.0]),
        (51, [0.0, 0.0, 1.0]),
    ]
    vectors_df = corpus(spark, rows, VECTOR_SCHEMA)
    result_df = neighbours.search(vectors_df, vectors_df.filter("vec_id % 50 = 0"))
    assert_rows_equal(
        result_df.select("query_id", "rank", "vec_id"),
        [(0, 1, 1), (0, 2, 2), (50, 1, 51)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    vectors_df = corpus(spark, rows, VECTOR_SCHEMA)
    assert (
        to_tuples(
            neighbours.search(vectors_df, vectors_df).select(
                "query_id", "rank", "vec_id"
            )
        )
        == []
    )


def test_hadamard_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(8)] for row in range(8)
    ]
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.array(signs) / np.sqrt(8))


def test_multiprobe_starts_at_primary_bucket_and_covers_all_buckets():
    vectors = np.random.default_rng(2).normal(size=(20, 6))
    hasher = CrossPolytopeHash(2, 7)
    probed_buckets = hasher.buckets(vectors, 1000)
    assert (probed_buckets[:, :, :1] == hasher.buckets(vectors)).all()
    assert (probed_buckets[:, :, :9] == hasher.buckets(vectors, 9)).all()
    assert (np.sort(probed_buckets.reshape(20, -1)) == np.arange(256)).all()
