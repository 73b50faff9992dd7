"""Test heap-accelerated k-means against Lloyd's algorithm in integer arithmetic."""

import math
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from sandtable.llm import clustering
from sandtable.llm.gap_heaps import Block, Centroids
from tests.llm.corpora import corpus, with_clashing_columns
from tests.support.compare import assert_rows_equal, to_tuples

SCHEMA = "vec_id long, embedding array<double>"


def reference_kmeans(rows, k, rounds):
    points = np.array(
        [[math.floor(256 * x) for x in vector] for _, vector in rows], object
    )
    id_hashes = [
        "~" if vec_id is None else sha256(f"0:{vec_id}".encode()).hexdigest()
        for vec_id, _ in rows
    ]
    centroids = points[np.argsort(id_hashes, kind="stable")[:k]]
    for iteration in range(rounds + 1):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = sq_distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < rounds else ():
            members = points[nearest == cluster]
            centroids[cluster] = members.sum(axis=0) // len(members)
    return [
        *zip([vec_id for vec_id, _ in rows], nearest.tolist(), sq_distances.min(axis=1))
    ], centroids.tolist()


@given(
    arrays(np.int32, (30, 2), elements=st.integers(-6, 6)),
    arrays(np.int64, (6, 4, 2), elements=st.integers(-2, 2)),
)
def test_heaps_detect_every_reassignment_with_many_ties(points, shifts):
    centroids = Centroids(shifts[0] * 3, np.zeros(4))
    block = Block.assigned(pa.array(range(30)), points, centroids)
    for shift in shifts[1:]:
        centroids = centroids.moved_to(centroids.points + shift)
        block = Block.from_row(block.to_row().to_struct_array()[0]).follow(centroids)
        nearest = ((points[:, None] - centroids.points) ** 2).sum(axis=2).argmin(axis=1)
        totals = [
            [*points[nearest == n].sum(axis=0), sum(nearest == n)] for n in range(4)
        ]
        assert (
            block.clusters().tolist() == nearest.tolist()
            and block.totals.tolist() == totals
        )


def test_late_iterations_rescan_few_vectors_and_match_reference(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 1, (30, 8))[rng.integers(0, 30, 2000)]
    vectors += rng.normal(0, 0.1, vectors.shape)
    rows = [*enumerate(vectors.tolist() + [vectors[0].tolist()] * 1000)]
    with patch.object(clustering, "BLOCK_VALUES", 160):
        result = clustering.cluster(corpus(spark, rows, SCHEMA), 12, 8, rounds=6)
    assignments, centroids = reference_kmeans(rows, 12, 6)
    assert_rows_equal(result.assigned, assignments)
    assert result.centroids.tolist() == centroids
    # Several duplicates are initial centroids, so all duplicates stay tied between equal centroids.
    assert (
        result.rescanned[0] == len(rows)
        and result.rescanned[-1] - 1000 < len(vectors) / 4
    )


@pytest.mark.parametrize("k, rounds", [(1, 2), (3, 0), (3, 3), (40, 2)])
def test_edge_case_and_invalid_vectors(spark, k, rounds):
    valid_rows = [
        (1, [0.0, -0.0]),
        (2, [-0.001, 0.5]),
        (2, [-0.001, 0.5]),
        (None, [1.0, 1.0]),
    ]
    valid_rows += [
        (-(2**63), [0.0, 0.0]),
        (5, [3e6 + 0.01, -2e6]),
        (6, [3e6, -2e6 + 0.01]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (9, [1e300, 0.0])]
    vectors = with_clashing_columns(corpus(spark, rows, SCHEMA)).selectExpr(
        "*", "0 AS cluster", "0 AS lot"
    )

    result = clustering.cluster(vectors, k, 2, rounds)

    assignments, centroids = reference_kmeans(valid_rows, k, rounds)
    assert_rows_equal(result.assigned, [*assignments, (9, None, None)])
    sq_distances = [
        [row[2] for row in assignments if row[1] == n] for n in range(len(centroids))
    ]
    assert to_tuples(result.clusters()) == [
        (
            n,
            centroids[n],
            len(cluster_distances),
            sum(cluster_distances),
            sum(map(sum, sq_distances)),
        )
        for n, cluster_distances in enumerate(sq_distances)
    ]


def test_empty_input_returns_no_clusters(spark):
    result = clustering.cluster(corpus(spark, [], SCHEMA), 4, 2, rounds=2)
    assert result.assigned.columns == ["vec_id", "cluster", "distance"]
    assert result.assigned.isEmpty() and result.clusters().isEmpty()
