"""Incremental nearest-centroid assignment for a block of integer vectors.

A vector's *gap* is its distance to the second-nearest centroid minus its distance to the assigned
one. An update shrinks the gap by at most the assigned centroid's shift plus the largest shift of
any other. The running sum of these bounds is the cluster's *drift*. Each cluster keeps a min-heap
of its members keyed by gap plus drift at insertion, so the members that may need reassignment are
at the top (Hamerly and Drake, 2015).
"""

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sandtable.llm.arrays import counts_to_offsets, to_list_array

# Squared distances between vectors up to this norm fit in 64 bits.
MAX_VECTOR_NORM = 1.5e9
BLOCK_SCHEMA = """
    ids array<long>, heap_sizes array<long>, expiries array<double>, members array<long>,
    totals array<long>, points binary, rescanned long"""

# Square roots have rounding error, so all bounds are widened by this relative tolerance.
_MARGIN = 1e-12
_MAX_EXACT_DOUBLE_INT = 2**53


class Centroids(NamedTuple):
    """Integer centroid coordinates (``points``) and each cluster's accumulated ``drift``."""

    points: np.ndarray
    drift: np.ndarray

    def moved_to(self, points: np.ndarray) -> "Centroids":
        """Return centroids at the new ``points``, with the drift updated."""
        shifts = np.linalg.norm((points - self.points).astype(np.float64), axis=1)
        second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
        added_drift = shifts + np.where(shifts == largest, second_largest, largest)
        return Centroids(points, (self.drift + added_drift) * (1 + _MARGIN))


@dataclass
class Block:
    """A block of vectors with a min-heap of ``(expiry, row)`` per cluster.

    ``totals`` has one row per cluster: the sum of its members in this block, then their count.
    """

    ids: pa.Array
    points: np.ndarray
    heaps: list[list[tuple[float, int]]]
    totals: np.ndarray
    rescanned: int = 0

    @staticmethod
    def assigned(ids: pa.Array, points: np.ndarray, centroids: Centroids) -> "Block":
        """Create a block by comparing every vector with every centroid."""
        num_clusters, num_dims = centroids.points.shape
        heaps = [[] for _ in range(num_clusters)]
        block = Block(
            ids, points, heaps, np.zeros((num_clusters, num_dims + 1), np.int64)
        )
        block._place(np.arange(len(points)), centroids)
        return block

    def follow(self, centroids: Centroids) -> "Block":
        """Pop and reassign the vectors whose expiry is at most their cluster's drift."""
        expired_rows, old_clusters = [], []
        for cluster, (heap, drift) in enumerate(
            zip(self.heaps, centroids.drift.tolist())
        ):
            while heap and heap[0][0] <= drift:
                expired_rows.append(heappop(heap)[1])
                old_clusters.append(cluster)
        rows = np.array(expired_rows, np.int64)
        self._count(rows, np.array(old_clusters, np.int64), -1)
        self._place(rows, centroids)
        return self

    def clusters(self) -> np.ndarray:
        """Return the cluster assignment of each vector."""
        assignments = np.empty(len(self.points), np.int32)
        for cluster, heap in enumerate(self.heaps):
            assignments[[row for _, row in heap]] = cluster
        return assignments

    def _place(self, rows: np.ndarray, centroids: Centroids) -> None:
        sq_distances = squared_distances(self.points[rows], centroids.points)
        nearest = sq_distances.argmin(axis=1)
        padded = np.column_stack([sq_distances, np.full(len(rows), np.inf)])
        upper, lower = np.sqrt(np.partition(padded, 1, axis=1)[:, :2]).T
        expiries = (
            lower * (1 - _MARGIN) - upper * (1 + _MARGIN) + centroids.drift[nearest]
        )
        for cluster, entry in zip(
            nearest.tolist(), zip(expiries.tolist(), rows.tolist())
        ):
            heappush(self.heaps[cluster], entry)
        self._count(rows, nearest, 1)
        self.rescanned = len(rows)

    def _count(self, rows: np.ndarray, clusters: np.ndarray, sign: int) -> None:
        for cluster in np.unique(clusters):
            members = self.points[rows[clusters == cluster]]
            self.totals[cluster] += sign * np.append(
                members.sum(0, np.int64), len(members)
            )

    def to_row(self) -> pa.RecordBatch:
        """Serialize the block as one row of ``BLOCK_SCHEMA``."""
        expiries, members = zip(*(entry for heap in self.heaps for entry in heap))
        arrays = {
            "ids": self.ids,
            "heap_sizes": np.array([*map(len, self.heaps)]),
            "expiries": np.array(expiries),
            "members": np.array(members),
            "totals": self.totals.ravel(),
        }
        row = {
            name: to_list_array(np.array([0, len(values)]), values)
            for name, values in arrays.items()
        }
        row |= {
            "points": [self.points.astype("<i4").tobytes()],
            "rescanned": [self.rescanned],
        }
        return pa.record_batch(row)

    @staticmethod
    def from_row(row: pa.StructScalar) -> "Block":
        """Deserialize a block written by ``to_row``."""
        names = "heap_sizes", "expiries", "members", "totals"
        sizes, expiries, members, totals = (
            row[name].values.to_numpy() for name in names
        )
        entries = [*zip(expiries.tolist(), members.tolist())]
        heaps = [
            entries[start:end]
            for start, end in pairwise(counts_to_offsets(sizes).tolist())
        ]
        points = np.frombuffer(row["points"].as_buffer(), "<i4").reshape(
            len(members), -1
        )
        return Block(
            row["ids"].values, points, heaps, totals.reshape(len(sizes), -1).copy()
        )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute the exact squared distance from every point to every centroid."""
    points = points.astype(np.int64)
    point_sq, centroid_sq = (
        np.einsum("ij,ij->i", vectors, vectors) for vectors in (points, centroids)
    )
    dtype = (
        np.float64
        if max(point_sq.max(initial=0), centroid_sq.max()) < _MAX_EXACT_DOUBLE_INT
        else np.int64
    )
    dot_products = (points.astype(dtype) @ centroids.astype(dtype).T).astype(np.int64)
    return point_sq[:, None] + centroid_sq - 2 * dot_products
