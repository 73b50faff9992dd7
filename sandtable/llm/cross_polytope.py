"""Multi-probe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_ROTATIONS = 3
_MAX_CELLS = 1 << 21


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast orthonormal Walsh-Hadamard transform to columns of power-of-2 length."""
    length, num_columns = columns.shape
    result = np.ascontiguousarray(columns / np.sqrt(length))
    stride = 1
    while stride < length:
        low, high = result.reshape(
            length // stride // 2, 2, stride * num_columns
        ).transpose(1, 0, 2)
        difference = low - high
        low += high
        high[:] = difference
        stride *= 2
    return result


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Locality-sensitive hashing into ``tables`` hash tables of ``2 ** bits`` buckets each.

    A vector is rotated by random sign flips and Hadamard transforms, then hashed to the nearest
    signed axis. Each table concatenates enough hashes to fill ``bits``; the last may use only a
    subset of the axes.
    """

    tables: int
    bits: int
    seed: int = 0

    def _distances(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each rotation of a table, yield each signed axis's score gap to the nearest axis."""
        padded_dim = 1 << (vectors.shape[1] - 1).bit_length()
        rng = np.random.default_rng([self.seed, table])
        for bits_used in range(0, self.bits, padded_dim.bit_length()):
            rotated = np.pad(vectors.T, ((0, padded_dim - vectors.shape[1]), (0, 0)))
            for signs in rng.choice([-1.0, 1.0], (_NUM_ROTATIONS, padded_dim, 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << (self.bits - bits_used - 1)].T
            scores = np.hstack([projections, -projections])
            yield scores.max(axis=1, keepdims=True) - scores

    def buckets(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the ``num_probes`` nearest buckets per vector and table, its own bucket first.

        Bucket ids encode the table index.
        """
        batch_size = max(_MAX_CELLS // (num_probes * 4 * vectors.shape[1]), 1)
        batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
        return np.concatenate(
            [
                np.stack(
                    [
                        self._probe(batch, table, num_probes)
                        for table in range(self.tables)
                    ],
                    axis=1,
                )
                for batch in batches
            ]
        )

    def _probe(self, vectors: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        buckets = np.full((len(vectors), 1), table)
        costs = np.zeros((len(vectors), 1))
        for distances in self._distances(vectors, table):
            num_axes = distances.shape[1]
            costs = (costs[:, :, None] + distances[:, None]).reshape(len(vectors), -1)
            if num_probes == 1:
                best = costs.argmin(axis=1, keepdims=True)
            else:
                best = np.argsort(costs, axis=1, kind="stable")[:, :num_probes]
            buckets = (
                np.take_along_axis(buckets, best // num_axes, axis=1) * num_axes
                + best % num_axes
            )
            costs = np.take_along_axis(costs, best, axis=1)
        return buckets
