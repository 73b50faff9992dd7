"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002).

Word similarity is measured by shared letter subsequences. Each letter skipped within a subsequence
decays its weight, which makes the kernel robust to inserted letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from sandtable.llm.arrays import (
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
)
from sandtable.llm.texts import SPACE, normalize_texts, iter_slices

SLOT_BITS = 22
SLOTS = 1 << SLOT_BITS

_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class SubsequenceKernel:
    """Counts common subsequences of the given ``lengths`` that skip at most ``max_gap`` letters.

    Words are lowercased, stripped of non-letters, and padded with boundary markers. Subsequences
    are hashed into ``SLOTS`` features, and each word's weights are L2-normalized.
    """

    lengths: tuple[int, ...] = (3, 5)
    max_gap: int = 2
    decay: float = 0.7

    def _subsequences(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word offsets, plus a hash slot and weight per gap pattern and start position."""
        offsets, points = normalize_texts(words, _normalize_letter)
        n_chars = len(points)
        max_span = max(self.lengths) + self.max_gap
        points = np.concatenate([[SPACE], points, np.zeros(max_span, np.int64)])
        codes = [
            mix64(points * max_span + position).astype(np.uint32)
            for position in range(max(self.lengths))
        ]
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n_chars)
        slots, weights = [], []
        for length in self.lengths:
            for shifts in combinations(range(1, length + self.max_gap), length - 1):
                hashes = sum(
                    code[shift : shift + n_chars]
                    for code, shift in zip(codes, (0, *shifts))
                )
                slots.append(hashes >> np.uint32(32 - SLOT_BITS))
                gap = shifts[-1] + 1 - length
                weights.append((remaining >= shifts[-1]) * np.float32(self.decay**gap))
        weights = np.array(weights)
        norms = np.sqrt(
            reduce_segments(np.add, np.einsum("ij,ij->j", weights, weights), offsets)
        )
        weights /= np.repeat(np.maximum(norms, 1), np.diff(offsets))
        return offsets, np.array(slots), weights

    def features(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse feature vectors in chunks, as (word indices, slots, weights)."""
        for chunk in iter_slices(words, _CHUNK_BYTES):
            offsets, slots, weights = self._subsequences(words[chunk])
            nonzero = weights > 0
            word_ids = np.broadcast_to(
                offsets_to_segment_ids(offsets) + chunk.start, nonzero.shape
            )
            yield word_ids[nonzero], slots[nonzero], weights[nonzero]

    def combine(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the words' feature vectors as a dense vector."""
        total = np.zeros(SLOTS, np.float32)
        for word_ids, slots, weights in self.features(words):
            np.add.at(
                total, slots, (weights * coefficients[word_ids]).astype(np.float32)
            )
        return total

    def project(self, words: pa.Array, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's feature vector with ``vector``.

        For a vector from ``combine``, this is the weighted sum of kernel values against the
        combined words, at a cost independent of how many there are.
        """
        values = np.zeros(len(words))
        for chunk in iter_slices(words, _CHUNK_BYTES):
            offsets, slots, weights = self._subsequences(words[chunk])
            position_sums = (vector.take(slots) * weights).sum(axis=0, dtype=np.float64)
            values[chunk] = reduce_segments(np.add, position_sums, offsets)
        return values

    def between(
        self, words: pa.Array, offsets: np.ndarray, landmarks: pa.Array
    ) -> np.ndarray:
        """Return the segment-by-landmark kernel matrix, summing over the words in each segment."""
        landmark_ids, landmark_slots, landmark_weights = map(
            np.concatenate, zip(*self.features(landmarks))
        )
        order = np.argsort(landmark_slots, kind="stable")
        landmark_ids = landmark_ids[order]
        landmark_weights = landmark_weights[order]
        slot_offsets = counts_to_offsets(np.bincount(landmark_slots, minlength=SLOTS))
        row_starts = offsets_to_segment_ids(offsets) * len(landmarks)
        matrix = np.zeros((len(offsets) - 1, len(landmarks)), np.float32)
        for chunk in iter_slices(words, _CHUNK_BYTES // 16):
            for word_ids, slots, weights in self.features(words[chunk]):
                counts = slot_offsets[slots + 1] - slot_offsets[slots]
                matches = concat_ranges(slot_offsets[slots], counts)
                flat_indices = (
                    np.repeat(row_starts[chunk][word_ids], counts)
                    + landmark_ids[matches]
                )
                np.add.at(
                    matrix.ravel(),
                    flat_indices,
                    np.repeat(weights, counts) * landmark_weights[matches],
                )
        return matrix


def _normalize_letter(character: str) -> str:
    return character.lower()[0] if character.isalpha() else ""
