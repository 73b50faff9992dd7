"""Byte-pair merging driven by a hierarchical-bitmap priority queue of merge ranks.

All pre-tokens in a batch share one linked list and one queue, so merges of the same rank are
applied together across the batch. Runtime is near-linear even for a multi-megabyte pre-token.
"""

from collections.abc import Callable

import numpy as np

from sandtable.llm.arrays import counts_to_offsets, run_offsets

_WORD_BITS = 64
_PAIRS_PER_BATCH = 1 << 16


class RankQueue:
    """A bucket queue of positions for ranks below ``size``, indexed by a tree of 64-bit words.

    A set bit marks a non-empty bucket at the leaf level, and a non-zero child word at higher
    levels. Finding the lowest non-empty rank takes one find-first-set per level.
    """

    def __init__(self, size: int):
        self._size = size
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (size // _WORD_BITS + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // _WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring ranks of ``size`` or more."""
        order = np.flatnonzero(ranks < self._size)
        order = order[np.argsort(ranks[order])]
        ranks, positions = ranks[order], positions[order]
        bounds = run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for level in self._levels:
            rank, bit = divmod(rank, _WORD_BITS)
            level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest non-empty bucket and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


def merge_tokens(
    offsets: np.ndarray,
    tokens: np.ndarray,
    pair_rank: Callable[..., np.ndarray],
    no_rank: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Repeatedly merge the leftmost lowest-rank pair in each segment until no merge applies.

    ``pair_rank`` returns the token that a pair merges into, or the sentinel ``no_rank``, which is
    greater than every valid rank.
    """
    sentinel_pos = len(tokens)
    tokens = np.append(tokens, no_rank)
    positions = np.arange(sentinel_pos + 1, dtype=np.int32)
    next_pos, prev_pos = positions + 1, positions - 1
    next_pos[offsets - 1] = prev_pos[offsets] = sentinel_pos
    batches = np.array_split(positions, sentinel_pos // _PAIRS_PER_BATCH + 1)
    ranks = np.concatenate(
        [pair_rank(tokens[idx], tokens[next_pos[idx]]) for idx in batches], dtype="i4"
    )
    queue = RankQueue(no_rank)
    queue.push(ranks, positions)

    while queue:
        rank, entries = queue.pop()
        # Skip stale entries, whose pair has changed since they were queued.
        candidates = np.sort(entries[ranks[entries] == rank])
        if not len(candidates):
            continue
        candidates = candidates[run_offsets(candidates)[:-1]]
        heads = _drop_overlapping_pairs(candidates, next_pos)
        tails = next_pos[heads]
        left, right = prev_pos[heads], next_pos[tails]
        left_tokens = tokens[left]
        adjacent = np.flatnonzero(left[1:] == tails[:-1]) + 1
        left[adjacent], left_tokens[adjacent] = heads[adjacent - 1], rank
        left_ranks = pair_rank(left_tokens, rank)
        right_ranks = pair_rank(rank, tokens[right])

        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if creates_lower_rank.any():
            # A new lower-rank pair takes priority, so defer the remaining merges in its segment.
            segments = np.searchsorted(offsets, heads, side="right")
            blocked_segments = np.maximum.accumulate(
                np.where(creates_lower_rank, segments, -1)
            )
            ready = np.append(True, blocked_segments[:-1] != segments[1:])
            heads = heads[ready]
            tails = tails[ready]
            left = left[ready]
            right = right[ready]
            left_ranks = left_ranks[ready]
            right_ranks = right_ranks[ready]
            queue.push(ranks[candidates], candidates)

        tokens[heads] = rank
        tokens[tails] = ranks[tails] = no_rank
        next_pos[heads], prev_pos[right] = right, heads
        ranks[heads] = right_ranks
        ranks[left] = left_ranks
        changed = np.concatenate([heads, left])
        queue.push(ranks[changed], changed)

    keep_mask = tokens[:sentinel_pos] != no_rank
    return counts_to_offsets(keep_mask)[offsets], tokens[:sentinel_pos][keep_mask]


def _drop_overlapping_pairs(heads: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each chain of overlapping pairs (e.g. ``aaaa``)."""
    overlaps = heads[1:] == next_pos[heads[:-1]]
    if not overlaps.any():
        return heads
    indices = np.arange(len(heads))
    chain_start = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return heads[(indices - chain_start) % 2 == 0]
