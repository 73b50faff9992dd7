"""Recompression of word sequences (Jeż, 2015), used to give each window a canonical symbol.

Each level replaces every run of equal symbols with a new symbol, then does the same for every
pair of a "left" and a "right" symbol. Symbol ids and sides are derived from content hashes, so
they are consistent across tasks without a shared dictionary. Each symbol also tracks its context:
the range of words that determined it. The same symbol appears wherever that context occurs,
regardless of the surrounding text.
"""

from dataclasses import dataclass

import numpy as np

from sandtable.llm.arrays import GOLDEN_GAMMA, mix64, run_offsets

_INDEX_BITS = np.uint64(32)


@dataclass(frozen=True)
class Level:
    """A sequence of symbol hashes (``names``), each with a context of words ``[first, end)``.

    Both bounds are sorted in ascending order. They extend past the input where a symbol had no
    neighbour.
    """

    names: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def _rename(
        self, symbols: np.ndarray, context_first: np.ndarray, context_last: np.ndarray
    ) -> "Level":
        first = np.append(-1, self.first)[context_first + 1]
        return Level(
            symbols, first, np.append(self.end, self.end[-1] + 1)[context_last]
        )

    def name_runs(self) -> "Level":
        """Collapse each run into one symbol, whose context includes the neighbour on each side."""
        offsets = run_offsets(self.names)
        symbols = (
            self.names[offsets[:-1]] + np.diff(offsets).view(np.uint64) * GOLDEN_GAMMA
        )
        return self._rename(mix64(symbols), offsets[:-1] - 1, offsets[1:])

    def name_pairs(self) -> "Level":
        """Merge each adjacent left-right pair into one symbol, leaving other symbols unchanged."""
        is_left = (self.names & np.uint64(1)).astype(bool)
        is_pair_start = is_left & np.append(~is_left[1:], False)
        heads = np.flatnonzero(~np.roll(is_pair_start, 1))
        pair_hashes = mix64(self.names * GOLDEN_GAMMA + np.roll(self.names, -1))
        # A left symbol depends on its successor, and a right symbol on its predecessor.
        lookahead = is_left[heads]
        symbols = np.where(is_pair_start, pair_hashes, self.names)[heads]
        return self._rename(symbols, heads - 1 + lookahead, heads + lookahead)


def depth_for_window(window: int) -> int:
    """Return the maximum depth at which a symbol's context fits in about two thirds of a window."""
    depth, context_size, symbol_length = 0, 1.0, 1.0
    while context_size + 3 * symbol_length <= window * 2 / 3:
        depth = depth + 1
        context_size = context_size + 3 * symbol_length
        symbol_length = symbol_length * 4 / 3
    return depth


def compute_anchor_keys(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Compute a key for the window at each of the sorted ``starts``. Equal windows get equal keys.

    The key is a hash of an anchor symbol and its context. Among the symbols whose context lies
    entirely within the window, the anchor is the one with the smallest hash at the highest level.
    Adjacent windows usually share an anchor.
    """
    keys = np.empty(len(starts), np.uint64)
    if not len(starts):
        return keys
    levels = [
        Level(word_hashes, np.arange(len(word_hashes)), np.arange(len(word_hashes)) + 1)
    ]
    for _ in range(depth_for_window(window)):
        levels.append(levels[-1].name_runs().name_pairs())

    powers = np.cumprod(np.full(len(word_hashes), GOLDEN_GAMMA))
    inverses = np.cumprod(
        np.full(len(word_hashes), pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers))

    pending = np.arange(len(starts))
    for level in reversed(levels):
        low = np.searchsorted(level.first, starts[pending])
        high = np.searchsorted(level.end, starts[pending] + window, side="right")
        found = low < high
        if found.any():
            anchors = _range_argmin(level.names, low[found], high[found])
            first = level.first[anchors]
            end = level.end[anchors]
            context_hashes = (prefix_sums[end] - prefix_sums[first]) * inverses[first]
            keys[pending[found]] = mix64(level.names[anchors] + context_hashes)
            pending = pending[~found]
    return keys


def _range_argmin(symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the argmin of each range, comparing only the high 32 bits. Ties go to the leftmost."""
    packed = (symbols >> _INDEX_BITS << _INDEX_BITS) | np.arange(
        len(symbols), dtype=np.uint64
    )
    bounds = np.column_stack([low, high]).ravel()
    return np.minimum.reduceat(np.append(packed, packed[:1]), bounds)[::2].astype(
        np.uint32
    )
