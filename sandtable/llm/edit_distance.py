"""Check whether pairs of texts are within a Levenshtein distance threshold."""

from bisect import bisect
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np

from sandtable.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    counts_to_offsets,
    concat_ranges,
    reduce_segments,
    rolling_hash,
    run_offsets,
)

_ANCHOR_LENGTH = 8
_PIECE_LENGTH = 3
_SHORT_GAP = 63
_CACHED_CHARACTERS = 1 << 14
_FEWEST_SIDE_BY_SIDE = 32
_MAX_VECTORIZED_LENGTH = 1 << 12
_CHARACTERS_PER_BATCH = 1 << 19


def are_similar(pairs: Sequence[tuple[str, str]], similarity: float) -> np.ndarray:
    """Return whether ``1 - edit_distance / max_length`` is at least ``similarity`` for each pair.

    The exact distance is computed only when its lower and upper bounds are inconclusive. Removing
    the same number of trailing characters from both texts never increases the distance, so
    dissimilar texts can be rejected from their prefixes alone.
    """
    lengths = np.array([(len(a), len(b)) for a, b in pairs], np.int64).reshape(-1, 2)
    max_lens = lengths.max(axis=1, initial=1)

    def meets_threshold(edits: np.ndarray) -> np.ndarray:
        return (max_lens - edits) / max_lens >= similarity

    pairs = [_strip_common_affixes(a, b) for a, b in pairs]
    min_edits = np.ptp(lengths, axis=1)
    max_edits = np.array([max(len(a), len(b)) for a, b in pairs], np.int64)

    def get_pending() -> list[int]:
        return np.flatnonzero(
            meets_threshold(min_edits) & ~meets_threshold(max_edits)
        ).tolist()

    gaps_by_pair = {i: [] for i in get_pending()}
    max_edits[[*gaps_by_pair]] = [
        upper_bound(*pairs[i], gaps) for i, gaps in gaps_by_pair.items()
    ]
    pending = get_pending()
    max_edits[pending] -= _gap_cost_excess([gaps_by_pair[i] for i in pending])
    pending, limits = get_pending(), ((1 - similarity) * max_lens + 1).astype(np.int64)
    min_edits[pending] = lower_bounds([pairs[i] for i in pending], limits[pending])
    pending, prefix_lens = (
        get_pending(),
        (2 * (1 - similarity) * max_lens + 2).astype(np.int64).tolist(),
    )
    min_edits[pending] = _all_distances(
        [_truncate_pair(*pairs[i], prefix_lens[i]) for i in pending]
    )
    pending = get_pending()
    max_edits[pending] = _all_distances([pairs[i] for i in pending])
    return meets_threshold(max_edits)


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    indices = range(min(len(a), len(b)))
    prefix_len = a[:1] == b[:1] and bisect(
        indices, False, key=lambda i: a[: i + 1] != b[: i + 1]
    )
    indices = range(len(indices) - prefix_len)
    suffix_len = a[-1:] == b[-1:] and bisect(
        indices, False, key=lambda i: a[~i:] != b[~i:]
    )
    return a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]


def _truncate_pair(a: str, b: str, length: int) -> tuple[str, str]:
    trim_len = min(max(len(a), len(b), length) - length, len(a), len(b))
    return a[: len(a) - trim_len], b[: len(b) - trim_len]


def _all_distances(pairs: Sequence[tuple[str, str]]) -> np.ndarray:
    """Compute the edit distance of each pair. A batch is vectorized only if it holds enough work
    to justify one step per character of its longest text."""
    max_lens = np.array([max(len(a), len(b), 1) for a, b in pairs], np.int64)
    distances = np.zeros_like(max_lens)
    order = np.argsort(-max_lens)
    offsets, start = counts_to_offsets(max_lens[order]), 0
    while start < len(order):
        longest = max_lens[order[start]]
        end = min(
            np.searchsorted(offsets, offsets[start] + _CHARACTERS_PER_BATCH // 2),
            len(order),
        )
        has_enough_work = (
            offsets[end] - offsets[start] >= _FEWEST_SIDE_BY_SIDE * longest
        )
        if has_enough_work and longest <= _MAX_VECTORIZED_LENGTH:
            distances[order[start:end]] = batch_distances(
                [pairs[i] for i in order[start:end].tolist()]
            )
            start = end
        else:
            distances[order[start]] = distance(*pairs[order[start]])
            start += 1
    return distances


def upper_bound(a: str, b: str, short_gaps: list[tuple[str, str]] | None = None) -> int:
    """Return an upper bound on the edit distance by recursively matching anchors near the middle.

    Each gap between anchors costs its longer length. Short gaps are appended to ``short_gaps``.
    """
    if a == b:
        return 0
    len_a, len_b = len(a), len(b)
    if len_a > 2 * _ANCHOR_LENGTH < len_b:
        lookback = abs(len_a - len_b) + 4 * _ANCHOR_LENGTH
        for pos_a in (len_a // 2, len_a // 3, len_a * 2 // 3):
            anchor = a[pos_a : pos_a + _ANCHOR_LENGTH]
            pos_b = b.find(anchor, pos_a - lookback if pos_a > lookback else 0)
            if pos_b >= 0:
                suffix_cost = upper_bound(
                    a[pos_a + len(anchor) :], b[pos_b + len(anchor) :], short_gaps
                )
                return upper_bound(a[:pos_a], b[:pos_b], short_gaps) + suffix_cost
    max_len = max(len_a, len_b)
    if short_gaps is not None and max_len <= _SHORT_GAP:
        short_gaps.append((a, b))
    return max_len


def _gap_cost_excess(short_gaps: Sequence[list[tuple[str, str]]]) -> np.ndarray:
    """Sum the overestimate (longer length minus edit distance) over each list of short gaps."""
    gaps = [*chain.from_iterable(short_gaps)]
    batch_size = _CHARACTERS_PER_BATCH // (2 * _SHORT_GAP)
    excess = np.array([max(len(a), len(b)) for a, b in gaps], np.int64)
    for start in range(0, len(gaps), batch_size):
        excess[start : start + batch_size] -= batch_distances(
            gaps[start : start + batch_size]
        )
    return reduce_segments(np.add, excess, counts_to_offsets([*map(len, short_gaps)]))


def lower_bounds(pairs: Sequence[tuple[str, str]], limits: np.ndarray) -> np.ndarray:
    """Return a lower bound on each pair's edit distance, valid if the distance is within its limit.

    The first text is split into non-overlapping q-grams. An edit changes at most one of them, and
    the rest appear in the second text, shifted by no more than the limit allows.
    """
    bounds = np.zeros(len(pairs), np.int64)
    offsets = counts_to_offsets([len(b) for _, b in pairs])[:-1]
    for start, end in pairwise(run_offsets(offsets // _CACHED_CHARACTERS).tolist()):
        bounds[start:end] = _count_missing_pieces(
            *zip(*pairs[start:end]), limits[start:end]
        )
    return bounds


def _count_missing_pieces(
    texts: Sequence[str], targets: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Count each text's q-grams that are missing from its target. False matches, from a hash
    collision or an adjacent text, can only lower a count."""
    (offsets, hashes), (target_offsets, target_keys) = _pieces(texts), _pieces(targets)
    target_keys = np.append(
        np.sort(target_keys + np.arange(len(target_keys))), np.iinfo(np.int64).max
    )
    counts = np.diff(offsets) // _PIECE_LENGTH
    pair_ids = np.repeat(np.arange(len(texts)), counts)
    positions = concat_ranges(0, counts) * _PIECE_LENGTH
    window_starts = (
        target_offsets[:-1] + (np.diff(target_offsets - offsets) - limits) // 2
    )
    search_keys = (
        hashes[offsets[pair_ids] + positions] + window_starts[pair_ids] + positions
    )
    is_missing = (
        target_keys[np.searchsorted(target_keys, search_keys)]
        > search_keys + limits[pair_ids] + 1
    )
    return np.bincount(pair_ids[is_missing], minlength=len(texts))


def _pieces(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts' offsets and each position's q-gram hash, in the high bits."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    hashes = rolling_hash(code_points, _PIECE_LENGTH) * GOLDEN_GAMMA >> 36 << 34
    return counts_to_offsets([*map(len, texts)]), hashes.view(np.int64)


def distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    match_masks = defaultdict(int)
    for position, character in enumerate(a):
        match_masks[character] |= 1 << position
    all_ones = (1 << len(a)) - 1
    # vp/vn and hp/hn are the positive/negative vertical and horizontal delta bit vectors.
    vp, vn = all_ones, 0
    for character in b:
        matches = match_masks[character] | vn
        diagonal = ((matches & vp) + vp ^ vp) | matches
        hp = (vn | ~(diagonal | vp)) << 1 | 1
        hn = (vp & diagonal) << 1
        vp = (hn | ~(diagonal | hp)) & all_ones
        vn = hp & diagonal & all_ones
    return len(b) + vp.bit_count() - vn.bit_count()


def batch_distances(pairs: Sequence[tuple[str, str]]) -> np.ndarray:
    """Compute ``distance`` for many pairs, vectorized over 64-bit words (Hyyrö, 2003).

    Each word of each pair is a vector lane that runs one column behind the word above it, so a
    single step advances all lanes regardless of the lengths of the pairs.
    """
    lengths = np.array([(len(a), len(b)) for a, b in pairs])
    order = np.argsort(-(lengths[:, 0] // 64 + lengths[:, 1]))
    a_lens, b_lens = lengths[order].T
    words = a_lens // 64 + 1
    lane_offsets = counts_to_offsets(words)
    word_idx = concat_ranges(0, words)
    steps = b_lens + words - 1
    masks, mask_starts = _build_match_masks(
        [pairs[i] for i in order.tolist()], a_lens, b_lens, words
    )
    text_starts = np.repeat(np.cumsum(a_lens + b_lens) - b_lens, words) - word_idx

    end_steps = np.repeat(b_lens, words) + word_idx
    end_order = np.argsort(end_steps)
    end_offsets = np.bincount(end_steps).cumsum().tolist()
    active_counts = lane_offsets[np.searchsorted(-steps, -np.arange(steps[0]))].tolist()
    is_top = (word_idx == 0).astype(np.uint64)
    is_lower = (word_idx > 0).astype(np.uint64)
    hp_carry = is_top.copy()
    hn_carry = np.zeros_like(is_top)
    vp = ~hn_carry
    vn = hn_carry.copy()
    final_vp = ~hn_carry
    final_vn = hn_carry.copy()
    for step, count in enumerate(active_counts):
        if count < len(vp):
            state = vp, vn, hp_carry, hn_carry, is_top, is_lower
            vp, vn, hp_carry, hn_carry, is_top, is_lower = (
                values[:count] for values in state
            )
        matches = (
            masks.take(mask_starts[step:].take(text_starts[:count]) + word_idx[:count])
            | vn
            | hn_carry
        )
        diagonal = ((matches & vp) + vp ^ vp) | matches
        hp, hn = vn | ~(diagonal | vp), vp & diagonal
        hp_shifted = hp << 1 | hp_carry
        hn_shifted = hn << 1 | hn_carry
        np.bitwise_or(hp[:-1] >> 63, is_top[1:], out=hp_carry[1:])
        np.bitwise_and(hn[:-1] >> 63, is_lower[1:], out=hn_carry[1:])
        vp = hn_shifted | ~(diagonal | hp_shifted)
        vn = hp_shifted & diagonal
        finished = end_order[end_offsets[step] : end_offsets[step + 1]]
        final_vp[finished], final_vn[finished] = vp[finished], vn[finished]

    unused_bits = (
        (64 * (word_idx + 1) - np.repeat(a_lens, words)).clip(0, 64).astype(np.uint64)
    )
    vp_counts, vn_counts = (
        np.bitwise_count(v << unused_bits).astype(np.int64)
        for v in (final_vp, final_vn)
    )
    result = np.empty_like(b_lens)
    result[order] = b_lens + np.add.reduceat(vp_counts - vn_counts, lane_offsets[:-1])
    return result


def _build_match_masks(
    pairs: Sequence[tuple[str, str]],
    a_lens: np.ndarray,
    b_lens: np.ndarray,
    words: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return bit masks of each character's positions in its pair's first text, and the index of
    the first mask word for each position in the concatenated texts. Positions outside the second
    texts map to an all-zero mask."""
    code_points = np.frombuffer(
        "".join(a + b for a, b in pairs).encode("utf-32-le"), "<u4"
    )
    char_keys = np.repeat(np.arange(len(pairs)) << 21, a_lens + b_lens) | code_points
    codes, unique_idx = factorize(char_keys)
    mask_offsets = counts_to_offsets(words[char_keys[unique_idx] >> 21])
    mask_starts = np.append(
        mask_offsets.take(codes), np.full(words.max(), mask_offsets[-1])
    )
    positions = concat_ranges(0, a_lens)
    a_idx = concat_ranges(counts_to_offsets(a_lens + b_lens)[:-1], a_lens)
    masks = np.zeros(mask_offsets[-1] + words.max(), np.uint64)
    np.add.at(
        masks,
        mask_starts[a_idx] + (positions >> 6),
        (1 << (positions & 63)).view(np.uint64),
    )
    mask_starts[a_idx] = mask_offsets[-1]
    return masks, mask_starts
