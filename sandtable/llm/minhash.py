"""Position-aware MinHash LSH for finding candidate pairs of similar lines.

Edits preserve the order of the remaining text, so similar lines have their common n-grams at about
the same positions. Each line is split into four zones, and a band takes one MinHash from each of
three. If those zones have Jaccard similarities ``x``, ``y`` and ``z``, the band matches with
probability ``x * y * z``. Unrelated lines that share a word or phrase match in only one zone.

A band whose MinHashes are common enough in the corpus to collide by chance is extended with extra
rows, as in LSH Forest (Bawa et al., 2005). This limits the false positives per line.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.llm.arrays import (
    GOLDEN_GAMMA,
    frequent_hash_mask,
    mix64,
    counts_to_offsets,
    concat_ranges,
    reduce_segments,
    run_offsets,
    pad_segments,
    take_ranges,
)
from sandtable.llm.corpus import settle
from sandtable.llm.exchange import PACKED_SCHEMA, Columns, Exchange
from sandtable.llm.texts import to_utf8

# Each level is (minimum length of the longer line, n-gram width).
# Short lines need short n-grams to survive an edit; long lines would share those by chance.
LEVELS = ((0, 2), (20, 3), (40, 4), (70, 5), (200, 6), (500, 8), (2000, 12))
ZONES, ROWS, BINS = 4, 3, 12
CROWD = 32

# Index into a level's MinHashes for each row that a band may use. The first rows come from the
# band's own zones, the next from the fourth zone, and the rest from the adjacent bins.
_BANDS = np.array(
    [
        [
            zone * BINS + (first_bin + stride * zone + bin_offset) % BINS
            for bin_offset in range(2)
            for zone in (*zones, *set(range(ZONES)).difference(zones))
        ]
        for stride, zones in enumerate(combinations(range(ZONES), ROWS))
        for first_bin in range(BINS)
    ]
).T
_LEVEL_STARTS = np.array([start for start, _ in LEVELS])
_NUM_COUNTERS = 1 << 12
_SPARE_BITS = 6
_LEVEL_BYTES = 2 * ZONES * BINS
_PADDING = 16
_CACHED_LEVELS = 512
_EMPTY = np.iinfo(np.int64).max
_MAX_DIRECT_PAIRING_SIZE = 3
_KEY_MASK = (1 << 48) - 4
# Flags in a key's low bits: the key is hot, and the entry was salted to another partition.
_CROWDED, _SPREAD = 1, 2


def compute_signatures(
    offsets: np.ndarray, points: np.ndarray, similarity: float
) -> pa.Array:
    """Compute MinHashes for each non-empty normalized line, at every level a similar line may use."""
    lengths = np.diff(offsets)
    min_level = np.searchsorted(_LEVEL_STARTS, lengths) - 1
    max_level = np.searchsorted(_LEVEL_STARTS * similarity, lengths) - 1
    row_offsets = counts_to_offsets(max_level - min_level + 1)
    symbols = points.astype(np.uint8) + (points >> 8).astype(np.uint8) * 31
    starts, symbols = pad_segments(offsets, symbols, _PADDING)
    minhashes = np.empty((row_offsets[-1], ZONES * BINS), np.uint16)
    for level, (_, width) in enumerate(LEVELS):
        if len(indices := np.flatnonzero((min_level <= level) & (level <= max_level))):
            minhashes[row_offsets[indices] + level - min_level[indices]] = (
                _compute_minhashes(symbols, starts[indices], lengths[indices], width)
            )
    buffers = pa.py_buffer((row_offsets * _LEVEL_BYTES).astype(np.int32)), pa.py_buffer(
        minhashes.tobytes()
    )
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, *buffers])


def _compute_minhashes(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Apply one permutation hashing (Li et al., 2012): hash each zone's n-grams into bins and keep
    the minimum per bin. Empty bins are filled from other bins (densification).

    The same zone of all lines is concatenated and hashed as one text. N-grams that cross a line
    boundary go to a scratch row of bins, which is discarded.
    """
    zone_bounds = np.arange(ZONES + 1)[:, None] * lengths // ZONES
    num_lines = len(lengths)
    minhashes = np.full((ZONES, num_lines + 1, BINS), _EMPTY)
    row_offsets = np.full(2 * num_lines - 1, num_lines * BINS)
    run_lengths = np.full(2 * num_lines - 1, width - 1)
    row_offsets[::2] = np.arange(num_lines) * BINS
    for zone, multiplier in enumerate(mix64(np.arange(ZONES) + ZONES * width) | 1):
        run_lengths[::2] = zone_bounds[zone + 1] - zone_bounds[zone] + 1
        text = take_ranges(
            symbols,
            starts + zone_bounds[zone] - width // 2,
            run_lengths[::2] + width - 1,
        )
        hashes = _encode_ngrams(text, width)
        hashes *= multiplier
        bins = hashes >> 32
        hashes ^= bins
        hashes *= GOLDEN_GAMMA
        hashes >>= 24
        np.multiply(hashes, BINS, out=bins)
        bins >>= 40
        bins = bins.view(np.int64)
        bins += np.repeat(row_offsets, run_lengths)
        np.minimum.at(minhashes[zone].ravel(), bins, hashes.view(np.int64))
    minhashes[:, num_lines] = 0
    flat, step = minhashes.ravel(), 1
    empty_bins = np.flatnonzero(flat == _EMPTY)
    while len(empty_bins):
        row_start = empty_bins // BINS * BINS
        flat[empty_bins] = fill_values = flat[
            row_start + ((np.arange(BINS) - step) % BINS)[empty_bins - row_start]
        ]
        empty_bins = empty_bins[fill_values == _EMPTY]
        step = 2 * step
    return (
        minhashes[:, :num_lines]
        .astype(np.uint16)
        .transpose(1, 0, 2)
        .reshape(num_lines, -1)
    )


def _encode_ngrams(text: np.ndarray, width: int) -> np.ndarray:
    """Encode each n-gram of ``width`` bytes as an integer. ``width`` must be at most 16."""
    num_ngrams = len(text) - width + 1
    padded = np.append(text, np.zeros(7, np.uint8))
    windows = np.ndarray(len(text), "<u8", padded, strides=(1,)).copy()
    if width > 8:
        return mix64(windows[:num_ngrams]) + windows[width - 8 :][:num_ngrams]
    windows &= np.uint64((1 << 8 * width) - 1)
    return windows[:num_ngrams]


def _unpack_signatures(lines: pa.RecordBatch) -> Columns:
    """Return the node, level and MinHashes for each level of each line."""
    offsets, data = to_utf8(lines["signature"])
    minhashes = data.view(np.uint16).reshape(-1, ZONES * BINS)
    num_levels = np.diff(offsets) // _LEVEL_BYTES
    level = concat_ranges(
        np.searchsorted(_LEVEL_STARTS, lines["length"].to_numpy() + 1) - 1, num_levels
    )
    return np.repeat(lines["node"].to_numpy(), num_levels), level, minhashes


def _iter_counter_indices(
    level: np.ndarray, minhashes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield counter indices one signature position at a time, to keep the working set small."""
    base_index = level * (ZONES * BINS * _NUM_COUNTERS)
    for column in (minhashes & _NUM_COUNTERS - 1).T:
        yield base_index + column
        base_index += _NUM_COUNTERS


def count_minhashes(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Count the lines that have each MinHash, using one fixed-size row of counters per level."""
    counts = np.zeros((len(LEVELS), ZONES * BINS * _NUM_COUNTERS), np.int64)
    for batch in batches:
        for indices in _iter_counter_indices(*_unpack_signatures(batch)[1:]):
            np.add.at(counts.ravel(), indices, 1)
    return counts


@dataclass(frozen=True)
class Rarity:
    """The information content (``bits``) of each counted MinHash, and the bits ``needed`` at each
    level for a band to be unlikely to collide with another line by chance."""

    bits: np.ndarray
    needed: np.ndarray

    @staticmethod
    def of(counts: np.ndarray) -> "Rarity":
        """Build from the ``count_minhashes`` result for a whole corpus. A level with fewer lines
        than counters has too little data to estimate rarity, so its bands get no extra rows.
        """
        line_counts = np.maximum(counts[:, :_NUM_COUNTERS].sum(axis=1), 1)
        bits = np.rint(np.log2(line_counts[:, None] / np.maximum(counts, 1)))
        required_bits = np.where(
            line_counts > _NUM_COUNTERS, np.rint(np.log2(line_counts)) + _SPARE_BITS, 0
        )
        return Rarity(bits.ravel().astype(np.int8), required_bits.astype(np.int16))

    def band_keys(self, lines: pa.RecordBatch) -> Columns:
        """Return the node and key of each band for a batch of lines."""
        node, level, minhashes = _unpack_signatures(lines)
        bits = np.array([*map(self.bits.take, _iter_counter_indices(level, minhashes))])
        keys = np.empty((len(node), _BANDS.shape[1]), np.int64)
        for start in range(0, len(node), _CACHED_LEVELS):
            chunk = slice(start, start + _CACHED_LEVELS)
            keys[chunk] = _compute_band_keys(
                minhashes[chunk].T.copy(), bits[:, chunk], self.needed[level[chunk]]
            ).T
        return np.repeat(node, _BANDS.shape[1]), keys.ravel()


def _compute_band_keys(
    minhashes: np.ndarray, bits: np.ndarray, bits_needed: np.ndarray
) -> np.ndarray:
    """Return one row of keys per band. ``minhashes`` and ``bits`` have a row per signature position."""
    keys = np.arange(_BANDS.shape[1], dtype=np.uint64)[:, None]
    for positions in _BANDS[:ROWS][::-1]:
        keys = keys << 16 | minhashes[positions]
        bits_needed = bits_needed - bits[positions]
    keys = mix64(keys).ravel()
    for positions in _BANDS[ROWS:]:
        if not len(to_extend := np.flatnonzero(bits_needed > 0)):
            break
        keys[to_extend] = mix64(keys[to_extend] + minhashes[positions].take(to_extend))
        bits_needed -= bits[positions]
    return keys.view(np.int64).reshape(bits_needed.shape) & _KEY_MASK


def _count_corpus_minhashes(lines: DataFrame) -> np.ndarray:
    """Run ``count_minhashes`` on each partition and sum the results in a two-stage aggregation."""
    schema = "level long, counts binary"

    def serialize_counts(level: int, counts: np.ndarray) -> pa.RecordBatch:
        downcast = counts.astype(np.min_scalar_type(counts.max()))
        return pa.record_batch({"level": [level], "counts": [downcast.tobytes()]})

    def deserialize_counts(counts: bytes) -> np.ndarray:
        itemsize = len(counts) // (ZONES * BINS * _NUM_COUNTERS)
        return np.frombuffer(counts, f"u{itemsize}").astype(np.int64)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for level, counts in enumerate(count_minhashes(batches)):
            if counts.any():
                yield serialize_counts(level, counts)

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in batches:
            for level, counts in zip(batch["level"].to_pylist(), batch["counts"]):
                totals[level] += deserialize_counts(counts.as_py())
        for level, counts in totals.items():
            yield serialize_counts(level, counts)

    counts_df = lines.mapInArrow(count_partition, schema).repartition(
        F.pmod(F.xxhash64("counts"), F.lit(256))
    )
    counts_df = (
        counts_df.mapInArrow(sum_counts, schema)
        .repartition("level")
        .mapInArrow(sum_counts, schema)
    )
    totals = count_minhashes([])
    for level, counts in settle(counts_df).collect():
        totals[level] = deserialize_counts(counts)
    return totals


def shared_bands(lines: DataFrame) -> DataFrame:
    """Find match candidates among lines that have a ``node``, ``length`` and ``signature``.

    Each output row has a ``node`` and either a ``lower`` node or its ``keys``. Two lines with a
    common band are returned as a pair or, if more than three lines have the band, share a key. A
    node with keys is also paired with the smallest node it was grouped with. Hot bands are salted,
    so their lines are not shuffled to a single partition.
    """
    lines = lines.select("node", "length", "signature")
    counts = _count_corpus_minhashes(lines)
    spark = lines.sparkSession
    hot_key_threshold = CROWD
    rarity = Rarity.of(counts)
    num_signatures = int(counts[:, :_NUM_COUNTERS].sum())
    by_band = Exchange.sized(spark, num_signatures * _BANDS.shape[1], 2, _route)
    by_node = Exchange.sized(
        spark, num_signatures * BINS, 3, lambda node, lower, key: mix64(node)
    )

    def iter_band_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            node, keys = rarity.band_keys(batch)
            yield node, _flag_hot_keys(keys, hot_key_threshold)

    entries = by_band.send(lines, "node", iter_band_entries)
    candidates = by_band.receive(
        entries,
        lambda node, key: by_node.pack(_find_bucket_candidates(node, key)),
        PACKED_SCHEMA,
    )
    return by_node.receive(
        candidates, _deduplicate_candidates, "node long, lower long, keys array<long>"
    )


def _route(node: np.ndarray, key: np.ndarray) -> np.ndarray:
    partition_hashes = key << 16
    salted = np.flatnonzero(key.astype(np.uint8) & _SPREAD > 0)
    partition_hashes[salted] = mix64(
        key[salted] + mix64(node[salted]).view(np.int64)
    ).view(np.int64)
    return partition_hashes


def _flag_hot_keys(keys: np.ndarray, threshold: int) -> np.ndarray:
    """Flag hot keys for salting. One entry per key stays unsalted to mark its own bucket as hot."""
    indices = np.flatnonzero(frequent_hash_mask(keys, threshold))
    indices = indices[np.argsort(keys[indices], kind="stable")]
    offsets = run_offsets(keys[indices])
    sizes = np.diff(offsets)
    keys[indices[np.repeat(sizes > threshold, sizes)]] |= _CROWDED | _SPREAD
    keys[indices[offsets[:-1]]] &= ~_SPREAD
    return keys


def _find_bucket_candidates(node: np.ndarray, key: np.ndarray) -> Columns:
    """Return a bucket's ``(node, lower, key)`` candidates: direct pairs with key 0, and the members
    of long or hot posting lists, each with its list's smallest node."""
    indices = np.flatnonzero(
        frequent_hash_mask(key & _KEY_MASK, 1) | (key.astype(np.uint8) & _CROWDED > 0)
    )
    indices = indices[np.argsort(key[indices])]
    node, key = node[indices], key[indices]
    offsets = run_offsets(key & _KEY_MASK)
    sizes = np.diff(offsets)
    is_hot = reduce_segments(np.bitwise_or, key, offsets) & _CROWDED > 0
    # Key a complete posting list by a hash of its members, so bands with the same lines deduplicate.
    member_hashes = reduce_segments(np.add, mix64(node).view(np.int64), offsets)
    list_keys = np.repeat(
        np.where(is_hot, key[offsets[:-1]] & _KEY_MASK, member_hashes) | 1, sizes
    )
    min_node = np.repeat(reduce_segments(np.minimum, node, offsets), sizes)
    is_posting = np.repeat(is_hot | (sizes > _MAX_DIRECT_PAIRING_SIZE), sizes)
    candidates = [(node[is_posting], min_node[is_posting], list_keys[is_posting])]
    node, key = node[~is_posting], key[~is_posting]
    for step in range(1, _MAX_DIRECT_PAIRING_SIZE):
        left = np.flatnonzero(key[step:] == key[:-step])
        endpoints = node[left], node[left + step]
        candidates.append(
            (np.maximum(*endpoints), np.minimum(*endpoints), np.zeros_like(left))
        )
    return [*map(np.concatenate, zip(*candidates))]


def _deduplicate_candidates(
    node: np.ndarray, lower: np.ndarray, key: np.ndarray
) -> pa.RecordBatch:
    candidates = pa.table({"node": node, "lower": lower, "key": key})
    is_posting = key != 0

    def group_by(table: pa.Table, *columns: str) -> pa.TableGroupBy:
        return table.group_by(list(columns), use_threads=False)

    star_edges = group_by(
        candidates.filter(is_posting & (lower < node)), "node"
    ).aggregate([("lower", "min")])
    star_edges = star_edges.rename_columns({"lower_min": "lower"}).select(
        ["node", "lower"]
    )
    pairs = pa.concat_tables(
        [candidates.filter(~is_posting).drop_columns("key"), star_edges]
    )
    pairs = group_by(pairs, "node", "lower").aggregate([])
    keys = group_by(candidates.filter(is_posting), "node").aggregate(
        [("key", "distinct")]
    )
    tables = pairs, keys.rename_columns({"key_distinct": "keys"})
    result = pa.concat_tables(tables, promote_options="default")
    return pa.record_batch(
        {name: result[name].combine_chunks() for name in result.column_names}
    )
