"""SimHash over character 4-grams, and search for hashes within a small Hamming distance.

Such hashes match on most of their bit blocks (Manku et al., 2007). One table is built for each
combination of that many blocks, and only hashes that share a key in some table are compared.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sandtable.llm.arrays import (
    GOLDEN_GAMMA,
    frequent_hash_mask,
    mix64,
    counts_to_offsets,
    concat_ranges,
    reduce_segments,
    run_offsets,
    pad_segments,
)
from sandtable.llm.exchange import Columns, Exchange

CROWD = 32

_NGRAM_SIZE = 4
_GOLDEN_SQUARED = np.uint64(int(GOLDEN_GAMMA) ** 2 % 2**64)
# Bits are counted in parallel (SWAR) in progressively wider counters, each used to capacity:
# 3 n-grams in two bits, a stripe of 15 n-grams in four bits, and 17 stripes in a byte.
_STRETCH, _STRETCHES_PER_BYTE = 15, 17
_LOW_OF_2 = 0x5555555555555555
_LOW_OF_4 = 0x3333333333333333
_LOW_OF_8 = 0x0F0F0F0F0F0F0F0F
_ONE_PER_BYTE = 0x0101010101010101
_STRIPES_PER_CHUNK = 2048
_SPARE_KEY_BITS = 4
# Flags packed with an entry's table index: _CROWDED marks a hot key, and _SPREAD marks an entry
# whose partition key is salted to avoid skew.
_CROWDED, _SPREAD, _FLAG_BITS = 1, 2, 2


def compute_simhashes(offsets: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute the SimHash of each non-empty segment of code points."""
    lengths = np.diff(offsets)
    window_size = _STRETCH + _NGRAM_SIZE - 1
    if not len(lengths):
        return np.zeros(0, np.int64)
    starts, padded = pad_segments(offsets, points, window_size)
    stripe_counts, starts = _cut(starts, lengths, _STRETCH)
    itemsize = padded.itemsize
    windows = np.ndarray(
        len(padded) - window_size + 1,
        f"V{window_size * itemsize}",
        padded,
        strides=(itemsize,),
    )
    nibbles = np.empty((4, len(starts)), np.uint64)
    for chunk_start in range(0, len(starts), _STRIPES_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _STRIPES_PER_CHUNK)
        columns = windows[starts[chunk]].view(padded.dtype).reshape(-1, window_size).T
        _count_bits(
            _hash_ngrams(columns.astype(np.uint64, order="C")), nibbles[:, chunk]
        )

    group_counts, starts = _cut(
        counts_to_offsets(stripe_counts)[:-1], stripe_counts, _STRETCHES_PER_BYTE
    )
    counters = np.empty((len(starts), 8), np.uint64)
    for bit in range(8):
        counters[:, bit] = np.add.reduceat(
            nibbles[bit & 3] >> (bit & 4) & _LOW_OF_8, starts
        )
    bit_counts = counters.view(np.uint8).astype(np.int32)
    bit_counts = bit_counts.view(np.int64).cumsum(axis=0)[group_counts.cumsum() - 1]
    bit_counts = np.diff(bit_counts, axis=0, prepend=0).view(np.int32)
    # Subtract the contribution of the all-zero n-grams that pad each segment's last stripe.
    padding_bits = (
        mix64(np.zeros(1, np.uint64)) >> np.arange(8, dtype=np.uint64)
    ) & _ONE_PER_BYTE
    bit_counts -= (-lengths % _STRETCH).astype(np.uint8)[:, None] * padding_bits.view(
        np.uint8
    )
    return np.packbits(bit_counts > (lengths // 2).astype(np.int32)[:, None]).view(
        np.int64
    )


def _cut(starts: np.ndarray, lengths: np.ndarray, longest: int) -> Columns:
    """Split ranges into chunks of at most ``longest``; return chunk counts and chunk starts."""
    chunk_counts = -(-lengths // longest)
    return (
        chunk_counts,
        np.repeat(starts, chunk_counts) + concat_ranges(0, chunk_counts) * longest,
    )


def _hash_ngrams(columns: np.ndarray) -> np.ndarray:
    """Compute the mixed ``rolling_hash`` of each column's 4-grams by combining bigram hashes."""
    bigram_hashes = columns[:-1] * GOLDEN_GAMMA
    bigram_hashes += columns[1:]
    hashes = bigram_hashes[:-2] * _GOLDEN_SQUARED
    hashes += bigram_hashes[2:]
    return mix64(hashes)


def _count_bits(hashes: np.ndarray, nibbles: np.ndarray) -> None:
    """Count each column's hashes with bit ``4 * n + r`` set into nibble ``n`` of ``nibbles[r]``."""
    for shift, shifted in enumerate((hashes, hashes >> 1)):
        acc, second, third = (shifted & _LOW_OF_2).reshape(3, 5, -1)
        acc += second
        acc += third
        np.add.reduce(acc & _LOW_OF_4, out=nibbles[shift])
        np.add.reduce(acc >> 2 & _LOW_OF_4, out=nibbles[shift + 2])


def build_block_masks(max_distance: int, n_hashes: int) -> np.ndarray:
    """Build bit masks such that any two hashes within ``max_distance`` match under at least one.

    Each mask covers three blocks, or up to six if ``n_hashes`` is large enough to make random
    collisions common.
    """
    blocks_per_mask = 3
    required_bits = n_hashes.bit_length() + _SPARE_KEY_BITS
    while (
        blocks_per_mask < 6
        and 64 * blocks_per_mask // (blocks_per_mask + max_distance) < required_bits
    ):
        blocks_per_mask += 1
    n_blocks = blocks_per_mask + max_distance
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return np.array([*map(sum, combinations(blocks, blocks_per_mask))], np.uint64).view(
        np.int64
    )


def generate_blocking_keys(df: DataFrame, max_distance: int, count: int) -> DataFrame:
    """Return ``node`` and ``key`` rows in which any two nodes with a close ``simhash`` share a key.

    Hashes with the same key are compared after the shuffle, and only those with a match within
    ``max_distance`` are emitted. Hot keys skip the comparison and emit all their hashes. A key is
    hot if it has more than ``CROWD`` hashes in one batch, in which case it is also salted across
    partitions, or more than ``CROWD ** 2`` in total.
    ``count`` is the row count, or a slight overestimate.
    """
    masks = build_block_masks(max_distance, count)
    hot_threshold = CROWD
    tags = np.arange(len(masks)) << _FLAG_BITS
    inverted_masks = np.repeat(~masks, 1 << _FLAG_BITS)

    def compute_fast_key(tag: np.ndarray, simhash: np.ndarray) -> np.ndarray:
        key = inverted_masks.take(tag)
        key |= simhash
        key *= GOLDEN_GAMMA.view(np.int64)
        return key

    def compute_partition_key(
        node: np.ndarray, tag: np.ndarray, simhash: np.ndarray
    ) -> np.ndarray:
        key = compute_fast_key(tag, simhash)
        salted = np.flatnonzero(tag.astype(np.uint8) & _SPREAD > 0)
        key[salted] = mix64(key[salted] + mix64(node[salted]).view(np.int64)).view(
            np.int64
        )
        return key

    def group_by_key(
        tag: np.ndarray, simhash: np.ndarray, selected: np.ndarray
    ) -> Columns:
        indices = np.flatnonzero(selected)
        table = tag[indices] >> _FLAG_BITS
        key = mix64(
            simhash[indices] & masks[table] ^ mix64(masks).view(np.int64)[table]
        )
        order = np.argsort(key)
        return indices[order], key[order], run_offsets(key[order])

    def build_entries(batch: pa.RecordBatch) -> Columns:
        node, simhash = (
            np.repeat(column.to_numpy(), len(tags)) for column in batch.columns
        )
        tag = np.tile(tags, len(batch))
        indices, _, offsets = group_by_key(
            tag,
            simhash,
            frequent_hash_mask(compute_fast_key(tag, simhash), hot_threshold),
        )
        sizes = np.diff(offsets)
        tag[indices[np.repeat(sizes > hot_threshold, sizes)]] |= _CROWDED | _SPREAD
        tag[indices[offsets[:-1]]] &= ~_SPREAD
        return node, tag, simhash

    def find_candidates(
        node: np.ndarray, tag: np.ndarray, simhash: np.ndarray
    ) -> pa.RecordBatch:
        shared = frequent_hash_mask(compute_fast_key(tag, simhash), 1) | (
            tag.astype(np.uint8) & _CROWDED > 0
        )
        indices, key, offsets = group_by_key(tag, simhash, shared)
        tag = tag[indices]
        simhash = simhash[indices]
        sizes = np.diff(offsets)
        is_hot = reduce_segments(np.bitwise_or, tag, offsets) & _CROWDED > 0
        emit_mask = np.repeat(is_hot | (sizes > hot_threshold * hot_threshold), sizes)
        ends = np.repeat(offsets[1:], sizes)
        left = np.flatnonzero(~emit_mask)
        step = 1
        while len(left := left[left + step < ends[left]]):
            diff_bits = simhash[left] ^ simhash[left + step]
            close = np.flatnonzero(
                np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
            )
            matched = left[close]
            # A pair only needs emitting in its first matching table, but that check is not worth
            # its cost in large groups.
            if step < hot_threshold:
                first_table = (diff_bits[close, None] & masks == 0).argmax(axis=1)
                matched = matched[first_table == tag[matched] >> _FLAG_BITS]
            emit_mask[matched] = emit_mask[matched + step] = True
            step += 1
        return pa.record_batch(
            {"node": node[indices[emit_mask]], "key": key[emit_mask].view(np.int64)}
        )

    exchange = Exchange.sized(
        df.sparkSession, count * len(masks), 3, compute_partition_key
    )
    df = df.select("node", "simhash")
    sent = exchange.send(df, "node", lambda batches: map(build_entries, batches))
    return exchange.receive(sent, find_candidates, "node long, key long")
