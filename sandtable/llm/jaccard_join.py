"""An exact Jaccard self-join on word n-grams, using prefix filtering (Xiao et al., 2008).

Each document's n-grams are sorted by ascending frequency. Two documents that meet the threshold
must share an n-gram in the short prefixes of these lists, so only prefixes are joined. The length
and positional filters apply in that join, and the suffix filter just before a pair is verified.
The join also compares the sets' parity bitmaps (Sandes et al., 2020): each differing bit implies
an unmatched n-gram, which prunes most pairs in a large group that fall just below the threshold.

N-grams that occur in only one document sort first and cannot match, so they are only counted.
Most documents have no other n-grams in their prefix and never enter the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.llm.arrays import (
    factorize,
    from_list_array,
    look_up,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    rolling_hash,
    run_offsets,
    to_list_array,
)
from sandtable.llm.corpus import (
    select_docs_with_id,
    keep_representatives,
    settle,
    cleanup_intermediates,
)
from sandtable.llm.exchange import PACKED_SCHEMA, Columns, Exchange
from sandtable.llm.linkage import Traits, find_linked_components, with_both
from sandtable.llm.texts import Words, split_batches
from sandtable.operators.hints import join_skewed

HOT_FREQUENCY = 256

_MAX_HOT_GRAMS = 1 << 20
_HOT_GRAM_BATCH_THRESHOLD = 3
_BATCH_BYTES = 4 << 20
_SUFFIX_DEPTH = 2
_PARITY_WORDS = 8
_PARITY_FIELDS = [f"parity_{word}" for word in range(_PARITY_WORDS)]
# An n-gram's rank (its sort key) is its frequency class followed by its fingerprint.
_FINGERPRINT_BITS = 56
_CLASSES_PER_OCTAVE = 3


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity of ``part / whole``, with filters in integer arithmetic."""

    part: int
    whole: int

    def prefix(self, size: Column) -> Column:
        """Return the length of the prefix that must share an element with any similar set."""
        min_overlap = F.call_function(
            "div", size * self.part + self.whole - 1, F.lit(self.whole)
        )
        return size - min_overlap + 1

    def reached(self, overlap: Column | int, total_size: Column | int) -> Column | bool:
        """Check whether ``overlap`` meets the threshold for two sets with ``total_size`` elements."""
        return overlap * (self.whole + self.part) >= total_size * self.part

    def may_link(self, a: Traits, b: Traits) -> Column:
        """Apply the length, positional and bitmap filters at two sets' first shared n-gram."""
        min_size = F.least(a["size"], b["size"])
        max_size = F.greatest(a["size"], b["size"])
        total_size = a["size"] + b["size"]
        positional_bound = F.least(a["size"] - a["position"], b["size"] - b["position"])
        hamming_distance = sum(
            F.bit_count(a[field].bitwiseXOR(b[field])) for field in _PARITY_FIELDS
        )
        bitmap_bound = F.shiftright(
            total_size - hamming_distance - a["private"] - b["private"], 1
        )
        return (
            (min_size * self.whole >= max_size * self.part)
            & self.reached(positional_bound, total_size)
            & self.reached(bitmap_bound, total_size)
        )


@cleanup_intermediates(keep_last=True)
def find_near_copies(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and number of ``rows``.

    A document is represented as its set of ``width``-word n-grams, with A-Z lowercased; a shorter
    text is a single n-gram. Documents are linked if their Jaccard similarity is at least
    ``similarity``, and ``component_id`` is the smallest id in the connected component. N-grams are
    compared by 56-bit fingerprints; no other step is approximate.

    Texts that are null or contain no words are never linked. Repeated rows are reported once,
    rows without an id are excluded, and no other column is read.
    Very long texts are not truncated, and empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    threshold = JaccardThreshold(
        *Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
    )
    docs = select_docs_with_id(docs)
    summaries = settle(
        docs.mapInArrow(
            lambda batches: (
                _summarize_sets(batch, width)
                for batch in split_batches(batches, _BATCH_BYTES)
            ),
            "doc_id long, size long, name long, check long, hot array<long>, counts array<long>",
        )
    )
    members = settle(_with_representatives(summaries))
    representatives = members.filter("doc_id = node").select("node", "size")

    sets = _rank_shared_ngrams(docs, summaries, width).join(representatives, "node")
    unshared_count = F.greatest(F.col("size") - F.size("ranks"), F.lit(0))
    sets = sets.withColumns(
        {
            "private": unshared_count,
            "prefix": threshold.prefix(F.col("size")) - unshared_count,
        }
    )
    sets = settle(sets.filter(F.col("prefix") > 0))

    components = find_linked_components(
        _build_prefix_postings(sets, threshold),
        threshold.may_link,
        lambda pairs: with_both(pairs, sets.drop("private", "parity")).mapInArrow(
            lambda batches: _verify_pairs(batches, threshold), "node long, lower long"
        ),
    )
    labelled = members.join(components, "node", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "node").alias("component_id"),
        "rows",
    )
    return settle(labelled)


def drop_near_duplicates(docs: DataFrame, near_duplicates: DataFrame) -> DataFrame:
    """Keep one row of the document with the smallest id in each component, with all columns.

    Documents without words and rows without an id are all kept.
    """
    flagged = near_duplicates.withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )
    return keep_representatives(
        docs, flagged.filter(~F.col("kept") | (F.col("rows") > 1))
    )


def _build_prefix_postings(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Build one posting per prefix n-gram of each set. A posting is dropped if too few n-grams
    follow it to match even the smallest set with that n-gram in its prefix."""
    prefixes = F.posexplode(F.slice("ranks", 1, F.col("prefix").cast("int"))).alias(
        "index", "key"
    )
    postings = sets.select("*", prefixes).withColumn(
        "position", F.col("private") + F.col("index")
    )
    key_stats = postings.groupBy("key").agg(
        F.min("size").alias("smallest"), F.count("*").alias("sets")
    )
    postings = join_skewed(
        postings, settle(key_stats.filter(F.col("sets") > 1).drop("sets")), "key"
    )
    size = F.col("size")
    postings = postings.filter(
        threshold.reached(size - F.col("position"), size + F.col("smallest"))
    )
    parity_cols = [
        F.col("parity")[word].alias(name) for word, name in enumerate(_PARITY_FIELDS)
    ]
    traits = F.struct("position", "size", "private", *parity_cols)
    return settle(postings.select("key", "node", traits.alias("traits")))


def _build_ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment offsets and the distinct n-gram fingerprints of each text."""
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(lengths + padding - width + 1, 0)
    ngrams = rolling_hash(hashes, width)[
        concat_ranges(counts_to_offsets(lengths + padding)[:-1], counts)
    ]
    ngrams = (mix64(ngrams) >> np.uint64(64 - _FINGERPRINT_BITS)).view(np.int64)
    return _sort_and_dedup_segments(counts_to_offsets(counts), ngrams)


def _sort_and_dedup_segments(
    offsets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each segment in place and return the deduplicated offsets and values."""
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    is_first = np.zeros(len(values) + 1, bool)
    is_first[run_offsets(values)] = is_first[offsets] = True
    return counts_to_offsets(is_first)[offsets], values[is_first[:-1]]


def _summarize_sets(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return each set's size and 128-bit hash. The first row also lists the batch's hot n-grams."""
    offsets, ngrams = _build_ngram_sets(batch["text"], width)
    distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
    is_hot = counts >= _HOT_GRAM_BATCH_THRESHOLD
    hot_offsets = np.append(0, np.full(len(batch), is_hot.sum()))
    hashes = mix64(ngrams)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": np.diff(offsets),
            "name": reduce_segments(np.add, hashes, offsets).view(np.int64),
            "check": reduce_segments(np.add, mix64(hashes), offsets).view(np.int64),
            "hot": to_list_array(hot_offsets, distinct_ngrams[is_hot]),
            "counts": to_list_array(hot_offsets, counts[is_hot]),
        }
    )


def _with_representatives(summaries: DataFrame) -> DataFrame:
    """Assign each document a representative ``node``: the smallest id with the same n-gram set."""
    key_cols = ["size", "name", "check"]
    docs = summaries.groupBy("doc_id").agg(
        F.max(F.struct(*key_cols)).alias("set"), F.count("*").alias("rows")
    )
    docs = docs.select("doc_id", "rows", "set.*")
    min_ids = (
        docs.filter(F.col("size") > 0)
        .groupBy(*key_cols)
        .agg(F.min("doc_id").alias("first"))
    )
    return join_skewed(docs, min_ids, key_cols, "left").select(
        "doc_id", "rows", "size", F.coalesce("first", "doc_id").alias("node")
    )


def _rank_shared_ngrams(docs: DataFrame, summaries: DataFrame, width: int) -> DataFrame:
    """Return each ``node`` with the sorted ``ranks`` of its n-grams that also occur in other rows.

    N-grams are grouped to compute their document frequency. Hot n-grams would cause skew, so they
    are partitioned by document and ranked by the counts in ``summaries``. Any consistent global
    order gives correct results.
    """
    frequent = summaries.select(F.inline(F.arrays_zip("hot", "counts")))
    frequent = frequent.groupBy("hot").agg(F.sum("counts").alias("n"))
    frequent = frequent.filter(F.col("n") >= HOT_FREQUENCY).orderBy(F.desc("n"), "hot")
    frequent = frequent.limit(_MAX_HOT_GRAMS).toArrow().sort_by("hot")
    hot_ngrams = frequent["hot"].to_numpy()
    hot_counts = frequent["n"].to_numpy()

    def partition_hash(doc: np.ndarray, ngram: np.ndarray) -> np.ndarray:
        is_hot = look_up(hot_ngrams, hot_counts, ngram, 0) > 0
        return np.where(
            is_hot, mix64(doc).view(np.int64), ngram << 64 - _FINGERPRINT_BITS
        )

    total_ngrams = summaries.agg(F.sum("size")).first()[0] or 0
    ngram_exchange = Exchange.sized(docs.sparkSession, total_ngrams, 2, partition_hash)
    doc_exchange = Exchange.sized(
        docs.sparkSession, total_ngrams, 2, lambda doc, rank: mix64(doc)
    )

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, _BATCH_BYTES):
            offsets, ngrams = _build_ngram_sets(batch["text"], width)
            yield batch["doc_id"].to_numpy()[offsets_to_segment_ids(offsets)], ngrams

    def rank_ngrams(doc: np.ndarray, ngram: np.ndarray) -> pa.RecordBatch:
        codes, unique_idx = factorize(ngram)
        hot_frequency = look_up(hot_ngrams, hot_counts, ngram[unique_idx], 0)
        frequency = np.where(hot_frequency > 0, hot_frequency, np.bincount(codes))[
            codes
        ]
        is_shared = frequency > 1
        freq_class = (np.log2(frequency[is_shared] + 0.5) * _CLASSES_PER_OCTAVE).astype(
            np.int64
        )
        return doc_exchange.pack(
            [doc[is_shared], freq_class << _FINGERPRINT_BITS | ngram[is_shared]]
        )

    ranked = ngram_exchange.receive(
        ngram_exchange.send(docs, "doc_id", build_entries), rank_ngrams, PACKED_SCHEMA
    )
    return doc_exchange.receive(
        ranked, _collect_ranks, "node long, ranks array<long>, parity array<long>"
    )


def _collect_ranks(doc: np.ndarray, rank: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(doc)
    offsets = run_offsets(doc[order])
    nodes = doc[order[offsets[:-1]]]
    offsets, ranks = _sort_and_dedup_segments(offsets, rank[order])
    parity = np.zeros(len(nodes) * _PARITY_WORDS, np.int64)
    word_idx = (
        offsets_to_segment_ids(offsets) * _PARITY_WORDS + (ranks >> 6) % _PARITY_WORDS
    )
    np.bitwise_xor.at(parity, word_idx, 1 << (ranks & 63))
    bitmaps = to_list_array(np.arange(len(nodes) + 1) * _PARITY_WORDS, parity)
    return pa.record_batch(
        {"node": nodes, "ranks": to_list_array(offsets, ranks), "parity": bitmaps}
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], threshold: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    def iter_sets(side: pa.StructArray) -> Iterator[tuple[np.ndarray, int, int]]:
        offsets, ranks = from_list_array(side.field("ranks"))
        sizes = side.field("size").to_pylist()
        prefix_lens = side.field("prefix").to_pylist()
        return zip(np.split(ranks, offsets[1:-1]), sizes, prefix_lens)

    for batch in batches:
        is_match = [
            _meets_threshold(a, b, threshold)
            for a, b in zip(iter_sets(batch["a"]), iter_sets(batch["b"]))
        ]
        yield batch.select(["node", "lower"]).filter(pa.array(is_match, pa.bool_()))


def _meets_threshold(
    first: tuple[np.ndarray, int, int],
    second: tuple[np.ndarray, int, int],
    threshold: JaccardThreshold,
) -> bool:
    (a, a_size, a_prefix), (b, b_size, b_prefix) = first, second
    split_rank = min(a[a_prefix - 1], b[b_prefix - 1])
    a_split = a.searchsorted(split_rank, "right")
    b_split = b.searchsorted(split_rank, "right")
    prefix_overlap = _intersection_size(a[:a_split], b[:b_split])
    suffixes = (a[a_split:], b[b_split:])
    return threshold.reached(
        prefix_overlap + suffix_bound(*suffixes), a_size + b_size
    ) and threshold.reached(
        prefix_overlap + _intersection_size(*suffixes), a_size + b_size
    )


def _intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def suffix_bound(a: np.ndarray, b: np.ndarray, depth: int = _SUFFIX_DEPTH) -> int:
    """Return an upper bound on two sorted sets' overlap by recursively splitting them at pivots."""
    if not (depth and len(a) and len(b)):
        return min(len(a), len(b))
    a_pivot = len(a) // 2
    b_pivot = int(b.searchsorted(a[a_pivot]))
    matched = int(b_pivot < len(b) and b[b_pivot] == a[a_pivot])
    left_bound = suffix_bound(a[:a_pivot], b[:b_pivot], depth - 1)
    return (
        left_bound
        + matched
        + suffix_bound(a[a_pivot + 1 :], b[b_pivot + matched :], depth - 1)
    )
