"""Chi-squared divergence between the term distributions of sources in the same language.

A *group* is a (language, source) pair. Its smoothed probability for a term depends only on the
term's frequency in the group, its *count level*. The divergence of two groups therefore needs only
their contingency table: the number of terms at each pair of levels. Given an indicator matrix with
a row per term and a column per group and level, its Gram matrix contains all of these tables. That
product is a sum over blocks of terms, so each task multiplies and scores its own blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandtable.llm.arrays import factorize, offsets_to_segment_ids, run_offsets
from sandtable.llm.corpus import settle, utf8_text, cleanup_intermediates
from sandtable.llm.texts import (
    SPACE,
    Words,
    from_utf8,
    split_batches,
    extract_substrings,
    to_utf8,
)
from sandtable.operators.ordered import top_n_per_key

SCALE = 10**9
BUCKET_COUNTS = 1 << 18
BLOCK_CELLS = 1 << 20
BLOCK_COLUMNS = 512

_GROUP_COLUMNS = ["lang", "source"]
_BATCH_BYTES = 8 << 20
_COUNTS_SCHEMA = "lang string, source string, term string, count long, documents long"
_PAIRS_SCHEMA = "lang string, source string, item string, value long"
# Byte normalisation table: lowercases ASCII letters and maps all other ASCII to a space.
_TERM_BYTES = np.array(
    [
        byte if byte > 127 else byte | SPACE if chr(byte).isalpha() else SPACE
        for byte in range(256)
    ],
    np.uint8,
)


@cleanup_intermediates(keep_last=True)
def audit(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its most distinctive terms.

    Terms are runs of ASCII letters and non-ASCII characters, with ASCII letters lowercased. A
    language's vocabulary is the V terms found in at least ``min_documents`` of its rows. In a group
    or language with N occurrences of those terms, a term that occurs c times has the smoothed
    probability ``1 + SCALE * (c + 1) // (N + V)``. The chi-squared contribution of a probability p
    against a reference q is ``(p - q) ** 2 // q``.

    Where ``part`` is ``pair``, ``item`` is another source in the language and ``value`` is the
    divergence from it, summed over the vocabulary. Where ``part`` is ``term``, the items are the
    group's ``top_terms`` observed, overrepresented terms with the largest contribution against the
    language. ``rank`` starts at 1, by descending value and then by item. All arithmetic is exact.

    A null ``text``, ``lang`` or ``source`` is treated as empty, and other columns are ignored. Each
    row counts as a document, including duplicates, and is never truncated. A group without terms
    still gets its pair rows, and empty input returns no rows.
    """
    counts = settle(kept_counts(docs, min_documents))
    groups = settle(_compute_group_stats(docs, counts))
    probs_df = counts.join(groups, _GROUP_COLUMNS).withColumn(
        "p", _smoothed_probability("count", "total")
    )
    order = [F.desc("value"), "item"]

    rank = F.row_number().over(Window.partitionBy(_GROUP_COLUMNS).orderBy(*order))
    pairs_df = _compute_pair_values(probs_df, groups).withColumn("rank", rank)
    distinctive_df = probs_df.withColumn(
        "q", _smoothed_probability("lang_count", "lang_total")
    ).filter("p > q")
    distinctive_df = distinctive_df.selectExpr(
        *_GROUP_COLUMNS, "term AS item", "(p - q) * (p - q) div q AS value"
    )
    terms_df = top_n_per_key(distinctive_df, _GROUP_COLUMNS, order, top_terms, "rank")
    result_df = pairs_df.withColumn("part", F.lit("pair")).union(
        terms_df.withColumn("part", F.lit("term"))
    )
    return settle(result_df.select(*_GROUP_COLUMNS, "part", "item", "value", "rank"))


def kept_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return the per-group ``count`` and overall ``lang_count`` of each vocabulary ``term``.

    ``is_first`` is true for exactly one row per language and term.
    """
    rows = docs.select(
        *[utf8_text(name).alias(name) for name in (*_GROUP_COLUMNS, "text")]
    )
    partial_counts = rows.mapInArrow(
        lambda batches: map(_count, split_batches(batches, _BATCH_BYTES)),
        _COUNTS_SCHEMA,
    )
    aggregates = [F.sum(name).alias(name) for name in ("count", "documents")]
    term_window = Window.partitionBy("term", "lang")
    window_cols = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
        "is_first": F.col("source") == F.min("source").over(term_window),
    }
    counts = (
        partial_counts.groupBy("term", *_GROUP_COLUMNS)
        .agg(*aggregates)
        .withColumns(window_cols)
    )
    return counts.filter(F.col("documents") >= min_documents).drop("documents")


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term frequency and document frequency per group for one batch."""
    offsets, data = to_utf8(batch["text"])
    words = Words.of(from_utf8(offsets, _TERM_BYTES[data]))
    terms = extract_substrings(words.data, words.starts, words.ends).dictionary_encode()
    lang_ids, source_ids = (
        batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP_COLUMNS
    )
    group_ids, group_rows = factorize(lang_ids.astype(np.int64) << 32 | source_ids)

    row_ids = offsets_to_segment_ids(words.offsets)
    group_term_keys = (
        group_ids[row_ids] * len(terms.dictionary) + terms.indices.to_numpy()
    )
    occurrences = np.sort(group_term_keys * len(batch) + row_ids)
    key_offsets = run_offsets(occurrences // len(batch))
    group_ids, term_ids = np.divmod(
        occurrences[key_offsets[:-1]] // len(batch), max(len(terms.dictionary), 1)
    )
    stats = {
        "term": terms.dictionary.take(term_ids),
        "count": np.diff(key_offsets),
        "documents": np.diff(np.searchsorted(run_offsets(occurrences), key_offsets)),
    }
    return pa.record_batch(
        {name: batch[name].take(group_rows[group_ids]) for name in _GROUP_COLUMNS}
        | stats
    )


def _compute_group_stats(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each group's token ``total`` and its language's total, vocabulary size and buckets."""
    group_keys_df = docs.select(
        *[utf8_text(name).alias(name) for name in _GROUP_COLUMNS]
    )
    totals_df = (
        group_keys_df.unionByName(counts, allowMissingColumns=True)
        .groupBy(_GROUP_COLUMNS)
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("total"),
            F.count_if("is_first").alias("firsts"),
            F.count("term").alias("terms"),
        )
    )
    lang_window = Window.partitionBy("lang")
    return totals_df.select(
        *_GROUP_COLUMNS,
        "total",
        F.sum("total").over(lang_window).alias("lang_total"),
        F.sum("firsts").over(lang_window).alias("vocabulary"),
        (F.floor(F.sum("terms").over(lang_window) / BUCKET_COUNTS) + 1).alias(
            "buckets"
        ),
    )


def _smoothed_probability(count: str, total: str) -> Column:
    numerator = f"CAST({count} + 1 AS decimal(20, 0)) * {SCALE}"
    return F.expr(f"1 + {numerator} div greatest({total} + vocabulary, 1)")


def _compute_pair_values(probs_df: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute pairwise divergences, hash-bucketing terms so large sources or languages do not skew.
    Each bucket also gets a null-term row per group with its probability for an unseen term.
    """
    seen_df = probs_df.select(
        *_GROUP_COLUMNS, "term", "count", "p", F.pmod(F.xxhash64("term"), "buckets")
    )
    bucket_ids = F.explode(F.sequence(F.lit(0), F.col("buckets") - 1))
    unseen_df = groups.select(
        *_GROUP_COLUMNS,
        F.lit(None),
        F.lit(0),
        _smoothed_probability("0", "total"),
        bucket_ids,
    )
    buckets = (
        seen_df.union(unseen_df)
        .toDF(*seen_df.columns[:-1], "bucket")
        .groupBy("lang", "bucket")
    )
    scored_df = buckets.applyInArrow(_score_bucket, _PAIRS_SCHEMA)
    return scored_df.groupBy(*_GROUP_COLUMNS, "item").agg(F.sum("value").alias("value"))


def _score_bucket(rows: pa.Table) -> pa.Table:
    groups = rows.filter(pc.field("count") == 0)
    seen = rows.filter(pc.field("count") > 0)
    group_ids = pc.index_in(
        seen["source"], groups["source"].combine_chunks()
    ).to_numpy()
    term_ids = seen["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    count = seen["count"].to_numpy()
    # The leading columns represent level 0 of each group; the rest represent the observed levels.
    levels, level_rows = factorize(count * len(groups) + group_ids)
    column_groups = np.append(np.arange(len(groups)), group_ids[level_rows])
    probs = np.append(groups["p"].to_numpy(), seen["p"].to_numpy()[level_rows])

    # Sort by total frequency, since terms of similar frequency share most of their levels.
    order = np.lexsort([term_ids, np.bincount(term_ids, count)[term_ids]])
    divergences = np.zeros((len(groups), len(groups)), np.int64)
    joint_counts = iter_joint_counts(
        run_offsets(term_ids[order]), levels[order], column_groups, len(groups)
    )
    for left, right, num_terms in joint_counts:
        chi2 = (probs[left] - probs[right]) ** 2 // probs[right]
        np.add.at(
            divergences.ravel(),
            column_groups[left] * len(groups) + column_groups[right],
            num_terms * chi2,
        )
    source_ids, item_ids = np.nonzero(~np.eye(len(groups), dtype=bool))
    pairs = (
        groups.select(_GROUP_COLUMNS)
        .take(source_ids)
        .append_column("item", groups["source"].take(item_ids))
    )
    return pairs.append_column("value", pa.array(divergences[source_ids, item_ids]))


def iter_joint_counts(
    offsets: np.ndarray, levels: np.ndarray, column_groups: np.ndarray, num_groups: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield column pairs with partial counts of the terms they share; a pair may be repeated.

    ``offsets`` segments ``levels`` by term. Column ``g`` is level 0 of group ``g``, level ``i`` is
    column ``num_groups + i``, and ``column_groups`` maps each column to its group. Terms are split
    recursively until a block has few columns and few enough rows for exact float32 counts.
    """
    unique_levels, level_indices = np.unique(levels, return_inverse=True)
    num_terms = len(offsets) - 1
    num_columns = num_groups + len(unique_levels)
    if num_terms > 1 and (
        num_terms * num_columns > BLOCK_CELLS
        or len(unique_levels) > max(BLOCK_COLUMNS, 2 * num_groups)
    ):
        mid = num_terms // 2
        mid_offset = offsets[num_terms // 2]
        yield from iter_joint_counts(
            offsets[: mid + 1], levels[:mid_offset], column_groups, num_groups
        )
        yield from iter_joint_counts(
            offsets[mid:] - mid_offset, levels[mid_offset:], column_groups, num_groups
        )
        return
    indicators = np.zeros((num_terms, num_columns), np.float32)
    term_ids = offsets_to_segment_ids(offsets)
    indicators[:, :num_groups] = 1
    indicators[term_ids, column_groups[num_groups + levels]] = 0
    indicators[term_ids, num_groups + level_indices] = 1
    column_ids = np.append(np.arange(num_groups), num_groups + unique_levels)
    for start in range(0, num_columns, BLOCK_COLUMNS):
        product = indicators[:, start : start + BLOCK_COLUMNS].T @ indicators
        left, right = np.nonzero(product)
        yield column_ids[start + left], column_ids[right], product[left, right].astype(
            np.int64
        )
