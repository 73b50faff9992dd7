"""Corpus-wide exact and near-duplicate line removal.

Lines are normalized before comparison: letters are lowercased, digits become zero, and runs of
other characters collapse to one space. A single pass computes a sketch of every line, and exact
duplicates are reduced to their first occurrence. The remaining lines are joined on SimHash blocks,
which finds the closest duplicates, and on MinHash bands, because changing one word can flip many
SimHash bits. Text is fetched only for candidates, and all candidates are verified by edit distance.
"""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.llm.arrays import (
    frequent_hash_mask,
    from_list_array,
    mix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    rolling_hash,
    run_offsets,
    to_list_array,
)
from sandtable.llm.corpus import (
    join_annotations,
    select_docs_with_id,
    settle,
    bitmap_join,
    split_by_keys,
    utf8_text,
    cleanup_intermediates,
    temp_column_name,
    with_struct_fields,
)
from sandtable.llm.edit_distance import are_similar
from sandtable.llm.exchange import Columns, Exchange
from sandtable.llm.linkage import (
    PIVOT_GROWTH,
    Traits,
    find_linked_components,
    merge_components,
    with_both,
)
from sandtable.llm.minhash import shared_bands, compute_signatures
from sandtable.llm.simhash import generate_blocking_keys, compute_simhashes
from sandtable.llm.texts import normalize_texts, split_batches
from sandtable.operators.hints import join_skewed
from sandtable.session import empty_table

_SKETCH_BYTES = 1 << 19
_MAX_HAMMING_DISTANCE = 3
_MAX_NGRAM_WIDTH = 16
# Line states: a candidate for its group's first occurrence (_FIRST), that same position seen in a
# duplicate input row (_REPEATED), or a later occurrence to be removed (_LOST).
_FIRST, _REPEATED, _LOST = range(3)
_PAIRS_SCHEMA = "node long, lower long"
_SKETCH_SCHEMA = (
    "doc_id long, line_no long, length long, name long, simhash long, signature binary"
)


@cleanup_intermediates(keep_last=True)
def repeated_lines(
    docs: DataFrame,
    max_distance: int | None = None,
    similarity: float = 0.8,
    exact: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line_numbers`` for each document with lines to remove.

    Two lines match if ``1 - edit_distance / max_length`` is at least ``similarity``. Only the
    first occurrence in each connected component is kept, ordered by id and then line number.
    There are no false positives, and matches whose SimHashes are within 3 bits are always found.
    Other matches are found with the probability documented in ``minhash``, which is suitable for
    a similarity of 0.8 or higher. If ``max_distance`` is set, only lines whose SimHashes are
    within that Hamming distance can match.

    With ``exact``, all matches are found using an n-gram prefix filter. The filter is selective
    for a similarity of about 0.93 or higher. At 0.8 it compares most lines of similar length.

    Lines are split on line feeds, and lines with no letters or digits are always kept. Duplicate
    rows count as one document. Null texts and rows without an id are ignored.
    Long lines are not truncated, so comparison is quadratic in line length in the worst case.
    Empty input returns no rows.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    radius = _MAX_HAMMING_DISTANCE if max_distance is None else max_distance

    def is_candidate_pair(a: Traits, b: Traits) -> Column:
        lengths = a["length"], b["length"]
        similar_length = F.least(*lengths) / F.greatest(*lengths) >= similarity
        # Long lines in the same language often share SimHash blocks despite a large Hamming distance.
        within_radius = F.bit_count(a["simhash"].bitwiseXOR(b["simhash"])) <= radius
        return similar_length & (within_radius | ~a["by_blocks"])

    def verify(pairs: DataFrame) -> DataFrame:
        return with_both(pairs, texts).mapInArrow(
            lambda batches: _verify_pairs(batches, similarity), _PAIRS_SCHEMA
        )

    def select_features(node_col: str, struct_col: str) -> DataFrame:
        return lines.select("node", F.struct("length", "simhash", by_ngrams)).toDF(
            node_col, struct_col
        )

    def get_candidate_nodes(pairs: DataFrame, postings: DataFrame) -> DataFrame:
        endpoints = pairs.select(F.explode(F.array("node", "lower")).alias("node"))
        return endpoints.union(postings.select("node"))

    docs = select_docs_with_id(docs)
    lines = settle(_compute_sketches(docs, similarity))
    num_lines = lines.count()
    exact_duplicates = settle(
        _find_duplicate_lines(lines, ["name", "simhash"], num_lines)
    )
    unique_lines = bitmap_join(lines, exact_duplicates, "node", "left_anti")
    by_blocks, by_ngrams = (F.lit(flag).alias("by_blocks") for flag in (True, False))

    pairs, pivots = empty_table(docs.sparkSession, _PAIRS_SCHEMA), 0
    if exact:
        texts = settle(_get_normalized_lines(docs, unique_lines))
        postings = settle(_prefix_filter_keys(texts, similarity)).select("*", by_ngrams)
    else:
        postings = settle(generate_blocking_keys(unique_lines, radius, num_lines))
        postings = postings.select("node", F.array("key").alias("keys"), by_blocks)
        if max_distance is None:
            band_matches = settle(shared_bands(unique_lines))
            postings = postings.union(
                band_matches.select("node", "keys", by_ngrams).filter("lower IS NULL")
            )
            pairs, pivots = band_matches.select("node", "lower").dropna(), PIVOT_GROWTH
        # From here on, only lines that share a block or band with another line are needed.
        lines = settle(
            bitmap_join(
                lines.drop("name", "signature"),
                get_candidate_nodes(pairs, postings),
                "node",
            )
        )
        pairs = join_skewed(
            join_skewed(pairs, select_features("node", "a"), "node"),
            select_features("lower", "b"),
            "lower",
        )
        pairs = settle(
            pairs.filter(is_candidate_pair(F.col("a"), F.col("b"))).select(
                "node", "lower"
            )
        )
        texts = settle(
            _get_normalized_lines(
                docs, bitmap_join(lines, get_candidate_nodes(pairs, postings), "node")
            )
        )

    components = merge_components(
        pairs.toDF("node", "component").limit(0), verify(pairs)
    )
    # SimHash block keys sort after a line's other keys, so lines that share both kinds are compared
    # under a non-block key.
    features = (
        F.col("traits").withField("by_blocks", F.col("by_blocks")).alias("traits")
    )
    postings = join_skewed(
        _unresolved_posting_lists(postings, components),
        select_features("node", "traits"),
        "node",
    )
    postings = settle(postings.select("key", "node", features))
    components = find_linked_components(
        postings, is_candidate_pair, verify, components, pivots
    )
    near_duplicates = _find_duplicate_lines(
        join_skewed(lines, components, "node"), ["component"], components.count()
    )
    lines_to_remove = exact_duplicates.union(near_duplicates).filter("is_lost")
    line_numbers = F.sort_array(F.collect_set("line_no")).alias("line_numbers")
    return settle(lines_to_remove.groupBy("doc_id").agg(line_numbers))


def remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove lines found by ``repeated_lines`` from ``text``; add ``n_lines`` and ``n_removed``.

    A null or empty text becomes an empty string with zero lines. Duplicate rows have the same
    lines removed, and rows without an id keep all their lines.
    Long texts are not truncated, and empty input returns no rows. Input columns with the same
    name as an output column are overwritten.
    """

    @F.arrow_udf("text string, n_lines long, n_removed long")
    def remove_lines_udf(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
        lines, offsets, removed_idx, _ = _select_lines(texts, line_numbers)
        keep_mask = np.ones(len(lines), bool)
        keep_mask[removed_idx] = False
        kept_offsets = counts_to_offsets(keep_mask)[offsets]
        cleaned_texts = pc.binary_join(
            to_list_array(kept_offsets, lines.filter(keep_mask)), "\n"
        )
        line_counts = np.diff(offsets) * (pc.binary_length(texts).to_numpy() > 0)
        columns = [cleaned_texts, line_counts, np.diff(offsets - kept_offsets)]
        return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_removed"])

    line_numbers_col = temp_column_name()
    annotated = join_annotations(docs, duplicates.toDF("doc_id", line_numbers_col))
    return with_struct_fields(
        annotated, remove_lines_udf.asNondeterministic()(utf8_text(), line_numbers_col)
    ).drop(line_numbers_col)


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)[0]
    return character.lower()[0] if category in "LM" else "0" if category == "N" else " "


def _compute_sketches(docs: DataFrame, similarity: float) -> DataFrame:
    """Return a sketch of each non-blank line. ``name`` (a content hash) and ``simhash`` identify
    the normalized text. ``node`` is a unique id that is stable only after materialization.
    """

    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_lines = pc.split_pattern(batch["text"], "\n")
        line_counts = doc_lines.value_lengths().to_numpy()
        offsets, code_points = normalize_texts(
            doc_lines.flatten(), _normalize_character
        )
        non_blank = np.diff(offsets) > 0
        offsets = offsets[np.append(non_blank, True)]
        buffer = memoryview(code_points)
        hashes = [
            xxhash.xxh3_64_intdigest(buffer[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), line_counts)[non_blank],
                "line_no": concat_ranges(0, line_counts)[non_blank],
                "length": np.diff(offsets) - 1,
                "name": np.array(hashes, np.uint64).view(np.int64),
                "simhash": compute_simhashes(offsets, code_points),
                "signature": compute_signatures(offsets, code_points, similarity),
            }
        )

    lines = docs.mapInArrow(
        lambda batches: map(sketch_batch, split_batches(batches, _SKETCH_BYTES)),
        _SKETCH_SCHEMA,
    )
    return lines.withColumn("node", F.monotonically_increasing_id())


def _find_duplicate_lines(lines: DataFrame, group: list[str], count: int) -> DataFrame:
    """Return all but the first node of each group, out of ``count`` input nodes.

    Every later (``doc_id``, ``line_no``) position has ``is_lost`` set on at least one of its
    nodes. The first position never does, even if its input row is duplicated.

    Only a group's first line in each batch is shuffled by group key, so large groups avoid skew.
    """

    def partition_hash(
        node: np.ndarray, state: np.ndarray, group_key: np.ndarray, *_: np.ndarray
    ) -> np.ndarray:
        return mix64(np.where(state == _FIRST, group_key, node))

    def mark_batch_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            node, *columns = (column.to_numpy() for column in batch.columns)
            yield node, _resolve_line_states(
                node, np.full(len(node), _FIRST), *columns
            ), *columns

    def select_duplicates(node: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        state = _resolve_line_states(node, *columns)
        arrays = [node, *columns[-2:], state == _LOST]
        column_names = ["node", "doc_id", "line_no", "is_lost"]
        return pa.record_batch(arrays, column_names).filter(state != _FIRST)

    exchange = Exchange.sized(lines.sparkSession, count, len(group) + 4, partition_hash)
    map_output = exchange.send(
        lines.select("node", *group, "doc_id", "line_no"), "node", mark_batch_duplicates
    )
    return exchange.receive(
        map_output,
        select_duplicates,
        "node long, doc_id long, line_no long, is_lost boolean",
    )


def _resolve_line_states(
    node: np.ndarray, state: np.ndarray, *columns: np.ndarray
) -> np.ndarray:
    """Return updated line states, leaving only the earliest ``_FIRST`` candidate in each group."""
    *group_keys, doc_id, line_no = columns
    candidates = np.flatnonzero(
        frequent_hash_mask(mix64(group_keys[0]), 1) & (state == _FIRST)
    )
    candidates = candidates[
        np.lexsort(
            [column[candidates] for column in (node, line_no, doc_id, *group_keys)]
        )
    ]
    offsets = np.unique(
        np.concatenate([run_offsets(column[candidates]) for column in group_keys])
    )
    first_idx = np.repeat(candidates[offsets[:-1]], np.diff(offsets))
    state = state.copy()
    state[candidates[candidates != first_idx]] = _REPEATED
    state[
        candidates[
            (doc_id[candidates] != doc_id[first_idx])
            | (line_no[candidates] != line_no[first_idx])
        ]
    ] = _LOST
    return state


def _unresolved_posting_lists(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Explode ``keys`` into one row per ``key``, keeping keys that span multiple components."""
    key = F.explode("keys").alias("key")
    component = F.coalesce("component", "node")
    grouped = (
        join_skewed(postings, components, "node", "left")
        .select("node", "component", key)
        .groupBy("key")
    )
    unresolved_keys = grouped.agg(
        (F.min(component) < F.max(component)).alias("open")
    ).filter("open")
    unresolved_keys = settle(unresolved_keys.select("key"))
    prefiltered, _ = split_by_keys(
        postings.select("node", "by_blocks", key), unresolved_keys, "key"
    )
    return join_skewed(prefiltered, unresolved_keys, "key", "left_semi")


def _prefix_filter_keys(texts: DataFrame, similarity: float) -> DataFrame:
    """Return ``keys`` per ``node`` such that any two similar texts share one (Xiao et al., 2008).

    One edit changes at most ``width`` n-grams, and ``width`` is chosen so that a padded text has
    more n-grams than the allowed edits can change. The smallest n-gram hash shared by two similar
    texts is therefore among the first ``width * max_edits + 1`` sorted hashes of each.
    """
    width = int(1 / max(1 - similarity, 1 / _MAX_NGRAM_WIDTH))
    padding = "\n" * (width - 1)

    def compute_prefix(text: str) -> np.ndarray:
        code_points = np.frombuffer(
            f"{padding}{text}{padding}".encode("utf-32-le"), "<u4"
        )
        max_edits = int(len(text) / similarity) - len(text) + 1
        return np.unique(mix64(rolling_hash(code_points, width)).view(np.int64))[
            : width * max_edits + 1
        ]

    @F.arrow_udf("array<long>")
    def prefix_keys_udf(lines: pa.Array) -> pa.Array:
        return pa.array([*map(compute_prefix, lines.to_pylist())], pa.list_(pa.int64()))

    return texts.select(
        "node", prefix_keys_udf.asNondeterministic()("text").alias("keys")
    )


def _select_lines(
    texts: pa.Array, line_numbers: pa.ListArray
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened lines of all texts, each text's offset into them, the indices of the
    requested lines, and a mask of which ``line_numbers`` are in bounds."""
    doc_lines = pc.split_pattern(texts, "\n")
    offsets, (list_offsets, line_numbers) = doc_lines.offsets.to_numpy().astype(
        np.int64
    ), from_list_array(line_numbers)
    text_idx = offsets_to_segment_ids(list_offsets)
    line_idx = offsets[text_idx] + line_numbers
    in_bounds = line_idx < offsets[text_idx + 1]
    return doc_lines.flatten(), offsets, line_idx[in_bounds], in_bounds


def _get_normalized_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``node`` and normalized ``text`` of the given lines."""

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            all_lines, _, line_idx, in_bounds = _select_lines(
                batch["text"], batch["line_no"]
            )
            offsets, code_points = normalize_texts(
                all_lines.take(line_idx), _normalize_character
            )
            decoded = str(code_points, "utf-32-le")
            texts = pa.array(
                [decoded[start : end - 1] for start, end in pairwise(offsets.tolist())],
                pa.string(),
            )
            nodes = from_list_array(batch["node"])[1][in_bounds]
            yield pa.record_batch({"node": nodes, "text": texts}).filter(
                np.diff(offsets) > 0
            )

    lines_by_doc = lines.groupBy("doc_id").agg(
        F.collect_list(F.struct("line_no", "node")).alias("lines")
    )
    lines_by_doc = settle(lines_by_doc.select("doc_id", "lines.line_no", "lines.node"))
    return join_annotations(docs, lines_by_doc, "inner").mapInArrow(
        extract_lines, "node long, text string"
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [batch[side].field("text").to_pylist() for side in "ab"]
        is_match = are_similar([*zip(*texts)], similarity)
        yield batch.select(["node", "lower"]).filter(pa.array(is_match, pa.bool_()))
