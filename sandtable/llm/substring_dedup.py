"""Substring deduplication: remove passages that already occur in an earlier document.

1. Recompression assigns each window of words an anchor symbol shared by all its copies. A first
   shuffle, of about one entry per four words, finds the symbols that occur in multiple documents.
2. Only windows with those symbols can be duplicates. A second shuffle compares them by 128-bit
   fingerprint and finds those that also occur in a document with a smaller id.
3. The words in those windows are removed.

Before each shuffle, tasks resolve what they can map-side and keep the original key for at most
two documents per key and batch. This avoids skew when most documents share a passage.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.llm.arrays import (
    factorize,
    from_list_array,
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
    join_annotations,
    select_docs_with_id,
    settle,
    total_text_bytes,
    utf8_text,
    cleanup_intermediates,
    temp_column_name,
    with_struct_fields,
)
from sandtable.llm.exchange import (
    PACKED_SCHEMA,
    SETTLED,
    Columns,
    Exchange,
    by_last_column,
)
from sandtable.llm.recompression import compute_anchor_keys
from sandtable.llm.texts import Words, from_utf8, split_batches, iter_slices

_SPANS_SCHEMA = "doc_id long, starts array<long>, ends array<long>"
_BYTES_PER_ANCHOR = 16
_POSITION_BITS = 32


@cleanup_intermediates(keep_last=True)
def repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return ``doc_id`` and span ``starts`` and ``ends`` for each document with duplicate passages.

    A span is a maximal range of words (zero-based, end-exclusive) covered by windows of ``window``
    words that also occur in a document with a smaller id. Words are split on ASCII whitespace and
    compared without normalization. Repeats within a document or across duplicate rows are ignored,
    as are rows with a null id, null text, or text shorter than the window.
    Very long texts are read in full, and empty input produces empty output.
    """
    docs = select_docs_with_id(docs)
    candidates = _find_matching_spans(
        docs,
        lambda batch: _build_symbol_entries(batch, window),
        total_text_bytes(docs) // _BYTES_PER_ANCHOR,
        lambda doc, start, run_length, symbol: (
            _is_in_multiple_docs(doc, symbol),
            run_length,
        ),
    )
    spans = F.explode(F.arrays_zip("starts", "ends")).alias("span")
    n_windows = (
        candidates.select(spans)
        .agg(F.sum(F.expr("span.ends - span.starts")))
        .first()[0]
        or 0
    )
    return _find_matching_spans(
        join_annotations(docs, candidates, "inner"),
        lambda batch: _build_window_entries(batch, window),
        n_windows,
        lambda doc, start, checksum, key: (
            _is_in_earlier_doc(doc, checksum, key),
            window,
        ),
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``repeated_spans`` from each row's ``text``, and add ``n_words`` and ``n_removed``.

    Each word is removed along with its trailing whitespace, and all other text is preserved. Null
    text becomes an empty string. Duplicate rows are treated identically, and nothing is removed
    from rows with a null id. Very long texts are read in full, and empty input produces empty
    output. Existing columns with the same name as an output column are overwritten.
    """

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, starts, ends in batches:
            for chunk in iter_slices(texts):
                yield _cut(Words.of(texts[chunk]), starts[chunk], ends[chunk])

    starts_col = temp_column_name()
    ends_col = temp_column_name()
    joined = join_annotations(docs, spans.toDF("doc_id", starts_col, ends_col))
    return with_struct_fields(
        joined, remove_spans_udf.asNondeterministic()(utf8_text(), starts_col, ends_col)
    ).drop(starts_col, ends_col)


def _find_matching_spans(
    docs: DataFrame,
    build_entries: Callable[[pa.RecordBatch], Columns],
    expected_entries: int,
    match_fn: Callable[..., tuple[np.ndarray, np.ndarray | int]],
) -> DataFrame:
    """Group ``(doc, start, payload, key)`` entries by key and return each document's matched spans.

    ``match_fn`` returns a mask of the entries that produce a span, and the span lengths.
    """
    spark = docs.sparkSession
    key_exchange = Exchange.sized(spark, expected_entries, 4, by_last_column)
    doc_exchange = Exchange.sized(
        spark, expected_entries, 3, lambda doc, start, length: mix64(doc)
    )

    def emit_matches(
        doc: np.ndarray, start: np.ndarray, *rest: np.ndarray
    ) -> pa.RecordBatch:
        matched, length = match_fn(doc, start, *rest)
        matched |= rest[-1] == SETTLED
        return doc_exchange.pack(
            [doc[matched], start[matched], np.broadcast_to(length, len(doc))[matched]]
        )

    sent = key_exchange.send(
        docs, "doc_id", lambda batches: map(build_entries, split_batches(batches))
    )
    return settle(
        doc_exchange.receive(
            key_exchange.receive(sent, emit_matches, PACKED_SCHEMA),
            _merge_spans,
            _SPANS_SCHEMA,
        )
    )


def _reduce_docs_by_key(
    ufunc: np.ufunc, doc: np.ndarray, key: np.ndarray
) -> np.ndarray:
    """For each entry, return the minimum or maximum document id among entries with the same key."""
    codes, unique_indices = factorize(key)
    reduced = doc[unique_indices]
    ufunc.at(reduced, codes, doc)
    return reduced[codes]


def _is_in_multiple_docs(doc: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return _reduce_docs_by_key(np.minimum, doc, symbol) != _reduce_docs_by_key(
        np.maximum, doc, symbol
    )


def _is_in_earlier_doc(
    doc: np.ndarray, checksum: np.ndarray, key: np.ndarray
) -> np.ndarray:
    return doc > _reduce_docs_by_key(
        np.minimum, doc, factorize(checksum)[0] << _POSITION_BITS | factorize(key)[0]
    )


def _build_symbol_entries(batch: pa.RecordBatch, window: int) -> Columns:
    """Build one entry per run of consecutive windows with the same anchor symbol."""
    words = Words.of(batch["text"])
    counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    row = offsets_to_segment_ids(counts_to_offsets(counts))
    start = concat_ranges(0, counts)
    symbol = compute_anchor_keys(
        words.hashes(), words.offsets[row] + start, window
    ) | np.uint64(1)
    run_bounds = np.union1d(run_offsets(symbol), counts_to_offsets(counts))
    run_starts = run_bounds[:-1]
    doc = batch["doc_id"].to_numpy()[row[run_starts]]
    symbol = symbol[run_starts]
    resolved = (_reduce_docs_by_key(np.minimum, doc, symbol) < doc) & (
        doc < _reduce_docs_by_key(np.maximum, doc, symbol)
    )
    symbol[resolved] = SETTLED
    return doc, start[run_starts], np.diff(run_bounds), symbol


def _build_window_entries(batch: pa.RecordBatch, window: int) -> Columns:
    """Build an entry with a 128-bit fingerprint for each window that starts in the row's spans."""
    words = Words.of(batch["text"])
    row, first, end = _clip_spans(words, batch["starts"], batch["ends"], window - 1)
    row = np.repeat(row, end - first)
    position = concat_ranges(first, end - first)
    hashes = words.hashes()
    key = mix64(rolling_hash(hashes, window)[position]) | np.uint64(1)
    checksum = rolling_hash(mix64(hashes), window)[position]
    doc = batch["doc_id"].to_numpy()[row]
    resolved = _is_in_earlier_doc(doc, checksum, key)
    checksum[resolved] = key[resolved] = SETTLED
    return doc, position - words.offsets[row], checksum, key


def _clip_spans(
    words: Words, starts: pa.Array, ends: pa.Array, margin: int = 0
) -> Columns:
    """Return each span's row and its start and end indices in ``words``, clipped to its text."""
    offsets, starts = from_list_array(starts)
    row = offsets_to_segment_ids(offsets)
    first = words.offsets[row] + starts
    end = np.minimum(
        words.offsets[row] + from_list_array(ends)[1], words.offsets[row + 1] - margin
    )
    return row[first < end], first[first < end], end[first < end]


def _merge_spans(
    doc: np.ndarray, start: np.ndarray, length: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping and adjacent spans, returning one row per document."""
    codes, unique_indices = factorize(doc)
    start_keys = codes << _POSITION_BITS | start
    start_keys, end_keys = np.sort(start_keys), np.sort(start_keys + length)
    gaps = start_keys[1:] > end_keys[:-1]
    start_keys, end_keys = (
        start_keys[np.append(True, gaps)],
        end_keys[np.append(gaps, True)],
    )
    offsets = run_offsets(start_keys >> _POSITION_BITS)
    starts, ends = (
        to_list_array(offsets, keys % (1 << _POSITION_BITS))
        for keys in (start_keys, end_keys)
    )
    return pa.record_batch(
        {"doc_id": doc[unique_indices], "starts": starts, "ends": ends}
    )


def _cut(words: Words, starts: pa.Array, ends: pa.Array) -> pa.StructArray:
    row, first, end = _clip_spans(words, starts, ends)
    terminators = words.text_offsets[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], terminators[row]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[first], byte_ends - words.starts[first])] = (
        keep_mask[terminators]
    ) = False
    span_offsets = np.searchsorted(row, np.arange(len(words.offsets)))
    removed_bytes = (
        reduce_segments(np.add, byte_ends - words.starts[first], span_offsets) + 1
    )
    texts = from_utf8(
        words.text_offsets - counts_to_offsets(removed_bytes), words.data[keep_mask]
    )
    counts = np.diff(words.offsets), reduce_segments(np.add, end - first, span_offsets)
    return pa.StructArray.from_arrays(
        [texts, *counts], ["text", "n_words", "n_removed"]
    )
