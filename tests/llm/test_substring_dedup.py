"""Tests for substring deduplication against a brute-force index of all word windows."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sandtable.llm import recompression, substring_dedup
from sandtable.llm.arrays import mix64
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    mutate_text,
    random_text,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_rows_equal, to_tuples


def sample_rows():
    rng = random.Random(5)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 100_000)
    texts = [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(80)
    ]
    texts += [mutate_text(rng, passage, num_edits) for num_edits in range(40)]
    texts += [random_text(rng, rng.randrange(80), vocabulary=2) for _ in range(80)]
    texts += [
        pattern * repeats
        for pattern in ("a ", "a b ", "a a b\n")
        for repeats in (4, 7, 12, 13, 14, 90)
    ]
    texts += [
        long_text,
        mutate_text(rng, long_text, 50),
        passage.upper(),
        passage.replace(" ", "\r\n"),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (0, texts[0]), (None, passage), *EDGE_CASE_ROWS]


def brute_force(rows, window):
    def enumerate_windows(text):
        words = split_words(text)
        return enumerate(zip(*[words[shift:] for shift in range(window)]))

    min_doc_ids = {}
    for doc_id, text in rows:
        if doc_id is not None:
            for _, words in enumerate_windows(text):
                min_doc_ids[words] = min(min_doc_ids.get(words, doc_id), doc_id)
    for doc_id, text in rows:
        starts = [
            pos
            for pos, words in enumerate_windows(text)
            if doc_id is not None and min_doc_ids[words] < doc_id
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        remaining_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        yield doc_id, remaining_words, len(remaining_words) + len(
            removed_positions
        ), len(removed_positions)


@pytest.mark.parametrize("window", [1, 13, 50])
def test_removal_matches_brute_force(spark, window):
    rows = sample_rows()
    docs = with_clashing_columns(corpus(spark, rows))
    deduped_df = substring_dedup.remove_spans(
        docs, substring_dedup.repeated_spans(docs, window)
    )
    words_expr = r"regexp_extract_all(text, '[^ \\t-\\r]+', 0)"
    assert_rows_equal(
        deduped_df.selectExpr("doc_id", words_expr, "n_words", "n_removed"),
        brute_force(rows, window),
    )
    assert set(deduped_df.columns) == {*docs.columns, "n_words"}


def test_spans_are_maximal_and_removal_preserves_remaining_whitespace(spark):
    docs = corpus(spark, [(1, "a b c d e"), (2, " x\n\na b c  y\tz b c d e \n")])
    spans_df = substring_dedup.repeated_spans(docs, 3)
    assert to_tuples(spans_df) == [(2, [1, 6], [4, 10])]
    deduped_df = substring_dedup.remove_spans(docs, spans_df)
    assert_rows_equal(deduped_df, [(1, "a b c d e", 5, 0), (2, " x\n\ny\tz ", 10, 7)])


def test_handles_empty_input_and_duplicate_doc_ids(spark):
    assert substring_dedup.repeated_spans(corpus(spark, [])).isEmpty()
    docs = corpus(spark, [(1, "a b"), (2, "x y a b"), (2, "x y z")])
    deduped_df = substring_dedup.remove_spans(
        docs, substring_dedup.repeated_spans(docs, 2)
    )
    assert_rows_equal(deduped_df.select("text"), [("a b",), ("x y ",), ("x y ",)])


@given(st.data(), st.sampled_from([1, 6, 13, 30]), st.integers(1, 6))
def test_anchor_key_is_independent_of_surrounding_words(data, window, vocab_size):
    def draw_words(**size_limits):
        return data.draw(st.lists(st.integers(1, vocab_size), **size_limits))

    window_words = draw_words(min_size=window, max_size=window)
    keys = set()
    for _ in range(3):
        prefix = draw_words(max_size=12)
        hashes = mix64(
            np.array(prefix + window_words + draw_words(max_size=12), np.int64)
        )
        keys.add(
            recompression.compute_anchor_keys(
                hashes, np.arange(len(hashes) - window + 1), window
            )[len(prefix)]
        )
    assert len(keys) == 1


def test_adjacent_windows_share_anchor_keys():
    keys = recompression.compute_anchor_keys(
        mix64(np.arange(10_012)), np.arange(10_000), 13
    )
    assert len(set(keys.tolist())) < 3000


def test_words_with_equal_sum_of_bytes_and_length_do_not_collide(spark):
    docs = corpus(spark, [(1, "OßkY6i " * 13), (2, ":GU쟼1b " * 13)])
    assert substring_dedup.repeated_spans(docs, 13).isEmpty()
