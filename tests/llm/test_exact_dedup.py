"""Test exact deduplication against a pure-Python reference implementation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sandtable.llm import exact_dedup
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    random_text,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_rows_equal, to_tuples

RNG = random.Random(3)
LONG_TEXT = random_text(RNG, 300_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (n, "hot text" if n % 3 == 0 else random_text(RNG, 3, vocabulary=5))
        for n in range(600)
    ],
    (700, "hot \n text"),
    (701, "h o t text"),
    (702, "Hot text"),
    (703, LONG_TEXT),
    (704, LONG_TEXT + " "),
    (705, LONG_TEXT + "."),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return {
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    }


@pytest.mark.parametrize(
    "digest", [exact_dedup.sha256, F.length], ids=["sha256", "colliding"]
)
def test_duplicate_groups_depend_only_on_content(spark, digest):
    duplicates_df = exact_dedup.find_duplicates(
        with_clashing_columns(corpus(spark, ROWS)), digest=digest, salts=2
    )
    assert_rows_equal(duplicates_df.drop("digest"), brute_force(ROWS))
    assert (0, 700, 202, False) in brute_force(ROWS)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_clashing_columns(corpus(spark, ROWS))
    deduplicated_df = exact_dedup.drop_duplicates(
        docs, exact_dedup.find_duplicates(docs)
    )
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (doc_id, "kept")
        for doc_id, _, _, is_canonical in brute_force(ROWS)
        if is_canonical
    ]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "kept"), [*expected, (None, "kept")]
    )


def test_empty_input_and_no_duplicates(spark):
    assert exact_dedup.find_duplicates(corpus(spark, [])).isEmpty()
    singleton_df = exact_dedup.find_duplicates(corpus(spark, [(1, "a")])).drop("digest")
    assert to_tuples(singleton_df) == [(1, 1, 1, True)]
