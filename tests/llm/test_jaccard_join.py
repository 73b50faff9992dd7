"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sandtable.llm import jaccard_join
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    connected_components,
    mutate_text,
    random_text,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_rows_equal


def sample_rows():
    rng = random.Random(9)
    base = random_text(rng, 200)
    passage = random_text(rng, 90)
    long_text = random_text(rng, 60_000)
    texts = [mutate_text(rng, base, rng.randrange(9)) for _ in range(150)]
    texts += [f"{random_text(rng, rng.randrange(25))} {passage}" for _ in range(60)]
    texts += [random_text(rng, rng.randrange(30), vocabulary=2) for _ in range(60)]
    texts.append(random_text(rng, 120))
    for _ in range(30):
        texts.append(mutate_text(rng, texts[-1], 2))
    texts += [
        long_text,
        mutate_text(rng, long_text, 300),
        base.upper(),
        "É a",
        "é a",
        "a b",
        "A\tB",
        "a b a",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def brute_force(rows, shingle_size, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    shingles.pop(None, None)
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b))
        and Fraction(overlap, len(a) + len(b) - overlap) >= threshold
    ]
    return [
        (n, len(shingles[n]), component)
        for n, component in connected_components(shingles, edges).items()
    ]


@pytest.mark.parametrize(
    ("width", "similarity", "hot"), [(4, "0.85", 20), (5, "0.8", 256), (1, "0.5", 9)]
)
def test_components_match_brute_force(spark, width, similarity, hot):
    rows = sample_rows()
    with patch.object(jaccard_join, "HOT_FREQUENCY", hot):
        result_df = jaccard_join.find_near_copies(
            corpus(spark, rows), width, float(similarity)
        )
    assert_rows_equal(
        result_df.drop("rows"), brute_force(rows, width, Fraction(similarity))
    )


def test_threshold_is_inclusive_and_lowest_doc_id_is_kept(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 3))

    rows = [
        (2, make_text("a", 100)),
        (1, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    docs = with_clashing_columns(corpus(spark, rows + EDGE_CASE_ROWS))
    deduped_df = jaccard_join.drop_near_duplicates(
        docs, jaccard_join.find_near_copies(docs, 4, 0.85)
    )
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(deduped_df.select("doc_id", "text"), {*rows[1:], *EDGE_CASE_ROWS})


def test_empty_input_and_invalid_threshold(spark):
    assert jaccard_join.find_near_copies(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        jaccard_join.find_near_copies(corpus(spark, []), similarity=0)


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_suffix_bound_never_underestimates_overlap(a, b):
    arrays = np.array(sorted(a)), np.array(sorted(b))
    assert len(a & b) <= jaccard_join.suffix_bound(*arrays) <= min(len(a), len(b))
    assert jaccard_join.suffix_bound(*arrays, depth=7) == len(a & b)
