"""Test byte-level BPE against tiktoken and a reference that merges one pair at a time."""

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sandtable.llm import bpe, recipe
from sandtable.llm.rank_queue import RankQueue
from sandtable.session import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, random_text, with_clashing_columns
from tests.support.compare import assert_rows_equal, to_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return recipe.load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rng = random.Random(4)
    texts = [random_text(rng, 50) for _ in range(80)] + [
        random_text(rng, 4000).replace(" ", "")
    ]
    texts += [
        "He'll say:  \"It's 12,345.6\"\r\n\n\tDon'T <|endoftext|>  ",
        "a" * 5001,
        "=" * 777,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = with_clashing_columns(corpus(spark, rows))

    encoded = bpe.encode(docs, vocabulary, round_trip=True)

    expected = [
        (doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_rows_equal(encoded.select("doc_id", "token_ids", "decoded"), expected)
    assert_rows_equal(
        bpe.decode(encoded, vocabulary).select("doc_id", "token_ids", "decoded"),
        expected,
    )
    assert sorted(encoded.columns) == sorted([*docs.columns, "decoded"])


def test_unicode_splitting_matches_tiktoken(vocabulary, library):
    characters = [
        chr(codepoint)
        for codepoint in range(0xD800)
        if chr(codepoint).isprintable() or codepoint < 0x100
    ]
    texts = [f"a{c}{c}'s {c}1 {c}" for c in [*characters, *" ᠎ ​　﻿"]]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_multi_megabyte_pre_token_round_trips(vocabulary):
    text = random_text(random.Random(1), 500_000).replace(" ", "") + "z" * 1_000_000
    ids = vocabulary.encode(pa.array([text]))
    assert vocabulary.decode(ids).to_pylist() == [text.encode()] and len(
        ids[0]
    ) < 0.6 * len(text)


def reference_bpe_encode(text, ranks):
    parts = [text] if text in ranks else [bytes([byte]) for byte in text]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), min_size=4, unique=True),
    st.lists(st.text("ab", min_size=1, max_size=30), min_size=1, max_size=5),
)
def test_merges_follow_rank_order_for_any_vocabulary(tokens, texts):
    ranked_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(ranked_tokens)}
    expected = [reference_bpe_encode(text.encode(), ranks) for text in texts]
    assert bpe.Vocabulary.of(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_rank_queue_pops_lowest_rank_across_levels():
    queue = RankQueue(300_000)
    ranks = [299_999, 4096, 63, 64, 0, 262_144, 4095, 64, 300_000]
    queue.push(np.array(ranks), np.arange(len(ranks)))
    popped = [queue.pop() for _ in range(7)]
    assert [rank for rank, _ in popped] == sorted(set(ranks))[:-1] and not queue
    assert sorted(popped[2][1]) == [3, 7]


def test_unknown_ids_incomplete_vocabulary_and_empty_input(spark, vocabulary):
    rows = [([15496],), ([],), (None,), ([0, None],), ([-1],), ([50_256],)]
    decoded = bpe.decode(
        create_literal_df(spark, rows, "token_ids array<int>"), vocabulary
    )
    assert [row[1] for row in to_tuples(decoded)] == [
        b"Hello",
        b"",
        None,
        None,
        None,
        None,
    ]
    assert bpe.encode(corpus(spark, []), vocabulary).isEmpty()
    with pytest.raises(ValueError):
        bpe.Vocabulary.of({b"a": 0})
