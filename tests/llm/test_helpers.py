"""The shared pieces: words, packed shuffles, key filters and linkage."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sandtable.llm import linkage
from sandtable.llm.arrays import mix64
from sandtable.llm.corpus import join_annotations, bitmap_join, split_by_keys
from sandtable.llm.exchange import Exchange
from sandtable.llm.texts import Words, normalize_texts, extract_substrings
from sandtable.session import create_literal_df
from tests.llm.corpora import connected_components, split_words
from tests.support.compare import assert_rows_equal, to_tuples

TEXTS = st.lists(st.text("ab \t\n\x00é🙂.", max_size=40), max_size=6)


@given(TEXTS)
def test_words_and_their_hashes(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert (
        extract_substrings(words.data, words.starts, words.ends).to_pylist() == expected
    )
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(TEXTS)
def test_folding(texts):
    def rule(character):
        return (
            character.upper()
            if character.isalpha()
            else "" if character == "." else " "
        )

    offsets, points = normalize_texts(pa.array(texts, pa.string()), rule)
    folded = [
        "".join(map(chr, points[start:end])) for start, end in zip(offsets, offsets[1:])
    ]
    assert folded == [
        "".join(f"{w} " for w in "".join(map(rule, text)).split()) for text in texts
    ]


@pytest.mark.parametrize("hop_bits", [2, 13])
def test_an_exchange_delivers_every_entry_to_the_bucket_of_its_key(spark, hop_bits):
    exchange = Exchange(2, lambda number, key: mix64(key), bits=5, hop_bits=hop_bits)

    def entries(batches):
        return (
            [batch["id"].to_numpy() * -3, batch["id"].to_numpy() % 100]
            for batch in batches
        )

    def total(number, key):
        keys, codes = np.unique(key, return_inverse=True)
        return pa.record_batch({"key": keys, "total": np.bincount(codes, number)})

    sent = exchange.send(spark.range(0, 3000, 1, 4), "id", entries)
    expected = [(key, -3.0 * sum(range(key, 3000, 100))) for key in range(100)]
    assert_rows_equal(exchange.receive(sent, total, "key long, total double"), expected)


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_a_key_filter_loses_no_row_and_no_key(spark, words):
    rows = spark.range(5000).selectExpr("nullif(int(id), 7) AS id")
    with patch("sandtable.llm.corpus._MAX_FILTER_WORDS", words):
        maybe, others = (
            set(to_tuples(part))
            for part in split_by_keys(rows, spark.range(0, 5000, 50), "id")
        )
    assert maybe >= {(key,) for key in range(0, 5000, 50)} and (None,) in others
    assert len(maybe | others) == len(maybe) + len(others) == 5000
    assert len(maybe) < 250 or words == 1


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_findings_are_attached_alike_with_and_without_a_broadcast(spark, how, limit):
    docs = spark.range(300).selectExpr(
        "nullif(int(id % 200), 7) AS doc_id", "string(id) AS text"
    )
    findings = spark.range(0, 400, 9).selectExpr(
        "id AS doc_id", "array(id, 1L) AS found"
    )
    with patch("sandtable.llm.corpus._MAX_BROADCAST_BYTES", limit):
        assert_rows_equal(
            join_annotations(docs, findings, how),
            to_tuples(docs.join(findings, "doc_id", how)),
        )


def cluster_by_distance(spark, postings, compared):
    def verify(pairs):
        compared.update(to_tuples(pairs))
        return pairs.filter("node - lower <= 10")

    rows = create_literal_df(spark, postings, "key long, node long, trait long")
    rows = rows.select("key", "node", F.struct("trait").alias("traits"))
    return linkage.find_linked_components(rows, lambda a, b: F.lit(True), verify)


@patch.object(linkage, "PIVOT_GROWTH", 6)
def test_linkage_finds_all_chains_and_compares_no_pair_twice(spark):
    chance, compared = random.Random(1), Counter()
    lists = [chance.sample(range(2000), size) for size in (1, 2, 30, 200)]
    postings = [
        (key, node, node % 7) for key, nodes in enumerate(lists * 2) for node in nodes
    ]
    links = [
        (a, b) for nodes in lists for a, b in combinations(nodes, 2) if abs(a - b) <= 10
    ]
    expected = connected_components({node for link in links for node in link}, links)
    assert_rows_equal(cluster_by_distance(spark, postings, compared), expected.items())
    assert max(compared.values()) == 1


@patch.multiple(linkage, PIVOT_GROWTH=1000, TILE_ITEMS=16, MANY_PAIRS=0)
def test_overlapping_lists_in_many_tiles_lose_no_link(spark):
    chance, compared = random.Random(2), Counter()
    crowd = chance.sample(range(2000), 250)
    lists = [chance.sample(crowd, size) for size in (120, 200, 200, 230, 3)]
    postings = [
        (key, node, node % 7) for key, nodes in enumerate(lists) for node in nodes
    ]
    links = [
        (a, b) for nodes in lists for a, b in combinations(nodes, 2) if abs(a - b) <= 10
    ]
    expected = connected_components({node for link in links for node in link}, links)
    assert_rows_equal(cluster_by_distance(spark, postings, compared), expected.items())
    assert max(compared.values()) == 1


def test_a_dense_group_costs_one_comparison_per_member(spark):
    compared = []

    def verify(pairs):
        compared.extend(to_tuples(pairs))
        return pairs

    postings = spark.range(3000).selectExpr(
        "explode(array(1L, 2L)) key", "id node", "struct(-id AS trait) traits"
    )
    groups = linkage.find_linked_components(postings, lambda a, b: F.lit(True), verify)
    assert (
        to_tuples(groups.groupBy("component").count()) == [(0, 3000)]
        and len(compared) == 2999
    )


@pytest.mark.parametrize("most_words", [0, 100])
def test_a_sieve_is_an_exact_semi_or_anti_join(spark, most_words):
    numbers = [*range(-70, 200), 2**33, 2**33 + 63]
    chosen = {*numbers[::3], 63, 2**33 + 63}
    rows, keys = (
        create_literal_df(spark, [(n,) for n in some], "n long")
        for some in (numbers, chosen)
    )
    with patch("sandtable.llm.corpus._MAX_BITMAP_WORDS", most_words):
        assert_rows_equal(
            bitmap_join(rows, keys.union(keys), "n"), [(n,) for n in chosen]
        )
        others = [(n,) for n in numbers if n not in chosen]
        assert_rows_equal(bitmap_join(rows, keys, "n", "left_anti"), others)


def test_packed_entries_leave_out_unused_bytes_and_come_back_whole():
    exchange = Exchange(2, lambda number, key: mix64(key), bits=3)
    numbers = np.arange(40_000)
    narrow = (numbers + (5 << 40), numbers % 999)
    wide = (mix64(numbers).view(np.int64), -numbers)
    assert exchange.pack(narrow).nbytes < 4 * len(numbers)

    sent = [
        narrow,
        wide,
        (numbers[:0], numbers[:0]),
        (numbers[:1], numbers[:1]),
        narrow,
    ]
    received = exchange._unpack(pa.Table.from_batches(map(exchange.pack, sent)))
    assert sorted(received.T.tolist()) == sorted(np.hstack(sent).T.tolist())
