"""Test the source divergence audit against a term-by-term reference implementation."""

import random
import re
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
from pyspark.sql import functions as F

from sandtable.llm import divergence
from sandtable.llm.arrays import counts_to_offsets
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, random_text, with_clashing_columns
from tests.support.compare import assert_rows_equal

SCHEMA = "text string, lang string, source string"


def brute_force(rows, min_documents=3, top=200):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_freq[lang or ""].update(set(terms))
    for lang, source_counts in term_counts.items():
        vocabulary = [
            term for term, count in doc_freq[lang].items() if count >= min_documents
        ]

        def compute_distribution(counts):
            total = sum(counts[term] + 1 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
            }

        overall = compute_distribution(sum(source_counts.values(), Counter()))
        distributions = {
            source: compute_distribution(counts)
            for source, counts in source_counts.items()
        }
        for source, p in distributions.items():
            pairs = [
                (-sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary), other.encode())
                for other, q in distributions.items()
                if other != source
            ]
            overrepresented = [
                t for t in vocabulary if source_counts[source][t] and p[t] > overall[t]
            ]
            terms = [
                (-((p[t] - overall[t]) ** 2 // overall[t]), t) for t in overrepresented
            ]
            for part, ranked in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top]),
            ):
                for rank, (value, item) in enumerate(ranked, 1):
                    yield lang, source, part, item.decode(), -value, rank


def test_matches_reference_with_many_buckets_and_blocks(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + [f"s{n}" for n in range(11)]
    texts = [random_text(rng, 60, rng.choice([8, 90, 4000])) for _ in range(900)]
    rows = [(text, rng.choice("xy"), rng.choice(sources)) for text in texts]
    small_limits = {"BUCKET_COUNTS": 700, "BLOCK_CELLS": 2000, "BLOCK_COLUMNS": 16}
    with patch.multiple(divergence, **small_limits):
        assert_rows_equal(
            divergence.audit(corpus(spark, rows, SCHEMA)), brute_force(rows)
        )


def test_edge_case_rows_ties_and_groups_without_terms(spark):
    rows = [
        (text, None, source)
        for _, text in EDGE_CASE_ROWS
        for source in (None, "", "z", "é")
    ]
    rows += [("Ab aB_É é9b ｚ 🙂 tie knot", "x", "same")] * 3 + [
        ("tie " * 500_000, "x", "long")
    ]
    rows += [
        (None, "x", "ｚ"),
        ("12 3", "x", "🙂"),
        ("rare", "v", "a"),
        ("scarce", "v", "b"),
    ]
    rows += [("alone", "w", "only")] * 3
    result = divergence.audit(
        with_clashing_columns(corpus(spark, rows, SCHEMA)), top_terms=6
    )
    assert_rows_equal(result, brute_force(rows, top=6))
    assert [dtype for _, dtype in result.dtypes] == ["string"] * 4 + ["bigint", "int"]


def test_empty_input_returns_no_rows(spark):
    assert divergence.audit(corpus(spark, [], SCHEMA)).isEmpty()


def test_counts_above_ten_billion_stay_exact(spark):
    docs = corpus(spark, [("a a a b", "x", "one"), ("a b b", "x", "two")], SCHEMA)
    factor = 10**13
    counts = divergence.kept_counts(docs, 1)
    counts = counts.withColumns(
        {name: F.col(name) * factor for name in ("count", "lang_count")}
    )
    with patch.object(divergence, "kept_counts", return_value=counts):
        result = divergence.audit(docs).filter("part = 'pair' AND source = 'one'")
    p, q = (
        [
            1 + 10**9 * (n * factor + 1) // (sum(term_counts) * factor + 2)
            for n in term_counts
        ]
        for term_counts in ([3, 1], [1, 2])
    )
    assert result.first()["value"] == sum((a - b) ** 2 // b for a, b in zip(p, q))


def test_joint_counts_match_contingency_tables():
    counts = np.random.default_rng(1).integers(0, 4, (300, 3))
    term_idx, group_idx = np.nonzero(counts)
    levels = (counts[term_idx, group_idx] - 1) * 3 + group_idx
    level_groups = np.arange(12) % 3
    joint_counts = np.zeros((12, 12), np.int64)
    with patch.multiple(divergence, BLOCK_CELLS=200, BLOCK_COLUMNS=10):
        offsets = counts_to_offsets(np.count_nonzero(counts, axis=1))
        for left, right, num_terms in divergence.iter_joint_counts(
            offsets, levels, level_groups, 3
        ):
            joint_counts[left, right] += num_terms
    for (a, b), num_terms in np.ndenumerate(joint_counts):
        assert num_terms == np.sum(
            (counts[:, a % 3] == a // 3) & (counts[:, b % 3] == b // 3)
        )
