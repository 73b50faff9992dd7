"""Tests for mixing targets and training order against hand-computed and reference results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sandtable.llm import mixing, recipe
from sandtable.llm.corpus import unit_hash
from sandtable.session import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, with_clashing_columns
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    to_dicts,
    to_tuples,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, weights array<double>"


def test_excess_budget_is_redistributed_until_no_target_exceeds_cap(spark):
    sizes = {"B": 10, "a": 100, "b": 1000, "é": 40, None: 850}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    _, targets_df, _ = recipe.build_curriculum(corpus(spark, rows, DOCUMENT_SCHEMA))
    # Weights 5, 2, 1, 5 and 2 split 3000 words. Three sources are capped first, then the null source.
    expected = {"B": 20, "a": 200, "b": 1000, "é": 80, None: 1700}
    assert_rows_equal(
        targets_df.select("source", "target"),
        [(k, float(v)) for k, v in expected.items()],
    )


def test_cumulative_word_counts_follow_weight_schedules(spark):
    rng = random.Random(2)
    sources = ["fading", "fading", "rising", "late", "unlisted"]
    rows = [(n, "w " * rng.randint(1, 9), sources[n % 5]) for n in range(5000)]
    weights = [
        ("fading", [4.0, 0.0]),
        ("rising", [0.0, 2.0]),
        ("late", [None, -1.0, 2.0]),
    ]
    sizes_df = mixing.compute_doc_sizes(corpus(spark, rows, DOCUMENT_SCHEMA))
    targets_df = mixing.compute_targets(
        sizes_df, create_literal_df(spark, weights, SCHEDULE_SCHEMA), 1.0, 3
    )

    schedule = sorted(
        to_dicts(mixing.build_schedule(sizes_df, targets_df)),
        key=lambda row: row["step"],
    )

    total_words = sum(len(text) // 2 for _, text, _ in rows)
    cumulative_targets = {
        "fading": lambda t: total_words * (4 * t - 2 * t * t) / 3.5,
        "rising": lambda t: total_words * t * t / 3.5,
        "late": lambda t: total_words * 2 * max(t - 0.5, 0) ** 2 / 3.5,
    }
    word_counts = Counter()
    for row in schedule:
        midpoint = word_counts[row["source"]] + row["size"] / 2
        assert cumulative_targets[row["source"]](row["position"]) == pytest.approx(
            midpoint
        )
        word_counts[row["source"]] += row["size"]
    assert all(
        abs(word_counts[source] - target_at(1)) <= 4.5
        for source, target_at in cumulative_targets.items()
    )
    assert [row["step"] for row in schedule] == list(range(1, len(schedule) + 1))
    assert schedule == sorted(
        schedule, key=lambda row: (row["position"], row["doc_id"])
    )
    repartitioned_schedule_df = mixing.build_schedule(
        sizes_df.repartition(7), targets_df
    )
    assert_rows_equal(
        repartitioned_schedule_df, [tuple(row.values()) for row in schedule]
    )


def reference_targets(sizes):
    """Allocate 1.5x the corpus size by cycling weights 5, 2 and 1, capped at 2x each source's size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        scale = remaining_budget / sum(
            weights[source] for source in sources if source not in capped
        )
        allocations = {
            source: scale * weights[source]
            for source in sources
            if source not in capped
        }
        if not (
            over_cap := [
                source
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            ]
        ):
            return capped | allocations
        capped |= {source: 2 * sizes[source] for source in over_cap}


def reference_sample_ids(queue, target):
    """Return the document IDs sampled, in order, from one source's queue of (doc_id, size) pairs."""
    epochs, remaining = divmod(target, sum(size for _, size in queue))
    sampled_ids = [doc_id for doc_id, _ in queue] * epochs
    candidates = list(queue)
    overshoots = []
    while candidates[0][1] <= remaining:
        doc_id, size = candidates.pop(0)
        sampled_ids = [*sampled_ids, doc_id]
        remaining = remaining - size
    for doc_id, size in sorted(candidates, key=lambda doc: -doc[1]):
        if size <= remaining:
            sampled_ids = [*sampled_ids, doc_id]
            remaining = remaining - size
        else:
            overshoots.append((size - remaining, [*sampled_ids, doc_id]))
    return min([(remaining, sampled_ids), *overshoots], key=lambda choice: choice[0])[1]


def test_mix_matches_reference_implementation(spark):
    rng = random.Random(4)
    sources = ["hot"] * 12 + [None, *"abcdefghijklmnopqrstuvwxyz"]
    lengths = [1, 3, 3, 8, 8, 8, 21, 40, 40, 77, 300, 2000]
    rows = [(n, "w " * rng.choice(lengths), rng.choice(sources)) for n in range(700)]
    docs = corpus(spark, rows, DOCUMENT_SCHEMA)

    _, targets_df, schedule_df = recipe.build_curriculum(docs)

    queues = defaultdict(list)
    sampled_ids = defaultdict(list)
    for doc_id, text, source in to_tuples(docs.orderBy(unit_hash("doc_id", F.lit(0)))):
        queues[source].append((doc_id, len(text.split())))
    for source, doc_id in to_tuples(
        schedule_df.orderBy("step").select("source", "doc_id")
    ):
        sampled_ids[source].append(doc_id)
    expected_targets = reference_targets(
        {name: sum(dict(queue).values()) for name, queue in queues.items()}
    )
    assert_rows_equal(
        targets_df.select("source", "target"),
        [(k, float(v)) for k, v in expected_targets.items()],
    )
    assert sampled_ids == {
        name: reference_sample_ids(queue, expected_targets[name])
        for name, queue in queues.items()
    }


def test_small_documents_fill_budget_when_oversized_document_is_skipped(spark):
    rows = [(n, "w " * (10 if n % 101 else 9000), f"s{n // 101}") for n in range(505)]
    sizes_df = mixing.compute_doc_sizes(corpus(spark, rows, DOCUMENT_SCHEMA))
    weights_df = create_literal_df(
        spark, [(f"s{n}", [1.0]) for n in range(5)], SCHEDULE_SCHEMA
    )
    schedule_df = mixing.build_schedule(
        sizes_df, mixing.compute_targets(sizes_df, weights_df, 0.0983)
    )
    assert (
        to_tuples(schedule_df.groupBy("source").sum("size").drop("source"))
        == [(980,)] * 5
    )


def test_usage_report_and_training_order_with_edge_case_rows(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (1, "w " * 200_000, None),
        (2, None, "void"),
    ]
    docs = with_clashing_columns(corpus(spark, rows, DOCUMENT_SCHEMA))
    sizes_df, targets_df, schedule_df = recipe.build_curriculum(docs)

    report_df = mixing.summarize_usage(sizes_df, targets_df, schedule_df)
    sorted_df = mixing.sort_by_schedule(docs, schedule_df)

    sizes = {-(2**63): 0, -5: 0, -4: 0, -3: 4, -2: 2, 2**63 - 1: 1, 2: 0}
    expected = [(doc_id, size, 2 * size) for doc_id, size in sizes.items()] + [
        (1, 200_000, 200_000)
    ]
    assert_rows_equal(report_df.select("doc_id", "size", "taken"), expected)
    assert sorted_df.dtypes == docs.dtypes
    assert to_tuples(sorted_df.select("doc_id")) == to_tuples(
        schedule_df.orderBy("step").select("doc_id")
    )
    assert "rangepartitioning" in get_physical_plan(sorted_df)
    with_step_df = mixing.sort_by_schedule(docs, schedule_df, step_as="text")
    assert_rows_equal(
        with_step_df.select("doc_id", "text"),
        to_tuples(schedule_df.select("doc_id", "step")),
    )


def test_empty_input_and_infeasible_budget(spark):
    assert mixing.summarize_usage(
        *recipe.build_curriculum(corpus(spark, [], DOCUMENT_SCHEMA))
    ).isEmpty()
    sizes_df = mixing.compute_doc_sizes(
        corpus(spark, [(1, "a b c", "s")], DOCUMENT_SCHEMA)
    )
    targets_df = mixing.compute_targets(
        sizes_df, create_literal_df(spark, [("s", [1.0])], SCHEDULE_SCHEMA), 9.0, 2
    )
    assert to_tuples(targets_df.select("target")) == [(6.0,)]
