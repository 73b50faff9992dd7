"""Tests for the byte-level quality classifier: reference comparisons, training and scoring."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sandtable.llm import jobs, quality
from sandtable.llm.byte_network import CHUNK_BYTES, OVERLAP_BYTES, PADDING, Network
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, random_text, with_clashing_columns
from tests.support.compare import get_physical_plan, to_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def random_network():
    template = Network.untrained(filters=6, width=3, channels=2, units=4)
    rng = np.random.default_rng(1)
    return Network(*(rng.normal(0, 0.4, weights.shape) for weights in template))


def reference_log_odds(network, text):
    data = list(text.encode())
    width = len(network.filters) // network.embedding.shape[1]
    last_start = max(len(data) - CHUNK_BYTES, 0)
    pooled = []
    for start in [*range(0, last_start, CHUNK_BYTES - OVERLAP_BYTES), last_start]:
        chunk = (data[start:] + [PADDING] * CHUNK_BYTES)[:CHUNK_BYTES]
        windows = [chunk[i : i + width] for i in range(CHUNK_BYTES - width + 1)]
        pooled.append(
            np.max([network.embedding[w].ravel() @ network.filters for w in windows], 0)
        )
    length_feature = 4 * min(len(data) / CHUNK_BYTES, 1) - 3
    features = (
        np.concatenate([np.max(pooled, 0), np.mean(pooled, 0), [length_feature]]) - 1
    )
    activations = np.tanh(features @ network.hidden + network.hidden_bias)
    return activations @ network.output + network.output_bias[0]


def test_log_odds_match_reference_convolution():
    text = random_text(random.Random(1), 2000)
    network = random_network()
    texts = [
        *(text[:size] for size in (0, 1, 255, 256, 257, 496, 497)),
        "漢字 🙂" * 50,
        text,
    ]
    expected = [reference_log_odds(network, text) for text in texts]
    assert network.log_odds(pa.array(texts)) == pytest.approx(expected)


def test_pattern_detection_is_position_invariant():
    network = random_network()
    network.hidden[len(network.filters.T) :] = 0
    texts = ["a" * offset + "XYZ" + "a" * (1000 - offset) for offset in range(2, 999)]
    baseline, *with_pattern = network.log_odds(pa.array(["a" * 1003, *texts]))
    assert (
        with_pattern == pytest.approx([with_pattern[0]] * len(texts))
        and abs(with_pattern[0] - baseline) > 1e-3
    )


def test_gradient_matches_finite_differences():
    rng, network = random.Random(2), random_network()
    texts = pa.array(["", "ab" * 400, random_text(rng, 9), random_text(rng, 3000)])
    labels = [1, 0, 0, 1]

    def loss(weights):
        logits = network.shaped(weights).log_odds(texts)
        return np.mean(np.logaddexp(0, logits) - logits * labels)

    gradient = network.gradient(texts, np.array(labels)).flat()
    weights = network.flat()
    for step in np.random.default_rng(3).normal(0, 1e-7, (5, len(weights))):
        central_difference = (loss(weights + step) - loss(weights - step)) / 2
        assert gradient @ step == pytest.approx(central_difference, rel=1e-4)


@pytest.fixture(scope="module")
def examples():
    """Return 600 synthetic documents and labels for the first 500.

    Every fifth document is low quality: uppercase, with exclamation marks.
    """
    rng = random.Random(4)
    texts = [random_text(rng, rng.randint(5, 120)) for _ in range(600)]
    docs = [
        (n, text if n % 5 else text.upper().replace(" ", "! "))
        for n, text in enumerate(texts)
    ]
    return docs, [(n, int(n % 5 > 0)) for n in range(500)]


@pytest.fixture(scope="module")
def network(spark, examples):
    docs, labels = examples
    return quality.train(
        corpus(spark, docs), corpus(spark, labels, LABEL_SCHEMA), passes=2
    )


def test_drop_low_quality_filters_unlabelled_docs_and_preserves_schema(
    spark, examples, network
):
    unlabelled_df = with_clashing_columns(corpus(spark, examples[0][500:]))
    filtered_df = quality.drop_low_quality(unlabelled_df, network, 0.3)
    assert filtered_df.dtypes == unlabelled_df.dtypes
    assert sorted(to_tuples(filtered_df)) == sorted(
        row for row in to_tuples(unlabelled_df) if row[0] % 5
    )


def test_training_ignores_row_order_duplicates_and_null_labels(
    spark, examples, network
):
    docs, labels = examples
    docs = corpus(spark, docs[::-1] + docs[:50] + EDGE_CASE_ROWS).repartition(7)
    labels = [*labels, *labels[:9], (0, 1), (None, 0), (501, None), (9999, 0)]
    retrained = quality.train(
        with_clashing_columns(docs), corpus(spark, labels, LABEL_SCHEMA), passes=2
    )
    assert retrained.flat() == pytest.approx(network.flat())


def test_scores_edge_case_and_very_long_texts(spark, examples, network):
    good_text = examples[0][1][1]
    poor_text = examples[0][0][1]
    long_rows = [
        (1, good_text + f" {poor_text}" * 20_000),
        (2, f"{good_text} " * 20_000),
    ]
    docs = with_clashing_columns(corpus(spark, EDGE_CASE_ROWS + long_rows))
    scored_df = quality.score(docs, network)
    rows = to_tuples(scored_df.select("doc_id", "score"))
    scores = dict(rows)
    assert (
        sorted(scored_df.columns) == sorted(docs.columns)
        and len(set(rows)) == len(rows) - 1
    )
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[1] < 0.3 < scores[2]
    )
    assert scores[-(2**63)] == pytest.approx(scores[-5])
    assert quality.score(corpus(spark, []), network).isEmpty()


@pytest.mark.parametrize(
    "labels, share", [([], 0.5), ([(-2, 1)], 0.75), ([(-2, 0)], 0.25)]
)
def test_score_is_smoothed_class_prior_when_a_class_is_missing(spark, labels, share):
    docs = corpus(spark, EDGE_CASE_ROWS)
    scored_df = quality.score(
        docs, quality.train(docs, corpus(spark, labels, LABEL_SCHEMA))
    )
    assert all(
        math.isclose(score, share, rel_tol=1e-6) for _, _, score in to_tuples(scored_df)
    )


def test_job_classifies_held_out_docs_without_label_leakage(spark, samples, tmp_path):
    labels = pq.read_table(
        samples / "sf0.1/labels.parquet", columns=["doc_id", "quality"]
    )
    true_labels = dict(to_tuples(labels))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": [*true_labels], "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(samples / "sf0.1/documents.parquet")

    scored_df = jobs.score_quality(spark, str(tmp_path))

    rows = sorted(to_tuples(scored_df))
    assert rows == sorted(to_tuples(jobs.score_quality(spark, str(samples / "sf0.1"))))
    assert {row[0] for row in rows if row[1]} & true_labels.keys() == held_out_ids
    for label in (0, 1):
        predictions = [
            row[3]
            for row in rows
            if row[0] in held_out_ids and true_labels[row[0]] == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)
    assert "Exchange" not in get_physical_plan(scored_df)
