"""Tests for character n-gram models against a Kneser-Ney reference and on held-out texts."""

import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from sandtable.llm import language_id
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, with_clashing_columns
from tests.support.compare import to_dicts, to_tuples

LABELLED_SCHEMA = "text string, lang string"
# Syllables for three synthetic languages that share an alphabet.
SYLLABLES = {"xa": "ka ri mo tan e", "xb": "ak ir om nat e", "xc": "kro ti ma en e"}


def generate_text(rng, lang, num_words):
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, lang, rng.randint(3, 60)), lang)
        for lang in ["xa", "xb"] * 800
    ]
    rows += [(None, "xa"), ("123", "xa"), (generate_text(rng, "xc", 500), None)]
    return language_id.train(
        with_clashing_columns(corpus(spark, rows, LABELLED_SCHEMA))
    )


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, models):
    rng = random.Random(2)
    rows = [
        (generate_text(rng, lang, rng.randint(5, 80)), lang)
        for lang in [*SYLLABLES] * 100
    ]
    rows.append(
        (
            generate_text(rng, "xa", 50)
            + " "
            + generate_text(rng, "xb", 500_000).upper(),
            "xb",
        )
    )
    predictions = to_dicts(
        language_id.identify_language(
            corpus(spark, rows, LABELLED_SCHEMA), models
        ).drop("text")
    )
    known_lang_rows = [row for row in predictions if row["lang"] != "xc"]
    assert all(
        row["lang_pred"] == row["lang"] and 0.9 < row["score"] <= 1
        for row in known_lang_rows
    )
    assert sum(row["rejected"] for row in known_lang_rows) <= 10
    assert all(row["rejected"] for row in predictions if row["lang"] == "xc")


def test_edge_case_rows(spark, models):
    docs = with_clashing_columns(corpus(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 ́")]))
    predictions_df = language_id.identify_language(docs, models)
    assert sorted(predictions_df.columns) == sorted(
        [*docs.columns, "cross_entropy", "rejected"]
    )
    predictions = to_tuples(
        predictions_df.select("text", "lang_pred", "score", "rejected")
    )
    assert len(predictions) == len(set(predictions)) + 1 == len(EDGE_CASE_ROWS) + 1
    for text, *prediction in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            prediction[0] in ("xa", "xb")
            if has_letter
            else prediction == ["und", 0, True]
        )


def reference_kneser_ney(texts, order):
    padded = ["^" * (order - 1) + text + " " for text in texts]
    counts = {
        order: Counter(
            t[i : i + order] for t in padded for i in range(len(t) - order + 1)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 1 / 0x110000
        ngram_counts = counts[len(ngram)]
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        n1, n2 = (list(ngram_counts.values()).count(frequency) for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        backoff_mass = discount * len(successor_counts) * probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return probability


def test_cross_entropy_matches_reference_and_ties_break_alphabetically(spark):
    texts = [generate_text(random.Random(seed), "xa", 9) for seed in range(6)]
    rows = [(text, lang) for text in texts for lang in ("second", "first")]
    trained_models = language_id.train(corpus(spark, rows, LABELLED_SCHEMA), 3)
    probability = reference_kneser_ney(texts, 3)
    padded = "^^karimo etan zq "
    bits = [-math.log2(probability(padded[i : i + 3])) for i in range(len(padded) - 2)]
    predictions_df = language_id.identify_language(
        corpus(spark, [(1, " Karimo, 4 etan-ZQ")]), trained_models
    )
    assert to_tuples(predictions_df)[0][2:] == (
        "first",
        0.5,
        pytest.approx(np.mean(bits)),
        False,
    )


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    rows = [(generate_text(random.Random(3), "xa", 3000), "xa")]
    model = language_id.train(
        corpus(spark, rows, LABELLED_SCHEMA), max_grams=60
    ).models["xa"]
    ngrams = np.zeros((0x110000 - 1, 4), np.uint32) + [*map(ord, " ka"), 0]
    ngrams[:, 3] = np.arange(1, 0x110000)
    assert (
        0 < len(model.grams) <= 60 and (np.diff(model.grams.astype(object)) > 0).all()
    )
    assert np.exp2(-model.bits(ngrams.astype(np.uint32))).sum() == pytest.approx(1)


def test_table_backed_models_match_in_memory_models(spark):
    rng = random.Random(4)
    rows = [(generate_text(rng, lang, 8), lang) for lang in ["xa", "xb"] * 300 + ["xc"]]
    train_df = corpus(spark, rows, LABELLED_SCHEMA)
    texts = [
        (n, generate_text(rng, lang, n + 1)) for n, lang in enumerate([*SYLLABLES] * 5)
    ]
    docs = with_clashing_columns(corpus(spark, texts + EDGE_CASE_ROWS))
    in_memory = language_id.train(train_df)
    with patch.object(language_id, "HELD_GRAMS", 60):
        table_backed = language_id.train(train_df)
    assert (
        table_backed.table.count()
        == sum(len(model.grams) for model in in_memory.models.values())
        > 60
    )
    assert (
        table_backed.tolerance == pytest.approx(in_memory.tolerance)
        and in_memory.tolerance < np.inf
    )
    actual, expected = (
        to_dicts(language_id.identify_language(docs, models).orderBy("doc_id"))
        for models in (table_backed, in_memory)
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_scoring_avoids_join_when_each_model_fits_in_memory(spark):
    rng = random.Random(5)
    rows = [(generate_text(rng, lang, 8), lang) for lang in [*SYLLABLES] * 200]
    train_df = corpus(spark, rows, LABELLED_SCHEMA)
    texts = [
        (n, generate_text(rng, lang, n + 1)) for n, lang in enumerate([*SYLLABLES] * 5)
    ]
    docs = with_clashing_columns(corpus(spark, texts + EDGE_CASE_ROWS))
    in_memory = language_id.train(train_df)
    ngram_limit = sum(len(model.grams) for model in in_memory.models.values()) - 1
    with patch.multiple(language_id, HELD_GRAMS=ngram_limit, _joined_entropies=None):
        table_backed = language_id.train(train_df)
        actual = to_dicts(
            language_id.identify_language(docs, table_backed).orderBy("doc_id")
        )
    expected = to_dicts(
        language_id.identify_language(docs, in_memory).orderBy("doc_id")
    )
    assert table_backed.table is not None and actual == [
        pytest.approx(row) for row in expected
    ]


def test_empty_training_set_and_empty_input(spark, models):
    empty_models = language_id.train(corpus(spark, [], LABELLED_SCHEMA))
    predictions_df = language_id.identify_language(
        corpus(spark, [(1, "text")]), empty_models
    )
    assert to_tuples(predictions_df) == [(1, "text", "und", 0, None, True)]
    assert language_id.identify_language(corpus(spark, []), models).isEmpty()
    assert models.cross_entropies(pa.array([""]))[0].tolist() == [[0, 0]]
