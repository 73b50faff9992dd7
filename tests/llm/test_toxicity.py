"""Test the subsequence kernel against a reference and the toxicity classifier on held-out texts."""

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from sandtable.llm import svm, toxicity
from sandtable.llm.string_kernel import SubsequenceKernel
from sandtable.llm.texts import extract_substrings
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, random_text, with_clashing_columns
from tests.support.compare import assert_rows_equal, to_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
# Nonsense words used in place of real insults.
INSULTS = ["snarfwit", "plonchy", "twerzle"]


def generate_sentences(rng, count, insult=None):
    sentences = [random_text(rng, rng.randint(2, 14)).split() for _ in range(count)]
    if insult:
        rng.choice(sentences).insert(1, insult)
    return " ".join(" ".join(words) + "." for words in sentences)


@pytest.fixture(scope="module", params=[1, 12], ids=["sentences", "documents"])
def model(spark, request):
    rng = random.Random(7)
    num_clean = 4800 // request.param
    insults = rng.choices(INSULTS, k=100) + [None] * num_clean
    rows = [
        (n, generate_sentences(rng, request.param, insult))
        for n, insult in enumerate(insults)
    ]
    labels = [(n, int(bool(insult))) for n, insult in enumerate(insults)]
    labels += [(0, 0), (1, None), (None, 1), (-5, 0), (9999, 1)]
    docs = with_clashing_columns(corpus(spark, rows + EDGE_CASE_ROWS))
    return toxicity.train(
        docs, corpus(spark, labels, LABEL_SCHEMA), max_examples=num_clean * 3 // 4
    )


def test_detects_plain_and_obfuscated_insults_in_held_out_texts(spark, model):
    rng = random.Random(8)
    obfuscated = [
        "snarfxwit",
        "ploncchy",
        "twerrzle",
        "s.n.a.r.f.w.i.t",
        "p l o n c h y",
        "TWER*ZLE",
    ]
    rows = [
        (1, generate_sentences(rng, 20, insult))
        for insult in (INSULTS + obfuscated) * 5
    ]
    rows += [(0, generate_sentences(rng, 20)) for _ in range(100)]
    rows += [(0, "x漢" * 2_000_000), (0, "a b " * 500_000)]
    rows += [
        (0, random_text(rng, 100_000)),
        (1, random_text(rng, 100_000) + " plonchy"),
    ]
    scored_df = toxicity.score(corpus(spark, rows), model)
    assert (
        to_tuples(
            scored_df.filter("(score >= 0.3) != (doc_id = 1)").select("word", "score")
        )
        == []
    )
    assert {
        word for (word,) in to_tuples(scored_df.filter("doc_id = 1").select("word"))
    } == {*INSULTS, *obfuscated}


def test_score_is_monotonic_in_insult_count_and_robust_to_clean_padding(spark, model):
    toxic_sentence = "Aeb plonchy dog. "
    clean_sentence = "Aeb kug dog. "
    repeated_rows = [(n, toxic_sentence * n) for n in (1, 5, 7, 100, 10_000, 200_000)]
    padded_rows = [
        (-n, toxic_sentence + clean_sentence * n) for n in (200, 7000, 200_000)
    ]
    scored_df = toxicity.score(
        corpus(spark, repeated_rows + padded_rows), model
    ).select("doc_id", "score")
    scores = [score for _, score in sorted(to_tuples(scored_df))]
    assert scores[:3] == pytest.approx([scores[0]] * 3) and scores[0] >= 0.3
    assert scores[2:] == sorted(scores[2:]) and scores[-1] > 0.99


def test_edge_case_rows_are_not_toxic_and_schema_is_preserved(spark, model):
    docs = with_clashing_columns(
        corpus(
            spark, [*EDGE_CASE_ROWS, (1, "Bad. Aeb plonchy!\nDog"), (None, "twerzle")]
        )
    )
    filtered_df = toxicity.drop_toxic(docs, model, 0.3)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    scored_df = toxicity.score(docs, model).filter(
        "doc_id IN (1, -5) AND score BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        scored_df.select("sentence", "word"),
        [("Aeb plonchy!", "plonchy!"), (None, None)],
    )
    assert toxicity.score(corpus(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, expected):
    docs = corpus(spark, [(1, "some words"), (2, None)])
    constant_model = toxicity.train(docs, corpus(spark, labels, LABEL_SCHEMA))
    assert_rows_equal(
        toxicity.score(docs, constant_model).select("score"), [(expected,)] * 2, 1e-5
    )


def reference_features(word):
    padded, features, sum_squares = f" {word} ", Counter(), 0
    for length in (3, 4):
        for positions in combinations(range(len(padded)), length):
            if (gap := positions[-1] - positions[0] + 1 - length) <= 2:
                features["".join(padded[pos] for pos in positions)] += 0.5**gap
                sum_squares += 0.25**gap
    return {
        subsequence: weight / math.sqrt(sum_squares)
        for subsequence, weight in features.items()
    }


def test_kernel_counts_common_subsequences():
    words = ["a", "cat", "cart", "carrot", "tractor", "čaj"]
    kernel = SubsequenceKernel((3, 4), 2, 0.5)
    vectors = [reference_features(word) for word in words]
    expected = np.array(
        [[sum(a[s] * b[s] for s in a.keys() & b) for b in vectors] for a in vectors]
    )
    word_array = pa.array(words)
    coefficients = np.arange(6.0)
    assert kernel.between(word_array, np.arange(7), word_array) == pytest.approx(
        expected, abs=1e-5
    )
    weights = kernel.combine(word_array, coefficients)
    assert kernel.project(word_array, weights) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )
    features = expected @ svm.compute_whitening_matrix(expected)
    assert features @ features.T == pytest.approx(expected, abs=1e-5)


def reference_score(text, coefficients, bias, calibration):
    """Compute the expected toxicity score directly from the kernel definition."""

    def score_word(word):
        word_features = reference_features(word.rstrip("."))
        return sum(
            coefficient * weight * word_features.get(subsequence, 0)
            for landmark, coefficient in coefficients.items()
            for subsequence, weight in reference_features(landmark).items()
        )

    def sigmoid(x):
        return 1 / (1 + math.exp(-x))

    sentences = [sentence.split() for sentence in text.replace(". ", ".\n").split("\n")]
    segments = [
        set(words[i : i + 12]) for words in sentences for i in range(0, len(words), 12)
    ]
    margins = sorted(
        (bias + sum(map(score_word, words)) for words in segments), reverse=True
    )
    top_margins = [max(margin, -0.8) for margin in (margins + [-1] * 6)[:6]]
    top_margins += [margin for margin in margins[6:] if margin > 0]
    segment_counts = sum(sigmoid(4 * m) for m in top_margins), min(
        sum(m <= 0 for m in margins) or 1, 128
    )
    return sigmoid(np.dot(calibration, [*map(math.log, segment_counts), 1]))


def test_scores_match_reference_implementation(spark):
    coefficients = dict(zip(INSULTS, (2.0, 1.5, 0.7)))
    calibration = np.array([2.0, -0.5, 0.3])
    kernel = SubsequenceKernel((3, 4), 2, 0.5)
    rng = random.Random(9)
    weights = kernel.combine(pa.array(INSULTS), np.array([*coefficients.values()]))
    indices = np.flatnonzero(weights)
    fixed_model = toxicity.ToxicityModel(
        kernel, indices, weights[indices], -1.0, calibration
    )
    rows = [
        (n, " ".join([generate_sentences(rng, count, insult)] * repeats))
        for n, (insult, count, repeats) in enumerate(
            product([None, *INSULTS], (1, 4, 20), (1, 9))
        )
    ]
    expected = [
        (n, reference_score(text, coefficients, -1.0, calibration)) for n, text in rows
    ]
    assert_rows_equal(
        toxicity.score(corpus(spark, rows), fixed_model).select("doc_id", "score"),
        expected,
        1e-4,
    )


def test_svm_finds_maximum_margin():
    weights, bias = svm.fit_svm(
        np.array([[-9.0], [1.0], [3.0], [20.0]]), np.arange(4) > 1, 1e6
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_warns_when_fit_does_not_converge(monkeypatch):
    monkeypatch.setattr(svm, "_MAX_STEPS", 1)
    features = np.array([[-9.0], [1.0], [3.0], [20.0]])
    is_positive = np.arange(4) > 1
    with pytest.warns(RuntimeWarning, match="machine has not settled"):
        svm.fit_svm(features, is_positive, 1e6)
    with pytest.warns(RuntimeWarning, match="calibration has not settled"):
        svm.fit_sigmoid(features, is_positive)


def test_tokenizer_keeps_insult_intact_at_any_offset_in_text_without_spaces():
    for filler, offset in product("zé漢", range(200)):
        words = toxicity._tokenize(
            pa.array([f"{filler * offset}snarfwit{filler * (200 - offset)}"])
        )
        tokens = extract_substrings(words.data, words.starts, words.ends).to_pylist()
        assert any("snarfwit" in token for token in tokens)
        assert all(len(token.encode()) < 100 for token in tokens)
