"""Tests for fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from sandtable.llm import edit_distance, line_dedup, minhash, simhash
from sandtable.llm.arrays import mix64, rolling_hash
from sandtable.llm.linkage import with_both
from sandtable.llm.texts import normalize_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    connected_components,
    mutate_text,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal


def points(text):
    return np.array([ord(char) for char in text], np.uint32)


def reference_simhash(text):
    hashes = mix64(rolling_hash(points(text + " \0\0\0"), 4))
    return sum(
        int((hashes >> np.uint64(bit) & 1).mean() > 0.5) << bit for bit in range(64)
    )


def reference_edit_distance(a, b):
    indices = np.arange(len(b) + 1)
    row = indices
    for code_point in points(a):
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (points(b) != code_point))
        )
        row = np.minimum.accumulate(row - indices) + indices
    return row[-1]


def normal(line):
    return " ".join(regex.findall(r"[\pL\pM0]+", regex.sub(r"\pN", "0", line.lower())))


def brute_force(rows, max_hamming_distance, min_similarity):
    first_seen = {}
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        for line_number, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(normal(line), (doc_id, line_number))
    first_seen.pop("")
    hashes = {line: reference_simhash(line) for line in first_seen}
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(first_seen, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= max_hamming_distance
        and 1 - reference_edit_distance(a, b) / max(len(a), len(b)) >= min_similarity
    ]
    assert len(edges) > 20
    representatives = connected_components(first_seen.values(), edges)
    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line_number, line in enumerate(lines)
            if doc_id is None
            or not normal(line)
            or representatives[first_seen[normal(line)]] == (doc_id, line_number)
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("distance", "similarity", "crowd"), [(3, 0.8, 2), (6, 0.98, 32)]
)
def test_line_removal_matches_brute_force(spark, distance, similarity, crowd):
    rng = random.Random(6)
    bases = [random_text(rng, 50) for _ in range(8)]
    lines = [mutate_text(rng, rng.choice(bases), rng.randrange(3)) for _ in range(240)]
    lines += [f"{base[120:]} {base[:120]}" for base in bases] + ["", "---", " \r"] * 5
    lines += [f"Page {page:03d} of 200." for page in range(80)] + ["PAGE 000, of 000"]
    lines += [random_text(rng, 10) for _ in range(60)]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::70])) for n in range(70)] + [
        (None, bases[0]),
        *EDGE_CASE_ROWS,
    ]
    docs = with_clashing_columns(corpus(spark, rows))

    with patch.object(simhash, "CROWD", crowd):
        duplicates_df = line_dedup.repeated_lines(docs, distance, similarity)
    deduped_df = line_dedup.remove_lines(docs, duplicates_df)

    expected = brute_force(rows, distance, similarity)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_removed"), expected
    )
    assert set(deduped_df.columns) == {*docs.columns, "n_lines"}


@patch.object(minhash, "CROWD", 2)
def test_default_mode_matches_on_edit_similarity_only(spark):
    rng = random.Random(8)
    bases = [
        random_text(rng, num_words)
        for num_words in (2, 3, 4, 6, 8, 11, 14, 20, 30, 45, 100) * 2
    ]
    # Add variants of each synthetic line: two with changed words and one with a deliberate typo.
    lines = [
        mutate_text(rng, base, n + len(base) // 80) for base in bases for n in (1, 2)
    ]
    lines += bases + [f"{base[:3]}x{base[4:]}" for base in bases]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::5])) for n in range(5)] + EDGE_CASE_ROWS
    docs = corpus(spark, rows)
    deduped_df = line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs))
    assert_rows_equal(deduped_df, brute_force(rows, 64, 0.8))


@patch.object(simhash, "CROWD", 2)
def test_lines_sharing_only_a_hot_block_are_not_compared(spark):
    rng = random.Random(9)
    # A small vocabulary yields SimHashes that agree in most bits, regardless of word order.
    lines = [random_text(rng, 150, vocabulary=12) for _ in range(120)]
    nodes, keys = minhash.Rarity.of(minhash.count_minhashes([])).band_keys(
        signed(lines)
    )
    bands = {line: set(keys[nodes == n]) for n, line in enumerate(lines)}

    def checked_with_both(pairs_df, texts_df):
        joined_df = with_both(pairs_df, texts_df)
        for a, b in joined_df.selectExpr("a.text", "b.text").collect():
            assert (
                bands[a] & bands[b]
                or (reference_simhash(a) ^ reference_simhash(b)).bit_count() <= 3
            )
        return joined_df

    with patch.object(line_dedup, "with_both", checked_with_both):
        assert line_dedup.repeated_lines(corpus(spark, enumerate(lines))).isEmpty()


def add_typos(rng, line, typo_rate):
    """Return the line with a random `typo_rate` fraction of its characters replaced."""
    positions = rng.sample(range(len(line)), int(typo_rate * len(line)))
    return "".join(
        rng.choice("wxyz") if i in positions else c for i, c in enumerate(line)
    )


def test_exact_mode_finds_matches_without_long_common_substrings(spark):
    rng = random.Random(9)
    bases = [
        random_text(rng, num_words) for num_words in (1, 2, 3, 5, 8, 12, 16, 25, 40) * 2
    ]
    lines = bases + [regex.sub("(....).", r"\1x", base) for base in bases]
    lines += [
        add_typos(rng, base, typo_rate) for base in bases for typo_rate in (0.2, 0.3)
    ]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::5])) for n in range(5)] + EDGE_CASE_ROWS
    docs = corpus(spark, rows)
    deduped_df = line_dedup.remove_lines(
        docs, line_dedup.repeated_lines(docs, exact=True)
    )
    assert_rows_equal(deduped_df, brute_force(rows, 64, 0.8))


def signed(lines):
    offsets, code_points = normalize_texts(pa.array(lines), str.lower)
    signatures = minhash.compute_signatures(offsets, code_points, 0.8)
    columns = [np.arange(len(lines)), np.diff(offsets) - 1, signatures]
    return pa.record_batch(columns, ["node", "length", "signature"])


@pytest.mark.parametrize(
    "edit",
    [
        lambda rng, line: add_typos(rng, line, 0.1),
        lambda rng, line: line[:40]
        + "x" * (len(line) // 5)
        + line[40 + len(line) // 5 :],
        lambda rng, line: line[:40] + line[40 + len(line) // 5 :],
    ],
    ids=["scattered", "rewritten", "shortened"],
)
def test_similar_lines_share_lsh_band(edit):
    rng = random.Random(10)
    rarity = minhash.Rarity.of(minhash.count_minhashes([]))
    lines = [random_text(rng, 25) for _ in range(500)]
    original_keys, edited_keys = (
        set(zip(*rarity.band_keys(signed(texts))))
        for texts in (lines, [edit(rng, line) for line in lines])
    )
    assert len({node for node, _ in original_keys & edited_keys}) >= 0.95 * len(lines)


def test_extending_bands_of_frequent_ngrams_reduces_collisions():
    rng = random.Random(11)
    signature_batch = signed(
        [random_text(rng, 30, vocabulary=40) for _ in range(20_000)]
    )

    def count_collisions(frequency_batches):
        _, keys = minhash.Rarity.of(
            minhash.count_minhashes(frequency_batches)
        ).band_keys(signature_batch)
        return len(keys) - len(np.unique(keys))

    assert count_collisions([signature_batch]) < count_collisions([]) / 3


def test_long_dissimilar_lines_with_same_ngrams_are_rejected_by_prefix():
    rng = random.Random(12)
    sentences = [random_text(rng, 420) for _ in range(100)]
    line = " ".join(sentences)
    shuffled = " ".join(rng.sample(sentences, len(sentences)))
    assert (
        len(line) > 200_000
        and (reference_simhash(line) ^ reference_simhash(shuffled)).bit_count() <= 3
    )
    with patch.object(
        edit_distance, "distance", wraps=edit_distance.distance
    ) as distance_spy:
        assert edit_distance.are_similar([(line, shuffled)], 0.8).tolist() == [False]
    assert (
        distance_spy.call_count == 1
        and len(distance_spy.call_args.args[0]) < len(line) / 2
    )


def test_handles_long_lines_many_lines_and_empty_input(spark):
    long_line = random_text(random.Random(7), 100_000)
    docs = corpus(
        spark,
        [
            (1, long_line),
            (2, f"{long_line[:9999]}x{long_line[9999:]}\nend"),
            (3, "same\n" * 50_000),
        ],
    )
    deduped_df = line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs))
    assert_rows_equal(
        deduped_df,
        [(1, long_line, 1, 0), (2, "end", 2, 1), (3, "same\n", 50_001, 49_999)],
    )
    assert line_dedup.repeated_lines(corpus(spark, [])).isEmpty()


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance(a, b):
    assert edit_distance.distance(a, b) == reference_edit_distance(a, b)
    assert edit_distance.upper_bound(a + b + a, b + a) >= reference_edit_distance(
        a + b + a, b + a
    )


@given(
    st.lists(st.tuples(*[st.text("ab漢", max_size=40)] * 2), min_size=1),
    st.integers(1, 9),
)
def test_batch_edit_distances_match_reference(pairs, repeats):
    pairs = [(a * repeats + b, b * repeats + a[1:]) for a, b in pairs]
    expected = [reference_edit_distance(a, b) for a, b in pairs]
    assert edit_distance.batch_distances(pairs).tolist() == expected
    expected_similar = [
        2 * distance <= max(map(len, pair)) for distance, pair in zip(expected, pairs)
    ]
    with patch.object(edit_distance, "_FEWEST_SIDE_BY_SIDE", 1):
        assert edit_distance.are_similar(pairs, 0.5).tolist() == expected_similar


@given(st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**6, 10**12]))
def test_hashes_within_hamming_distance_share_a_block(flipped_bits, num_lines):
    diff_bits = sum(1 << bit for bit in flipped_bits)
    assert any(
        diff_bits & mask == 0
        for mask in simhash.build_block_masks(len(flipped_bits), num_lines).tolist()
    )


def test_pairs_of_different_lengths_are_batched():
    rng = random.Random(13)
    pairs = [
        (random_text(rng, num_words), random_text(rng, num_words))
        for num_words in range(20, 220, 2)
    ]
    pairs += [
        (a, add_typos(rng, a, 0.2 + n % 2 / 50)) for n, (a, _) in enumerate(pairs)
    ]
    expected = [
        5 * reference_edit_distance(a, b) <= max(len(a), len(b)) for a, b in pairs
    ]
    with patch.object(edit_distance, "distance", side_effect=AssertionError):
        assert edit_distance.are_similar(pairs, 0.8).tolist() == expected


def test_exact_deduplication_does_not_shuffle_signatures(spark):
    def checked_shared_bands(lines_df):
        plan = lines_df._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and lines_df.count() == 2
        return minhash.shared_bands(lines_df)

    with patch.object(line_dedup, "shared_bands", checked_shared_bands):
        duplicates_df = line_dedup.repeated_lines(
            corpus(spark, [(1, "one\ntwo"), (2, "One!")])
        )
    assert [tuple(row) for row in duplicates_df.collect()] == [(2, [0])]


def test_bounds_avoid_full_edit_distance_for_most_unrelated_and_mutated_lines():
    rng = random.Random(14)
    lines = [random_text(rng, 40) for _ in range(400)]
    pairs = [
        *zip(lines, lines[1:]),
        *((line, mutate_text(rng, line, 5)) for line in lines),
    ]
    expected = [
        5 * edit_distance.distance(a, b) <= max(len(a), len(b)) for a, b in pairs
    ]
    with patch.object(
        edit_distance, "_all_distances", wraps=edit_distance._all_distances
    ) as all_distances_spy:
        assert edit_distance.are_similar(pairs, 0.8).tolist() == expected
    assert (
        sum(len(call.args[0]) for call in all_distances_spy.call_args_list)
        < len(pairs) / 10
    )


@given(st.lists(st.tuples(*[st.text("abcde漢", max_size=30)] * 3)))
def test_lower_bounds_hold_when_limit_equals_distance(triples):
    pairs = [
        pair
        for a, b, c in triples
        for pair in ((a + b, b + c), (b + c, a + b), (a + b + c, b))
    ]
    distances = np.array([edit_distance.distance(a, b) for a, b in pairs], np.int64)
    assert (edit_distance.lower_bounds(pairs, distances) <= distances).all()


def test_simhashes_match_reference_across_line_lengths():
    text = random_text(random.Random(15), 200).replace(" ", "é")
    lines = [text[:length] for length in range(1, 540)] + ["a" * 70_000]
    hashes = simhash.compute_simhashes(*normalize_texts(pa.array(lines), str.lower))
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 8, 8).transpose(0, 2, 1)
    reordered_hashes = np.packbits(bits, bitorder="little").view(np.uint64)
    assert reordered_hashes.tolist() == [reference_simhash(line) for line in lines]


def test_hot_block_spanning_batches_emits_keys_only_for_close_hashes(spark):
    rng = random.Random(16)
    mask = int(simhash.build_block_masks(3, 81)[0])
    hashes = [rng.getrandbits(63) & ~mask for _ in range(80)]
    hashes.append(hashes[0] ^ 1 << 5)
    hashes_df = spark.createDataFrame(enumerate(hashes), "node long, simhash long")
    postings = simhash.generate_blocking_keys(
        hashes_df.repartitionByRange(4, "node"), 3, len(hashes)
    ).collect()
    assert (
        sorted(row.node for row in postings) == [0, 80]
        and postings[0].key == postings[1].key
    )


def test_trailing_insertions_count_toward_edit_distance():
    a, b = "abcdefghijklmnopq", "abcdefgh#jklmnopqxyz"
    assert reference_edit_distance(a, b) == 4
    assert edit_distance.are_similar([(a, b)], 0.85).tolist() == [False]
    assert edit_distance.are_similar([(a, b)], 0.8).tolist() == [True]
