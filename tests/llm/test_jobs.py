"""Integration tests for the corpus jobs and pipeline, run on the sample tables."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sandtable.llm import jobs, jobs_sql, recipe
from sandtable.llm.corpus import settle
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, with_clashing_columns
from tests.support.compare import assert_rows_equal, to_tuples

SQL_BY_JOB = {
    jobs.find_exact_copies: jobs_sql.EXACT_DUPLICATES,
    jobs.remove_repeated_passages: jobs_sql.REPEATED_PASSAGES,
    jobs.group_near_copies: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.audit_source_divergence: jobs_sql.SOURCE_DIVERGENCE,
    jobs.cluster_embeddings: jobs_sql.EMBEDDING_CLUSTERS,
}


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, folder, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        assert_rows_equal(
            job(spark, folder), connection.sql(SQL_BY_JOB[job]).to_arrow_table()
        )


def test_tokenize_documents_returns_token_count_and_digests(spark, folder):
    docs = recipe.read(spark, folder, "documents").select("doc_id", "text").toArrow()
    encoded = recipe.load_vocabulary().encode(docs["text"].combine_chunks()).to_pylist()
    expected = [
        (
            doc_id,
            len(token_ids),
            *(
                sha256(s.encode()).hexdigest()
                for s in (" ".join(map(str, token_ids)), text)
            ),
        )
        for (doc_id, text), token_ids in zip(to_tuples(docs), encoded)
    ]
    assert_rows_equal(jobs.tokenize_documents(spark, folder), expected)


def test_each_source_is_within_half_a_document_of_target(spark, folder):
    by_source = jobs.mix_sources(spark, folder).groupBy(
        "source", "source_size", "target"
    )
    source_stats = to_tuples(
        by_source.agg(F.sum("taken"), F.max("size"), F.max(F.expr("taken / size")))
    )
    assert sum(row[2] for row in source_stats) == pytest.approx(
        1.5 * sum(row[1] for row in source_stats)
    )
    for _, source_size, target, sampled_size, max_doc_size, epochs in source_stats:
        assert (
            target <= 2 * source_size
            and abs(sampled_size - target) <= max_doc_size / 2
            and epochs <= 2
        )


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_language_id_accuracy_on_held_out_set(spark, folder):
    held_out_df = jobs.identify_languages(spark, folder).filter("held_out")
    assert (
        fraction_matching(
            held_out_df.join(recipe.read(spark, folder, "documents"), "doc_id"),
            "lang = lang_pred",
        )
        > 0.99
    )


def test_toxicity_recall_and_specificity_on_held_out_set(spark, samples):
    data_dir = str(samples / "sf0.1")
    held_out_df = settle(jobs.score_toxicity(spark, data_dir).filter("held_out"))
    labelled_df = held_out_df.join(recipe.read(spark, data_dir, "labels"), "doc_id")
    # The thresholds match a classifier with a complete insult lexicon: in this set, 6 of 120
    # toxic documents contain no insult, and 12 of 870 clean documents contain one.
    assert (
        fraction_matching(labelled_df.filter("toxic = 1"), "predicted = 1") >= 114 / 120
    )
    assert (
        fraction_matching(labelled_df.filter("toxic = 0"), "predicted = 0") >= 858 / 870
    )


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [
        (jobs.identify_languages, 1, 3),
        (jobs.score_toxicity, 2, 4),
        (jobs.score_quality, 0, 5),
    ],
    ids=["languages", "toxicity", "quality"],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, samples, tmp_path, job, fold, folds
):
    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % folds == fold

    label_overrides = {
        "documents": {"lang": "xx"},
        "labels": {"toxic": 1, "quality": 0},
    }
    for name, overrides in label_overrides.items():
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        rows = [
            row | overrides if is_held_out(row["doc_id"]) else row
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), tmp_path / f"{name}.parquet"
        )
    expected = job(spark, str(samples / "sf0.001")).toArrow()
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) for row in expected.to_pylist()
    )
    assert_rows_equal(job(spark, str(tmp_path)), expected, 1e-5)


def test_nearest_embeddings_recall_against_brute_force(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").to_pydict()
    unit_vectors = np.array(table["embedding"]) / np.linalg.norm(
        table["embedding"], axis=1, keepdims=True
    )
    ids = np.array(table["vec_id"])
    order = np.argsort(3 * np.eye(len(unit_vectors)) - unit_vectors @ unit_vectors.T)
    expected = {
        (a, b)
        for a, neighbour_ids in zip(ids, ids[order[:, :5]])
        if a % 50 == 0
        for b in neighbour_ids
    }
    actual = to_tuples(
        jobs.nearest_embeddings(spark, folder).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_pipeline_outputs_tokenized_deduplicated_mix(spark, folder):
    encoded = corpus_pipeline.run(spark, folder).toArrow()
    vocabulary = recipe.load_vocabulary()
    texts = dict(
        to_tuples(recipe.read(spark, folder, "documents").select("doc_id", "text"))
    )
    sampled_ids = encoded["doc_id"].to_pylist()
    decoded = vocabulary.decode(encoded["token_ids"].combine_chunks()).to_pylist()
    assert decoded == [texts[doc_id].encode() for doc_id in sampled_ids]
    assert (
        len(set(decoded)) == len(set(sampled_ids)) > 500
        and max(Counter(sampled_ids).values()) == 2
    )
    steps = encoded["training_order"].to_pylist()
    assert sorted(steps) == list(range(1, len(sampled_ids) + 1))
    sources = [
        source for _, source in sorted(zip(steps, encoded["source"].to_pylist()))
    ]
    half = len(sources) // 2
    assert sources[:half].count("src0") > sources[half:].count("src0")
    assert sources[:half].count("src10") < sources[half:].count("src10")
    toxic_rows = to_tuples(
        recipe.read(spark, folder, "labels").filter("toxic = 1").select("doc_id")
    )
    assert sum(doc_id in sampled_ids for (doc_id,) in toxic_rows) <= 0.05 * len(
        toxic_rows
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_stages_handle_edge_cases_and_preserve_schema(spark, samples, rows):
    docs = with_clashing_columns(corpus(spark, rows)).withColumn(
        "source", F.lit(None).cast("string")
    )
    row_counts = []
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, str(samples / "sf0.001"))
        assert result_df.dtypes == docs.dtypes or stage is corpus_pipeline.tokenize
        row_counts.append(len(to_tuples(result_df)))
    assert row_counts == ([8, 5, 7, 5, 8] if rows else [0] * 5)
