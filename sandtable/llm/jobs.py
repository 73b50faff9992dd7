"""Corpus job entry points. Each runs one operator on a data directory with standard settings.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels.parquet`` (``doc_id``, ``toxic``, ``quality``) and ``embeddings.parquet`` (``vec_id``,
``embedding``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.llm import (
    bpe,
    clustering,
    divergence,
    exact_dedup,
    jaccard_join,
    language_id,
    line_dedup,
    mixing,
    neighbours,
    quality,
    recipe,
    substring_dedup,
    toxicity,
)
from sandtable.llm.recipe import read


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _in_fold(1, 3))
    models = language_id.train(docs.filter(~F.col("held_out")))
    return language_id.identify_language(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document the training mix uses, and at which steps."""
    return mixing.summarize_usage(
        *recipe.build_curriculum(read(spark, data_dir, "documents"))
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    duplicates = exact_dedup.find_duplicates(read(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    vocabulary = recipe.load_vocabulary(tokenizer_dir)
    encoded = bpe.encode(
        read(spark, data_dir, "documents"), vocabulary, round_trip=True
    )
    token_ids_str = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of the kept text."""
    docs = read(spark, data_dir, "documents")
    deduped = substring_dedup.remove_spans(
        docs, substring_dedup.repeated_spans(docs, window)
    )
    # Normalize whitespace. The regex skips single spaces, by far the most common separator.
    normalized = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def remove_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    docs = read(spark, data_dir, "documents")
    deduped = line_dedup.remove_lines(docs, line_dedup.repeated_lines(docs))
    return deduped.select("doc_id", "n_lines", "n_removed", "text")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the labels and score every document for toxicity."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.train(
        docs, read(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    )
    return toxicity.score(docs, model).select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components by n-gram Jaccard similarity."""
    docs = read(spark, data_dir, "documents")
    return jaccard_join.find_near_copies(docs, width=4, similarity=0.85).drop("rows")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, every: int = 50
) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of ``every``."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.search(vectors, vectors.filter(F.col("vec_id") % every == 0), k=5)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the labels and score every document for quality."""
    docs = read(spark, data_dir, "documents")
    model = quality.train(docs, read(spark, data_dir, "labels").filter(~_in_fold(0, 5)))
    return quality.score(docs, model).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank other sources and overrepresented terms by divergence."""
    return divergence.audit(
        read(spark, data_dir, "documents"), min_documents=3, top_terms=200
    )


def cluster_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 40,
    dimensions: int = 64,
    rounds: int = 5,
) -> DataFrame:
    """Return each embedding's k-means cluster, the cluster and total inertia, and a centroid hash."""
    result = clustering.cluster(
        read(spark, data_dir, "embeddings"), k, dimensions, rounds, seed=2
    )
    centroid_hash = F.sha2(
        F.concat_ws(",", F.col("centroid").cast("array<string>")), 256
    )
    clusters = result.clusters().withColumn("centroid_sha256", centroid_hash)
    return result.assigned.join(F.broadcast(clusters), "cluster", "left").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold
