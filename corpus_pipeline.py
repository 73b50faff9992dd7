"""Pipeline that converts raw documents to token IDs in training order.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, whatever its columns, and every stage returns an empty result for empty input. No stage
truncates or skips a text because of its length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.llm import bpe, exact_dedup, jaccard_join, mixing, recipe, toxicity
from sandtable.llm.corpus import settle
from sandtable.sources.scratch import temporary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in ``sf_dir``.

    Only the text is scored, so duplicates get the same prediction. Null texts are non-toxic.
    """
    training_data = recipe.read(spark, sf_dir, "documents"), recipe.read(
        spark, sf_dir, "labels"
    )
    return toxicity.drop_toxic(
        docs, toxicity.train(*training_data), recipe.TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (the first on ties).

    Null and blank texts form a single duplicate group. Rows with a null ID are retained.
    """
    return exact_dedup.drop_duplicates(docs, exact_dedup.find_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row for the first document in each cluster.

    Documents are clustered at a 5-gram Jaccard similarity threshold of 0.8. Documents with no
    words and rows with a null ID are retained.
    """
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.find_near_copies(docs, 5, 0.8)
    )


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, step_as: str | None = None
) -> DataFrame:
    """Return one row per occurrence of a document in the curriculum, sorted by training position.

    Null is treated as a distinct source, and duplicate rows count as one document. Documents with
    no words and rows with a null ID are excluded. ``step_as`` names an optional output column for
    each row's training step.
    """
    _, _, schedule = recipe.build_curriculum(docs)
    return mixing.sort_by_schedule(docs, schedule, step_as)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text yields no tokens."""
    encoded_df = bpe.encode(docs, recipe.load_vocabulary())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Spark does not guarantee file read order, so each row's 1-based step in the mix is passed to the
    last stage as ``training_order``. This overwrites any input column with that name.
    """
    docs = recipe.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"step_as": "training_order"} if stage is mix_sources else {}
        with temporary(spark, keep_last=True):
            docs = settle(stage(spark, docs, sf_dir, **options))
    return docs
