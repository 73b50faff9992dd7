"""Exact deduplication that avoids skew even when one text makes up much of the corpus.

Duplicates are aggregated within each partition, then per digest and salt, and finally across
salts. Every stage groups by the full content and the digest only identifies candidates, so two
different texts are never merged, even if their digests collide.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandtable.llm.corpus import (
    select_docs_with_id,
    keep_representatives,
    settle,
    split_by_keys,
)
from sandtable.operators.hints import join_skewed


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for character in " \t\n\v\f\r":
        text = F.replace(text, F.lit(character))
    return text


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text, as bytes."""
    return F.unhex(F.sha2(content, 256))


def find_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 256,
) -> DataFrame:
    """Return each document's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Texts are duplicates if they are equal after ``normalise``; null and empty texts are treated
    as equal. Each group keeps the longest original text, with ties broken by the smallest id.
    Repeated rows each count toward ``group_size`` but are reported once. Rows without an id are
    excluded, and no other column is read.
    Very long texts are not truncated, and empty input returns no rows.
    """
    contents = select_docs_with_id(docs).select(
        "doc_id",
        F.length("text").alias("length"),
        normalise(F.col("text")).alias("content"),
    )
    contents = contents.withColumn("digest", digest(F.col("content")))
    digests = settle(
        contents.groupBy("doc_id", "digest").agg(F.count("*").alias("rows"))
    )

    # A text with a unique digest has no duplicates, so it need not be shuffled for comparison.
    repeated_digests = (
        digests.groupBy("digest").agg(F.sum("rows").alias("n")).filter(F.col("n") > 1)
    )
    candidate_ids = settle(
        join_skewed(digests, repeated_digests, "digest", "left_semi").select("doc_id")
    )
    candidates, _ = split_by_keys(contents, candidate_ids, "doc_id")
    groups = settle(_aggregate_by_content(candidates, salts))

    members = digests.join(groups.filter(F.col("content").isNull()), "digest", "left")
    collisions = groups.filter(F.col("content").isNotNull())
    if not collisions.isEmpty():
        content_matches = candidates.join(collisions, ["digest", "content"])
        members = members.join(collisions, "digest", "left_anti").unionByName(
            content_matches.drop("content", "length").distinct(),
            allowMissingColumns=True,
        )
    keep_id = F.coalesce("keep_id", "doc_id")
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_duplicates(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Keep one row per ``find_duplicates`` group, with all columns. Rows without an id are kept."""
    return keep_representatives(docs, duplicates.filter(F.col("group_size") > 1))


def _aggregate_by_content(contents: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content. ``content`` is null unless its digest collides."""
    sort_key = F.struct((-F.col("length")).alias("shortness"), "doc_id")
    # Each partition has one salt, so partial aggregation emits one row per text per partition.
    salted = contents.withColumn("salt", F.spark_partition_id() % salts)
    salted_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min(sort_key).alias("claim"), F.count("*").alias("rows")
    )
    groups = (
        salted_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.min("claim")["doc_id"].alias("keep_id"), F.sum("rows").alias("group_size")
        )
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    return groups.withColumn("content", F.when(has_collision, F.col("content")))
