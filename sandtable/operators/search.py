"""Keyword search over extracted document text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WORD_CHARACTER = r"[\p{L}\p{N}]"


def count_terms(documents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Count whole-word matches of each term per successfully extracted document, omitting zeros.

    Matching is case-insensitive and accent-sensitive.
    """
    words = sorted({term.lower() for term in terms})
    if not words or not all(word.isalnum() for word in words):
        raise ValueError(f"search terms must be single words: {list(terms)}")

    def count_matches(word: str) -> Column:
        pattern = F.lit(f"(?<!{_WORD_CHARACTER}){word}(?!{_WORD_CHARACTER})")
        count = F.when(F.col("text").contains(word), F.regexp_count("text", pattern))
        return F.struct(
            F.lit(word).alias("term"), count.cast("bigint").alias("occurrences")
        )

    return (
        documents.filter(F.col("status") == "SUCCESS")
        .withColumn("text", F.lower("extracted_text"))
        .select(
            "exercise_id",
            "object_key",
            "document_name",
            F.inline(F.array(*map(count_matches, words))),
        )
        .filter(F.col("occurrences") > 0)
    )


def rank_hits(hits: DataFrame) -> DataFrame:
    """Rank each term's documents by occurrences; ties share a rank.

    Ranks are computed from a histogram of the counts, whose size is bounded by the text length
    limit. This avoids sorting every document in a single task when a term is very common.
    """
    term_window = Window.partitionBy("term").orderBy(F.desc("occurrences"))
    preceding_count = F.sum("count").over(term_window) - F.col("count")
    ranks = (
        hits.groupBy("term", "occurrences")
        .count()
        .withColumn("hit_rank", preceding_count + 1)
    )
    return hits.join(ranks, ["term", "occurrences"]).select(
        "term", "exercise_id", "object_key", "document_name", "occurrences", "hit_rank"
    )
