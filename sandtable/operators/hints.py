"""Common DataFrame operations that steer the optimizer toward query plans that work at scale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block pushdown of later filters on it.

    Predicate pushdown inlines a column's expression into every predicate that uses it, so a JSON
    string would be parsed once per predicate. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(col_name, F.explode(F.array(value)))


def join_skewed(
    skewed_df: DataFrame,
    aggregated_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join skewed rows, a third of which may share one key, to an aggregate on the same join key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle. An aggregate is already partitioned by its key and would be joined without another
    shuffle, leaving the hot key in one task. Rebalancing the aggregate (the small side) avoids that.
    """
    return skewed_df.join(aggregated_df.hint("rebalance"), on, how)


def cluster_by_keys(
    df: DataFrame, key_cols: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort so each key's rows are contiguous and ordered for a partition function.

    Spark removes a repartition by key if an upstream join already provides that partitioning, and
    may then switch to a broadcast join, which does not. A repartition by key hash is always kept.
    """
    return df.repartition(F.xxhash64(*key_cols)).sortWithinPartitions(
        *key_cols, *sort_cols
    )
