"""Order-dependent calculations that stay parallel on skewed keys.

A standard window sends all rows of a key to one task. These operators split each key's rows into
ordered chunks, process the chunks in parallel, and propagate only one summary row per chunk
within each key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sandtable.functions.columns import (
    ColumnOrName,
    to_column,
    first_non_null,
    last_non_null,
    fill_null,
)
from sandtable.sources.scratch import materialize

_TOP_N_SALT_BUCKETS = 256
_ROW_INDEX_BITS = 33


@dataclass(frozen=True, eq=False)
class RunningSum:
    """Cumulative sum up to and including the current row; nulls count as 0."""

    value: ColumnOrName

    def of_chunk(self, value: Column, order_by: Column) -> Column:
        return F.sum(value)

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window)

    def join(self, preceding: Column, current: Column) -> Column:
        return fill_null(preceding, 0) + fill_null(current, 0)


@dataclass(frozen=True, eq=False)
class RunningFirst:
    """First non-null value up to and including the current row."""

    value: ColumnOrName

    def of_chunk(self, value: Column, order_by: Column) -> Column:
        return first_non_null(value, order_by)

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.first(value, ignorenulls=True).over(window)

    def join(self, preceding: Column, current: Column) -> Column:
        return F.coalesce(preceding, current)


@dataclass(frozen=True, eq=False)
class RunningLast:
    """Last non-null value up to and including the current row (forward fill or as-of lookup)."""

    value: ColumnOrName

    def of_chunk(self, value: Column, order_by: Column) -> Column:
        return last_non_null(value, order_by)

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(window)

    def join(self, preceding: Column, current: Column) -> Column:
        return F.coalesce(current, preceding)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    chunk: ColumnOrName,
    order_by: Sequence[str],
    **aggregates: RunningSum | RunningFirst | RunningLast,
) -> DataFrame:
    """Add a column per aggregate, computed over the current and all preceding rows of each key.

    Rows are ordered by ``chunk``, then by ``order_by``, which must be unique within a chunk.
    Choose a chunk of bounded size, such as a minute or a file. Rows with a null key or chunk
    cannot be ordered and are dropped.
    """
    chunk_keys = [*keys, "_chunk"]
    df = df.withColumn("_chunk", to_column(chunk))
    df = df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in chunk_keys))
    values = {name: to_column(agg.value) for name, agg in aggregates.items()}

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_summaries = df.groupBy(*chunk_keys).agg(
        *[
            agg.of_chunk(values[name], F.struct(*order_by)).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    prefix_aggregates = chunk_summaries.select(
        *chunk_keys,
        *[
            agg.over(F.col(name), preceding_window).alias(f"_before_{name}")
            for name, agg in aggregates.items()
        ],
    )

    running_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_cols = {
        name: agg.join(F.col(f"_before_{name}"), agg.over(values[name], running_window))
        for name, agg in aggregates.items()
    }
    temp_cols = ["_chunk", *[f"_before_{name}" for name in aggregates]]
    return (
        df.join(prefix_aggregates, chunk_keys, "left")
        .withColumns(result_cols)
        .drop(*temp_cols)
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 1-based row number in a total order, and return the result with its row count.

    Rows are range-partitioned and sorted once, then numbered within each partition. Only one row
    count per shuffle partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    partition_offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    row_number = (
        partition_offset + F.col(output_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1) + 1
    )
    return sorted_df.withColumn(output_col, row_number), offsets[-1]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key in a total order, with a 1-based rank in ``rank_col``.

    Spark applies the limit to each input partition before the shuffle. A salted pass applies it
    again, so the final task for a key receives a bounded number of rows at any input size.
    """

    def take_top_n(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    salted_df = df.withColumn("_salt", F.spark_partition_id() % _TOP_N_SALT_BUCKETS)
    return take_top_n(take_top_n(salted_df, [*keys, "_salt"]).drop("_salt"), keys)
