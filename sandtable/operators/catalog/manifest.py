"""Manifest operations. The created, processed and staging lists share one table of entries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.columns import ColumnOrName, to_column, fill_null
from sandtable.functions.times import as_utc
from sandtable.operators.hints import join_skewed
from sandtable.operators.ordered import (
    RunningSum,
    add_global_row_number,
    add_running_aggregates,
)

CREATED = "created"
PROCESSED = "processed"
STAGING = "staging"

_ENTRIES_PER_CHUNK = 100_000


def filter_by_lists(entries: DataFrame, *list_names: str) -> DataFrame:
    """Return the entries that belong to the given lists."""
    return entries.filter(F.col("list_name").isin(*list_names))


def get_last_entries(entries: DataFrame, list_name: str) -> DataFrame:
    """Return the last entry for each id in a list, with the id's entry count in ``entries``."""
    return (
        filter_by_lists(entries, list_name)
        .groupBy("entry_id")
        .agg(
            F.count("*").alias("entries"),
            F.max("entry_no").alias("entry_no"),
            F.max_by("entry_data", "entry_no").alias("entry_data"),
        )
    )


def count_entries(entries: DataFrame) -> DataFrame:
    """Count each exercise's entries in the created and processed lists."""
    return (
        filter_by_lists(entries, CREATED, PROCESSED)
        .groupBy(F.col("entry_id").alias("exercise_id"))
        .agg(
            F.count_if(F.col("list_name") == CREATED).alias("created_entries"),
            F.count_if(F.col("list_name") == PROCESSED).alias("processed_entries"),
        )
    )


def entry_data(
    prefix: str, id_col: str, origin: ColumnOrName, created_at: ColumnOrName
) -> Column:
    """Build the ``entry_data`` struct of a new entry for a folder under ``prefix``."""
    return F.struct(
        to_column(origin).alias("origin"),
        keys.path(prefix, F.col(id_col)).alias("path"),
        to_column(created_at).alias("created_at"),
        F.lit(None).cast("string").alias("processed_at"),
    )


def remove(entries: DataFrame, ids: DataFrame, *list_names: str) -> DataFrame:
    """Remove entries matching ``ids``, a single-column DataFrame, from the given lists."""
    join_condition = (F.col("entry_id") == F.col("removed_id")) & F.col(
        "list_name"
    ).isin(*list_names)
    return join_skewed(
        entries, ids.toDF("removed_id").distinct(), join_condition, "left_anti"
    )


def build_new_entries(
    entries: DataFrame, additions: DataFrame, list_name: str, order_by: Sequence[str]
) -> DataFrame:
    """Build entries from ``additions`` (``entry_id``, ``entry_data``), numbered after all ``entries``."""
    max_entry_no = entries.agg(fill_null(F.max("entry_no"), 0)).scalar()
    numbered, _ = add_global_row_number(
        additions.select("entry_id", "entry_data", *order_by), order_by, "place"
    )
    return numbered.select(
        (max_entry_no + F.col("place")).alias("entry_no"),
        F.lit(list_name).alias("list_name"),
        "entry_id",
        "entry_data",
    )


def with_positions(entries: DataFrame) -> DataFrame:
    """Add ``list_position``, each entry's consecutive 1-based position within its list."""
    chunk = F.floor(F.col("entry_no") / _ENTRIES_PER_CHUNK)
    return add_running_aggregates(
        entries, ["list_name"], chunk, ["entry_no"], list_position=RunningSum(F.lit(1))
    )


def _filter_with_content(exercises: DataFrame) -> DataFrame:
    return exercises.filter("size(documents) > 0 AND size(simulations) > 0")


def get_ready_exercises(entries: DataFrame, exercises: DataFrame) -> DataFrame:
    """Return created exercises that have a document and a simulation, joined to their last entry."""
    created = get_last_entries(entries, CREATED).withColumnRenamed(
        "entry_id", "exercise_id"
    )
    return _filter_with_content(exercises).join(created, "exercise_id")


def get_ready_entries(entries: DataFrame, exercises: DataFrame) -> DataFrame:
    """Return all created entries of ready exercises, flagging the next one to process."""
    content_counts = _filter_with_content(exercises).select(
        "exercise_id",
        *[F.size(name).alias(name) for name in ("documents", "simulations")],
    )
    created = filter_by_lists(entries, CREATED).select(
        "entry_no", F.col("entry_id").alias("exercise_id")
    )
    ready_entries = created.join(content_counts, "exercise_id")
    global_stats = F.struct(
        F.max("entry_no").alias("last"), F.count("*").alias("total")
    )
    return ready_entries.withColumn(
        "overall", ready_entries.agg(global_stats).scalar()
    ).selectExpr(
        "entry_no",
        "exercise_id",
        "documents",
        "simulations",
        "entry_no = overall.last AS is_selected",
        "overall.total AS ready_total",
    )


def mark_processed(
    entries: DataFrame, exercises: DataFrame, processed_at: datetime
) -> DataFrame:
    """Move exercises from ``get_ready_exercises`` from the created list to the end of the processed list."""
    entry_data = F.struct(
        "entry_data.origin",
        "entry_data.path",
        "entry_data.created_at",
        F.lit(as_utc(processed_at).replace(tzinfo=None).isoformat()).alias(
            "processed_at"
        ),
    )
    processed = exercises.withColumns(
        {"entry_id": F.col("exercise_id"), "entry_data": entry_data}
    )
    new_entries = build_new_entries(entries, processed, PROCESSED, ["entry_no"])
    return remove(entries, exercises.select("exercise_id"), CREATED).unionByName(
        new_entries
    )
