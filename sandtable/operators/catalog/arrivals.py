"""Merge newly landed input into a catalog that jobs may have modified since the last load.

This is a three-way merge. Each object, metadata file and manifest entry is reduced to its ``place``
(bucket or list), its ``name`` and a ``state`` hash. The previous input snapshot is the merge base
and shows which side has changed, so deletes and moves are never reverted. Entries that share
an id are distinguished by ``variant``.
"""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.times import as_utc, timestamp_literal
from sandtable.operators.catalog import manifest

ADDED = "added"
CHANGED = "changed"
REMOVED = "removed"
CONFLICT = "conflict"

_ITEM_KEY = ["place", "name", "variant"]


def _default_variant() -> Column:
    return F.lit(0).cast("bigint")


def _entry_variant() -> Column:
    """Hash an entry's data together with its row number among identical entries in its list."""
    duplicates_window = Window.partitionBy(
        "list_name", "entry_id", "entry_data"
    ).orderBy("entry_no")
    return F.xxhash64(F.to_json("entry_data"), F.row_number().over(duplicates_window))


def filter_landed_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep the objects, metadata files or manifest entries that landed before ``cutoff``.

    Entry timestamps are compared as ISO strings without trailing zeros; nulls pass the filter.
    """
    if "entry_data" in df.columns:
        cutoff_iso = re.sub(
            r"(T00)?(:00)*\Z", "", as_utc(cutoff).replace(tzinfo=None).isoformat()
        )
        latest_ts = F.greatest("entry_data.created_at", "entry_data.processed_at")
        return df.filter(latest_ts.isNull() | (latest_ts < cutoff_iso))
    if "modified_at" in df.columns:
        return df.filter(F.col("modified_at") < timestamp_literal(cutoff))
    return df


def object_states(listing: DataFrame) -> DataFrame:
    """Return each listed object's state, a hash of its size and modification time."""
    state = F.xxhash64("size_bytes", "modified_at")
    return listing.select("bucket_name", "object_key", _default_variant(), state).toDF(
        *_ITEM_KEY, "state"
    )


def file_states(files: DataFrame) -> DataFrame:
    """Return each metadata file's state, a hash of its body."""
    state = F.xxhash64("body")
    key_cols = F.lit(keys.EXERCISES), "exercise_id", _default_variant()
    return files.select(*key_cols, state).toDF(*_ITEM_KEY, "state")


def entry_states(entries: DataFrame) -> DataFrame:
    """Return each entry's state, which is constant because the entry's data is part of its key."""
    key_cols = "list_name", "entry_id", _entry_variant()
    return entries.select(*key_cols, F.lit(0)).toDF(*_ITEM_KEY, "state")


def detect_changes(
    landed: DataFrame, snapshot: DataFrame, saved: DataFrame | None = None
) -> DataFrame:
    """Return each item's ``change`` in the input, if any, and its ``state`` for the next snapshot.

    If ``saved`` states are given, an item changed differently on both sides is a conflict.
    It keeps its snapshot state, so it is reported again until it is resolved.
    """
    joined = landed.toDF(*_ITEM_KEY, "landed").join(
        snapshot.toDF(*_ITEM_KEY, "seen"), _ITEM_KEY, "full"
    )
    is_conflict = F.lit(False)
    if saved is not None:
        joined = joined.join(saved.toDF(*_ITEM_KEY, "saved"), _ITEM_KEY, "left")
        is_conflict = F.expr("NOT (saved <=> seen OR saved <=> landed)")
    change_type = (
        F.when(F.expr("landed <=> seen"), None)
        .when(is_conflict, CONFLICT)
        .when(F.isnull("seen"), ADDED)
        .when(F.isnull("landed"), REMOVED)
        .otherwise(CHANGED)
    )
    state = F.when(is_conflict, F.col("seen")).otherwise(F.col("landed"))
    return joined.select(*_ITEM_KEY, change_type.alias("change"), state.alias("state"))


def get_next_snapshot(compared: DataFrame) -> DataFrame:
    """Return the snapshot to pass to ``detect_changes`` on the next run."""
    return compared.filter(F.isnotnull("state")).drop("change")


def merge_objects(
    saved: DataFrame, landed: DataFrame, compared: DataFrame
) -> DataFrame:
    """Apply the input's changes to the listing. Moved objects are matched on ``source_key`` and
    keep their new key; all other landed objects are upserted by object key."""
    source_cols = ["bucket_name", "source_key"]
    target_cols = ["bucket_name", "object_key"]
    upserts = _filter_changed_rows(landed, compared, *source_cols)
    moves = saved.select(*source_cols, F.col("object_key").alias("moved_to"))
    upserts = upserts.join(moves, source_cols, "left")
    upserts = upserts.withColumn("object_key", F.coalesce("moved_to", "object_key"))
    unchanged = _filter_changed_rows(saved, compared, *source_cols, "left_anti").join(
        upserts, target_cols, "left_anti"
    )
    return unchanged.select(saved.columns).union(upserts.select(saved.columns))


def merge_files(saved: DataFrame, landed: DataFrame, compared: DataFrame) -> DataFrame:
    """Apply the input's changes to the metadata files."""
    key_cols = F.lit(keys.EXERCISES), "exercise_id"
    unchanged = _filter_changed_rows(saved, compared, *key_cols, "left_anti")
    return unchanged.unionByName(_filter_changed_rows(landed, compared, *key_cols))


def merge_entries(
    saved: DataFrame, landed: DataFrame, compared: DataFrame, staging_below: int
) -> DataFrame:
    """Apply the input's changes to the manifest. New and changed entries are appended to their lists,
    but staging entries are numbered below ``staging_below``, where the recorder's numbers start.
    """
    key_cols = "list_name", "entry_id"
    incoming = _filter_changed_rows(landed, compared, *key_cols)
    merged = _filter_changed_rows(saved, compared, *key_cols, "left_anti")
    for list_name in (manifest.STAGING, manifest.CREATED, manifest.PROCESSED):
        existing = merged
        if list_name == manifest.STAGING:
            existing = merged.filter(F.col("entry_no") < staging_below)
        additions = manifest.filter_by_lists(incoming, list_name)
        merged = merged.unionByName(
            manifest.build_new_entries(existing, additions, list_name, ["entry_no"])
        )
    return merged


def _filter_changed_rows(
    df: DataFrame,
    compared: DataFrame,
    place_col: Column | str,
    name_col: str,
    how: str = "left_semi",
) -> DataFrame:
    """Return the rows with a non-conflicting input change, or all other rows with ``left_anti``."""
    changed_keys = compared.filter(F.col("change") != CONFLICT).select(_ITEM_KEY)
    variant = _entry_variant() if name_col == "entry_id" else _default_variant()
    keyed_df = df.select("*", place_col, name_col, variant).toDF(
        *df.columns, *_ITEM_KEY
    )
    return keyed_df.join(changed_keys, _ITEM_KEY, how).drop(*_ITEM_KEY)
