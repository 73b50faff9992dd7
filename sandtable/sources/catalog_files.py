"""Export the catalog in the platform's native file layout, as read by ``landed``."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.operators.catalog.manifest import (
    CREATED,
    PROCESSED,
    STAGING,
    filter_by_lists,
)
from sandtable.session import create_literal_df
from sandtable.sources.export import export_files
from sandtable.sources.landed import MANIFEST_FILE, METADATA_FILE
from sandtable.sources.store import Store
from sandtable.sources.trees import FileTree
from sandtable.sources.workspace import Workspace, to_manifest_format

# List name -> (manifest directory, JSON before the entries, JSON after the entries).
_MANIFEST_LISTS = {
    CREATED: (keys.EXERCISES, '{"created":[', "],"),
    PROCESSED: (keys.EXERCISES, '"processed":[', "]}"),
    STAGING: (keys.STAGING, "[", "]"),
}
_EXPORT_VERSION_KEY = "catalog_tree"
_MAX_FOLDER_NAME_LENGTH = 255


def folder_name() -> Column:
    """Return ``exercise_id``, or its SHA-256 hash if it is not a valid folder name."""
    exercise_id = F.col("exercise_id")
    is_invalid = exercise_id.rlike(r"[/\x00]|\A\.{0,2}\z") | (
        F.octet_length(exercise_id) > _MAX_FOLDER_NAME_LENGTH
    )
    return F.when(is_invalid, F.sha2(exercise_id, 256)).otherwise(exercise_id)


def export(workspace: Workspace) -> str:
    """Write all metadata files and both manifests, and return the export's data folder.

    Changed files are overwritten in the previous export's folder. Files are never deleted, so if
    that folder contains an exercise that no longer exists, a new folder is written instead.
    """
    key = keys.path(keys.EXERCISES, folder_name(), METADATA_FILE).alias("key")
    metadata_df = workspace.metadata_files().select(
        key, _part_sort_key(0, 0, 0), F.col("body").alias("content")
    )
    with workspace.store.change() as version:
        export_version = version.marks.get(_EXPORT_VERSION_KEY, 1)
        existing_df = FileTree(
            workspace.spark, _export_bucket_path(workspace, export_version)
        ).files(depth=3)
        existing_df = existing_df.filter(keys.file_name("key") == METADATA_FILE)
        export_version += not existing_df.join(
            metadata_df, "key", "left_anti"
        ).isEmpty()
        parts_df = metadata_df.union(_build_manifest_parts(workspace.entries()))
        export_files(
            parts_df, F.col("key"), _export_bucket_path(workspace, export_version)
        )
        version.marks[_EXPORT_VERSION_KEY] = export_version
    return get_current_export_folder(workspace.store)


def get_current_export_folder(store: Store) -> str | None:
    """Return the data folder of the latest export, or None if nothing has been exported."""
    export_version = store.latest().marks.get(_EXPORT_VERSION_KEY)
    return export_version and f"{store.path}/catalog-{export_version}"


def list_outdated_export_folders(store: Store) -> list[str]:
    """List the folders of all exports older than the current one."""
    current_version = store.latest().marks.get(_EXPORT_VERSION_KEY, 1)
    return [
        f"{store.path}/catalog-{export_version}"
        for export_version in range(1, current_version)
    ]


def _export_bucket_path(workspace: Workspace, export_version: int) -> str:
    return f"{workspace.store.path}/catalog-{export_version}/objects/{keys.BRONZE}"


def _part_sort_key(*components: Column | int) -> Column:
    return F.array(
        *[F.lit(component).cast("bigint") for component in components]
    ).alias("part_no")


def _build_manifest_parts(entries_df: DataFrame) -> DataFrame:
    """Serialize the manifests with one part per entry, so no list is held in a single value."""
    part_dfs = []
    for list_index, (list_name, (directory, prefix, suffix)) in enumerate(
        _MANIFEST_LISTS.items()
    ):
        key = F.lit(f"{directory}/{MANIFEST_FILE}")
        list_df = to_manifest_format(filter_by_lists(entries_df, list_name))
        separator = F.when(
            F.col("number") > list_df.agg(F.min("number")).scalar(), ",\n"
        ).otherwise("")
        entry_json = F.concat(separator, F.to_json(F.struct("id", "data")))
        delimiters_df = create_literal_df(
            entries_df.sparkSession, [(0, prefix), (2, suffix)], "side int, text string"
        )
        part_dfs.append(
            list_df.select(
                key, _part_sort_key(list_index, 1, F.col("number")), entry_json
            )
        )
        part_dfs.append(
            delimiters_df.select(
                key, _part_sort_key(list_index, F.col("side"), 0), "text"
            )
        )
    return reduce(DataFrame.union, part_dfs)
