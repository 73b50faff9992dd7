"""Batch and streaming readers for the input tables in a data folder.

Each table is stored as ``NAME.parquet``, either a single file or a directory. If that is missing,
the readers fall back to the platform's raw files (see ``landed``).
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from sandtable.functions.keys import BRONZE
from sandtable.operators import recordings
from sandtable.sources import landed
from sandtable.sources.batch_log import NO_FILE_AGE_LIMIT
from sandtable.sources.filesystem import Folder, escape_glob
from sandtable.sources.schemas import SCHEMAS
from sandtable.sources.trees import FileTree

# Table name -> (folder, batch reader, stream reader), for tables available as raw files.
_RAW_SOURCES = {
    "lake_objects": ("objects", landed.lake_objects, None),
    "exercise_metadata": ("objects", landed.exercise_metadata, None),
    "manifest_entries": ("objects", landed.manifest_entries, None),
    "access_log": ("access_logs", landed.access_log, landed.stream_access_log),
    "csv_logs": ("csv_logs", landed.csv_logs, None),
    "service_polls": ("service_polls", landed.service_polls, None),
}


def _is_raw_source(folder: Folder, table_name: str) -> bool:
    return (
        table_name in _RAW_SOURCES
        and not folder.has(f"{table_name}.parquet")
        and folder.has(_RAW_SOURCES[table_name][0])
    )


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists in the data folder, as Parquet or as raw files."""
    folder = Folder(spark, data_dir)
    return folder.has(f"{table_name}.parquet") or _is_raw_source(folder, table_name)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    folder = Folder(spark, data_dir)
    if _is_raw_source(folder, table_name):
        return _RAW_SOURCES[table_name][1](spark, folder.path)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        escape_glob(f"{folder.path}/{table_name}.parquet")
    )


def get_object_tree(spark: SparkSession, data_dir: str) -> FileTree | None:
    """Return the object store's file tree, or None if it is not stored as raw files."""
    is_raw = _is_raw_source(Folder(spark, data_dir), "lake_objects")
    return FileTree(spark, f"{data_dir}/objects") if is_raw else None


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream."""
    folder = Folder(spark, data_dir)
    options = dict(NO_FILE_AGE_LIMIT)
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    if _is_raw_source(folder, table_name):
        if not _RAW_SOURCES[table_name][2]:
            raise ValueError(
                f"{table_name} is a folder tree here; follow it with tree_stream.changes"
            )
        return _RAW_SOURCES[table_name][2](spark, folder.path, options)
    # A file stream rejects the path of a single file, but accepts a glob that matches it.
    pattern = f"{escape_glob(folder.path)}/{{{table_name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(pattern)
    )


def read_bronze_paths(
    spark: SparkSession, data_dir: str, paths: Collection[str]
) -> DataFrame:
    """Read the bronze objects at or under a few paths, without scanning the rest of the lake."""
    folder = Folder(spark, data_dir)
    if not _is_raw_source(folder, "lake_objects"):
        return recordings.filter_by_folder_prefixes(
            recordings.filter_bronze(read_table(spark, data_dir, "lake_objects")), paths
        )
    root_paths = {
        f"{BRONZE}/{path}"
        for path in paths
        if not any(
            path[:index] in paths for index, char in enumerate(path) if char == "/"
        )
    }
    return landed.lake_objects(spark, folder.path, sorted(root_paths))
