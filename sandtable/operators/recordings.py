"""Filter and list object store files using only their metadata."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.columns import any_of

_SIZE_LIMIT_COLUMN = "max_file_bytes"
_KEY_DERIVED_COLUMNS = {
    "object_key": F.col,
    "session_folder": keys.parent,
    "file_order": keys.file_order,
    "exercise_id": keys.exercise_of,
}


def filter_bronze(objects: DataFrame) -> DataFrame:
    """Return the objects in the bronze bucket, the landing zone for all data."""
    return objects.filter(F.col("bucket_name") == keys.BRONZE)


def filter_by_folder_prefixes(objects: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Return the objects that share an exercise or staging folder with any of ``paths``.

    Filtering on a few prefixes allows pruning by Parquet statistics and file listings.
    """
    prefixes = sorted({"/".join(path.split("/")[:2]) for path in paths})
    return objects.filter(
        any_of(F.col("object_key").startswith(prefix) for prefix in prefixes)
    )


def is_oversized() -> Column:
    """Return whether an object exceeds the platform's default file size limit."""
    return F.col("size_bytes") > keys.MAX_FILE_BYTES


def with_size_limit(objects: DataFrame, max_file_bytes: int | None) -> DataFrame:
    """Add a size limit column, if set, so that downstream operators skip larger recordings."""
    if max_file_bytes is None:
        return objects
    return objects.withColumn(_SIZE_LIMIT_COLUMN, F.lit(max_file_bytes))


def filter_loadable(objects: DataFrame, kind: str) -> DataFrame:
    """Return the bronze files of the given kind, applying the size limit column if present."""
    if _SIZE_LIMIT_COLUMN in objects.columns:
        objects = objects.filter(F.col("size_bytes") <= F.col(_SIZE_LIMIT_COLUMN))
    return filter_bronze(objects).filter(keys.has_kind("object_key", kind))


def files(objects: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Select the ``content`` of the loadable files of the given kind as decoder input.

    ``columns`` may include ``object_key``, ``session_folder``, ``file_order`` and ``exercise_id``.
    They are derived once per file here, rather than once per frame downstream.
    """
    derived_cols = [
        _KEY_DERIVED_COLUMNS[name]("object_key").alias(name) for name in columns
    ]
    payload_cols = [name for name in ("piece", "content") if name in objects.columns]
    return filter_loadable(objects, kind).select(*derived_cols, *payload_cols)


def select_exercise_files(objects: DataFrame, kind: str, *columns: str) -> DataFrame:
    """Like ``files``, but limited to exercise folders and including ``exercise_id``."""
    exercise_objects = objects.filter(
        F.col("object_key").startswith(f"{keys.EXERCISES}/")
    )
    return files(exercise_objects, kind, "exercise_id", *columns)


def recording_sort_key() -> Column:
    """Return a sort key that puts the frames of a session folder in recording order."""
    return F.struct("file_order", "byte_offset")


def listing(objects: DataFrame) -> DataFrame:
    """Drop ``content`` and add ``source_key``, which retains the original key after a move."""
    return objects.drop("content").withColumn("source_key", F.col("object_key"))


def build_inventory(objects: DataFrame) -> DataFrame:
    """List every bronze object with its area, owner, file kind and whether it is loadable."""
    kind = keys.file_kind("object_key")
    return filter_bronze(objects).select(
        "object_key",
        keys.segment("object_key", 0).alias("area"),
        keys.folder_segment("object_key", 1).alias("owner"),
        keys.file_name("object_key").alias("file_name"),
        kind.alias("file_kind"),
        "size_bytes",
        ((kind != "OTHER") & ~is_oversized()).alias("is_loadable"),
    )
