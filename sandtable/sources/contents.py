"""Load the content of listed objects from the input data or the recorder's output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.columns import any_of
from sandtable.operators import recordings
from sandtable.operators.limits import Limits
from sandtable.operators.wire.blobs import PIECE_TYPE
from sandtable.sources import pieces, recorded
from sandtable.sources.recorded import is_recorded
from sandtable.sources.scratch import materialize
from sandtable.sources.trees import FileTree

_NUM_KEY_RANGES = 32


def resolve_object_contents(
    listing_df: DataFrame,
    stored: DataFrame | FileTree,
    parts: DataFrame,
    limits: Limits,
    kinds: Sequence[str] = (),
) -> DataFrame:
    """Add ``content`` to each listed object and return rows in the object store schema.

    ``stored`` is the input table or file tree, and ``parts`` holds the recorder's file parts.
    Files over the size limit are not fetched, and ``content`` is null where it is unavailable. For
    a file tree, large bronze recordings of the given ``kinds`` are split into one row per ``piece``.
    """
    columns = ["object_key", "bucket_name", "size_bytes", "modified_at", "content"]
    is_within_limit = ~limits.is_oversized()
    assembled_df = parts.filter("part_no = 1").select("source_key", "content")
    if limits.file_bytes is None or limits.file_bytes > keys.MAX_FILE_BYTES:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part_no", "content")))[
            "content"
        ]
        concatenated = F.aggregate(
            sorted_parts, F.lit(b""), lambda acc, part: F.concat(acc, part)
        )
        assembled_df = parts.groupBy("source_key").agg(concatenated.alias("content"))
    recorded_df = listing_df.filter(is_recorded()).join(assembled_df, "source_key")
    recorded_df = recorded_df.withColumn(
        "content", F.when(is_within_limit, F.col("content"))
    ).select(columns)
    input_df = listing_df.filter(~is_recorded())
    if isinstance(stored, FileTree):
        key = F.when(
            is_within_limit, keys.path(F.col("bucket_name"), F.col("source_key"))
        )
        kind = keys.file_kind("object_key")
        kind = F.when(
            (F.col("bucket_name") == keys.BRONZE) & kind.isin(list(kinds)), kind
        )
        loaded_df = pieces.read(input_df, stored, key, kind, limits.body_bytes)
        loaded_df = (
            loaded_df.select(*columns, "piece") if kinds else loaded_df.select(columns)
        )
    else:
        no_source_df = input_df.filter(F.isnull("source_key"))
        loaded_df = _apply_moves_and_deletes(stored, input_df).unionByName(
            no_source_df, allowMissingColumns=True
        )[columns]
    return loaded_df.unionByName(recorded_df, allowMissingColumns=True)


def _apply_moves_and_deletes(stored: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Rename stored objects to their listed keys and drop those no longer listed.

    Only moves and deletes are joined to the content, which avoids shuffling it as long as they
    are few enough to broadcast.
    """
    join_keys = ["bucket_name", "object_key"]
    key_mapping_df = listing_df.selectExpr(
        "bucket_name", "source_key AS object_key", "object_key AS new_key"
    )
    changes_df = (
        stored.select(join_keys)
        .join(key_mapping_df, join_keys, "left")
        .filter("NOT new_key <=> object_key")
    )
    changes_df = materialize(changes_df.withColumn("is_gone", F.isnull("new_key")))
    remaining_df = stored.join(changes_df, join_keys, "left").filter(
        "is_gone IS NOT TRUE"
    )
    return remaining_df.withColumn("object_key", F.coalesce("new_key", "object_key"))


def compute_key_ranges(files: DataFrame) -> list[tuple[str, str]]:
    """Compute a bounded number of ranges covering the source keys, for Parquet data skipping."""
    source_keys_df = (
        files.select("source_key")
        .dropna()
        .repartitionByRange(_NUM_KEY_RANGES, "source_key")
    )
    bounds_df = source_keys_df.groupBy(F.spark_partition_id()).agg(
        F.min("source_key"), F.max("source_key")
    )
    return [(low, high) for _, low, high in bounds_df.collect()]


def is_in_key_ranges(key_col: str, ranges: Sequence[tuple[str, str]]) -> Column:
    """Return whether the key falls within any of the inclusive ranges."""
    return any_of(F.col(key_col).between(low, high) for low, high in ranges)


def fetch(
    files: DataFrame, stored: DataFrame | FileTree, parts: DataFrame, limits: Limits
) -> DataFrame:
    """Load bronze files, adding ``piece`` and ``content`` to their existing columns.

    Large recordings are split into independently decodable pieces, one per row. Files whose
    content is unavailable produce no rows.
    """
    parts = parts.select("source_key", recorded.part_as_piece(), "content")
    recorded_df = parts.join(files.filter(is_recorded()), "source_key")
    input_df = files.filter(~is_recorded() & F.isnotnull("source_key"))
    if isinstance(stored, FileTree):
        key = keys.path(keys.BRONZE, F.col("source_key"))
        loaded_df = pieces.read(
            input_df, stored, key, F.col("file_kind"), limits.body_bytes
        )
    else:
        contents_df = recordings.filter_bronze(stored).filter(
            ~limits.is_oversized() & F.isnotnull("content")
        )
        null_piece_expr = f"CAST(NULL AS {PIECE_TYPE}) AS piece"
        contents_df = contents_df.selectExpr(
            "object_key AS source_key", null_piece_expr, "content"
        )
        loaded_df = contents_df.join(input_df, "source_key")
    columns = [*files.columns, "piece", "content"]
    return loaded_df.select(columns).union(recorded_df.select(columns))
