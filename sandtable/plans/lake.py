"""Object store maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.operators import packing, recordings, session_files
from sandtable.operators.limits import PLATFORM_LIMITS, Limits
from sandtable.operators.monitoring import storage
from sandtable.session import create_literal_df
from sandtable.sources import catalog_files, left_out
from sandtable.sources.export import export_files
from sandtable.sources.store import BLOB_PARQUET, Store
from sandtable.sources.workspace import Workspace, read_lake, read_recordings

COMPACTED_FILE = "session-pdus_1.bin"


def file_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every bronze file with its area, owner and kind, without reading its content."""
    return recordings.build_inventory(read_lake(spark, data_dir, out_dir))


def read_session_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the session metadata files uploaded by collectors into a typed DataFrame."""
    return session_files.parse_session_metadata(read_lake(spark, data_dir, out_dir))


def audit_session_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Reconcile each session's metadata with the segments and messages received."""
    objects = read_recordings(spark, data_dir, out_dir, limits, "DIS", "PROTO")
    return session_files.audit_uploads(objects, limits.body_bytes)


def compact_session_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Compact each session's DIS segments into one recording, dropping corrupt and duplicate data.

    Writes the ``compacted_recordings`` table, and also exports files if ``export_dir`` is set.
    """
    objects = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    compacted = session_files.compact(objects)
    with Store(spark, out_dir).change() as version:
        file_parts = version.replace("compacted_recordings", compacted, BLOB_PARQUET)
    if export_dir:
        path_col = F.concat_ws(
            "/", F.nullif("session_folder", F.lit("")), F.lit(COMPACTED_FILE)
        )
        export_files(file_parts, path_col, export_dir)
    return packing.summarize_packed_files(
        file_parts, ["session_folder"], session_files.COMPACTION_COUNTS
    )


def reset_lake_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    namespace: str | None = None,
    confirm: bool = False,
) -> DataFrame:
    """Clear the bronze and warehouse layers in ``out_dir`` and return bucket totals before and after.

    Requires ``confirm`` because it discards all job output saved there.
    """
    workspace = Workspace(spark, data_dir, out_dir, namespace)
    totals_before = storage.compute_bucket_totals(workspace.listing())
    workspace.reset(confirm)
    totals_after = storage.compute_bucket_totals(workspace.objects())
    return (
        totals_before.toDF("bucket_name", "objects_before", "bytes_before")
        .join(
            totals_after.toDF("bucket_name", "objects_after", "bytes_after"),
            "bucket_name",
            "left",
        )
        .fillna(0)
    )


def simulate_lake_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the object store and run ``reset_lake_layers`` on the copy."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_objects()
    return reset_lake_layers(spark, data_dir, workspace.store.path, confirm=True)


def list_unused_folders(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """List the folders in ``out_dir`` orphaned by commits and resets, so they can be deleted."""
    workspace = Workspace(spark, data_dir, out_dir)
    folders = workspace.unused_folders() + catalog_files.list_outdated_export_folders(
        workspace.store
    )
    return create_literal_df(spark, [(folder,) for folder in folders], "folder string")


def list_skipped_inputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """List the inputs that the message, analysis and search jobs skipped due to limits, and why."""
    return left_out.read(Store(spark, out_dir))
