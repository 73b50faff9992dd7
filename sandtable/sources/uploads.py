"""Incremental export of the recorder's output to a directory tree of plain files."""

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.times import timestamp_literal
from sandtable.sources import recorded
from sandtable.sources.export import export_files
from sandtable.sources.filesystem import Folder
from sandtable.sources.scratch import materialize
from sandtable.sources.workspace import Workspace

_SCHEMA = (
    "object_key string, source_key string, size_bytes bigint, modified_at timestamp"
)


def upload_recordings(
    workspace: Workspace, export_dir: str, ended_before: datetime | None = None
) -> DataFrame:
    """Export new or updated recorded files, each under its object key.

    Returns every file ever uploaded to ``export_dir``. A file is flagged ``is_obsolete`` once its
    session has been merged, moved or deleted; removing such files is up to the folder's owner.
    """
    target_dir = Folder(workspace.spark, export_dir).path
    uploads_table = f"uploads_{hashlib.sha256(target_dir.encode()).hexdigest()[:12]}"
    with workspace.store.change() as version:
        uploaded_df = version.read(uploads_table, _SCHEMA)
        recorded_df = materialize(
            workspace.listing().filter(recorded.is_recorded())[uploaded_df.columns]
        )
        pending_df = recorded_df.join(
            uploaded_df, ["object_key", "source_key"], "left_anti"
        )
        if ended_before:
            folder = keys.parent("object_key")
            active_df = recorded_df.filter(
                F.col("modified_at") >= timestamp_literal(ended_before)
            )
            pending_df = pending_df.join(
                active_df.select(folder.alias("open")),
                folder == F.col("open"),
                "left_anti",
            )
        pending_df = materialize(pending_df)
        export_files(
            workspace.recording.parts().join(pending_df, "source_key"),
            F.col("object_key"),
            target_dir,
        )
        uploaded_df = version.replace(
            uploads_table,
            uploaded_df.join(pending_df, "object_key", "left_anti").unionByName(
                pending_df
            ),
        )
    current_df = recorded_df.select("object_key", F.lit(False).alias("is_obsolete"))
    return uploaded_df.join(current_df, "object_key", "left").fillna(
        True, ["is_obsolete"]
    )
