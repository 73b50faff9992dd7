"""Build the data lake folder, files and manifest entry for each recorded session.

The recorder writes a *change log*: each row holds a session's state after a ``batch``, with the
segments that were new in that batch. A session is identified by its first event, so it is withdrawn
if it gains an earlier event or merges into the preceding session.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.times import floor_time, format_iso
from sandtable.operators.catalog import folders, manifest
from sandtable.operators.collectors import segments, sessions
from sandtable.operators.collectors.feed import DIS_PORT
from sandtable.operators.collectors.sessions import SESSION_KEY, SESSION_SCHEMA
from sandtable.sources.batch_log import latest

REVISED = "revised"
WITHDRAWN = "withdrawn"
CLOSED = "closed"

# ``source_key`` and ``size_bytes`` refer to the session's metadata file.
CHANGE_SCHEMA = f"""{SESSION_SCHEMA},
    session_id bigint, segments int, status string, is_closed boolean, since timestamp,
    new_segments array<struct<
        segment_no:int, first_at:timestamp, messages:bigint, size_bytes:bigint>>,
    holder bigint, folder string, entry_no bigint, source_key string, size_bytes bigint,
    batch bigint"""
ENTRY_ORDER = ["session_start", "collector_id", "session_id", "status"]


def _default_session_path() -> Column:
    return keys.session_path("opening.client_ip", "session_start")


def _has_status(status: str) -> Column:
    return F.col("status") == status


def _segment_names() -> Column:
    placeholders = F.array_repeat(F.lit(0), "segments")
    return F.transform(
        placeholders, lambda _, i: segments.file_name("opening.port", i + 1)
    )


def assign_folders(changes_df: DataFrame, previous_changes_df: DataFrame) -> DataFrame:
    """Assign each change a ``folder``, given previous changes going back to its session start.

    If a client opens sessions on several collectors in the same second, their paths collide. The
    first one logged owns the path (``holder``), and each of the others gets a subfolder.
    """
    existing_by_path = previous_changes_df.filter(~_has_status(CLOSED)).groupBy(
        _default_session_path().alias("path")
    )
    with_path_df = changes_df.withColumn("path", _default_session_path())
    with_path_df = with_path_df.join(
        existing_by_path.agg(F.min("holder").alias("holder")), "path", "left"
    )
    path_owner = F.coalesce(
        "holder", F.min("collector_id").over(Window.partitionBy("path"))
    )
    subfolder = F.concat(F.lit("collector-"), F.nullif("collector_id", "holder"))
    with_path_df = with_path_df.withColumn("holder", path_owner)
    return with_path_df.withColumn("folder", F.concat_ws("/", "path", subfolder)).drop(
        "path"
    )


def with_metadata(changes_df: DataFrame, with_segments: bool) -> DataFrame:
    """Add the ``content``, ``source_key`` and ``size_bytes`` of each session's metadata file.

    Some JSON field names depend on the session's protocol.
    """
    is_dis = F.col("opening.port") == DIS_PORT
    segment_names = F.when(F.lit(with_segments), _segment_names())
    fields = {
        "sessionStart": format_iso("session_start"),
        "sessionEnd": format_iso("session_end"),
        "DurationInMinutes": sessions.duration_minutes()
        .cast("decimal(18,2)")
        .cast("string"),
        "port": F.col("opening.port"),
        "pdus": F.when(is_dis, F.col("messages")),
        "protoMsgs": F.when(~is_dis, F.col("messages")),
        "totalKB": F.col("total_bytes") / 1000,
        "connections": F.col("connections"),
        "sources": F.array_union(
            F.array("opening.client_ip"), F.sort_array("addresses")
        ),
        "parentFolder": keys.segment(_default_session_path(), 1),
        "childFolder": keys.file_name(_default_session_path()),
        "metadataFile": F.lit(keys.SESSION_METADATA),
        "dir": _default_session_path(),
        "pduFiles": F.when(is_dis, segment_names),
        "protoFiles": F.when(~is_dis, segment_names),
    }
    metadata_json = F.to_json(
        F.struct(*[value.alias(name) for name, value in fields.items()])
    )
    return changes_df.withColumn("content", metadata_json.cast("binary")).withColumns(
        {
            "source_key": F.when(
                _has_status(REVISED), segments.source_key("session_end", "metadata")
            ),
            "size_bytes": F.octet_length("content").cast("bigint"),
        }
    )


def build_small_files(changes_df: DataFrame) -> DataFrame:
    """Build packed parts for revised sessions' metadata and withdrawn sessions' emptied files."""
    metadata_files = F.array(F.lit(keys.SESSION_METADATA))
    all_files = F.concat(metadata_files, _segment_names())
    file_names = F.when(_has_status(REVISED), metadata_files).when(
        _has_status(WITHDRAWN), all_files
    )
    content = F.when(_has_status(REVISED), F.col("content")).otherwise(b"")
    size = F.octet_length(content).cast("bigint")
    return changes_df.withColumn("file_name", F.explode(file_names)).select(
        "source_key",
        _object_key(),
        size.alias("file_bytes"),
        F.lit(1).alias("part_no"),
        F.lit(0).cast("bigint").alias("start_offset"),
        content.alias("content"),
        size.alias("size_bytes"),
        F.sha2(content, 256).alias("sha256"),
    )


def _object_key() -> Column:
    return keys.path(F.col("folder"), F.col("file_name")).alias("object_key")


def _explode_segments(changes_df: DataFrame, *extra_cols: str) -> DataFrame:
    segments_df = changes_df.select(
        "session_id", "collector_id", "batch", *extra_cols, F.inline("new_segments")
    )
    return segments_df.withColumn(
        "source_key", segments.source_key("first_at", "segment")
    )


def _with_segment_names(index_df: DataFrame) -> DataFrame:
    window_start = floor_time("first_at", segments.FLUSH_INTERVAL)
    file_name = segments.file_name("opening.port", F.col("segment_no"))
    return index_df.withColumns(
        {"window_start": window_start, "file_name": file_name}
    ).select("*", _object_key())


def get_new_segments(changes_df: DataFrame) -> DataFrame:
    """Return one row per segment that must be written for a batch's changes."""
    return _with_segment_names(
        _explode_segments(changes_df, "session_end", "opening", "folder", "intake")
    )


def get_current_sessions(changes_df: DataFrame) -> DataFrame:
    """Return the latest revision of each session that has not been withdrawn."""
    revisions_df = changes_df.filter(~_has_status(CLOSED)).drop("new_segments")
    return latest(revisions_df, ["session_id"]).filter(_has_status(REVISED))


def get_closed_sessions(changes_df: DataFrame) -> DataFrame:
    """Return the current sessions that have not been extended since they were closed."""
    closed_df = changes_df.filter("is_closed")
    return get_current_sessions(changes_df).join(
        closed_df, ["session_id", "session_end"], "left_semi"
    )


def get_current_segments(
    changes_df: DataFrame, current_sessions_df: DataFrame
) -> DataFrame:
    """Return the latest version of each segment of the given current sessions."""
    index_df = latest(
        _explode_segments(changes_df).drop("collector_id"), ["session_id", "segment_no"]
    )
    sessions_df = current_sessions_df.select(
        "session_id", *SESSION_KEY, "opening", "folder"
    )
    return _with_segment_names(index_df.join(sessions_df, "session_id"))


def published(
    listing_df: DataFrame,
    entries_df: DataFrame,
    changes_df: DataFrame,
    applied_batch_count: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the listing and manifest updated with batches from ``applied_batch_count`` onward.

    A session that has since been linked to an exercise is updated in its current folder.
    """
    current_df = get_current_sessions(changes_df)
    changed_df = current_df.filter(F.col("batch") >= applied_batch_count)
    if applied_batch_count:
        applied_df = changes_df.filter(F.col("batch") < applied_batch_count)
        superseded_df = get_current_sessions(applied_df).join(
            current_df, ["session_id", "batch"], "left_anti"
        )
        changed_df = _resolve_linked_folders(changed_df, superseded_df, listing_df)
        old_segments_df = _explode_segments(applied_df).join(
            superseded_df, "session_id", "left_semi"
        )
        stale_keys_df = superseded_df.select("source_key").union(
            old_segments_df.select("source_key")
        )
        listing_df = listing_df.join(stale_keys_df, "source_key", "left_anti").select(
            listing_df.columns
        )
        entries_df = entries_df.join(
            _build_manifest_entries(superseded_df),
            ["entry_no", "list_name"],
            "left_anti",
        )
    return folders.put(
        listing_df, _build_listing(changes_df, changed_df)
    ), entries_df.unionByName(_build_manifest_entries(changed_df))


def _resolve_linked_folders(
    changed_df: DataFrame, superseded_df: DataFrame, listing_df: DataFrame
) -> DataFrame:
    """Assign each session the folder of its earliest exercise-linked predecessor, if any."""
    linked_df = listing_df.filter(F.col("object_key").startswith(f"{keys.EXERCISES}/"))
    linked_folder = keys.parent("object_key").alias("listed_in")
    predecessors_df = superseded_df.join(linked_df, "source_key").select(
        *SESSION_KEY, linked_folder
    )
    collector_window = Window.partitionBy("collector_id").orderBy(
        "session_start", F.isnull("session_id")
    )
    linked_folders_df = (
        predecessors_df.unionByName(
            changed_df.select(*SESSION_KEY, "session_id"), allowMissingColumns=True
        )
        .withColumn(
            "session_id", F.last("session_id", ignorenulls=True).over(collector_window)
        )
        .filter(F.isnotnull("listed_in"))
        .groupBy("session_id")
        .agg(F.min_by("listed_in", "session_start").alias("listed_in"))
    )
    changed_df = changed_df.join(linked_folders_df, "session_id", "left")
    return changed_df.withColumn("folder", F.coalesce("listed_in", "folder"))


def _build_listing(changes_df: DataFrame, current_sessions_df: DataFrame) -> DataFrame:
    def to_listing_rows(files_df: DataFrame, time_col: str) -> DataFrame:
        bucket = F.lit(keys.BRONZE).alias("bucket_name")
        modified_at = F.col(time_col).alias("modified_at")
        return files_df.select(
            _object_key(), bucket, "size_bytes", modified_at, "source_key"
        )

    metadata_df = current_sessions_df.withColumn(
        "file_name", F.lit(keys.SESSION_METADATA)
    )
    segments_df = get_current_segments(changes_df, current_sessions_df)
    return to_listing_rows(metadata_df, "session_end").union(
        to_listing_rows(segments_df, "first_at")
    )


def _build_manifest_entries(sessions_df: DataFrame) -> DataFrame:
    """Build a manifest entry for each session in staging, timestamped with the session end."""
    entry_data = manifest.entry_data(
        keys.STAGING, "entry_id", "opening.client_ip", format_iso("session_end")
    )
    entries_df = sessions_df.withColumn(
        "entry_id", keys.owner_folder("folder", keys.STAGING)
    )
    return entries_df.filter(F.isnotnull("entry_id")).select(
        "entry_no",
        F.lit(manifest.STAGING).alias("list_name"),
        "entry_id",
        entry_data.alias("entry_data"),
    )
