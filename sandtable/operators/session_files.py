"""Session folder maintenance: upload auditing and segment compaction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys, strict_json
from sandtable.functions.columns import fill_null
from sandtable.operators import packing, recordings
from sandtable.operators.hints import cluster_by_keys
from sandtable.operators.wire import dis, protobuf
from sandtable.operators.wire.blobs import BlobBuffer

COMPACTION_COUNTS = ("source_files", "source_bytes", "frames_kept", "repeats_dropped")

_SESSION_METADATA_SCHEMA = """
    sessionStart:string, sessionEnd:string, port:int, connections:bigint, sources:array<string>,
    pdus:bigint, protoMsgs:bigint, pduFiles:array<string>, protoFiles:array<string>"""


def parse_session_metadata(objects: DataFrame) -> DataFrame:
    """Parse each session's metadata file; parsed fields are null when ``readable`` is false."""
    return (
        recordings.filter_bronze(objects)
        .filter(keys.file_name("object_key") == keys.SESSION_METADATA)
        .select(
            keys.parent("object_key").alias("session_folder"),
            strict_json.parse_object(
                F.try_validate_utf8("content"), _SESSION_METADATA_SCHEMA
            ).alias("json"),
        )
        .selectExpr(
            "session_folder",
            "json IS NOT NULL AS readable",
            "try_cast(json.sessionStart AS timestamp) AS session_start",
            "try_cast(json.sessionEnd AS timestamp) AS session_end",
            "json.port",
            "json.connections",
            "json.sources",
            "coalesce(json.pdus, json.protoMsgs) AS declared_messages",
            "coalesce(json.pduFiles || json.protoFiles, json.pduFiles, json.protoFiles) AS files",
        )
    )


def audit_uploads(objects: DataFrame, body_bytes: int | None = None) -> DataFrame:
    """Reconcile each session's metadata with its uploaded files and frame counts."""
    stored_files = (
        dis.count_frames(recordings.files(objects, "DIS", "object_key"))
        .union(
            protobuf.frame_counts(
                recordings.files(objects, "PROTO", "object_key"), body_bytes
            )
        )
        .withColumn("session_folder", keys.parent("object_key"))
        .withColumn("name", keys.file_name("object_key"))
    )
    listed_files = parse_session_metadata(objects).withColumn(
        "name", F.explode_outer("files")
    )
    metadata_aggs = [
        F.max(name).alias(name) for name in ("readable", "declared_messages")
    ]
    file_stats = (
        stored_files.unionByName(listed_files, allowMissingColumns=True)
        .groupBy("session_folder", "name")
        .agg(F.sum("frames").alias("frames"), *metadata_aggs)
    )
    is_stored = F.isnotnull("frames")
    is_listed = F.isnotnull("readable") & F.isnotnull("name")
    session_stats = file_stats.groupBy("session_folder").agg(
        F.count("frames").alias("stored_files"),
        fill_null(F.sum("frames"), 0).alias("stored_frames"),
        F.count_if(is_listed & ~is_stored).alias("missing"),
        F.count_if(is_stored & ~is_listed).alias("unlisted"),
        *metadata_aggs,
    )
    is_readable = F.col("readable")
    metadata_state = (
        F.when(is_readable, "ok").when(~is_readable, "unreadable").otherwise("missing")
    )
    is_complete = F.expr(
        "missing = 0 AND unlisted = 0 AND declared_messages <=> stored_frames"
    )
    return session_stats.select(
        "session_folder",
        metadata_state.alias("metadata_state"),
        "stored_files",
        "stored_frames",
        F.when(is_readable, F.col("missing")).alias("missing_files"),
        F.when(is_readable, F.col("unlisted")).alias("unlisted_files"),
        "declared_messages",
        F.when(is_readable, is_complete).alias("is_complete"),
    )


def compact(objects: DataFrame, part_bytes: int = packing.PART_BYTES) -> DataFrame:
    """Compact each session's complete DIS frames in recording order, dropping exact duplicates.

    First occurrences are found in parallel from frame digests and offsets. File content is then
    shuffled once, to the task that extracts those frames. Returns ``packing.pack`` parts.
    """
    file_key = ["session_folder", "file_order"]
    files = recordings.files(objects, "DIS", *file_key)
    # Add the start offset to the sort key so each piece of a large file has its own position.
    start_offset = (
        fill_null("piece.start_offset", 0) if "piece" in files.columns else F.lit(0)
    )
    position_cols = {
        "file_order": F.struct("file_order", start_offset.alias("start")),
        "opens_file": start_offset == 0,
    }
    files = files.withColumns(position_cols).drop("piece")
    retained_frames = (
        dis.compute_frame_digests(files.drop("opens_file"))
        .groupBy("digest", "length", "session_folder")
        .agg(
            F.min(recordings.recording_sort_key()).alias("place"),
            F.count("*").alias("copies"),
        )
        .groupBy("session_folder", F.col("place.file_order").alias("file_order"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place.byte_offset", "length"))).alias(
                "frames"
            ),
            F.sum(F.col("copies") - 1).alias("repeats"),
        )
    )
    combined = files.unionByName(retained_frames, allowMissingColumns=True)
    clustered = cluster_by_keys(
        combined.withColumn("is_file", F.isnull("frames")),
        file_key[:1],
        ["file_order", "is_file"],
    )
    counts_ddl = ", ".join(f"{name} bigint" for name in COMPACTION_COUNTS)
    pieces = clustered.mapInArrow(
        _extract_retained_frames, f"session_folder string, {counts_ddl}, content binary"
    )
    return packing.pack_sorted(pieces, file_key[:1], COMPACTION_COUNTS, part_bytes)


def _extract_retained_frames(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice the frames listed in the preceding row out of each file, as that row's ``content``."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        pending = [] if rows["is_file"][-1].as_py() else [rows.take([len(rows) - 1])]
        rows = rows[: len(rows) - len(pending)]
        if not len(rows):
            continue
        blobs = BlobBuffer(rows["content"])
        frames = rows["frames"].flatten()
        frame_counts = (
            rows["frames"].value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        frame_starts = (
            np.repeat(blobs.ends, frame_counts) + frames.field("byte_offset").to_numpy()
        )
        frame_bytes = blobs.cut(frame_starts, frames.field("length").to_numpy())
        frames_by_row = pa.LargeListArray.from_arrays(
            np.append(0, frame_counts.cumsum()), frame_bytes
        )
        yield pa.record_batch(
            {
                "session_folder": rows["session_folder"],
                "source_files": rows["opens_file"].fill_null(False).cast(pa.int64()),
                "source_bytes": blobs.ends - blobs.starts,
                "frames_kept": frame_counts,
                "repeats_dropped": rows["repeats"].fill_null(0),
                "content": pc.binary_join(
                    frames_by_row, pa.scalar(b"", frame_bytes.type)
                ).cast(pa.binary()),
            }
        )
