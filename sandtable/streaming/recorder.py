"""Streaming collector: split the live feed into sessions and segments and publish them to staging.

The collector runs as two streams. The first deduplicates redelivered events and aggregates them
into per-collector activity, staying parallel even when the load is skewed toward one collector.
The second merges that activity into each collector's state and appends the changes: updated
sessions and the contents of their new files.

Both streams are append-only and neither modifies the catalog. A ``Workspace`` includes their
published output in its listing and manifest, so catalog jobs can run concurrently with the feed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandtable.functions.times import MICROS_PER_SECOND
from sandtable.operators import packing
from sandtable.operators.collectors import segments, sessions, staging
from sandtable.operators.collectors.sessions import SESSION_KEY
from sandtable.operators.ordered import add_global_row_number
from sandtable.session import run_concurrently
from sandtable.sources import file_sink
from sandtable.sources.batch_log import BatchLog
from sandtable.sources.recorded import FIRST_ENTRY_ID, RecordingSnapshot
from sandtable.sources.scratch import materialize
from sandtable.sources.store import Store, Version
from sandtable.streaming import collector_state, runner
from sandtable.streaming.journal import EventJournal

INTAKE = "intake"

_CLOCK, _LAST_ENTRY = "landed_until", "last_entry"


def start(
    events: DataFrame,
    store: Store,
    every: str | None = None,
    with_segments: bool = True,
) -> list[StreamingQuery]:
    """Start recording the feed. If segments are disabled, payloads are dropped once sized."""
    recording = RecordingSnapshot(store)
    intake_store = store.inner(INTAKE)
    segment_mode_key = f"segments_in_{recording.name}"
    if (
        intake_store.latest().marks.get(segment_mode_key, with_segments)
        != with_segments
    ):
        raise ValueError(
            f"the recording in {store.path} cannot switch segments on or off"
        )
    sized_events = sessions.sized(events, "landed_at", *["payload"] * with_segments)
    journal = EventJournal(
        recording.store, "journal", f"{sized_events.schema.toDDL()}, batch bigint"
    )
    activity_log = BatchLog(
        recording.store, "activity", collector_state.ACTIVITY_SCHEMA
    )

    def ingest_batch(version: Version, batch: DataFrame, batch_id: int) -> None:
        new_events, oldest = journal.record(batch, batch_id)
        if oldest is not None:
            max_landed_at = (
                new_events.agg(F.unix_micros(F.max("landed_at"))).first()[0] or 0
            )
            high_water_mark = max(
                version.marks.get(_CLOCK, MICROS_PER_SECOND), max_landed_at
            )
            version.marks |= {_CLOCK: high_water_mark, segment_mode_key: with_segments}
            activity = collector_state.activity(
                new_events, high_water_mark, with_segments
            )
            activity_log.append(activity, batch_id, collector_state.ACTIVITY_KEY)

    def start_intake() -> list[StreamingQuery]:
        return [
            runner.apply_batches(
                sized_events, store, INTAKE, ingest_batch, every, results=intake_store
            )
        ]

    def start_sessions() -> list[StreamingQuery]:
        changes = collector_state.track_session_changes(activity_log.stream())
        publish = partial(_publish_batch, recording, journal if with_segments else None)
        options = {"settings": runner.KEYED_STATE_CONF, "results": recording.store}
        return [
            runner.apply_batches(
                changes, store, recording.name, publish, every, **options
            )
        ]

    return runner.start_chained_streams(every, start_intake, start_sessions)


def start_export(
    store: Store, export_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start a query that syncs recorded files to ``export_dir``, using staging keys as paths.

    If a late event moves a file's messages to another session, the file is emptied, not deleted.
    """
    parts = RecordingSnapshot(store).revisions().withColumnRenamed("object_key", "path")
    writer, name = file_sink.build_stream_writer(parts, export_dir)
    return [runner.start_query(writer, store, name, every)]


def result(store: Store) -> DataFrame:
    """Return all sessions recorded so far, including those that are still open."""
    return sessions.with_staging_columns(RecordingSnapshot(store).sessions())


def read_closed_sessions(store: Store) -> DataFrame:
    """Return the sessions whose grace period had expired when the latest event landed."""
    return sessions.with_staging_columns(
        staging.get_closed_sessions(RecordingSnapshot(store).changes())
    )


def read_written_segments(store: Store, *extra_columns: str) -> DataFrame:
    """Return the segments written so far, with metadata computed from their stored bytes."""
    recording = RecordingSnapshot(store)
    file_stats = packing.summarize_packed_files(recording.parts(), ["source_key"], [])
    segment_columns = [
        "segment_no",
        "window_start",
        "file_name",
        "messages",
        "size_bytes",
        "sha256",
    ]
    segment_index = staging.get_current_segments(
        recording.changes(), recording.sessions()
    ).drop("size_bytes")
    return segment_index.join(file_stats, "source_key").select(
        *SESSION_KEY, *segment_columns, *extra_columns
    )


def _publish_batch(
    recording: RecordingSnapshot,
    journal: EventJournal | None,
    version: Version,
    batch: DataFrame,
    batch_id: int,
) -> None:
    changes = materialize(batch)
    max_session_end, min_since, min_segment_start, max_intake_batch_id = (
        changes.selectExpr(
            "unix_micros(max(session_end))",
            f"unix_micros(min(since) FILTER (WHERE status != '{staging.CLOSED}'))",
            "unix_micros(min(array_min(new_segments.first_at)))",
            "max(intake)",
        ).first()
    )
    writes = {}
    if min_since is not None:
        previous_changes = recording.change_log.read(
            range(batch_id), min_since - MICROS_PER_SECOND
        )
        changes, count = add_global_row_number(
            staging.assign_folders(changes, previous_changes),
            staging.ENTRY_ORDER,
            "entry_no",
        )
        last_entry_no = version.marks.get(_LAST_ENTRY, FIRST_ENTRY_ID)
        version.marks[_LAST_ENTRY] = last_entry_no + count
        id_columns = {
            "entry_no": F.col("entry_no") + last_entry_no,
            "batch": F.lit(batch_id),
        }
        changes = staging.with_metadata(
            changes.withColumns(id_columns), journal is not None
        )

        parts = staging.build_small_files(changes)
        if min_segment_start is not None:
            events = journal.received(max_intake_batch_id + 1, min_segment_start)
            parts = parts.unionByName(
                segments.assemble_segments(staging.get_new_segments(changes), events)
            )
        file_key = ["source_key", "object_key"]
        writes["objects"] = partial(
            recording.object_log.append, parts, batch_id, file_key
        )
    if max_session_end is not None:
        change_rows = changes.drop("content")
        change_key = ["session_id", "status"]
        writes["changes"] = partial(
            recording.change_log.append,
            change_rows,
            batch_id,
            change_key,
            max_session_end,
        )
    run_concurrently(batch.sparkSession, writes)
