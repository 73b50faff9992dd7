"""Apply catalog requests as they arrive, while a recorder concurrently publishes to the same lake.

A session is visible to a request if its grace period had elapsed at request time, so a late request
or event can change the outcome of earlier requests. The editor therefore keeps a base snapshot of
the catalog and a log of the requests since then. It replays the whole log whenever a request
arrives or a session that may have been visible to one of them changes. The result is independent
of micro-batch boundaries.

If another job modifies the catalog, the editor takes that catalog as its new base snapshot. Neither
job's changes are lost, but a late row can no longer be ordered before the other job's change.
"""

import json
import zlib
from collections.abc import Callable
from copy import deepcopy
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandtable.functions import keys
from sandtable.functions.times import to_micros
from sandtable.operators.catalog import links, manifest, refills, requests
from sandtable.operators.catalog.replay import Catalog
from sandtable.operators.collectors.sessions import GRACE_PERIOD, SESSION_KEY
from sandtable.operators.collectors.staging import CLOSED
from sandtable.session import run_concurrently
from sandtable.sources.recorded import INCLUDED_BATCHES_KEY
from sandtable.sources.scratch import materialize
from sandtable.sources.store import Version
from sandtable.sources.workspace import (
    CATALOG_PARTS,
    HANDLED_LINKS,
    HANDLED_REQUESTS,
    Workspace,
)
from sandtable.streaming import runner

NAME = "editor"
REPLAYED_REQUESTS_TABLE = "replayed_requests"
MOVES_TABLE = "recorded_moves"

# Logs of handled requests. Their order breaks ties between requests with the same timestamp and id.
_REQUEST_LOG_TABLES = (HANDLED_REQUESTS, HANDLED_LINKS)
_MOVES_SCHEMA = "session_id bigint, exercise_id string, link_request_id bigint"
_BASE = "base_{}"
_OWN_PARTITION = "editor_part_of_{}"
_LEFT_AS = "editor_left_catalog_as"


def start(
    catalog_requests: DataFrame,
    recording_links: DataFrame,
    open_workspace: Callable[[], Workspace],
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Apply both request streams to a workspace, which is reopened for each micro-batch."""
    workspace = open_workspace()
    link_requests = recording_links.withColumn("request_kind", F.lit(requests.LINK))
    streams = [
        df.withColumn("log", F.lit(i))
        for i, df in enumerate([catalog_requests, link_requests])
    ]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined_stream = reduce(union, [*streams, workspace.recording.announcements()])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _apply_edits(open_workspace(), batch)

    writer = combined_stream.writeStream.foreachBatch(
        partial(runner.insisting, process_batch)
    )
    return [runner.start_query(writer, workspace.store, NAME, trigger_interval)]


def result(workspace: Workspace) -> DataFrame:
    """Return each recorded session's state, based on its metadata file's path in the saved lake."""
    file_owners = workspace.listing().select(
        "source_key", keys.exercise_of("object_key").alias("owner")
    )
    exercise_names = workspace.exercises(["name"]).selectExpr(
        "exercise_id AS owner", "name"
    )
    linked = (
        file_owners.dropna()
        .join(exercise_names, "owner", "left")
        .withColumn("state", F.lit("linked"))
    )
    staged = file_owners.filter(F.isnull("owner")).withColumn("state", F.lit("staged"))
    return (
        workspace.recording.sessions()
        .join(
            linked.unionByName(staged, allowMissingColumns=True), "source_key", "left"
        )
        .join(workspace.store.read(MOVES_TABLE, _MOVES_SCHEMA), "session_id", "left")
        .selectExpr(
            *SESSION_KEY,
            "nvl(state, 'deleted') AS state",
            "nvl(exercise_id, owner) AS exercise_id",
            "link_request_id",
            "bigint(segments) AS segments",
            "name AS exercise_name",
        )
    )


def _apply_edits(workspace: Workspace, batch: DataFrame) -> None:
    """Apply a batch. The handled-request logs make this idempotent, so no batch id is recorded."""
    unhandled = [
        workspace.unhandled(batch.filter(f"log = {i}"), table)
        for i, table in enumerate(_REQUEST_LOG_TABLES)
    ]
    # Request ids can collide between the two tables, so use a composite key.
    request_key = F.struct(F.col("request_id").alias("id"), "log")
    pending = (
        reduce(DataFrame.union, unhandled)
        .withColumn("request_id", request_key)
        .drop("log")
    )
    pending = materialize(pending.dropDuplicates(["request_id"]))
    if pending.isEmpty() and not _session_changes_affect_replay(workspace):
        return
    workspace.copy_catalog()

    with workspace.store.change() as version:
        if _is_catalog_unchanged(version):
            pending = version.read(REPLAYED_REQUESTS_TABLE).unionByName(pending)
        else:
            _snapshot_base_catalog(version)
        replay_log = version.replace(REPLAYED_REQUESTS_TABLE, pending)
        sessions = materialize(workspace.recording.sessions())
        base = Version(
            workspace.store,
            version.number,
            *map(_get_base_entries, (version.tables, version.marks)),
        )
        validated, new_catalog, moved = refills.replay_with_arrivals(
            replay_log, _build_catalog_with_sessions(workspace, base, sessions)
        )

        moves = moved.join(sessions, "source_key").selectExpr(
            "session_id", "exercise_id", "request_id.id AS link_request_id"
        )
        moves = moves.union(
            base.read(MOVES_TABLE, _MOVES_SCHEMA).join(moves, "session_id", "left_anti")
        )
        writes = workspace.catalog_writes(version, *new_catalog)
        writes[MOVES_TABLE] = partial(version.replace, MOVES_TABLE, moves)
        for log_index, table in enumerate(_REQUEST_LOG_TABLES):
            handled = requests.select_outcomes(validated).filter(
                F.col("request_id.log") == log_index
            )
            handled = handled.withColumn("request_id", F.col("request_id.id"))
            partition = version.marks[_OWN_PARTITION.format(table)]
            writes[table] = partial(version.overwrite, table, handled, partition)
        run_concurrently(workspace.spark, writes)
        version.marks[_LEFT_AS] = _catalog_fingerprint(version)


def _catalog_fingerprint(version: Version) -> int:
    return zlib.crc32(
        json.dumps([version.tables.get(part) for part in CATALOG_PARTS]).encode()
    )


def _is_catalog_unchanged(version: Version) -> bool:
    return version.marks.get(_LEFT_AS) == _catalog_fingerprint(version)


def _snapshot_base_catalog(version: Version) -> None:
    """Shallow-clone the catalog tables as the base snapshot and reserve a partition in each log."""
    for name in filter(version.has, (*CATALOG_PARTS, MOVES_TABLE)):
        version.tables[_BASE.format(name)] = deepcopy(version.tables[name])
    version.marks[_BASE.format(INCLUDED_BATCHES_KEY)] = version.marks.get(
        INCLUDED_BATCHES_KEY, 0
    )
    for log_table in _REQUEST_LOG_TABLES:
        version.marks[_OWN_PARTITION.format(log_table)] = (
            max(version.partitions(log_table), default=-1) + 1
        )


def _get_base_entries(named: dict) -> dict:
    prefix = _BASE.format("")
    return {
        name.removeprefix(prefix): named[name]
        for name in named
        if name.startswith(prefix)
    }


def _visible_at(timestamp_col: str) -> Column:
    return (F.unix_micros(timestamp_col) + to_micros(GRACE_PERIOD)).alias("visible_at")


def _build_catalog_with_sessions(
    workspace: Workspace, base: Version, sessions: DataFrame
) -> Catalog:
    """Return the base catalog with all sessions, adding ``visible_at`` to those in staging."""
    files, entries, listing = workspace.catalog(base)
    visibility = sessions.select("folder", "entry_no", _visible_at("session_end"))
    entry_visibility = visibility.drop("folder").withColumn(
        "list_name", F.lit(manifest.STAGING)
    )
    entries = entries.join(entry_visibility, ["entry_no", "list_name"], "left")
    is_recorded = F.col("source_key").startswith(keys.RECORDED)
    in_session_folder = is_recorded & (keys.parent("object_key") == F.col("folder"))
    listing = listing.join(visibility.drop("entry_no"), in_session_folder, "left").drop(
        "folder"
    )
    tasks = {
        "entries": partial(materialize, entries),
        "listing": partial(materialize, listing),
    }
    return Catalog(files, **run_concurrently(workspace.spark, tasks))


def _session_changes_affect_replay(workspace: Workspace) -> bool:
    """Check whether a changed session's old or new state could be visible to a replayed request."""
    version = workspace.store.latest()
    if not _is_catalog_unchanged(version):
        return False
    changes = workspace.recording.changes(
        since_batch=version.marks.get(INCLUDED_BATCHES_KEY, 0)
    )
    folder = keys.path(keys.STAGING, keys.segment("folder", 1)).alias("folder")
    revisions = changes.filter(F.col("status") != CLOSED)
    earliest_changes = revisions.groupBy(folder).agg(F.min("since").alias("at"))
    requested_folders = links.get_requested_folders(
        version.read(REPLAYED_REQUESTS_TABLE)
    ).join(earliest_changes, "folder")
    return not requested_folders.filter(
        F.unix_micros("requested_at") >= _visible_at("at")
    ).isEmpty()
