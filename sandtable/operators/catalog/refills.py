"""Replay requests while new recordings continue to arrive in staging.

An object or staging entry with a ``visible_at`` is visible only to requests at or after that time.
A moved or deleted folder can therefore be repopulated and moved again, though never twice to the
same exercise generation (``life``). Each folder's history must be processed sequentially, but
folders are independent, so each is handled in a single pass over narrow, sorted rows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sandtable.functions import keys
from sandtable.operators import recordings
from sandtable.operators.catalog import folders, links, replay
from sandtable.operators.catalog.replay import Catalog
from sandtable.operators.catalog.requests import DELETE, DELETE_STAGING, filter_accepted
from sandtable.operators.hints import cluster_by_keys, join_skewed
from sandtable.sources.scratch import materialize

_ALWAYS_VISIBLE = -(2**63)
_ARRIVAL_KEY = ["folder", "visible_at"]
_MOVE_COLUMNS = ["folder", "position", "exercise_id", "life"]


def replay_with_arrivals(
    request_log: DataFrame, catalog: Catalog
) -> tuple[DataFrame, Catalog, DataFrame]:
    """Like ``replay_requests``, for a stored listing and manifest with ``visible_at`` in microseconds.

    Also returns the ``source_key`` of each newly arrived object that was moved, with the link's
    ``exercise_id`` and ``request_id``, even if the object was later deleted.
    """
    stored, validated = replay.validate_request_log(request_log, catalog.files)
    claims = materialize(links.build_claims(validated, stored))
    assignments = materialize(
        _match_arrivals_to_requests(claims, validated, catalog.listing)
    )
    has_stored_objects = F.max(
        (F.col("visible_at") == _ALWAYS_VISIBLE).cast("bigint")
    ).alias("objects")
    winning_claims = (
        assignments.filter(F.isnotnull("exercise_id"))
        .groupBy(_MOVE_COLUMNS)
        .agg(has_stored_objects)
    )
    link_outcomes = materialize(links.resolve_claims(claims, winning_claims))
    initial_tables = [
        df.filter(F.isnull("visible_at")).drop("visible_at") for df in catalog[1:]
    ]
    outcomes, updated_catalog = replay.apply(
        validated, stored, link_outcomes, Catalog(catalog.files, *initial_tables)
    )

    new_entries, new_objects = (
        df.filter(F.isnotnull("visible_at")) for df in catalog[1:]
    )
    new_entries = new_entries.withColumn("folder", _folder(F.col("entry_id")))
    entries = new_entries.join(assignments, _ARRIVAL_KEY, "left_anti").select(
        updated_catalog.entries.columns
    )
    new_objects = _filter_staged_objects(new_objects)
    moved = new_objects.join(
        assignments.filter(F.isnotnull("exercise_id")), _ARRIVAL_KEY
    )
    last_deletes = (
        filter_accepted(validated, DELETE)
        .groupBy("exercise_id")
        .agg(F.max("position").alias("last"))
    )
    retained = join_skewed(moved, last_deletes, "exercise_id", "left").filter(
        "nvl(position.request > last, true)"
    )
    new_key = F.concat(
        links.target_path(), F.substr("object_key", F.length("folder") + 1)
    )
    columns = updated_catalog.listing.columns
    objects = new_objects.join(assignments, _ARRIVAL_KEY, "left_anti").select(columns)
    objects = objects.union(retained.withColumn("object_key", new_key).select(columns))

    updated_catalog = Catalog(
        updated_catalog.files,
        updated_catalog.entries.union(entries),
        folders.put(updated_catalog.listing, objects),
    )
    return (
        outcomes,
        updated_catalog,
        moved.select("source_key", "exercise_id", "position.request.request_id"),
    )


def _folder(name: Column) -> Column:
    return keys.path(keys.STAGING, name)


def _filter_staged_objects(listing: DataFrame) -> DataFrame:
    folder = _folder(keys.owner_folder("object_key", keys.STAGING))
    objects = recordings.filter_bronze(listing).withColumn("folder", folder)
    return objects.filter(F.col("folder") != f"{keys.STAGING}/")


def _match_arrivals_to_requests(
    claims: DataFrame, requests: DataFrame, listing: DataFrame
) -> DataFrame:
    """Match each arrival (``folder``, ``visible_at``) to the link or delete that consumes it, if any."""
    eligible_claims = claims.filter(
        "has_exercise AND NOT was_linked AND folder IS NOT NULL"
    ).select(_MOVE_COLUMNS)
    deletions = filter_accepted(requests, DELETE_STAGING).select(
        _folder(F.col("target_id")).alias("folder"),
        F.expr("named_struct('request', position, 'place', 0) AS position"),
    )
    request_events = eligible_claims.unionByName(
        deletions, allowMissingColumns=True
    ).withColumns(
        {
            "at": F.unix_micros("position.request.requested_at"),
            "claimant": F.when(
                F.isnotnull("exercise_id"), F.to_json(F.struct(*_MOVE_COLUMNS[2:]))
            ),
        }
    )
    arrived_at = F.nvl("visible_at", F.lit(_ALWAYS_VISIBLE)).alias("at")
    arrivals = _filter_staged_objects(listing).select("folder", arrived_at)
    events = request_events.unionByName(arrivals.distinct(), allowMissingColumns=True)
    schema = StructType([*events.schema, StructField("taken", ArrayType(LongType()))])
    assignments = cluster_by_keys(events, ["folder"], ["at", "position"]).mapInArrow(
        _assign_arrivals, schema
    )
    return assignments.select(*_MOVE_COLUMNS, F.explode("taken").alias("visible_at"))


def _assign_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign pending arrivals to the request that consumes them. Rows with a null position are arrivals."""
    current_folder = None
    pending = []
    linked_claimants = set()
    for batch in batches:
        assigned = []
        columns = (
            batch["folder"],
            batch["at"],
            batch["claimant"],
            batch["position"].is_null(),
        )
        for folder, event_time, claimant, is_arrival in zip(
            *(column.to_pylist() for column in columns)
        ):
            if folder != current_folder:
                current_folder = folder
                pending = []
                linked_claimants = set()
            assigned.append(None)
            if is_arrival:
                pending.append(event_time)
            elif pending and (claimant is None or claimant not in linked_claimants):
                assigned[-1], pending = pending, []
                linked_claimants.add(claimant)
        assigned = pa.array(assigned, pa.list_(pa.int64()))
        yield batch.append_column("taken", assigned).filter(assigned.is_valid())
