"""Jobs that read the exercise catalog and apply requests to it in bulk.

A job that applies requests commits all its changes atomically, together with the requests it
handled and any rejection reasons. Reruns are idempotent: only new requests are applied.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.operators import ingest
from sandtable.operators.catalog import (
    edits,
    folders,
    links,
    manifest,
    metadata,
    reports,
)
from sandtable.operators.catalog.manifest import CREATED, PROCESSED, STAGING
from sandtable.operators.catalog.replay import replay_requests
from sandtable.operators.catalog.requests import (
    CREATE,
    DELETE,
    DELETE_STAGING,
    LINK,
    UPDATE,
    UPLOAD,
    filter_accepted,
    check_exercise_exists,
    is_kind,
    deduplicate_and_validate,
)
from sandtable.plans import DEFAULT_AS_OF
from sandtable.sources import catalog_files, landed
from sandtable.sources.scratch import materialize
from sandtable.sources.store import Store
from sandtable.sources.workspace import HANDLED_REQUESTS, Workspace

log = logging.getLogger(__name__)


def read_exercise_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all metadata files into one typed table, flagging those that cannot be parsed."""
    return metadata.summarize_files(
        Workspace(spark, data_dir, out_dir).metadata_files()
    )


def list_exercises(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every manifest entry with its status and object counts, newest first."""
    workspace = Workspace(spark, data_dir, out_dir)
    return reports.exercise_listing(
        workspace.entries(), workspace.metadata_files(), workspace.listing()
    )


def list_staged_recordings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the staging folders that are not yet linked, with their entries and sizes."""
    workspace = Workspace(spark, data_dir, out_dir)
    return folders.summarize_staging_folders(workspace.entries(), workspace.listing())


def list_ready_exercises(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the exercises that are ready for processing, indicating which one is next."""
    workspace = Workspace(spark, data_dir, out_dir)
    return manifest.get_ready_entries(
        workspace.entries(), workspace.exercises(metadata.LIST_SCHEMAS)
    )


def simulation_dataset_kinds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each linked simulation as DIS, protobuf or not loadable."""
    workspace = Workspace(spark, data_dir, out_dir)
    return ingest.simulation_kinds(
        workspace.exercises(["simulations"]), workspace.listing()
    )


def audit_catalog_objects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report mismatches between manifest, metadata and stored objects before they break a load."""
    workspace = Workspace(spark, data_dir, out_dir)
    return reports.audit_catalog(
        workspace.entries(), workspace.metadata_files(), workspace.listing()
    )


def validate_exercise_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate create and update requests, and derive the ID of each new exercise."""
    requests_df = deduplicate_and_validate(
        Workspace(spark, data_dir).pending_requests(CREATE, UPDATE)
    )
    return requests_df.select("request_id", "request_kind", "error", "exercise_id")


def create_exercises(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the create requests and return the outcome for each ID in the created list."""
    workspace = Workspace(spark, data_dir, out_dir)
    requests_df = deduplicate_and_validate(workspace.pending_requests(CREATE))
    created_df = materialize(
        edits.build_new_exercises(filter_accepted(requests_df, CREATE))
    )
    previous_entries_df = workspace.entries()
    workspace.save(
        files=metadata.put(workspace.metadata_files(), created_df),
        entries=edits.upsert_created_entries(previous_entries_df, created_df),
        handled=requests_df,
    )
    return edits.diff_created_list(previous_entries_df, workspace.entries(), created_df)


def update_exercises(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the update requests as field-level patches and return all resulting exercises."""
    workspace = Workspace(spark, data_dir, out_dir)
    files_df = workspace.metadata_files()
    exercises_df = materialize(metadata.parse_valid_exercises(files_df))
    requests_df = deduplicate_and_validate(workspace.pending_requests(UPDATE))
    patched_df = edits.apply_updates(exercises_df, filter_accepted(requests_df, UPDATE))
    workspace.save(
        files=metadata.put(files_df, patched_df),
        handled=check_exercise_exists(requests_df, exercises_df),
    )
    return patched_df.select(
        "exercise_id", *metadata.FORM_FIELDS, "updated_at", "updates_applied"
    )


def upload_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add uploaded documents to their exercises' metadata and return all document lists."""
    workspace = Workspace(spark, data_dir, out_dir)
    files_df = workspace.metadata_files()
    exercises_df = materialize(metadata.parse_valid_exercises(files_df))
    requests_df = deduplicate_and_validate(workspace.pending_requests(UPLOAD))
    uploads_df = filter_accepted(requests_df, UPLOAD)
    workspace.save(
        files=metadata.put(files_df, edits.add_documents(exercises_df, uploads_df)),
        handled=check_exercise_exists(requests_df, exercises_df),
    )
    return edits.explode_document_lists(exercises_df, uploads_df)


def link_simulations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move staged recordings into exercises, with a reason for each path that cannot be moved."""
    workspace = Workspace(spark, data_dir, out_dir)
    files_df = workspace.metadata_files()
    listing_df = workspace.listing()
    exercises_df = materialize(metadata.parse_valid_exercises(files_df))
    requests_df = check_exercise_exists(
        deduplicate_and_validate(workspace.pending_requests(LINK)), exercises_df
    )
    paths_df = materialize(links.resolve_links(requests_df, exercises_df, listing_df))
    moves_df = links.moves(paths_df)
    workspace.save(
        files=metadata.put(files_df, links.add_simulations(exercises_df, moves_df)),
        entries=links.remove_staging_entries(workspace.entries(), moves_df),
        listing=links.move_objects(listing_df, moves_df),
        handled=links.reject_noop_requests(requests_df, paths_df),
        link_summaries=links.summarize_outcomes(paths_df),
    )
    return paths_df.drop("requested_at", "position", "life")


def delete_exercises(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested exercises along with their objects, metadata and manifest entries."""
    workspace = Workspace(spark, data_dir, out_dir)
    files_df = workspace.metadata_files()
    entries_df = workspace.entries()
    listing_df = workspace.listing()
    requests_df = deduplicate_and_validate(workspace.pending_requests(DELETE))
    targets_df = filter_accepted(requests_df, DELETE).select("exercise_id")
    workspace.save(
        files=files_df.join(targets_df.distinct(), "exercise_id", "left_anti"),
        entries=manifest.remove(entries_df, targets_df, CREATED, PROCESSED),
        listing=folders.remove(listing_df, keys.EXERCISES, targets_df),
        handled=requests_df,
    )
    return folders.compute_delete_impact(targets_df, files_df, entries_df, listing_df)


def delete_staging_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested staging folders and return the remaining unlinked ones."""
    workspace = Workspace(spark, data_dir, out_dir)
    requests_df = deduplicate_and_validate(workspace.pending_requests(DELETE_STAGING))
    targets_df = filter_accepted(requests_df, DELETE_STAGING).select("target_id")
    workspace.save(
        entries=manifest.remove(workspace.entries(), targets_df, STAGING),
        listing=folders.remove(workspace.listing(), keys.STAGING, targets_df),
        handled=requests_df,
    )
    return folders.summarize_staging_folders(workspace.entries(), workspace.listing())


def replay_catalog_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply requests of all kinds in chronological order and report whether each was applied."""
    workspace = Workspace(spark, data_dir, out_dir)
    requests_df, updated_catalog = replay_requests(
        workspace.pending_requests(), workspace.catalog()
    )
    return workspace.save(*updated_catalog, handled=requests_df)[HANDLED_REQUESTS]


def sync_catalog_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    prefer_input: bool = False,
) -> DataFrame:
    """Incrementally sync a saved catalog with subsequent changes to the input.

    Returns each object, metadata file and manifest ID that was added, changed or removed. Edits,
    moves and deletes made by jobs are preserved. If a job and the input both changed the same file
    or entry, the job's version is kept and a conflict is reported, unless ``prefer_input`` is set.
    """
    return Workspace(spark, data_dir, out_dir).take_in(prefer_input)


def export_catalog_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all requests and export the catalog as the platform's metadata and manifest files.

    Files are written to the directory returned by ``current_catalog_export``. Returns each metadata
    file as read back from the export, whether requests created or edited it, and its entry counts
    in the exported manifest.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    replay_catalog_requests(spark, data_dir, workspace.store.path)
    export_dir = catalog_files.export(workspace)
    log.info("the catalog files are in %s", export_dir)

    applied_df = workspace.store.read(HANDLED_REQUESTS).filter(F.isnull("error"))
    change_type = (
        F.when(F.bool_or(is_kind(CREATE)), "created")
        .otherwise("edited")
        .alias("change")
    )
    changes_df = applied_df.filter(is_kind(CREATE, UPDATE, UPLOAD, LINK))
    changes_df = changes_df.groupBy(F.col("subject").alias("exercise_id")).agg(
        change_type
    )
    folder_lookup_df = workspace.metadata_files().select(
        "exercise_id", catalog_files.folder_name().alias("folder")
    )
    exported_df = metadata.summarize_files(landed.exercise_metadata(spark, export_dir))
    counts_df = manifest.count_entries(landed.manifest_entries(spark, export_dir))
    object_key = keys.path(
        keys.EXERCISES, F.col("exercise_id"), landed.METADATA_FILE
    ).alias("object_key")
    return (
        exported_df.withColumnRenamed("exercise_id", "folder")
        .join(folder_lookup_df, "folder")
        .join(changes_df, "exercise_id", "left")
        .join(counts_df, "exercise_id", "left")
        .select(
            "exercise_id",
            object_key,
            "change",
            *exported_df.columns[1:],
            *counts_df.columns[1:]
        )
        .fillna({"change": "kept"} | dict.fromkeys(counts_df.columns[1:], 0))
    )


def current_catalog_export(spark: SparkSession, out_dir: str) -> str | None:
    """Return the directory of the latest catalog export. Older exports are considered unused."""
    return catalog_files.get_current_export_folder(Store(spark, out_dir))


def mark_exercises_processed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    processed_at: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Mark all ready exercises as processed and return the saved created and processed lists."""
    workspace = Workspace(spark, data_dir, out_dir)
    ready_df = manifest.get_ready_exercises(
        workspace.entries(), workspace.exercises(metadata.LIST_SCHEMAS)
    ).drop(*metadata.LIST_SCHEMAS)
    workspace.save(
        entries=manifest.mark_processed(
            workspace.entries(), materialize(ready_df), processed_at
        )
    )
    entries_df = manifest.with_positions(
        manifest.filter_by_lists(workspace.entries(), CREATED, PROCESSED)
    )
    return entries_df.selectExpr(
        "list_name", "list_position", "entry_id AS exercise_id", "entry_data.*"
    )
