"""Link staged recordings to exercises."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.times import format_iso
from sandtable.operators.catalog import edits, folders, manifest
from sandtable.operators.catalog.requests import (
    DELETE_STAGING,
    LINK,
    NOT_FOUND,
    filter_accepted,
    is_kind,
)
from sandtable.operators.hints import join_skewed

# Per-path outcomes (in addition to NOT_FOUND), and the error for a request that moved nothing.
MOVED = "moved"
ALREADY_LINKED = "Folder already linked to exercise"
FOLDER_NOT_FOUND = "Simulation data folder not found or empty"
NOTHING_MOVED = "No folders were moved"


def _folder(path: Column) -> Column:
    return F.when(path.startswith(keys.STAGING), path).otherwise(
        keys.path(keys.STAGING, path)
    )


def get_requested_folders(requests: DataFrame) -> DataFrame:
    """Return each staging ``folder`` targeted by a link or delete request, with ``requested_at``."""
    folders_to_delete = F.array(keys.path(keys.STAGING, F.col("target_id")))
    requested_folders = F.when(is_kind(LINK), F.transform("input_paths", _folder))
    requested_folders = requested_folders.when(
        is_kind(DELETE_STAGING), folders_to_delete
    )
    return requests.select("requested_at", F.explode(requested_folders).alias("folder"))


def _explode_requested_paths(requests: DataFrame) -> DataFrame:
    folder = _folder(F.col("path"))
    return (
        requests.filter(is_kind(LINK))
        .select("*", F.posexplode("input_paths").alias("place", "path"))
        .select(
            "request_id",
            "requested_at",
            (F.col("place") + 1).alias("path_no"),
            F.struct(F.col("position").alias("request"), "place").alias("position"),
            F.col("target_id").alias("exercise_id"),
            F.isnull("error").alias("has_exercise"),
            "life",
            folder.alias("folder"),
        )
    )


def _get_staged_folders(requests: DataFrame, listing: DataFrame) -> DataFrame:
    deletions = (
        filter_accepted(requests, DELETE_STAGING)
        .groupBy(F.col("target_id").alias("owner"))
        .agg(F.min("position").alias("deleted_at"))
    )
    return (
        folders.sizes(listing, keys.STAGING)
        .filter(F.col("owner") != "")
        .join(deletions, "owner", "left")
        .select(
            keys.path(keys.STAGING, F.col("owner")).alias("folder"),
            "objects",
            "deleted_at",
        )
    )


def resolve_links(
    requests: DataFrame, exercises: DataFrame, listing: DataFrame
) -> DataFrame:
    """Resolve each path in the validated link requests, as if processed sequentially.

    A folder moves at most once, so a single aggregation is enough: the first eligible
    claim wins, unless an earlier request deleted the folder.
    """
    claims = build_claims(requests, exercises)
    winning_claims = (
        claims.filter("has_exercise AND NOT was_linked")
        .groupBy("folder")
        .agg(F.min(F.struct("position", "exercise_id", "life")).alias("winner"))
        .join(_get_staged_folders(requests, listing), "folder")
        .filter("deleted_at IS NULL OR winner.position.request < deleted_at")
    )
    return resolve_claims(
        claims, winning_claims.select("folder", "winner.*", "objects")
    )


def build_claims(requests: DataFrame, exercises: DataFrame) -> DataFrame:
    """Return one claim per requested path, with ``was_linked`` set if that link is already stored."""
    stored_links = exercises.select(
        "exercise_id",
        F.explode(F.array_distinct("simulations.originalPath")).alias("folder"),
        F.lit(True).alias("is_stored"),
    )
    return (
        _explode_requested_paths(requests)
        .join(stored_links, ["exercise_id", "folder"], "left")
        .withColumn("was_linked", F.isnotnull("is_stored") & F.isnull("life"))
    )


def resolve_claims(claims: DataFrame, winning_claims: DataFrame) -> DataFrame:
    """Assign an outcome to each claim. ``winning_claims`` holds the ``position`` at which a folder
    moves to an exercise generation (``life``) and the number of listed ``objects`` moved.
    """
    join_key = F.struct("folder", "exercise_id", "life").alias("claim")
    winning_claims = winning_claims.select(
        join_key, F.col("position").alias("won_at"), "objects"
    )
    is_moved = F.expr("won_at <=> position")
    already_moved = F.expr("won_at < position")
    outcome = (
        F.when(~F.col("has_exercise"), NOT_FOUND)
        .when(F.col("was_linked") | already_moved, ALREADY_LINKED)
        .when(is_moved, MOVED)
        .otherwise(FOLDER_NOT_FOUND)
    )
    return join_skewed(
        claims.select("*", join_key), winning_claims, "claim", "left"
    ).select(
        "request_id",
        "path_no",
        "exercise_id",
        "folder",
        outcome.alias("outcome"),
        F.when(is_moved, target_path()).alias("target_path"),
        F.when(is_moved, F.col("objects")).otherwise(0).alias("objects_moved"),
        "requested_at",
        "position",
        "life",
    )


def target_path() -> Column:
    """Return the destination path of a staging ``folder`` linked to ``exercise_id``."""
    return keys.path(
        keys.EXERCISES, F.col("exercise_id"), "simulations", keys.file_name("folder")
    )


def moves(outcomes: DataFrame) -> DataFrame:
    """Filter resolved paths to those with the ``MOVED`` outcome."""
    return outcomes.filter(F.col("outcome") == MOVED)


def add_simulations(exercises: DataFrame, moved_folders: DataFrame) -> DataFrame:
    """Append each moved folder to its exercise's ``simulations`` array."""
    simulation = F.struct(
        keys.file_name("folder").alias("id"),
        keys.file_name("folder").alias("name"),
        F.col("target_path").alias("path"),
        F.col("folder").alias("originalPath"),
        format_iso("requested_at").alias("movedAt"),
    )
    return edits.append_to_list(exercises, moved_folders, "simulations", simulation)


def move_objects(listing: DataFrame, moved_folders: DataFrame) -> DataFrame:
    """Rewrite the object keys of the moved folders in the listing."""
    remaining = folders.remove(
        listing, keys.STAGING, moved_folders.select(keys.file_name("folder"))
    )
    return folders.put(remaining, folders.get_moved_objects(listing, moved_folders))


def remove_staging_entries(entries: DataFrame, moved_folders: DataFrame) -> DataFrame:
    """Remove the moved folders' staging entries from the manifest."""
    return manifest.remove(
        entries, moved_folders.select(keys.file_name("folder")), manifest.STAGING
    )


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count the total, successful and failed paths per request."""
    return outcomes.groupBy("request_id").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("outcome") == MOVED).alias("successful"),
        F.count_if(F.col("outcome") != MOVED).alias("failed"),
    )


def reject_noop_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Set an error on link requests that moved no folders."""
    error = F.coalesce("error", F.when(F.col("successful") == 0, NOTHING_MOVED))
    joined = requests.join(summarize_outcomes(outcomes), "request_id", "left")
    return joined.withColumn("error", error).select(requests.columns)
