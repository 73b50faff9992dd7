"""Apply a mixed log of catalog requests in bulk, with the same result as sequential processing.

Creates and deletes split an exercise's history into *generations*, identified by ``life``. Whether
a request is accepted depends on its generation. Only edits from the latest generation reach the
final metadata, and only objects that arrived after the last delete remain in the store.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.operators.catalog import (
    edits,
    folders,
    links,
    manifest,
    metadata,
    requests,
)
from sandtable.operators.catalog.requests import (
    CREATE,
    DELETE,
    DELETE_STAGING,
    REQUEST_ORDER,
    UPDATE,
    UPLOAD,
    filter_accepted,
    is_kind,
)
from sandtable.operators.hints import join_skewed
from sandtable.sources.scratch import materialize

HOLDING_PREFIX = "unassigned-"


class Catalog(NamedTuple):
    """The state modified by requests: metadata files, manifest entries and the object listing."""

    files: DataFrame
    entries: DataFrame
    listing: DataFrame


def replay_requests(
    request_log: DataFrame, catalog: Catalog
) -> tuple[DataFrame, Catalog]:
    """Apply the log and return each request with its ``error``, if any, and the updated catalog."""
    stored, validated = validate_request_log(request_log, catalog.files)
    link_outcomes = materialize(links.resolve_links(validated, stored, catalog.listing))
    return apply(validated, stored, link_outcomes, catalog)


def validate_request_log(
    request_log: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored exercises, and the requests validated against them and earlier requests."""
    stored = materialize(metadata.parse_valid_exercises(files))
    return stored, materialize(
        requests.check_exercise_exists_in_order(
            requests.deduplicate_and_validate(request_log), stored
        )
    )


def apply(
    validated: DataFrame, stored: DataFrame, link_outcomes: DataFrame, catalog: Catalog
) -> tuple[DataFrame, Catalog]:
    """Apply validated requests to the catalog, given the resolved per-path ``link_outcomes``."""
    moves = links.moves(link_outcomes)

    latest_generations = materialize(
        filter_accepted(validated, CREATE, DELETE)
        .groupBy("exercise_id")
        .agg(
            F.max_by("request_id", "position").alias("last_life"),
            F.max(F.when(is_kind(DELETE), F.col("position"))).alias("last_delete"),
        )
    )

    def filter_latest_generation(df: DataFrame) -> DataFrame:
        return join_skewed(df, latest_generations, "exercise_id", "left").filter(
            "life <=> last_life"
        )

    def filter_after_last_delete(df: DataFrame, position_col: str) -> DataFrame:
        is_retained = F.isnull("last_delete") | (
            F.col(position_col) > F.col("last_delete")
        )
        return join_skewed(df, latest_generations, "exercise_id", "left").filter(
            is_retained
        )

    created = materialize(
        edits.build_new_exercises(
            filter_latest_generation(filter_accepted(validated, CREATE))
        )
    )
    files = catalog.files.join(latest_generations, "exercise_id", "left_anti")
    exercises = stored.join(latest_generations, "exercise_id", "left_anti").union(
        created.select(stored.columns)
    )
    exercises = edits.apply_updates(
        exercises, filter_latest_generation(filter_accepted(validated, UPDATE))
    )
    exercises = edits.add_documents(
        exercises, filter_latest_generation(filter_accepted(validated, UPLOAD))
    )
    exercises = links.add_simulations(exercises, filter_latest_generation(moves))

    deleted_ids = filter_accepted(validated, DELETE).select("exercise_id")
    unstaged_ids = filter_accepted(validated, DELETE_STAGING).select("target_id")
    unstaged_ids = unstaged_ids.union(moves.select(keys.file_name("folder")))
    entries = edits.upsert_created_entries(
        manifest.remove(
            catalog.entries, deleted_ids, manifest.CREATED, manifest.PROCESSED
        ),
        created,
    )
    entries = manifest.remove(entries, unstaged_ids, manifest.STAGING)

    retained_moves = filter_after_last_delete(
        moves.filter("objects_moved > 0"), "position.request"
    )
    moved_objects = folders.get_moved_objects(catalog.listing, retained_moves)
    uploaded_objects = edits.build_upload_listing(
        filter_after_last_delete(filter_accepted(validated, UPLOAD), "position")
    )
    listing = folders.remove(catalog.listing, keys.EXERCISES, deleted_ids)
    listing = folders.remove(listing, keys.STAGING, unstaged_ids)
    listing = folders.put(listing, moved_objects.unionByName(uploaded_objects))

    updated_catalog = Catalog(metadata.put(files, exercises), entries, listing)
    return links.reject_noop_requests(validated, link_outcomes), updated_catalog


def adopt(folder_names: DataFrame, catalog: Catalog) -> Catalog:
    """Create a placeholder exercise for each given folder still in staging, and link the folder to it."""
    staged_folders = (
        folders.sizes(catalog.listing, keys.STAGING)
        .join(folder_names.toDF("owner"), "owner", "left_semi")
        .select(
            F.concat(F.lit(HOLDING_PREFIX), "owner").alias("exercise_id"),
            keys.path(keys.STAGING, F.col("owner")).alias("folder"),
            F.col("modified_at").alias("requested_at"),
            F.xxhash64("owner").alias("request_id"),
            *[F.lit(None).cast("string").alias(name) for name in metadata.FORM_FIELDS],
        )
        .withColumns(
            {"position": F.struct(*REQUEST_ORDER), "target_path": links.target_path()}
        )
    )
    moves = materialize(staged_folders)
    placeholders = edits.build_new_exercises(moves)
    return Catalog(
        metadata.put(catalog.files, links.add_simulations(placeholders, moves)),
        links.remove_staging_entries(
            edits.upsert_created_entries(catalog.entries, placeholders), moves
        ),
        links.move_objects(catalog.listing, moves),
    )
