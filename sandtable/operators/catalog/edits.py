"""Create and edit exercises in bulk.

Each edit reduces the accepted requests to one row per exercise with an order-aware aggregate,
then joins that row to the exercise. Requests are never applied one at a time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.columns import last_non_null, fill_null
from sandtable.functions.text import null_if_empty
from sandtable.functions.times import format_iso, floor_to_minute
from sandtable.operators.catalog import manifest
from sandtable.operators.catalog.metadata import (
    FORM_FIELDS,
    LIST_SCHEMAS,
    to_metadata_struct,
)
from sandtable.operators.catalog.requests import REQUEST_ORDER
from sandtable.operators.ordered import RunningSum, add_running_aggregates


def build_new_exercises(creates: DataFrame) -> DataFrame:
    """Build one exercise per id from its latest create request, keeping the request id and time."""
    latest_request = F.max_by(
        F.struct("request_id", "requested_at", *FORM_FIELDS), "position"
    )
    return (
        creates.groupBy("exercise_id")
        .agg(latest_request.alias("winner"))
        .select("exercise_id", "winner.*")
        .withColumns(
            {
                "created_at": format_iso("requested_at"),
                "updated_at": F.lit(None).cast("string"),
                **{
                    name: F.array().cast(data_type)
                    for name, data_type in LIST_SCHEMAS.items()
                },
                "changed_at": F.col("requested_at"),
            }
        )
        .withColumns(
            {"patches": F.array(F.to_json(to_metadata_struct())), "is_new": F.lit(True)}
        )
    )


def upsert_created_entries(entries: DataFrame, new_exercises: DataFrame) -> DataFrame:
    """Upsert one entry per new exercise into the manifest's created list."""
    entry_data = manifest.entry_data(
        keys.EXERCISES, "exercise_id", "origin", "created_at"
    )
    additions = new_exercises.withColumns(
        {"entry_id": F.col("exercise_id"), "entry_data": entry_data}
    )
    unchanged = manifest.remove(
        entries, new_exercises.select("exercise_id"), manifest.CREATED
    )
    return unchanged.unionByName(
        manifest.build_new_entries(entries, additions, manifest.CREATED, REQUEST_ORDER)
    )


def diff_created_list(
    before: DataFrame, after: DataFrame, new_exercises: DataFrame
) -> DataFrame:
    """Classify each id in the created list as inserted, replaced or kept."""
    existing_ids = manifest.get_last_entries(before, manifest.CREATED).selectExpr(
        "entry_id", "true AS stored"
    )
    applied_requests = new_exercises.selectExpr(
        "exercise_id AS entry_id", "request_id", "name"
    )
    change_type = F.when(F.isnull("request_id"), "kept").when(
        F.col("stored"), "replaced"
    )
    return (
        manifest.get_last_entries(after, manifest.CREATED)
        .join(existing_ids, "entry_id", "left")
        .join(applied_requests, "entry_id", "left")
        .select(
            F.col("entry_id").alias("exercise_id"),
            change_type.otherwise("inserted").alias("change"),
            "request_id",
            "name",
            "entry_data.origin",
            "entry_data.path",
            "entry_data.created_at",
        )
    )


def _apply_edits(
    exercises: DataFrame,
    requests: DataFrame,
    agg_exprs: list[Column],
    column_updates: dict[str, Column],
    patch_fields: list[Column],
) -> DataFrame:
    """Aggregate each exercise's requests into an ``edit`` struct, apply it and record a patch."""
    edit = F.struct(F.max("requested_at").alias("at"), *agg_exprs)
    edits = requests.groupBy("exercise_id").agg(edit.alias("edit"))
    changed_at = F.greatest("changed_at", "edit.at")
    updated_at = F.when(F.isnotnull("edit"), format_iso(changed_at)).otherwise(
        F.col("updated_at")
    )
    new_patch = F.to_json(
        F.struct(*patch_fields, format_iso(changed_at).alias("updatedAt"))
    )
    patches = F.when(F.isnull("edit"), F.col("patches")).otherwise(
        F.array_append("patches", new_patch)
    )
    return (
        exercises.join(edits, "exercise_id", "left")
        .withColumns(
            {
                **column_updates,
                "changed_at": changed_at,
                "updated_at": updated_at,
                "patches": patches,
            }
        )
        .drop("edit")
    )


def apply_updates(exercises: DataFrame, updates: DataFrame) -> DataFrame:
    """Set each form field to its last non-empty requested value, and add ``updates_applied``."""
    agg_exprs = [
        last_non_null(null_if_empty(name), "position").alias(name)
        for name in FORM_FIELDS
    ]
    column_updates = {name: F.coalesce(f"edit.{name}", name) for name in FORM_FIELDS}
    return _apply_edits(
        exercises,
        updates,
        [*agg_exprs, F.count("*").alias("requests")],
        {**column_updates, "updates_applied": fill_null("edit.requests", 0)},
        [
            F.col(f"edit.{name}").alias(json_key)
            for name, json_key in FORM_FIELDS.items()
        ],
    )


def append_to_list(
    exercises: DataFrame, requests: DataFrame, list_name: str, element: Column
) -> DataFrame:
    """Append one element per request to a metadata list, ordered by ``position``.

    An exercise's new elements are collected into one array because its metadata is a single file.
    """
    sorted_elements = F.sort_array(
        F.collect_list(F.struct("position", element.alias("element")))
    )
    extended_list = F.coalesce(F.concat(list_name, "edit.added.element"), list_name)
    patch_field = F.col("edit.added.element").alias(list_name)
    return _apply_edits(
        exercises,
        requests,
        [sorted_elements.alias("added")],
        {list_name: extended_list},
        [patch_field],
    )


def _document_path() -> Column:
    return keys.path(
        keys.EXERCISES, F.col("exercise_id"), "documents", F.col("upload.file_name")
    )


def _document_struct() -> Column:
    return F.struct(
        F.unix_millis("requested_at").cast("string").alias("id"),
        F.col("upload.file_name").alias("name"),
        fill_null("description", "").alias("description"),
        _document_path().alias("path"),
        F.col("upload.size_bytes").alias("size"),
        F.col("upload.mimetype").alias("mimetype"),
        format_iso("requested_at").alias("uploadedAt"),
    )


def add_documents(exercises: DataFrame, uploads: DataFrame) -> DataFrame:
    """Append each upload to its exercise's document list."""
    return append_to_list(exercises, uploads, "documents", _document_struct())


def explode_document_lists(exercises: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the lists ``add_documents`` would build, one row per document with its request id."""
    existing_docs = exercises.select(
        "exercise_id", F.posexplode("documents").alias("before", "document")
    )
    new_docs = (
        add_running_aggregates(
            uploads,
            ["exercise_id"],
            floor_to_minute("requested_at"),
            ["position"],
            turn=RunningSum(F.lit(1)),
        )
        .join(
            exercises.select("exercise_id", F.size("documents").alias("stored")),
            "exercise_id",
        )
        .select(
            "exercise_id",
            F.expr("stored + turn - 1").alias("before"),
            _document_struct().alias("document"),
            "request_id",
        )
    )
    return existing_docs.unionByName(new_docs, allowMissingColumns=True).selectExpr(
        "exercise_id",
        "CAST(before + 1 AS int) AS document_no",
        "document.id AS document_id",
        "document.name",
        "document.description",
        "document.path",
        "document.size AS size_bytes",
        "document.mimetype",
        "document.uploadedAt AS uploaded_at",
        "request_id",
    )


def build_upload_listing(uploads: DataFrame) -> DataFrame:
    """Build listing rows for uploads. Requests carry no file content, so ``source_key`` is null."""
    return uploads.groupBy(_document_path().alias("object_key")).agg(
        F.lit(keys.BRONZE).alias("bucket_name"),
        fill_null(F.max_by("upload.size_bytes", "position"), 0).alias("size_bytes"),
        F.max("requested_at").alias("modified_at"),
        F.lit(None).cast("string").alias("source_key"),
    )
