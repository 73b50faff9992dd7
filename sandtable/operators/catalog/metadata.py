"""Convert exercise metadata between JSON files and typed rows, referred to as *exercises*."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import strict_json
from sandtable.functions.json_patch import apply_patches
from sandtable.operators.hints import with_pushdown_barrier

# Column name to JSON key mappings, for the form fields and for all string fields.
FORM_FIELDS = {
    "name": "name",
    "description": "description",
    "simulation_type": "simulationType",
    "origin": "origin",
    "start_date": "startDate",
    "end_date": "endDate",
    "trained_force": "trainedForce",
    "wiki_url": "wikiUrl",
}
TEXT_FIELDS = {**FORM_FIELDS, "created_at": "createdAt", "updated_at": "updatedAt"}
LIST_SCHEMAS = {
    "documents": "array<struct<id:string, name:string, description:string, path:string,"
    " size:bigint, mimetype:string, uploadedAt:string>>",
    "simulations": "array<struct<id:string, name:string, path:string, originalPath:string,"
    " movedAt:string>>",
}
COLUMNS = (*TEXT_FIELDS, *LIST_SCHEMAS)


def parse(files: DataFrame, columns: Collection[str] = COLUMNS) -> DataFrame:
    """Parse each metadata file into a typed row. Malformed files get null fields and a false ``readable``.

    Spark cannot apply column pruning to a strict parse, so pass only the ``columns`` needed.
    Edits record their timestamp in ``changed_at`` and their changes in ``patches``, which ``put`` applies.
    """
    schema_fields, select_exprs = ["id:string"], []
    for name in columns:
        if name in LIST_SCHEMAS:
            schema_fields.append(f"{name}:{LIST_SCHEMAS[name]}")
            select_exprs.append(
                f"if(json IS NULL, NULL, coalesce(json.{name}, array())) AS {name}"
            )
        else:
            schema_fields.append(f"{TEXT_FIELDS[name]}:string")
            select_exprs.append(f"json.{TEXT_FIELDS[name]} AS {name}")
    parsed = with_pushdown_barrier(
        files, "json", strict_json.parse_object("body", ", ".join(schema_fields))
    )
    return parsed.selectExpr(
        "exercise_id",
        "json IS NOT NULL AS readable",
        *select_exprs,
        "timestamp(NULL) AS changed_at",
        "CAST(array() AS array<string>) AS patches",
        "false AS is_new",
    )


def parse_valid_exercises(
    files: DataFrame, columns: Collection[str] = COLUMNS
) -> DataFrame:
    """Return the exercises whose metadata is a single valid JSON object."""
    return parse(files, columns).filter("readable").drop("readable")


def summarize_files(files: DataFrame) -> DataFrame:
    """Return the string fields, array sizes and total document bytes of each metadata file."""
    document_bytes = (
        "aggregate(documents, 0L, (total, listed) -> total + nvl(listed.size, 0))"
    )
    return parse(files).select(
        "exercise_id",
        "readable",
        *TEXT_FIELDS,
        *[F.array_size(name).alias(name) for name in LIST_SCHEMAS],
        F.expr(document_bytes).alias("document_bytes"),
    )


def to_metadata_struct() -> Column:
    """Build an exercise struct whose field names match the metadata file's JSON keys."""
    text_columns = [
        F.col(name).alias(json_key) for name, json_key in TEXT_FIELDS.items()
    ]
    return F.struct(F.col("exercise_id").alias("id"), *text_columns, *LIST_SCHEMAS)


def put(files: DataFrame, exercises: DataFrame) -> DataFrame:
    """Upsert edited exercises into the metadata files. Unedited fields keep their original JSON
    text, including fields that are unknown or have the wrong type."""
    changed = exercises.filter(F.isnotnull("changed_at"))
    changed = changed.select("exercise_id", "changed_at", "patches", "is_new")
    base_json = F.when(F.col("is_new"), "{}").when(~F.col("is_new"), F.col("body"))
    return files.join(changed, "exercise_id", "full").select(
        "exercise_id",
        F.coalesce(
            apply_patches(F.make_valid_utf8(base_json), "patches"), "body"
        ).alias("body"),
        F.coalesce("changed_at", "modified_at").alias("modified_at"),
    )


def get_simulation_paths(exercises: DataFrame) -> DataFrame:
    """Return each exercise's distinct simulation paths, without trailing slashes."""
    trimmed_paths = F.expr(
        "transform(simulations.path, path -> trim(TRAILING '/' FROM path))"
    )
    return exercises.select(
        "exercise_id",
        F.explode(F.array_distinct(trimmed_paths)).alias("simulation_path"),
    ).filter(F.col("simulation_path") != "")
