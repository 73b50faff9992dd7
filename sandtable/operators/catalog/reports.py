"""Read-only catalog reports: the exercise listing and the consistency audit."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.columns import fill_null
from sandtable.functions.text import null_if_empty
from sandtable.operators import recordings
from sandtable.operators.catalog import manifest, metadata
from sandtable.operators.catalog.manifest import CREATED, PROCESSED
from sandtable.operators.hints import join_skewed
from sandtable.operators.ordered import add_global_row_number
from sandtable.sources.scratch import materialize

# Status labels and default values displayed in the exercise listing.
STATUS_PROCESSED = "processado"
STATUS_ERROR = "erro"
STATUS_CREATED = "criado"
NO_NAME = "Sem nome"
NO_DESCRIPTION = "Sem descrição"
NAME_PREFIX = "Exercício "
METADATA_MISSING = "Metadados não disponíveis"
METADATA_UNREADABLE = "Erro ao carregar metadados"
UNKNOWN_ORIGIN = "Desconhecida"


def _get_exercise_objects(listing: DataFrame) -> DataFrame:
    """Return the objects under exercise folders with their ``section`` subfolder, e.g. documents."""
    objects = recordings.filter_bronze(listing).filter(
        F.col("object_key").startswith(f"{keys.EXERCISES}/")
    )
    return objects.select(
        "object_key",
        keys.segment("object_key", 1).alias("exercise_id"),
        keys.folder_segment("object_key", 2).alias("section"),
    )


def _count_objects(listing: DataFrame) -> DataFrame:
    simulation_id = F.when(
        F.col("section") == "simulations", null_if_empty(keys.segment("object_key", 3))
    )
    return (
        _get_exercise_objects(listing)
        .groupBy("exercise_id")
        .agg(
            F.count_if(F.col("section") == "documents").alias("document_count"),
            F.count_distinct(simulation_id).alias("simulation_count"),
        )
    )


def exercise_listing(
    entries: DataFrame, files: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return each exercise entry with its status, metadata (or defaults) and counts, ranked newest first."""
    display_columns = ("name", "description", "origin", "created_at")
    exercise_details = (
        manifest.count_entries(entries)
        .join(metadata.parse(files, display_columns), "exercise_id", "left")
        .join(_count_objects(listing), "exercise_id", "left")
    )
    exercise_entries = manifest.filter_by_lists(entries, CREATED, PROCESSED)
    is_readable = F.col("readable")
    status = F.when(F.col("processed_entries") > 0, STATUS_PROCESSED).when(
        ~is_readable, STATUS_ERROR
    )
    values_and_defaults = {
        "name": (
            fill_null(null_if_empty("name"), NO_NAME),
            F.concat(F.lit(NAME_PREFIX), "exercise_id"),
        ),
        "description": (
            fill_null(null_if_empty("description"), NO_DESCRIPTION),
            F.when(is_readable.isNull(), METADATA_MISSING).otherwise(
                METADATA_UNREADABLE
            ),
        ),
        "origin": (
            F.col("origin"),
            fill_null(null_if_empty("entry_data.origin"), UNKNOWN_ORIGIN),
        ),
        "created_at": (F.col("created_at"), F.col("entry_data.created_at")),
        "document_count": (fill_null("document_count", 0), 0),
        "simulation_count": (fill_null("simulation_count", 0), 0),
    }
    report = join_skewed(
        exercise_entries, exercise_details, F.col("entry_id") == F.col("exercise_id")
    ).select(
        "entry_no",
        "exercise_id",
        status.otherwise(STATUS_CREATED).alias("status"),
        *[
            F.when(is_readable, value).otherwise(default).alias(name)
            for name, (value, default) in values_and_defaults.items()
        ],
        "list_name",
    )
    newest_first = [F.desc_nulls_last("created_at"), "list_name", "entry_no"]
    ranked, total = add_global_row_number(report, newest_first, "list_rank")
    return ranked.drop("list_name").withColumn("total", F.lit(total).cast("bigint"))


def audit_catalog(
    entries: DataFrame, files: DataFrame, listing: DataFrame
) -> DataFrame:
    """Report inconsistencies between the manifest, metadata and stored objects."""
    parsed = materialize(metadata.parse(files, metadata.LIST_SCHEMAS))
    exercises = parsed.filter("readable")
    objects = recordings.filter_bronze(listing)

    id_checks = F.array(
        F.when(F.isnull("readable"), "missing_metadata"),
        F.when(~F.col("readable"), "unreadable_metadata"),
        F.when(F.isnull("created_entries"), "unlisted_exercise"),
    )
    id_findings = parsed.join(
        manifest.count_entries(entries), "exercise_id", "full"
    ).select(
        "exercise_id",
        F.explode(F.array_compact(id_checks)).alias("finding"),
        F.col("exercise_id").alias("item"),
    )

    referenced_documents = exercises.select(
        "exercise_id", F.explode(F.array_distinct("documents.path")).alias("item")
    ).filter(F.col("item") != "")
    stored_documents = (
        _get_exercise_objects(listing)
        .filter(F.col("section") == "documents")
        .join(exercises, "exercise_id", "left_semi")
        .withColumnRenamed("object_key", "item")
    )
    simulations = metadata.get_simulation_paths(exercises).withColumnRenamed(
        "simulation_path", "item"
    )
    stored_keys = objects.select(F.col("object_key").alias("item"))
    stored_folders = stored_keys.select(
        F.explode(keys.ancestors("item")).alias("item")
    ).distinct()
    path_checks = {
        "missing_document": referenced_documents.join(stored_keys, "item", "left_anti"),
        "orphan_document": stored_documents.join(
            referenced_documents, ["exercise_id", "item"], "left_anti"
        ),
        "empty_simulation": simulations.join(stored_folders, "item", "left_anti"),
    }
    path_findings = [
        df.select("exercise_id", F.lit(finding), "item")
        for finding, df in path_checks.items()
    ]
    return reduce(DataFrame.union, path_findings, id_findings)
