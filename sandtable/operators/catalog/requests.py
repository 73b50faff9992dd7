"""Validate catalog requests before they are applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions.columns import fill_null
from sandtable.functions.text import null_if_empty
from sandtable.functions.times import floor_to_minute, utc_date
from sandtable.operators.ordered import RunningLast, add_running_aggregates

CREATE = "create"
UPDATE = "update"
UPLOAD = "upload"
LINK = "link"
DELETE = "delete"
DELETE_STAGING = "delete_staging"

REQUEST_ORDER = ["requested_at", "request_id"]

# Allowed form values.
ORIGINS = ("CA-SUL", "CA-LESTE")
SIMULATION_TYPES = ("viva", "virtual", "construtiva")
SHORT_DESCRIPTION_LENGTH = 6

# User-facing error messages for rejected requests.
INVALID_ORIGIN = "Invalid origin. Use CA-SUL or CA-LESTE"
INVALID_SIMULATION_TYPE = "Invalid simulation type. Use viva, virtual, or construtiva"
INVALID_DESCRIPTION = "Invalid short description. Use only letters and numbers"
NO_FILE = "No file uploaded"
NO_TARGET = "Exercise ID is required"
NO_PATHS = "inputPaths must be a non-empty array"
NO_FOLDER = "Folder name is required"
NOT_FOUND = "Exercise not found"
UNKNOWN_KIND = "Unknown request kind"


def is_kind(*kinds: str) -> Column:
    """Return a predicate matching requests of the given kinds."""
    return F.col("request_kind").isin(*kinds)


def filter_accepted(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the validated requests of the given kinds that have no error."""
    return requests.filter(is_kind(*kinds) & F.isnull("error"))


def deduplicate_and_validate(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` and apply ``validate_forms``."""
    return validate_forms(requests.dropDuplicates(["request_id"]))


def validate_forms(requests: DataFrame) -> DataFrame:
    """Run stateless validation on each request. Also supports streaming DataFrames.

    Adds ``error``; ``exercise_id``, derived from the form for creates and from the target
    for other requests; and ``position``, the sort key for the order in which requests apply.
    """
    short_description = F.substring(
        fill_null("description", ""), 1, SHORT_DESCRIPTION_LENGTH
    )
    has_form = is_kind(CREATE, UPDATE)
    missing_target = F.isnull("target_id")
    error = (
        F.when(has_form & ~F.col("origin").isin("", *ORIGINS), INVALID_ORIGIN)
        .when(
            has_form & ~F.col("simulation_type").isin("", *SIMULATION_TYPES),
            INVALID_SIMULATION_TYPE,
        )
        .when(
            is_kind(CREATE) & short_description.rlike("[^A-Za-z0-9]"),
            INVALID_DESCRIPTION,
        )
        .when(is_kind(UPLOAD) & null_if_empty("upload.file_name").isNull(), NO_FILE)
        .when(is_kind(LINK, DELETE) & missing_target, NO_TARGET)
        .when(
            is_kind(LINK) & (fill_null(F.array_size("input_paths"), 0) == 0), NO_PATHS
        )
        .when(is_kind(DELETE_STAGING) & missing_target, NO_FOLDER)
        .when(
            ~is_kind(CREATE, UPDATE, UPLOAD, LINK, DELETE, DELETE_STAGING), UNKNOWN_KIND
        )
    )
    new_id = F.concat_ws(
        "-",
        fill_null("origin", "undefined"),
        fill_null("simulation_type", "undefined"),
        short_description,
        utc_date("requested_at"),
    )
    exercise_id = F.when(is_kind(CREATE), new_id).when(
        ~is_kind(DELETE_STAGING), F.col("target_id")
    )
    validated = requests.withColumns(
        {"error": error, "position": F.struct(*REQUEST_ORDER)}
    )
    return validated.withColumn("exercise_id", F.when(F.isnull("error"), exercise_id))


def _join_stored_exercises(requests: DataFrame, exercises: DataFrame) -> DataFrame:
    stored = exercises.select("exercise_id", F.lit(True).alias("is_stored"))
    return requests.join(stored, "exercise_id", "left")


def _error_unless_exists(exists: Column) -> Column:
    is_missing = is_kind(UPDATE, UPLOAD, LINK) & ~fill_null(exists, False)
    return F.coalesce("error", F.when(is_missing, NOT_FOUND))


def check_exercise_exists(requests: DataFrame, exercises: DataFrame) -> DataFrame:
    """Reject validated updates, uploads and links whose exercise is not in ``exercises``."""
    new_columns = {
        "error": _error_unless_exists(F.col("is_stored")),
        "life": F.lit(None).cast("bigint"),
    }
    return (
        _join_stored_exercises(requests, exercises)
        .withColumns(new_columns)
        .drop("is_stored")
    )


def check_exercise_exists_in_order(
    requests: DataFrame, exercises: DataFrame
) -> DataFrame:
    """Like ``check_exercise_exists``, but account for earlier creates and deletes in ``requests``.

    ``life`` identifies the exercise's generation: the request id of its latest create or delete
    so far. It is null while requests still apply to the stored exercise.
    """
    lifecycle_event = F.when(
        is_kind(CREATE, DELETE), F.struct("request_id", "request_kind")
    )
    timeline = add_running_aggregates(
        requests,
        ["exercise_id"],
        floor_to_minute("requested_at"),
        ["position"],
        turn=RunningLast(lifecycle_event),
    )
    exists = F.coalesce(F.col("turn.request_kind") == CREATE, "is_stored")
    return (
        _join_stored_exercises(timeline, exercises)
        .unionByName(requests.filter(F.isnull("exercise_id")), allowMissingColumns=True)
        .withColumns(
            {"error": _error_unless_exists(exists), "life": F.col("turn.request_id")}
        )
        .drop("turn", "is_stored")
    )


def select_outcomes(requests: DataFrame) -> DataFrame:
    """Select the columns recorded for processed requests, including target, outcome and error."""
    return requests.select(
        "request_id",
        "requested_at",
        "request_kind",
        F.coalesce("exercise_id", "target_id").alias("subject"),
        F.when(F.isnull("error"), "applied").otherwise("rejected").alias("outcome"),
        "error",
    )
