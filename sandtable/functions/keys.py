"""Expressions for building and parsing object keys in the data lake.

Recordings are staged in ``staging/FOLDER/SESSION/``. Once linked to an exercise, they are
stored in ``exercises/ID/simulations/FOLDER/SESSION/``, alongside ``exercises/ID/documents/``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions.columns import ColumnOrName, to_column
from sandtable.functions.times import format_utc

BRONZE = "bronze"
EXERCISES = "exercises"
STAGING = "staging"
# Key prefix for raw data stored by the recorder. Real object keys never start with a slash.
RECORDED = "/recorded"
SESSION_METADATA = "session-metadata.json"
MAX_FILE_BYTES = 100 * 1024 * 1024

# File extension for each file type, matched case-insensitively.
FILE_EXTENSIONS = {"DIS": ".bin", "PROTO": ".pb", "PDF": ".pdf"}


def path(*segments: Column | str) -> Column:
    """Join segments with slashes. Strings are literals; any null segment makes the result null."""
    parts = [part for segment in segments for part in (F.lit("/"), F.lit(segment))]
    return F.concat(*parts[1:])


def segment(key: ColumnOrName, index: int) -> Column:
    """Return the path segment at the 0-based ``index``, or null if it is out of range."""
    return F.get(F.split(key, "/"), index)


def folder_segment(key: ColumnOrName, index: int) -> Column:
    """Return the segment at ``index`` if another segment follows it, otherwise null."""
    return F.when(segment(key, index + 1).isNotNull(), segment(key, index))


def owner_folder(key: ColumnOrName, prefix: str) -> Column:
    """Return the exercise or staging folder of a key under ``prefix``, otherwise null."""
    return F.when(to_column(key).startswith(f"{prefix}/"), folder_segment(key, 1))


def exercise_of(key: ColumnOrName) -> Column:
    """Return the exercise ID (second segment) of a key under ``exercises``, otherwise null."""
    return F.when(to_column(key).startswith(f"{EXERCISES}/"), segment(key, 1))


def file_name(key: ColumnOrName) -> Column:
    """Return the last path segment."""
    return F.substring_index(key, "/", -1)


def parent(key: ColumnOrName) -> Column:
    """Return the parent path, or an empty string if the key has no slash."""
    return F.left(key, F.length(key) - F.length(file_name(key)) - 1)


def ancestors(key: ColumnOrName) -> Column:
    """Return all ancestor paths. Explode the result to turn a prefix match into an equi-join."""
    segments = F.split(key, "/")
    folders = F.slice(segments, 1, F.size(segments) - 1)
    return F.transform(
        folders,
        lambda _, depth: F.call_function(
            "substring_index", to_column(key), F.lit("/"), depth + 1
        ),
    )


def has_kind(key: ColumnOrName, file_type: str) -> Column:
    """Check whether the key has the extension listed for ``file_type`` in ``FILE_EXTENSIONS``."""
    extension = FILE_EXTENSIONS[file_type]
    return F.lower(F.substring(key, -len(extension), len(extension))) == extension


def file_kind(key: ColumnOrName) -> Column:
    """Classify a key by its extension as ``DIS``, ``PROTO``, ``PDF`` or ``OTHER``."""
    return F.coalesce(
        *[F.when(has_kind(key, file_type), file_type) for file_type in FILE_EXTENSIONS],
        F.lit("OTHER"),
    )


def file_order(key: ColumnOrName) -> Column:
    """Build a string sort key that puts a session's files in recording order.

    Files sort numerically by their ``_N.ext`` suffix, so 10 follows 9, then by name. Files
    without a sequence number sort last.
    """
    name = file_name(key)
    digits = F.regexp_extract(name, r"_0*(\d+)\.[^.]*\z", 1)
    sequence_key = F.concat(F.lpad(F.length(digits).cast("string"), 4, "0"), digits)
    return F.concat(F.when(digits == "", "~").otherwise(sequence_key), name)


def session_path(address: ColumnOrName, start_time: ColumnOrName) -> Column:
    """Build ``staging/ADDRESS_yyyy-MM-dd/HH-mm.ss`` for a session opened from ``address``."""
    normalized_address = F.array_join(F.split(address, "::ffff:", 2), "")
    time_suffix = format_utc(start_time, "'_'yyyy-MM-dd/HH-mm.ss")
    return path(
        STAGING, F.concat(F.translate(normalized_address, ":", "_"), time_suffix)
    )


def session_start(folder: ColumnOrName) -> Column:
    """Parse the start time from a session folder path, or return null if it has none."""
    text = F.regexp_extract(folder, r"_(\d{4}-\d\d-\d\d/\d\d-\d\d\.\d\d)\z", 1)
    time_of_day = F.translate(F.substring(text, 12, 8), "-.", "::")
    iso = F.concat(F.substring(text, 1, 10), F.lit("T"), time_of_day, F.lit("Z"))
    return iso.try_cast("timestamp")
