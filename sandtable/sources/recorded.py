"""Storage for the output of a workspace's recorder.

Segments and session metadata are immutable objects, appended as plain Parquet with one folder per
micro-batch. An update is written as a new object under a new key, and the session change log
determines which objects are current.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.operators.collectors import staging
from sandtable.operators.packing import PART_SCHEMA
from sandtable.operators.wire.blobs import PIECE_TYPE
from sandtable.session import empty_table
from sandtable.sources.batch_log import NO_FILE_AGE_LIMIT, BatchLog
from sandtable.sources.filesystem import escape_glob
from sandtable.sources.store import BLOB_PARQUET, VERSIONS_DIR, Store, Version

# The recorder's manifest entry IDs start here, so they sort after any entries from the platform.
FIRST_ENTRY_ID = 10**15
# Key in ``Version.marks`` for the number of recorder batches in the saved listing and manifest.
INCLUDED_BATCHES_KEY = "recorded_batches"

_RESETS_KEY = "resets"
_AREA_TEMPLATE = "recording-{}"
_OBJECTS_TABLE = "objects"
_OBJECT_SCHEMA = f"""
    source_key string, object_key string, file_bytes bigint, {PART_SCHEMA}, batch bigint"""


def is_recorded() -> Column:
    """Return whether a listed object's content comes from the recorder rather than the input."""
    return F.col("source_key").startswith(f"{keys.RECORDED}/").eqNullSafe(True)


def part_as_piece() -> Column:
    """Return a part's position in its file as a ``piece``. Parts split on message boundaries."""
    return (
        F.expr("struct(start_offset, size_bytes, 0, 0)").cast(PIECE_TYPE).alias("piece")
    )


def reset(version: Version) -> None:
    """Logically delete all recorded data. The stream keeps its source offsets."""
    version.marks |= {
        _RESETS_KEY: version.marks.get(_RESETS_KEY, 0) + 1,
        INCLUDED_BATCHES_KEY: 0,
    }


class RecordingSnapshot:
    """Snapshot of the data that a store's recorder has committed since the last reset."""

    def __init__(self, store: Store):
        self._outer = store
        self.name = _AREA_TEMPLATE.format(store.latest().marks.get(_RESETS_KEY, 0))
        self.store = store.inner(self.name)
        self.batches = self.store.latest().marks.get(self.name, -1) + 1
        self.change_log = BatchLog(self.store, "sessions", staging.CHANGE_SCHEMA)
        self.object_log = BatchLog(
            self.store, _OBJECTS_TABLE, _OBJECT_SCHEMA, BLOB_PARQUET
        )

    def changes(self, since_batch: int = 0) -> DataFrame:
        """Read the session change log from ``since_batch`` onward; see ``staging``."""
        return self.change_log.read(range(since_batch, self.batches))

    def sessions(self) -> DataFrame:
        """Return the current sessions."""
        return staging.get_current_sessions(self.changes())

    def parts(self, kind: str | None = None) -> DataFrame:
        """Return recorded objects' packed parts by ``source_key``, optionally filtered by kind."""
        if not self.batches:
            return empty_table(self.store.spark, f"source_key string, {PART_SCHEMA}")
        parts_df = self.object_log.read(range(self.batches))
        if kind:
            parts_df = parts_df.filter(keys.has_kind("object_key", kind))
        return parts_df.drop("object_key", "file_bytes", "batch")

    def revisions(self) -> DataFrame:
        """Stream the parts across resets. The highest ``revision`` per key is the current one."""
        pattern = f"{escape_glob(self._outer.path)}/{_AREA_TEMPLATE.format('*')}/{_OBJECTS_TABLE}/*/*"
        reader = self.store.spark.readStream.options(**NO_FILE_AGE_LIMIT)
        parts_df = reader.schema(_OBJECT_SCHEMA).parquet(pattern)
        return parts_df.withColumn(
            "revision", F.expr("2 * batch + int(file_bytes > 0)")
        )

    def announcements(self) -> DataFrame:
        """Return a stream that emits a row each time the recorder commits a batch."""
        pattern = f"{escape_glob(self._outer.path)}/{_AREA_TEMPLATE.format('*')}/{VERSIONS_DIR}/*.json"
        return (
            self.store.spark.readStream.options(**NO_FILE_AGE_LIMIT)
            .text(pattern)
            .select()
        )

    def unused_folders(self) -> list[str]:
        """List the recorder folders that predate the last reset."""
        folder_names = self._outer.folder.matching(_AREA_TEMPLATE.format("*"))
        return [
            f"{self._outer.path}/{name}" for name in folder_names if name != self.name
        ]
