"""Catalog access for jobs: reads saved tables where they exist and falls back to the input."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.operators import recordings
from sandtable.operators.catalog import arrivals, metadata, requests
from sandtable.operators.catalog.replay import Catalog
from sandtable.operators.collectors import staging
from sandtable.operators.limits import NO_LIMITS, PLATFORM_LIMITS, Limits
from sandtable.session import run_concurrently, empty_table
from sandtable.sources import contents, left_out, recorded
from sandtable.sources.filesystem import Folder
from sandtable.sources.inputs import (
    has_table,
    get_object_tree,
    read_bronze_paths,
    read_table,
)
from sandtable.sources.recorded import RecordingSnapshot
from sandtable.sources.schemas import ENTRY_DATA_SCHEMA, ENTRY_DATA_JSON_SCHEMA, SCHEMAS
from sandtable.sources.scratch import materialize
from sandtable.sources.store import BLOB_PARQUET, JSON, Store, Version
from sandtable.sources.trees import FileTree
from sandtable.sources.warehouse import Warehouse

METADATA = "exercise_metadata"
MANIFEST = "manifest"
LISTING = "object_listing"
OBJECTS = "lake_objects"
HANDLED_REQUESTS = "handled_requests"
HANDLED_LINKS = "handled_recording_links"
WAREHOUSE = "warehouse"

CATALOG_PARTS = (METADATA, MANIFEST, LISTING)
LAYERS = (keys.BRONZE, "warehouse")

# Each catalog table has a snapshot of the input's state at the last merge, for change detection.
_SEEN_TABLE_TEMPLATE = "seen_{}"
_STATE_BUILDERS = {
    METADATA: arrivals.file_states,
    MANIFEST: arrivals.entry_states,
    LISTING: arrivals.object_states,
}

_TableWriters = dict[str, Callable[[], DataFrame]]


def to_manifest_format(entries: DataFrame) -> DataFrame:
    """Rename manifest entry columns to their JSON field names."""
    return entries.select(
        F.col("list_name").alias("list"),
        F.col("entry_no").alias("number"),
        F.col("entry_id").alias("id"),
        F.col("entry_data").cast(ENTRY_DATA_JSON_SCHEMA).alias("data"),
    )


def read_lake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the object store, one row per object, including changes saved to ``out_dir``."""
    objects_df = Workspace(spark, data_dir, out_dir).objects()
    return recordings.with_size_limit(objects_df, keys.MAX_FILE_BYTES)


def read_recordings(
    spark: SparkSession, data_dir: str, out_dir: str | None, limits: Limits, *kinds: str
) -> DataFrame:
    """Like ``read_lake``, but for decoding the given recording kinds. Large recordings in a
    directory tree are split into chunks, and those over the size limit are logged as skipped.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    objects_df = workspace.objects(limits, kinds)
    workspace.note_oversized(objects_df, limits, *kinds)
    return recordings.with_size_limit(objects_df, limits.file_bytes)


class Workspace:
    """A job's read-only inputs in ``data_dir`` and its outputs in ``out_dir``.

    Once a job has saved the metadata, manifest or object listing, later jobs with the same
    ``out_dir`` read the saved table, and ``take_in`` merges input changes into it. Without an
    ``out_dir`` the job starts with no saved state. The listing and manifest also include what a
    recorder has published to ``out_dir``. If ``landed_before`` is set, input catalog rows that
    arrived later are filtered out.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        namespace: str | None = None,
        landed_before: datetime | None = None,
    ):
        if not Folder(spark, data_dir).has(""):
            raise FileNotFoundError(f"no data folder {data_dir}")
        self.spark = spark
        self.store = Store(spark, out_dir)
        self._data_dir = data_dir
        self._namespace = namespace
        self._out_dir = out_dir
        self._landed_before = landed_before
        self._first_read: dict[str, DataFrame] = {}
        self._last_read: dict[str, dict[int, str]] = {}

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse of exercise tables."""
        return Warehouse(self.spark, f"{self.store.path}/{WAREHOUSE}", self._namespace)

    @cached_property
    def recording(self) -> RecordingSnapshot:
        """A snapshot of the recorder's published output, taken on first access."""
        return RecordingSnapshot(self.store)

    def input(self, name: str) -> DataFrame:
        """Read an input table."""
        df = read_table(self.spark, self._data_dir, name)
        return (
            arrivals.filter_landed_before(df, self._landed_before)
            if self._landed_before
            else df
        )

    def optional_input(self, name: str) -> DataFrame:
        """Read an input table, or return an empty one if it is missing, as in a new deployment."""
        if has_table(self.spark, self._data_dir, name):
            return self.input(name)
        return empty_table(self.spark, SCHEMAS[name])

    def _landed(self, table: str) -> DataFrame:
        """Read a catalog table from the input."""
        if table == LISTING:
            df = recordings.listing(self.optional_input(OBJECTS))
        else:
            df = self.optional_input("manifest_entries" if table == MANIFEST else table)
        self._first_read.setdefault(table, df)
        return df

    def _reading(self, table: str, version: Version | None) -> Version:
        """Resolve the version to read, tracking its partitions so ``save`` can detect conflicts."""
        version = version or self.store.latest()
        self._last_read[table] = version.partitions(table)
        return version

    def metadata_files(self, version: Version | None = None) -> DataFrame:
        """Return the metadata file of every exercise."""
        return self._saved(self._reading(METADATA, version), METADATA)

    def exercises(self, only: Collection[str] = metadata.COLUMNS) -> DataFrame:
        """Return the exercises with valid metadata, limited to the fields in ``only``."""
        return metadata.parse_valid_exercises(self.metadata_files(), only)

    def entries(self, version: Version | None = None) -> DataFrame:
        """Return the entries of all manifest lists."""
        version = self._reading(MANIFEST, version)
        if self._lacks_recordings(version):
            return self._with_recordings(version)[1]
        return self._saved(version, MANIFEST)

    def listing(self, version: Version | None = None) -> DataFrame:
        """Return the object store listing, without object contents."""
        version = self._reading(LISTING, version)
        if self._lacks_recordings(version):
            return self._with_recordings(version)[0]
        if version.has(LISTING):
            return version.read(LISTING)
        listing = recordings.listing(self.input(OBJECTS))
        self._first_read.setdefault(LISTING, listing)
        return listing

    def _saved(self, version: Version, table: str) -> DataFrame:
        if not version.has(table):
            return self._landed(table)
        if table != MANIFEST:
            return version.read(table)
        return version.read(MANIFEST).select(
            F.col("number").alias("entry_no"),
            F.col("list").alias("list_name"),
            F.col("id").alias("entry_id"),
            F.col("data").cast(ENTRY_DATA_SCHEMA).alias("entry_data"),
        )

    def _lacks_recordings(self, version: Version) -> bool:
        return (
            version.marks.get(recorded.INCLUDED_BATCHES_KEY, 0) < self.recording.batches
        )

    def _with_recordings(self, version: Version) -> tuple[DataFrame, DataFrame]:
        saved_dfs = self._saved(version, LISTING), self._saved(version, MANIFEST)
        included_batches = version.marks.get(recorded.INCLUDED_BATCHES_KEY, 0)
        return staging.published(*saved_dfs, self.recording.changes(), included_batches)

    def _has_own_listing(self) -> bool:
        return self.store.has(LISTING) or self.recording.batches > 0

    def listing_below(self, paths: Collection[str]) -> DataFrame:
        """Return a listing that covers the given bronze paths, without scanning the whole lake."""
        if self._has_own_listing():
            return recordings.filter_by_folder_prefixes(self.listing(), paths)
        return recordings.listing(read_bronze_paths(self.spark, self._data_dir, paths))

    def objects(
        self, limits: Limits = PLATFORM_LIMITS, kinds: Sequence[str] = ()
    ) -> DataFrame:
        """Return the listed objects with their content; see ``contents.resolve_object_contents``."""
        if not (self._has_own_listing() or get_object_tree(self.spark, self._data_dir)):
            return self.input(OBJECTS)
        sources = self.listing(), self._stored(), RecordingSnapshot(self.store).parts()
        return contents.resolve_object_contents(*sources, limits, kinds)

    def note_oversized(
        self, objects_df: DataFrame, limits: Limits, *kinds: str
    ) -> None:
        """Log bronze files of the given kinds that exceed the size limit as skipped."""
        is_skipped = limits.is_oversized() & keys.file_kind("object_key").isin(*kinds)
        loss_exprs = "'oversized' AS reason", "size_bytes AS amount", "'bytes' AS unit"
        skipped_df = (
            recordings.filter_bronze(objects_df)
            .filter(is_skipped)
            .selectExpr("object_key", *loss_exprs)
        )
        left_out.record_skipped(skipped_df, self._out_dir)

    def fetcher(
        self,
        key_ranges: Sequence[tuple[str, str]],
        limits: Limits = NO_LIMITS,
        kind: str | None = None,
    ) -> Callable[[DataFrame], DataFrame]:
        """Return ``contents.fetch`` for listed files whose source keys fall in ``key_ranges``.

        Moving a file preserves its name, so if all the keys have the extension of one ``kind``,
        content of other kinds can be filtered out before the join.
        """
        stored = self._stored()
        parts_df = (
            RecordingSnapshot(self.store)
            .parts(kind)
            .filter(contents.is_in_key_ranges("source_key", key_ranges))
        )
        if not isinstance(stored, FileTree):
            stored = stored.filter(contents.is_in_key_ranges("object_key", key_ranges))
            stored = (
                stored.filter(keys.has_kind("object_key", kind)) if kind else stored
            )
        return partial(contents.fetch, stored=stored, parts=parts_df, limits=limits)

    def _stored(self) -> DataFrame | FileTree:
        if self.store.has(OBJECTS):
            return self.store.read(OBJECTS)
        return get_object_tree(self.spark, self._data_dir) or self.optional_input(
            OBJECTS
        )

    def catalog(self, version: Version | None = None) -> Catalog:
        """Return the metadata files, manifest entries and listing at a version (default: latest)."""
        version = version or self.store.latest()
        listing = self.listing(version)
        if self._lacks_recordings(version):
            # Edits read the listing repeatedly; avoid recomputing it from the recorder's log.
            listing = materialize(listing)
        return Catalog(self.metadata_files(version), self.entries(version), listing)

    def copy_catalog(self) -> None:
        """Copy any catalog tables not saved yet from the input, where the input has them."""
        version = self.store.latest()
        if not all(map(version.has, CATALOG_PARTS)):
            files, entries, listing = (
                self._saved(version, table) for table in CATALOG_PARTS
            )
            if self._lacks_recordings(version):
                listing, entries = self._with_recordings(version)
            self.save(files, entries, listing)

    def copy_objects(self) -> None:
        """Copy the object store into the workspace, with ``LAYERS`` in a separate partition."""
        partition_col = F.col("bucket_name").isin(*LAYERS).cast("int")
        with self.store.change() as version:
            copied_df = version.replace(
                OBJECTS, self.input(OBJECTS), BLOB_PARQUET, partition_col
            )
            _save_listing(version, recordings.listing(copied_df))

    def reset(self, confirm: bool = False) -> None:
        """Clear the ``LAYERS`` and drop the catalog and warehouse tables that describe them.

        The warehouse tables are dropped first, so an interrupted reset leaves none that reference
        missing data. The orphaned files are reported by ``unused_folders`` afterwards.
        """
        if not confirm:
            raise PermissionError(f"resetting {self.store.path} has to be confirmed")
        self.warehouse.reset()
        with self.store.change() as version:
            run_concurrently(self.spark, self._note_input(version, _STATE_BUILDERS))
            recorded.reset(version)
            version.drop_partitions(OBJECTS, [1])
            _save_listing(
                version, self.listing().filter(~F.col("bucket_name").isin(*LAYERS))
            )
            _save_manifest(
                version, empty_table(self.spark, SCHEMAS["manifest_entries"])
            )
            version.replace(METADATA, empty_table(self.spark, SCHEMAS[METADATA]))
        del self.recording

    def unused_folders(self) -> list[str]:
        """List unreferenced folders in ``out_dir``. Safe to delete while no job is running."""
        warehouse_store = Store(self.spark, f"{self.store.path}/{WAREHOUSE}")
        recordings_before_reset = self.recording.unused_folders()
        return (
            self.store.unused_folders()
            + warehouse_store.unused_folders()
            + recordings_before_reset
        )

    def pending_requests(self, *kinds: str) -> DataFrame:
        """Return the catalog requests that no job has handled yet, optionally filtered by kind."""
        requests_df = self.input("catalog_requests")
        if kinds:
            requests_df = requests_df.filter(requests.is_kind(*kinds))
        return self.unhandled(requests_df, HANDLED_REQUESTS)

    def unhandled(self, requests_df: DataFrame, log_table: str) -> DataFrame:
        """Filter out the requests already logged as handled in ``log_table``."""
        if not self.store.has(log_table):
            return requests_df
        return requests_df.join(self.store.read(log_table), "request_id", "left_anti")

    def save(
        self,
        files: DataFrame | None = None,
        entries: DataFrame | None = None,
        listing: DataFrame | None = None,
        handled: DataFrame | None = None,
        **logs: DataFrame,
    ) -> dict[str, DataFrame]:
        """Atomically overwrite catalog tables and append to log tables.

        ``handled`` holds the validated requests that caused the change. They are logged with their
        errors, so rejected requests can be looked up and none is applied twice. Returns the written
        DataFrames by table name. If another job has modified a table since this job read it, the
        save fails and nothing is committed.
        """
        if handled is not None:
            logs[HANDLED_REQUESTS] = requests.select_outcomes(handled)
        with self.store.change() as version:
            writers = self.catalog_writes(version, files, entries, listing)
            for table in self._last_read.keys() & writers:
                if self._last_read.pop(table) != version.partitions(table):
                    raise FileExistsError(
                        f"{self.store.path}/{table} was changed by another job"
                    )
            writers |= {
                name: partial(version.append, name, df) for name, df in logs.items()
            }
            return run_concurrently(self.spark, writers)

    def catalog_writes(
        self,
        version: Version,
        files: DataFrame | None,
        entries: DataFrame | None,
        listing: DataFrame | None,
    ) -> _TableWriters:
        """Build the writers that overwrite catalog tables within a transaction.

        New recorder batches are always applied to the listing and the manifest together.
        """
        if self._lacks_recordings(version) and not (
            entries is None and listing is None
        ):
            listing = self.listing() if listing is None else listing
            entries = self.entries() if entries is None else entries
            version.marks[recorded.INCLUDED_BATCHES_KEY] = self.recording.batches
        updates = zip(CATALOG_PARTS, _CATALOG_WRITERS, (files, entries, listing))
        writers = {
            table: partial(save, version, df)
            for table, save, df in updates
            if df is not None
        }
        return writers | self._note_input(version, writers)

    def catch_up(self) -> None:
        """Run ``take_in`` on the saved catalog tables; the others are read from the input anyway."""
        version = self.store.latest()
        tracked_tables = [
            table
            for table in CATALOG_PARTS
            if version.has(_SEEN_TABLE_TEMPLATE.format(table))
        ]
        if tracked_tables and not version.has(OBJECTS):
            self.take_in(only=tracked_tables)

    def take_in(
        self, prefer_input: bool = False, only: Collection[str] = CATALOG_PARTS
    ) -> DataFrame:
        """Atomically merge input changes into the saved catalog.

        Returns the ``part``, ``place``, ``name`` and ``change`` of each item; see ``arrivals``.
        A table that was never saved is copied as is, and all its items are reported as added.
        """
        if self.store.has(OBJECTS):
            raise ValueError(f"{self.store.path} has its own copy of the object store")
        if self._lacks_recordings(self.store.latest()):
            self.save(listing=self.listing())
        merge_entries = partial(
            arrivals.merge_entries, staging_below=recorded.FIRST_ENTRY_ID
        )
        handlers = {
            METADATA: (self.metadata_files, arrivals.merge_files, _save_metadata),
            MANIFEST: (self.entries, merge_entries, _save_manifest),
            LISTING: (self.listing, arrivals.merge_objects, _save_listing),
        }

        def merge_table(version: Version, table: str) -> DataFrame:
            (read, merge, save), build_states = handlers[table], _STATE_BUILDERS[table]
            input_df = materialize(self._landed(table))
            if version.has(table):
                saved_df = read()
                saved_states_df = (
                    None if prefer_input or table == LISTING else build_states(saved_df)
                )
                snapshot_df = version.read(_SEEN_TABLE_TEMPLATE.format(table))
                diff_df = materialize(
                    arrivals.detect_changes(
                        build_states(input_df), snapshot_df, saved_states_df
                    )
                )
                if not diff_df.filter(F.col("change") != arrivals.CONFLICT).isEmpty():
                    save(version, merge(saved_df, input_df, diff_df))
            else:
                diff_df = build_states(input_df).withColumn(
                    "change", F.lit(arrivals.ADDED)
                )
                save(version, input_df)
            version.replace(
                _SEEN_TABLE_TEMPLATE.format(table), arrivals.get_next_snapshot(diff_df)
            )
            changes_df = diff_df.filter(F.isnotnull("change"))
            return changes_df.select(
                F.lit(table).alias("part"), "place", "name", "change"
            ).distinct()

        with self.store.change() as version:
            merge_tasks = {
                table: partial(merge_table, version, table) for table in only
            }
            changes_by_table = run_concurrently(self.spark, merge_tasks)
        self._last_read.clear()
        return reduce(DataFrame.union, changes_by_table.values())

    def _note_input(self, version: Version, tables: Collection[str]) -> _TableWriters:
        """Build the writers that snapshot the input state of tables being saved for the first time.

        The snapshots reflect the input as the job first read it, so later arrivals are not missed.
        """
        writers = {}
        for table, build_states in _STATE_BUILDERS.items():
            if table in tables and self._out_dir and not version.has(table):
                input_df = (
                    self._first_read[table]
                    if table in self._first_read
                    else self._landed(table)
                )
                snapshot_table = _SEEN_TABLE_TEMPLATE.format(table)
                writers[snapshot_table] = partial(
                    version.replace, snapshot_table, build_states(input_df)
                )
        return writers


def _save_metadata(version: Version, files: DataFrame) -> DataFrame:
    return version.replace(METADATA, files)


def _save_manifest(version: Version, entries: DataFrame) -> DataFrame:
    return version.replace(MANIFEST, to_manifest_format(entries), JSON)


def _save_listing(version: Version, listing: DataFrame) -> DataFrame:
    return version.replace(LISTING, listing)


_CATALOG_WRITERS = (_save_metadata, _save_manifest, _save_listing)
