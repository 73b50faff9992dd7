"""Streaming source that emits file changes in a directory tree.

Spark's file stream source skips empty files and names that start with ``_`` or ``.``, does not
detect replaced files, and lists the tree in a single process. Here each micro-batch is a
distributed *scan*. Each task lists its shard of the tree, persists the listing, and emits the diff
against the previous scan. An offset identifies a scan, so a replayed batch reads the persisted
listings and returns the same rows, even if more files have arrived since.
"""

import time
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sandtable.functions.keys import STAGING
from sandtable.session import register_format
from sandtable.sources.filesystem import TEMP_FILE_PREFIX, Folder
from sandtable.sources.trees import FileTree, connect_filesystem

ADDED = "added"
REPLACED = "replaced"
REMOVED = "removed"

# A folder at _OWNER_DEPTH (e.g. an exercise) maps to a few adjacent shards, so a large one is still
# listed in parallel. A folder at _SHARD_DEPTH (e.g. a simulation) maps to a single shard, as does
# a staging folder, which holds a simulation that has not been linked yet.
_OWNER_DEPTH, _SHARD_DEPTH = 2, 4
_SHARDS_PER_OWNER = 8
_MAX_SHARDS = 256
_ROWS_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def changes(spark: SparkSession, tree: FileTree, state_dir: str) -> DataFrame:
    """Stream file changes as rows of ``key``, ``size_bytes``, ``modified_at`` and ``change``.

    Like a checkpoint, ``state_dir`` must be exclusive to one query, which must consume every batch
    in full. A file counts as replaced when its size or modification time changes.
    """
    shards = min(spark.sparkContext.defaultParallelism, _MAX_SHARDS)
    reader = spark.readStream.format(register_format(spark, TreeChanges))
    return reader.load(root=tree.uri, state=Folder(spark, state_dir).uri, shards=shards)


class TreeChanges(DataSource):
    """Data source for the change stream. Its options are the ``root`` and ``state`` URIs and the
    number of ``shards``, which only applies to the first scan."""

    @classmethod
    def name(cls) -> str:
        return "sandtable_tree"

    def schema(self) -> str:
        return "key string, size_bytes bigint, modified_at timestamp, change string"

    def streamReader(self, schema: StructType) -> "Scanner":
        return Scanner(
            self.options["root"], self.options["state"], int(self.options["shards"])
        )


@dataclass
class Shard(InputPartition):
    """Input partition for one shard of ``scan``, which is diffed against the ``previous`` scan."""

    number: int
    shards: int
    previous: str
    scan: str

    def lists(self, folder: list[str]) -> bool:
        """Return whether a folder, given as path segments, may have descendants in this shard."""
        if len(folder) >= (_OWNER_DEPTH if folder[:1] == [STAGING] else _SHARD_DEPTH):
            return self.owns(folder)
        shard_offset = (self.number - _hash_path(folder[:_OWNER_DEPTH])) % self.shards
        return len(folder) < _OWNER_DEPTH or shard_offset < _SHARDS_PER_OWNER

    def owns(self, folder: list[str]) -> bool:
        """Return whether the files directly in a folder are assigned to this shard."""
        shard_hash = _hash_path(folder[:_OWNER_DEPTH])
        if folder[:1] != [STAGING]:
            shard_hash += _hash_path(folder[:_SHARD_DEPTH]) % _SHARDS_PER_OWNER
        return shard_hash % self.shards == self.number


class Scanner(DataSourceStreamReader):
    """Stream reader that plans scans without listing the tree and runs them on the executors."""

    def __init__(self, root: str, state: str, shards: int):
        self._root = root
        self._state = state
        self._shards = shards
        self._own_scans: list[str] = []

    def initialOffset(self) -> dict:
        return {"scan": ""}

    def latestOffset(self) -> dict:
        self._own_scans.append(f"{time.time_ns()}-{uuid.uuid4().hex[:8]}")
        return {"scan": self._own_scans[-1], "shards": self._shards}

    def partitions(self, start: dict, end: dict) -> list[Shard]:
        """Plan one partition per shard. The first scan fixes the count, even across clusters."""
        shards = end["shards"]
        if start["scan"]:
            filesystem, base = connect_filesystem(self._state)
            state_files = filesystem.get_file_info(
                FileSelector(f"{base}/{start['scan']}")
            )
            shards = sum(info.extension == "parquet" for info in state_files)
        return [
            Shard(shard_id, shards, start["scan"], end["scan"])
            for shard_id in range(shards)
        ]

    def read(self, partition: Shard) -> Iterator[pa.RecordBatch]:
        filesystem, base = connect_filesystem(self._state)
        previous_path, current_path = (
            f"{base}/{scan_id}/{partition.number}.parquet"
            for scan_id in (partition.previous, partition.scan)
        )
        if not filesystem.get_file_info(current_path).is_file:
            _save_listing(
                filesystem,
                current_path,
                _list_shard_files(*connect_filesystem(self._root), partition, []),
            )
        previous = (
            _load_listing(filesystem, previous_path)
            if partition.previous
            else _LISTING_SCHEMA.empty_table()
        )
        return iter(
            _diff_listings(
                previous, _load_listing(filesystem, current_path)
            ).to_batches(_ROWS_PER_BATCH)
        )

    def commit(self, end: dict) -> None:
        """Delete this run's listings older than ``end``, since no batch will read them again."""
        filesystem, base = connect_filesystem(self._state)
        while end["scan"] in self._own_scans[1:]:
            with suppress(FileNotFoundError):
                filesystem.delete_dir(f"{base}/{self._own_scans.pop(0)}")


def _hash_path(segments: list[str]) -> int:
    return zlib.crc32("/".join(segments).encode())


def _list_shard_files(
    filesystem: FileSystem, base: str, shard: Shard, folder: list[str]
) -> Iterator[tuple]:
    owns_folder = shard.owns(folder)
    selector = FileSelector("/".join([base, *folder]), allow_not_found=True)
    for info in filesystem.get_file_info(selector):
        segments = [*folder, info.base_name]
        if info.type == FileType.Directory and shard.lists(segments):
            yield from _list_shard_files(filesystem, base, shard, segments)
        elif (
            owns_folder
            and info.is_file
            and not info.base_name.startswith(TEMP_FILE_PREFIX)
        ):
            yield "/".join(segments), info.size, (info.mtime_ns or 0) // 1000


def _save_listing(filesystem: FileSystem, path: str, files: Iterator[tuple]) -> None:
    """Write a listing via a temp file, discarding it if another task attempt finished first."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with pq.ParquetWriter(temp_path, _LISTING_SCHEMA, filesystem=filesystem) as writer:
        while rows := list(islice(files, _ROWS_PER_BATCH)):
            writer.write_batch(pa.record_batch([*zip(*rows)], schema=_LISTING_SCHEMA))
    if filesystem.get_file_info(path).is_file:
        filesystem.delete_file(temp_path)
    else:
        filesystem.move(temp_path, path)


def _load_listing(filesystem: FileSystem, path: str) -> pa.Table:
    with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
        return parquet_file.read()


def _diff_listings(previous: pa.Table, current: pa.Table) -> pa.Table:
    changed = current.join(previous, _LISTING_SCHEMA.names, join_type="left anti")
    removed = previous.join(current, "key", join_type="left anti")
    change_type = pc.if_else(
        pc.is_in(changed["key"], previous["key"].combine_chunks()), REPLACED, ADDED
    )
    removed = removed.append_column("change", pa.repeat(REMOVED, len(removed)))
    return pa.concat_tables([changed.append_column("change", change_type), removed])
