"""Distributed listing and reading of directory trees.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and collect
the listing on the driver. An object store contains such files, and its listing may be too large
for a single process.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sandtable.functions.columns import ColumnOrName, to_column
from sandtable.session import create_literal_df
from sandtable.sources.filesystem import TEMP_FILE_PREFIX, Folder
from sandtable.sources.scratch import materialize

BLOCK_BYTES = 1 << 18

_BLOCK_SCHEMA = "key string, text binary, lines_before bigint"
_ENTRY_SCHEMA = (
    "key string, size_bytes bigint, modified_at timestamp, is_folder boolean"
)
_LEVELS_PER_PASS = 3
_FOLDERS_PER_TASK = 256
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20
_OPEN_COST_BYTES = 1 << 18
_TASKS_PER_CORE = 3


def connect_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return a task-local PyArrow filesystem for a folder URI, and the folder's path in it."""
    filesystem, path = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
    return filesystem, path.rstrip("/")


def stays_inside(key: str) -> bool:
    """Whether a key is a plain relative path."""
    return not {"", ".", ".."} & set(key.split("/"))


class FileTree:
    """The files under a root folder, keyed by relative path."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.uri = Folder(spark, root).uri

    def files(
        self, paths: Sequence[str] | None = None, depth: int | None = None
    ) -> DataFrame:
        """List the ``key``, ``size_bytes`` and ``modified_at`` of each file, optionally limited
        to the files and folders in ``paths`` and to a maximum ``depth``.

        Each task descends a few levels. Once it reaches its level or folder limit, the unvisited
        folders are repartitioned across the tasks of the next pass.
        """
        uri = self.uri
        schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base = connect_filesystem(uri)
            for batch in batches:
                for key in batch["key"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        [*_list_descendants(filesystem, base, key, depth)], schema
                    )

        start_keys = [""] if paths is None else filter(stays_inside, paths)
        pending_df = create_literal_df(
            self._spark, [(key,) for key in start_keys], "key string"
        )
        pass_dfs = []
        while not pass_dfs or not pending_df.isEmpty():
            pass_dfs.append(
                materialize(pending_df.mapInArrow(list_entries, _ENTRY_SCHEMA))
            )
            pending_df = pass_dfs[-1].where("is_folder").select("key")
            pending_df = pending_df.repartition(
                self._spark.sparkContext.defaultParallelism, "key"
            )
        return (
            reduce(DataFrame.union, pass_dfs).where("NOT is_folder").drop("is_folder")
        )

    def content(
        self,
        key: Column,
        start: Column | None = None,
        length: Column | None = None,
        missing_ok: bool = False,
    ) -> Column:
        """Return each file's content, or ``length`` bytes from ``start``; null for a null key.

        Files are opened only if the column is used. A missing file raises an error, or yields null
        if ``missing_ok`` is set.
        """
        uri = self.uri

        @F.arrow_udf("binary")
        def read_files(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            filesystem, base = connect_filesystem(uri)
            for columns in batches:
                contents, buffered_bytes = [], 0
                for file_key, offset, num_bytes in zip(
                    *(column.to_pylist() for column in columns)
                ):
                    if buffered_bytes > _BYTES_PER_BATCH:
                        yield pa.array(contents, pa.binary())
                        contents, buffered_bytes = [], 0
                    file_range = f"{base}/{file_key}", offset, num_bytes
                    contents.append(
                        file_key and read_bytes(filesystem, *file_range, missing_ok)
                    )
                    buffered_bytes += len(contents[-1] or b"")
                yield pa.array(contents, pa.binary())

        return read_files(
            key, F.lit(start).cast("bigint"), F.lit(length).cast("bigint")
        )

    def line_blocks(self, files_df: DataFrame) -> DataFrame:
        """Read text files as line-aligned blocks of ``key``, ``text`` and ``lines_before``."""
        uri, block_size = self.uri, BLOCK_BYTES
        schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base = connect_filesystem(uri)
            keys = (key for batch in batches for key in batch["key"].to_pylist())
            blocks = (
                block
                for key in keys
                for block in _read_line_blocks(filesystem, base, key, block_size)
            )
            while rows := list(islice(blocks, _BYTES_PER_BATCH // block_size)):
                yield pa.RecordBatch.from_pylist(rows, schema)

        blocks_df = repartition_by_size(files_df, "key").mapInArrow(
            read_blocks, _BLOCK_SCHEMA
        )
        return blocks_df.withColumn("text", F.col("text").cast("string"))


def repartition_by_size(
    files_df: DataFrame, *keys: str, size: ColumnOrName = "size_bytes"
) -> DataFrame:
    """Repartition a materialized listing by ``keys``, with a partition count based on ``size``.

    Opening a file costs time but not memory, so the file count alone adds at most a few tasks per
    core.
    """
    aggregations = F.sum(to_column(size)), F.sum(to_column(size) + _OPEN_COST_BYTES)
    total_bytes, total_cost = (
        value or 0 for value in files_df.agg(*aggregations).first()
    )
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(total_cost // _BYTES_PER_BATCH, cores)
    balanced_tasks = min(total_cost // _BYTES_PER_TASK, _TASKS_PER_CORE * cores)
    return files_df.repartition(
        max(total_bytes // _BYTES_PER_TASK, min_tasks, balanced_tasks, 1), *keys
    )


def read_bytes(
    filesystem: FileSystem,
    path: str,
    start: int | None,
    length: int | None,
    missing_ok: bool,
) -> bytes | None:
    """Read a whole file, or ``length`` bytes from offset ``start``."""
    try:
        with filesystem.open_input_file(path) as file:
            return file.read() if start is None else file.read_at(length, start)
    except FileNotFoundError:
        if missing_ok:
            return None
        raise


def _read_line_blocks(
    filesystem: FileSystem, base: str, key: str, size: int
) -> Iterator[dict]:
    with filesystem.open_input_file(f"{base}/{key}") as file:
        buffer, lines_before = file.read(size), 0
        while chunk := file.read(size):
            text, newline, buffer = buffer.rpartition(b"\n")
            if newline:
                yield {"key": key, "text": text, "lines_before": lines_before}
                lines_before += text.count(b"\n") + 1
            buffer += chunk
        yield {"key": key, "text": buffer, "lines_before": lines_before}


def _list_descendants(
    filesystem: FileSystem, base: str, start_key: str, depth: int | None
) -> Iterator[dict]:
    entries = [filesystem.get_file_info(f"{base}/{start_key}" if start_key else base)]
    for level in range(_LEVELS_PER_PASS + 1):
        folders = []
        for info in entries:
            key = info.path[len(base) + 1 :]
            if info.type == FileType.Directory and (
                depth is None or key.count("/") + bool(key) < depth
            ):
                folders.append(info.path)
            elif info.is_file and not info.base_name.startswith(TEMP_FILE_PREFIX):
                mtime_us = (info.mtime_ns or 0) // 1000
                yield {
                    "key": key,
                    "size_bytes": info.size,
                    "modified_at": mtime_us,
                    "is_folder": False,
                }
        if level == _LEVELS_PER_PASS or len(folders) > _FOLDERS_PER_TASK:
            yield from (
                {"key": path[len(base) + 1 :], "is_folder": True} for path in folders
            )
            return
        entries = [
            info
            for path in folders
            for info in filesystem.get_file_info(FileSelector(path))
        ]
