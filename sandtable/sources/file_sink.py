"""A streaming sink that creates and updates plain files using a two-phase commit.

Tasks write staged files, which file tree readers ignore. These are renamed to their final paths
only after every task in the batch has succeeded. Files are always replaced in full, so replaying a
batch is idempotent. Renames also run in tasks, so no process holds a batch's entire file list.
"""

import hashlib
import posixpath
import shutil
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sandtable.functions import keys
from sandtable.sources.filesystem import TEMP_FILE_PREFIX, Folder
from sandtable.sources.scratch import materialize, temporary
from sandtable.sources.trees import connect_filesystem, stays_inside

_STAGED_FILE_SCHEMA = pa.schema({"path": pa.string(), "draft": pa.string()})
_MAX_CONCURRENT_RENAMES = 4
_TASKS_PER_CORE = 2


def build_stream_writer(
    parts: DataFrame, target_dir: str
) -> tuple[DataStreamWriter, str]:
    """Return a writer for a stream of file parts and a checkpoint name unique to ``target_dir``.

    Each relative ``path`` receives the ``content`` of its highest ``revision``, concatenated in
    ``part_no`` order. Empty files are not created.
    """
    root = Folder(parts.sparkSession, target_dir).uri
    checkpoint_name = f"export-{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    stream_df = parts.select("path", "revision", "part_no", "content")
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: write_batch(batch_df, root)
        ),
        checkpoint_name,
    )


def write_batch(parts: DataFrame, root: str) -> None:
    """Stage a batch's files under the ``root`` URI, then commit them to their final paths."""
    spark = parts.sparkSession
    writer = FileWriter(root)
    # Cost scales with file count rather than bytes, so small partitions must not be coalesced.
    num_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_path = writer.write(batches).by_path
        yield pa.record_batch(
            [[*by_path], [*by_path.values()]], schema=_STAGED_FILE_SCHEMA
        )

    def commit(paths: list[str], staged_paths: list[str]) -> None:
        writer.commit([StagedFiles(dict(zip(paths, staged_paths)))])

    with temporary(spark):
        try:
            partitioned_df = parts.repartition(num_partitions, "path")
            _foreach_arrow_batch(
                materialize(
                    partitioned_df.mapInArrow(
                        stage_partition, "path string, draft string"
                    )
                ),
                commit,
            )
        except Exception:
            folders_df = parts.select(keys.parent("path")).distinct()
            _foreach_arrow_batch(
                folders_df, lambda folders: writer.abort(writer.drafts_in(folders))
            )
            raise


def _foreach_arrow_batch(df: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` for each Arrow batch, passing each column as a list."""

    def apply_action(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            action(*batch.to_pydict().values())
            yield batch[:0]

    df.mapInArrow(apply_action, df.schema).write.format("noop").mode("append").save()


@dataclass
class StagedFiles:
    """A task's completed staged files, keyed by destination path."""

    by_path: dict[str, str]


class FileWriter:
    """Stages files, then commits or aborts the output of successful task attempts."""

    def __init__(self, root: str):
        self._root = root
        self._prefix = f"{TEMP_FILE_PREFIX}{uuid.uuid4().hex}-"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        filesystem, base_path = connect_filesystem(self._root)
        temp_paths = []
        parts = defaultdict(list)
        staged_by_path = {}
        created_folders = set()
        attempt_id = uuid.uuid4().hex

        def open_temp_file(path: str) -> pa.NativeFile:
            if (folder := posixpath.dirname(path)) not in created_folders:
                filesystem.create_dir(folder)
                created_folders.add(folder)
            temp_paths.append(f"{folder}/{self._prefix}{attempt_id}-{len(temp_paths)}")
            return filesystem.open_output_stream(temp_paths[-1], compression=None)

        try:
            for batch in iterator:
                for name, revision, part_no, content in zip(
                    *batch.to_pydict().values()
                ):
                    if not stays_inside(name):
                        raise ValueError(f"not a plain relative path: {name!r}")
                    with open_temp_file(f"{base_path}/{name}") as temp_file:
                        temp_file.write(content)
                    parts[f"{base_path}/{name}"].append(
                        (revision, part_no, len(content), temp_paths[-1])
                    )
            staged_by_path = dict(
                _stage_latest_revisions(filesystem, parts, open_temp_file, temp_paths)
            )
        finally:
            for unused_path in set(temp_paths).difference(staged_by_path.values()):
                _discard_staged_file(filesystem, unused_path)
        return StagedFiles(staged_by_path)

    def commit(
        self, messages: list[StagedFiles | None], batch_id: int | None = None
    ) -> None:
        self._for_each_draft(messages, _commit_staged_file)

    def abort(
        self, messages: list[StagedFiles | None], batch_id: int | None = None
    ) -> None:
        self._for_each_draft(
            messages,
            lambda filesystem, draft, _: _discard_staged_file(filesystem, draft),
        )

    def drafts_in(self, folders: list[str]) -> list[StagedFiles]:
        """List only this writer's leftover staged files in the given relative folders."""
        (filesystem, base_path), file_infos = connect_filesystem(self._root), []
        for folder in folders:
            if not folder or stays_inside(folder):
                selector = FileSelector(f"{base_path}/{folder}", allow_not_found=True)
                with suppress(NotADirectoryError):
                    file_infos += filesystem.get_file_info(selector)
        return [
            StagedFiles(
                {
                    f.path: f.path
                    for f in file_infos
                    if f.base_name.startswith(self._prefix)
                }
            )
        ]

    def _for_each_draft(
        self, messages: list[StagedFiles | None], action: Callable
    ) -> None:
        filesystem, _ = connect_filesystem(self._root)
        staged_files = [
            item for message in messages if message for item in message.by_path.items()
        ]

        def process_shard(shard_index: int) -> None:
            for path, staged_path in staged_files[shard_index::_MAX_CONCURRENT_RENAMES]:
                action(filesystem, staged_path, path)

        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(process_shard, range(_MAX_CONCURRENT_RENAMES)))


def _stage_latest_revisions(
    filesystem: FileSystem,
    parts: dict[str, list],
    open_temp_file: Callable,
    temp_paths: list[str],
) -> Iterator[tuple[str, str]]:
    """Yield each destination path with a single staged file containing its latest revision."""
    for path, file_parts in parts.items():
        latest_revision, _, size, _ = max(file_parts)
        part_paths = [
            part_path
            for revision, _, _, part_path in sorted(file_parts)
            if revision == latest_revision
        ]
        if len(part_paths) > 1:
            with open_temp_file(path) as merged_file:
                for part_path in part_paths:
                    with filesystem.open_input_file(part_path) as part_file:
                        shutil.copyfileobj(part_file, merged_file)
            yield path, temp_paths[-1]
        elif size or filesystem.get_file_info(path).is_file:
            yield path, part_paths[0]


def _commit_staged_file(filesystem: FileSystem, draft: str, path: str) -> None:
    """Rename a staged file to its final path, unless an earlier task attempt already did."""
    try:
        filesystem.move(draft, path)
    except FileNotFoundError:
        if not filesystem.get_file_info(path).is_file:
            raise


def _discard_staged_file(filesystem: FileSystem, draft: str) -> None:
    with suppress(FileNotFoundError):
        filesystem.delete_file(draft)
