"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sandtable.sources.filesystem import Folder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Skip the _SUCCESS marker for writes whose completion is tracked elsewhere.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_created_folders: ContextVar[list[str]] = ContextVar("made")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sandtable-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_get_shared_folder(spark)}/sandtable/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, so that it is computed only once.

    Like a checkpoint, this truncates the lineage. Unlike a checkpoint, it allows downstream column
    pruning and gives the optimizer accurate size statistics, so only small results get broadcast.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    _created_folders.get([]).append(folder)
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder))


@contextmanager
def temporary(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """On exit, delete the folders that ``materialize`` created inside the ``with`` block.

    If ``keep_last`` is set, the last folder is retained as the block's result.
    """
    parent_folders = _created_folders.get([])
    scope_folders = []
    token = _created_folders.set(scope_folders)
    try:
        yield
        if keep_last:
            parent_folders.append(scope_folders.pop())
    finally:
        _created_folders.reset(token)
        for folder in scope_folders:
            Folder(spark, folder).remove()
