"""Versioned result tables with atomic multi-table commits.

Tables are plain partitioned files with no transaction support. A job therefore writes modified
partitions to new folders, then commits one small version file that maps each partition to its
current folder. An interrupted job commits nothing, and no file is ever overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sandtable.functions.columns import ColumnOrName
from sandtable.session import empty_table
from sandtable.sources.filesystem import Folder, escape_glob
from sandtable.sources.scratch import NO_SUCCESS_MARKER_OPTIONS, new_scratch_path

_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# File format options (``layout``), shared by readers and writers.
PARQUET = {"format": "parquet"}
# By default Parquet checks buffer sizes every 100 to 10,000 rows, too rarely for multi-MB rows.
BLOB_PARQUET = {
    **PARQUET,
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}
JSON = {"format": "json", "timestampFormat": _MICROS_FORMAT, "timeZone": "UTC"}
CSV = {
    "format": "csv",
    "header": "true",
    "enforceSchema": "false",
    "timestampFormat": _MILLIS_FORMAT,
    "timeZone": "UTC",
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
PRECISE_CSV = {**CSV, "timestampFormat": _MICROS_FORMAT}

NUM_BUCKETS = 16
VERSIONS_DIR = "_versions"

_PARTITION_COLUMN = "part"
_WRITE_PREFIX = "write-"
_VERSION_FILE_TEMPLATE = VERSIONS_DIR + "/{:010d}.json"


def hash_bucket(key: ColumnOrName) -> Column:
    """Return a hash partition ID, for tables that are queried by key rather than by time."""
    return F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS))


class Store:
    """A single-writer folder of tables. If no path is given, a new, empty scratch folder is used."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "run"))
        self.path = self.folder.path

    def inner(self, name: str) -> Store:
        """Return a nested store in a subfolder, which can have its own writer."""
        return Store(self.spark, f"{self.path}/{name}")

    def latest(self) -> Version:
        """Return the latest committed version."""
        number = self.folder.count_numbered(_VERSION_FILE_TEMPLATE)
        metadata = (
            json.loads(self.folder.read_text(_VERSION_FILE_TEMPLATE.format(number)))
            if number
            else {}
        )
        return Version(
            self, number, metadata.get("tables", {}), metadata.get("marks", {})
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the latest committed version."""
        return self.latest().has(name)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the table from the latest committed version; see ``Version.read``."""
        return self.latest().read(name, schema)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted partition folders. Safe to delete while no job runs."""
        version = self.latest()
        referenced_folders = {
            folder
            for name in version.tables
            for folder in version.partitions(name).values()
        }
        all_folders = self.folder.matching(f"*/{_WRITE_PREFIX}*/{_PARTITION_COLUMN}=*")
        return sorted(
            {f"{self.path}/{folder}" for folder in all_folders} - referenced_folders
        )

    @contextmanager
    def change(self) -> Iterator[Version]:
        """Open a transaction whose writes are committed atomically if the block succeeds."""
        version = self.latest()
        yield version
        metadata_json = json.dumps({"tables": version.tables, "marks": version.marks})
        self.folder.publish_text(
            _VERSION_FILE_TEMPLATE.format(version.number + 1), metadata_json
        )


class Version:
    """A snapshot of a store's tables, including the uncommitted writes of an open transaction.

    Partitions have integer IDs, such as a day or bucket number. ``partition_by`` gives each row's
    partition ID and must not be null. ``marks`` holds counters that are committed with the tables,
    such as a stream's last batch ID.
    """

    def __init__(self, store: Store, number: int, tables: dict, marks: dict[str, int]):
        self.store = store
        self.number = number
        self.tables = tables
        self.marks = marks

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.tables

    def partitions(self, name: str) -> dict[int, str]:
        """Return the table's partition folders, keyed by partition ID."""
        folders = self.tables[name]["partitions"] if self.has(name) else {}
        return {
            int(partition_id): f"{self.store.path}/{folder}"
            for partition_id, folder in folders.items()
        }

    def read(
        self,
        name: str,
        schema: str | None = None,
        only: Callable[[int], bool] | None = None,
    ) -> DataFrame:
        """Read a table, optionally pruning partitions with the ``only`` predicate.

        If ``schema`` is given, a missing table is read as an empty DataFrame.
        """
        if not self.has(name):
            if schema is None:
                raise LookupError(f"no table {name} in {self.store.path}")
            return empty_table(self.store.spark, schema)
        metadata = self.tables[name]
        partitions = self.partitions(name)
        folders = [
            escape_glob(partitions[n]) for n in partitions if only is None or only(n)
        ]
        table_schema = StructType.fromJson(metadata["schema"])
        return self.store.spark.read.load(
            folders, schema=table_schema, **metadata["layout"]
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: dict = PARQUET,
        partition_by: Column | int = 0,
    ) -> DataFrame:
        """Replace the entire table with ``df`` and return the written rows."""
        self.tables.pop(name, None)
        return self.overwrite(name, df, partition_by, layout)

    def append(self, name: str, df: DataFrame, layout: dict = PARQUET) -> DataFrame:
        """Append ``df`` to a log table as its next partition and return the written rows."""
        return self.overwrite(
            name, df, max(self.partitions(name), default=-1) + 1, layout
        )

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: Column | int,
        layout: dict = PARQUET,
        gather: bool = True,
        order: Sequence[ColumnOrName] = (),
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the written rows.

        ``gather`` rebalances by partition before writing, which costs a shuffle but produces fewer,
        larger files. ``order`` sets the sort order within each file.
        """
        metadata = self.tables.setdefault(
            name, {"schema": df.schema.jsonValue(), "layout": layout, "partitions": {}}
        )
        table_schema = StructType.fromJson(metadata["schema"]).toNullable()
        columns = [F.col(field.name).cast(field.dataType) for field in table_schema]
        folder = f"{name}/{_WRITE_PREFIX}{self.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.store.path}/{folder}"
        options = metadata["layout"] | NO_SUCCESS_MARKER_OPTIONS
        if isinstance(partition_by, int):
            df.select(columns).write.save(
                f"{path}/{_PARTITION_COLUMN}={partition_by}", **options
            )
        else:
            df = df.select(*columns, partition_by.alias(_PARTITION_COLUMN))
            df = df.hint("rebalance", _PARTITION_COLUMN) if gather else df
            df = df.sortWithinPartitions(_PARTITION_COLUMN, *order) if order else df
            df.write.partitionBy(_PARTITION_COLUMN).save(path, **options)
        partition_folders = self.store.folder.matching(
            f"{folder}/{_PARTITION_COLUMN}=*"
        )
        written_partitions = {
            partition.rpartition("=")[2]: partition for partition in partition_folders
        }
        metadata["partitions"].update(written_partitions)
        return self.read(
            name, only=lambda partition_id: str(partition_id) in written_partitions
        )

    def drop_partitions(self, name: str, partition_ids: Iterable[int]) -> None:
        """Drop the given partitions from a table, ignoring any that do not exist."""
        for partition_id in set(partition_ids) & set(self.partitions(name)):
            del self.tables[name]["partitions"][str(partition_id)]

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        partition_by: Column,
        stale: DataFrame | None = None,
        layout: dict = PARQUET,
    ) -> None:
        """Upsert ``df`` on ``key_cols`` and delete existing rows whose keys are in ``stale``.

        Only the partitions present in ``df`` or ``stale`` are read and rewritten. Both DataFrames
        are evaluated more than once, so they should be materialized. Keys must not be null.
        """
        if self.has(name):
            delete_keys_df = df.select(*key_cols, partition_by.alias(_PARTITION_COLUMN))
            if stale is not None:
                delete_keys_df = delete_keys_df.union(
                    stale.select(*key_cols, partition_by)
                )
            affected_partitions = collect_partition_ids(
                delete_keys_df, F.col(_PARTITION_COLUMN)
            )
            if not affected_partitions:
                return
            retained_df = self.read(name, only=affected_partitions.__contains__).join(
                delete_keys_df, list(key_cols), "left_anti"
            )
            df = retained_df.union(df.select(retained_df.columns))
            self.drop_partitions(name, affected_partitions)
        self.overwrite(name, df, partition_by, layout)

    def delete_where(
        self, name: str, condition: Column, partition_by: Column, **options
    ) -> None:
        """Delete the rows matching ``condition``, rewriting only the affected partitions."""
        affected_partitions = collect_partition_ids(
            self.read(name).filter(condition), partition_by
        )
        retained_df = self.read(name, only=affected_partitions.__contains__).filter(
            ~condition.eqNullSafe(True)
        )
        self.drop_partitions(name, affected_partitions)
        self.overwrite(name, retained_df, partition_by, **options)


def collect_partition_ids(df: DataFrame, partition_by: Column) -> set[int]:
    """Collect the distinct partition IDs present in ``df``."""
    return {
        partition_id for (partition_id,) in df.select(partition_by).distinct().collect()
    }
