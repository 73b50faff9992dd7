"""Audit log of the data that read-only jobs skipped because of configured limits.

Each job writes to its own directory, so any number of jobs can run concurrently.
"""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandtable.session import empty_table
from sandtable.sources.filesystem import escape_glob
from sandtable.sources.store import Store

log = logging.getLogger(__name__)

NAME = "left_out"
SCHEMA = "object_key string, reason string, amount bigint, unit string"


def record_skipped(skipped_df: DataFrame, out_dir: str | None) -> None:
    """Warn about skipped data and append new rows to the audit log in ``out_dir``, if given.

    ``skipped_df`` must match ``SCHEMA``.
    """
    totals = (
        skipped_df.groupBy("reason", "unit")
        .agg(F.count("*"), F.sum("amount"))
        .collect()
    )
    for reason, unit, file_count, amount in totals:
        log.warning(
            "left out as %s: %d %s of %d files", reason, amount, unit, file_count
        )
    if totals and out_dir:
        store = Store(skipped_df.sparkSession, out_dir)
        if not (new_df := skipped_df.subtract(read(store))).isEmpty():
            new_df.write.parquet(f"{store.path}/{NAME}/{uuid.uuid4().hex}")


def read(store: Store) -> DataFrame:
    """Read the deduplicated audit log, or return an empty DataFrame if there is none."""
    if not store.folder.has(NAME):
        return empty_table(store.spark, SCHEMA)
    reader = store.spark.read.schema(SCHEMA).option("recursiveFileLookup", True)
    return reader.parquet(escape_glob(f"{store.path}/{NAME}")).distinct()
