"""Append-only streaming tables, whose cost per batch does not grow with the age of the stream.

Each micro-batch writes a plain directory whose name includes the batch's maximum timestamp. Updates
and retractions are appended as new rows, and readers deduplicate by key with ``latest``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sandtable.functions.columns import all_of
from sandtable.functions.times import MICROS_PER_DAY
from sandtable.sources.filesystem import Folder, escape_glob
from sandtable.sources.scratch import NO_SUCCESS_MARKER_OPTIONS
from sandtable.sources.store import PARQUET, Store

# By default, Spark's file streams ignore files more than a week older than the newest file.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


class BatchLog:
    """An append-only table in a store subdirectory, with each row tagged by its ``batch`` ID."""

    def __init__(
        self, store: Store, name: str, schema: StructType | str, layout: dict = PARQUET
    ):
        self._spark = store.spark
        self._folder = Folder(store.spark, f"{store.path}/{name}")
        self._schema = schema
        self._layout = layout

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        key: Sequence[str],
        max_time: int = 0,
        **options,
    ) -> DataFrame:
        """Write a batch with maximum timestamp ``max_time`` and return the persisted rows."""
        name = f"day={max_time // MICROS_PER_DAY}/batch={batch_id}_until_{max_time}"
        df = df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        return append_missing_rows(
            df, f"{self._folder.path}/{name}", key, self._layout, **options
        )

    def read(
        self, batch_ids: range | None = None, since: int | None = None, within: str = ""
    ) -> DataFrame:
        """Read batches, optionally filtered by ID and by maximum timestamp.

        ``since`` is an inclusive lower bound in microseconds. ``within`` restricts the read to a
        subdirectory of each batch.
        """
        day_dirs = self._folder.matching("day=*")
        if since is not None:
            day_dirs = [
                day
                for day in day_dirs
                if _extract_numbers(day)[0] >= since // MICROS_PER_DAY
            ]
        paths = []
        for day in day_dirs:
            for name in self._folder.matching(f"{day}/batch=*/{within}"):
                _, batch_id, max_time, *_ = _extract_numbers(name)
                if (batch_ids is None or batch_id in batch_ids) and (
                    since is None or max_time >= since
                ):
                    paths.append(escape_glob(f"{self._folder.path}/{name}"))
        return self._spark.read.load(paths, schema=self._schema, **self._layout)

    def stream(self) -> DataFrame:
        """Read the table as a stream of appended rows."""
        pattern = f"{escape_glob(self._folder.path)}/day=*/batch=*"
        return self._spark.readStream.load(
            pattern, schema=self._schema, **self._layout, **NO_FILE_AGE_LIMIT
        )


def latest(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``batch``."""
    latest_row = F.max_by(F.struct(*df.drop(*key).columns), "batch")
    return df.groupBy(*key).agg(latest_row.alias("row")).select(*key, "row.*")


def append_missing_rows(
    df: DataFrame, path: str, key: Sequence[str], layout: dict = PARQUET, **options
) -> DataFrame:
    """Append rows whose keys are not yet in ``path`` and return the directory's contents.

    The write is idempotent, so a retry completes the output of an interrupted attempt.
    """
    spark, missing_df = df.sparkSession, df

    def read_existing() -> DataFrame:
        return spark.read.load(escape_glob(path), schema=df.schema, **layout)

    if Folder(spark, path).has(""):
        existing_df = read_existing()
        missing_df = df.join(
            existing_df,
            all_of(df[c].eqNullSafe(existing_df[c]) for c in key),
            "left_anti",
        )
    missing_df.write.save(
        path, mode="append", **layout, **NO_SUCCESS_MARKER_OPTIONS, **options
    )
    return read_existing()


def _extract_numbers(name: str) -> list[int]:
    return [int(number) for number in re.findall(r"-?\d+", name)]
