"""Persistent metric table that retains history across collection runs.

Data skipping takes the place of indexes. Time-range queries prune the daily partitions. Within a
day, rows are sorted by component and then Z-ordered by experiment and metric name, so each small
row group holds few distinct values of either. Parquet can then skip non-matching row groups using
their Bloom filters and dictionaries.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions.columns import all_of
from sandtable.functions.times import (
    MICROS_PER_DAY,
    epoch_day,
    timestamp_literal,
    to_micros,
)
from sandtable.operators.monitoring.metric_rows import METRIC_KEY
from sandtable.sources.scratch import materialize
from sandtable.sources.store import PARQUET, Version, collect_partition_ids
from sandtable.sources.workspace import Workspace

NAME = "metrics_collection"
ROW_GROUP_ROWS = 20_000
# Parquet only writes Bloom filters for column chunks that are not dictionary-encoded.
WRITE_OPTIONS = PARQUET | {
    "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
    "parquet.enable.dictionary#experiment_id": "false",
    "parquet.bloom.filter.expected.ndv#experiment_id": str(ROW_GROUP_ROWS // 8),
    "parquet.bloom.filter.expected.ndv#metric_name": str(ROW_GROUP_ROWS // 8),
}

# Test record inserted by the self-check.
PROBE_RECORD = {
    "experiment_id": "test_experiment",
    "component": "test_component",
    "metric_name": "test_metric",
    "metric_value": 99.99,
    "unit": "test_unit",
}


def _day_partition() -> Column:
    return epoch_day("collection_timestamp")


def _sort_columns() -> list[Column]:
    def spread_hash_bits(col_name: str) -> Column:
        """Interleave the low 16 bits of a column's hash with zeros."""
        bits = F.xxhash64(col_name).bitwiseAND(0xFFFF)
        return F.conv(F.bin(bits), 4, 10).cast("bigint")

    z_order = spread_hash_bits("experiment_id") * 2 + spread_hash_bits("metric_name")
    return [F.col("component"), z_order, F.col("collection_timestamp")]


class MetricTable:
    """The workspace's copy of the metric table, initialized from the input on first write."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._store = workspace.store

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self._store.read(NAME)

    def create(self) -> None:
        """Create the table from the input if it does not already exist."""
        if not self._store.has(NAME):
            with self._store.change() as version:
                _overwrite_partitions(version, self._workspace.optional_input(NAME))

    def look_up(
        self,
        experiment_id: str | None = None,
        component: str | None = None,
        metric_name: str | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Return rows matching all given filters. ``since`` is inclusive, ``until`` exclusive."""

        def overlaps_time_range(day: int) -> bool:
            is_before_range = since and (day + 1) * MICROS_PER_DAY <= to_micros(since)
            return not (
                is_before_range or until and day * MICROS_PER_DAY >= to_micros(until)
            )

        df = self._store.latest().read(NAME, only=overlaps_time_range)
        filters = {
            "experiment_id": experiment_id,
            "component": component,
            "metric_name": metric_name,
        }
        conditions = [
            F.col(name) == value for name, value in filters.items() if value is not None
        ]
        if since:
            conditions.append(F.col("collection_timestamp") >= timestamp_literal(since))
        if until:
            conditions.append(F.col("collection_timestamp") < timestamp_literal(until))
        return df.filter(all_of(conditions))

    def upsert(
        self, updates_df: DataFrame, is_placeholder: Column | None = None
    ) -> None:
        """Upsert one row per metric key, preserving the ``id`` of any existing row.

        Rows matching ``is_placeholder`` represent values that could not be measured and never
        overwrite an existing row. Only the affected daily partitions are read and rewritten.
        """
        with self._store.change() as version:
            written_df = self._merge(version, updates_df, is_placeholder)
            duplicate = (
                written_df.groupBy(*METRIC_KEY).count().filter("count > 1").first()
            )
            if duplicate:
                raise ValueError(f"the metric key would not be unique: {duplicate}")

    def self_check(self) -> None:
        """Verify the table is writable: insert a probe row, read it back, and delete all probes."""
        is_probe = F.col("experiment_id") == PROBE_RECORD["experiment_id"]
        timestamps = dict.fromkeys(
            ["collection_timestamp", "created_at"], F.current_timestamp()
        )
        columns = [
            F.lit(value).alias(name)
            for name, value in (PROBE_RECORD | timestamps).items()
        ]
        probe_df = materialize(self._store.spark.range(0, 1, 1, 1).select(columns))
        with self._store.change() as version:
            if (
                self._merge(version, probe_df)
                .join(probe_df, METRIC_KEY, "left_semi")
                .isEmpty()
            ):
                raise RuntimeError(
                    "the probe row could not be read back from the metric table"
                )
            version.delete_where(
                NAME, is_probe, _day_partition(), order=_sort_columns()
            )

    def _merge(
        self,
        version: Version,
        updates_df: DataFrame,
        is_placeholder: Column | None = None,
    ) -> DataFrame:
        if version.has(NAME):
            existing_df = version.read(
                NAME,
                only=collect_partition_ids(updates_df, _day_partition()).__contains__,
            )
        else:
            existing_df = self._workspace.optional_input(NAME)
        if is_placeholder is not None:
            new_placeholders_df = updates_df.filter(is_placeholder).join(
                existing_df, METRIC_KEY, "left_anti"
            )
            updates_df = updates_df.filter(~is_placeholder).unionByName(
                new_placeholders_df
            )
        with_ids_df = updates_df.join(
            existing_df.select(*METRIC_KEY, "id"), METRIC_KEY, "left"
        )
        typed_df = with_ids_df.select(
            [F.col(field.name).cast(field.dataType) for field in existing_df.schema]
        )
        merged_df = typed_df.unionByName(
            existing_df.join(updates_df, METRIC_KEY, "left_anti")
        )
        return _overwrite_partitions(version, merged_df)


def _overwrite_partitions(version: Version, df: DataFrame) -> DataFrame:
    return version.overwrite(
        NAME, df, _day_partition(), WRITE_OPTIONS, order=_sort_columns()
    )
