"""Incrementally decode the files of a load plan into the exercise tables.

A ledger of loaded files is committed atomically with their rows. The plan is compared with the
ledger before any content is read, so cost scales with new data. An interrupted load has no effect.

Each load distributes its files across size-bounded slices, with one partition per slice and
exercise bucket. The ledger records each file's partition, so replacing a file rewrites only that
partition.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sandtable.functions.times import timestamp_literal
from sandtable.operators import ingest
from sandtable.operators.limits import NO_LIMITS, Limits
from sandtable.operators.wire import pdf
from sandtable.session import run_concurrently
from sandtable.sources import contents
from sandtable.sources.scratch import materialize
from sandtable.sources.store import NUM_BUCKETS, Version, hash_bucket
from sandtable.sources.warehouse import (
    DIS_MESSAGES_TABLE,
    DOCUMENTS_TABLE,
    EXERCISE_TABLES,
    LOSSES_TABLE,
    PROTOBUF_MESSAGES_TABLE,
    TABLE_SCHEMAS,
    Warehouse,
)
from sandtable.sources.workspace import Workspace

log = logging.getLogger(__name__)

ALL_EXERCISES = "all exercises"
LEDGER_TABLE = "loaded_files"
SLICE_BYTES = 4 << 30
COUNT_COLUMNS = {
    DOCUMENTS_TABLE: "document_rows",
    DIS_MESSAGES_TABLE: "dis_rows",
    PROTOBUF_MESSAGES_TABLE: "protobuf_rows",
}

_FILE_KIND_BY_TABLE = {
    DOCUMENTS_TABLE: "PDF",
    DIS_MESSAGES_TABLE: "DIS",
    PROTOBUF_MESSAGES_TABLE: "PROTO",
}
_FILE_KEY = ["exercise_id", "object_key", "file_kind"]
_REVISION_KEY = [*_FILE_KEY, "revision"]
_LEDGER_SCHEMA = (
    "exercise_id string, object_key string, file_kind string, revision string"
)
_FILE_STATS_PARTITION = -1
_SLICES_KEY = "slices"


def load(
    workspace: Workspace,
    plan_df: DataFrame,
    processed_at: datetime,
    tables: Sequence[str] = EXERCISE_TABLES,
    limits: Limits = NO_LIMITS,
    extractor: pdf.PageExtractor = pdf.simple_pages,
    complete_for: DataFrame | str | None = None,
) -> DataFrame:
    """Load the plan's new and changed files into the tables and return the materialized plan.

    A file's rows are replaced if its content, its name, the limits or the extractor have changed.
    ``complete_for`` gives the exercises for which the plan lists every file, as a DataFrame or
    ``ALL_EXERCISES``. For those exercises, rows from files missing from the plan are deleted.
    """
    kinds = [_FILE_KIND_BY_TABLE[table] for table in tables]
    extractor_name = F.when(
        F.col("file_kind") == "PDF", getattr(extractor, "__name__", "")
    )
    revision_fields = F.struct(
        "source_key",
        "size_bytes",
        F.unix_micros("modified_at"),
        "document_name",
        "skipped",
        extractor_name,
    )
    plan_df = plan_df.withColumn(
        "revision", F.md5(F.concat(F.to_json(revision_fields), F.lit(repr(limits))))
    )
    plan_df = ingest.planned(plan_df, *kinds)

    with workspace.warehouse.store.change() as version:
        is_initial_load, retained_dfs = not version.has(LEDGER_TABLE), {}
        if is_initial_load:
            plan_df, stats = _collect_file_stats(plan_df)
            pending_df = plan_df
        else:
            plan_df = materialize(plan_df)
            pending_df, stale_df = _find_pending_and_stale_files(
                version, plan_df, kinds, complete_for
            )
            (pending_df, stats), retained_dfs = _collect_file_stats(
                pending_df
            ), _drop_stale_partitions(version, materialize(stale_df))
        tables_to_load = [
            table for table in tables if _FILE_KIND_BY_TABLE[table] in stats["kinds"]
        ]
        num_slices = -(-stats["bytes"] // SLICE_BYTES) or len(tables_to_load[:1])
        partition_col = _assign_partition(version.marks.get(_SLICES_KEY, 0), num_slices)
        version.marks[_SLICES_KEY] = version.marks.get(_SLICES_KEY, 0) + num_slices

        def load_table(table: str, fetch: ingest.Fetch) -> DataFrame:
            files_df = ingest.planned(pending_df, _FILE_KIND_BY_TABLE[table])
            decoded_df = ingest.decoded(
                _FILE_KIND_BY_TABLE[table], files_df, fetch, limits, extractor
            )
            decoded_df = decoded_df.select(
                "*",
                timestamp_literal(processed_at).alias("processed_at"),
                partition_col,
            )
            return _write_decoded_rows(
                version,
                table,
                decoded_df,
                retained_dfs.pop(table, None),
                gather=num_slices > 1,
            )

        def write_table(table: str, *new_dfs: DataFrame) -> None:
            dfs = [df.select("*", partition_col) for df in new_dfs]
            dfs += [retained_dfs.pop(table)] if table in retained_dfs else []
            df = reduce(DataFrame.unionByName, dfs)
            partition_by = _partition_for_table(table, F.col("partition_no"))
            version.overwrite(table, df, partition_by, gather=num_slices > 1)

        def build_fetcher(kind: str) -> ingest.Fetch:
            # Documents are identified by their listed name, regardless of the key's extension.
            extension = None if kind == "PDF" else kind
            return workspace.fetcher(
                [stats[kind]] if is_initial_load else key_ranges, limits, extension
            )

        if tables_to_load:
            key_ranges = (
                []
                if is_initial_load
                else contents.compute_key_ranges(pending_df.filter(F.isnull("skipped")))
            )
            load_jobs = {
                table: partial(
                    load_table, table, build_fetcher(_FILE_KIND_BY_TABLE[table])
                )
                for table in tables_to_load
            }
            results = run_concurrently(
                workspace.spark,
                load_jobs
                | {
                    LEDGER_TABLE: partial(
                        write_table, LEDGER_TABLE, pending_df[_REVISION_KEY]
                    )
                },
            )
            write_table(
                LOSSES_TABLE,
                ingest.losses(
                    pending_df, reduce(DataFrame.union, map(results.get, load_jobs))
                ),
            )
        run_concurrently(
            workspace.spark,
            {table: partial(write_table, table) for table in retained_dfs},
        )
    workspace.warehouse.register()
    return plan_df


def _collect_file_stats(files: DataFrame) -> tuple[DataFrame, dict]:
    """Return the materialized files and their ``kinds``, ``bytes`` to read and key range per kind."""
    files = materialize(files)
    source_key_by_kind = {
        kind: F.when(F.col("file_kind") == kind, F.col("source_key"))
        for kind in _FILE_KIND_BY_TABLE.values()
    }
    stats_df = files.agg(
        F.collect_set("file_kind").alias("kinds"),
        F.expr("nvl(sum(size_bytes) FILTER (WHERE skipped IS NULL), 0) AS bytes"),
        *[
            F.array(F.min(key), F.max(key)).alias(kind)
            for kind, key in source_key_by_kind.items()
        ],
    )
    return files, stats_df.first().asDict()


def _assign_partition(first_slice: int, num_slices: int) -> Column:
    """Return the partition number for the rows of a file in the current load."""
    slice_offset = (
        F.pmod(F.xxhash64("object_key"), F.lit(num_slices))
        if num_slices > 1
        else F.lit(0)
    )
    return (
        (slice_offset + first_slice) * NUM_BUCKETS + hash_bucket("exercise_id")
    ).alias("partition_no")


def _partition_for_table(table: str, partition: Column | int) -> Column | int:
    """Map a file's partition to the table's. The ledger and losses tables are not bucketed."""
    return (
        partition
        if table in _FILE_KIND_BY_TABLE
        else partition - partition % NUM_BUCKETS
    )


def _find_pending_and_stale_files(
    version: Version,
    plan_df: DataFrame,
    kinds: list[str],
    complete_for: DataFrame | str | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the plan's new or changed files, and the previously loaded files to delete."""
    ledger_df = ingest.planned(version.read(LEDGER_TABLE), *kinds)
    stale_df = ledger_df.join(plan_df, _REVISION_KEY, "left_anti")
    if complete_for is None:
        stale_df = stale_df.join(plan_df, _FILE_KEY, "left_semi")
    elif isinstance(complete_for, DataFrame):
        stale_df = stale_df.join(complete_for, "exercise_id", "left_semi")
    return plan_df.join(ledger_df, _REVISION_KEY, "left_anti"), stale_df


def _drop_stale_partitions(version: Version, stale: DataFrame) -> dict[str, DataFrame]:
    """Drop partitions containing stale files and return the remaining rows to rewrite, by table."""
    affected_partitions = stale.select("file_kind", "partition_no").distinct().collect()
    retained_dfs = {}
    for table in (*EXERCISE_TABLES, LEDGER_TABLE, LOSSES_TABLE):
        kind = _FILE_KIND_BY_TABLE.get(table)
        partition_ids = {
            _partition_for_table(table, n)
            for file_kind, n in affected_partitions
            if kind in (None, file_kind)
        }
        if partition_ids & version.partitions(table).keys():
            stale_keys_df = (
                ingest.planned(stale, kind).select(_FILE_KEY[:2])
                if kind
                else stale.select(_FILE_KEY)
            )
            existing_df = version.read(table, only=partition_ids.__contains__)
            retained_dfs[table] = existing_df.join(
                stale_keys_df, stale_keys_df.columns, "left_anti"
            )
            version.drop_partitions(table, partition_ids)
    return retained_dfs


def _write_decoded_rows(
    version: Version,
    table: str,
    df: DataFrame,
    retained_df: DataFrame | None,
    gather: bool,
) -> DataFrame:
    """Write decoded rows and return the per-file decode stats (``account``).

    The stats are written to a temporary partition in the same pass.
    """
    observation = Observation()
    is_data_row = F.isnull("account")
    df = df.observe(observation, F.count_if(is_data_row).alias("rows"))
    if retained_df is not None:
        df = df.unionByName(retained_df)
    partition_by = F.when(is_data_row, F.col("partition_no")).otherwise(
        _FILE_STATS_PARTITION
    )
    version.overwrite(table, df, partition_by, gather=gather)
    file_stats_df = version.read(
        table, only=lambda partition_id: partition_id == _FILE_STATS_PARTITION
    )
    if _FILE_STATS_PARTITION in version.partitions(table):
        log.info("%d rows written to %s", observation.get["rows"], table)
    version.drop_partitions(table, [_FILE_STATS_PARTITION])
    return file_stats_df.select(
        *_FILE_KEY[:2], F.lit(_FILE_KIND_BY_TABLE[table]).alias("file_kind"), "account"
    )


def with_row_counts(
    warehouse: Warehouse,
    groups_df: DataFrame,
    key: str,
    key_expr: Column,
    buckets: Collection[int] | None = None,
) -> DataFrame:
    """Add each table's row count per group. ``key_expr`` derives ``key`` from a table row."""
    tagged_dfs = [
        warehouse.read(table, buckets).select(
            key_expr.alias(key), F.lit(table).alias("table")
        )
        for table in COUNT_COLUMNS
    ]
    counts_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(key)
        .agg(
            *[
                F.count_if(F.col("table") == t).alias(name)
                for t, name in COUNT_COLUMNS.items()
            ]
        )
    )
    return groups_df.join(counts_df, key, "left").fillna(
        0, list(COUNT_COLUMNS.values())
    )


def diff_versions(before: Version, after: Version) -> DataFrame:
    """Return the before, added, removed and after row counts per table and exercise.

    Only rows from files whose ledger entry changed are compared.
    """
    ledger_dfs = [
        version.read(LEDGER_TABLE, _LEDGER_SCHEMA) for version in (before, after)
    ]
    changed_files_df = materialize(
        ledger_dfs[0]
        .union(ledger_dfs[1])
        .groupBy(_REVISION_KEY)
        .count()
        .filter("count = 1")
    )
    diff_dfs = []
    for table, kind in _FILE_KIND_BY_TABLE.items():
        old_df, new_df = (
            version.read(table, TABLE_SCHEMAS[table]) for version in (before, after)
        )
        compare_cols = old_df.drop("processed_at", "error_detail", "account").columns
        signed_df = old_df.selectExpr(*compare_cols, "-1 AS sign").union(
            new_df.selectExpr(*compare_cols, "1")
        )
        changed_rows_df = signed_df.join(
            ingest.planned(changed_files_df, kind), _FILE_KEY[:2], "left_semi"
        )
        net_change_df = changed_rows_df.groupBy(compare_cols).agg(
            F.sum("sign").alias("surplus")
        )
        combined_df = signed_df.unionByName(net_change_df, allowMissingColumns=True)
        diff_dfs.append(
            combined_df.select(
                F.lit(table).alias("table_name"), "exercise_id", "sign", "surplus"
            )
        )
    return (
        reduce(DataFrame.union, diff_dfs)
        .groupBy("table_name", "exercise_id")
        .agg(
            F.expr("count_if(sign = -1) AS rows_before"),
            F.expr("sum(greatest(surplus, 0)) AS rows_added"),
            F.expr("sum(greatest(-surplus, 0)) AS rows_removed"),
            F.expr("count_if(sign = 1) AS rows_after"),
        )
    )
