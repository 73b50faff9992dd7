"""Jobs that load exercise documents and recordings into the three exercise tables.

Loads are incremental: a job decodes only files that are not loaded yet. ``limits`` defaults to the
platform's existing table limits, and any skipped data is recorded in the ``load_losses`` table.
"""

import json
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.operators import ingest, search
from sandtable.operators.catalog import manifest, metadata
from sandtable.operators.limits import PLATFORM_LIMITS, Limits
from sandtable.operators.wire.pdf import PageExtractor, simple_pages
from sandtable.plans import catalog
from sandtable.session import run_concurrently, empty_table, create_literal_df
from sandtable.sources import contents, left_out, loader
from sandtable.sources.schemas import ENTRY_DATA_JSON_SCHEMA, SCHEMAS
from sandtable.sources.scratch import materialize
from sandtable.sources.store import Store, hash_bucket, collect_partition_ids
from sandtable.sources.warehouse import (
    DIS_MESSAGES_TABLE,
    DOCUMENTS_TABLE,
    EXERCISE_TABLES,
    LOSSES_TABLE,
    PROTOBUF_MESSAGES_TABLE,
    Warehouse,
)
from sandtable.sources.workspace import METADATA, WAREHOUSE, Workspace

DEFAULT_SEARCH_TERMS = ("munição", "ponte", "comboio")
DEFAULT_CUTOFF = datetime(2026, 3, 9, tzinfo=timezone.utc)
SCHEDULED_RUNS = "scheduled_runs"

EXERCISE_OVERVIEW = """
    WITH documents AS (
        SELECT exercise_id, count(*) AS total, count_if(status = 'ERROR') AS failed
        FROM pdf_documents GROUP BY exercise_id
    ), dis AS (
        SELECT exercise_id, sum(messages) AS total,
               count(DISTINCT entity_id) AS entities, count(DISTINCT force_id) AS forces
        FROM (SELECT exercise_id, entity_id, force_id, count(*) AS messages
              FROM dis_messages GROUP BY ALL)
        GROUP BY exercise_id
    ), protobuf AS (
        SELECT exercise_id, count(*) AS total, count(DISTINCT knowledge_id) AS units
        FROM protobuf_messages GROUP BY exercise_id
    )
    SELECT exercise_id,
           coalesce(documents.total, 0) AS documents,
           coalesce(documents.failed, 0) AS failed_documents,
           coalesce(dis.total, 0) AS dis_messages,
           coalesce(dis.entities, 0) AS dis_entities,
           coalesce(dis.forces, 0) AS forces,
           coalesce(protobuf.total, 0) AS protobuf_messages,
           coalesce(protobuf.units, 0) AS known_units
    FROM documents FULL JOIN dis USING (exercise_id) FULL JOIN protobuf USING (exercise_id)
"""

_TABLE_REPORT_SCHEMA = """
    table_name string, exercise_id string, table_exists boolean, row_count bigint,
    job_status string"""


def process_ready_exercises(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    processed_at: datetime | None = None,
    limits: Limits = PLATFORM_LIMITS,
    extractor: PageExtractor = simple_pages,
) -> DataFrame:
    """Load every ready exercise into the three tables, then mark it processed.

    Each run first picks up inputs that arrived after the catalog in ``out_dir`` was saved. An
    exercise whose recordings produce no rows is reported as failed: its documents stay loaded, it
    remains in the created list, and other exercises are unaffected. The manifest is written last
    and table loads are idempotent, so an interrupted run can be completed by rerunning it.
    """
    workspace = Workspace(spark, data_dir, out_dir, namespace)
    report, entries = _process_ready_exercises(
        workspace, processed_at, limits, extractor
    )
    workspace.save(entries=entries)
    return _with_entry_counts(report, workspace.entries())


def process_scheduled_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    cutoffs: Sequence[datetime] = (DEFAULT_CUTOFF,),
    limits: Limits = PLATFORM_LIMITS,
    extractor: PageExtractor = simple_pages,
) -> DataFrame:
    """Backfill scheduled runs: process ready exercises as of each cutoff, then with no cutoff.

    Each run loads new data and retries earlier failures. Returns the reports keyed by
    ``run_no``. Each report is committed with its manifest, so a restart skips completed runs.
    """
    store = Store(spark, out_dir)
    num_completed_runs = len(store.latest().partitions(SCHEDULED_RUNS))
    for run_no, cutoff in enumerate(
        [*sorted(cutoffs), None][num_completed_runs:], num_completed_runs + 1
    ):
        workspace = Workspace(spark, data_dir, store.path, namespace, cutoff)
        report, entries = _process_ready_exercises(workspace, None, limits, extractor)
        entries = materialize(entries)
        report = _with_entry_counts(report, entries).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        workspace.save(entries=entries, **{SCHEDULED_RUNS: report})
    return store.read(SCHEDULED_RUNS)


def _process_ready_exercises(
    space: Workspace,
    processed_at: datetime | None,
    limits: Limits,
    extractor: PageExtractor,
) -> tuple[DataFrame, DataFrame]:
    """Load the ready exercises and return a report and the updated, unsaved manifest entries."""
    processed_at = processed_at or datetime.now(timezone.utc)
    space.catch_up()
    entries = space.entries()
    ready_exercises = materialize(
        manifest.get_ready_exercises(entries, space.exercises(metadata.LIST_SCHEMAS))
    )
    plan = ingest.plan_load(ready_exercises, space.listing(), limits)
    loader.load(
        space,
        plan,
        processed_at,
        EXERCISE_TABLES,
        limits,
        extractor,
        complete_for=ready_exercises,
    )

    has_messages = F.col("dis_rows") + F.col("protobuf_rows") > 0
    ready_entries = ready_exercises.select("exercise_id", "entry_no", "entry_data")
    buckets = collect_partition_ids(ready_entries, hash_bucket("exercise_id"))
    row_counts = loader.with_row_counts(
        space.warehouse, ready_entries, "exercise_id", F.col("exercise_id"), buckets
    )
    report = materialize(
        row_counts.withColumn(
            "outcome", F.when(has_messages, "processed").otherwise("failed")
        )
    )
    processed_exercises = report.filter(F.col("outcome") == "processed")
    return report, manifest.mark_processed(entries, processed_exercises, processed_at)


def _with_entry_counts(report: DataFrame, entries: DataFrame) -> DataFrame:
    return report.join(manifest.count_entries(entries), "exercise_id").select(
        "exercise_id",
        "outcome",
        *loader.COUNT_COLUMNS.values(),
        "created_entries",
        "processed_entries",
    )


def select_exercise(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> str | None:
    """Return the last ready exercise as JSON (id, metadata, manifest entry), or None if none is ready."""
    workspace = Workspace(spark, data_dir, out_dir)
    workspace.catch_up()
    entry_struct = F.struct(
        F.col("exercise_id").alias("id"),
        F.col("entry_data").cast(ENTRY_DATA_JSON_SCHEMA).alias("data"),
    )
    selection_struct = F.struct(
        F.col("exercise_id").alias("id"),
        metadata.to_metadata_struct().alias("metadata"),
        entry_struct.alias("manifest_entry"),
    )
    ready_exercises = manifest.get_ready_exercises(
        workspace.entries(), workspace.exercises()
    )
    latest_row = (
        ready_exercises.orderBy(F.desc("entry_no"))
        .select(F.to_json(selection_struct))
        .first()
    )
    return latest_row[0] if latest_row else None


def process_exercise(
    spark: SparkSession,
    data_dir: str,
    selection: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    processed_at: datetime | None = None,
    limits: Limits = PLATFORM_LIMITS,
    extractor: PageExtractor = simple_pages,
) -> DataFrame:
    """Load the documents and the first simulation of the exercise in a JSON ``selection``.

    Only that exercise's files are listed and read. Returns one row per table. The manifest
    entry moves to the processed list only if the simulation produced rows.
    """
    workspace = Workspace(spark, data_dir, out_dir, namespace)
    processed_at = processed_at or datetime.now(timezone.utc)
    parsed_selection = json.loads(selection)
    exercise_id = parsed_selection["id"]
    metadata_fields = parsed_selection["metadata"]
    metadata_fields["simulations"] = (metadata_fields.get("simulations") or [])[:1]
    metadata_df = create_literal_df(
        spark, [(exercise_id, json.dumps(metadata_fields), None)], SCHEMAS[METADATA]
    )
    exercise = metadata.parse_valid_exercises(metadata_df, metadata.LIST_SCHEMAS)

    plan = ingest.plan_load(
        exercise,
        workspace.listing_below(_extract_listed_paths(metadata_fields)),
        limits,
    )
    plan = loader.load(
        workspace, plan, processed_at, EXERCISE_TABLES, limits, extractor
    )
    table_dfs = {
        name: workspace.warehouse.rows_of(name, exercise_id) for name in EXERCISE_TABLES
    }
    row_counts = run_concurrently(
        spark,
        {
            name: df.join(plan, "object_key", "left_semi").count
            for name, df in table_dfs.items()
        },
    )
    succeeded = row_counts[DIS_MESSAGES_TABLE] + row_counts[PROTOBUF_MESSAGES_TABLE] > 0
    if succeeded:
        entries = workspace.entries()
        processed_exercises = manifest.get_ready_exercises(
            entries.filter(F.col("entry_id") == exercise_id), exercise
        )
        workspace.save(
            entries=manifest.mark_processed(
                entries, materialize(processed_exercises), processed_at
            )
        )
    status = "success" if succeeded else "failed"
    report = [
        (name, exercise_id, workspace.warehouse.exists(name), count, status)
        for name, count in row_counts.items()
    ]
    return create_literal_df(spark, report, _TABLE_REPORT_SCHEMA)


def _extract_listed_paths(members: dict) -> set[str]:
    elements = [
        element for name in metadata.LIST_SCHEMAS for element in members.get(name) or []
    ]
    return {
        (element.get("path") or "").rstrip("/") for element in elements if element
    } - {""}


def process_selected_exercise(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Run ``process_exercise`` on the last ready exercise. Returns no rows if none is ready."""
    selection = select_exercise(spark, data_dir, out_dir)
    if selection is None:
        return empty_table(spark, _TABLE_REPORT_SCHEMA)
    return process_exercise(
        spark, data_dir, selection, out_dir, namespace, limits=limits
    )


def _ingest(
    space: Workspace,
    planner: Callable[[DataFrame, DataFrame, Limits], DataFrame],
    tables: Sequence[str],
    limits: Limits,
    extractor: PageExtractor = simple_pages,
) -> Warehouse:
    plan = planner(space.exercises(metadata.LIST_SCHEMAS), space.listing(), limits)
    loader.load(
        space,
        plan,
        datetime.now(timezone.utc),
        tables,
        limits,
        extractor,
        loader.ALL_EXERCISES,
    )
    return space.warehouse


def ingest_dis_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Load the entity states of every exercise's DIS recordings into ``dis_messages``."""
    workspace = Workspace(spark, data_dir, out_dir, namespace)
    warehouse = _ingest(workspace, ingest.plan_recordings, [DIS_MESSAGES_TABLE], limits)
    return warehouse.read(DIS_MESSAGES_TABLE).drop("processed_at")


def ingest_protobuf_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Load the messages of every exercise's protobuf recordings into ``protobuf_messages``."""
    workspace = Workspace(spark, data_dir, out_dir, namespace)
    warehouse = _ingest(
        workspace, ingest.plan_recordings, [PROTOBUF_MESSAGES_TABLE], limits
    )
    return warehouse.read(PROTOBUF_MESSAGES_TABLE).drop("processed_at")


def ingest_pdf_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
    extractor: PageExtractor = simple_pages,
) -> DataFrame:
    """Load the text of every exercise's PDF documents into ``pdf_documents``."""
    workspace = Workspace(spark, data_dir, out_dir, namespace)
    warehouse = _ingest(
        workspace, ingest.plan_documents, [DOCUMENTS_TABLE], limits, extractor
    )
    return warehouse.read(DOCUMENTS_TABLE).drop("processed_at")


def audit_load_losses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Load every exercise and report which recording and document data was skipped, and why."""
    workspace = Workspace(spark, data_dir, out_dir, namespace)
    return _ingest(workspace, ingest.plan_load, EXERCISE_TABLES, limits).read(
        LOSSES_TABLE
    )


def refresh_exercise_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
    extractor: PageExtractor = simple_pages,
) -> DataFrame:
    """Apply the catalog requests and sync the three tables with the updated catalog.

    New and replaced files are loaded, and the rows of files that are no longer listed are
    deleted. Returns the row changes caused by the requests, per exercise and table.
    """
    workspace = Workspace(spark, data_dir, out_dir, namespace)
    load_tables = partial(
        _ingest, workspace, ingest.plan_load, EXERCISE_TABLES, limits, extractor
    )
    previous_version = load_tables().store.latest()
    catalog.replay_catalog_requests(spark, data_dir, workspace.store.path)
    return loader.diff_versions(previous_version, load_tables().store.latest())


def query_tables(
    spark: SparkSession, sql: str, out_dir: str, namespace: str | None = None
) -> DataFrame:
    """Run SQL against the current version of the three exercise tables and ``load_losses``."""
    return Warehouse(spark, f"{out_dir}/{WAREHOUSE}", namespace).sql(sql)


def sql_exercise_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Refresh the three tables and summarize each exercise across them with SQL."""
    workspace = Workspace(spark, data_dir, out_dir, namespace)
    return _ingest(workspace, ingest.plan_load, EXERCISE_TABLES, limits).sql(
        EXERCISE_OVERVIEW
    )


def search_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    terms: Sequence[str] = DEFAULT_SEARCH_TERMS,
    limits: Limits = PLATFORM_LIMITS,
    extractor: PageExtractor = simple_pages,
) -> DataFrame:
    """Find the exercise documents that contain the search terms, ranked per term."""
    workspace = Workspace(spark, data_dir, out_dir)
    plan = materialize(
        ingest.plan_documents(
            workspace.exercises(["documents"]), workspace.listing(), limits
        )
    )
    fetch = workspace.fetcher(contents.compute_key_ranges(plan), limits)
    decoded_df = materialize(ingest.decoded("PDF", plan, fetch, limits, extractor))
    decode_stats = decoded_df.filter(F.isnotnull("account")).withColumn(
        "file_kind", F.lit("PDF")
    )
    losses = ingest.losses(plan, decode_stats).select(
        "object_key", "reason", "amount", "unit"
    )
    left_out.record_skipped(losses.distinct(), out_dir)
    return search.rank_hits(
        materialize(search.count_terms(decoded_df.filter(F.isnull("account")), terms))
    )
