"""End-to-end pipelines from the live feed or catalog requests to output tables and files."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.columns import fill_null
from sandtable.operators import ingest, recordings
from sandtable.operators.catalog import metadata, replay, requests
from sandtable.operators.limits import PLATFORM_LIMITS, Limits
from sandtable.plans import analysis, catalog, lake, loading, messages
from sandtable.session import empty_table
from sandtable.sources import loader, recorded
from sandtable.sources.inputs import read_table_stream
from sandtable.sources.schemas import SCHEMAS
from sandtable.sources.scratch import materialize
from sandtable.sources.uploads import upload_recordings
from sandtable.sources.workspace import HANDLED_LINKS, Workspace
from sandtable.streaming import recorder
from sandtable.streaming.runner import await_all


def _record_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    namespace: str | None = None,
) -> Workspace:
    workspace = Workspace(spark, data_dir, out_dir, namespace)
    await_all(
        recorder.start(
            read_table_stream(spark, data_dir, "collector_events"), workspace.store
        )
    )
    return workspace


def recording_to_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
    adopt: bool = True,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Record and stage the feed, apply the catalog requests and load every exercise.

    With ``adopt``, each new recording that no request links is assigned to a placeholder
    exercise named after its folder, so all recordings are queryable. Otherwise it stays in staging.
    Returns one row per session folder in the lake, with its final location, whether it came from
    the live feed, and its loaded row counts.

    Rerunning with the same ``out_dir`` incrementally processes new feed events and requests,
    and replaces the rows of updated segments. It also resumes an interrupted run.
    """
    workspace = _record_feed(spark, data_dir, out_dir, namespace)
    catalog.replay_catalog_requests(spark, data_dir, workspace.store.path)
    if adopt:
        live_objects = workspace.listing().filter(recorded.is_recorded())
        workspace.save(
            *replay.adopt(
                live_objects.select(keys.owner_folder("object_key", keys.STAGING)),
                workspace.catalog(),
            )
        )
    plan = ingest.plan_load(
        materialize(workspace.exercises(metadata.LIST_SCHEMAS)),
        workspace.listing(),
        limits,
    )
    loader.load(
        workspace,
        plan,
        datetime.now(timezone.utc),
        limits=limits,
        complete_for=loader.ALL_EXERCISES,
    )
    return _trace_row_counts(workspace)


def link_live_recordings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record the feed and link its staged folders to the exercises listed in ``recording_links``.

    Returns the outcome of each new request, with the reason if it was rejected.
    """
    workspace = _record_feed(spark, data_dir, out_dir)
    link_requests = workspace.unhandled(
        workspace.input("recording_links"), HANDLED_LINKS
    )
    link_requests = empty_table(spark, SCHEMAS["catalog_requests"]).unionByName(
        link_requests.withColumn("request_kind", F.lit(requests.LINK)),
        allowMissingColumns=True,
    )
    validated_requests, updated_catalog = replay.replay_requests(
        link_requests, workspace.catalog()
    )
    return workspace.save(
        *updated_catalog,
        **{HANDLED_LINKS: requests.select_outcomes(validated_requests)},
    )[HANDLED_LINKS]


def recording_to_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_dir: str | None = None,
    ended_before: datetime | None = None,
) -> DataFrame:
    """Record the feed and upload each session's segments and metadata as regular files.

    ``export_dir`` acts as the bronze bucket. Files of sessions with new data are overwritten.
    If ``ended_before`` is set, sessions that end later are deferred. Returns one row per session
    folder with its current file count and total bytes, plus the number of files that are obsolete
    because the session was merged, moved or deleted.
    """
    workspace = _record_feed(spark, data_dir, out_dir)
    export_dir = export_dir or f"{workspace.store.path}/objects/{keys.BRONZE}"
    uploaded_files = upload_recordings(workspace, export_dir, ended_before)
    is_current = ~F.col("is_obsolete")
    return uploaded_files.groupBy(
        keys.parent("object_key").alias("session_folder")
    ).agg(
        F.count_if(is_current).alias("files"),
        F.sum(F.when(is_current, F.col("size_bytes")).otherwise(0)).alias(
            "total_bytes"
        ),
        F.count_if(~is_current).alias("obsolete_files"),
    )


def analyse_current_lake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Apply the catalog requests, then aggregate metrics per exercise in the updated lake.

    The metrics come from the inventory, traffic, scoreboard, density and search jobs.
    """
    job_args = spark, data_dir, Workspace(spark, data_dir, out_dir).store.path
    catalog.replay_catalog_requests(*job_args)
    exercise_files = lake.file_inventory(*job_args).filter(
        (F.col("area") == keys.EXERCISES) & F.isnotnull("owner")
    )
    traffic, scores, density, matches = (
        job(*job_args, limits=limits)
        for job in (
            messages.dis_type_histogram,
            analysis.force_scoreboard,
            analysis.position_density,
            loading.search_documents,
        )
    )
    metric_dfs = [
        exercise_files.selectExpr(
            "owner AS exercise_id", "1 AS files", "size_bytes AS total_bytes"
        ),
        traffic.selectExpr("exercise_id", "frames AS dis_frames"),
        scores.select("exercise_id", "shots", "hits"),
        density.selectExpr(
            "exercise_id", "1 AS grid_cells", "dis_points", "protobuf_points"
        ),
        matches.selectExpr("exercise_id", "occurrences AS term_matches"),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        metric_dfs,
    )
    return combined_df.groupBy("exercise_id").agg(
        *[
            fill_null(F.sum(col_name), 0).alias(col_name)
            for col_name in combined_df.columns[1:]
        ]
    )


def _trace_row_counts(workspace: Workspace) -> DataFrame:
    folder_col = keys.parent("object_key")
    session_stats = (
        recordings.filter_bronze(workspace.listing())
        .filter(keys.file_kind("object_key").isin("DIS", "PROTO"))
        .groupBy(folder_col.alias("session_folder"))
        .agg(
            F.min(keys.exercise_of("object_key")).alias("exercise_id"),
            F.bool_or(recorded.is_recorded()).alias("from_live_feed"),
            F.count("*").alias("segments"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    row_counts = loader.with_row_counts(
        workspace.warehouse, session_stats, "session_folder", folder_col
    )
    return row_counts.drop("document_rows")
