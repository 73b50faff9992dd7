"""Decode all staged and linked recordings in the lake into one table per message type.

Rows are identified by ``object_key`` and ``byte_offset``. Frames are not deduplicated, and
fields keep their raw wire values. Files that exceed ``limits`` are recorded as skipped; use
``lake.list_skipped_inputs`` to list them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandtable.functions import dis_layouts
from sandtable.operators import dis_messages, recordings, sql_functions
from sandtable.operators.limits import PLATFORM_LIMITS, Limits
from sandtable.operators.wire import protobuf
from sandtable.sources.store import Store
from sandtable.sources.workspace import Workspace, read_recordings

DIS_QUARANTINE = "dis_quarantine"
PROTOBUF_QUARANTINE = "protobuf_quarantine"

RECORDING_SIDES = """
    WITH files AS (
        SELECT object_key, content FROM lake_objects WHERE bucket_name = 'bronze'
    ), reports AS (
        SELECT object_key, 'DIS' AS protocol, bigint(force_id) AS side, entity AS unit
        FROM files, LATERAL dis_states(content)
        WHERE object_key ILIKE '%.bin'
        UNION ALL
        SELECT object_key, 'PROTO', knowledge_group_id, string(knowledge_id)
        FROM files, LATERAL protobuf_messages(content)
        WHERE object_key ILIKE '%.pb' AND knowledge_id IS NOT NULL
    ), per_file AS (
        SELECT object_key, protocol, side, unit, count(*) AS reports FROM reports GROUP BY ALL
    )
    SELECT regexp_extract(object_key, '(?s)^(.*)/') AS session_folder, protocol, side,
           if(object_key LIKE 'exercises/%', split_part(object_key, '/', 2), NULL) AS exercise_id,
           sum(reports) AS reports, count(DISTINCT unit) AS units,
           count(DISTINCT object_key) AS files
    FROM per_file GROUP BY ALL
"""


def dis_frame_headers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Decode the common header of every DIS frame."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.decode_frame_headers(objects_df)


def dis_type_histogram(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Aggregate DIS traffic by exercise and message type."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.compute_type_histogram(objects_df)


def dis_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Quarantine every undecodable DIS byte range with its rejection reason."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    with Store(spark, out_dir).change() as version:
        return version.replace(
            DIS_QUARANTINE, dis_messages.find_rejected_frames(objects_df)
        )


def dis_entity_states(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Decode full entity states: identity, motion, orientation, dead reckoning and marking."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.messages(objects_df, dis_layouts.ENTITY_STATE)


def dis_entity_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Decode the compact entity state update messages."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.messages(objects_df, dis_layouts.ENTITY_UPDATE)


def dis_fires(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Decode weapon fire messages."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.messages(objects_df, dis_layouts.FIRE)


def dis_detonations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Decode detonation messages."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.messages(objects_df, dis_layouts.DETONATION)


def dis_collisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Decode collision messages."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.messages(objects_df, dis_layouts.COLLISION)


def dis_transmitters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Decode the fixed fields of radio transmitter messages."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.messages(objects_df, dis_layouts.TRANSMITTER)


def dis_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Decode radio signal messages, including their payload bytes."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.decode_signals(objects_df)


def dis_variable_parameters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Decode the parameter records of entity states, updates and detonations, one per row."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.decode_variable_parameters(objects_df)


def dis_set_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Decode the fixed and variable datums of set-data messages, one per row."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.decode_set_data(objects_df)


def dis_emission_beams(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Decode the beams of electromagnetic emission messages, with their tracked targets."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.decode_emission_beams(objects_df)


def dis_event_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Convert DIS timestamps, which roll over every hour, to absolute event times."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return dis_messages.compute_event_times(objects_df)


def protobuf_frames(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Store and return all protobuf frames with their type; invalid ones are also quarantined."""
    objects_df = read_recordings(spark, data_dir, out_dir, limits, "PROTO")
    files_df = recordings.files(objects_df, "PROTO", "object_key")
    with Store(spark, out_dir).change() as version:
        frames_df = version.replace(
            "protobuf_frames", protobuf.parse_frames(files_df, limits.body_bytes)
        )
        version.replace(PROTOBUF_QUARANTINE, frames_df.filter(F.col("status") != "ok"))
    return frames_df


def query_recordings(
    spark: SparkSession,
    sql: str,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Run a SQL query over ``lake_objects`` with the ``sql_functions`` decoders registered.

    ``content`` is null for files that exceed the size limit.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    objects_df = workspace.objects(limits)
    workspace.note_oversized(objects_df, limits, "DIS", "PROTO")
    objects_df = objects_df.withColumn(
        "content", F.when(~limits.is_oversized(), F.col("content"))
    )
    sql_functions.register(spark, limits.body_bytes)
    escaped_sql = sql.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH lake_objects AS (TABLE {{objects}}) ({escaped_sql}\n)",
        objects=objects_df,
    )


def sql_recording_sides(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Count reports, units and files per session and side, using SQL over the raw recordings."""
    return query_recordings(spark, RECORDING_SIDES, data_dir, out_dir, limits)
