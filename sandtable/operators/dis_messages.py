"""Decode the DIS messages in the object store into human-readable tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandtable.functions import keys
from sandtable.functions.dis_layouts import BODY_LAYOUTS, HEADER, ID, MARKING, TYPE
from sandtable.functions.dis_text import to_hex, id_text, marking_text, type_text
from sandtable.functions.times import (
    clock_difference,
    dis_timestamp_to_millis,
    millis_past_hour,
)
from sandtable.operators import recordings
from sandtable.operators.wire import dis

LOCATION_COLUMNS = ("object_key", "byte_offset")

_TEXT_FORMATTERS = {ID: id_text, TYPE: type_text, MARKING: marking_text}


def _select_dis_files(objects: DataFrame) -> DataFrame:
    return recordings.files(objects, "DIS", "object_key")


def decode_frame_headers(objects: DataFrame) -> DataFrame:
    """Decode every frame's header, complete or not, with its time in milliseconds past the hour."""
    return dis.headers(_select_dis_files(objects)).select(
        *LOCATION_COLUMNS,
        "frame_no",
        *HEADER,
        dis_timestamp_to_millis("pdu_timestamp").alias("clock_ms"),
        "is_whole",
    )


def compute_type_histogram(objects: DataFrame) -> DataFrame:
    """Count frames, bytes and files per exercise and PDU type, with each type's share of frames."""
    per_file_df = dis.count_frames_by_type(
        recordings.select_exercise_files(objects, "DIS", "object_key")
    )
    per_type_df = per_file_df.groupBy("exercise_id", "pdu_type").agg(
        F.sum("frames").alias("frames"),
        F.sum("total_bytes").alias("total_bytes"),
        F.count_distinct("object_key").alias("files"),
    )
    type_names = [
        F.when(F.col("pdu_type") == code, body.name)
        for code, body in BODY_LAYOUTS.items()
    ]
    return per_type_df.select(
        "exercise_id",
        "pdu_type",
        F.coalesce(*type_names, F.lit("Other")).alias("type_name"),
        "frames",
        "total_bytes",
        "files",
        (
            F.col("frames") / F.sum("frames").over(Window.partitionBy("exercise_id"))
        ).alias("share"),
    )


def find_rejected_frames(objects: DataFrame) -> DataFrame:
    """Return every byte range that is not a complete frame, with the rejection reason."""
    return dis.rejects(_select_dis_files(objects))


def messages(objects: DataFrame, pdu_type: int) -> DataFrame:
    """Decode all fixed fields of complete frames of one PDU type, with IDs and types as text."""
    layout = BODY_LAYOUTS[pdu_type].layout
    decoded_df = dis.decode(
        _select_dis_files(objects), [pdu_type], ["pdu_timestamp", *layout]
    )
    return decoded_df.withColumns(
        {
            name: _TEXT_FORMATTERS[field_type](name)
            for name, (_, field_type) in layout.items()
            if field_type in _TEXT_FORMATTERS
        }
    )


def decode_signals(objects: DataFrame) -> DataFrame:
    """Decode radio signal messages, with the payload as a hex string."""
    formatted_cols = {"entity": id_text("entity"), "data_hex": to_hex("data")}
    return (
        dis.signals(_select_dis_files(objects)).withColumns(formatted_cols).drop("data")
    )


def decode_variable_parameters(objects: DataFrame) -> DataFrame:
    """Decode the variable parameter records of entity state, entity update and detonation PDUs."""
    return dis.parameters(_select_dis_files(objects)).withColumn(
        "entity", id_text("entity")
    )


def decode_set_data(objects: DataFrame) -> DataFrame:
    """Decode the fixed and variable datums of Set Data messages, in wire order."""
    is_variable = F.col("is_variable")
    return dis.datums(_select_dis_files(objects)).select(
        *LOCATION_COLUMNS,
        "datum_no",
        id_text("originating_entity").alias("originating_entity"),
        id_text("receiving_entity").alias("receiving_entity"),
        "request_no",
        F.when(is_variable, "variable").when(~is_variable, "fixed").alias("datum_kind"),
        "datum_id",
        F.when(~is_variable, F.col("datum_word")).alias("fixed_value"),
        F.when(is_variable, F.col("datum_word")).alias("bit_length"),
        F.when(is_variable, to_hex("data")).alias("data_hex"),
    )


def decode_emission_beams(objects: DataFrame) -> DataFrame:
    """Decode the beams of emission messages, each with its emitter system and tracked targets."""
    return dis.beams(_select_dis_files(objects)).select(
        *LOCATION_COLUMNS,
        "system_no",
        "beam_no",
        id_text("emitting_entity").alias("emitting_entity"),
        id_text("event").alias("event"),
        "emitter_name",
        "emitter_function",
        "beam_number",
        "frequency",
        "power",
        "pulse_rate",
        "pulse_width",
        "beam_function",
        F.transform("targets", id_text).alias("targets"),
    )


def compute_event_times(objects: DataFrame) -> DataFrame:
    """Compute the absolute time of each timestamped frame whose folder name has a start time."""
    event_time = F.timestamp_millis("event_ms").alias("event_time")
    return with_event_times(decode_timestamped_frames(objects)).select(
        *LOCATION_COLUMNS, "clock_ms", event_time
    )


def decode_timestamped_frames(
    objects: DataFrame, state_fields: Sequence[str] = ()
) -> DataFrame:
    """Decode the frames usable by ``compute_event_times``, with ``state_fields`` for state PDUs."""
    dated_objects_df = objects.filter(
        keys.session_start(keys.parent("object_key")).isNotNull()
    )
    return (
        dis.decode_timestamps(_select_dis_files(dated_objects_df), state_fields)
        .select(
            *LOCATION_COLUMNS,
            dis_timestamp_to_millis("pdu_timestamp").alias("clock_ms"),
            *state_fields,
        )
        .filter("object_key IS NOT NULL AND clock_ms IS NOT NULL")
    )


def with_event_times(frames_df: DataFrame) -> DataFrame:
    """Add ``event_ms`` (epoch milliseconds) to the full output of ``decode_timestamped_frames``.

    DIS timestamps wrap every hour, so each frame resolves to the time nearest the previous frame,
    and the first frame to the time nearest the session start. The deltas are summed within each
    file, so the session-level window only processes one row per file.
    """
    session_start = keys.session_start(keys.parent("object_key"))
    file_window = Window.partitionBy("object_key").orderBy("byte_offset")
    delta_ms = clock_difference(F.lag("clock_ms").over(file_window), "clock_ms")
    frames_df = frames_df.withColumn("step", F.coalesce(delta_ms, F.lit(0)))

    session_window = Window.partitionBy(keys.parent("object_key")).orderBy(
        keys.file_order("object_key")
    )
    previous_clock = F.coalesce(
        F.lag("last_clock").over(session_window), millis_past_hour(session_start)
    )
    file_end_offset_ms = F.sum(F.col("lead_in") + F.col("span")).over(session_window)
    file_starts_df = (
        frames_df.groupBy("object_key")
        .agg(
            F.min_by("clock_ms", "byte_offset").alias("first_clock"),
            F.max_by("clock_ms", "byte_offset").alias("last_clock"),
            F.sum("step").alias("span"),
        )
        .withColumn("lead_in", clock_difference(previous_clock, "first_clock"))
        .select(
            "object_key",
            (F.unix_millis(session_start) + file_end_offset_ms - F.col("span")).alias(
                "start_ms"
            ),
        )
    )
    event_ms = F.col("start_ms") + F.sum("step").over(file_window)
    timestamped_df = frames_df.join(file_starts_df, "object_key").withColumn(
        "event_ms", event_ms
    )
    return timestamped_df.drop("step", "start_ms")
