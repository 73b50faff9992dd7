"""Resample all tracks to a common clock for playback, by default once per second."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandtable.functions import geodesy, keys
from sandtable.functions.dis_text import id_text
from sandtable.functions.times import floor_div
from sandtable.functions.vectors import Vector
from sandtable.operators import dis_messages
from sandtable.operators.analysis.tracks import TRACK_KEY
from sandtable.sources.scratch import materialize

MAX_GAP_MS = 60_000
TICK_MS = 1000

_GAPS_PER_CHUNK = 10


def interpolate_positions(
    objects: DataFrame, tick_ms: int = TICK_MS, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Resample each track at every tick on a point or between two at most ``max_gap_ms`` apart.

    Positions between points are linearly interpolated. ``force_id`` comes from the previous point,
    and ``age_ms`` is the time since that point. Points with the same timestamp are deduplicated,
    keeping the last one recorded.

    Tracks are partitioned into time chunks so that no single task sorts a long track. A point within
    ``max_gap_ms`` of the previous chunk is also copied there, to end that chunk's last segment.
    """
    frames = materialize(
        dis_messages.decode_timestamped_frames(objects, ["entity", "force_id", *"xyz"])
    )
    points = dis_messages.with_event_times(frames).filter(
        geodesy.is_placed(Vector.named())
    )
    event_ms = F.col("event_ms")
    chunk_ms = max(max_gap_ms, MAX_GAP_MS) * _GAPS_PER_CHUNK
    chunks = F.sequence(
        floor_div(event_ms - max_gap_ms, chunk_ms), floor_div(event_ms, chunk_ms)
    )
    points = points.select(
        keys.parent("object_key").alias("session_folder"),
        F.struct(keys.file_order("object_key"), "byte_offset").alias("recorded"),
        *["entity", "force_id", "event_ms", *"xyz"],
        F.explode(chunks).alias("chunk"),
    )
    chunk_window = Window.partitionBy(*TRACK_KEY, "chunk").orderBy(event_ms, "recorded")
    points = points.withColumn(
        "is_overtaken", F.lead(event_ms).over(chunk_window).eqNullSafe(event_ms)
    )
    next_point = F.lead(F.struct(event_ms, *"xyz")).over(chunk_window)
    segments = points.filter("NOT is_overtaken").withColumn("next", next_point)

    gap_ms = F.col("next.event_ms") - event_ms
    age_ms = F.col("tick") * tick_ms - event_ms
    end_ms = F.when(gap_ms <= max_gap_ms, F.col("next.event_ms") - 1).otherwise(
        event_ms
    )
    first_tick = -floor_div(-event_ms, tick_ms)
    last_tick = floor_div(end_ms, tick_ms)
    segments = segments.filter(
        (F.col("chunk") == floor_div(event_ms, chunk_ms)) & (first_tick <= last_tick)
    )

    def interpolate_axis(axis: str) -> Column:
        offset = (F.col(f"next.{axis}") - F.col(axis)) * (age_ms / gap_ms)
        return (
            F.when(age_ms == 0, F.col(axis)).otherwise(F.col(axis) + offset).alias(axis)
        )

    return segments.withColumn(
        "tick", F.explode(F.sequence(first_tick, last_tick))
    ).select(
        "session_folder",
        id_text("entity").alias("entity"),
        F.timestamp_millis(F.col("tick") * tick_ms).alias("tick_at"),
        "force_id",
        *map(interpolate_axis, "xyz"),
        age_ms.alias("age_ms"),
    )
