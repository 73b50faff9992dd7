"""Track analysis. A track is one entity's located states in one session folder, in recording order.

A track can span thousands of files, so no operator here sorts a whole track in one
task. Sorting is done per file, and file size is bounded by the loader's limit.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandtable.functions import geodesy, keys
from sandtable.functions.columns import last_non_null, fill_null
from sandtable.functions.dis_layouts import ENTITY_STATE, ENTITY_UPDATE
from sandtable.functions.dis_text import id_text, marking_text, type_text
from sandtable.functions.times import HOUR_MS, dis_timestamp_to_millis
from sandtable.functions.vectors import Vector
from sandtable.operators import recordings
from sandtable.operators.analysis.positions import (
    decode_located_states,
    with_geodetic,
    with_local_axes,
)
from sandtable.operators.dis_messages import LOCATION_COLUMNS
from sandtable.operators.ordered import RunningFirst, RunningSum, add_running_aggregates
from sandtable.operators.wire import dis
from sandtable.sources.scratch import materialize

TRACK_KEY = ["entity", "session_folder"]

# Minimum and maximum gap between two states, in milliseconds, for a prediction to be meaningful.
PREDICTION_GAP_MS = (1, 60_000)


def compute_local_tracks(objects: DataFrame) -> DataFrame:
    """Compute each point's NED offset, range and bearing from the first point of its track."""
    files = recordings.files(
        objects, "DIS", "object_key", "session_folder", "file_order"
    )
    points = add_running_aggregates(
        materialize(decode_located_states(files, ["entity"])),
        TRACK_KEY,
        "file_order",
        ["byte_offset"],
        point_no=RunningSum(F.lit(1)),
        origin=RunningFirst(F.struct("x", "y", "z")),
    )
    points, local_axes = with_local_axes(with_geodetic(points, "origin."))
    offset = local_axes.to_inner(Vector.named() - Vector.named("origin."))
    # Adding 0.0 normalizes -0.0, which would otherwise make the origin's azimuth point south.
    points = points.select(
        "*",
        *Vector(*(component + 0.0 for component in offset)).alias(
            "north", "east", "down"
        ),
    )
    polar = geodesy.range_and_bearing(Vector.of("north", "east", "down"))
    return points.select(
        *LOCATION_COLUMNS,
        id_text("entity").alias("entity"),
        "point_no",
        "north",
        "east",
        "down",
        *polar.alias("range_m", "azimuth", "elevation"),
    )


def _summarize_steps(
    objects: DataFrame,
    fields: Sequence[str],
    step_metric: Callable[[str, str], Column],
    max_exprs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each track to its ``points`` count, ``first`` and ``last`` state, and step statistics.

    ``step_metric`` takes the struct column names of two consecutive states and returns a nullable
    measurement. Steps within a file are aggregated per file; steps across files are computed from
    those aggregates. ``max_exprs`` are expressions over ``state`` to take the maximum of.
    """
    states = decode_located_states(
        recordings.files(objects, "DIS", "object_key"), ["entity", *fields]
    )
    file_window = Window.partitionBy("entity", "object_key").orderBy("byte_offset")
    file_stats = (
        states.select(
            "entity", *LOCATION_COLUMNS, F.struct("x", "y", "z", *fields).alias("state")
        )
        .withColumn("before", F.lag("state").over(file_window))
        .withColumn("step", step_metric("before", "state"))
        .groupBy("entity", "object_key")
        .agg(
            F.count("*").alias("points"),
            F.min_by("state", "byte_offset").alias("first"),
            F.max_by("state", "byte_offset").alias("last"),
            F.count("step").alias("steps"),
            F.sum("step").alias("total"),
            F.max("step").alias("longest"),
            *[F.max(expr).alias(name) for name, expr in max_exprs.items()],
        )
        .withColumns(
            {
                "session_folder": keys.parent("object_key"),
                "file_order": keys.file_order("object_key"),
            }
        )
    )
    track_window = Window.partitionBy(*TRACK_KEY).orderBy("file_order")
    return (
        file_stats.withColumn("before", F.lag("last").over(track_window))
        .withColumn("step", step_metric("before", "first"))
        .groupBy(*TRACK_KEY)
        .agg(
            F.sum("points").alias("points"),
            F.min_by("first", "file_order").alias("first"),
            F.max_by("last", "file_order").alias("last"),
            (F.sum("steps") + F.count("step")).alias("steps"),
            F.sum(fill_null("total", 0.0) + fill_null("step", 0.0)).alias("total"),
            F.max(F.greatest("longest", "step")).alias("longest"),
            *[F.max(name).alias(name) for name in max_exprs],
        )
        .withColumn("entity", id_text("entity"))
    )


def _distance(start: str, end: str) -> Column:
    return Vector.named(f"{start}.").distance(Vector.named(f"{end}."))


def summarize_tracks(objects: DataFrame) -> DataFrame:
    """Compute the path length, displacement and maximum speed of each track."""
    velocity = Vector.named("state.v")
    max_exprs = {"max_speed": F.when(velocity.is_finite(), velocity.length())}
    fields = ["force_id", "entity_type", "vx", "vy", "vz"]
    return _summarize_steps(objects, fields, _distance, max_exprs).select(
        "session_folder",
        "entity",
        "points",
        "last.force_id",
        type_text("last.entity_type").alias("entity_type"),
        F.col("total").alias("path_m"),
        _distance("first", "last").alias("displacement_m"),
        "max_speed",
    )


def _prediction_error(start: str, end: str) -> Column:
    elapsed_ms = dis_timestamp_to_millis(
        f"{end}.pdu_timestamp"
    ) - dis_timestamp_to_millis(f"{start}.pdu_timestamp")
    gap_ms = F.pmod(elapsed_ms, F.lit(HOUR_MS))
    velocity = Vector.named(f"{start}.v")
    predicted = Vector.named(f"{start}.") + velocity * (gap_ms / 1000)
    is_valid_pair = gap_ms.between(*PREDICTION_GAP_MS) & velocity.is_finite()
    return F.when(is_valid_pair, predicted.distance(Vector.named(f"{end}.")))


def compute_dead_reckoning_errors(objects: DataFrame) -> DataFrame:
    """Compute each track's error against positions extrapolated from the previous velocity."""
    tracks = _summarize_steps(
        objects, ["pdu_timestamp", "vx", "vy", "vz"], _prediction_error, {}
    )
    return tracks.filter("steps > 0").selectExpr(
        "session_folder",
        "entity",
        "steps AS pairs",
        "total / steps AS mean_error_m",
        "longest AS max_error_m",
    )


def get_final_states(objects: DataFrame) -> DataFrame:
    """Return each entity's latest state per session, merging full states and partial updates."""
    identity_cols = ("force_id", "entity_type", "marking")
    motion_cols = ("x", "y", "z", "appearance")
    frames = dis.decode(
        recordings.files(objects, "DIS", "session_folder", "file_order"),
        [ENTITY_STATE, ENTITY_UPDATE],
        ["pdu_type", "entity", *identity_cols, *motion_cols],
    )
    is_full_state = F.col("pdu_type") == ENTITY_STATE
    sort_key = recordings.recording_sort_key()
    merged = frames.groupBy(*TRACK_KEY).agg(
        F.count_if(is_full_state).alias("full_states"),
        F.count_if(~is_full_state).alias("updates"),
        last_non_null(F.when(is_full_state, F.struct(*identity_cols)), sort_key).alias(
            "identity"
        ),
        F.max_by(F.struct(*motion_cols), sort_key).alias("motion"),
    )
    return merged.select(
        "session_folder",
        id_text("entity").alias("entity"),
        "full_states",
        "updates",
        "identity.force_id",
        type_text("identity.entity_type").alias("entity_type"),
        marking_text("identity.marking").alias("marking"),
        "motion.*",
    )
