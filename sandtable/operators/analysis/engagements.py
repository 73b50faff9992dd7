"""Engagement analysis: shot outcomes, per-force scoreboards and groups of engaged entities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import geodesy
from sandtable.functions.columns import (
    first_non_null,
    last_non_null,
    fill_null,
    safe_percent,
)
from sandtable.functions.dis_layouts import COLLISION, DETONATION, ENTITY_STATE, FIRE
from sandtable.functions.dis_text import id_text
from sandtable.functions.times import clock_difference, dis_timestamp_to_millis
from sandtable.functions.vectors import Vector
from sandtable.operators import graph, recordings
from sandtable.operators.wire import dis
from sandtable.sources.scratch import materialize

ENTITY_IMPACT = 1
UNKNOWN_FORCE = -1

_PARTY_COLUMNS = ("firing_entity", "target_entity")


def _is_pdu_type(pdu_type: int) -> Column:
    return F.col("pdu_type") == pdu_type


def _first_frame(pdu_type: int, fields: Sequence[str]) -> Column:
    return first_non_null(
        F.when(_is_pdu_type(pdu_type), F.struct(*fields)),
        recordings.recording_sort_key(),
    )


def match_shots(objects: DataFrame) -> DataFrame:
    """Match each event's first Fire PDU to its first Detonation PDU, keeping unmatched events.

    Both types are decoded in one scan and paired in one aggregation, so duplicates never fan out.
    """
    fields = [*_PARTY_COLUMNS, "pdu_timestamp", "x", "y", "z", "result"]
    files = recordings.files(objects, "DIS", "session_folder", "file_order")
    events = (
        dis.decode(files, [FIRE, DETONATION], ["pdu_type", "event", *fields])
        .groupBy("event", "session_folder")
        .agg(
            F.count_if(_is_pdu_type(FIRE)).alias("fires"),
            F.count_if(_is_pdu_type(DETONATION)).alias("detonations"),
            _first_frame(FIRE, fields).alias("shot"),
            _first_frame(DETONATION, fields).alias("impact"),
        )
    )
    outcome = F.when(F.isnull("shot"), "no_fire").when(
        F.isnull("impact"), "no_detonation"
    )
    flight_ms = clock_difference(
        dis_timestamp_to_millis("shot.pdu_timestamp"),
        dis_timestamp_to_millis("impact.pdu_timestamp"),
    )
    shot_position = Vector.named("shot.")
    impact_position = Vector.named("impact.")
    has_both_positions = geodesy.is_placed(shot_position) & geodesy.is_placed(
        impact_position
    )
    return events.select(
        "session_folder",
        id_text("event").alias("event"),
        "fires",
        "detonations",
        outcome.otherwise("matched").alias("outcome"),
        *[
            id_text(F.coalesce(f"shot.{name}", f"impact.{name}")).alias(name)
            for name in _PARTY_COLUMNS
        ],
        "impact.result",
        flight_ms.alias("flight_ms"),
        F.when(has_both_positions, shot_position.distance(impact_position)).alias(
            "distance_m"
        ),
    )


def build_scoreboard(objects: DataFrame) -> DataFrame:
    """Aggregate shots, rounds and hits by exercise, firing force and target force.

    A single scan reduces the recordings to one row per entity and one per event in each session.
    """
    frames = dis.decode(
        recordings.select_exercise_files(
            objects, "DIS", "session_folder", "file_order"
        ),
        [ENTITY_STATE, FIRE, DETONATION],
        [
            "pdu_type",
            "entity",
            "force_id",
            "event",
            *_PARTY_COLUMNS,
            "quantity",
            "result",
        ],
    )
    entities_and_events = materialize(
        frames.groupBy("entity", "event", "session_folder").agg(
            last_non_null("force_id", recordings.recording_sort_key()).alias("force"),
            _first_frame(FIRE, ["exercise_id", *_PARTY_COLUMNS, "quantity"]).alias(
                "shot"
            ),
            F.bool_or(F.col("result") == ENTITY_IMPACT).alias("hit"),
        )
    )
    pair_stats = (
        entities_and_events.filter(F.isnotnull("shot"))
        .select("session_folder", "shot.*", "hit")
        .groupBy("exercise_id", "session_folder", *_PARTY_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.sum("quantity").alias("fired"),
            F.count_if("hit").alias("hit"),
        )
    )
    for role in ("firing", "target"):
        forces = entities_and_events.filter(F.isnotnull("entity")).selectExpr(
            "session_folder", f"entity AS {role}_entity", f"force AS {role}_force"
        )
        pair_stats = pair_stats.join(
            forces, [f"{role}_entity", "session_folder"], "left"
        )
    force_columns = [
        fill_null(name, UNKNOWN_FORCE).alias(name)
        for name in ("firing_force", "target_force")
    ]
    return pair_stats.groupBy("exercise_id", *force_columns).agg(
        F.sum("n").alias("shots"),
        F.sum("fired").alias("rounds"),
        F.sum("hit").alias("hits"),
        safe_percent(F.sum("hit"), F.sum("n")).alias("hit_percent"),
    )


def groups(
    objects: DataFrame, max_local_edges: int = graph.MAX_LOCAL_EDGES
) -> DataFrame:
    """Find each session's connected components of entities linked by shots or collisions."""
    frames = dis.decode(
        recordings.files(objects, "DIS", "session_folder"),
        [FIRE, DETONATION, COLLISION],
        [*_PARTY_COLUMNS, "issuing_entity", "colliding_entity"],
    )
    src = F.coalesce("firing_entity", "issuing_entity")
    dst = F.coalesce("target_entity", "colliding_entity")
    edges = frames.filter((src != dst) & (src != 0) & (dst != 0)).select(
        F.col("session_folder").alias("graph"),
        F.greatest(id_text(src), id_text(dst)).alias("node"),
        F.least(id_text(src), id_text(dst)).alias("lower"),
    )
    return graph.find_connected_components(edges, max_local_edges).selectExpr(
        "graph AS session_folder",
        "node AS entity",
        "component AS group_id",
        "size AS group_size",
        "degree AS neighbours",
    )
