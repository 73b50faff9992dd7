"""After-action analysis jobs over all recordings in the data lake.

Given an ``out_dir``, a job reads the lake with the links, deletes and recordings saved there
applied. Recordings that exceed ``limits`` are tracked; ``lake.list_skipped_inputs`` lists them.
"""

from pyspark.sql import DataFrame, SparkSession

from sandtable.operators.analysis import (
    encounters,
    engagements,
    knowledge,
    learning,
    playback,
    positions,
    radio,
    tracks,
)
from sandtable.operators.limits import PLATFORM_LIMITS, Limits
from sandtable.sources.workspace import read_recordings

# Longitude, latitude and height of the scene coordinate system's origin.
DEFAULT_SCENE_ORIGIN = "-50 -25 100"


def geo_entity_positions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Convert recorded ECEF locations to latitude, longitude and altitude."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return positions.compute_geodetic_positions(recordings_df)


def geo_entity_attitudes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Convert recorded ECEF orientations to local heading, pitch and roll."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return positions.compute_attitudes(recordings_df)


def geo_utm_positions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Convert recorded locations to UTM zones and coordinates."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return positions.compute_utm_positions(recordings_df)


def geo_local_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Convert each track to local north-east-down (NED), with range and bearing from its start."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return tracks.compute_local_tracks(recordings_df)


def geo_knowledge_ecef(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scene_origin: str = DEFAULT_SCENE_ORIGIN,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Convert protobuf unit positions to ECEF and scene metres, to align them with DIS data."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "PROTO")
    return positions.compute_knowledge_locations(
        recordings_df, scene_origin, limits.body_bytes
    )


def geo_knowledge_poses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Convert protobuf headings and speeds to DIS orientation angles and a look-ahead point."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "PROTO")
    return positions.compute_knowledge_poses(recordings_df, limits.body_bytes)


def position_density(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Build an activity heat map per exercise on a shared grid, from both recording formats."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS", "PROTO")
    return positions.compute_point_density(recordings_df, limits.body_bytes)


def entity_track_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Compute the distance travelled and maximum speed per entity and session."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return tracks.summarize_tracks(recordings_df)


def dead_reckoning_error(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Compute each entity's deviation from the position predicted by its last reported velocity."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return tracks.compute_dead_reckoning_errors(recordings_df)


def entity_final_states(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Return each entity's state at the end of its session."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return tracks.get_final_states(recordings_df)


def playback_positions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tick_ms: int = playback.TICK_MS,
    max_gap_ms: int = playback.MAX_GAP_MS,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Resample entity positions to a shared tick interval for session playback."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return playback.interpolate_positions(recordings_df, tick_ms, max_gap_ms)


def close_encounters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_distance_m: float = encounters.MAX_DISTANCE_M,
    max_gap_ms: int = encounters.MAX_GAP_MS,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Find entity pairs from different forces within the given distance and time thresholds."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return encounters.find_close_encounters(recordings_df, max_distance_m, max_gap_ms)


def match_shots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Join each shot to its detonation and return the flight time, distance and result."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return engagements.match_shots(recordings_df)


def force_scoreboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Aggregate shots, ammunition and hits between the forces of each exercise."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return engagements.build_scoreboard(recordings_df)


def engagement_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Find each session's connected components of entities linked by shots or collisions."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return engagements.groups(recordings_df)


def radio_net_usage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Aggregate radio traffic by the frequency that its transmitter was last tuned to."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return radio.summarize_net_usage(recordings_df)


def knowledge_picture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Return the latest known state of each unit per knowledge group."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "PROTO")
    return knowledge.get_latest_unit_states(recordings_df, limits.body_bytes)


def learn_activity_areas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    areas: int = learning.DEFAULT_NUM_AREAS,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Cluster all recorded locations to find the main training areas."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return learning.find_activity_areas(recordings_df, areas)


def learn_entity_domain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = PLATFORM_LIMITS,
) -> DataFrame:
    """Classify entities as air or land from their movement, to flag incorrectly declared types."""
    recordings_df = read_recordings(spark, data_dir, out_dir, limits, "DIS")
    return learning.predict_entity_domains(recordings_df)
