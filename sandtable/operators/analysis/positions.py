"""Convert recorded positions and attitudes to other coordinate systems."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandtable.functions import geodesy, utm
from sandtable.functions.columns import is_finite
from sandtable.functions.dis_layouts import ENTITY_STATE
from sandtable.functions.dis_text import id_text
from sandtable.functions.geodesy import Axes, Geodetic
from sandtable.functions.vectors import Vector
from sandtable.operators import recordings
from sandtable.operators.dis_messages import LOCATION_COLUMNS
from sandtable.operators.wire import dis, protobuf

# Longitude is arbitrary on the polar axis; this value matches existing reports.
POLE_LONGITUDE = 69.0
CELLS_PER_DEGREE = 100

ORIENTATION_COLUMNS = ("psi", "theta", "phi")
ATTITUDE_COLUMNS = ("yaw", "pitch", "roll")


def decode_located_states(files: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Decode ``x``, ``y``, ``z`` and the given fields of entity states with a valid location."""
    states = dis.decode(files, [ENTITY_STATE], ["x", "y", "z", *fields])
    return states.filter(geodesy.is_placed(Vector.named()))


def with_geodetic(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``latitude``, ``longitude`` (radians) and ``altitude`` computed from an ECEF vector."""
    return df.withColumns(geodesy.to_geodetic(Vector.named(prefix))._asdict())


def with_local_axes(df: DataFrame) -> tuple[DataFrame, Axes]:
    """Add the NED axes at ``latitude`` and ``longitude``; also return references to those columns."""
    axes = geodesy.ned_axes("latitude", "longitude")
    return df.withColumns(axes.columns("local_")), Axes.named("local_")


def _convert_angles(
    df: DataFrame,
    angles: Vector,
    convert: Callable[[Axes, Vector], Vector],
    output_cols: Sequence[str],
) -> DataFrame:
    axes_df, local_axes = with_local_axes(
        df.withColumns(geodesy.euler_to_axes(angles).columns("body_"))
    )
    axes = Axes(*(convert(local_axes, axis) for axis in Axes.named("body_")))
    return axes_df.select(
        *df.drop(*output_cols).columns, *geodesy.axes_to_euler(axes).alias(*output_cols)
    )


def with_attitude(df: DataFrame, orientation: Vector) -> DataFrame:
    """Add local ``yaw``, ``pitch`` and ``roll`` for an ECEF orientation.

    Requires ``latitude`` and ``longitude`` columns. All angles are in radians.
    """
    return _convert_angles(df, orientation, Axes.to_inner, ATTITUDE_COLUMNS)


def with_orientation(df: DataFrame, attitude: Vector) -> DataFrame:
    """Add ECEF ``psi``, ``theta`` and ``phi``. This is the inverse of ``with_attitude``."""
    return _convert_angles(df, attitude, Axes.to_outer, ORIENTATION_COLUMNS)


def _select_dis_files(objects: DataFrame) -> DataFrame:
    return recordings.files(objects, "DIS", "object_key")


def compute_geodetic_positions(objects: DataFrame) -> DataFrame:
    """Compute each state's latitude, longitude and altitude, or null if its location is invalid."""
    x, y, z = location = Vector.named()
    on_polar_axis = (x == 0) & (y == 0) & (z != 0) & is_finite(z)
    kind = (
        F.when(geodesy.is_placed(location), "placed")
        .when(on_polar_axis, "pole")
        .otherwise("invalid")
    )
    is_placed = F.col("position_kind") == "placed"
    is_pole = F.col("position_kind") == "pole"
    coordinate_exprs = {
        "latitude": (F.degrees("latitude"), F.signum(z) * 90),
        "longitude": (F.degrees("longitude"), POLE_LONGITUDE),
        "altitude": (F.col("altitude"), F.round(F.abs(z) - geodesy.SEMI_MINOR, 2)),
    }
    states = dis.decode(
        _select_dis_files(objects), [ENTITY_STATE], ["entity", "x", "y", "z"]
    )
    return with_geodetic(states.withColumn("position_kind", kind)).select(
        *LOCATION_COLUMNS,
        id_text("entity").alias("entity"),
        "position_kind",
        *[
            F.when(is_placed, placed_value).when(is_pole, pole_value).alias(name)
            for name, (placed_value, pole_value) in coordinate_exprs.items()
        ],
    )


def compute_attitudes(objects: DataFrame) -> DataFrame:
    """Compute yaw, pitch and roll in degrees, relative to the local horizon, for located states."""
    orientation = Vector.of(*ORIENTATION_COLUMNS)
    states = decode_located_states(
        _select_dis_files(objects), ["entity", *ORIENTATION_COLUMNS]
    )
    return with_attitude(
        with_geodetic(states.filter(orientation.is_finite())), orientation
    ).select(
        *LOCATION_COLUMNS,
        id_text("entity").alias("entity"),
        *[F.degrees(name).alias(name) for name in ATTITUDE_COLUMNS],
    )


def compute_utm_positions(objects: DataFrame) -> DataFrame:
    """Compute the UTM zone, easting, northing and scale factor of each located state."""
    latitude = F.degrees("latitude")
    longitude = F.degrees("longitude")
    sphere_point = utm.project_to_sphere(latitude, longitude, F.col("zone_no"))
    utm_point = utm.sphere_to_utm(
        utm.ProjectedPoint(*map(F.col, utm.ProjectedPoint._fields))
    )
    return (
        with_geodetic(decode_located_states(_select_dis_files(objects)))
        .withColumn("zone_no", utm.zone_number(latitude, longitude))
        .withColumns(sphere_point._asdict())
        .select(
            *LOCATION_COLUMNS,
            F.concat("zone_no", utm.band_letter(latitude)).alias("zone"),
            utm_point.east.alias("easting"),
            utm_point.north.alias("northing"),
            utm_point.scale.alias("scale_factor"),
        )
    )


def _decode_located_updates(
    files: DataFrame, max_body_bytes: int | None, *fields: str
) -> DataFrame:
    selected_fields = ["has_position", "latitude", "longitude", *fields]
    updates = protobuf.decode(files, selected_fields, longest=max_body_bytes)
    return updates.filter(
        "has_position AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )


def _decode_unit_positions(
    objects: DataFrame, fields: Sequence[str], max_body_bytes: int | None
) -> DataFrame:
    """Decode located updates, with positions in radians and as ECEF ``x``, ``y``, ``z``."""
    files = recordings.files(objects, "PROTO", "object_key")
    position = Geodetic.from_degrees("latitude", "longitude", "height")
    updates = _decode_located_updates(files, max_body_bytes, "height", *fields).filter(
        is_finite("height")
    )
    return updates.withColumns(position._asdict() | geodesy.to_ecef(position).columns())


def compute_knowledge_locations(
    objects: DataFrame, scene_origin: str, max_body_bytes: int | None = None
) -> DataFrame:
    """Convert protobuf positions to ECEF metres, both absolute and relative to the scene origin."""
    scene_offset = Vector.named() - geodesy.to_ecef(Geodetic.from_text(scene_origin))
    return _decode_unit_positions(objects, ["knowledge_id"], max_body_bytes).select(
        *LOCATION_COLUMNS,
        "knowledge_id",
        *Vector.named(),
        *scene_offset.alias("scene_x", "scene_y", "scene_z"),
        geodesy.gravity("latitude").alias("gravity"),
    )


def compute_knowledge_poses(
    objects: DataFrame, max_body_bytes: int | None = None
) -> DataFrame:
    """Compute each protobuf unit's DIS orientation, assuming it is level, and its position in 1 s."""
    level_attitude = Vector(F.radians(F.col("heading") % 360), F.lit(0.0), F.lit(0.0))
    forward_axis = geodesy.euler_to_axes(Vector.of(*ORIENTATION_COLUMNS)).x
    next_position = Vector.named() + forward_axis * F.col("speed")
    return with_orientation(
        _decode_unit_positions(objects, ["heading", "speed"], max_body_bytes),
        level_attitude,
    ).select(
        *LOCATION_COLUMNS,
        *ORIENTATION_COLUMNS,
        *next_position.alias("ahead_x", "ahead_y", "ahead_z"),
    )


def compute_point_density(
    objects: DataFrame, max_body_bytes: int | None = None
) -> DataFrame:
    """Count DIS and protobuf points per exercise and grid cell."""

    def to_grid_cell(latitude: Column, longitude: Column) -> list[Column]:
        return [
            F.floor(degrees * CELLS_PER_DEGREE).cast("int").alias(name)
            for degrees, name in ((latitude, "lat_cell"), (longitude, "lon_cell"))
        ]

    states = with_geodetic(
        decode_located_states(
            recordings.select_exercise_files(objects, "DIS"), ["entity"]
        )
    )
    updates = _decode_located_updates(
        recordings.select_exercise_files(objects, "PROTO"), max_body_bytes
    )
    dis_points = states.select(
        "exercise_id",
        *to_grid_cell(F.degrees("latitude"), F.degrees("longitude")),
        "entity",
    )
    protobuf_points = updates.select(
        "exercise_id", *to_grid_cell(updates.latitude, updates.longitude)
    )
    points = dis_points.unionByName(protobuf_points, allowMissingColumns=True)
    return points.groupBy("exercise_id", "lat_cell", "lon_cell").agg(
        F.count("entity").alias("dis_points"),
        F.count_if(F.isnull("entity")).alias("protobuf_points"),
        F.count_distinct("entity").alias("dis_entities"),
    )
