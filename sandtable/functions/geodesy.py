"""Closed-form position and attitude conversions on the WGS 84 ellipsoid.

Earth-centred (ECEF) vectors are in metres. Angles are in radians unless a name or docstring
says degrees.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions.columns import ColumnOrName, to_column
from sandtable.functions.vectors import Vector

# The ellipsoid's semi-axes, in metres.
SEMI_MAJOR = 6378137.0
SEMI_MINOR = 6356752.3142
ECCENTRICITY_SQUARED = 1 - (SEMI_MINOR / SEMI_MAJOR) ** 2
SECOND_ECCENTRICITY_SQUARED = (SEMI_MAJOR / SEMI_MINOR) ** 2 - 1

# Plausible range for an entity's distance from the earth's centre, in metres.
VALID_RADIUS_RANGE = (6_300_000, 6_500_000)

# Somigliana normal gravity formula: equatorial gravity in m/s^2 and the two coefficients.
EQUATOR_GRAVITY = 9.7803267715
GRAVITY_K = 0.001931851353
GRAVITY_E2 = 0.0066943800229


class Geodetic(NamedTuple):
    """Latitude and longitude in radians, and altitude in metres above the ellipsoid."""

    latitude: Column
    longitude: Column
    altitude: Column

    @classmethod
    def from_degrees(
        cls, latitude: ColumnOrName, longitude: ColumnOrName, altitude: ColumnOrName
    ) -> Geodetic:
        """Create a position from a latitude and longitude in degrees."""
        return cls(F.radians(latitude), F.radians(longitude), to_column(altitude))

    @classmethod
    def from_text(cls, text: str) -> Geodetic:
        """Parse a literal position from ``longitude latitude height``, in degrees and metres."""
        longitude, latitude, altitude = (F.lit(float(part)) for part in text.split())
        return cls.from_degrees(latitude, longitude, altitude)


class Axes(NamedTuple):
    """A right-handed orthonormal basis, with each axis expressed in the parent frame."""

    x: Vector
    y: Vector
    z: Vector

    @classmethod
    def named(cls, prefix: str) -> Axes:
        """Create axes from the columns that ``columns`` produced with this prefix."""
        return cls(*(Vector.named(f"{prefix}{axis}") for axis in "xyz"))

    def columns(self, prefix: str) -> dict[str, Column]:
        """Return the nine components for ``withColumns``, to keep downstream expressions small."""
        return {
            name: component
            for axis, vector in zip("xyz", self)
            for name, component in vector.columns(f"{prefix}{axis}").items()
        }

    def to_inner(self, vector: Vector) -> Vector:
        """Transform a vector from the parent frame to this frame."""
        return Vector(*(axis.dot(vector) for axis in self))

    def to_outer(self, vector: Vector) -> Vector:
        """Transform a vector from this frame to the parent frame."""
        return self.x * vector.x + self.y * vector.y + self.z * vector.z


def is_placed(location: Vector) -> Column:
    """Check whether a location is finite, near the surface and off the polar axis."""
    return location.length().between(*VALID_RADIUS_RANGE) & (
        (location.x != 0) | (location.y != 0)
    )


def to_ecef(position: Geodetic) -> Vector:
    """Convert a geodetic position to ECEF coordinates."""
    sin_lat = F.sin(position.latitude)
    prime_vertical_radius = SEMI_MAJOR / F.sqrt(
        1 - ECCENTRICITY_SQUARED * sin_lat * sin_lat
    )
    xy_radius = (prime_vertical_radius + position.altitude) * F.cos(position.latitude)
    return Vector(
        xy_radius * F.cos(position.longitude),
        xy_radius * F.sin(position.longitude),
        (prime_vertical_radius * (1 - ECCENTRICITY_SQUARED) + position.altitude)
        * sin_lat,
    )


def to_geodetic(location: Vector) -> Geodetic:
    """Convert ECEF coordinates to a geodetic position. Not valid near the earth's centre.

    Uses one iteration of Bowring's formula (1976), with an initial estimate that is exact on the
    surface. Latitude is accurate to 1e-14 radians within 150 km of the surface, and to 1e-12
    within 1000 km.
    """
    x, y, z = location
    xy_radius = F.sqrt(x * x + y * y)
    norm_radius = F.sqrt((xy_radius / SEMI_MAJOR) ** 2 + (z / SEMI_MINOR) ** 2)
    reduced_lat = F.atan2(
        SEMI_MINOR * z * norm_radius,
        SEMI_MAJOR * xy_radius * (norm_radius - ECCENTRICITY_SQUARED),
    )
    latitude = F.atan2(
        z + SECOND_ECCENTRICITY_SQUARED * SEMI_MINOR * F.sin(reduced_lat) ** 3,
        xy_radius - ECCENTRICITY_SQUARED * SEMI_MAJOR * F.cos(reduced_lat) ** 3,
    )
    sin_lat = F.sin(latitude)
    surface_offset = SEMI_MAJOR * F.sqrt(1 - ECCENTRICITY_SQUARED * sin_lat**2)
    return Geodetic(
        latitude,
        F.atan2(y, x),
        xy_radius * F.cos(latitude) + z * sin_lat - surface_offset,
    )


def gravity(latitude: ColumnOrName) -> Column:
    """Compute normal gravity on the ellipsoid, in m/s^2."""
    sin_squared = F.sin(latitude) ** 2
    return (
        EQUATOR_GRAVITY
        * (1 + GRAVITY_K * sin_squared)
        / F.sqrt(1 - GRAVITY_E2 * sin_squared)
    )


def ned_axes(latitude: ColumnOrName, longitude: ColumnOrName) -> Axes:
    """Return the north-east-down (NED) axes at a position as ECEF vectors."""
    sin_lat = F.sin(latitude)
    cos_lat = F.cos(latitude)
    sin_lon = F.sin(longitude)
    cos_lon = F.cos(longitude)
    return Axes(
        Vector(-sin_lat * cos_lon, -sin_lat * sin_lon, cos_lat),
        Vector(-sin_lon, cos_lon, F.lit(0.0)),
        Vector(-cos_lat * cos_lon, -cos_lat * sin_lon, -sin_lat),
    )


def range_and_bearing(ned: Vector) -> Vector:
    """Convert a NED vector to range, azimuth and elevation, with both angles in degrees."""
    north, east, down = ned
    elevation = F.atan2(0.0 - down, F.sqrt(north * north + east * east))
    return Vector(ned.length(), F.degrees(F.atan2(east, north)), F.degrees(elevation))


def euler_to_axes(angles: Vector) -> Axes:
    """Convert intrinsic Z-Y-X Euler angles (yaw, pitch, roll) to rotated axes."""
    sin_z, sin_y, sin_x = (F.sin(angle) for angle in angles)
    cos_z, cos_y, cos_x = (F.cos(angle) for angle in angles)
    pre_roll_y = Vector(-sin_z, cos_z, F.lit(0.0))
    pre_roll_z = Vector(cos_z * sin_y, sin_z * sin_y, cos_y)
    return Axes(
        Vector(cos_z * cos_y, sin_z * cos_y, -sin_y),
        pre_roll_y * cos_x + pre_roll_z * sin_x,
        pre_roll_z * cos_x - pre_roll_y * sin_x,
    )


def axes_to_euler(axes: Axes) -> Vector:
    """Convert axes to Euler angles. This is the inverse of ``euler_to_axes``.

    Roll is measured from the y axis after applying yaw, so the three angles stay consistent even
    in gimbal lock, when the x axis points straight up or down.
    """
    forward = axes.x
    yaw = F.atan2(forward.y, forward.x)
    pitch = F.atan2(-forward.z, F.sqrt(forward.x**2 + forward.y**2))
    sin_yaw, cos_yaw = F.sin(yaw), F.cos(yaw)
    roll = F.atan2(
        axes.z.x * sin_yaw - axes.z.y * cos_yaw, axes.y.y * cos_yaw - axes.y.x * sin_yaw
    )
    return Vector(yaw, pitch, roll)
