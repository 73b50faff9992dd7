"""Universal Transverse Mercator zones and coordinates. Angles are in degrees."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandtable.functions.geodesy import ECCENTRICITY_SQUARED, SEMI_MAJOR, SEMI_MINOR

CENTRAL_SCALE = 0.9996
FALSE_EASTING = 500_000.0

# Letters of the eight-degree latitude bands from 80 degrees south to 80 degrees north.
BAND_LETTERS = "CDEFGHJKLMNPQRSTUVWX"

# Exceptions to the six-degree zone grid (Norway, Svalbard), as (south, north, west, east, zone).
IRREGULAR_ZONES = (
    (56, 64, 3, 12, 32),
    (72, 84, 0, 9, 31),
    (72, 84, 9, 21, 33),
    (72, 84, 21, 33, 35),
    (72, 84, 33, 42, 37),
)

# Krueger's series in the third flattening, as given by Karney (2011).
_N = (SEMI_MAJOR - SEMI_MINOR) / (SEMI_MAJOR + SEMI_MINOR)
_RADIUS = CENTRAL_SCALE * SEMI_MAJOR / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_SERIES = {
    2: _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    4: 13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    6: 61 * _N**3 / 240 - 103 * _N**4 / 140,
}


class ProjectedPoint(NamedTuple):
    """Transverse Mercator coordinates and the point scale factor."""

    east: Column
    north: Column
    scale: Column


def zone_number(latitude: Column, longitude: Column) -> Column:
    """Return the UTM zone number of a position."""
    zone_overrides = [
        F.when(
            (latitude >= south)
            & (latitude < north)
            & (longitude >= west)
            & (longitude < east),
            zone,
        )
        for south, north, west, east, zone in IRREGULAR_ZONES
    ]
    return F.coalesce(*zone_overrides, F.floor((longitude + 180) / 6) + 1).cast("int")


def band_letter(latitude: Column) -> Column:
    """Return the latitude band letter, or ``Z`` if the latitude is outside all bands."""
    band = (F.floor((latitude + 80) / 8) + 1).cast("int")
    letter = F.lit(BAND_LETTERS).substr(band, F.lit(1))
    return F.when(band.between(1, len(BAND_LETTERS)), letter).otherwise("Z")


def project_to_sphere(
    latitude: Column, longitude: Column, zone: Column
) -> ProjectedPoint:
    """Compute the zone's transverse Mercator coordinates on the conformal unit sphere.

    This is the first step of the UTM projection.
    """
    eccentricity = math.sqrt(ECCENTRICITY_SQUARED)
    lat_rad = F.radians(latitude)
    delta_lon = F.radians(longitude - (zone * 6 - 183))
    correction = eccentricity * F.atanh(eccentricity * F.sin(lat_rad))
    tan_conformal_lat = F.tan(lat_rad) * F.cosh(correction) - F.sinh(
        correction
    ) / F.cos(lat_rad)
    denominator = F.sqrt(tan_conformal_lat**2 + F.cos(delta_lon) ** 2)
    return ProjectedPoint(
        F.asinh(F.sin(delta_lon) / denominator),
        F.atan2(tan_conformal_lat, F.cos(delta_lon)),
        F.sqrt(1 + (1 - ECCENTRICITY_SQUARED) * F.tan(lat_rad) ** 2) / denominator,
    )


def sphere_to_utm(point: ProjectedPoint) -> ProjectedPoint:
    """Convert the output of ``project_to_sphere`` to UTM coordinates in metres.

    No false northing is applied, so northings in the southern hemisphere are negative.
    """
    east = point.east
    north = point.north
    scale_p = F.lit(1.0)
    scale_q = F.lit(0.0)
    for order, coefficient in _SERIES.items():
        sine = F.sin(point.north * order)
        cosine = F.cos(point.north * order)
        sinh = F.sinh(point.east * order)
        cosh = F.cosh(point.east * order)
        east += coefficient * cosine * sinh
        north += coefficient * sine * cosh
        scale_p += order * coefficient * cosine * cosh
        scale_q += order * coefficient * sine * sinh
    scale = _RADIUS / SEMI_MAJOR * point.scale * F.sqrt(scale_p**2 + scale_q**2)
    return ProjectedPoint(FALSE_EASTING + _RADIUS * east, _RADIUS * north, scale)
