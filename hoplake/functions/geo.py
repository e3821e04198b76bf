"""Coordinate and distance functions for a spherical Earth model.

Spatial searches use Cartesian coordinates: Euclidean distance increases monotonically with
great-circle distance, and the poles and the antimeridian need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    cos,
    radians,
    regexp_extract,
    sin,
    sqrt,
    translate,
    when,
)

from hoplake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_LENIENT_DEGREES_PATTERN = (
    r"^\s*([-+]?(?:[0-9]+(?:[.,][0-9]*)?|[.,][0-9]+)(?:[eE][-+]?[0-9]+)?)\s*°?\s*\z"
)


def loose_degrees(text: ColumnOrName) -> Column:
    """Parse degrees such as ``+1.5``, ``1,5``, ``-.5``, ``4.15E1`` or `` 7°``; null if invalid."""
    number = regexp_extract(text, _LENIENT_DEGREES_PATTERN, 1)
    return translate(number, ",", ".").try_cast("double")


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that latitude is within [-90, 90] and longitude is within [-180, 180]."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def is_zero_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check for (0, 0), the usual placeholder for an unknown location."""
    return (as_column(latitude) == 0) & (as_column(longitude) == 0)


def canonical_longitude(latitude: Column, longitude: Column) -> Column:
    """Normalize longitude to one value per point: 180 instead of -180, and 0 at the poles."""
    return (
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )


def great_circle_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)

    cos_product = cos(radians(latitude)) * cos(radians(other_latitude))
    hav = haversine(latitude, other_latitude) + cos_product * haversine(
        longitude, other_longitude
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(hav), sqrt(F.abs(1 - hav)))


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert degrees to Earth-centred ``x``, ``y`` and ``z`` columns in kilometres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }


def straight_line_km(point: Column, other: Column) -> Column:
    """Return the Euclidean distance between two structs with fields ``x``, ``y`` and ``z``."""
    return vector_length([point[axis] - other[axis] for axis in AXES])


def vector_length(components: list[Column]) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    x, y, z = components
    return sqrt(x * x + y * y + z * z)


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
