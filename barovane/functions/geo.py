"""Geospatial column expressions.

Spatial searches use Earth-centred Cartesian coordinates in metres. Chord length increases
monotonically with great-circle distance and needs no special cases at the poles or antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, expr, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000
MAP_CELLS_PER_DEGREE = 4
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are in range and not (0, 0), which indicates no GPS fix."""
    return expr("abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)")


def to_grid_index(degrees: Column) -> Column:
    """Convert a latitude or longitude to a row or column index in the temperature map grid."""
    return floor(degrees.cast("double") * MAP_CELLS_PER_DEGREE).cast("int")


def to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Cartesian ``x``, ``y`` and ``z`` coordinates."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    return {
        "x": EARTH_RADIUS_M * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_M * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_M * sin(lat_rad),
    }


def length(component_template: str) -> Column:
    """Return the Euclidean norm of a vector, given a SQL template with ``{0}`` as the axis name."""
    components = (component_template.format(axis) for axis in AXES)
    return sqrt(
        expr(" + ".join(f"({component}) * ({component})" for component in components))
    )


def chord_to_metres(chord: Column) -> Column:
    """Convert a chord length to great-circle distance, rounded to the nearest metre."""
    central_angle = 2 * asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))
    return floor(central_angle * EARTH_RADIUS_M + 0.5)


def max_chord_length(distance_m: int) -> float:
    """Return the chord length below which :func:`chord_to_metres` is at most ``distance_m``."""
    return 2 * EARTH_RADIUS_M * math.sin((distance_m + 0.5) / (2 * EARTH_RADIUS_M))
