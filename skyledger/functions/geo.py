"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import atan2, expr

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def unit_vector(latitude: str, longitude: str) -> Column:
    """Convert coordinates to an (x, y, z) unit vector struct, avoiding edge cases at the poles and antimeridian."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians({longitude})"
    return expr(
        f"struct(cos({lat_rad}) * cos({lon_rad}) AS x, cos({lat_rad}) * sin({lon_rad}) AS y, sin({lat_rad}) AS z)"
    )


def chord_distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two unit vectors."""
    return _combined_norm(left, "-", right)


def great_circle_km(left: str, right: str) -> Column:
    """Return the great-circle distance in km between two unit vectors, accurate for nearby and antipodal points."""
    return atan2(chord_distance(left, right), _combined_norm(left, "+", right)) * (
        2 * EARTH_RADIUS_KM
    )


def _combined_norm(left: str, operator: str, right: str) -> Column:
    sum_of_squares = " + ".join(
        f"pow({left}.{axis} {operator} {right}.{axis}, 2)" for axis in AXES
    )
    return expr(f"sqrt({sum_of_squares})")
