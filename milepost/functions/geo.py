"""Coordinates and distances on a spherical Earth. Angles are in degrees and distances in metres."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from milepost.functions.quoting import identifier

EARTH_RADIUS_M = 6_371_000
COORDINATE_LIMITS = {"latitude": 90, "longitude": 180}


def has_valid_coordinates() -> Column:
    """Check whether the `latitude` and `longitude` columns are both in range."""
    return expr(
        " AND ".join(
            f"abs({name}) <= {limit}" for name, limit in COORDINATE_LIMITS.items()
        )
    )


def great_circle_distance(
    start_columns: Sequence[str], end_columns: Sequence[str]
) -> Column:
    """Compute the haversine distance between two points, each given as (latitude, longitude) column names."""
    (lat1, lon1), (lat2, lon2) = map(identifier, start_columns), map(
        identifier, end_columns
    )
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    return expr(
        f"{2 * EARTH_RADIUS_M} * asin(sqrt(IF({haversine} > 1, 1, {haversine})))"
    )


def cartesian_position(coordinate_columns: Sequence[str]) -> dict[str, Column]:
    """Convert to geocentric `x`, `y` and `z`, which need no special handling at the poles or the antimeridian."""
    lat, lon = (f"radians({identifier(name)})" for name in coordinate_columns)
    return {
        "x": expr(f"{EARTH_RADIUS_M} * cos({lat}) * cos({lon})"),
        "y": expr(f"{EARTH_RADIUS_M} * cos({lat}) * sin({lon})"),
        "z": expr(f"{EARTH_RADIUS_M} * sin({lat})"),
    }
