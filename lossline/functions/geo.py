"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from lossline.functions.numeric import is_finite

EARTH_RADIUS_KM = 6371.0


def great_circle_km(from_lat: str, from_long: str, to_lat: str, to_long: str) -> Column:
    """Return the haversine distance between two points given in degrees, or null unless all coordinates are finite."""
    haversine = f"""
        pow(sin((radians({to_lat}) - radians({from_lat})) / 2), 2)
        + cos(radians({from_lat})) * cos(radians({to_lat}))
          * pow(sin((radians({to_long}) - radians({from_long})) / 2), 2)"""
    distance = expr(
        f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(greatest(0D, least(1D, {haversine}))))"
    )
    return when(is_finite(from_lat, from_long, to_lat, to_long), distance)
