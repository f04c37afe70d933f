"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6_371.0


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance for coordinates in degrees; null unless all four are finite."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lng_term = sin(radians(lng_b - lng_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    # Rounding can push the haversine just outside [0, 1]; a non-finite input makes it NaN.
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return when(haversine < float("inf"), 2 * EARTH_RADIUS_KM * asin(sqrt(clamped)))
