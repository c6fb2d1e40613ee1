"""Geospatial functions for coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, expr, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return whether both coordinates are non-null and within their valid ranges."""
    return expr(f"abs({latitude}) <= 90 AND abs({longitude}) <= 180")


def haversine_km(
    lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str
) -> Column:
    """Return the haversine distance between two points in km, or null if a coordinate is null."""
    lat_term = sin((radians(lat2) - radians(lat1)) / 2) ** 2
    lng_term = sin((radians(lng2) - radians(lng1)) / 2) ** 2
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lng_term
    # Floating-point error can push the haversine of antipodal points just above 1, hence the abs.
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
