"""Great-circle geometry as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for all great-circle distances.
EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_xyz(lat: Column, lon: Column) -> list[Column]:
    """Cartesian coordinates in metres of a point on the sphere."""
    p, l = F.radians(lat), F.radians(lon)
    return [EARTH_RADIUS_M * F.cos(p) * F.cos(l), EARTH_RADIUS_M * F.cos(p) * F.sin(l),
            EARTH_RADIUS_M * F.sin(p)]
