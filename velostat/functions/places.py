"""Distances between points on the globe, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def metres_between(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Great-circle distance between two points."""
    dlat, dlng = F.radians(F.col(lat2) - F.col(lat1)), F.radians(F.col(lng2) - F.col(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def cube_of(lat: str, lng: str, width: float) -> list[Column]:
    """The cube in space, width metres wide, that holds a point: points at most so far apart are in cubes that touch."""
    phi, theta = F.radians(lat), F.radians(lng)
    axes = (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi))
    return [F.floor(axis * (EARTH_RADIUS_M / width)) for axis in axes]
