"""Distances between places on a sphere, as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def on_globe(latitude: Column, longitude: Column) -> Column:
    """Whether both coordinates are given and in range, in degrees."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def great_circle_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Length of the shortest way over the surface between two places given in degrees; null if a coordinate is."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    a = half(latitude, to_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * half(longitude, to_longitude)
    # Rounding can take places on opposite sides of the globe above 1. (``least`` would pass over a null.)
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(a > 1, 1.0).otherwise(F.sqrt(a)))
