"""Geometry expressions: great-circle distances and rectangle containment."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius in miles used for every distance.
EARTH_RADIUS_MILES = 3959.0


def _clamp01(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius: float = EARTH_RADIUS_MILES) -> Column:
    """Great-circle distance between two points given in degrees (haversine).

    ``a`` is clamped to [0, 1] so that rounding never feeds a negative number to sqrt.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    a = _clamp01(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def legacy_distance_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                          radius: float = EARTH_RADIUS_MILES) -> Column:
    """The older formula kept for comparison with earlier results.

    It weighs the east-west term by cos^2(dphi/2) instead of cos(phi1)cos(phi2), so it
    overstates east-west distances away from the equator. ``a`` above 1 is taken as 1.
    """
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.pow(F.cos(dphi / 2), 2) * F.pow(F.sin(dlam / 2), 2)
    a = _clamp01(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def latitude_band(lat: Column, center_lat: float, radius_miles: float,
                  earth_radius: float = EARTH_RADIUS_MILES) -> Column:
    """A necessary condition for being within ``radius_miles`` of ``center_lat``.

    The great-circle distance is at least R * |dphi|, so rows outside this band can
    be skipped before computing distances. The predicate is a plain ``between`` on a
    stored column, which Parquet min/max statistics can use. A small margin keeps
    rows that are within rounding distance of the radius.
    """
    span = math.degrees(radius_miles / earth_radius) * (1 + 1e-9) + 1e-9
    return lat.between(center_lat - span, center_lat + span)


def contains(min_lon: Column, max_lon: Column, min_lat: Column, max_lat: Column,
             lon: Column, lat: Column) -> Column:
    """Point-in-rectangle test with every edge and corner inclusive."""
    return lon.between(min_lon, max_lon) & lat.between(min_lat, max_lat)
