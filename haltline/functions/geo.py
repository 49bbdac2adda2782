"""Great-circle geometry as native Column expressions.

Distances use the haversine formula on a sphere, so the antimeridian and the
poles need no special case.  Earth-centred unit vectors give a cheap,
exact-enough spatial key for the radius join: a chord is never longer than
its arc, so cubes as wide as the chord of the threshold miss no pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from haltline.config import EARTH_RADIUS_M


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    h is capped at 1 so rounding can never push asin out of its domain.
    Coordinates must be validated beforehand: the cap would hide a NaN.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return (
        c.isNotNull()
        & ~F.isnan(c)
        & (c != F.lit(float("inf")))
        & (c != F.lit(float("-inf")))
    )


def has_finite_point(lat: Column, lon: Column) -> Column:
    return is_finite(lat) & is_finite(lon)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred unit vector (x, y, z) of a point in degrees."""
    p = F.radians(lat)
    q = F.radians(lon)
    return F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p)


def chord_of_arc(threshold_m: float, radius_m: float = EARTH_RADIUS_M) -> float:
    """Chord length on the unit sphere of an arc of ``threshold_m`` metres."""
    theta = min(threshold_m / radius_m, math.pi)
    return 2.0 * math.sin(theta / 2.0)
