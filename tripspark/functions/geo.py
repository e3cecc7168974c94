"""Geometry of trips on a sphere and the 0.01-degree grid of zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import nan_to_null

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km; NULL when any input is NULL or NaN.

    ``a`` is capped at 1 with ``when`` (not ``least``) so a NULL stays NULL.
    """
    p1, p2 = F.radians(nan_to_null(lat1)), F.radians(nan_to_null(lat2))
    l1, l2 = F.radians(nan_to_null(lon1)), F.radians(nan_to_null(lon2))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def manhattan_degrees(lat1, lon1, lat2, lon2) -> Column:
    """``|dlat| + |dlon|`` in degrees."""
    return F.abs(nan_to_null(lat2) - nan_to_null(lat1)) + F.abs(nan_to_null(lon2) - nan_to_null(lon1))


def bearing_degrees(lat1, lon1, lat2, lon2) -> Column:
    """Initial compass bearing from point 1 to point 2, in ``[0, 360)``."""
    p1, p2 = F.radians(nan_to_null(lat1)), F.radians(nan_to_null(lat2))
    dl = F.radians(nan_to_null(lon2) - nan_to_null(lon1))
    y = F.sin(dl) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    return F.pmod(F.degrees(F.atan2(y, x)) + F.lit(360.0), F.lit(360.0))


def grid_coordinate(x) -> Column:
    """Round to 0.01 degree the way binary floating point does it.

    ``x * 100`` is rounded half-to-even (``rint``) and divided by 100; the cast
    to string gives the shortest decimal that reads back to the value, with at
    least one fractional digit and no padding (``40.7``, ``-73.99``).
    """
    return (F.rint(nan_to_null(x) * 100) / 100).cast("string")


def grid_zone(lat, lon) -> Column:
    """Zone key ``"<lat>_<lon>"``; NULL when either coordinate is missing."""
    return F.concat(grid_coordinate(lat), F.lit("_"), grid_coordinate(lon))
