"""Great-circle distance and speed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in miles used for all distances.
EARTH_RADIUS_MILES = 3958.8


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius: float = EARTH_RADIUS_MILES) -> Column:
    """Haversine distance in miles between two positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def elapsed_seconds(earlier: Column, later: Column) -> Column:
    """Seconds between two instants, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def speed_mph(miles: Column, seconds: Column) -> Column:
    return F.try_divide(miles, seconds / F.lit(3600.0))
