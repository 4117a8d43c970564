"""Planar boxes and great-circle distance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class Box:
    """A lon/lat rectangle whose edges count as inside."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float

    def contains(self, lon: Column, lat: Column) -> Column:
        return lon.between(self.lon_min, self.lon_max) & lat.between(
            self.lat_min, self.lat_max
        )


# The default study region: the Nanshan district rectangle.
NANSHAN = Box(113.902, 113.99, 22.481, 22.555)


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def on_earth(lon: Column, lat: Column) -> Column:
    """Whether a position is on the map and not the (0, 0) that devices without a signal send."""
    return lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0) & ~((lon == 0) & (lat == 0))
