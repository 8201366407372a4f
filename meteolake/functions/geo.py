"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees; null when a coordinate is."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push the root past 1.  ``least`` would turn a null into 1, half the globe away.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(F.sqrt(a) > 1, F.lit(1.0)).otherwise(F.sqrt(a)))


# The same haversine distance as DuckDB SQL text, for reference queries in
# tests; format with lat1, lon1, lat2, lon2 (column expressions in degrees).
_ROOT_SQL = ("sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
             " + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
HAVERSINE_KM_SQL = f"(2 * 6371.0 * asin(CASE WHEN {_ROOT_SQL} > 1 THEN 1.0 ELSE {_ROOT_SQL} END))"
