"""Geometry expressions: GeoJSON parsing, map projections and distances.

Projections follow the standard spherical and ellipsoidal Mercator formulas
(Snyder, Map Projections: A Working Manual, 1987).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# WGS84 semi-major axis in metres, used by both Mercator projections.
EARTH_RADIUS_M = 6378137.0
# First eccentricity of the WGS84 ellipsoid (World Mercator).
WGS84_E = 0.0818191908426
# Mean Earth radius in km used for great-circle distances.
MEAN_EARTH_RADIUS_KM = 6371.0088

POLYGON = ArrayType(ArrayType(ArrayType(DoubleType())))
MULTIPOLYGON = ArrayType(POLYGON)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def geojson_parts(geometry: str | Column) -> Column:
    """GeoJSON ``Polygon``/``MultiPolygon`` text as parts > rings > (lon, lat).

    A Polygon becomes one part; other geometry types give NULL.
    """
    g = _c(geometry)
    kind = F.get_json_object(g, "$.type")
    coords = F.get_json_object(g, "$.coordinates")
    return (
        F.when(kind == "Polygon", F.array(F.from_json(coords, POLYGON)))
        .when(kind == "MultiPolygon", F.from_json(coords, MULTIPOLYGON))
    )


# Longitude and latitude of a Python-style point literal such as
# {'type': 'Point', 'coordinates': (-79.3, 43.6)}; the text is never evaluated.
_NUM = r"([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)"
_POINT_LITERAL = r"['\"]coordinates['\"]\s*:\s*[\(\[]\s*" + _NUM + r"\s*,\s*" + _NUM + r"(?:\s*,[^\)\]]*)?[\)\]]"


def point_literal_lon(text: str | Column) -> Column:
    return F.nullif(F.regexp_extract(_c(text), _POINT_LITERAL, 1), F.lit("")).try_cast("double")


def point_literal_lat(text: str | Column) -> Column:
    return F.nullif(F.regexp_extract(_c(text), _POINT_LITERAL, 2), F.lit("")).try_cast("double")


def mercator_x(lon_deg: str | Column) -> Column:
    """Easting in metres, shared by Web and World Mercator."""
    return F.lit(EARTH_RADIUS_M) * F.radians(_c(lon_deg))


def web_mercator_y(lat_deg: str | Column) -> Column:
    """EPSG:3857 northing: R * atanh(sin(lat))."""
    return F.lit(EARTH_RADIUS_M) * F.atanh(F.sin(F.radians(_c(lat_deg))))


def world_mercator_y(lat_deg: str | Column) -> Column:
    """EPSG:3395 northing: R * (atanh(sin(lat)) - e * atanh(e * sin(lat)))."""
    s = F.sin(F.radians(_c(lat_deg)))
    return F.lit(EARTH_RADIUS_M) * (F.atanh(s) - F.lit(WGS84_E) * F.atanh(F.lit(WGS84_E) * s))


def world_mercator_lat(y_m: str | Column, rounds: int = 6) -> Column:
    """Latitude in degrees of an EPSG:3395 northing, by fixed-point iteration."""
    t = _c(y_m) / F.lit(EARTH_RADIUS_M)
    phi = F.asin(F.tanh(t))
    for _ in range(rounds):
        phi = F.asin(F.tanh(t + F.lit(WGS84_E) * F.atanh(F.lit(WGS84_E) * F.sin(phi))))
    return F.degrees(phi)


def mercator_lon(x_m: str | Column) -> Column:
    return F.degrees(_c(x_m) / F.lit(EARTH_RADIUS_M))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = MEAN_EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, in km."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def haversine_km_py(lat1: float, lon1: float, lat2: float, lon2: float,
                    radius_km: float = MEAN_EARTH_RADIUS_KM) -> float:
    """Plain-Python twin of :func:`haversine_km`, for small checks."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    return 2 * radius_km * math.asin(math.sqrt(min(1.0, h)))
