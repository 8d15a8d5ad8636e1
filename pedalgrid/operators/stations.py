"""Station dimension: feed stations with payment flags, placed in areas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.operators.areas import AREA_KEYS, area_polygons, boundary_scan, count_points_per_area
from pedalgrid.operators.spatial import DEFAULT_CELL_DEG, locate_points

# Rental-method tokens and their flag columns, in list-position order:
# position 0 KEY, 1 TRANSITCARD, 2 CREDITCARD, 3 PHONE.
RENTAL_TOKENS = [
    ("physicalkey", "KEY"),
    ("transitcard", "TRANSITCARD"),
    ("creditcard", "CREDITCARD"),
    ("phone", "PHONE"),
]

DIMENSION_COLUMNS = [
    "station_id", "name", "physical_configuration", "address", "lat", "lon", "altitude",
    "capacity", "physicalkey", "transitcard", "creditcard", "phone", "area_name", "shape_area",
    "neigh_colleges_univs",
]


def positional_flags(methods: str = "rental_methods") -> dict[str, object]:
    """Flag is 1 only when list position i holds the i-th token exactly."""
    return {
        flag: F.when(F.get(F.col(methods), i) == token, 1).otherwise(0).cast("bigint")
        for i, (flag, token) in enumerate(RENTAL_TOKENS)
    }


def membership_flags(methods: str = "rental_methods", prefix: str = "has_") -> dict[str, object]:
    """Flag is 1 when the token appears anywhere in the list."""
    return {
        f"{prefix}{token.lower()}": F.when(F.array_contains(F.col(methods), token), 1).otherwise(0).cast("bigint")
        for _, token in RENTAL_TOKENS
    }


def rental_method_flags(stations: DataFrame) -> DataFrame:
    """Positional flags and membership flags per typed station row."""
    return stations.select(
        "station_id",
        *[c.alias(n) for n, c in positional_flags().items()],
        *[c.alias(n) for n, c in membership_flags().items()],
    )


@dataclass
class StationDimension:
    """The dimension plus the stations that fell in no area."""

    stations: DataFrame
    outside: DataFrame


def station_dimension(
    stations: DataFrame,
    boundaries: DataFrame,
    campuses: DataFrame,
    cell_deg: float = DEFAULT_CELL_DEG,
) -> StationDimension:
    """One row per (station, area strictly containing it), with area statistics.

    ``stations`` are typed feed rows. ``shape_area`` is the area's Web
    Mercator area; ``neigh_colleges_univs`` counts campuses inside the area.
    Stations in no area are returned separately instead of silently dropped.
    """
    polygons = area_polygons(boundaries)
    flagged = stations.withColumns(positional_flags())
    located = locate_points(flagged, polygons, AREA_KEYS, cell_deg)
    inside = located.filter(F.col("inside"))
    areas = count_points_per_area(
        boundary_scan(boundaries).select(*AREA_KEYS, "neigh_shape_area"),
        campuses, polygons, "neigh_colleges_univs", cell_deg,
    )
    dim = inside.join(F.broadcast(areas), AREA_KEYS, "left").select(
        *[c for c in DIMENSION_COLUMNS if c not in ("shape_area",)],
        F.col("neigh_shape_area").alias("shape_area"),
    ).select(*DIMENSION_COLUMNS)
    outside = (
        located.groupBy("_pt", "station_id", "name", "lon", "lat")
        .agg(F.bool_or(F.coalesce("inside", F.lit(False))).alias("_any"))
        .filter(~F.col("_any"))
        .select("station_id", "name", "lon", "lat")
    )
    return StationDimension(dim, outside)


def key_repeats(df: DataFrame, columns: list[str]) -> DataFrame:
    """(key_column, value, occurrences) for each value seen more than once."""
    out = None
    for c in columns:
        part = (
            df.filter(F.col(c).isNotNull())
            .groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(c).alias("key_column"), "value", "occurrences")
        )
        out = part if out is None else out.unionByName(part)
    return out
