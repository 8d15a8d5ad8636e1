"""Neighbourhood areas: boundaries, measures, point counts and census figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.geo import geojson_parts
from pedalgrid.functions.text import AREA_NAME_REPAIRS, area_key, fix_names, grouped_number
from pedalgrid.operators.spatial import (
    DEFAULT_CELL_DEG,
    points_in_polygons,
    polygon_measures,
    polygon_table,
)

AREA_KEYS = ["area_id", "area_name"]

# Census characteristics kept by the profile, with their output columns.
CENSUS_NUMBER = "Neighbourhood Number"
CENSUS_FIGURES = {
    "Population, 2016": "neigh_pop_2016",
    "Youth (15-24 years)": "neigh_youth_15_24",
    "Working Age (25-54 years)": "neigh_work_age_25_54",
}
CENSUS_TOTAL_COLUMN = "City Total"


def area_polygons(boundaries: DataFrame) -> DataFrame:
    """(area_id, area_name, parts) for areas with a name and a parseable geometry."""
    named = boundaries.filter(F.col("area_name").isNotNull())
    return polygon_table(named, AREA_KEYS, geojson_parts("geometry"))


def boundary_scan(boundaries: DataFrame) -> DataFrame:
    """One row per named area with computed Web Mercator area and centroid."""
    named = boundaries.filter(F.col("area_name").isNotNull())
    measures = polygon_measures(area_polygons(boundaries), AREA_KEYS)
    return named.join(measures, AREA_KEYS, "left").select(
        "area_id",
        "area_name",
        "area_short_code",
        F.col("shape_area_m2").alias("neigh_shape_area"),
        F.col("centroid_lon").alias("area_longitude"),
        F.col("centroid_lat").alias("area_latitude"),
        "shape_area",
        "shape_length",
    )


def count_points_per_area(
    areas: DataFrame, points: DataFrame, polygons: DataFrame, column: str,
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """``areas`` plus ``column``: points strictly inside each area, 0 if none."""
    inside = points_in_polygons(points.select("lon", "lat"), polygons, AREA_KEYS, cell_deg)
    counts = inside.groupBy(*AREA_KEYS).agg(F.count(F.lit(1)).alias(column))
    return areas.join(counts, AREA_KEYS, "left").withColumn(
        column, F.coalesce(F.col(column), F.lit(0)).cast("bigint")
    )


def area_point_counts(boundaries: DataFrame, campuses: DataFrame) -> DataFrame:
    """Every area with size, centroid and the number of campuses inside it."""
    scanned = boundary_scan(boundaries)
    counted = count_points_per_area(scanned, campuses, area_polygons(boundaries), "neigh_colleges_univs")
    return counted.select(
        "area_name", "neigh_shape_area", "area_latitude", "area_longitude", "neigh_colleges_univs"
    )


def census_profile_transpose(census: DataFrame) -> DataFrame:
    """Long census rows to one row per area header with three figures.

    ``area_name`` is ``header (number)`` from the Neighbourhood Number row,
    NULL when either is missing. Headers are not repaired.
    """
    wanted = [CENSUS_NUMBER, *CENSUS_FIGURES]
    rows = census.filter(F.col("column_name") != CENSUS_TOTAL_COLUMN)
    wide = rows.groupBy("column_name").pivot("characteristic", wanted).agg(F.max("value"))
    number = F.nullif(F.col(f"`{CENSUS_NUMBER}`"), F.lit(""))
    return wide.select(
        area_key("column_name", number).alias("area_name"),
        *[grouped_number(F.col(f"`{k}`")).alias(v) for k, v in CENSUS_FIGURES.items()],
    )


def area_name_repair(
    census: DataFrame,
    boundaries: DataFrame,
    repairs: Sequence[tuple[str, str]] = AREA_NAME_REPAIRS,
) -> DataFrame:
    """Census headers, their repaired names, and whether the repair finds a boundary."""
    headers = census.filter(F.col("column_name") != CENSUS_TOTAL_COLUMN)
    numbers = (
        headers.filter(F.col("characteristic") == CENSUS_NUMBER)
        .groupBy("column_name")
        .agg(F.max(F.nullif("value", F.lit(""))).alias("_number"))
    )
    names = headers.select("column_name").distinct().join(numbers, "column_name", "left")
    repaired = names.select(
        F.col("column_name").alias("raw_name"),
        fix_names("column_name", repairs).alias("repaired_name"),
        "_number",
    )
    known = boundaries.select(F.col("area_name").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
    return (
        repaired.withColumn("_key", area_key("repaired_name", "_number"))
        .join(F.broadcast(known), F.col("_key") == F.col("_known"), "left")
        .select("raw_name", "repaired_name", F.col("_known").isNotNull().alias("matches_boundary"))
    )


def area_profile(
    boundaries: DataFrame,
    stops: DataFrame,
    campuses: DataFrame,
    hotspots: DataFrame,
    places: DataFrame,
    census_wide: DataFrame,
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Per area: size, centroid, counts of four civic layers, census figures.

    Layer inputs are point tables with ``lon``/``lat`` (stops and places
    already scanned, hotspots de-duplicated). All four layers are located in
    one spatial join and counted in one aggregation; missing counts are 0 and
    missing census figures stay NULL.
    """
    scanned = boundary_scan(boundaries)
    layers = (
        stops.select(F.lit("neigh_transit_stops").alias("_layer"), "lon", "lat")
        .unionByName(campuses.select(F.lit("neigh_colleges_univs").alias("_layer"), "lon", "lat"))
        .unionByName(hotspots.select(F.lit("neigh_cultural_attractions").alias("_layer"), "lon", "lat"))
        .unionByName(places.select(F.lit("neigh_places_of_interest").alias("_layer"), "lon", "lat"))
    )
    inside = points_in_polygons(layers, area_polygons(boundaries), AREA_KEYS, cell_deg)
    names = ["neigh_transit_stops", "neigh_colleges_univs", "neigh_cultural_attractions", "neigh_places_of_interest"]
    counts = inside.groupBy(*AREA_KEYS).agg(
        *[F.count_if(F.col("_layer") == n).alias(n) for n in names]
    )
    out = scanned.join(counts, AREA_KEYS, "left").join(census_wide, "area_name", "left")
    return out.select(
        "area_name",
        "neigh_shape_area",
        F.col("shape_length").alias("neigh_shape_length"),
        F.col("area_latitude").alias("neigh_area_latitude"),
        F.col("area_longitude").alias("neigh_area_longitude"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names],
        "neigh_pop_2016",
        "neigh_youth_15_24",
        "neigh_work_age_25_54",
    )


def area_discrepancy(boundaries: DataFrame) -> DataFrame:
    """Min and max of computed minus published area over areas with both."""
    d = F.col("neigh_shape_area") - F.col("shape_area")
    return boundary_scan(boundaries).agg(F.min(d).alias("min_diff"), F.max(d).alias("max_diff"))
