"""Civic point layers: places of interest, transit stops, hotspots, campuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions.geo import point_literal_lat, point_literal_lon


def poi_scan(places: DataFrame) -> DataFrame:
    """Places with lon/lat taken from the geometry literal, longitude first.

    The literal is matched as text and never evaluated; a geometry that does
    not hold a coordinate pair gives NULL lon and lat.
    """
    return places.select(
        F.col("_id").alias("id"),
        F.col("NAME").alias("name"),
        F.col("ATTRACTION").alias("attraction"),
        point_literal_lon("geometry").alias("lon"),
        point_literal_lat("geometry").alias("lat"),
    )


def transit_stop_scan(stops: DataFrame) -> DataFrame:
    """GTFS stops as a point layer with ``lat``/``lon``."""
    return stops.select(
        "stop_id",
        "stop_code",
        "stop_name",
        F.col("stop_lat").alias("lat"),
        F.col("stop_lon").alias("lon"),
        "wheelchair_boarding",
    )


def hotspot_layer(hotspots: DataFrame) -> DataFrame:
    """Keep the smallest ``RID`` per exact name; rename to id, name, lat, lon.

    Keep-first on (name, lat, lon) followed by keep-first on name keeps the
    same rows as this single pass.
    """
    w = Window.partitionBy("PNT_OF_INT").orderBy(F.col("RID").asc_nulls_last())
    return (
        hotspots.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(
            F.col("RID").alias("id"),
            F.col("PNT_OF_INT").alias("name"),
            F.col("LATITUDE").alias("lat"),
            F.col("LONGITUDE").alias("lon"),
        )
    )


def campus_layer(campuses: DataFrame) -> DataFrame:
    """Named campus points with their 0-based ids, as landed."""
    return campuses.select("institution_id", "institution_name", "lat", "lon")


def layer_points(
    stations: DataFrame | None = None,
    stops: DataFrame | None = None,
    places: DataFrame | None = None,
    hotspots: DataFrame | None = None,
    campuses: DataFrame | None = None,
) -> DataFrame:
    """Stack point layers as (layer, point_id, lon, lat).

    Inputs are the typed station rows, ``transit_stop_scan``, ``poi_scan``,
    raw hotspot rows and campus rows; absent layers are skipped.
    """
    parts = []
    if stations is not None:
        parts.append(stations.select(F.lit("station").alias("layer"), F.col("station_id").alias("point_id"), "lon", "lat"))
    if stops is not None:
        parts.append(stops.select(F.lit("stop").alias("layer"), F.col("stop_id").alias("point_id"), "lon", "lat"))
    if places is not None:
        parts.append(places.select(F.lit("place").alias("layer"), F.col("id").alias("point_id"), "lon", "lat"))
    if hotspots is not None:
        parts.append(hotspots.select(
            F.lit("hotspot").alias("layer"), F.col("RID").alias("point_id"),
            F.col("LONGITUDE").alias("lon"), F.col("LATITUDE").alias("lat")))
    if campuses is not None:
        parts.append(campuses.select(F.lit("campus").alias("layer"), F.col("institution_id").alias("point_id"), "lon", "lat"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
