"""Underserved areas: docks and departures per resident, stops without a bike station nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.geo import geojson_parts
from pedalgrid.operators.spatial import points_in_polygons, polygon_table
from pedalgrid.operators.weather import nearest_site
from pedalgrid.session import materialize

WALK_KM = 0.4


def area_service_gaps(
    boundaries: DataFrame, population: DataFrame, stations: DataFrame, stops: DataFrame, departures: DataFrame,
    walk_km: float = WALK_KM,
) -> DataFrame:
    """One row per row of ``boundaries``, with 0 where an area has no stations, stops or departures.

    ``population`` is (area_name, population), ``departures`` (area_name,
    departures); ``stations`` and ``stops`` are points with ``lon`` and ``lat``.
    A stop is served by any station within ``walk_km``, also one of another area.
    Figures per 1,000 residents are NULL where nobody is known to live.
    """
    shapes = polygon_table(boundaries.dropDuplicates(["area_id"]), ["area_id"], geojson_parts("geometry"))
    docks = points_in_polygons(stations.select("lon", "lat", "capacity"), shapes, ["area_id"]).groupBy("area_id").agg(
        F.sum("capacity").alias("docks"))

    # The area stands for the stop in the search, which returns one row per stop.
    inside = materialize(points_in_polygons(stops.select("lon", "lat"), shapes, ["area_id"]), "stops_in_areas")
    sites = stations.select("station_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    near = nearest_site(inside.withColumnRenamed("area_id", "point_id"), sites.withColumnRenamed("station_id", "site_id"))
    served = F.coalesce(F.col("distance_km") <= walk_km, F.lit(False))
    counted = near.groupBy(F.col("point_id").alias("area_id")).agg(
        F.count(F.lit(1)).alias("transit_stops"), F.count_if(~served).alias("stops_without_station"))

    def number(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    def per_1000(name: str) -> Column:
        return F.when(F.col("population") > 0, 1000 * number(name) / F.col("population"))

    joined = boundaries.select("area_id", "area_name").join(docks, "area_id", "left").join(counted, "area_id", "left").join(
        population, "area_name", "left").join(departures, "area_name", "left")
    return joined.select(
        "area_id", "area_name", "population", number("docks").alias("docks"), number("departures").alias("departures"),
        per_1000("docks").alias("docks_per_1000"), per_1000("departures").alias("departures_per_1000"),
        number("transit_stops").alias("transit_stops"), number("stops_without_station").alias("stops_without_station"))
