"""Queries over trips, stations and areas: cleaning, dimension and cube.

Each function takes a session and the folder holding the landed tables and
returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pedalgrid.operators import areas as ar
from pedalgrid.operators import clean as cl
from pedalgrid.operators import ridership as rc
from pedalgrid.operators import stations as st
from pedalgrid.operators.spatial import locate_points
from pedalgrid.plans.context import Context
from pedalgrid.sinks.reports import write_report
from pedalgrid.sinks.tables import read_clean_trips, write_clean_trips
from pedalgrid.sources import layers as ly
from pedalgrid.session import run_dir


def trip_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean departures, written partitioned by archive with a quarantine table."""
    ctx = Context(spark, root)
    out = run_dir(spark, "trip_clean")
    write_clean_trips(ctx.clean, out)
    return read_clean_trips(spark, out)


def trip_clean_global(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning variant that removes repeated trips across files too."""
    ctx = Context(spark, root)
    clean = cl.clean_trips(ctx.t.trip_records, global_scope=True).clean
    return clean.select(
        "trip_id", "start_time", "archive_name", "member_name", "start_station_name",
        "user_type", "trip_duration",
    )


def station_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed station rows of the feed."""
    return Context(spark, root).stations


def rental_method_flags(spark: SparkSession, root: str) -> DataFrame:
    """Positional and membership payment flags per station."""
    return st.rental_method_flags(Context(spark, root).stations)


def boundary_scan(spark: SparkSession, root: str) -> DataFrame:
    """Area boundaries with computed Web Mercator area and centroid."""
    return ar.boundary_scan(Context(spark, root).boundaries)


def _all_layers(ctx: Context) -> DataFrame:
    return ly.layer_points(
        stations=ctx.stations, stops=ctx.stops, places=ctx.places,
        hotspots=ctx.t.cultural_hotspots, campuses=ctx.t.campuses,
    )


def point_in_area(spark: SparkSession, root: str) -> DataFrame:
    """Every point of the station and civic layers with the area containing it."""
    ctx = Context(spark, root)
    located = locate_points(_all_layers(ctx), ctx.polygons, ar.AREA_KEYS)
    return located.filter(F.col("inside")).select("layer", "point_id", "area_name")


def points_outside_areas(spark: SparkSession, root: str) -> DataFrame:
    """Points of each layer strictly inside no area, NULL positions included."""
    ctx = Context(spark, root)
    located = locate_points(_all_layers(ctx), ctx.polygons, ar.AREA_KEYS)
    return (
        located.groupBy("_pt", "layer", "point_id", "lon", "lat")
        .agg(F.bool_or(F.coalesce("inside", F.lit(False))).alias("_any"))
        .filter(~F.col("_any"))
        .select("layer", "point_id", "lon", "lat")
    )


def area_point_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every area with size, centroid and campus count."""
    ctx = Context(spark, root)
    return ar.area_point_counts(ctx.boundaries, ctx.t.campuses)


def station_dimension_build(spark: SparkSession, root: str) -> DataFrame:
    """Station dimension.

    Report ``stations_outside_areas`` lists the stations dropped for lying in
    no area, ``repeated_station_ids`` the identifiers that occur more than once.
    """
    ctx = Context(spark, root)
    built = ctx.station_dimension
    write_report(built.outside, "stations_outside_areas")
    write_report(st.key_repeats(ctx.t.station_feed, ["station_id"]), "repeated_station_ids")
    return built.stations


def trips_with_station_stats(spark: SparkSession, root: str) -> DataFrame:
    """Clean departures joined to their start station's dimension row."""
    ctx = Context(spark, root)
    joined = rc.join_stations(ctx.trips, ctx.dimension, columns=["station_id", "area_name", "capacity"])
    return joined.select(
        "trip_id", "start_time", "archive_name", "member_name", "start_station_id",
        "station_id", "area_name", "capacity", "user_type",
    )


def _cube_input(ctx: Context) -> DataFrame:
    return rc.join_stations(
        ctx.trips.select("start_station_name", "start_time", "user_type", "trip_duration",
                         "archive_name", "member_name"),
        ctx.dimension,
        columns=["station_id", "capacity", *rc.FLAG_COLUMNS, "neigh_colleges_univs", "area_name"],
    )


def checked_cube(ctx: Context) -> DataFrame:
    """The cube, materialized once and checked: its trips sum to the joined rows.

    The joined rows are counted on the way. A task that ran again after a lost
    executor may have counted its rows twice, so a difference is only an error
    if a count of their own confirms it.
    """
    seen = Observation("cube_input")
    joined = _cube_input(ctx)
    cube = ctx.keep(rc.ridership_cube(joined.observe(seen, F.count(F.lit(1)).alias("rows"))))
    total = cube.agg(F.coalesce(F.sum("num_trips"), F.lit(0))).first()[0]
    if total != seen.get["rows"] and total != (rows := joined.count()):
        raise AssertionError(f"cube holds {total} trips but the join produced {rows} rows")
    return cube


def ridership_cube(spark: SparkSession, root: str) -> DataFrame:
    """Departures per area, rider type, start time parts and source file."""
    return checked_cube(Context(spark, root))


def cube_docks_once(spark: SparkSession, root: str) -> DataFrame:
    """Cube variant counting each station's docks once per group."""
    return rc.cube_docks_once(_cube_input(Context(spark, root)))


def monthly_area_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of monthly departures per area and rider type."""
    ctx = Context(spark, root)
    return rc.monthly_area_growth(rc.ridership_cube(_cube_input(ctx)))


def area_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips between origin and destination areas."""
    ctx = Context(spark, root)
    return rc.area_flow_matrix(ctx.trips, ctx.dimension)


def area_flow_top_pairs(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The busiest pairs of origin and destination area in each month."""
    return rc.area_flow_top_pairs(area_flow_matrix(spark, root), k)
