"""Queries for running the network: deliveries, station repair, fleet size and service gaps.

Each function takes a session and the folder holding the landed tables and
returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions.text import fix_names
from pedalgrid.operators import fleet, service_gaps, station_repair
from pedalgrid.operators.areas import census_profile_transpose
from pedalgrid.operators.clean import clean_trips
from pedalgrid.plans.context import Context
from pedalgrid.plans.core import trips_with_station_stats
from pedalgrid.session import run_dir
from pedalgrid.sinks.deliveries import load_trip_files


def trip_delivery_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load all trip files below ``folder`` (default: a new one) and count each file's records by what became of them."""
    return load_trip_files(Context(spark, root).t.trip_files, folder or run_dir(spark, "deliveries"))


def trip_station_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every trip line with the station ids and names of both ends completed and brought up to date."""
    ctx = Context(spark, root)
    return station_repair.repair_stations(ctx.t.trip_records, ctx.stations).select(
        "archive_name", "member_name", "line_no", "trip_id",
        "start_station_id", "start_station_name", "end_station_id", "end_station_name")


def fleet_in_use(spark: SparkSession, root: str) -> DataFrame:
    """Trips under way at once on each day, and when that peaks."""
    return fleet.fleet_in_use(clean_trips(Context(spark, root).t.trip_records, global_scope=True).clean)


def area_service_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Docks and departures per resident of each area, and transit stops beyond a walk from any bike station."""
    ctx = Context(spark, root)
    census = census_profile_transpose(ctx.t.census_profile.withColumn("column_name", fix_names("column_name")))
    departures = trips_with_station_stats(spark, root).groupBy("area_name").agg(F.count(F.lit(1)).alias("departures"))
    return service_gaps.area_service_gaps(
        ctx.boundaries, census.select("area_name", F.col("neigh_pop_2016").alias("population")),
        ctx.stations, ctx.stops, departures)
