"""Queries over landed files, pages and feed copies.

Each function takes a session and the folder holding the landed tables and
returns the report as a DataFrame. Rows set aside go to report tables (see
``pedalgrid.sinks.reports``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.operators import forecast, rebalancing
from pedalgrid.operators import station_history as history
from pedalgrid.operators.clean import clean_trips
from pedalgrid.plans.context import Context
from pedalgrid.plans.core import trips_with_station_stats
from pedalgrid.plans.reports import daily_trips_weather
from pedalgrid.session import materialize, run_dir
from pedalgrid.sinks.reports import write_report
from pedalgrid.sources import inferred_csv, records
from pedalgrid.sources.archives import TRIP_COLUMNS
from pedalgrid.sources.trip_files import read_trip_files

POSITION = ["file_id", "member_name", "record_no"]


def trip_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Readable records of all trip files; report ``unreadable_trips`` lists the others with the reason."""
    found = materialize(read_trip_files(Context(spark, root).t.trip_files), "trip_files")
    write_report(found.filter("reason IS NOT NULL").select(*POSITION, "reason", "fields"), "unreadable_trips")
    return found.filter("reason IS NULL").select(*POSITION, *[name for name, _ in TRIP_COLUMNS])


def record_feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Bicycle racks from all pages of the civic record service."""
    return records.record_feed_scan(Context(spark, root).t.record_pages)


def inferred_csv_scan(spark: SparkSession, root: str, compression: str = "gzip") -> DataFrame:
    """The daily weather mart, written as plain and as gzip CSV and read back from one of them."""
    mart, out = materialize(daily_trips_weather(spark, root), "weather_mart"), run_dir(spark, "mart_csv")
    for form in ("none", "gzip"):
        inferred_csv.write_csv(mart, f"{out}/{form}", form)
    return inferred_csv.read_inferred_csv(spark, f"{out}/{compression}")


def station_feed_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a station's capacity and payment methods with its dates."""
    return history.station_feed_history(Context(spark, root).t.station_snapshots)


def ridership_by_station_version(spark: SparkSession, root: str) -> DataFrame:
    """Departures per dock and active day of each station version.

    Report ``departures_without_version`` counts the others per station.
    """
    ctx = Context(spark, root)
    versions = materialize(history.station_feed_history(ctx.t.station_snapshots), "station_versions")
    found = history.ridership_by_version(ctx.trips, versions)
    write_report(found.unmatched, "departures_without_version")
    return found.versions


def station_rebalancing_need(spark: SparkSession, root: str) -> DataFrame:
    """Stations and days where bikes leave or pile up beyond the docks."""
    ctx = Context(spark, root)
    return rebalancing.station_rebalancing_need(ctx.trips, ctx.t.station_feed)


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Bikes that crews took from and brought to each station per month."""
    lines = Context(spark, root).t.trip_records
    return rebalancing.bike_relocations(clean_trips(lines, global_scope=True).clean, rows=lines.count())


def daily_ridership_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each area's departures of the last four weeks, beside their forecast from the time before."""
    return forecast.daily_ridership_forecast(trips_with_station_stats(spark, root))
