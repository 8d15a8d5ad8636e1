"""Queries over station-hour facts and the dashboard marts built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalgrid.operators import facts as fa
from pedalgrid.operators import marts as mt
from pedalgrid.operators import stats as sa
from pedalgrid.plans.context import Context

KEPT_COLUMNS = [
    "station_name", "year", "month", "day", "hour", "user_type", "station_id", "area_name",
    "num_trips", "duration_mean",
]


def station_hour_stats(spark: SparkSession, root: str) -> DataFrame:
    """Departures per start station and hour with computed-duration statistics."""
    ctx = Context(spark, root)
    return fa.station_hour_stats(fa.trip_ends(ctx.trips, arrivals=False))


def station_hour_facts(spark: SparkSession, root: str) -> DataFrame:
    """Departure and arrival statistics per station and hour, with the station row."""
    return Context(spark, root).facts


def duration_outlier_filter(spark: SparkSession, root: str) -> DataFrame:
    """Departure station-hours kept after the 60 s floor and the IQR fence."""
    return Context(spark, root).kept.select(*KEPT_COLUMNS)


def station_day_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Trips per station, day and rider type after outlier filtering."""
    return Context(spark, root).rollup


def station_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Daily departures, arrivals and net change per station."""
    return fa.station_net_flow(Context(spark, root).trips)


def earliest_facts(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` station-hour facts in time, ranked."""
    order = [F.col(c).asc_nulls_last() for c in
             ["year", "month", "day", "hour", "station_name", "station_type", "user_type",
              "station_id", "area_name"]]
    first = Context(spark, root).facts.orderBy(*order).limit(n)
    return first.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "station_name", "station_type", "year", "month", "day", "hour", "user_type",
        "station_id", "area_name", "num_trips",
    )


def stations_per_area(spark: SparkSession, root: str) -> DataFrame:
    return mt.stations_per_area(Context(spark, root).rollup)


def station_capacity(spark: SparkSession, root: str) -> DataFrame:
    return mt.station_capacity(Context(spark, root).rollup)


def area_capacity(spark: SparkSession, root: str) -> DataFrame:
    return mt.area_capacity(Context(spark, root).rollup)


def area_transit_stops(spark: SparkSession, root: str) -> DataFrame:
    return mt.area_transit_stops(Context(spark, root).rollup)


def area_phone_stations(spark: SparkSession, root: str) -> DataFrame:
    return mt.area_phone_stations(Context(spark, root).rollup)


def area_avg_ridership(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).avg_ridership


def unlock_type_counts(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    return mt.unlock_type_counts(ctx.rollup, ctx.dimension)


def daily_trips(spark: SparkSession, root: str) -> DataFrame:
    return mt.daily_trips(Context(spark, root).rollup)


def top_areas(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).listed


def daily_trips_by_user(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).daily_by_user


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).hourly


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    return mt.weekday_profile(Context(spark, root).daily_by_user)


def area_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).scorecard


def series_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return mt.series_endpoints(Context(spark, root).daily_by_user)


def dashboard_slice(spark: SparkSession, root: str, area: str = "All", month: str = "All") -> DataFrame:
    ctx = Context(spark, root)
    return mt.dashboard_slice(ctx.daily_by_user, ctx.hourly, area, month)


def hour_histogram(spark: SparkSession, root: str) -> DataFrame:
    return mt.hour_histogram(Context(spark, root).trips)


DESCRIBED = ["num_trips", "duration_min", "duration_max", "duration_median", "duration_mean", "capacity"]


def station_hour_describe(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of the departure station-hour measures."""
    facts = Context(spark, root).facts.filter(F.col("station_type") == "start")
    return sa.describe(facts, DESCRIBED)


SCORECARD_NUMERIC = [
    "avg_station_capacity", "avg_daily_ridership", "neigh_transit_stops", "num_stations",
    "num_stations_with_phone_unlock", "shape_area",
]


def scorecard_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of capacity and station count with every scorecard measure."""
    card = Context(spark, root).scorecard
    return sa.correlations(card, ["avg_station_capacity", "num_stations"], SCORECARD_NUMERIC)
