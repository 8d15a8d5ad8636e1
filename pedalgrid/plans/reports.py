"""Queries for trip derivations, quality reports, civic layers and weather."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions.timefns import calendar_parts, elapsed_seconds, localize, weekday_name, wrapped_duration
from pedalgrid.operators import areas as ar
from pedalgrid.operators import quality as qa
from pedalgrid.operators import ridership as rc
from pedalgrid.operators import stats as sa
from pedalgrid.operators import stations as st
from pedalgrid.operators import weather as wx
from pedalgrid.operators import marts as mt
from pedalgrid.operators.facts import iqr_fences
from pedalgrid.plans.context import Context
from pedalgrid.sinks.reports import write_report
from pedalgrid.sources import layers as ly
from pedalgrid.sources.manifest import resource_manifest as manifest_rows

TRIP_ID_COLUMNS = ["archive_name", "member_name", "trip_id", "start_time"]
CITY_POINT = (43.6777, -79.6248)
TRIP_ZONE = "America/New_York"


# Trip derivations -----------------------------------------------------------

def trip_duration_wrap(spark: SparkSession, root: str) -> DataFrame:
    """Computed duration wrapped to one day, and the plain elapsed seconds."""
    return Context(spark, root).trips.select(
        *TRIP_ID_COLUMNS,
        wrapped_duration("start_time", "end_time").alias("duration_s"),
        elapsed_seconds("start_time", "end_time").alias("elapsed_s"),
    )


def trip_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of both trip ends, wall-clock."""
    trips = Context(spark, root).trips
    start = calendar_parts("start_time", "start_")
    end = calendar_parts("end_time", "end_")
    return trips.select(
        *TRIP_ID_COLUMNS, *[c.alias(n) for n, c in start.items()],
        weekday_name("start_time").alias("start_weekday"),
        *[c.alias(n) for n, c in end.items()],
    )


def localize_trip_times(spark: SparkSession, root: str, zone: str = TRIP_ZONE) -> DataFrame:
    """Trip starts read as instants in the city's time zone."""
    return Context(spark, root).trips.select(
        *TRIP_ID_COLUMNS, F.unix_seconds(localize("start_time", zone)).alias("start_epoch_s")
    )


def trip_year_selection(spark: SparkSession, root: str, years: Sequence[int] = (2021,)) -> DataFrame:
    """Lines per monthly file for files named ``*<year>-*.csv`` of wanted years."""
    raw = Context(spark, root).t.trip_records
    wanted = F.lit(False)
    for y in years:
        wanted = wanted | F.col("member_name").like(f"%{y}-%.csv")
    return raw.filter(wanted).groupBy("archive_name", "member_name").agg(
        F.count(F.lit(1)).alias("num_lines")
    )


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.late_rows(Context(spark, root).trips)


def unmatched_station_names(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    return qa.unmatched_station_names(ctx.trips, ctx.t.station_feed)


# Quality reports --------------------------------------------------------------

def trip_contract_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.trip_contract_report(Context(spark, root).t.trip_records)


def cleaning_loss_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.cleaning_loss(Context(spark, root).t.trip_records)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = Context(spark, root).t.trip_records
    return qa.column_profile(raw, ["archive_name", "member_name", "line_no"])


def station_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return st.key_repeats(Context(spark, root).t.station_feed, ["station_id", "name"])


def join_consistency_report(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    joined = rc.join_stations(ctx.trips.select("start_station_name", "start_station_id"),
                              ctx.dimension, columns=["station_id"])
    return qa.join_consistency(joined)


def station_value_counts(spark: SparkSession, root: str) -> DataFrame:
    cols = ["capacity", "physical_configuration", "physicalkey", "transitcard", "creditcard", "phone"]
    return sa.value_counts(Context(spark, root).dimension, cols)


# Civic layers and areas -------------------------------------------------------

def poi_scan(spark: SparkSession, root: str) -> DataFrame:
    """Places with coordinates from their geometry text; report ``repeated_place_names`` lists names of several places."""
    ctx = Context(spark, root)
    write_report(st.key_repeats(ctx.places, ["name"]), "repeated_place_names")
    return ctx.places


def transit_stop_scan(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).stops


def hotspot_layer(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).hotspots


def campus_layer(spark: SparkSession, root: str) -> DataFrame:
    return ly.campus_layer(Context(spark, root).t.campuses)


def census_profile_transpose(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).census_wide


def area_name_repair(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    return ar.area_name_repair(ctx.t.census_profile, ctx.boundaries)


def area_profile(spark: SparkSession, root: str) -> DataFrame:
    return Context(spark, root).area_profile


def area_discrepancy(spark: SparkSession, root: str) -> DataFrame:
    return ar.area_discrepancy(Context(spark, root).boundaries)


def duplicate_places(spark: SparkSession, root: str) -> DataFrame:
    return sa.duplicate_rows(Context(spark, root).places, ["lon", "lat"]).select(
        "id", "name", "lon", "lat", "group_size"
    )


def resource_manifest(spark: SparkSession, root: str) -> DataFrame:
    return manifest_rows(Context(spark, root).t.archive_manifest)


# Weather ------------------------------------------------------------------------

def _weather_points(ctx: Context) -> DataFrame:
    city = ctx.spark.createDataFrame([("city", CITY_POINT[0], CITY_POINT[1])],
                                     "point_id string, lat double, lon double")
    areas = ar.boundary_scan(ctx.boundaries).select(
        F.col("area_name").alias("point_id"), F.col("area_latitude").alias("lat"),
        F.col("area_longitude").alias("lon"))
    return city.unionByName(areas)


def nearest_weather_site(spark: SparkSession, root: str) -> DataFrame:
    ctx = Context(spark, root)
    return wx.nearest_site(_weather_points(ctx), ctx.t.weather_sites)


def _city_site(ctx: Context) -> str:
    city = ctx.spark.createDataFrame([("city", CITY_POINT[0], CITY_POINT[1])],
                                     "point_id string, lat double, lon double")
    return wx.nearest_site(city, ctx.t.weather_sites).first()["site_id"]


def weather_date_clip(spark: SparkSession, root: str) -> DataFrame:
    """Weather of the city's site between the first and last ridership date."""
    ctx = Context(spark, root)
    first, last = mt.daily_trips(ctx.rollup).agg(F.min("date"), F.max("date")).first()
    return wx.clip_dates(ctx.t.weather_daily, _city_site(ctx), first, last)


def _daily_weather(ctx: Context) -> DataFrame:
    daily = ctx.daily_by_user
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    weather = wx.clip_dates(ctx.t.weather_daily, _city_site(ctx), first, last)
    return daily.join(F.broadcast(weather.select(F.col("obs_date").alias("date"), "tavg")), "date")


def daily_trips_weather(spark: SparkSession, root: str) -> DataFrame:
    """Daily trips per area and rider type with the day's mean temperature."""
    return _daily_weather(Context(spark, root)).select("area_name", "user_type", "date", "num_trips", "tavg")


def temperature_trend_fit(spark: SparkSession, root: str, area: str = "All") -> DataFrame:
    """Per rider type, least-squares fit of daily trips = a * exp(-b * tavg)."""
    rows = _daily_weather(Context(spark, root)).filter(
        (F.col("area_name") == area) & F.col("tavg").isNotNull())
    return wx.exp_trend_fit(rows, "user_type", "tavg", "num_trips")


# Approximate sketches ----------------------------------------------------------

def approx_iqr_fences(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch quartiles and fences of station-hour mean durations (rank error n/accuracy)."""
    facts = Context(spark, root).facts
    survivors = facts.filter((F.col("station_type") == "start") & (F.col("duration_mean") >= 60))
    q = F.percentile_approx("duration_mean", [0.25, 0.75], accuracy)
    out = survivors.agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    return out.select(
        "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
        (F.col("_q")[0] - 1.5 * iqr).alias("lower"), (F.col("_q")[1] + 1.5 * iqr).alias("upper"),
    )


def approx_distinct_bikes(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact trips and a HyperLogLog++ estimate of distinct bikes per station and month."""
    trips = Context(spark, root).trips.filter(F.col("bike_id").isNotNull())
    return trips.groupBy(
        "start_station_id", F.year("start_time").cast("bigint").alias("year"),
        F.month("start_time").cast("bigint").alias("month"),
    ).agg(F.count(F.lit(1)).alias("num_trips"),
          F.approx_count_distinct("bike_id", rsd).cast("bigint").alias("distinct_bikes"))


def approx_ridership_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch quantiles of published trip duration per rider type and month."""
    trips = Context(spark, root).trips
    q = F.percentile_approx("trip_duration", [0.5, 0.9, 0.99], accuracy)
    out = trips.groupBy(
        "user_type", F.year("start_time").cast("bigint").alias("year"),
        F.month("start_time").cast("bigint").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("user_type", "year", "month", "n",
                      *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
