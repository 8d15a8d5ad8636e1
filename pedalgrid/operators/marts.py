"""Dashboard marts over the station-day rollup and the kept station-hour rows.

Per-area totals for listed areas and for ``All`` come from one aggregation
with grouping sets; listed areas are applied after aggregating through a
semi join to the (k-row, so bounded) listed-area table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions.timefns import month_name, weekday_abbr, weekday_order

ALL_AREAS = "All"


def stations_per_area(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("area_name").agg(F.count_distinct("station_name").alias("num_stations"))


def station_capacity(rollup: DataFrame) -> DataFrame:
    """Mean capacity per station, truncated toward zero."""
    return rollup.groupBy("station_name").agg(F.avg("capacity").cast("bigint").alias("capacity"))


def area_capacity(rollup: DataFrame) -> DataFrame:
    per_station = rollup.groupBy("area_name", "station_name").agg(F.min("capacity").alias("_c"))
    return per_station.groupBy("area_name").agg(F.avg("_c").alias("avg_station_capacity"))


def area_transit_stops(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("area_name").agg(F.min("neigh_transit_stops").alias("neigh_transit_stops"))


def area_phone_stations(rollup: DataFrame) -> DataFrame:
    """Stations per area counted whatever their phone flag, and the flag sum."""
    per_station = rollup.groupBy("area_name", "station_name").agg(F.min("phone").alias("_p"))
    return per_station.groupBy("area_name").agg(
        F.count(F.lit(1)).alias("num_stations_with_phone_unlock"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("phone_flag_sum"),
    )


def area_avg_ridership(rollup: DataFrame) -> DataFrame:
    """Mean trips over station x day x rider-type rows, per area."""
    return rollup.groupBy("area_name").agg(F.avg("num_trips").alias("avg_daily_ridership"))


def unlock_type_counts(rollup: DataFrame, dimension: DataFrame) -> DataFrame:
    """Stations supporting key, transit card and phone unlock (minimum flag per name)."""
    names = rollup.select("station_name").distinct()
    flags = dimension.select(F.col("name").alias("station_name"), "physicalkey", "transitcard", "phone")
    per_station = names.join(flags, "station_name").groupBy("station_name").agg(
        F.min("physicalkey").alias("physicalkey"), F.min("transitcard").alias("transitcard"),
        F.min("phone").alias("phone"),
    )
    sums = per_station.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                             for c in ["physicalkey", "transitcard", "phone"]])
    return sums.selectExpr(
        "stack(3, 'physicalkey', physicalkey, 'transitcard', transitcard, 'phone', phone) "
        "AS (unlock_type, num_stations)"
    )


def daily_trips(rollup: DataFrame) -> DataFrame:
    out = rollup.groupBy("year", "month", "day").agg(F.sum("num_trips").cast("bigint").alias("num_trips"))
    return out.select(F.make_date("year", "month", "day").alias("date"), "year", "month", "day", "num_trips")


def top_areas(avg_ridership: DataFrame, k: int = 5) -> DataFrame:
    """The k areas with the highest average daily ridership, ranked 1..k."""
    order = [F.col("avg_daily_ridership").desc_nulls_last(), F.col("area_name").asc()]
    top = avg_ridership.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "area_name", "avg_daily_ridership")


def _with_all(df: DataFrame, keys: list[str], measure) -> DataFrame:
    """Aggregate by ``area_name`` + keys and by keys alone, in one pass."""
    out = df.groupingSets([["area_name", *keys], keys], "area_name", *keys).agg(
        measure, F.grouping("area_name").alias("_all")
    )
    return out.withColumn(
        "area_name", F.when(F.col("_all") == 1, F.lit(ALL_AREAS)).otherwise(F.col("area_name"))
    )


def _listed_or_all(df: DataFrame, listed: DataFrame) -> DataFrame:
    names = F.broadcast(listed.select(F.col("area_name").alias("_listed")).distinct())
    areas = df.filter(F.col("_all") == 0).join(names, F.col("area_name") == F.col("_listed"), "left_semi")
    return areas.unionByName(df.filter(F.col("_all") == 1)).drop("_all")


def daily_trips_by_user(rollup: DataFrame, listed: DataFrame) -> DataFrame:
    """Daily trips per rider type for listed areas plus ``All`` over every area."""
    base = rollup.withColumn("date", F.make_date("year", "month", "day"))
    totals = _with_all(base, ["user_type", "date"], F.sum("num_trips").cast("bigint").alias("num_trips"))
    picked = _listed_or_all(totals, listed)
    return picked.select(
        "area_name", "user_type", "date", F.year("date").cast("bigint").alias("year"),
        month_name(F.month("date")).alias("month"), F.dayofmonth("date").cast("bigint").alias("day"),
        "num_trips",
    )


def hourly_profile(kept: DataFrame, listed: DataFrame) -> DataFrame:
    """Mean over dates of trips per hour, for listed areas and ``All``."""
    base = kept.withColumn("date", F.make_date("year", "month", "day"))
    sums = _with_all(base, ["user_type", "date", "hour"], F.sum("num_trips").alias("_trips"))
    picked = _listed_or_all(sums, listed)
    return picked.groupBy("area_name", "user_type", "hour").agg(F.avg("_trips").alias("num_trips"))


def weekday_profile(daily: DataFrame, area: str = ALL_AREAS, quarter: int = 3) -> DataFrame:
    """Mean daily trips by rider type, month and weekday in one quarter."""
    rows = daily.filter((F.col("area_name") == area) & (F.quarter("date") == quarter))
    return rows.groupBy(
        "user_type", "month", weekday_abbr("date").alias("weekday"),
        F.month("date").cast("bigint").alias("month_order"), weekday_order("date").alias("weekday_order"),
    ).agg(F.avg("num_trips").alias("num_trips"))


def area_scorecard(
    capacity: DataFrame, ridership: DataFrame, stops: DataFrame, stations: DataFrame,
    phone: DataFrame, boundaries: DataFrame,
) -> DataFrame:
    """Inner join of the per-area tables and the boundary size."""
    return (
        capacity.join(ridership, "area_name")
        .join(stops, "area_name")
        .join(stations, "area_name")
        .join(phone.select("area_name", "num_stations_with_phone_unlock"), "area_name")
        .join(boundaries.select("area_name", F.col("neigh_shape_area").alias("shape_area")), "area_name")
        .select("area_name", "avg_station_capacity", "avg_daily_ridership", "neigh_transit_stops",
                "num_stations", "num_stations_with_phone_unlock", "shape_area")
    )


def series_endpoints(daily: DataFrame, area: str = ALL_AREAS) -> DataFrame:
    rows = daily.filter(F.col("area_name") == area)
    return rows.groupBy("user_type").agg(
        F.min("date").alias("first_date"), F.min_by("num_trips", "date").alias("first_trips"),
        F.max("date").alias("last_date"), F.max_by("num_trips", "date").alias("last_trips"),
    )


def dashboard_slice(daily: DataFrame, hourly: DataFrame, area: str = ALL_AREAS, month: str = ALL_AREAS) -> DataFrame:
    """Rows a dashboard selection shows: the daily series and the hourly profile.

    Month ``All`` drops the month predicate; area ``All`` selects the stored
    total rows. The month affects only the daily series.
    """
    d = daily.filter(F.col("area_name") == area)
    if month != ALL_AREAS:
        d = d.filter(F.col("month") == month)
    daily_part = d.select(
        F.lit("daily").alias("series"), "user_type", "date",
        F.lit(None).cast("bigint").alias("hour"), F.col("num_trips").cast("double").alias("value"),
    )
    hourly_part = hourly.filter(F.col("area_name") == area).select(
        F.lit("hourly").alias("series"), "user_type", F.lit(None).cast("date").alias("date"),
        "hour", F.col("num_trips").cast("double").alias("value"),
    )
    return daily_part.unionByName(hourly_part)


def hour_histogram(trips: DataFrame, cutoff: int = 23, width: int = 1) -> DataFrame:
    """Trips per start-hour bin, hours up to ``cutoff``."""
    hour = F.hour("start_time")
    return (
        trips.filter(hour <= cutoff)
        .groupBy((F.floor(hour / width) * width).cast("bigint").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("num_trips"))
    )
