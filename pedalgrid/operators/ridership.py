"""Ridership cube: departures by area, rider type, time and source file.

Trips meet the station dimension through a broadcast hash join on the start
station name (the dimension is counted first to prove it small), so the
fact side is never shuffled for the join. The cube itself is one hash
aggregation with map-side partial sums; the hub station that starts a tenth
of all trips only makes some partial buffers busier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions.text import present_name
from pedalgrid.functions.timefns import weekday_name
from pedalgrid.session import broadcast_if_small, hint_broadcast, is_small

CUBE_KEYS = [
    "area_name", "user_type", "start_year", "start_month", "start_weekday", "start_hour",
    "zip_file", "csv_file",
]
FLAG_COLUMNS = ["physicalkey", "transitcard", "creditcard", "phone"]


def join_stations(
    trips: DataFrame, dimension: DataFrame, trip_name: str = "start_station_name",
    columns: list[str] | None = None,
) -> DataFrame:
    """Inner join of trips to the station dimension on exact station name.

    Unknown names vanish and a name shared by n stations gives n rows.
    ``columns`` picks dimension columns to carry (default all but ``name``).
    """
    keep = columns or [c for c in dimension.columns if c != "name"]
    dim = dimension.select(F.col("name").alias(trip_name), *keep).persist()
    return trips.join(broadcast_if_small(dim), trip_name, "inner")


def with_start_parts(df: DataFrame) -> DataFrame:
    st = F.col("start_time")
    return df.withColumns({
        "start_year": F.year(st).cast("bigint"),
        "start_month": F.month(st).cast("bigint"),
        "start_weekday": weekday_name(st),
        "start_hour": F.hour(st).cast("bigint"),
        "zip_file": F.col("archive_name"),
        "csv_file": F.col("member_name"),
    })


def _sum(col: str):
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def ridership_cube(joined: DataFrame) -> DataFrame:
    """Group trips joined to stations by the cube keys.

    Dock and campus totals are summed once per trip, as the published cube
    does; :func:`cube_docks_once` counts them once per group instead.
    """
    return with_start_parts(joined).groupBy(*CUBE_KEYS).agg(
        _sum("trip_duration").alias("trip_duration"),
        F.count_distinct("start_station_name").alias("num_stations"),
        F.count(F.lit(1)).alias("num_trips"),
        _sum("capacity").alias("num_docks"),
        *[_sum(f).alias(f"num_trips_{f}") for f in FLAG_COLUMNS],
        _sum("neigh_colleges_univs").alias("neigh_colleges_univs"),
    )


def cube_docks_once(joined: DataFrame) -> DataFrame:
    """Cube variant: each station's docks and the area's campuses once per group.

    Trips are first folded to one row per (group, station) with a map-side
    partial count, so the second aggregation sees each station once.
    """
    per_station = with_start_parts(joined).groupBy(*CUBE_KEYS, "station_id").agg(
        F.count(F.lit(1)).alias("_trips"),
        F.max("capacity").alias("_capacity"),
        F.max("neigh_colleges_univs").alias("_campuses"),
    )
    return per_station.groupBy(*CUBE_KEYS).agg(
        F.sum("_trips").cast("bigint").alias("num_trips"),
        _sum("_capacity").alias("num_docks"),
        F.coalesce(F.max("_campuses"), F.lit(0)).cast("bigint").alias("neigh_colleges_univs"),
    )


def monthly_area_growth(cube: DataFrame, base_year: int = 2021, next_year: int = 2022) -> DataFrame:
    """Year-over-year change of monthly departures per area and rider type."""
    t1 = F.sum(F.when(F.col("start_year") == base_year, F.col("num_trips")).otherwise(0)).cast("bigint")
    t2 = F.sum(F.when(F.col("start_year") == next_year, F.col("num_trips")).otherwise(0)).cast("bigint")
    grouped = cube.groupBy("area_name", "user_type", "start_month").agg(
        t1.alias(f"trips_{base_year}"), t2.alias(f"trips_{next_year}")
    )
    a, b = F.col(f"trips_{base_year}"), F.col(f"trips_{next_year}")
    return grouped.filter((a != 0) | (b != 0)).withColumn(
        "pct_change", F.try_divide(100.0 * (b - a), F.nullif(a, F.lit(0)))
    )


def area_flow_matrix(trips: DataFrame, dimension: DataFrame) -> DataFrame:
    """Trips between origin and destination areas per month and rider type."""
    areas = dimension.select("name", "area_name").persist()
    small = is_small(areas)
    origin = hint_broadcast(areas.select(
        F.col("name").alias("start_station_name"), F.col("area_name").alias("origin_area")), small)
    dest = hint_broadcast(areas.select(
        F.col("name").alias("end_station_name"), F.col("area_name").alias("destination_area")), small)
    both = (
        trips.filter(present_name("end_station_name"))
        .select("start_station_name", "end_station_name", "start_time", "user_type")
        .join(origin, "start_station_name")
        .join(dest, "end_station_name")
    )
    return both.groupBy(
        "origin_area", "destination_area",
        F.year("start_time").cast("bigint").alias("year"),
        F.month("start_time").cast("bigint").alias("month"),
        "user_type",
    ).agg(F.count(F.lit(1)).alias("num_trips"))


def area_flow_top_pairs(flows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pairs of origin and destination area with the most trips in each month.

    ``flows`` is the result of ``area_flow_matrix``. Equal pairs are ranked by
    their names, so no rank occurs twice.
    """
    pairs = flows.groupBy("year", "month", "origin_area", "destination_area").agg(F.sum("num_trips").alias("num_trips"))
    order = Window.partitionBy("year", "month").orderBy(F.desc("num_trips"), "origin_area", "destination_area")
    return pairs.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= k).select(
        "year", "month", "rank", "origin_area", "destination_area", "num_trips")
