"""Station-hour facts for both trip ends, outlier filtering and daily rollup.

Both trip ends come from one scan: each trip emits a departure and an
arrival row through ``inline``. The rows are shuffled and sorted once by
station, hour, rider type and duration. Ranks within that order give the exact
median, and a group too large for memory spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions.text import present_name
from pedalgrid.functions.timefns import wrapped_duration
from pedalgrid.operators.stats import exact_quantiles
from pedalgrid.session import hint_broadcast, is_small, materialize

FACT_KEYS = ["station_name", "station_type", "year", "month", "day", "hour", "user_type"]
STAT_COLUMNS = [
    "station_name", "station_type", "year", "month", "day", "hour", "user_type", "num_trips",
    "duration_min", "duration_max", "duration_median", "duration_mean",
]


def trip_ends(trips: DataFrame, arrivals: bool = True) -> DataFrame:
    """One row per trip end: station_name, station_type, ts, user_type, duration_s."""
    start = F.struct(
        F.col("start_station_name").alias("station_name"),
        F.lit("start").alias("station_type"),
        F.col("start_time").alias("ts"),
    )
    ends = [start]
    if arrivals:
        ends.append(F.struct(
            F.col("end_station_name").alias("station_name"),
            F.lit("end").alias("station_type"),
            F.col("end_time").alias("ts"),
        ))
    return trips.select(
        F.inline(F.array(*ends)), "user_type",
        wrapped_duration("start_time", "end_time").alias("duration_s"),
    )


def with_complete_end(trips: DataFrame) -> DataFrame:
    """Trips that also name their end station (id present, name not missing)."""
    return trips.filter(F.col("end_station_id").isNotNull() & present_name("end_station_name"))


def station_hour_stats(ends: DataFrame) -> DataFrame:
    """Trips and duration min, max, median, mean per station, hour and rider type."""
    # Hours since 1970 come first: they tell most groups apart, which makes the sort cheap.
    keys = ["_hours", "station_name", "station_type", "user_type"]
    rows = ends.select(
        (F.unix_date(F.to_date("ts")) * 24 + F.hour("ts")).alias("_hours"),
        "station_name", "station_type", "user_type", "duration_s",
    )
    order = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("duration_s"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.withColumns({"_rank": F.row_number().over(order), "_n": F.count("duration_s").over(whole)})
    # The one or two middle values.
    middle = F.when((2 * F.col("_rank")).between(F.col("_n"), F.col("_n") + 2), F.col("duration_s"))
    date = F.date_from_unix_date(F.floor(F.col("_hours") / 24).cast("int"))
    return ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.min("duration_s").alias("duration_min"),
        F.max("duration_s").alias("duration_max"),
        F.avg(middle).alias("duration_median"),
        (F.sum("duration_s") / F.count(F.lit(1))).alias("duration_mean"),
    ).withColumns({
        "year": F.year(date).cast("bigint"), "month": F.month(date).cast("bigint"),
        "day": F.dayofmonth(date).cast("bigint"), "hour": F.pmod("_hours", F.lit(24)).cast("bigint"),
    }).select(*STAT_COLUMNS)


def station_hour_facts(stats: DataFrame, dimension: DataFrame) -> DataFrame:
    """Stats joined to the station dimension by exact name; capacity required."""
    dim = dimension.select(
        F.col("name").alias("station_name"), "station_id", "area_name", "capacity"
    ).filter(F.col("capacity").isNotNull()).persist()
    return stats.join(hint_broadcast(dim, is_small(dim)), "station_name", "inner")


def iqr_fences(df: DataFrame, column: str, k: float = 1.5) -> tuple[float, float, float, float]:
    """(q1, q3, lower, upper) with exact interpolated quartiles."""
    q = exact_quantiles(df, column, [0.25, 0.75])
    q1, q3 = q[0.25], q[0.75]
    if q1 is None:
        return None, None, None, None
    return q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def duration_outlier_filter(facts: DataFrame, floor_s: float = 60.0, k: float = 1.5) -> DataFrame:
    """Departure rows with mean duration at least ``floor_s`` and inside the IQR fence."""
    survivors = facts.filter((F.col("station_type") == "start") & (F.col("duration_mean") >= floor_s))
    survivors = materialize(survivors, "outlier_survivors")
    _, _, lower, upper = iqr_fences(survivors, "duration_mean", k)
    if lower is None:
        return survivors.limit(0)
    return survivors.filter(F.col("duration_mean").between(lower, upper))


def station_day_rollup(kept: DataFrame, dimension: DataFrame, area_profile: DataFrame) -> DataFrame:
    """Trips per station, day and rider type; station attributes carried by min."""
    phone = dimension.select("station_id", "area_name", "phone").persist()
    stops = area_profile.select("area_name", "neigh_transit_stops").persist()
    joined = (
        kept.join(hint_broadcast(phone, is_small(phone)), ["station_id", "area_name"], "left")
        .join(hint_broadcast(stops, is_small(stops)), "area_name", "left")
    )
    return joined.groupBy("station_name", "year", "month", "day", "user_type").agg(
        F.sum("num_trips").cast("bigint").alias("num_trips"),
        F.min("area_name").alias("area_name"),
        F.min("capacity").alias("capacity"),
        F.min("phone").alias("phone"),
        F.min("neigh_transit_stops").alias("neigh_transit_stops"),
    )


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net change per station and day.

    One scan emits both ends; a single aggregation counts them.
    """
    ends = trips.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.to_date("start_time").alias("date"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.to_date("end_time").alias("date"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))).filter(F.col("station_id").isNotNull())
    flows = ends.groupBy("station_id", "date").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))
