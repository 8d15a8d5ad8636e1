"""Live queries: ridership cube and station-hour departures from a trip stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.operators import ridership as rc
from pedalgrid.plans.context import Context
from pedalgrid.session import run_dir
from pedalgrid.sinks.warehouse import is_folder
from pedalgrid.sources.tables import table_path
from pedalgrid.streaming.bikes import BikeArrivals
from pedalgrid.streaming.live import FirstLineBatches, LiveAggregate, run_available, trip_line_stream

# Landed bytes a micro-batch takes: each batch has fixed costs, however small it is.
BATCH_BYTES = 512 << 20
LIVE_CUBE_MEASURES = ["num_trips", "trip_duration", "num_docks"]


def live_cube_aggregate(dimension: DataFrame) -> LiveAggregate:
    """Additive cube measures per batch: trips, published duration, docks."""
    def partial(clean: DataFrame) -> DataFrame:
        joined = rc.join_stations(
            clean.select("start_station_name", "start_time", "user_type", "trip_duration",
                         "archive_name", "member_name"),
            dimension, columns=["capacity", "area_name"],
        )
        return rc.with_start_parts(joined).groupBy(*rc.CUBE_KEYS).agg(
            F.count(F.lit(1)).alias("num_trips"),
            F.coalesce(F.sum("trip_duration"), F.lit(0)).alias("trip_duration"),
            F.coalesce(F.sum("capacity"), F.lit(0)).alias("num_docks"),
        )
    return LiveAggregate("live_cube", partial, list(rc.CUBE_KEYS), LIVE_CUBE_MEASURES)


def hour_departures_aggregate() -> LiveAggregate:
    """Departures per start station and hour window of the start time."""
    def partial(clean: DataFrame) -> DataFrame:
        return clean.groupBy(
            "start_station_id", F.window("start_time", "1 hour").start.alias("window_start")
        ).agg(F.count(F.lit(1)).alias("num_trips"))
    return LiveAggregate("hour_departures", partial, ["start_station_id", "window_start"], ["num_trips"])


def _trip_lines(spark: SparkSession, root: str) -> DataFrame:
    table = table_path(root, "trip_records")
    # A stream reads folders: the table's own, or the one that holds its single file.
    source = (table, "*.parquet") if is_folder(spark, table) else (root, "trip_records.parquet")
    return trip_line_stream(spark, *source, bytes_per_batch=BATCH_BYTES)


def _run(spark: SparkSession, root: str, agg: LiveAggregate, name: str) -> tuple[FirstLineBatches, LiveAggregate]:
    out = run_dir(spark, name)
    handler = FirstLineBatches(f"{out}/tables", [agg])
    run_available(_trip_lines(spark, root), handler, f"{out}/checkpoint")
    return handler, agg


def live_ridership_cube(spark: SparkSession, root: str) -> DataFrame:
    """Cube kept current from streamed trip lines, read after the stream drained."""
    dim = Context(spark, root).dimension
    handler, agg = _run(spark, root, live_cube_aggregate(dim), "live_cube")
    return handler.result(spark, agg).select(*rc.CUBE_KEYS, *LIVE_CUBE_MEASURES)


def live_station_hour_departures(spark: SparkSession, root: str) -> DataFrame:
    """Running departures per station and start hour, late lines included."""
    handler, agg = _run(spark, root, hour_departures_aggregate(), "live_hours")
    return handler.result(spark, agg)


def live_bike_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each bike's last known station and number of trips, read after the stream drained."""
    out = run_dir(spark, "live_bikes")
    arrivals = BikeArrivals(out)
    run_available(_trip_lines(spark, root), arrivals, f"{out}/checkpoint")
    return arrivals.positions(spark)
