"""Last known station of every bike, from a stream of landed trip lines.

Each micro-batch becomes one row per trip in a partition of its own. A batch
that runs again after a stop replaces that partition, so no line counts twice,
and the result doesn't depend on the order in which lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalgrid.functions.timefns import parse_wall_clock
from pedalgrid.sinks.warehouse import overwrite_partitions

TRIP = ["bike_id", "trip_id", "start_time"]
ARRIVALS = ("bike_id bigint, trip_id bigint, start_time string, "
            "last struct<arrived_at: timestamp_ntz, trip_id: bigint, order: bigint>, batch_id bigint")


class BikeArrivals:
    """``foreachBatch`` handler that keeps the last arrival of every trip of a bike."""

    def __init__(self, folder: str):
        self.path = f"{folder.rstrip('/')}/arrivals"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The greatest arrival is the latest, then that of the greatest trip, then that at the smallest station.
        arrival = F.struct(parse_wall_clock("end_time").alias("arrived_at"), "trip_id", (-F.col("end_station_id")).alias("order"))
        last = batch.withColumn("last", arrival).filter("bike_id IS NOT NULL AND last.arrived_at IS NOT NULL").groupBy(
            *TRIP).agg(F.max("last").alias("last"))
        overwrite_partitions(last.withColumn("batch_id", F.lit(batch_id)), self.path, ["batch_id"])

    def positions(self, spark: SparkSession) -> DataFrame:
        """One row per bike: latest arrival, its station (NULL if unknown) and the number of distinct trips."""
        trips = spark.read.schema(ARRIVALS).parquet(self.path).groupBy(*TRIP).agg(F.max("last").alias("last"))
        return trips.groupBy("bike_id").agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("num_trips")).select(
            "bike_id", (-F.col("last.order")).alias("station_id"), "last.arrived_at", "num_trips")
