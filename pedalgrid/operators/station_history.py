"""Stations over time: versions from copies of the feed, and departures per version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.session import broadcast_if_small, materialize


def station_feed_history(snapshots: DataFrame) -> DataFrame:
    """One row per longest run of feed copies that list a station unchanged.

    Capacity and the ordered list of rental methods make a version; a copy
    without the station ends it. ``valid_to`` is the next copy after the run,
    NULL while the version lasts. Only the times of the copies are put in one
    order; the rest is ordered by station.
    """
    in_order = Window.orderBy("snapshot_at")
    copies = snapshots.select("snapshot_at").distinct().select(
        "snapshot_at", F.row_number().over(in_order).alias("_copy"), F.lead("snapshot_at").over(in_order).alias("_next"))
    listed = snapshots.select(
        F.col("station_id").try_cast("bigint").alias("station_id"), "snapshot_at", "capacity", "rental_methods",
    ).join(broadcast_if_small(copies), "snapshot_at")
    by_time = Window.partitionBy("station_id").orderBy("_copy")
    before = lambda c: F.lag(c).over(by_time)
    goes_on = (
        (F.col("_copy") - before("_copy") <= 1)
        & F.col("capacity").eqNullSafe(before("capacity"))
        & F.col("rental_methods").eqNullSafe(before("rental_methods"))
    )
    changed = listed.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    runs = changed.withColumn("_version", F.sum("_new").over(by_time))
    return runs.groupBy("station_id", "_version").agg(
        F.min("snapshot_at").alias("valid_from"),
        F.max_by("_next", "_copy").alias("valid_to"),
        F.first("capacity").alias("capacity"),
        F.first("rental_methods").alias("rental_methods"),
        F.count_distinct("_copy").alias("num_snapshots"),
    ).drop("_version")


@dataclass
class VersionRidership:
    """Departures per station version, and per station those at a time without a version."""

    versions: DataFrame
    unmatched: DataFrame


def ridership_by_version(trips: DataFrame, history: DataFrame) -> VersionRidership:
    """Departures while each version of their start station was valid.

    Versions are laid out by day, so a departure meets only those of its own
    station and date, and a hot station is spread over its days.
    """
    starts = trips.select(F.col("start_station_id").alias("_station"), "start_time")
    first, last = starts.agg(F.min("start_time").cast("date"), F.max("start_time").cast("date")).first()
    begin = F.greatest(F.col("valid_from").cast("date"), F.lit(first))
    end = F.least(F.coalesce(F.col("valid_to").cast("date"), F.lit(last)), F.lit(last))
    days = history.select("station_id", "valid_from", "valid_to", F.explode(
        F.when(begin <= end, F.sequence(begin, end))).alias("_day"))
    valid = (F.col("start_time") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("start_time") < F.col("valid_to")))
    on = (F.col("_station") == F.col("station_id")) & (F.col("start_time").cast("date") == F.col("_day")) & valid
    counted = materialize(
        starts.join(broadcast_if_small(days), on, "left")
        .groupBy("_station", "valid_from", F.col("start_time").cast("date").alias("date")).count(), "version_days")
    found = counted.filter("valid_from IS NOT NULL").groupBy(F.col("_station").alias("station_id"), "valid_from").agg(
        F.sum("count").alias("departures"), F.count(F.lit(1)).alias("active_days"))
    total = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    versions = history.select("station_id", "valid_from", "capacity").join(found, ["station_id", "valid_from"], "left").select(
        "station_id", "valid_from", "capacity", total("departures"), total("active_days")).withColumn(
        "departures_per_dock_day", F.try_divide("departures", F.col("capacity") * F.col("active_days")))
    unmatched = counted.filter("valid_from IS NULL").groupBy(F.col("_station").alias("station_id")).agg(
        F.sum("count").alias("departures"))
    return VersionRidership(versions, unmatched)
