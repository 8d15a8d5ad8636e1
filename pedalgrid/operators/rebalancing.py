"""Where bikes run out or pile up, and where crews move them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.session import broadcast_if_small, deal


def station_balance(trips: DataFrame) -> DataFrame:
    """(station_id, minute, change): arrivals minus departures in each minute with either.

    Trip times have no seconds.
    """
    ends = F.array(*[
        F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_time").alias("minute"), F.lit(one).alias("one"))
        for end, one in (("start", -1), ("end", 1))])
    return trips.select(F.inline(ends)).filter("station_id IS NOT NULL").groupBy("station_id", "minute").agg(
        F.sum("one").alias("change"))


def station_rebalancing_need(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Stations and days whose running balance leaves the range of their docks.

    Changes are summed per minute before they are put in order, and the order
    is that of one station and day, so no window is longer than a day.
    """
    docks = feed.select(F.col("station_id").try_cast("bigint").alias("station_id"), "capacity").filter(
        "station_id IS NOT NULL AND capacity IS NOT NULL")
    changes = station_balance(trips).withColumn("date", F.col("minute").cast("date")).join(broadcast_if_small(docks), "station_id")
    so_far = Window.partitionBy("station_id", "date").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("balance", F.sum("change").over(so_far))
    days = running.groupBy("station_id", "date").agg(
        F.first("capacity").alias("capacity"),
        F.greatest(F.max("balance"), F.lit(0)).alias("max_surplus"),
        F.greatest(-F.min("balance"), F.lit(0)).alias("max_shortage"),
        F.min(F.when(F.abs("balance") > F.col("capacity"), F.col("minute"))).alias("breach_time"),
        F.sum("change").alias("net"),
    )
    return days.filter("breach_time IS NOT NULL")


def bike_relocations(trips: DataFrame, rows: int | None = None) -> DataFrame:
    """Bikes taken from and brought to each station per month, between successive trips of a bike.

    A bike was moved when its next trip starts elsewhere, and not before the
    last one ended. Trips without an end station show no move. Bikes are dealt
    into partitions by the number of trips; ``rows`` is a known upper bound of
    it, which saves counting them.
    """
    by_time = Window.partitionBy("bike_id").orderBy("start_time", "trip_id")
    after = lambda c: F.lead(c).over(by_time)
    dealt = deal(trips.filter("bike_id IS NOT NULL").select(
        "bike_id", "trip_id", "start_time", "start_station_id", "end_time", "end_station_id",
    ), ["bike_id"], trips.count() if rows is None else rows)
    moves = dealt.select(
        "end_station_id", "end_time", after("start_station_id").alias("to"), after("start_time").alias("at"),
    ).filter((F.col("to") != F.col("end_station_id")) & (F.col("at") >= F.col("end_time")))
    sides = F.array(
        F.struct(F.col("end_station_id").alias("station_id"), F.lit(1).alias("taken"), F.lit(0).alias("brought")),
        F.struct(F.col("to").alias("station_id"), F.lit(0).alias("taken"), F.lit(1).alias("brought")))
    return moves.select("at", F.inline(sides)).groupBy(
        "station_id", F.year("at").cast("bigint").alias("year"), F.month("at").cast("bigint").alias("month"),
    ).agg(F.sum("taken").alias("bikes_taken"), F.sum("brought").alias("bikes_brought"))
