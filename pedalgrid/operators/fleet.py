"""How many bikes are on the road at once, per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.session import materialize


def fleet_in_use(trips: DataFrame) -> DataFrame:
    """Highest number of trips under way in one minute of each date, when it is first reached, and all ride minutes.

    A trip counts from its start minute up to the one before its end, on every
    date it touches. Trips become one change of the level per minute before
    anything is put in order, so the windows grow with the calendar and not with
    the number of trips. Dates without a trip under way have no row.
    """
    used = trips.filter("end_time > start_time")
    ends = F.array(
        F.struct(F.col("start_time").alias("minute"), F.lit(1).alias("change")),
        F.struct(F.col("end_time").alias("minute"), F.lit(-1).alias("change")))
    changes = materialize(used.select(F.inline(ends)).groupBy("minute").agg(F.sum("change").alias("change")), "changes")

    # Every date begins with a level of its own, also one on which no trip starts or ends.
    dates = changes.agg(F.min("minute").cast("date").alias("a"), F.max("minute").cast("date").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("date"))
    midnights = dates.select(F.col("date").cast("timestamp_ntz").alias("minute"), F.lit(0).cast("bigint").alias("change"))
    steps = changes.unionByName(midnights).groupBy("minute").agg(F.sum("change").alias("change")).withColumn(
        "date", F.col("minute").cast("date"))
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy("date").agg(F.sum("change").alias("change")).select(
        "date", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))

    day = Window.partitionBy("date").orderBy("minute")
    until = F.coalesce(F.lead("minute").over(day), F.date_add("date", 1).cast("timestamp_ntz"))
    levels = steps.select(
        "date", "minute", F.sum("change").over(day).alias("risen"), F.timestamp_diff("MINUTE", "minute", until).alias("minutes")
    ).join(carried, "date").withColumn("level", F.col("carried") + F.col("risen"))
    return levels.groupBy("date").agg(
        F.max("level").alias("peak_trips"),
        F.min_by("minute", F.struct(-F.col("level"), F.col("minute"))).alias("peak_time"),
        F.sum(F.col("level") * F.col("minutes")).alias("ride_minutes"),
    ).filter("peak_trips > 0")
