"""Daily departures per area, forecast four weeks ahead.

The forecast of an area and date is a product of three averages, all of days
before the horizon:

- level: the area's trips a day over the last ``LEVEL_DAYS``;
- weekday: the network's trips on that weekday against its mean day, over the
  last ``WEEKDAY_DAYS``;
- season: the network's trips around the same date a year earlier against those
  a year before the level was taken, or 1 without such a year.

Areas and dates are counted first; what follows works on days, not on trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.session import materialize

HORIZON_DAYS = 28
LEVEL_DAYS = 28
WEEKDAY_DAYS = 84
# 52 weeks, so weekdays agree.
YEAR_DAYS = 364
SEASON_DAYS = 21


def _mean(first: int, last: int) -> Column:
    """Trips a day over the days ``first`` to ``last`` after the start of the horizon."""
    return F.sum(F.when(F.col("day").between(first, last), F.col("trips"))) / (last - first + 1)


def daily_ridership_forecast(trips: DataFrame) -> DataFrame:
    """(area_name, date, trips, forecast) of the last 28 days of ``trips`` (area_name, start_time).

    Every area with trips before the horizon has a row for each of its dates. Without trips before
    it there is no row.
    """
    daily = materialize(trips.groupBy("area_name", F.col("start_time").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("trips")), "area_days")
    last = daily.agg(F.max("date")).first()[0]
    begin = F.date_sub(F.lit(last), HORIZON_DAYS - 1)
    # Day 0 is the first of the horizon; the past has negative numbers.
    numbered = daily.withColumn("day", F.datediff("date", begin))
    past = numbered.filter("day < 0")
    network = past.groupBy("day").agg(F.sum("trips").alias("trips"))

    weeks = network.filter(F.col("day") >= -WEEKDAY_DAYS)
    total, year_ago = network.agg(
        F.sum(F.when(F.col("day") >= -WEEKDAY_DAYS, F.col("trips"))), _mean(-LEVEL_DAYS - YEAR_DAYS, -1 - YEAR_DAYS)).first()
    weekday = weeks.groupBy(F.pmod("day", F.lit(7)).alias("weekday")).agg((F.sum("trips") * 7 / F.lit(total)).alias("_weekday"))
    # Each day of last year counts for the dates up to ``SEASON_DAYS // 2`` days around it.
    same = F.col("day") + YEAR_DAYS
    season = network.select("trips", F.explode(F.sequence(same - SEASON_DAYS // 2, same + SEASON_DAYS // 2)).alias("ahead")).groupBy(
        "ahead").agg((F.sum("trips") / SEASON_DAYS / F.lit(year_ago)).alias("_season"))

    areas = past.groupBy("area_name").agg(F.coalesce(_mean(-LEVEL_DAYS, -1), F.lit(0.0)).alias("level"))
    dates = areas.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1)))).withColumn(
        "weekday", F.pmod("ahead", F.lit(7)))
    came = numbered.filter("day >= 0").select("area_name", F.col("day").alias("ahead"), "trips")
    usual = lambda c: F.coalesce(c, F.lit(1.0))
    return dates.join(weekday, "weekday", "left").join(season, "ahead", "left").join(
        came, ["area_name", "ahead"], "left").select(
        "area_name", F.date_add(begin, F.col("ahead")).alias("date"), F.coalesce("trips", F.lit(0)).alias("trips"),
        (F.col("level") * usual("_season") * usual("_weekday")).alias("forecast"))
