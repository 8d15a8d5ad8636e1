"""Station feed: typed station rows from the feed snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION_COLUMNS = [
    "station_id", "name", "physical_configuration", "lat", "lon", "altitude", "address",
    "post_code", "capacity", "is_charging_station", "rental_methods", "groups",
]


def strict_bigint(col: str, what: str):
    """Cast digit text to bigint; any other non-NULL text fails the job."""
    c = F.col(col)
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(c.rlike(r"^\s*[-+]?[0-9]+\s*$"), F.trim(c).cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit(f"non-numeric {what}: "), c)).cast("bigint"))
    )


def nan_to_null(col: str):
    c = F.col(col)
    return F.when(~F.isnan(c), c)


def station_feed_scan(feed: DataFrame) -> DataFrame:
    """One typed row per feed row: numeric id, NaN read as NULL, arrays in order."""
    return feed.select(
        strict_bigint("station_id", "station_id").alias("station_id"),
        "name",
        "physical_configuration",
        nan_to_null("lat").alias("lat"),
        nan_to_null("lon").alias("lon"),
        nan_to_null("altitude").alias("altitude"),
        "address",
        "post_code",
        "capacity",
        "is_charging_station",
        "rental_methods",
        "groups",
    )
