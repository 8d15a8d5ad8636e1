"""Trip cleaning: typed, validated, de-duplicated departures.

Steps, in order:

1. drop lines missing the start station id or name (NULL or the text NULL);
2. keep, per (archive, file, trip id, start time), the line that comes first
   in its file (smallest ``line_no``);
3. quarantine lines whose times do not parse, whose user type is not one of
   the allowed values, or whose start year is not wanted.

Keep-first is a ``row_number`` window on the full trip key. The key is
near-unique, so its hash partitioning stays even however hot a station is.
Lines are dealt by that key first and sorted once, in partitions whose number
grows with the table, so that one task's memory doesn't.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalgrid.functions.text import present_name
from pedalgrid.functions.timefns import parse_wall_clock
from pedalgrid.session import deal

USER_TYPES = ("Annual Member", "Casual Member")
TRIP_YEARS = (2021, 2022)
TRIP_KEY = ["archive_name", "member_name", "trip_id", "start_time"]
GLOBAL_TRIP_KEY = ["trip_id", "start_time"]
# The trip key as lines are sorted by it: the id decides nearly always, file names are mostly equal.
SORTED_TRIP_KEY = [*GLOBAL_TRIP_KEY, "member_name", "archive_name"]

CLEAN_COLUMNS = [
    "trip_id", "trip_duration", "start_station_id", "start_time", "start_station_name",
    "end_station_id", "end_time", "end_station_name", "bike_id", "user_type",
    "archive_name", "member_name",
]


def complete_start(df: DataFrame) -> Column:
    """Start station id and name both present."""
    return F.col("start_station_id").isNotNull() & present_name("start_station_name")


def complete_end() -> Column:
    """End station id and name both present."""
    return F.col("end_station_id").isNotNull() & present_name("end_station_name")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that sorts first by ``order``; all other rows go."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def drop_missing(raw: DataFrame) -> DataFrame:
    """Step 1: lines with a start station id and name."""
    return raw.filter(complete_start(raw))


def deduplicate(raw: DataFrame, global_scope: bool = False) -> DataFrame:
    """Steps 1 and 2: keep-first per trip key, within each file or across files.

    The key uses the start time as written; the fixed-width text is equal
    exactly when the parsed times are.
    """
    keys = GLOBAL_TRIP_KEY if global_scope else SORTED_TRIP_KEY
    order = ["archive_name", "member_name", "line_no"] if global_scope else ["line_no"]
    return keep_first(deal(drop_missing(raw), keys, raw.count()), keys, order)


def quarantine_reason(
    user_types: Sequence[str] = USER_TYPES, years: Sequence[int] = TRIP_YEARS
) -> Column:
    """Why a de-duplicated line is rejected, or NULL when it is clean."""
    start, end = F.col("start_time"), F.col("end_time")
    return (
        F.when(start.isNull() | end.isNull(), F.lit("unparsable_time"))
        .when(~F.col("user_type").isin(*user_types) | F.col("user_type").isNull(), F.lit("user_type"))
        .when(~F.year(start).isin(*years), F.lit("start_year"))
    )


@dataclass
class CleanTrips:
    """Clean rows, quarantined rows, and ``lines``: every kept line with its
    parsed times, original time text and ``reason`` (NULL when clean)."""

    clean: DataFrame
    quarantine: DataFrame
    lines: DataFrame


def clean_trips(
    raw: DataFrame,
    user_types: Sequence[str] = USER_TYPES,
    years: Sequence[int] = TRIP_YEARS,
    global_scope: bool = False,
) -> CleanTrips:
    """Raw trip lines to clean departures and quarantined lines with a reason."""
    kept = deduplicate(raw, global_scope)
    typed = kept.withColumns({
        "_start_text": F.col("start_time"),
        "_end_text": F.col("end_time"),
        "start_time": parse_wall_clock("start_time"),
        "end_time": parse_wall_clock("end_time"),
    }).withColumn("reason", quarantine_reason(user_types, years))
    clean = typed.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    quarantine = typed.filter(F.col("reason").isNotNull()).select(
        "trip_id", "trip_duration", "start_station_id",
        F.col("_start_text").alias("start_time"), "start_station_name", "end_station_id",
        F.col("_end_text").alias("end_time"), "end_station_name", "bike_id", "user_type",
        "archive_name", "member_name", "line_no", "reason",
    )
    return CleanTrips(clean, quarantine, typed)


def trip_clean(raw: DataFrame, **kwargs) -> DataFrame:
    """Clean departures only (see :func:`clean_trips`)."""
    return clean_trips(raw, **kwargs).clean
