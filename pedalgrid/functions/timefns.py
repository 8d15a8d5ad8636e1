"""Time expressions: strict wall-clock parsing, calendar parts and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; month number n maps to entry n.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
# English weekday names, Monday first (ISO order).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

SECONDS_PER_DAY = 86400

# Trip files write times as MM/dd/yyyy HH:mm.
_US_MINUTE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_wall_clock(col: str | Column) -> Column:
    """Parse ``MM/dd/yyyy HH:mm`` text to a ``timestamp_ntz``; junk gives NULL.

    The text must match the form exactly and name a real calendar minute.
    No time zone is applied, so a daylight-saving gap is not shifted. One
    anchored pattern check validates the fixed-width text; the parts are then
    cut by position, which is much cheaper than one regex capture per part.
    """
    c = _c(col)

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).cast("int")

    return F.when(
        c.rlike(_US_MINUTE),
        F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), part(12, 2), part(15, 2), F.lit(0)),
    )


def weekday_name(col: str | Column) -> Column:
    """Full English weekday name (Monday .. Sunday)."""
    return F.date_format(_c(col), "EEEE")


def weekday_abbr(col: str | Column) -> Column:
    """Three-letter English weekday name (Mon .. Sun)."""
    return F.date_format(_c(col), "EEE")


def weekday_order(col: str | Column) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(_c(col)) + 1).cast("bigint")


def month_name(month_number: str | Column) -> Column:
    """Full English month name of a month number; unknown numbers give NULL."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.try_element_at(names, _c(month_number).cast("int"))


def wrapped_duration(start: str | Column, end: str | Column) -> Column:
    """Seconds component of ``end - start``: always 0 .. 86399.

    -5 s gives 86395 and 25 h gives 3600, as a day-and-seconds split does.
    """
    return F.pmod(elapsed_seconds(start, end), F.lit(SECONDS_PER_DAY)).cast("bigint")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("SECOND", _c(start), _c(end)).cast("bigint")


def localize(col: str | Column, zone: str) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as an instant in ``zone``.

    An autumn overlap takes the earlier instant; a time in a spring gap moves
    forward by the length of the gap.
    """
    c = _c(col)
    return F.make_timestamp_ltz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit(zone)
    )


def calendar_parts(col: str | Column, prefix: str) -> dict[str, Column]:
    """Year, month, day, hour, minute and quarter of a timestamp as bigints."""
    c = _c(col)
    return {
        f"{prefix}year": F.year(c).cast("bigint"),
        f"{prefix}month": F.month(c).cast("bigint"),
        f"{prefix}day": F.dayofmonth(c).cast("bigint"),
        f"{prefix}hour": F.hour(c).cast("bigint"),
        f"{prefix}minute": F.minute(c).cast("bigint"),
        f"{prefix}quarter": F.quarter(c).cast("bigint"),
    }
