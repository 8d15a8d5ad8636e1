"""Text expressions: missing-value tokens, literal repairs, keys and labels."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default ordered literal repairs of area names in civic sources.
AREA_NAME_REPAIRS: list[tuple[str, str]] = [("St.Clement", "St. Clement")]

# Text that trip files use for a missing station name.
MISSING_NAME_TOKENS = ["NULL"]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def present_name(col: str | Column) -> Column:
    """True when a name is neither NULL nor a missing-value token."""
    c = _c(col)
    return c.isNotNull() & ~c.isin(*MISSING_NAME_TOKENS)


def fix_names(col: str | Column, repairs: Sequence[tuple[str, str]] = AREA_NAME_REPAIRS) -> Column:
    """Apply ordered literal replacements; case-sensitive, no patterns."""
    c = _c(col)
    for old, new in repairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def area_key(name: str | Column, number: str | Column) -> Column:
    """``name (number)``; NULL when either part is NULL."""
    return F.concat(_c(name), F.lit(" ("), _c(number), F.lit(")"))


def grouped_number(col: str | Column) -> Column:
    """``"12,345"`` to ``12345.0``; empty or non-numeric text gives NULL."""
    return F.nullif(F.regexp_replace(_c(col), ",", ""), F.lit("")).try_cast("double")


def area_label(col: str | Column) -> Column:
    """Area name without its trailing ``(number)``."""
    return F.regexp_replace(_c(col), r"\s*\(\d+\)$", "")


def year_month_key(year: str | Column, month: str | Column) -> Column:
    """Zero-padded ``YYYY-MM``."""
    return F.concat(
        F.lpad(_c(year).cast("string"), 4, "0"), F.lit("-"), F.lpad(_c(month).cast("string"), 2, "0")
    )


def file_name(url: str | Column) -> Column:
    """Last path segment of a URL or path."""
    return F.substring_index(_c(url), "/", -1)


def name_year(name: str | Column, suffix: str = ".zip") -> Column:
    """Year as the last dash-separated token of a file name without its suffix."""
    stem = F.regexp_replace(_c(name), re.escape(suffix) + "$", "")
    return F.substring_index(stem, "-", -1).try_cast("bigint")


def normalize_header(name: str) -> str:
    """Clean one CSV header: keep ASCII letters, digits and spaces, then snake case.

    A mis-decoded byte-order mark and punctuation vanish; runs of spaces
    become one underscore, so ``Trip  Duration`` gives ``trip_duration``.
    """
    kept = re.sub(r"[^A-Za-z0-9\s]", "", name)
    return re.sub(r"\s+", "_", kept.strip()).lower()
