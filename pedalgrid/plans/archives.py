"""Queries over trip files kept as ZIP archives of monthly CSV files.

Each function takes a session and a folder (or URI) holding ``*.zip``
archives, at any depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalgrid.operators.quality import header_consistency
from pedalgrid.sources.archives import archive_headers, archive_rows, trip_lines


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Trip lines of every CSV member, tagged with archive, member and line number."""
    return trip_lines(archive_rows(spark, folder))


def trip_header_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each trip file's cleaned header equals the first file's."""
    return header_consistency(archive_headers(spark, folder))
