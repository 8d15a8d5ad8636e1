"""Explicit schemas of the landed tables.

File readers do not enforce these on their own, so every source reads with
the schema and the contract checks in ``operators.quality`` test the rest.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, D, B = StringType(), LongType(), DoubleType(), BooleanType()

TRIP_RECORDS = _schema(
    ("trip_id", L),
    ("trip_duration", L),
    ("start_station_id", L),
    ("start_time", S),
    ("start_station_name", S),
    ("end_station_id", L),
    ("end_time", S),
    ("end_station_name", S),
    ("bike_id", L),
    ("user_type", S),
    ("archive_name", S),
    ("member_name", S),
    ("line_no", L),
)

STATION_FEED = _schema(
    ("station_id", S),
    ("name", S),
    ("physical_configuration", S),
    ("lat", D),
    ("lon", D),
    ("altitude", D),
    ("address", S),
    ("post_code", S),
    ("cross_street", S),
    ("obcn", S),
    ("nearby_distance", D),
    ("capacity", L),
    ("is_charging_station", B),
    ("rental_methods", ArrayType(S)),
    ("groups", ArrayType(S)),
)

AREA_BOUNDARIES = _schema(
    ("area_id", L),
    ("area_short_code", S),
    ("area_long_code", S),
    ("area_name", S),
    ("classification", S),
    ("classification_code", S),
    ("shape_area", D),
    ("shape_length", D),
    ("geometry", S),
)

CENSUS_PROFILE = _schema(
    ("row_id", L),
    ("category", S),
    ("topic", S),
    ("data_source", S),
    ("characteristic", S),
    ("column_name", S),
    ("value", S),
)

TRANSIT_STOPS = _schema(
    ("stop_id", L),
    ("stop_code", L),
    ("stop_name", S),
    ("stop_desc", S),
    ("stop_lat", D),
    ("stop_lon", D),
    ("zone_id", D),
    ("stop_url", S),
    ("location_type", D),
    ("parent_station", D),
    ("stop_timezone", D),
    ("wheelchair_boarding", L),
)

POI_PLACES = _schema(
    ("_id", L),
    ("NAME", S),
    ("ATTRACTION", S),
    ("CATEGORY", S),
    ("ADDRESS_FULL", S),
    ("POSTAL_CODE", S),
    ("WEBSITE", S),
    ("DESCRIPTION", S),
    ("MAP_ACCESS", S),
    ("POI_LONGITUDE", D),
    ("POI_LATITUDE", D),
    ("geometry", S),
)

CULTURAL_HOTSPOTS = _schema(
    ("RID", L),
    ("PNT_OF_INT", S),
    ("CATEGORY", S),
    ("LATITUDE", D),
    ("LONGITUDE", D),
)

CAMPUSES = _schema(
    ("institution_id", L),
    ("institution_name", S),
    ("lat", D),
    ("lon", D),
)

ARCHIVE_MANIFEST = _schema(
    ("listed_at", TimestampNTZType()),
    ("resource_id", S),
    ("name", S),
    ("format", S),
    ("state", S),
    ("datastore_active", B),
    ("url", S),
    ("last_modified", TimestampNTZType()),
)

WEATHER_SITES = _schema(
    ("site_id", S),
    ("site_name", S),
    ("latitude", D),
    ("longitude", D),
    ("elevation", D),
    ("timezone", S),
)

WEATHER_DAILY = _schema(
    ("site_id", S),
    ("obs_date", DateType()),
    ("tavg", D),
    ("tmin", D),
    ("tmax", D),
    ("prcp", D),
)

TRIP_FILES = _schema(
    ("file_id", L),
    ("file_name", S),
    ("content", BinaryType()),
)

STATION_SNAPSHOTS = _schema(
    ("snapshot_at", TimestampNTZType()),
    ("station_id", S),
    ("name", S),
    ("capacity", L),
    ("rental_methods", ArrayType(S)),
)

RECORD_PAGES = _schema(
    ("page_id", L),
    ("body", S),
)

TABLES: dict[str, StructType] = {
    "trip_records": TRIP_RECORDS,
    "station_feed": STATION_FEED,
    "area_boundaries": AREA_BOUNDARIES,
    "census_profile": CENSUS_PROFILE,
    "transit_stops": TRANSIT_STOPS,
    "poi_places": POI_PLACES,
    "cultural_hotspots": CULTURAL_HOTSPOTS,
    "campuses": CAMPUSES,
    "archive_manifest": ARCHIVE_MANIFEST,
    "weather_sites": WEATHER_SITES,
    "weather_daily": WEATHER_DAILY,
    "trip_files": TRIP_FILES,
    "station_snapshots": STATION_SNAPSHOTS,
    "record_pages": RECORD_PAGES,
}

# Cleaned trips: raw columns typed, times parsed as wall-clock timestamps.
CLEAN_TRIPS = _schema(
    ("trip_id", L),
    ("trip_duration", L),
    ("start_station_id", L),
    ("start_time", TimestampNTZType()),
    ("start_station_name", S),
    ("end_station_id", L),
    ("end_time", TimestampNTZType()),
    ("end_station_name", S),
    ("bike_id", L),
    ("user_type", S),
    ("archive_name", S),
    ("member_name", S),
)
