"""Each query with reference SQL returns the same rows as DuckDB running it.

Runs over the smallest landing folder and over the copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import compare, duck
from pedalgrid.plans import core, core_sql, marts, marts_sql

CASES = [
    (core.ridership_cube, core_sql.RIDERSHIP_CUBE_SQL),
    (core.trip_clean, core_sql.TRIP_CLEAN_SQL),
    (core.trip_clean_global, core_sql.TRIP_CLEAN_GLOBAL_SQL),
    (core.station_dimension_build, core_sql.STATION_DIMENSION_SQL),
    (core.point_in_area, core_sql.POINT_IN_AREA_SQL),
    (marts.station_hour_stats, marts_sql.STATION_HOUR_STATS_SQL),
    (marts.station_hour_facts, marts_sql.STATION_HOUR_FACTS_SQL),
    (marts.duration_outlier_filter, marts_sql.DURATION_OUTLIER_FILTER_SQL),
    (marts.station_day_rollup, marts_sql.STATION_DAY_ROLLUP_SQL),
    (marts.stations_per_area, marts_sql.STATIONS_PER_AREA_SQL),
    (marts.area_capacity, marts_sql.AREA_CAPACITY_SQL),
    (marts.station_capacity, marts_sql.STATION_CAPACITY_SQL),
    (marts.area_transit_stops, marts_sql.AREA_TRANSIT_STOPS_SQL),
    (marts.unlock_type_counts, marts_sql.UNLOCK_TYPE_COUNTS_SQL),
    (marts.area_phone_stations, marts_sql.AREA_PHONE_STATIONS_SQL),
    (marts.area_avg_ridership, marts_sql.AREA_AVG_RIDERSHIP_SQL),
    (marts.top_areas, marts_sql.TOP_AREAS_SQL),
    (marts.daily_trips, marts_sql.DAILY_TRIPS_SQL),
    (marts.daily_trips_by_user, marts_sql.DAILY_TRIPS_BY_USER_SQL),
    (marts.hourly_profile, marts_sql.HOURLY_PROFILE_SQL),
    (marts.weekday_profile, marts_sql.WEEKDAY_PROFILE_SQL),
    (marts.area_scorecard, marts_sql.AREA_SCORECARD_SQL),
    (marts.series_endpoints, marts_sql.SERIES_ENDPOINTS_SQL),
    (marts.earliest_facts, marts_sql.EARLIEST_FACTS_SQL),
    (marts.station_net_flow, marts_sql.STATION_NET_FLOW_SQL),
    (marts.hour_histogram, marts_sql.HOUR_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    ok, msg = compare(query(spark, root), duck(root), sql)
    assert ok, msg
