"""Reference SQL (DuckDB dialect) for the station-hour facts and marts.

Built on the trip-cleaning and station-dimension blocks of ``core_sql``;
medians and quartiles use DuckDB's interpolating ``quantile_cont``.
"""

from pedalgrid.plans.core_sql import AREA_EDGES_CTE, CLEAN_TRIPS_CTE, STATION_DIMENSION_CTE

# Trip ends with the computed duration wrapped to one day.
TRIP_ENDS_CTE = r"""
complete_trips AS (
    SELECT * FROM clean_trips
    WHERE end_station_id IS NOT NULL AND end_station_name IS NOT NULL AND end_station_name <> 'NULL'
),
trip_end_rows AS (
    SELECT start_station_name AS station_name, 'start' AS station_type, start_time AS ts, user_type,
           (((epoch(end_time) - epoch(start_time))::BIGINT % 86400) + 86400) % 86400 AS duration_s
    FROM complete_trips
    UNION ALL
    SELECT end_station_name, 'end', end_time, user_type,
           (((epoch(end_time) - epoch(start_time))::BIGINT % 86400) + 86400) % 86400
    FROM complete_trips
),
hour_stats AS (
    SELECT station_name, station_type, year(ts) AS year, month(ts) AS month, day(ts) AS day,
           hour(ts) AS hour, user_type, count(*) AS num_trips,
           min(duration_s) AS duration_min, max(duration_s) AS duration_max,
           median(duration_s) AS duration_median, avg(duration_s) AS duration_mean
    FROM trip_end_rows GROUP BY ALL
),
facts AS (
    SELECT h.*, d.station_id, d.area_name, d.capacity
    FROM hour_stats h JOIN station_dimension d ON h.station_name = d.name
    WHERE d.capacity IS NOT NULL
),
survivors AS (
    SELECT * FROM facts WHERE station_type = 'start' AND duration_mean >= 60
),
fences AS (
    SELECT quantile_cont(duration_mean, 0.25) AS q1, quantile_cont(duration_mean, 0.75) AS q3
    FROM survivors
),
kept AS (
    SELECT s.* FROM survivors s, fences f
    WHERE s.duration_mean BETWEEN f.q1 - 1.5 * (f.q3 - f.q1) AND f.q3 + 1.5 * (f.q3 - f.q1)
),
rollup AS (
    SELECT k.station_name, k.year, k.month, k.day, k.user_type,
           sum(k.num_trips) AS num_trips, min(k.area_name) AS area_name,
           min(k.capacity) AS capacity, min(d.phone) AS phone, min(st.n) AS neigh_transit_stops
    FROM kept k
    LEFT JOIN station_dimension d ON d.station_id = k.station_id AND d.area_name = k.area_name
    LEFT JOIN area_stops st ON st.area_name = k.area_name
    GROUP BY ALL
),
avg_ridership AS (
    SELECT area_name, avg(num_trips) AS avg_daily_ridership FROM rollup GROUP BY area_name
),
top5 AS (
    SELECT row_number() OVER (ORDER BY avg_daily_ridership DESC, area_name) AS rank, *
    FROM avg_ridership ORDER BY avg_daily_ridership DESC, area_name LIMIT 5
),
daily_by_user AS (
    SELECT area_name, user_type, make_date(year, month, day) AS date, sum(num_trips) AS num_trips
    FROM rollup WHERE area_name IN (SELECT area_name FROM top5) GROUP BY ALL
    UNION ALL
    SELECT 'All', user_type, make_date(year, month, day), sum(num_trips)
    FROM rollup GROUP BY ALL
)"""

_BASE = ("WITH " + CLEAN_TRIPS_CTE.strip() + ",\n" + AREA_EDGES_CTE.strip() + ",\n"
         + STATION_DIMENSION_CTE.strip() + ",\n" + TRIP_ENDS_CTE.strip() + "\n")

STATION_HOUR_STATS_SQL = "WITH " + CLEAN_TRIPS_CTE.strip() + r"""
SELECT start_station_name AS station_name, 'start' AS station_type, year(start_time) AS year,
       month(start_time) AS month, day(start_time) AS day, hour(start_time) AS hour, user_type,
       count(*) AS num_trips,
       min((((epoch(end_time) - epoch(start_time))::BIGINT % 86400) + 86400) % 86400) AS duration_min,
       max((((epoch(end_time) - epoch(start_time))::BIGINT % 86400) + 86400) % 86400) AS duration_max,
       median((((epoch(end_time) - epoch(start_time))::BIGINT % 86400) + 86400) % 86400) AS duration_median,
       avg((((epoch(end_time) - epoch(start_time))::BIGINT % 86400) + 86400) % 86400) AS duration_mean
FROM clean_trips GROUP BY ALL
"""

STATION_HOUR_FACTS_SQL = _BASE + "SELECT * FROM facts"

DURATION_OUTLIER_FILTER_SQL = _BASE + r"""
SELECT station_name, year, month, day, hour, user_type, station_id, area_name, num_trips, duration_mean
FROM kept"""

STATION_DAY_ROLLUP_SQL = _BASE + "SELECT * FROM rollup"

STATIONS_PER_AREA_SQL = _BASE + """
SELECT area_name, count(DISTINCT station_name) AS num_stations FROM rollup GROUP BY area_name"""

AREA_CAPACITY_SQL = _BASE + """
SELECT area_name, avg(c) AS avg_station_capacity FROM (
    SELECT area_name, station_name, min(capacity) AS c FROM rollup GROUP BY ALL) GROUP BY area_name"""

AREA_PHONE_STATIONS_SQL = _BASE + """
SELECT area_name, count(*) AS num_stations_with_phone_unlock, sum(p) AS phone_flag_sum FROM (
    SELECT area_name, station_name, min(phone) AS p FROM rollup GROUP BY ALL) GROUP BY area_name"""

AREA_AVG_RIDERSHIP_SQL = _BASE + "SELECT * FROM avg_ridership"

STATION_CAPACITY_SQL = _BASE + """
SELECT station_name, CAST(trunc(avg(capacity)) AS BIGINT) AS capacity FROM rollup GROUP BY station_name"""

AREA_TRANSIT_STOPS_SQL = _BASE + """
SELECT area_name, min(neigh_transit_stops) AS neigh_transit_stops FROM rollup GROUP BY area_name"""

UNLOCK_TYPE_COUNTS_SQL = _BASE + """,
per_station AS (
    SELECT r.station_name, min(d.physicalkey) AS physicalkey, min(d.transitcard) AS transitcard,
           min(d.phone) AS phone
    FROM (SELECT DISTINCT station_name FROM rollup) r
    JOIN station_dimension d ON d.name = r.station_name
    GROUP BY r.station_name
),
sums AS (
    SELECT coalesce(sum(physicalkey), 0) AS physicalkey, coalesce(sum(transitcard), 0) AS transitcard,
           coalesce(sum(phone), 0) AS phone
    FROM per_station
)
SELECT * FROM (UNPIVOT sums ON physicalkey, transitcard, phone INTO NAME unlock_type VALUE num_stations)"""


TOP_AREAS_SQL = _BASE + "SELECT rank, area_name, avg_daily_ridership FROM top5"

DAILY_TRIPS_SQL = _BASE + """
SELECT make_date(year, month, day) AS date, year, month, day, sum(num_trips) AS num_trips
FROM rollup GROUP BY ALL"""

DAILY_TRIPS_BY_USER_SQL = _BASE + """
SELECT area_name, user_type, date, year(date) AS year, monthname(date) AS month, day(date) AS day, num_trips
FROM daily_by_user"""

HOURLY_PROFILE_SQL = _BASE + """
SELECT area_name, user_type, hour, avg(s) AS num_trips FROM (
    SELECT area_name, user_type, make_date(year, month, day) AS date, hour, sum(num_trips) AS s
    FROM kept WHERE area_name IN (SELECT area_name FROM top5) GROUP BY ALL
    UNION ALL
    SELECT 'All', user_type, make_date(year, month, day), hour, sum(num_trips)
    FROM kept GROUP BY ALL
) GROUP BY ALL"""

WEEKDAY_PROFILE_SQL = _BASE + """
SELECT user_type, monthname(date) AS month, strftime(date, '%a') AS weekday,
       month(date) AS month_order, isodow(date) AS weekday_order, avg(num_trips) AS num_trips
FROM daily_by_user WHERE area_name = 'All' AND quarter(date) = 3 GROUP BY ALL"""

AREA_SCORECARD_SQL = _BASE + """,
area_measures AS (SELECT area_name, web_area FROM area_sizes)
SELECT c.area_name, c.avg_station_capacity, r.avg_daily_ridership, s.neigh_transit_stops,
       n.num_stations, p.num_stations_with_phone_unlock, m.web_area AS shape_area
FROM (SELECT area_name, avg(c) AS avg_station_capacity FROM (
        SELECT area_name, station_name, min(capacity) AS c FROM rollup GROUP BY ALL) GROUP BY area_name) c
JOIN avg_ridership r USING (area_name)
JOIN (SELECT area_name, min(neigh_transit_stops) AS neigh_transit_stops FROM rollup GROUP BY area_name) s USING (area_name)
JOIN (SELECT area_name, count(DISTINCT station_name) AS num_stations FROM rollup GROUP BY area_name) n USING (area_name)
JOIN (SELECT area_name, count(*) AS num_stations_with_phone_unlock FROM (
        SELECT area_name, station_name FROM rollup GROUP BY ALL) GROUP BY area_name) p USING (area_name)
JOIN area_measures m USING (area_name)"""

SERIES_ENDPOINTS_SQL = _BASE + """
SELECT user_type, min(date) AS first_date, arg_min(num_trips, date) AS first_trips,
       max(date) AS last_date, arg_max(num_trips, date) AS last_trips
FROM daily_by_user WHERE area_name = 'All' GROUP BY user_type"""

EARLIEST_FACTS_SQL = _BASE + """
SELECT row_number() OVER (ORDER BY year, month, day, hour, station_name, station_type, user_type,
                                   station_id, area_name) AS rank,
       station_name, station_type, year, month, day, hour, user_type, station_id, area_name, num_trips
FROM facts ORDER BY rank LIMIT 10"""

STATION_NET_FLOW_SQL = "WITH " + CLEAN_TRIPS_CTE.strip() + """
SELECT station_id, date, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net FROM (
    SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS date, 1 AS dep, 0 AS arr FROM clean_trips
    UNION ALL
    SELECT end_station_id, CAST(end_time AS DATE), 0, 1 FROM clean_trips WHERE end_station_id IS NOT NULL
) GROUP BY ALL"""

HOUR_HISTOGRAM_SQL = "WITH " + CLEAN_TRIPS_CTE.strip() + """
SELECT hour(start_time) AS bin_start, count(*) AS num_trips FROM clean_trips GROUP BY ALL"""
