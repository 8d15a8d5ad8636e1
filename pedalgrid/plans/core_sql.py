"""Reference SQL (DuckDB dialect) for the core queries.

Each constant states what one query returns, written independently of the
Spark plan: keep-first by ``QUALIFY``, containment by a division-based ray
crossing over unnested rings. Tests run them over views named after the
landed tables and compare results with the Spark queries.
"""

# Shared building blocks. Trip cleaning: drop missing start station, keep the
# first line per key, then keep lines with parseable times, an allowed user
# type and a wanted start year.
CLEAN_TRIPS_CTE = r"""
complete_lines AS (
    SELECT * FROM trip_records
    WHERE start_station_id IS NOT NULL
      AND start_station_name IS NOT NULL AND start_station_name <> 'NULL'
),
first_lines AS (
    SELECT * FROM complete_lines
    QUALIFY row_number() OVER (
        PARTITION BY archive_name, member_name, trip_id, start_time ORDER BY line_no) = 1
),
parsed_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(start_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(start_time, '%m/%d/%Y %H:%M') END AS start_ts,
        CASE WHEN regexp_full_match(end_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
             THEN try_strptime(end_time, '%m/%d/%Y %H:%M') END AS end_ts
    FROM first_lines
),
clean_trips AS (
    SELECT trip_id, trip_duration, start_station_id, start_ts AS start_time, start_station_name,
           end_station_id, end_ts AS end_time, end_station_name, bike_id, user_type,
           archive_name, member_name
    FROM parsed_lines
    WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
      AND user_type IN ('Annual Member', 'Casual Member')
      AND year(start_ts) IN (2021, 2022)
)"""

# Area rings and edges from the GeoJSON text (DuckDB lists are 1-based).
AREA_EDGES_CTE = r"""
area_geo AS (
    SELECT area_id, area_name,
        CASE json_extract_string(geometry, '$.type')
            WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
        END AS parts
    FROM area_boundaries WHERE area_name IS NOT NULL
),
area_parts AS (
    SELECT area_id, area_name, unnest(parts) AS rings, generate_subscripts(parts, 1) AS part
    FROM area_geo
),
area_rings AS (
    SELECT area_id, area_name, part, unnest(rings) AS v, generate_subscripts(rings, 1) - 1 AS ring
    FROM area_parts
),
area_edges AS (
    SELECT area_id, area_name, part, ring,
           v[i][1] AS x1, v[i][2] AS y1, v[i + 1][1] AS x2, v[i + 1][2] AS y2
    FROM area_rings, range(1, len(v)) AS t(i)
)"""

# Strict containment of (point_key, lon, lat) rows in points_input.
POINTS_IN_AREAS_CTE = r"""
point_edge AS (
    SELECT p.point_key, e.area_id, e.area_name, e.part, e.ring,
        ((e.y1 > p.lat) <> (e.y2 > p.lat))
            AND e.x1 + (p.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > p.lon AS crosses,
        (e.x2 - e.x1) * (p.lat - e.y1) - (p.lon - e.x1) * (e.y2 - e.y1) = 0
            AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AS touches
    FROM points_input p JOIN area_edges e
      ON p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
),
point_ring AS (
    SELECT point_key, area_id, area_name, part, ring,
           sum(CASE WHEN crosses THEN 1 ELSE 0 END) AS n, bool_or(touches) AS touch
    FROM point_edge GROUP BY ALL
),
point_part AS (
    SELECT point_key, area_id, area_name, part
    FROM point_ring GROUP BY ALL
    HAVING bool_or(ring = 0 AND n % 2 = 1)
       AND NOT bool_or(ring > 0 AND n % 2 = 1)
       AND NOT bool_or(touch)
),
points_in_areas AS (
    SELECT DISTINCT point_key, area_id, area_name FROM point_part
)"""

# Stations with positional flags, placed in areas, with area size and campus count.
AREA_MEASURES_CTE = r"""
area_origin AS (
    SELECT area_id, parts[1][1][1][1] AS olon, parts[1][1][1][2] AS olat FROM area_geo
),
area_web_edges AS (
    SELECT e.area_id, e.area_name, e.part, e.ring,
        6378137 * radians(e.x1 - o.olon) AS ax1, 6378137 * radians(e.x2 - o.olon) AS ax2,
        6378137 * (atanh(sin(radians(e.y1))) - atanh(sin(radians(o.olat)))) AS ay1,
        6378137 * (atanh(sin(radians(e.y2))) - atanh(sin(radians(o.olat)))) AS ay2
    FROM area_edges e JOIN area_origin o USING (area_id)
),
area_ring_sums AS (
    SELECT area_id, area_name, part, ring, sum(ax1 * ay2 - ax2 * ay1) / 2 AS web_area
    FROM area_web_edges GROUP BY ALL
),
area_sizes AS (
    SELECT area_id, area_name,
           sum(CASE WHEN ring = 0 THEN abs(web_area) ELSE -abs(web_area) END) AS web_area
    FROM area_ring_sums GROUP BY ALL
)"""

STATION_DIMENSION_CTE = r"""
stations_typed AS (
    SELECT CAST(station_id AS BIGINT) AS station_id, name, physical_configuration, address,
           lat, lon, altitude, capacity, rental_methods
    FROM station_feed
),
points_input AS (
    SELECT 'station:' || station_id AS point_key, lon, lat FROM stations_typed
    UNION ALL
    SELECT 'campus:' || institution_id, lon, lat FROM campuses
    UNION ALL
    SELECT 'stop:' || stop_id, stop_lon, stop_lat FROM transit_stops
),
""" + POINTS_IN_AREAS_CTE.strip() + r""",
""" + AREA_MEASURES_CTE.strip() + r""",
area_campuses AS (
    SELECT a.area_name, count(pa.point_key) AS n
    FROM area_sizes a LEFT JOIN points_in_areas pa
      ON pa.area_name = a.area_name AND pa.point_key LIKE 'campus:%'
    GROUP BY a.area_name
),
area_stops AS (
    SELECT a.area_name, count(pa.point_key) AS n
    FROM area_sizes a LEFT JOIN points_in_areas pa
      ON pa.area_name = a.area_name AND pa.point_key LIKE 'stop:%'
    GROUP BY a.area_name
),
station_dimension AS (
    SELECT s.station_id, s.name, s.physical_configuration, s.address, s.lat, s.lon, s.altitude,
           s.capacity,
           CASE WHEN s.rental_methods[1] = 'KEY' THEN 1 ELSE 0 END AS physicalkey,
           CASE WHEN s.rental_methods[2] = 'TRANSITCARD' THEN 1 ELSE 0 END AS transitcard,
           CASE WHEN s.rental_methods[3] = 'CREDITCARD' THEN 1 ELSE 0 END AS creditcard,
           CASE WHEN s.rental_methods[4] = 'PHONE' THEN 1 ELSE 0 END AS phone,
           pa.area_name, z.web_area AS shape_area, ac.n AS neigh_colleges_univs
    FROM stations_typed s
    JOIN points_in_areas pa ON pa.point_key = 'station:' || s.station_id
    JOIN area_sizes z ON z.area_name = pa.area_name
    JOIN area_campuses ac ON ac.area_name = pa.area_name
)"""

TRIP_CLEAN_SQL = "WITH " + CLEAN_TRIPS_CTE.strip() + "\nSELECT * FROM clean_trips"

# Cleaning with repeats removed across files: the first line of a trip in
# (archive, file, line) order wins, wherever its copies were filed.
TRIP_CLEAN_GLOBAL_SQL = "WITH " + CLEAN_TRIPS_CTE.replace(
    "PARTITION BY archive_name, member_name, trip_id, start_time ORDER BY line_no",
    "PARTITION BY trip_id, start_time ORDER BY archive_name, member_name, line_no",
).strip() + "\nSELECT * FROM clean_trips"

STATION_DIMENSION_SQL = (
    "WITH " + AREA_EDGES_CTE.strip() + ",\n" + STATION_DIMENSION_CTE.strip()
    + "\nSELECT * FROM station_dimension"
)

POINT_IN_AREA_SQL = "WITH " + AREA_EDGES_CTE.strip() + r""",
layer_points AS (
    SELECT 'station' AS layer, CAST(station_id AS BIGINT) AS point_id, lon, lat FROM station_feed
    UNION ALL SELECT 'stop', stop_id, stop_lon, stop_lat FROM transit_stops
    UNION ALL SELECT 'place', _id,
        TRY_CAST(regexp_extract(geometry, 'coordinates''\s*:\s*\(\s*([-0-9.]+)\s*,\s*([-0-9.]+)', 1) AS DOUBLE),
        TRY_CAST(regexp_extract(geometry, 'coordinates''\s*:\s*\(\s*([-0-9.]+)\s*,\s*([-0-9.]+)', 2) AS DOUBLE)
        FROM poi_places
    UNION ALL SELECT 'hotspot', RID, LONGITUDE, LATITUDE FROM cultural_hotspots
    UNION ALL SELECT 'campus', institution_id, lon, lat FROM campuses
),
points_input AS (
    SELECT layer || ':' || point_id AS point_key, lon, lat FROM layer_points
),
""" + POINTS_IN_AREAS_CTE.strip() + r"""
SELECT l.layer, l.point_id, pa.area_name
FROM points_in_areas pa JOIN layer_points l ON pa.point_key = l.layer || ':' || l.point_id
"""

RIDERSHIP_CUBE_SQL = (
    "WITH " + CLEAN_TRIPS_CTE.strip() + ",\n" + AREA_EDGES_CTE.strip() + ",\n"
    + STATION_DIMENSION_CTE.strip() + r"""
SELECT d.area_name, t.user_type,
       year(t.start_time) AS start_year, month(t.start_time) AS start_month,
       dayname(t.start_time) AS start_weekday, hour(t.start_time) AS start_hour,
       t.archive_name AS zip_file, t.member_name AS csv_file,
       CAST(sum(t.trip_duration) AS BIGINT) AS trip_duration,
       count(DISTINCT t.start_station_name) AS num_stations,
       count(*) AS num_trips,
       CAST(sum(d.capacity) AS BIGINT) AS num_docks,
       CAST(sum(d.physicalkey) AS BIGINT) AS num_trips_physicalkey,
       CAST(sum(d.transitcard) AS BIGINT) AS num_trips_transitcard,
       CAST(sum(d.creditcard) AS BIGINT) AS num_trips_creditcard,
       CAST(sum(d.phone) AS BIGINT) AS num_trips_phone,
       CAST(sum(d.neigh_colleges_univs) AS BIGINT) AS neigh_colleges_univs
FROM clean_trips t JOIN station_dimension d ON t.start_station_name = d.name
GROUP BY ALL
""")
