"""Reference SQL (DuckDB dialect) for the station directory, over a view named ``trips``."""

STATION_DIRECTORY = """
WITH seen AS (
    SELECT start_station_id AS station_id, start_station_name AS name, start_lat AS lat,
           start_lng AS lng, true AS is_start
    FROM trips WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id, end_station_name, end_lat, end_lng, false
    FROM trips WHERE end_station_id IS NOT NULL
),
by_name AS (SELECT station_id, name, count(*) AS n FROM seen GROUP BY station_id, name),
best_name AS (
    SELECT station_id, name, count(name) OVER (PARTITION BY station_id) AS names,
           row_number() OVER (PARTITION BY station_id ORDER BY name IS NULL, n DESC, name) AS rk
    FROM by_name
),
by_place AS (
    SELECT station_id, lat, lng, count(*) AS n FROM seen
    WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY station_id, lat, lng
),
best_place AS (
    SELECT station_id, lat, lng,
           row_number() OVER (PARTITION BY station_id ORDER BY n DESC, lat, lng) AS rk
    FROM by_place
),
uses AS (
    SELECT station_id, count(*) FILTER (WHERE is_start) AS starts,
           count(*) FILTER (WHERE NOT is_start) AS ends
    FROM seen GROUP BY station_id
)
SELECT u.station_id, b.name AS station_name, CAST(b.names AS BIGINT) AS names, p.lat, p.lng,
       CAST(u.starts AS BIGINT) AS starts, CAST(u.ends AS BIGINT) AS ends
FROM uses AS u
JOIN best_name AS b ON b.station_id = u.station_id AND b.rk = 1
LEFT JOIN best_place AS p ON p.station_id = u.station_id AND p.rk = 1
ORDER BY u.station_id
"""

RESOLVE_STATIONS = """
WITH RECURSIVE pairs AS (
    SELECT DISTINCT id, nullif(trim(name, ' '), '') AS name FROM (
        SELECT start_station_id AS id, start_station_name AS name FROM trips
        UNION ALL SELECT end_station_id, end_station_name FROM trips
        UNION ALL SELECT station_id, station_name FROM station_registry
    ) WHERE id IS NOT NULL
),
reached AS (
    SELECT DISTINCT id, id AS other FROM pairs
    UNION
    SELECT r.id, q.id FROM reached AS r JOIN pairs AS p ON p.id = r.other JOIN pairs AS q ON q.name = p.name
)
SELECT r.id AS station_id, min(other) AS main_id, count(DISTINCT other) AS ids, count(DISTINCT p.name) AS names
FROM reached AS r JOIN pairs AS p ON p.id = r.other
GROUP BY r.id
"""
