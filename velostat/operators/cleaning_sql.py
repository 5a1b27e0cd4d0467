"""Reference SQL (DuckDB dialect) for the clean table, over a view named ``trips``.

These statements restate what the cleaning computes in plain SQL, so tests
can compare the Spark results with an independent engine.
"""

# Clean rows with their whole-minute length and season, as a CTE body.
CLEAN_ROWS = """
SELECT *,
       CAST(round_even(CAST(date_diff('microsecond', started_at, ended_at) AS DOUBLE) / 60000000, 0)
            AS INTEGER) AS duration_ride,
       CASE WHEN month(started_at) IN (12, 1, 2) THEN 'Winter'
            WHEN month(started_at) IN (3, 4, 5) THEN 'Spring'
            WHEN month(started_at) IN (6, 7, 8) THEN 'Summer'
            WHEN month(started_at) IN (9, 10, 11) THEN 'Fall' END AS season
FROM trips
WHERE NOT coalesce(started_at >= ended_at, false)
  AND NOT coalesce(date_diff('microsecond', started_at, ended_at) NOT BETWEEN 60000000 AND 3600000000, false)
"""

# The same rows keyed for the reports: year, month, weekday (0 Sunday) and labels.
KEYED_ROWS = f"""
SELECT *,
       CAST(year(started_at) AS INTEGER) AS year_num,
       CAST(month(started_at) AS INTEGER) AS month_num,
       CAST(dayofweek(started_at) AS INTEGER) AS dow_num,
       rpad(strftime(started_at, '%B'), 9, ' ') AS month_label,
       rpad(strftime(started_at, '%A'), 9, ' ') AS dow_label
FROM ({CLEAN_ROWS})
"""

CLEAN_TRIPS = f"""
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
       duration_ride, season
FROM ({CLEAN_ROWS})
"""

RIDE_COUNT_CUBE = f"""
SELECT year_num AS year, month_num AS month, dow_num AS dow, season, member_casual,
       rideable_type, duration_ride, CAST(count(*) AS BIGINT) AS rides
FROM ({KEYED_ROWS})
GROUP BY ALL
"""
