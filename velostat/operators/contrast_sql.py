"""DuckDB SQL that states what the comparisons of members and casual riders return."""

from velostat.operators.cleaning_sql import CLEAN_ROWS

MATCHED_LENGTH_DIFFERENCE = f"""
WITH rides AS (
    SELECT season, start_station_id, rideable_type, hour(started_at) AS hour, member_casual, duration_ride
    FROM ({CLEAN_ROWS}) WHERE duration_ride IS NOT NULL AND member_casual IN ('member', 'casual')
),
alike AS (
    SELECT season, start_station_id, rideable_type, hour, avg(duration_ride) AS minutes
    FROM rides WHERE member_casual = 'member' GROUP BY ALL
),
matched AS (
    SELECT season, count(*) AS matched_rides, avg(duration_ride - minutes) AS matched_difference
    FROM rides JOIN alike USING (season, start_station_id, rideable_type, hour)
    WHERE member_casual = 'casual' GROUP BY season
)
SELECT
    season,
    count(*) FILTER (WHERE member_casual = 'casual') AS casual_rides,
    coalesce(any_value(matched_rides), 0) AS matched_rides,
    avg(duration_ride) FILTER (WHERE member_casual = 'casual')
        - avg(duration_ride) FILTER (WHERE member_casual = 'member') AS plain_difference,
    any_value(matched_difference) AS matched_difference
FROM rides LEFT JOIN matched USING (season)
GROUP BY season
"""
