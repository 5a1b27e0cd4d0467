"""Reference SQL (DuckDB dialect) for the bikes and docks needed at once, over views of the tables."""

from velostat.operators.cleaning_sql import CLEAN_ROWS

# The number of rides under way only rises when one starts, so each hour's peak is at its first instant or at a start.
PEAK_BIKES_IN_USE = f"""
WITH rides AS (SELECT started_at, ended_at, member_casual FROM ({CLEAN_ROWS}) WHERE started_at IS NOT NULL AND ended_at IS NOT NULL),
touched AS (
    SELECT *, unnest(generate_series(date_trunc('hour', started_at),
                                     date_trunc('hour', ended_at - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour
    FROM rides
),
moments AS (SELECT DISTINCT hour, greatest(started_at, hour) AS at FROM touched),
held AS (
    SELECT m.hour, m.at, count(*) AS n, count(*) FILTER (WHERE member_casual = 'member') AS member,
           count(*) FILTER (WHERE member_casual = 'casual') AS casual
    FROM moments AS m JOIN touched AS t ON t.hour = m.hour AND t.started_at <= m.at AND m.at < t.ended_at
    GROUP BY ALL
)
SELECT hour, CAST(max(n) AS BIGINT) AS peak_rides, CAST(max(member) AS BIGINT) AS member_peak,
       CAST(max(casual) AS BIGINT) AS casual_peak
FROM held GROUP BY hour ORDER BY hour
"""

STATION_DOCK_DEMAND = f"""
WITH clean AS ({CLEAN_ROWS}),
moves AS (
    SELECT start_station_id AS station_id, started_at AS moment, -1 AS change FROM clean
    UNION ALL SELECT end_station_id, ended_at, 1 FROM clean
),
running AS (
    SELECT *, CAST(moment AS DATE) AS ride_date,
           sum(change) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment) AS balance
    FROM moves WHERE station_id IS NOT NULL AND moment IS NOT NULL
),
days AS (
    SELECT station_id, ride_date, count(*) FILTER (WHERE change < 0) AS starts, count(*) FILTER (WHERE change > 0) AS ends,
           CAST(greatest(max(balance), 0) - least(min(balance), 0) AS BIGINT) AS docks_needed
    FROM running GROUP BY ALL
),
stated AS (
    SELECT d.station_id, d.ride_date, arg_max(struct_pack(c := r.capacity), r.valid_from).c AS capacity
    FROM days AS d JOIN station_registry AS r ON r.station_id = d.station_id AND r.valid_from <= d.ride_date
    GROUP BY ALL
)
SELECT d.*, s.capacity, CASE WHEN s.capacity IS NOT NULL THEN greatest(d.docks_needed - s.capacity, 0) END AS missing_docks
FROM days AS d LEFT JOIN stated AS s USING (station_id, ride_date)
"""
