"""Reference SQL (DuckDB dialect) for the station, hour and distance reports.

Each statement cleans the trips itself (see ``cleaning_sql``), over a view
named ``trips``; tests compare the Spark reports with these.
"""

from velostat.operators.cleaning_sql import KEYED_ROWS
from velostat.operators.reports_sql import _half_up, _n, _pct

_C = f"({KEYED_ROWS}) AS c"
_MEMBER = "member_casual = 'member'"
_CASUAL = "member_casual = 'casual'"
_ROUND_TRIP = "start_station_name = end_station_name"

STATION_RIDES_BY_USER = f"""
SELECT start_station_name,
       {_n(_MEMBER)} AS member_count, {_n(_CASUAL)} AS casual_count, {_n()} AS total,
       {_pct(_n(_CASUAL), _n())} AS casual_percentage
FROM {_C}
GROUP BY start_station_name
ORDER BY total DESC, start_station_name NULLS LAST
"""

ROUND_TRIP_SHARE = f"""
SELECT month_label AS month, member_casual, {_n()} AS rides, {_n(_ROUND_TRIP)} AS round_trips,
       {_pct(_n(_ROUND_TRIP), _n())} AS round_trip_percentage
FROM {_C}
GROUP BY month_num, month_label, member_casual
ORDER BY month_num NULLS LAST, member_casual NULLS LAST
"""

HOURLY_RIDES_BY_USER = f"""
SELECT dow_label AS dow, CAST(hour(started_at) AS INTEGER) AS hour,
       {_n(_MEMBER)} AS member_count, {_n(_CASUAL)} AS casual_count
FROM {_C}
GROUP BY dow_num, dow_label, hour(started_at)
ORDER BY dow_num NULLS LAST, hour NULLS LAST
"""

# Great-circle distance in whole metres on a sphere of the Earth's mean radius.
_DISTANCE_M = """CAST(round(2 * 6371008.8 * asin(sqrt(
    pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
    + cos(radians(start_lat)) * cos(radians(end_lat))
      * pow(sin((radians(end_lng) - radians(start_lng)) / 2), 2)))) AS BIGINT)"""

RIDE_DISTANCE_BY_USER = f"""
SELECT member_casual, rideable_type, {_n()} AS rides, CAST(count(d) AS BIGINT) AS measured_rides,
       {_half_up("sum(d)", "count(d) * 1000", 100)} AS avg_distance_km,
       {_half_up("sum(d)", "1000", 10)} AS total_distance_km,
       {_half_up("max(d)", "1000", 100)} AS max_distance_km
FROM (SELECT *, {_DISTANCE_M} AS d FROM {_C}) AS m
GROUP BY member_casual, rideable_type
ORDER BY member_casual NULLS LAST, rideable_type NULLS LAST
"""

_COMMUTE = "dow_num BETWEEN 1 AND 5 AND hour(started_at) IN (7, 8, 9, 16, 17, 18)"
CASUAL_COMMUTE_SHARE = f"""
SELECT month_label AS month, {_n()} AS casual_rides, {_n(_COMMUTE)} AS commute_rides,
       {_pct(_n(_COMMUTE), _n())} AS commute_percentage
FROM {_C}
WHERE {_CASUAL}
GROUP BY month_num, month_label
ORDER BY month_num NULLS LAST
"""
