"""Reference SQL (DuckDB dialect) for the feed merge, over views ``trips`` and ``trip_feed``."""

from velostat.schema import TRIP_COLUMNS

_TRIP_COLS = ", ".join(TRIP_COLUMNS)

# The message with the highest msg_id of each ride, as first delivered.
_LATEST = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY msg_id DESC, received_at) AS rn
  FROM trip_feed
) WHERE rn = 1
"""

DEDUP_TRIP_FEED = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS rn FROM trip_feed
) WHERE rn = 1
"""

UPSERT_TRIP_FEED = f"""
SELECT {_TRIP_COLS} FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM trip_feed f WHERE f.ride_id = t.ride_id)
UNION ALL
SELECT {_TRIP_COLS} FROM ({_LATEST}) WHERE event <> 'void'
"""

RIDES_BY_DAY_USER = f"""
SELECT CAST(started_at AS DATE) AS ride_date, member_casual, CAST(count(*) AS BIGINT) AS rides
FROM ({_LATEST}) WHERE event <> 'void' AND ended_at IS NOT NULL
GROUP BY ALL
"""

_DIFFERS = ", ".join(
    f"CASE WHEN bool_or(l.{c} IS DISTINCT FROM t.{c}) THEN '{c}' END" for c in TRIP_COLUMNS
)
PREVIEW_FEED_CHANGES = f"""
WITH latest AS ({_LATEST}),
found AS (
    SELECT ride_id, count(*) AS n, list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS columns
    FROM latest AS l JOIN trips AS t USING (ride_id) GROUP BY ride_id
)
SELECT ride_id,
       CASE WHEN event = 'void' THEN CASE WHEN n > 0 THEN 'removed' ELSE 'ignored' END
            WHEN n IS NULL THEN 'added' WHEN len(columns) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CAST(coalesce(n, 0) AS BIGINT) AS trips_rows,
       CASE WHEN event = 'void' OR n IS NULL THEN CAST([] AS VARCHAR[]) ELSE columns END AS changed_columns
FROM latest LEFT JOIN found USING (ride_id)
"""

STREAM_OVERDUE_RIDES = f"""
SELECT ride_id, rideable_type, started_at, start_station_id, member_casual,
       date_diff('microsecond', started_at, now) // 60000000 AS minutes_out
FROM ({_LATEST}), (SELECT max(received_at) AS now FROM trip_feed)
WHERE event <> 'void' AND ended_at IS NULL AND started_at < now - INTERVAL 60 MINUTE
"""

TRIP_HISTORY = """
WITH arrived AS (
    SELECT * FROM trip_feed
    QUALIFY row_number() OVER (PARTITION BY ride_id, received_at ORDER BY msg_id DESC) = 1
),
taken AS (
    SELECT * FROM arrived
    QUALIFY msg_id > coalesce(max(msg_id) OVER (
        PARTITION BY ride_id ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), msg_id - 1)
),
periods AS (
    SELECT *, received_at AS known_from, lead(received_at) OVER (PARTITION BY ride_id ORDER BY received_at) AS known_to
    FROM taken
)
SELECT trips.*, CAST(NULL AS TIMESTAMP) AS known_from, first_message.known_to
FROM trips LEFT JOIN (SELECT ride_id, min(received_at) AS known_to FROM trip_feed GROUP BY ride_id) AS first_message USING (ride_id)
UNION ALL
SELECT * EXCLUDE (msg_id, received_at, event) FROM periods WHERE event != 'void'
"""
