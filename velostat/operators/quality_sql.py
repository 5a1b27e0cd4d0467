"""Reference SQL (DuckDB dialect) for the audit checks, over a view named ``trips``."""

from velostat.schema import TRIP_COLUMNS

_US = "date_diff('microsecond', started_at, ended_at)"
_IN_RANGE = f"{_US} BETWEEN 60000000 AND 3600000000"
_MIDNIGHT = (
    "(started_at = CAST(CAST(started_at AS DATE) AS TIMESTAMP)"
    " OR ended_at = CAST(CAST(ended_at AS DATE) AS TIMESTAMP))"
)
_VALID_DATES = (
    "(CAST(started_at AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'"
    " AND CAST(ended_at AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2023-01-01')"
)
_NO_STATION = "(start_station_name IS NULL OR end_station_name IS NULL)"


def _pct(part: str, whole: str) -> str:
    return f"CAST((2 * 100 * ({part}) * 100 + ({whole})) // (2 * nullif({whole}, 0)) AS DOUBLE) / 100"


def _share(part: str) -> str:
    return f"100.0::DOUBLE * ({part}) / nullif(count(*), 0)::DOUBLE"


def _n(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


DURATION_HISTOGRAM = "SELECT ended_at - started_at AS duration, CAST(count(*) AS BIGINT) AS count FROM trips GROUP BY 1"

DURATION_IN_RANGE_SHARE = f"""
SELECT {_n(_IN_RANGE)} AS count, CAST(count(*) AS BIGINT) AS total,
       {_pct(_n(_IN_RANGE), "count(*)")} AS percentage
FROM trips
"""

DURATION_HISTOGRAM_IN_RANGE = f"""
SELECT ended_at - started_at AS duration, CAST(count(*) AS BIGINT) AS count
FROM trips WHERE {_IN_RANGE} GROUP BY 1
"""

NULL_RIDE_ID_COUNT = f"SELECT 'ride_id' AS variable, {_n('ride_id IS NULL')} AS count FROM trips"

DUPLICATE_RIDE_IDS = """
SELECT ride_id, CAST(count(*) AS BIGINT) AS count FROM trips
WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1
"""

RIDE_ID_LENGTH_HISTOGRAM = """
SELECT CAST(length(ride_id) AS INTEGER) AS ride_id_length, CAST(count(*) AS BIGINT) AS count_of_length
FROM trips GROUP BY 1
"""

_PROFILE_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS variable, {_n(f'{c} IS NULL')} AS count FROM trips" for c in TRIP_COLUMNS
)

NULL_PROFILE = _PROFILE_ROWS
NULL_PROFILE_VIEW = _PROFILE_ROWS

MISSING_CELLS_TOTAL = f"SELECT CAST(sum(count) AS BIGINT) AS missing_cells FROM ({_PROFILE_ROWS})"

NULL_PROFILE_SHARE = f"""
SELECT variable, count, {_pct("count", "(SELECT count(*) FROM trips)")} AS percentage
FROM ({_PROFILE_ROWS})
"""

MISSING_STATION_SHARE = f"""
SELECT 'No start or end station' AS null_variable, {_n(_NO_STATION)} AS cant_rows,
       CAST(count(*) AS BIGINT) AS total, {_pct(_n(_NO_STATION), "count(*)")} AS percentage
FROM trips
"""

MIDNIGHT_RIDES = f"SELECT ride_id, started_at, ended_at FROM trips WHERE {_MIDNIGHT}"

VALID_DATE_RANGE_SHARE = f"SELECT {_share(_n(_VALID_DATES))} AS percentage FROM trips"

ORDERED_TIMESTAMPS_SHARE = f"SELECT {_share(_n('started_at < ended_at'))} AS percentage FROM trips"

INVERTED_TIMESTAMPS_COUNT = f"SELECT {_n('started_at >= ended_at')} AS count FROM trips"

_CHECKS = (
    [("rows", "count(*)")]
    + [(f"null_{c}", _n(f"{c} IS NULL")) for c in TRIP_COLUMNS]
    + [
        ("missing_cells", " + ".join(_n(f"{c} IS NULL") for c in TRIP_COLUMNS)),
        ("missing_station", _n(_NO_STATION)),
        ("midnight", _n(_MIDNIGHT)),
        ("valid_dates", _n(_VALID_DATES)),
        ("ordered", _n("started_at < ended_at")),
        ("inverted", _n("started_at >= ended_at")),
        ("in_range", _n(_IN_RANGE)),
    ]
)

AUDIT_TRIPS = (
    " UNION ALL ".join(
        f"SELECT '{name}' AS check, CAST({expr} AS BIGINT) AS count, "
        f"{_pct(expr, 'count(*)')} AS percentage FROM trips"
        for name, expr in _CHECKS
    )
    + """
UNION ALL
SELECT 'duplicate_ride_ids' AS check, CAST(count(*) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS percentage
FROM (SELECT ride_id FROM trips WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1)
"""
)
