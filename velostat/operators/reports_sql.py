"""Reference SQL (DuckDB dialect) for every report, over a view named ``trips``.

Each statement cleans the trips itself (see ``cleaning_sql``) and then states
the report in plain SQL with conditional counts; shares and means round
half-up in integer arithmetic. Tests compare the Spark reports with these.
"""

from velostat.operators.cleaning_sql import KEYED_ROWS

_C = f"({KEYED_ROWS}) AS c"
_MEMBER = "member_casual = 'member'"
_CASUAL = "member_casual = 'casual'"


def _n(cond: str | None = None) -> str:
    """Rows matching cond, as BIGINT, 0 when none."""
    return "CAST(count(*) AS BIGINT)" if cond is None else f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


def _half_up(num: str, den: str, k: int) -> str:
    return f"CAST((2 * ({num}) * {k} + ({den})) // (2 * nullif({den}, 0)) AS DOUBLE) / {k}"


def _pct(part: str, whole: str) -> str:
    return _half_up(f"100 * {part}", whole, 100)


def _avg(cond: str) -> str:
    filt = f"{cond} AND duration_ride IS NOT NULL"
    return _half_up(
        f"sum(duration_ride) FILTER (WHERE {filt})", f"count(*) FILTER (WHERE {filt})", 10
    )


def _hours(cond: str) -> str:
    return _half_up(f"sum(duration_ride) FILTER (WHERE {cond})", "60", 10)


def _mode(cond: str) -> str:
    return f"CAST(mode() WITHIN GROUP (ORDER BY duration_ride DESC) FILTER (WHERE {cond}) AS INTEGER)"


def _season(s: str) -> str:
    return f"season = '{s}'"


RIDES_BY_YEAR_USER = f"""
SELECT year_num AS year,
       {_n(_MEMBER)} AS member_count, {_pct(_n(_MEMBER), _n())} AS member_percentage,
       {_n(_CASUAL)} AS casual_count, {_pct(_n(_CASUAL), _n())} AS casual_percentage,
       {_n(_MEMBER)} + {_n(_CASUAL)} AS total
FROM {_C} GROUP BY year_num
"""

RIDES_BY_SEASON = f"""
SELECT season, n AS count, {_pct("n", "(SELECT count(*) FROM " + _C + ")")} AS percentage
FROM (SELECT season, {_n()} AS n FROM {_C} GROUP BY season) g
"""


def _rider_split(key: str, label: str) -> str:
    return f"""
SELECT {key} AS {label}, {_n()} AS total_rides,
       {_n(_MEMBER)} AS member_count, {_pct(_n(_MEMBER), _n())} AS member_percentage,
       {_n(_CASUAL)} AS casual_count, {_pct(_n(_CASUAL), _n())} AS casual_percentage
FROM {_C} GROUP BY {key}
"""


RIDES_BY_SEASON_USER = _rider_split("season", "season")

RIDES_BY_MONTH = f"""
SELECT month_label AS month, n AS count,
       {_pct("n", "(SELECT count(*) FROM " + _C + ")")} AS percentage
FROM (SELECT month_label, {_n()} AS n FROM {_C} GROUP BY month_label) g
"""

RIDES_BY_MONTH_USER = _rider_split("month_label", "month")

RIDES_BY_DOW = f"SELECT dow_label AS day_of_the_week, {_n()} AS count FROM {_C} GROUP BY dow_label"

RIDES_BY_DOW_SEASON = f"""
SELECT dow_label AS dow,
       {_n(_season("Winter"))} AS winter_count, {_n(_season("Spring"))} AS spring_count,
       {_n(_season("Summer"))} AS summer_count, {_n(_season("Fall"))} AS fall_count
FROM {_C} GROUP BY dow_label
"""


def busiest_dow_sql(season: str) -> str:
    s = season.lower()
    return f"SELECT dow_label AS dow, {_n()} AS {s}_count FROM {_C} WHERE {_season(season)} GROUP BY dow_label"


BUSIEST_DOW_WINTER = busiest_dow_sql("Winter")
BUSIEST_DOW_SPRING = busiest_dow_sql("Spring")
BUSIEST_DOW_SUMMER = busiest_dow_sql("Summer")
BUSIEST_DOW_FALL = busiest_dow_sql("Fall")

RIDES_BY_DOW_USER = f"""
SELECT dow_label AS dow, {_n(_MEMBER)} AS member_rides, {_n(_CASUAL)} AS casual_rides
FROM {_C} GROUP BY dow_label
"""


def rides_by_dow_user_season_sql(season: str) -> str:
    s, w = season.lower(), _season(season)
    return f"""
SELECT dow_label AS dow, {_n(f"{w} AND {_MEMBER}")} AS member_{s}_count,
       {_n(f"{w} AND {_CASUAL}")} AS casual_{s}_count
FROM {_C} GROUP BY dow_label
"""


RIDES_BY_DOW_USER_WINTER = rides_by_dow_user_season_sql("Winter")
RIDES_BY_DOW_USER_SPRING = rides_by_dow_user_season_sql("Spring")
RIDES_BY_DOW_USER_SUMMER = rides_by_dow_user_season_sql("Summer")
RIDES_BY_DOW_USER_FALL = rides_by_dow_user_season_sql("Fall")

LENGTH_HISTOGRAM = f"""
SELECT duration_ride, {_n(_MEMBER)} AS member_count, {_n(_CASUAL)} AS casual_count
FROM {_C} GROUP BY duration_ride
"""


def length_histogram_season_sql(season: str) -> str:
    s, w = season.lower(), _season(season)
    return f"""
SELECT duration_ride, {_n(f"{w} AND {_MEMBER}")} AS member_{s}_count,
       {_n(f"{w} AND {_CASUAL}")} AS casual_{s}_count
FROM {_C} GROUP BY duration_ride
"""


LENGTH_HISTOGRAM_WINTER = length_histogram_season_sql("Winter")
LENGTH_HISTOGRAM_SPRING = length_histogram_season_sql("Spring")
LENGTH_HISTOGRAM_SUMMER = length_histogram_season_sql("Summer")
LENGTH_HISTOGRAM_FALL = length_histogram_season_sql("Fall")

MODE_LENGTH_BY_MONTH = f"""
SELECT month_label AS month, {_mode(_MEMBER)} AS most_common_duration_member,
       {_mode(_CASUAL)} AS most_common_duration_casual
FROM {_C} GROUP BY month_label
"""


def mode_length_by_dow_sql(season: str) -> str:
    s = season.lower()
    return f"""
SELECT dow_label AS dow, {_mode(_MEMBER)} AS {s}_most_common_duration_member,
       {_mode(_CASUAL)} AS {s}_most_common_duration_casual
FROM {_C} WHERE {_season(season)} GROUP BY dow_label
"""


MODE_LENGTH_BY_DOW_WINTER = mode_length_by_dow_sql("Winter")
MODE_LENGTH_BY_DOW_SPRING = mode_length_by_dow_sql("Spring")
MODE_LENGTH_BY_DOW_SUMMER = mode_length_by_dow_sql("Summer")
MODE_LENGTH_BY_DOW_FALL = mode_length_by_dow_sql("Fall")

AVG_LENGTH_BY_USER = f"SELECT member_casual, {_avg('true')} AS average FROM {_C} GROUP BY member_casual"

AVG_LENGTH_BY_SEASON = f"""
SELECT season, {_avg(_MEMBER)} AS avg_member_duration, {_avg(_CASUAL)} AS avg_casual_duration
FROM {_C} GROUP BY season
"""

AVG_LENGTH_BY_MONTH = f"""
SELECT month_label AS month, {_avg(_MEMBER)} AS avg_member_duration,
       {_avg(_CASUAL)} AS avg_casual_duration
FROM {_C} GROUP BY month_label
"""


def avg_length_by_dow_sql(season: str) -> str:
    s, w = season.lower(), _season(season)
    return f"""
SELECT dow_label AS dow, {_avg(f"{w} AND {_MEMBER}")} AS member_avg_{s},
       {_avg(f"{w} AND {_CASUAL}")} AS casual_avg_{s}
FROM {_C} GROUP BY dow_label
"""


AVG_LENGTH_BY_DOW_WINTER = avg_length_by_dow_sql("Winter")
AVG_LENGTH_BY_DOW_SPRING = avg_length_by_dow_sql("Spring")
AVG_LENGTH_BY_DOW_SUMMER = avg_length_by_dow_sql("Summer")
AVG_LENGTH_BY_DOW_FALL = avg_length_by_dow_sql("Fall")


def _bikes() -> str:
    parts = []
    for short in ("classic", "electric", "docked"):
        bike = f"rideable_type = '{short}_bike'"
        parts.append(f"{_n(f'{_MEMBER} AND {bike}')} AS member_{short}_rides")
        parts.append(f"{_n(f'{_CASUAL} AND {bike}')} AS casual_{short}_rides")
    return ", ".join(parts)


BIKE_TYPES_BY_YEAR = f"SELECT year_num AS year, {_bikes()} FROM {_C} GROUP BY year_num"
BIKE_TYPES_BY_SEASON = f"SELECT season, {_bikes()} FROM {_C} GROUP BY season"
BIKE_TYPES_BY_MONTH = f"SELECT month_label AS month_name, {_bikes()} FROM {_C} GROUP BY month_label"

HOURS_TOTAL = f"""
SELECT {_hours(_MEMBER)} AS member_total_hours_used, {_hours(_CASUAL)} AS casual_total_hours_used
FROM {_C}
"""

HOURS_BY_SEASON = f"""
SELECT CASE season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3
                   WHEN 'Fall' THEN 4 END AS season_num,
       season, {_hours(_MEMBER)} AS member_total_hours_used,
       {_hours(_CASUAL)} AS casual_total_hours_used
FROM {_C} GROUP BY season
"""

HOURS_BY_MONTH = f"""
SELECT month_label AS month_name, {_hours(_MEMBER)} AS member_total_hours_used,
       {_hours(_CASUAL)} AS casual_total_hours_used
FROM {_C} GROUP BY month_label
"""


def hours_by_dow_sql(season: str) -> str:
    s, w = season.lower(), _season(season)
    return f"""
SELECT dow_label AS dow, {_hours(f"{w} AND {_MEMBER}")} AS member_{s}_total_hours_used,
       {_hours(f"{w} AND {_CASUAL}")} AS casual_{s}_total_hours_used
FROM {_C} GROUP BY dow_label
"""


HOURS_BY_DOW_WINTER = hours_by_dow_sql("Winter")
HOURS_BY_DOW_SPRING = hours_by_dow_sql("Spring")
HOURS_BY_DOW_SUMMER = hours_by_dow_sql("Summer")
HOURS_BY_DOW_FALL = hours_by_dow_sql("Fall")

LENGTH_QUARTILES_BY_USER = f"""
SELECT member_casual, {_n()} AS rides,
       quantile_cont(duration_ride, 0.25) AS q1_minutes,
       quantile_cont(duration_ride, 0.5) AS median_minutes,
       quantile_cont(duration_ride, 0.75) AS q3_minutes
FROM {_C}
GROUP BY member_casual
ORDER BY member_casual NULLS LAST
"""
