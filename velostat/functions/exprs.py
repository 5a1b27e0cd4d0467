"""Column expressions shared by the audit, the cleaning and the reports.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType

# Ride-length bounds of a plausible ride, in seconds, both ends included.
MIN_RIDE_SECONDS = 60
MAX_RIDE_SECONDS = 3600

# Months of each season, by the start of the ride.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}
SEASONS = list(SEASON_MONTHS)
# Number of each season in reports that order seasons through the year.
SEASON_NUMBERS = {"Winter": 1, "Spring": 2, "Summer": 3, "Fall": 4}

# Rider types and bike types as stored in the trip table.
MEMBER = "member"
CASUAL = "casual"
RIDER_TYPES = (MEMBER, CASUAL)
BIKE_TYPES = {"classic": "classic_bike", "electric": "electric_bike", "docked": "docked_bike"}

# Labels are padded to the width of the longest English month or weekday name.
LABEL_WIDTH = 9


def duration_interval(start: str = "started_at", end: str = "ended_at") -> Column:
    """Exact ride length as a day-to-second interval."""
    return F.col(end) - F.col(start)


def duration_seconds(start: str = "started_at", end: str = "ended_at") -> Column:
    """Exact wall-clock ride length in seconds, the same in every session time zone; NULL for a NULL timestamp."""
    return duration_interval(start, end).cast(DayTimeIntervalType(3, 3)).cast("decimal(20,6)")


def in_range(
    lo_seconds: int = MIN_RIDE_SECONDS, hi_seconds: int = MAX_RIDE_SECONDS
) -> Column:
    """True when the exact duration lies within [lo, hi] seconds; NULL for a NULL timestamp."""
    return duration_seconds().between(lo_seconds, hi_seconds)


def inverted() -> Column:
    """True when the ride starts at or after it ends; NULL for a NULL timestamp."""
    return F.col("started_at") >= F.col("ended_at")


def whole_minutes() -> Column:
    """Duration in whole minutes, ties rounded to the even minute (90 s and 150 s give 2)."""
    return F.bround(duration_seconds() / 60).cast("int")


def season_of(ts: str = "started_at") -> Column:
    """Season of a timestamp's month; NULL for a NULL timestamp."""
    month = F.month(ts)
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def season_number(season: str = "season") -> Column:
    """1 for Winter through 4 for Fall; NULL for any other value."""
    expr = None
    for name, num in SEASON_NUMBERS.items():
        cond = F.col(season) == name
        expr = F.when(cond, F.lit(num)) if expr is None else expr.when(cond, F.lit(num))
    return expr


def month_number(ts: str = "started_at") -> Column:
    """Calendar month 1-12 of a timestamp."""
    return F.month(ts)


def dow_number(ts: str = "started_at") -> Column:
    """Weekday number, 0 for Sunday through 6 for Saturday."""
    return F.dayofweek(ts) - 1


def month_label(month: Column) -> Column:
    """English name of month number 1-12, padded to nine characters ('May      ')."""
    return F.rpad(F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM"), LABEL_WIDTH, " ")


# 2000-01-02 was a Sunday, so adding a weekday number to it lands on that weekday.
_A_SUNDAY = "2000-01-02"


def dow_label(dow: Column) -> Column:
    """English name of weekday number 0 (Sunday) to 6, padded to nine characters ('Sunday   ')."""
    return F.rpad(
        F.date_format(F.date_add(F.to_date(F.lit(_A_SUNDAY)), dow.cast("int")), "EEEE"),
        LABEL_WIDTH,
        " ",
    )


def is_rider(rider: str) -> Column:
    return F.col("member_casual") == rider


def is_season(season: str) -> Column:
    return F.col("season") == season


def drop_where(df, predicate: Column):
    """Remove rows where the predicate is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def ratio(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half-up to ``scale`` decimals in exact integer arithmetic.

    Both sides are non-negative whole numbers. NULL when den is 0 or NULL.
    """
    k = 10**scale
    numer = F.lit(2) * num.cast("long") * F.lit(k) + den.cast("long")
    denom = F.lit(2) * F.nullif(den.cast("long"), F.lit(0))
    return (F.call_function("div", numer, denom) / F.lit(k)).cast("double")


def pct(part: Column, whole: Column) -> Column:
    """100 × part / whole, half-up to 2 decimals."""
    return ratio(F.lit(100) * part.cast("long"), whole, 2)


def count_if(cond: Column) -> Column:
    """Rows where cond is true, as a long; 0 when none."""
    return F.count(F.when(cond, F.lit(1)))


# Weighted aggregates. The reports read a keyed frame whose column ``rides`` says
# how many rides each row stands for: 1 for a clean ride, the group size for a
# row of the ride-count cube. The same report code then serves both.

WEIGHT = "rides"


def rides_where(cond: Column | None = None) -> Column:
    """Rides whose row matches cond (all rides without one); 0 when none."""
    w = F.col(WEIGHT) if cond is None else F.when(cond, F.col(WEIGHT))
    return F.coalesce(F.sum(w), F.lit(0)).cast("long")


def _minutes(cond: Column | None) -> Column:
    has_minutes = F.col("duration_ride").isNotNull()
    return has_minutes if cond is None else cond & has_minutes


def avg_minutes(cond: Column | None = None) -> Column:
    """Mean of duration_ride over matching rides with minutes, half-up to 1 decimal."""
    c = _minutes(cond)
    total = F.sum(F.when(c, F.col("duration_ride") * F.col(WEIGHT)))
    n = F.sum(F.when(c, F.col(WEIGHT)))
    return ratio(total, n, 1)


def hours_ridden(cond: Column | None = None) -> Column:
    """Sum of duration_ride over matching rides divided by 60, half-up to 1 decimal."""
    total = F.sum(F.when(_minutes(cond), F.col("duration_ride") * F.col(WEIGHT)))
    return ratio(total, F.lit(60), 1)
