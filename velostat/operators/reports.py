"""Reports comparing members with casual riders.

Every report reads a *keyed* frame: the cube's key columns (year, month, dow,
season, member_casual, rideable_type, duration_ride) plus ``rides``, the
number of rides a row stands for. Feed it ``ride_keys(clean)`` to report on
the rides directly, or the ride-count cube to report from one pre-aggregated
table. Month and weekday names are formatted after the aggregation, on a
dozen rows.

Each report is one grouped aggregation. Spark folds every task's rows to at
most a few hundred partial groups before the shuffle, so the shuffle stays
tiny whatever the table size, and a hot group costs nothing extra. Each family
is one function; the seasonal variants pass the season.

Two kinds of season handling are kept apart on purpose. A report that counts
a season *inside* the aggregate keeps every group of the whole table, with 0
counts and NULL averages where the season has no rides. A report that
filters to a season first has only the groups that season has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.exprs import (
    BIKE_TYPES,
    CASUAL,
    WEIGHT,
    MEMBER,
    SEASONS,
    avg_minutes,
    dow_label,
    hours_ridden,
    is_rider,
    is_season,
    month_label,
    pct,
    rides_where,
    season_number,
)



def _member() -> Column:
    return is_rider(MEMBER)


def _casual() -> Column:
    return is_rider(CASUAL)


def _check_season(season: str) -> str:
    if season not in SEASONS:
        raise ValueError(f"season must be one of {SEASONS}, not {season!r}")
    return season.lower()


def _labelled(grouped: DataFrame, key: str, label: str, label_of, order: list[Column]) -> DataFrame:
    rest = [c for c in grouped.columns if c != key]
    return grouped.orderBy(*order).select(label_of(F.col(key)).alias(label), *rest)


def by_month(df: DataFrame, aggs: list[Column], label: str = "month") -> DataFrame:
    """Aggregate per calendar month (years pooled), January first, NULL month last."""
    grouped = df.groupBy("month").agg(*aggs)
    return _labelled(grouped, "month", label, month_label, [F.col("month").asc_nulls_last()])


def by_dow(
    df: DataFrame, aggs: list[Column], label: str = "dow", order: list[Column] | None = None
) -> DataFrame:
    """Aggregate per weekday, Sunday first (or by ``order``, Sunday first on ties)."""
    grouped = df.groupBy("dow").agg(*aggs)
    keys = (order or []) + [F.col("dow").asc_nulls_last()]
    return _labelled(grouped, "dow", label, dow_label, keys)


def _rider_split(total: str) -> list[Column]:
    return [
        rides_where().alias(total),
        rides_where(_member()).alias("member_count"),
        pct(rides_where(_member()), rides_where()).alias("member_percentage"),
        rides_where(_casual()).alias("casual_count"),
        pct(rides_where(_casual()), rides_where()).alias("casual_percentage"),
    ]


# Ride volume


def rides_by_year_user(df: DataFrame) -> DataFrame:
    """Member and casual counts and shares per year; shares divide by all the year's rides."""
    return (
        df.groupBy("year")
        .agg(
            rides_where(_member()).alias("member_count"),
            pct(rides_where(_member()), rides_where()).alias("member_percentage"),
            rides_where(_casual()).alias("casual_count"),
            pct(rides_where(_casual()), rides_where()).alias("casual_percentage"),
            (rides_where(_member()) + rides_where(_casual())).alias("total"),
        )
        .orderBy(F.col("year").asc_nulls_last())
    )


def _with_share_of_all(df: DataFrame) -> DataFrame:
    # The window runs over the aggregated groups (a dozen rows), never over rides.
    whole = F.sum("count").over(Window.partitionBy())
    return df.withColumn("percentage", pct(F.col("count"), whole))


def rides_by_season(df: DataFrame) -> DataFrame:
    """Rides per season and their share of all rides, busiest first."""
    counts = df.groupBy("season").agg(rides_where().alias("count"))
    return _with_share_of_all(counts).orderBy(
        F.col("count").desc(), F.col("season").asc_nulls_last()
    )


def rides_by_season_user(df: DataFrame) -> DataFrame:
    """Rider split within each season, busiest first."""
    return (
        df.groupBy("season")
        .agg(*_rider_split("total_rides"))
        .orderBy(F.col("total_rides").desc(), F.col("season").asc_nulls_last())
    )


def rides_by_month(df: DataFrame) -> DataFrame:
    """Rides per calendar month and their share of all rides."""
    counts = _with_share_of_all(df.groupBy("month").agg(rides_where().alias("count")))
    return _labelled(counts, "month", "month", month_label, [F.col("month").asc_nulls_last()])


def rides_by_month_user(df: DataFrame) -> DataFrame:
    """Rider split within each calendar month."""
    return by_month(df, _rider_split("total_rides"))


# Weekday popularity


def rides_by_dow(df: DataFrame) -> DataFrame:
    """Rides per weekday."""
    return by_dow(df, [rides_where().alias("count")], label="day_of_the_week")


def rides_by_dow_season(df: DataFrame) -> DataFrame:
    """Weekday by season crosstab of ride counts."""
    return by_dow(df, [rides_where(is_season(s)).alias(f"{s.lower()}_count") for s in SEASONS])


def busiest_dow(df: DataFrame, season: str) -> DataFrame:
    """Weekdays of one season, most rides first; weekdays without a ride that season are absent."""
    name = f"{_check_season(season)}_count"
    return by_dow(
        df.where(is_season(season)), [rides_where().alias(name)], order=[F.col(name).desc()]
    )


# Weekday by rider type


def rides_by_dow_user(df: DataFrame) -> DataFrame:
    """Member and casual rides per weekday."""
    return by_dow(df, [rides_where(_member()).alias("member_rides"), rides_where(_casual()).alias("casual_rides")])


def rides_by_dow_user_season(df: DataFrame, season: str) -> DataFrame:
    """Member and casual rides of one season per weekday; every weekday of the table stays."""
    s = _check_season(season)
    in_season = is_season(season)
    return by_dow(
        df,
        [
            rides_where(in_season & _member()).alias(f"member_{s}_count"),
            rides_where(in_season & _casual()).alias(f"casual_{s}_count"),
        ],
    )


# Ride-length distribution and mode


def length_histogram(df: DataFrame, season: str | None = None) -> DataFrame:
    """Member and casual rides per whole minute of length, ascending, NULL last.

    With a season, only that season's rides are counted, but every length of
    the table keeps its row.
    """
    if season is None:
        names, cond = ("member_count", "casual_count"), F.lit(True)
    else:
        s = _check_season(season)
        names, cond = (f"member_{s}_count", f"casual_{s}_count"), is_season(season)
    return (
        df.groupBy("duration_ride")
        .agg(rides_where(cond & _member()).alias(names[0]), rides_where(cond & _casual()).alias(names[1]))
        .orderBy(F.col("duration_ride").asc_nulls_last())
    )


def _modes(df: DataFrame, key: str, names: tuple[str, str]) -> DataFrame:
    """Most common duration_ride per key for members and casuals; ties go to the longest.

    Rides are first counted per key and length (at most 61 lengths a key), then
    the length with the largest (count, length) pair wins. Both steps aggregate
    partially before their shuffle.
    """
    per_length = df.groupBy(key, "duration_ride").agg(
        rides_where(_member()).alias("_m"), rides_where(_casual()).alias("_c")
    )

    def best(count: str, name: str) -> Column:
        # Lengths that are NULL or unused by this rider type are left out; a key
        # whose rides all lack minutes keeps its row through its NULL length.
        usable = (F.col(count) > 0) & F.col("duration_ride").isNotNull()
        pair = F.when(usable, F.struct(F.col(count), F.col("duration_ride")))
        return F.max(pair)["duration_ride"].cast("int").alias(name)

    return per_length.groupBy(key).agg(best("_m", names[0]), best("_c", names[1]))


def mode_length_by_month(df: DataFrame) -> DataFrame:
    """Most common length per calendar month for members and casuals; ties go to the longest."""
    modes = _modes(df, "month", ("most_common_duration_member", "most_common_duration_casual"))
    return _labelled(modes, "month", "month", month_label, [F.col("month").asc_nulls_last()])


def mode_length_by_dow(df: DataFrame, season: str) -> DataFrame:
    """Most common length per weekday of one season, for members and casuals."""
    s = _check_season(season)
    names = (f"{s}_most_common_duration_member", f"{s}_most_common_duration_casual")
    modes = _modes(df.where(is_season(season)), "dow", names)
    return _labelled(modes, "dow", "dow", dow_label, [F.col("dow").asc_nulls_last()])


# Average ride length


def avg_length_by_user(df: DataFrame) -> DataFrame:
    """Mean minutes per stored rider value, highest first, NULL first."""
    return (
        df.groupBy("member_casual")
        .agg(avg_minutes().alias("average"))
        .orderBy(F.col("average").desc_nulls_first(), F.col("member_casual").asc_nulls_last())
    )


def avg_length_by_season(df: DataFrame) -> DataFrame:
    """Mean minutes per season for members and casuals, highest casual mean first."""
    return (
        df.groupBy("season")
        .agg(
            avg_minutes(_member()).alias("avg_member_duration"),
            avg_minutes(_casual()).alias("avg_casual_duration"),
        )
        .orderBy(F.col("avg_casual_duration").desc_nulls_first(), F.col("season").asc_nulls_last())
    )


def avg_length_by_month(df: DataFrame) -> DataFrame:
    """Mean minutes per calendar month for members and casuals."""
    return by_month(
        df,
        [
            avg_minutes(_member()).alias("avg_member_duration"),
            avg_minutes(_casual()).alias("avg_casual_duration"),
        ],
    )


def avg_length_by_dow(df: DataFrame, season: str) -> DataFrame:
    """Mean minutes of one season's rides per weekday; every weekday of the table stays."""
    s = _check_season(season)
    in_season = is_season(season)
    return by_dow(
        df,
        [
            avg_minutes(in_season & _member()).alias(f"member_avg_{s}"),
            avg_minutes(in_season & _casual()).alias(f"casual_avg_{s}"),
        ],
    )


# Bike-type preference


def _bike_counts() -> list[Column]:
    cols = []
    for short, stored in BIKE_TYPES.items():
        bike = F.col("rideable_type") == stored
        cols.append(rides_where(_member() & bike).alias(f"member_{short}_rides"))
        cols.append(rides_where(_casual() & bike).alias(f"casual_{short}_rides"))
    return cols


def bike_types_by_year(df: DataFrame) -> DataFrame:
    """Rider type by bike type counts per year."""
    return df.groupBy("year").agg(*_bike_counts()).orderBy(F.col("year").asc_nulls_last())


def bike_types_by_season(df: DataFrame) -> DataFrame:
    """Rider type by bike type counts per season, by season name."""
    return df.groupBy("season").agg(*_bike_counts()).orderBy(F.col("season").asc_nulls_last())


def bike_types_by_month(df: DataFrame) -> DataFrame:
    """Rider type by bike type counts per calendar month."""
    return by_month(df, _bike_counts(), label="month_name")


# Hours ridden


def hours_total(df: DataFrame) -> DataFrame:
    """Hours ridden by members and by casuals over the whole table."""
    return df.agg(
        hours_ridden(_member()).alias("member_total_hours_used"),
        hours_ridden(_casual()).alias("casual_total_hours_used"),
    )


def hours_by_season(df: DataFrame) -> DataFrame:
    """Hours per season, with the season's number through the year."""
    return (
        df.groupBy(season_number().alias("season_num"), "season")
        .agg(
            hours_ridden(_member()).alias("member_total_hours_used"),
            hours_ridden(_casual()).alias("casual_total_hours_used"),
        )
        .orderBy(F.col("season_num").asc_nulls_last(), F.col("season").asc_nulls_last())
    )


def hours_by_month(df: DataFrame) -> DataFrame:
    """Hours per calendar month for members and casuals."""
    return by_month(
        df,
        [
            hours_ridden(_member()).alias("member_total_hours_used"),
            hours_ridden(_casual()).alias("casual_total_hours_used"),
        ],
        label="month_name",
    )


def hours_by_dow(df: DataFrame, season: str) -> DataFrame:
    """Hours of one season per weekday; every weekday of the table stays."""
    s = _check_season(season)
    in_season = is_season(season)
    return by_dow(
        df,
        [
            hours_ridden(in_season & _member()).alias(f"member_{s}_total_hours_used"),
            hours_ridden(in_season & _casual()).alias(f"casual_{s}_total_hours_used"),
        ],
    )



# Ride-length quartiles


def length_quartiles_by_user(df: DataFrame) -> DataFrame:
    """First quartile, median and third quartile of ride minutes per rider type.

    Spark's exact ``percentile`` takes each row's ride count as its frequency,
    so the cube and the rides give the same answer; it interpolates between
    the two nearest rides. Its state per group is one count per distinct
    length (about 60), and it aggregates partially before the shuffle.
    """
    q = F.percentile("duration_ride", [0.25, 0.5, 0.75], F.col(WEIGHT))
    return (
        df.groupBy("member_casual")
        .agg(rides_where().alias("rides"), q.alias("_q"))
        .orderBy(F.col("member_casual").asc_nulls_last())
        .select(
            "member_casual",
            "rides",
            F.col("_q")[0].alias("q1_minutes"),
            F.col("_q")[1].alias("median_minutes"),
            F.col("_q")[2].alias("q3_minutes"),
        )
    )
