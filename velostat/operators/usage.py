"""Where and when members and casual riders ride.

These reports read the clean rides themselves, since they need columns the
ride-count cube leaves out: stations, the hour of the start and coordinates.
Each is one grouped aggregation over small keys (a station, a month, a weekday
and hour, a rider and bike type). Spark folds each task's rides into at most
one partial row per group before the shuffle, so the busiest start station,
which holds about a tenth of all rides, costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.functions.exprs import (
    CASUAL,
    MEMBER,
    count_if,
    dow_label,
    dow_number,
    is_rider,
    month_label,
    month_number,
    pct,
    ratio,
)

# Mean radius of the Earth in metres, for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8


def station_rides_by_user(clean: DataFrame) -> DataFrame:
    """Rides per start station and rider type, busiest station first.

    Rides that began off-dock (no start station) form a group of their own.
    ``casual_percentage`` is the casual share of all the station's rides.
    """
    n = F.count(F.lit(1))
    return (
        clean.groupBy("start_station_name")
        .agg(
            count_if(is_rider(MEMBER)).alias("member_count"),
            count_if(is_rider(CASUAL)).alias("casual_count"),
            n.alias("total"),
            pct(count_if(is_rider(CASUAL)), n).alias("casual_percentage"),
        )
        .orderBy(F.col("total").desc(), F.col("start_station_name").asc_nulls_last())
    )


def _round_trip() -> Column:
    """A ride that ends at the dock it started from (both docks known)."""
    return F.col("start_station_name") == F.col("end_station_name")


def round_trip_share(clean: DataFrame) -> DataFrame:
    """Share of rides ending where they started, per start month and rider type.

    Round trips are a common marker of leisure rides. The share divides by all
    the group's rides, off-dock ones included.
    """
    n = F.count(F.lit(1))
    grouped = (
        clean.groupBy(month_number("started_at").alias("month"), "member_casual")
        .agg(
            n.alias("rides"),
            count_if(_round_trip()).alias("round_trips"),
            pct(count_if(_round_trip()), n).alias("round_trip_percentage"),
        )
    )
    return grouped.orderBy(
        F.col("month").asc_nulls_last(), F.col("member_casual").asc_nulls_last()
    ).select(
        month_label(F.col("month")).alias("month"),
        "member_casual",
        "rides",
        "round_trips",
        "round_trip_percentage",
    )


def hourly_rides_by_user(clean: DataFrame) -> DataFrame:
    """Rides per weekday and hour of the start (0-23), split by rider type.

    Sunday comes first, then the hours in order: the commuting peaks of
    members and the afternoon rides of casual riders show up side by side.
    """
    grouped = clean.groupBy(
        dow_number("started_at").alias("dow"), F.hour("started_at").alias("hour")
    ).agg(
        count_if(is_rider(MEMBER)).alias("member_count"),
        count_if(is_rider(CASUAL)).alias("casual_count"),
    )
    return grouped.orderBy(F.col("dow").asc_nulls_last(), F.col("hour").asc_nulls_last()).select(
        dow_label(F.col("dow")).alias("dow"), "hour", "member_count", "casual_count"
    )


def distance_m() -> Column:
    """Great-circle distance from the start to the end coordinates, in whole metres.

    NULL when a coordinate is missing (a lost bike has no end) or not a number.
    """
    lat1, lat2 = F.radians("start_lat"), F.radians("end_lat")
    dlat = lat2 - lat1
    dlng = F.radians("end_lng") - F.radians("start_lng")
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlng / 2), 2)
    # Rounding can take opposite points of the globe a little beyond 1, the root's upper end.
    metres = F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
    return F.when(a.isNotNull() & ~F.isnan(a), F.round(metres).cast("long"))


def ride_distance_by_user(clean: DataFrame) -> DataFrame:
    """Straight-line ride distance per rider type and bike type.

    Only rides with all four coordinates are measured. Distances are summed in
    whole metres, so the mean and the total round half-up exactly.
    """
    d = distance_m()
    measured = F.count(d)
    return (
        clean.groupBy("member_casual", "rideable_type")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            measured.alias("measured_rides"),
            ratio(F.sum(d), measured * F.lit(1000), 2).alias("avg_distance_km"),
            ratio(F.sum(d), F.lit(1000), 1).alias("total_distance_km"),
            ratio(F.max(d), F.lit(1000), 2).alias("max_distance_km"),
        )
        .orderBy(F.col("member_casual").asc_nulls_last(), F.col("rideable_type").asc_nulls_last())
    )


# Clock hours in which people ride to and from work: from the first up to, not including, the second.
COMMUTE_HOURS = ((7, 10), (16, 19))


def casual_commute_share(clean: DataFrame, hours: tuple[tuple[int, int], ...] = COMMUTE_HOURS) -> DataFrame:
    """Casual rides that start on a weekday in commuting hours, and their share, per month.

    Years are pooled, January comes first, and rides without a start form a
    last row of their own.
    """
    commuting = F.lit(False)
    for first, end in hours:
        commuting |= F.hour("started_at").between(first, end - 1)
    commuting &= dow_number("started_at").between(1, 5)
    rides, commutes = F.count(F.lit(1)), count_if(commuting)
    return (
        clean.where(is_rider(CASUAL))
        .groupBy(month_number("started_at").alias("_month"))
        .agg(rides.alias("casual_rides"), commutes.alias("commute_rides"), pct(commutes, rides).alias("commute_percentage"))
        .orderBy(F.col("_month").asc_nulls_last())
        .select(month_label(F.col("_month")).alias("month"), "casual_rides", "commute_rides", "commute_percentage")
    )
