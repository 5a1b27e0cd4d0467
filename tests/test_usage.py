"""Station, round-trip, hour and distance reports on rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

from velostat.operators import usage
from velostat.schema import CLEAN_SCHEMA


def _ride(ride_id, at, minutes, member, start_name, end_name, end=(41.9, -87.6), bike="classic_bike"):
    t0 = dt.datetime.fromisoformat(at)
    return {
        "ride_id": ride_id,
        "rideable_type": bike,
        "started_at": t0,
        "ended_at": t0 + dt.timedelta(minutes=minutes),
        "start_station_name": start_name,
        "start_station_id": None,
        "end_station_name": end_name,
        "end_station_id": None,
        "start_lat": 41.9,
        "start_lng": -87.6,
        "end_lat": end[0] if end else None,
        "end_lng": end[1] if end else None,
        "member_casual": member,
        "duration_ride": minutes,
        "season": "Winter",
    }


def _half_up(num: int, den: int, scale: int) -> float:
    k = 10**scale
    return ((2 * num * k + den) // (2 * den)) / k


def _frame(spark, rides):
    cols = CLEAN_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rides], CLEAN_SCHEMA)


def test_round_trips_need_both_docks(spark):
    rides = [
        _ride("a", "2022-01-03 08:00:00", 10, "member", "Dock A", "Dock A"),
        _ride("b", "2022-01-04 08:00:00", 10, "member", "Dock A", "Dock B"),
        # Off-dock at both ends: unknown docks are not a round trip.
        _ride("c", "2022-01-05 08:00:00", 10, "member", None, None),
        _ride("d", "2022-01-05 09:00:00", 10, "casual", "Dock A ", "Dock A"),
    ]
    got = [tuple(r) for r in usage.round_trip_share(_frame(spark, rides)).collect()]
    assert got == [
        ("January  ", "casual", 1, 0, 0.0),
        ("January  ", "member", 3, 1, 33.33),
    ]


def test_station_counts_keep_the_off_dock_group(spark):
    rides = [
        _ride("a", "2022-01-03 08:00:00", 10, "member", "Dock A", None),
        _ride("b", "2022-01-03 09:00:00", 10, "casual", "Dock A", None),
        _ride("c", "2022-01-03 10:00:00", 10, "casual", "Dock A", None),
        _ride("d", "2022-01-03 11:00:00", 10, "casual", None, None),
    ]
    got = [tuple(r) for r in usage.station_rides_by_user(_frame(spark, rides)).collect()]
    assert got == [("Dock A", 1, 2, 3, 66.67), (None, 0, 1, 1, 100.0)]


def test_hours_follow_the_start(spark):
    rides = [
        _ride("a", "2022-01-02 23:59:00", 10, "member", "Dock A", "Dock B"),
        _ride("b", "2022-01-03 00:00:00", 10, "casual", "Dock A", "Dock B"),
        _ride("c", "2022-01-03 00:30:00", 10, "casual", "Dock A", "Dock B"),
    ]
    got = [tuple(r) for r in usage.hourly_rides_by_user(_frame(spark, rides)).collect()]
    assert got == [("Sunday   ", 23, 1, 0), ("Monday   ", 0, 0, 2)]


def test_distance_is_great_circle_in_whole_metres(spark):
    # One degree of latitude north of the start, and a lost bike with no end.
    rides = [
        _ride("a", "2022-01-03 08:00:00", 10, "member", "Dock A", None, end=(42.9, -87.6)),
        _ride("b", "2022-01-03 09:00:00", 10, "member", "Dock A", None, end=(41.9, -87.6)),
        _ride("c", "2022-01-03 10:00:00", 10, "member", "Dock A", None, end=None),
        _ride("d", "2022-01-03 11:00:00", 10, "member", "Dock A", None, end=(float("nan"), -87.6)),
    ]
    df = _frame(spark, rides)
    metres = [r[0] for r in df.select(usage.distance_m()).collect()]
    one_degree = round(2 * math.pi * usage.EARTH_RADIUS_M / 360)
    assert metres == [one_degree, 0, None, None]
    got = [tuple(r) for r in usage.ride_distance_by_user(df).collect()]
    assert got == [
        (
            "member", "classic_bike", 4, 2,
            _half_up(one_degree, 2 * 1000, 2), _half_up(one_degree, 1000, 1), _half_up(one_degree, 1000, 2),
        )
    ]
