"""Report rows written out by hand, in order, over a few made-up rides with ties and a missing start."""

from __future__ import annotations

import datetime as dt

import pytest

from velostat.operators import reports
from velostat.operators.cleaning import clean
from velostat.operators.cube import ride_count_cube, ride_keys
from velostat.schema import TRIP_SCHEMA

# Start, minutes, rider type, bike type. 3 January and 4 July 2022 were Mondays.
RIDES = [
    ("2022-01-03 08:00", 10, "member", "classic_bike"),
    ("2022-01-03 09:00", 10, "casual", "electric_bike"),
    ("2022-01-04 09:00", 20, "member", "classic_bike"),
    ("2022-07-03 12:00", 30, "casual", "docked_bike"),
    ("2022-07-03 13:00", 31, "casual", "classic_bike"),
    ("2022-07-04 13:00", 31, "member", "classic_bike"),
    ("2022-07-05 13:00", 5, "casual", "classic_bike"),
    ("2021-12-31 23:50", 15, "member", "electric_bike"),
    (None, None, "casual", "classic_bike"),
]

EXPECTED = [
    (
        reports.rides_by_year_user,
        (),
        [(2021, 1, 100.0, 0, 0.0, 1), (2022, 3, 42.86, 4, 57.14, 7), (None, 0, 0.0, 1, 100.0, 1)],
    ),
    (reports.rides_by_season, (), [("Summer", 4, 44.44), ("Winter", 4, 44.44), (None, 1, 11.11)]),
    (
        reports.rides_by_month,
        (),
        [("January  ", 3, 33.33), ("July     ", 4, 44.44), ("December ", 1, 11.11), (None, 1, 11.11)],
    ),
    (
        reports.rides_by_dow,
        (),
        [("Sunday   ", 2), ("Monday   ", 3), ("Tuesday  ", 2), ("Friday   ", 1), (None, 1)],
    ),
    (reports.busiest_dow, ("Summer",), [("Sunday   ", 2), ("Monday   ", 1), ("Tuesday  ", 1)]),
    (
        reports.length_histogram,
        (),
        [(5, 0, 1), (10, 1, 1), (15, 1, 0), (20, 1, 0), (30, 0, 1), (31, 1, 1), (None, 0, 1)],
    ),
    (
        reports.mode_length_by_dow,
        ("Summer",),
        [("Sunday   ", None, 31), ("Monday   ", 31, None), ("Tuesday  ", None, 5)],
    ),
    (reports.avg_length_by_user, (), [("casual", 19.0), ("member", 19.0)]),
    (reports.avg_length_by_season, (), [(None, None, None), ("Summer", 31.0, 22.0), ("Winter", 15.0, 10.0)]),
    (
        reports.bike_types_by_season,
        (),
        [("Summer", 1, 2, 0, 0, 0, 1), ("Winter", 2, 0, 1, 1, 0, 0), (None, 0, 1, 0, 0, 0, 0)],
    ),
    (reports.hours_total, (), [(1.3, 1.3)]),
    (
        reports.hours_by_month,
        (),
        [("January  ", 0.5, 0.2), ("July     ", 0.5, 1.1), ("December ", 0.3, None), (None, None, None)],
    ),
]


@pytest.mark.parametrize("rides", [ride_keys, ride_count_cube])
@pytest.mark.parametrize("report, season, rows", EXPECTED, ids=[x[0].__name__ for x in EXPECTED])
def test_rows_in_order(spark, rides, report, season, rows):
    trips = []
    for start, minutes, rider, bike in RIDES:
        begin = start and dt.datetime.strptime(start, "%Y-%m-%d %H:%M")
        end = begin and begin + dt.timedelta(minutes=minutes)
        trips.append(("r", bike, begin, end, *[None] * 8, rider))
    found = report(rides(clean(spark.createDataFrame(trips, TRIP_SCHEMA))), *season)
    assert [tuple(r) for r in found.collect()] == rows
