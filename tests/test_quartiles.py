"""Ride-length quartiles: the cube's weighted rows give the rides' own answer."""

from __future__ import annotations

from tests.conftest import rows_of
from velostat.operators.cleaning import clean
from velostat.operators.cube import ride_count_cube, ride_keys
from velostat.operators.reports import length_quartiles_by_user
from velostat.sources.tables import read_trips


def test_cube_and_rides_agree(spark, root):
    rides = clean(read_trips(spark, f"{root}/odd"))
    from_cube = rows_of(length_quartiles_by_user(ride_count_cube(rides)))
    assert from_cube == rows_of(length_quartiles_by_user(ride_keys(rides)))


def test_interpolates_between_rides(spark):
    rows = [("member", m, 1) for m in (1, 2, 3, 4)] + [("casual", 10, 3), ("casual", None, 2)]
    df = spark.createDataFrame(rows, "member_casual string, duration_ride int, rides long")
    got = [tuple(r) for r in length_quartiles_by_user(df).collect()]
    # Casual: three rides of 10 minutes and two without a length.
    assert got == [("casual", 5, 10.0, 10.0, 10.0), ("member", 4, 1.75, 2.5, 3.25)]
