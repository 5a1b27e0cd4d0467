"""The station directory on rows built here: name and position votes, ties and gaps."""

from __future__ import annotations

from velostat.operators.stations import station_directory
from velostat.schema import TRIP_SCHEMA


def _trip(start=None, end=None):
    """A raw trip row; start and end are (id, name, lat, lng) or None for off-dock."""
    s = start or (None, None, 41.9, -87.6)
    e = end or (None, None, None, None)
    row = {
        "ride_id": "0000000000000000",
        "rideable_type": "classic_bike",
        "started_at": None,
        "ended_at": None,
        "start_station_name": s[1],
        "start_station_id": s[0],
        "end_station_name": e[1],
        "end_station_id": e[0],
        "start_lat": s[2],
        "start_lng": s[3],
        "end_lat": e[2],
        "end_lng": e[3],
        "member_casual": "member",
    }
    return tuple(row[f.name] for f in TRIP_SCHEMA.fields)


def test_votes_ties_and_gaps(spark):
    dock = ("S1", "Dock One", 41.90, -87.60)
    rows = [
        _trip(start=dock, end=dock),
        _trip(start=dock),
        # An electric bike near the dock, and the same dock under a second name once.
        _trip(start=("S1", "Dock One", 41.9001, -87.6002)),
        _trip(end=("S1", "Dock 1", 41.90, -87.60)),
        # S2: two names seen once each (the smaller wins), no coordinates at all.
        _trip(end=("S2", "Zeta Dock", None, None)),
        _trip(end=("S2", "Alpha Dock", None, None)),
        # S3 is only ever an end, with two positions seen once each.
        _trip(end=("S3", "Dock Three", 41.8, -87.7)),
        _trip(end=("S3", "Dock Three", 41.7, -87.7)),
        # Off-dock at both ends: no station at all.
        _trip(),
    ]
    got = [tuple(r) for r in station_directory(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()]
    assert got == [
        ("S1", "Dock One", 2, 41.90, -87.60, 3, 2),
        ("S2", "Alpha Dock", 2, None, None, 0, 2),
        ("S3", "Dock Three", 1, 41.7, -87.7, 0, 2),
    ]
