"""Hand-made rides at every boundary of the cleaning and the audit, an empty
table, invariants that tie the reports together, and the shape of their plans."""

from __future__ import annotations

import datetime as dt

import pytest

from velostat.operators import cleaning, quality, reports, usage
from velostat.operators.cube import ride_keys
from velostat.plans import catalog
from velostat.schema import TRIP_SCHEMA
from velostat.sources.tables import read_trips

T = dt.datetime.fromisoformat

# (ride_id, started_at, ended_at, member_casual); the other columns get plain values.
EDGE_RIDES = [
    ("E01", T("2022-01-02 10:00:00"), T("2022-01-02 09:59:00"), "member"),  # negative length
    ("E02", T("2022-01-02 10:00:00"), T("2022-01-02 10:00:00"), "member"),  # zero length
    ("E03", T("2022-01-02 10:00:00"), T("2022-01-02 10:00:59"), "casual"),  # just too short
    ("E04", T("2022-01-02 10:00:00"), T("2022-01-02 10:01:00"), "member"),  # lower bound
    ("E05", T("2022-01-02 10:00:00"), T("2022-01-02 10:01:30"), "member"),  # 1.5 minutes
    ("E06", T("2022-02-28 23:59:00"), T("2022-03-01 00:01:30"), "casual"),  # 2.5 minutes
    ("E07", T("2022-03-01 00:00:00"), T("2022-03-01 00:03:30"), "member"),  # midnight start
    ("E08", T("2022-03-13 01:50:00"), T("2022-03-13 03:10:00"), "member"),  # wall clock, 80 min
    ("E09", T("2022-06-01 23:00:00"), T("2022-06-02 00:00:00"), "casual"),  # upper bound
    ("E10", T("2022-06-01 12:00:00"), T("2022-06-01 13:00:01"), "casual"),  # one second over
    ("E11", T("2022-09-01 00:00:00.500000"), T("2022-09-01 00:10:00.500000"), None),
    ("E12", T("2022-11-06 01:55:00"), T("2022-11-06 01:05:00"), "member"),  # wall clock, inverted
    ("E13", T("2022-12-31 23:50:00"), T("2023-01-01 00:10:00"), "casual"),  # last valid end date
    ("E13", T("2022-07-04 08:00:00"), None, "member"),  # repeated id, no end
    (None, None, T("2022-07-04 08:00:00"), "casual"),  # no id, no start
    (None, T("2021-12-31 12:00:00"), T("2021-12-31 12:05:00"), "member"),  # before the study year
]


def _trips(spark, rides):
    rows = []
    for ride_id, start, end, member in rides:
        row = {
            "ride_id": ride_id,
            "rideable_type": "classic_bike",
            "started_at": start,
            "ended_at": end,
            "start_station_name": "Dock A",
            "start_station_id": "1",
            "end_station_name": "Dock B",
            "end_station_id": "2",
            "start_lat": 41.9,
            "start_lng": -87.6,
            "end_lat": 41.8,
            "end_lng": -87.7,
            "member_casual": member,
        }
        rows.append(tuple(row[f.name] for f in TRIP_SCHEMA.fields))
    return spark.createDataFrame(rows, TRIP_SCHEMA)


@pytest.fixture(scope="module")
def edge(spark):
    return _trips(spark, EDGE_RIDES)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_cleaning_keeps_boundaries_and_nulls(edge):
    got = sorted(
        _rows(cleaning.clean(edge).select("ride_id", "started_at", "duration_ride", "season")),
        key=lambda r: (r[1] is None, r[1] or dt.datetime.min, r[0] or ""),
    )
    assert [(r[0], r[2], r[3]) for r in got] == [
        (None, 5, "Winter"),
        ("E04", 1, "Winter"),
        ("E05", 2, "Winter"),
        ("E06", 2, "Winter"),
        ("E07", 4, "Spring"),
        ("E09", 60, "Summer"),
        ("E13", None, "Summer"),
        ("E11", 10, "Fall"),
        ("E13", 20, "Winter"),
        (None, None, None),
    ]


def test_audit_checks_on_edge_rows(edge):
    assert _rows(quality.duration_in_range_share(edge)) == [(8, 16, 50.0)]
    assert _rows(quality.duplicate_keys(edge)) == [("E13", 2)]
    assert sorted(_rows(quality.ride_id_length_histogram(edge)), key=str) == [(3, 14), (None, 2)]
    assert sorted(r[0] for r in _rows(quality.midnight_rides(edge))) == ["E07", "E09"]
    assert _rows(quality.valid_date_range_share(edge)) == [(81.25,)]
    assert _rows(quality.ordered_timestamps_share(edge)) == [(68.75,)]
    assert _rows(quality.inverted_timestamps_count(edge)) == [(3,)]


def test_reports_on_edge_rows(edge):
    keyed = ride_keys(cleaning.clean(edge))
    assert _rows(reports.rides_by_year_user(keyed)) == [
        (2021, 1, 100.0, 0, 0.0, 1),
        (2022, 4, 50.0, 3, 37.5, 7),
        (None, 0, 0.0, 1, 100.0, 1),
    ]
    january = [r for r in _rows(reports.mode_length_by_month(keyed)) if r[0] == "January  "]
    # Lengths 1 and 2 tie for members; the longer wins. No casual rides in January.
    assert january == [("January  ", 2, None)]


def test_empty_table(spark):
    empty = _trips(spark, [])
    audit = _rows(quality.audit(empty))
    assert len(audit) == 22
    assert all(count == 0 and share is None for _, count, share in audit)
    keyed = ride_keys(cleaning.clean(empty))
    assert _rows(reports.rides_by_year_user(keyed)) == []
    assert _rows(reports.hours_total(keyed)) == [(None, None)]
    assert _rows(quality.duration_in_range_share(empty)) == [(0, 0, None)]


# Order, invariants and plans on a generated data folder


@pytest.fixture(scope="module")
def keyed(spark, root):
    return ride_keys(cleaning.clean(read_trips(spark, f"{root}/sf0.01")))


def test_labels_come_in_calendar_order(keyed):
    months = [r[0].strip() for r in _rows(reports.rides_by_month(keyed))]
    assert months == [dt.date(2000, m, 1).strftime("%B") for m in range(1, 13)]
    days = [r[0].strip() for r in _rows(reports.rides_by_dow(keyed))]
    assert days == ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def test_counts_add_up_across_reports(keyed):
    total = sum(r.total for r in reports.rides_by_year_user(keyed).collect())
    assert sum(r["count"] for r in reports.rides_by_season(keyed).collect()) == total
    assert sum(r["count"] for r in reports.rides_by_month(keyed).collect()) == total
    assert sum(r["count"] for r in reports.rides_by_dow(keyed).collect()) == total
    lengths = reports.length_histogram(keyed).collect()
    assert sum(r.member_count + r.casual_count for r in lengths) == total
    bikes = reports.bike_types_by_year(keyed).collect()
    assert sum(sum(r[1:]) for r in bikes) == total
    winter = reports.rides_by_season_user(keyed).where("season = 'Winter'").collect()[0]
    by_dow = reports.rides_by_dow_season(keyed).collect()
    assert sum(r.winter_count for r in by_dow) == winter.total_rides


def _half_up(num: int, den: int, scale: int) -> float:
    k = 10**scale
    return ((2 * num * k + den) // (2 * den)) / k


def test_hours_and_means_follow_the_length_histogram(keyed):
    lengths = reports.length_histogram(keyed).collect()
    member_minutes = sum(r.duration_ride * r.member_count for r in lengths if r.duration_ride is not None)
    casual_minutes = sum(r.duration_ride * r.casual_count for r in lengths if r.duration_ride is not None)
    hours = reports.hours_total(keyed).collect()[0]
    assert hours.member_total_hours_used == _half_up(member_minutes, 60, 1)
    assert hours.casual_total_hours_used == _half_up(casual_minutes, 60, 1)
    members = sum(r.member_count for r in lengths if r.duration_ride is not None)
    means = dict(_rows(reports.avg_length_by_user(keyed)))
    assert means["member"] == _half_up(member_minutes, members, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(catalog.REPORTS))
def test_each_report_scans_once_without_python(keyed, name):
    plan = _plan(catalog.REPORTS[name](keyed))
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan


@pytest.mark.parametrize(
    "name", ["station_rides_by_user", "round_trip_share", "hourly_rides_by_user", "ride_distance_by_user"]
)
def test_usage_reports_scan_once_without_python(spark, root, name):
    plan = _plan(getattr(usage, name)(cleaning.clean(read_trips(spark, f"{root}/sf0.01"))))
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan


def test_quartiles_scan_once_without_python(keyed):
    plan = _plan(reports.length_quartiles_by_user(keyed))
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan
