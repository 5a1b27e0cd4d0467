"""Bikes and docks needed at once against plain Python, odd rides included, and what is shuffled for them."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from velostat.operators import fleet
from velostat.schema import CLEAN_SCHEMA, STATION_REGISTRY_SCHEMA

DAY = dt.datetime(2022, 3, 13)
HOUR = dt.timedelta(hours=1)
MICROSECOND = dt.timedelta(microseconds=1)


def _rides(spark, rides):
    """rides holds (start, end, rider type, start station, end station)."""
    names = ("started_at", "ended_at", "member_casual", "start_station_id", "end_station_id")
    rows = [dict(zip(names, ride)) for ride in rides]
    return spark.createDataFrame([tuple(r.get(c) for c in CLEAN_SCHEMA.fieldNames()) for r in rows], CLEAN_SCHEMA)


def _odd_rides(seed=1, count=300):
    """Rides of seconds to hours, many at the same few instants, some repeated, some without a time, id or known rider."""
    rng = random.Random(seed)
    rides = []
    for _ in range(count):
        start = DAY + dt.timedelta(minutes=rng.randrange(0, 40 * 60, 5), microseconds=rng.choice([0, 0, 1, 59_999_999]))
        end = start + rng.choice([MICROSECOND, dt.timedelta(minutes=5), dt.timedelta(minutes=17), HOUR, 3 * HOUR])
        times = (None if rng.random() < 0.03 else start, None if rng.random() < 0.03 else end)
        stations = (rng.choice(["A", "B", "a", "", None]), rng.choice(["A", "B", None]))
        rides += [(*times, rng.choice(["member", "casual", "Member", None]), *stations)] * rng.choice([1, 1, 1, 2])
    return rides


def _peaks(rides):
    """All peaks by trying every instant at which a count can rise."""
    rides = [r for r in rides if r[0] and r[1] and r[0] < r[1]]
    floor = lambda at: at.replace(minute=0, second=0, microsecond=0)
    hours = {floor(s) + k * HOUR for s, e, *_ in rides for k in range((floor(e - MICROSECOND) - floor(s)) // HOUR + 1)}
    found = []
    for hour in sorted(hours):
        instants = {hour} | {s for s, *_ in rides if hour <= s < hour + HOUR}
        under_way = [[r[2] for r in rides if r[0] <= at < r[1]] for at in instants]
        found.append((hour, max(map(len, under_way)), *(max(x.count(rider) for x in under_way) for rider in ("member", "casual"))))
    return found


def _docks(rides):
    moves = defaultdict(lambda: defaultdict(list))
    for start, end, _, first, last in rides:
        for at, station, change in ((start, first, -1), (end, last, 1)):
            if at is not None and station is not None:
                moves[station, at.date()][at].append(change)
    found = {}
    for group, by_instant in moves.items():
        balance = [0]
        for at in sorted(by_instant):
            balance.append(balance[-1] + sum(by_instant[at]))
        changes = sum(by_instant.values(), [])
        found[group] = (changes.count(-1), changes.count(1), max(balance) - min(balance))
    return found


def test_peaks_equal_trying_every_instant(spark):
    rides = _odd_rides()
    assert [tuple(r) for r in fleet.peak_bikes_in_use(_rides(spark, rides)).collect()] == _peaks(rides)
    assert fleet.peak_bikes_in_use(_rides(spark, [])).count() == 0


def test_docks_equal_counting_by_hand(spark):
    rides = _odd_rides(2)
    registry = spark.createDataFrame([("A", DAY, 3), ("A", DAY, 3), ("B", DAY + HOUR, None)], "station_id string, valid_from timestamp_ntz, capacity bigint")
    found = fleet.station_dock_demand(_rides(spark, rides), registry).collect()
    assert {(r.station_id, r.ride_date): (r.starts, r.ends, r.docks_needed) for r in found} == _docks(rides)
    assert len(found) == len(_docks(rides))
    assert all((r.capacity, r.missing_docks) == ((3, max(r.docks_needed - 3, 0)) if r.station_id == "A" else (None, None)) for r in found)


def _rows_shuffled(spark, df) -> int:
    """Rows written to all shuffles of a query."""

    def total(node) -> int:
        below = node.children()
        own = node.metrics().apply("shuffleRecordsWritten").value() if node.nodeName() == "Exchange" else 0
        return own + sum(total(below.apply(i)) for i in range(below.size()))

    df.collect()
    return total(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def fixed_plans(spark):
    """Plans that keep their shape, so that they can be read after the run."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def _busy_morning(spark):
    """1,000 rides within three hours at 2,000 instants."""
    starts = [DAY + 8 * HOUR + dt.timedelta(seconds=10 * i) for i in range(1000)]
    return _rides(spark, [(s, s + dt.timedelta(seconds=61), "member", "A", "B") for s in starts])


def test_peaks_shuffle_each_movement_once(spark, fixed_plans):
    assert 2000 <= _rows_shuffled(spark, fleet.peak_bikes_in_use(_busy_morning(spark))) < 2200


def test_docks_shuffle_each_movement_once(spark, fixed_plans):
    registry = spark.createDataFrame([], STATION_REGISTRY_SCHEMA)
    assert 2000 <= _rows_shuffled(spark, fleet.station_dock_demand(_busy_morning(spark), registry)) < 2200
