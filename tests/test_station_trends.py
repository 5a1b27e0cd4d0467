"""Lasting changes, forecasts and nearest docks against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from velostat.operators import nearest, station_trends
from velostat.plans import jobs
from velostat.schema import STATION_REGISTRY_SCHEMA
from velostat.sources.tables import read_station_registry


def _cuts(own: list[int], every: list[int], first: int) -> list[tuple[int, int]]:
    """Periods of steady use with every cut judged by its four counts."""

    def strength(k: int) -> float:
        total = 0.0
        for side in (slice(None, k), slice(k, None)):
            share, rides = sum(own) / sum(every), sum(every[side])
            for count, part in ((sum(own[side]), share), (rides - sum(own[side]), 1 - share)):
                total += count * math.log(count / (rides * part)) if count else 0.0
        return 2 * total

    found = {k: strength(k) for k in range(1, len(own))}
    best = max(found.values(), default=0)
    if best < 20:
        return [(first, first + len(own) - 1)]
    cut = min(k for k, s in found.items() if s >= best * (1 - 1e-9))
    return _cuts(own[:cut], every[:cut], first) + _cuts(own[cut:], every[cut:], first + cut)


def test_periods_equal_judging_every_cut(spark):
    rng = random.Random(4)
    rates = {"closed": lambda d: 9 * (d < 20), "moved": lambda d: 2 + 8 * (10 <= d < 30), "steady": lambda d: 6, "rare": lambda d: d == 7}
    days = [dt.datetime(2022, 3, 1, 9) + dt.timedelta(d) for d in range(40) if d != 15]  # a date without any ride
    counts = {s: [int(rate((d - days[0]).days) * rng.uniform(0.6, 1.4)) for d in days] for s, rate in rates.items()}
    rows = [(s, d) for s, own in counts.items() for d, n in zip(days, own) for _ in range(n)] + [(None, days[0]), ("steady", None)]
    df = spark.createDataFrame(rows, "start_station_id string, started_at timestamp_ntz")
    every, want = [sum(x) for x in zip(*counts.values())], set()
    for station, own in counts.items():
        for a, b in _cuts(own, every, 0) if sum(own) else []:
            want.add((station, days[a].date(), days[b].date(), sum(own[a : b + 1]), round(sum(own[a : b + 1]) / sum(every[a : b + 1]), 9)))
    found = {(*r[:4], round(r[4], 9)) for r in map(tuple, station_trends.station_use_changes(df).collect())}
    assert found == want and len(found) > 5
    assert station_trends.station_use_changes(df.limit(0)).count() == 0


def test_forecasts_know_nothing_of_the_last_week_and_beat_the_plain_mean(spark, root):
    clean = jobs.clean_trips(spark, f"{root}/sf0.1")
    found = {(r.station_id, r.ride_date): (r.rides, r.expected_rides) for r in station_trends.station_day_forecast(clean).collect()}
    starts = clean.where("start_station_id IS NOT NULL").groupBy("start_station_id", F.to_date("started_at")).count().collect()
    starts = {(s, d): n for s, d, n in map(tuple, starts)}
    first = {}
    for s, d in starts:
        first[s] = min(d, first.get(s, d))
    dates = [dt.date(2022, 10, 1) + dt.timedelta(i) for i in range(92)]
    assert set(found) == {(s, d) for s, at in first.items() for d in dates if at <= d - dt.timedelta(7)}
    assert all(n == starts.get(key, 0) and expected >= 0 for key, (n, expected) in found.items())
    plain, start = 0.0, dt.date(2022, 1, 1)
    sums = {}
    for (s, d), n in starts.items():
        sums.setdefault(s, []).append((d, n))
    for s, own in sums.items():
        for d in dates:
            if (s, d) in found:
                known = d - dt.timedelta(7)
                mean = sum(n for at, n in own if start <= at <= known) / ((known - start).days + 1)
                plain += (mean - found[s, d][0]) ** 2
    error = sum((expected - n) ** 2 for n, expected in found.values())
    assert sum(n for n, _ in found.values()) >= 20_000 and error <= 0.6 * plain
    cut = dt.date(2022, 11, 10)
    earlier = station_trends.station_day_forecast(clean.where(F.to_date("started_at") <= F.lit(cut))).collect()
    for r in earlier:
        if r.ride_date <= cut + dt.timedelta(7):
            assert math.isclose(r.expected_rides, found[r.station_id, r.ride_date][1], abs_tol=1e-9)
    assert station_trends.station_day_forecast(clean.limit(0)).count() == 0


def _metres(lat1, lng1, lat2, lng2):
    lat1, lng1, lat2, lng2 = map(math.radians, (lat1, lng1, lat2, lng2))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def _nearest(rides: list, registry: list, count: int = 3) -> list[tuple]:
    entries, found = {}, []
    for r in registry:
        entries.setdefault(r.station_id, {})[r.valid_from] = r
    usable = lambda *x: all(v is not None and not math.isnan(v) for v in x)
    for ride in rides:
        if ride.started_at is None or ride.start_station_id is not None or not usable(ride.start_lat, ride.start_lng):
            continue
        near = []
        for station, own in entries.items():
            known = [at for at in own if at <= ride.started_at]
            last = own[max(known)] if known else None
            if last and usable(last.lat, last.lng) and (last.capacity or 0) > 0:
                near.append((round(_metres(ride.start_lat, ride.start_lng, last.lat, last.lng), 4), station))
        found += [(ride.ride_id, ride.started_at, ride.member_casual, i, s, m) for i, (m, s) in enumerate(sorted(near)[:count], 1)]
    return sorted(found, key=str)


def _rounded(df) -> list[tuple]:
    return sorted(((*r[:5], round(r[5], 4)) for r in map(tuple, df.collect())), key=str)


def test_nearest_docks_equal_measuring_every_station(spark, root):
    clean, registry = jobs.clean_trips(spark, f"{root}/sf0.001"), read_station_registry(spark, f"{root}/sf0.001")
    assert _rounded(nearest.nearest_docks(clean, registry)) == _nearest(clean.collect(), registry.collect())


def test_nearest_docks_far_away_closed_and_moved(spark):
    at = lambda month: dt.datetime(2022, month, 5, 12)
    nan = float("nan")
    registry = spark.createDataFrame(
        [
            ("b", at(1), "B", 41.9, -87.6, 10), ("a", at(1), "A", 41.9, -87.6, 10), ("a", at(1), "A", 41.9, -87.6, 10),
            ("a", at(6), "A", 41.9, -87.6, 0), ("c", at(3), "C", -41.9, 92.4, 5), ("d", at(1), "D", nan, 1.0, 5), ("e", at(1), "E", 10.0, 1.0, None),
        ],
        STATION_REGISTRY_SCHEMA,
    )
    schema = "ride_id string, started_at timestamp_ntz, member_casual string, start_station_id string, start_lat double, start_lng double"
    rows = [("r", at(m), "casual", None, lat, lng) for m in (1, 4, 7) for lat, lng in ((41.91, -87.6), (0.0, 0.0), (89.9, 10.0), (nan, 1.0), (None, 1.0))]
    rides = spark.createDataFrame([*rows, rows[0], ("s", None, "x", None, 41.9, -87.6), ("t", at(4), "x", "a", 41.9, -87.6)], schema)
    found = nearest.nearest_docks(rides, registry)
    assert _rounded(found) == _nearest(rides.collect(), registry.collect()) and found.count() == 23
    assert nearest.nearest_docks(rides, registry.limit(0)).count() == 0 and nearest.nearest_docks(rides.limit(0), registry).count() == 0
