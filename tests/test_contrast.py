"""Comparisons of members and casual riders against plain Python, on made-up rides with missing values and ties."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import duck
from velostat.operators import contrast
from velostat.operators.contrast_sql import MATCHED_LENGTH_DIFFERENCE
from velostat.plans import jobs

SCHEMA = "season string, started_at timestamp_ntz, rideable_type string, duration_ride int, start_station_id string, member_casual string"


def _rides(count: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        at = dt.datetime(2022, rng.choice([1, 7]), rng.randint(1, 9), rng.choice([8, 17]), 30)
        station, bike = rng.choice(["A", "B", "ä", None]), rng.choice(["electric_bike", "classic_bike", None])
        rider = "casual" if rng.random() < (0.8 if station == "B" else 0.3) else rng.choice(["member", "member", None])
        rows.append(("Winter" if at.month == 1 else "Summer", at, bike, rng.choice([5, 12, 31, None]), station, rider))
    return rows + rows[:10]


def _by_hand(rows: list[tuple], groups: int) -> list[tuple]:
    traits = lambda r: (r[0], (r[1].weekday() + 1) % 7, r[1].hour, r[2], None if r[3] is None else r[3] // 10, r[4])
    rides = [(traits(r), r[5] == "casual") for r in rows]
    share, chosen = Fraction(sum(c for _, c in rides), max(len(rides), 1)), []
    while len(chosen) < groups:
        counts = {}
        for own, is_casual in rides:
            given = [i for i in range(6) if own[i] is not None]
            for n in range(1, len(given) + 1):
                for some in combinations(given, n):
                    total = counts.setdefault(tuple(own[i] if i in some else None for i in range(6)), [0, 0])
                    total[0] += 1
                    total[1] += is_casual
        place = lambda g: (counts[g][0] * share - counts[g][1], sum(x is not None for x in g), [(x is None, x or 0) if not isinstance(x, str) else (False, x) for x in g])
        best = min(counts, key=place, default=None)
        if best is None or place(best)[0] >= 0:
            break
        chosen.append((len(chosen) + 1, *best, *counts[best]))
        rides = [r for r in rides if any(x is not None and x != y for x, y in zip(best, r[0]))]
    return chosen


@pytest.mark.parametrize("count, groups", [(400, 6), (25, 20)])
def test_groups_are_chosen_as_by_hand(spark, count, groups):
    rows = _rides(count, count)
    found = [tuple(r) for r in contrast.rider_groups_that_differ(spark.createDataFrame(rows, SCHEMA), groups).collect()]
    assert found == _by_hand(rows, groups) and len(found) > 2


def test_no_group_without_casual_riders(spark):
    df = spark.createDataFrame(_rides(30, 1), SCHEMA)
    assert contrast.rider_groups_that_differ(df.where("member_casual = 'member'")).count() == 0
    assert contrast.rider_groups_that_differ(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matched_difference_equals_its_sql(spark, root, folder):
    found = jobs.matched_length_difference(spark, f"{root}/{folder}")
    want = duck(f"{root}/{folder}").execute(MATCHED_LENGTH_DIFFERENCE)
    assert found.columns == [d[0] for d in want.description]
    key = lambda r: str(r[0])
    for a, b in zip(sorted(map(tuple, found.collect()), key=key), sorted(want.fetchall(), key=key), strict=True):
        assert a[:3] == b[:3] and a[3:] == pytest.approx(b[3:])


def test_matched_difference_without_likes(spark):
    at = dt.datetime(2022, 1, 3, 8)
    rows = [("Winter", at, "classic_bike", 10, None, "casual"), ("Winter", at, "classic_bike", 4, None, "member"), ("Fall", at, "x", 7, "A", "casual")]
    found = {tuple(r) for r in contrast.matched_length_difference(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {("Winter", 1, 0, 6.0, None), ("Fall", 1, 0, None, None)}


def test_intervals_hold_the_published_averages(spark, root):
    found = jobs.average_length_intervals(spark, f"{root}/sf0.01")
    rows = [tuple(r) for r in found.collect()]
    assert sorted(rows, key=str) == sorted(map(tuple, jobs.average_length_intervals(spark, f"{root}/sf0.01").collect()), key=str)
    averages = {r[:3]: r[3] for r in rows}
    assert len(averages) == len(rows) and all(low <= average <= high for *_, average, low, high in rows)
    for name in sorted({r[0] for r in rows}):
        for row in getattr(jobs, name)(spark, f"{root}/sf0.01").collect():
            published = {row[0]: row[1]} if name == "avg_length_by_user" else dict(zip(("member", "casual"), row[1:]))
            for rider, average in published.items():
                label = None if name == "avg_length_by_user" else row[0]
                if rider in ("member", "casual") and average is not None:
                    assert abs(averages.pop((name, label, rider)) - average) <= 0.0501
    assert not averages


def test_intervals_are_those_of_means_over_drawn_days(spark):
    rng = np.random.default_rng(9)
    days = [(dt.datetime(2022, 7, 1 + i % 28, 9), int(n)) for i, n in enumerate(rng.integers(1, 60, 900))]
    df = spark.createDataFrame([("Summer", at, "b", n, "A", "member") for at, n in days], SCHEMA)
    (row,) = (r for r in contrast.average_length_intervals(df).collect() if r.report == "avg_length_by_user")
    sums = np.array([[n for at, n in days if at.day == d] for d in range(1, 29)], dtype=object)
    minutes, rides = np.array([sum(s) for s in sums]), np.array([len(s) for s in sums])
    drawn = rng.integers(0, 28, (20_000, 28))
    low, high = np.quantile(minutes[drawn].sum(1) / rides[drawn].sum(1), [0.025, 0.975])
    assert row.average == pytest.approx(minutes.sum() / rides.sum())
    assert abs(row.low - low) < 0.08 * (high - low) and abs(row.high - high) < 0.08 * (high - low)
