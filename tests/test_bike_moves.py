"""Nightly bike moves against trying every assignment, and against the rides they answer."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from velostat.operators import bike_moves
from velostat.plans import jobs
from velostat.sources.tables import read_station_registry


def test_moves_cost_little_more_than_the_best_assignment():
    rng = np.random.default_rng(7)
    for _ in range(60):
        surplus, shortage = (rng.integers(1, 4, rng.integers(1, 4)) for _ in range(2))
        places = rng.integers(0, 6, (len(surplus) + len(shortage), 2))
        cost = np.linalg.norm(places[: len(surplus), None] - places[len(surplus) :], axis=2)
        few, many = np.repeat(np.arange(len(surplus)), surplus), np.repeat(np.arange(len(shortage)), shortage)
        table = cost if len(few) <= len(many) else cost.T
        few, many = sorted((few, many), key=len)
        if len(many) > 7:
            continue
        least = min(sum(table[a, b] for a, b in zip(few, some)) for some in set(permutations(many, len(few))))
        moves = bike_moves.cheapest_moves(surplus, shortage, cost)
        assert sum(moves.values()) == len(few) and min(moves.values()) > 0
        assert all(sum(n for (i, _), n in moves.items() if i == k) <= s for k, s in enumerate(surplus))
        assert all(sum(n for (_, j), n in moves.items() if j == k) <= s for k, s in enumerate(shortage))
        assert sum(n * cost[pair] for pair, n in moves.items()) <= least * 1.003 + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_date_moves_as_many_bikes_as_possible(spark, root, folder):
    clean, registry = jobs.clean_trips(spark, f"{root}/{folder}"), read_station_registry(spark, f"{root}/{folder}")
    last = {}
    for r in registry.collect():
        if r.station_id not in last or r.valid_from > last[r.station_id].valid_from:
            last[r.station_id] = r
    balance = Counter()
    for r in clean.select("start_station_id", F.to_date("started_at"), "end_station_id", F.to_date("ended_at")).collect():
        for station, date, bikes in ((r[0], r[1], -1), (r[2], r[3], 1)):
            if date and station in last and None not in (last[station].lat, last[station].lng):
                balance[date, station] += bikes
    found = jobs.nightly_bike_moves(spark, f"{root}/{folder}").collect()
    assert len({r[:3] for r in map(tuple, found)}) == len(found)
    moved, gone, come = Counter(), Counter(), Counter()
    for r in found:
        moved[r.ride_date] += r.bikes
        gone[r.ride_date, r.from_id] += r.bikes
        come[r.ride_date, r.to_id] += r.bikes
    assert all(n <= balance[key] for key, n in gone.items()) and all(n <= -balance[key] for key, n in come.items())
    for date in {d for d, _ in balance}:
        own = [n for (d, _), n in balance.items() if d == date]
        assert moved[date] == min(sum(n for n in own if n > 0), -sum(n for n in own if n < 0))
