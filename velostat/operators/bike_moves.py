"""Which bikes to carry between stations each night, so that every station gets its bikes back."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.functions.places import EARTH_RADIUS_M
from velostat.operators.nearest import has_place
from velostat.plans.io import spread_groups, write_and_read
from velostat.session import new_run_dir

MOST_ABOVE_LEAST = 0.005  # a plan is done once it is proven to be this close to the shortest one


def _first_plan(have: np.ndarray, want: np.ndarray, cost: np.ndarray) -> dict[tuple[int, int], int]:
    """Bikes by pair of stations, taking the cheapest pair first; empty pairs join the rest, so that the pairs form a tree."""
    have, want, plan = have.copy(), want.copy(), {}
    group = list(range(len(have) + len(want)))

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    cheapest = [divmod(int(pair), len(want)) for pair in np.argsort(cost, axis=None, kind="stable")]
    for only_used in (True, False):
        for i, j in cheapest:
            a, b = root(i), root(len(have) + j)
            bikes = min(have[i], want[j])
            if a != b and (bikes or not only_used):
                plan[i, j] = int(bikes)
                have[i] -= bikes
                want[j] -= bikes
                group[a] = b
    return plan


def cheapest_moves(surplus: np.ndarray, shortage: np.ndarray, cost: np.ndarray) -> dict[tuple[int, int], int]:
    """How many bikes go from each surplus to each shortage, as many as possible, at most MOST_ABOVE_LEAST above the least cost.

    The transport simplex method. The pairs in use form a tree, which gives every
    station a price. A pair that costs less than its prices say is taken in, bikes
    move round the circle that this closes, and the pair that runs empty leaves.
    The prices also prove how far the plan is from the best one.
    """
    gap = int(surplus.sum() - shortage.sum())
    rows, columns = len(surplus), len(shortage)
    # One more station without distance takes what is left over.
    have, want = np.append(surplus, max(-gap, 0)).astype(np.int64), np.append(shortage, max(gap, 0)).astype(np.int64)
    cost = np.pad(cost, ((0, 1), (0, 1)))
    # A crumb more at each surplus keeps pairs from running empty together, which could make the search go in circles.
    scale = 4 * (rows + columns + 2)
    have, want = have * scale + 1, want * scale
    want[-1] += len(have)
    plan = _first_plan(have, want, cost)
    beside: list[set[int]] = [set() for _ in range(len(have) + len(want))]
    for i, j in plan:
        beside[i].add(len(have) + j)
        beside[len(have) + j].add(i)
    price, parent = np.zeros(len(beside)), [-1] * len(beside)

    def set_prices(start: int) -> None:
        """Prices of start and of all stations beyond it, from that of its parent."""
        waiting = [start]
        for x in waiting:
            above = parent[x]
            if above >= 0:
                price[x] = (cost[x, above - len(have)] if x < len(have) else cost[above, x - len(have)]) - price[above]
            for y in beside[x]:
                if y != above:
                    parent[y] = x
                    waiting.append(y)

    set_prices(0)
    total = sum(bikes * cost[pair] for pair, bikes in plan.items())
    while True:
        left, right = price[: len(have)], price[len(have) :]
        saved = cost - left[:, None] - right
        best = saved.argmin(axis=1)
        most = np.minimum(saved[np.arange(len(have)), best], 0)
        i = int(most.argmin())
        if total <= (1 + MOST_ABOVE_LEAST) * (have @ (left + most) + want @ right) or most[i] > -1e-9:
            break
        j = int(best[i])
        ways = []
        for x in (i, len(have) + j):
            way = [x]
            while parent[way[-1]] >= 0:
                way.append(parent[way[-1]])
            ways.append(way)
        while len(ways[0]) > 1 and len(ways[1]) > 1 and ways[0][-2] == ways[1][-2]:
            ways[0].pop()
            ways[1].pop()
        circle = ways[1] + ways[0][-2::-1]  # from the shortage back to the surplus
        steps = [(min(a, b), max(a, b) - len(have)) for a, b in zip(circle, circle[1:])]
        k = min(range(0, len(steps), 2), key=lambda k: plan[steps[k]])
        out, bikes = steps[k], plan[steps[k]]
        for n, pair in enumerate(steps):
            plan[pair] += bikes if n % 2 else -bikes
        del plan[out]
        plan[i, j] = bikes
        total += bikes * most[i]
        beside[out[0]].discard(len(have) + out[1])
        beside[len(have) + out[1]].discard(out[0])
        beside[i].add(len(have) + j)
        beside[len(have) + j].add(i)
        # The side that the leaving pair cut off from the first station hangs on the new pair now.
        cut, onto = (len(have) + j, i) if k < len(ways[1]) - 1 else (i, len(have) + j)
        parent[cut] = onto
        set_prices(cut)
    whole = {pair: (bikes + scale // 2) // scale for pair, bikes in plan.items()}
    return {(i, j): bikes for (i, j), bikes in whole.items() if bikes and i < rows and j < columns}


def _km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    lat1, lng1, lat2, lng2 = (np.radians(x.to_numpy(float)) for x in (a["lat"], a["lng"], b["lat"], b["lng"]))
    half = np.sin((lat2 - lat1[:, None]) / 2) ** 2
    half += np.cos(lat1)[:, None] * np.cos(lat2) * np.sin((lng2 - lng1[:, None]) / 2) ** 2
    return 2 * EARTH_RADIUS_M / 1000 * np.arcsin(np.sqrt(np.minimum(half, 1)))


def _plan_night(stations: pd.DataFrame) -> pd.DataFrame:
    stations = stations.sort_values("station_id")
    given, taken = stations[stations["bikes"] > 0], stations[stations["bikes"] < 0]
    rows = []
    if len(given) and len(taken):
        km = _km(given, taken)
        for (i, j), bikes in cheapest_moves(given["bikes"].to_numpy(), -taken["bikes"].to_numpy(), km).items():
            rows.append((stations["ride_date"].iloc[0], given["station_id"].iloc[i], taken["station_id"].iloc[j], bikes, km[i, j]))
    return pd.DataFrame(rows, columns=["ride_date", "from_id", "to_id", "bikes", "km"])


def nightly_bike_moves(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """The bikes to carry on each date from stations that got more than they gave to those that gave more.

    Each date moves as many bikes as possible over nearly the least distance in
    all (see cheapest_moves). Stations stand where the registry has them last;
    those without a place are left out. Dates are planned apart from each other,
    from one row per station, however many rides there are.
    """
    ends = F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("ride_date"), F.lit(-1).alias("bikes")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("ride_date"), F.lit(1).alias("bikes")),
    )
    moved = clean.select(F.inline(ends)).where("station_id IS NOT NULL AND ride_date IS NOT NULL")
    moved = moved.groupBy("ride_date", "station_id").agg(F.sum("bikes").alias("bikes")).where("bikes != 0")
    last = registry.groupBy("station_id").agg(F.max_by(F.struct("lat", "lng"), "valid_from").alias("last"))
    places = last.select("station_id", "last.*").where(has_place("lat", "lng"))
    stations = write_and_read(clean.sparkSession, moved.join(places, "station_id"), new_run_dir(clean.sparkSession, "station_surplus"))
    schema = "ride_date date, from_id string, to_id string, bikes bigint, km double"
    return spread_groups(stations, "ride_date").groupBy("ride_date").applyInPandas(_plan_night, schema)
