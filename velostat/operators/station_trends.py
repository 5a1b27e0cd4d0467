"""How the use of stations changes over time: lasting changes so far, and the rides to expect next week."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostat.plans.io import spread_groups, write_and_read
from velostat.session import new_run_dir

LEAST_STRENGTH = 20.0

FORECAST_FROM, FORECAST_TO = dt.date(2022, 10, 1), dt.date(2022, 12, 31)
DAYS_AHEAD = 7


def _daily_starts(clean: DataFrame) -> DataFrame:
    """Rides per start station and date, stored: the calendar bounds a station's rows, however many rides it has."""
    starts = clean.where(F.col("started_at").isNotNull() & F.col("start_station_id").isNotNull())
    daily = starts.groupBy(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("date"))
    return write_and_read(clean.sparkSession, daily.agg(F.count(F.lit(1)).alias("starts")), new_run_dir(clean.sparkSession, "daily_starts"))


def _strengths(own: np.ndarray, every: np.ndarray) -> np.ndarray:
    """For a cut before each date but the first, how surely the station's share differs between the two sides.

    own and every are sums up to each date, from 0. This is the likelihood ratio
    of two shares against one, in the four counts that the cut makes.
    """
    here, there = own[1:-1] - own[0], own[-1] - own[1:-1]
    before, after = every[1:-1] - every[0], every[-1] - every[1:-1]
    share = (own[-1] - own[0]) / (every[-1] - every[0])
    total = np.zeros(len(here))
    for counts, expected in ((here, before * share), (there, after * share), (before - here, before * (1 - share)), (after - there, after * (1 - share))):
        found = counts > 0
        total[found] += counts[found] * np.log(counts[found] / expected[found])
    return 2 * total


def steady_periods(own: np.ndarray, every: np.ndarray, least: float = LEAST_STRENGTH) -> list[tuple[int, int]]:
    """First and last index of each period of steady use; own and every are the counts per date."""
    own, every = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (own, every))
    done, open_periods = [], [(0, len(own) - 1)]
    while open_periods:
        first, end = open_periods.pop()
        strengths = _strengths(own[first : end + 1], every[first : end + 1])
        if len(strengths) and strengths.max() >= least:
            # Strengths within a billionth count as equal, and the earliest cut is made.
            cut = first + 1 + int(np.argmax(strengths >= strengths.max() * (1 - 1e-9)))
            open_periods += [(first, cut), (cut, end)]
        else:
            done.append((first, end - 1))
    return sorted(done)


def station_use_changes(clean: DataFrame, least: float = LEAST_STRENGTH) -> DataFrame:
    """Each station's dates cut into periods in which it has a steady share of all starts.

    The strongest cut is made first, and the parts are cut likewise while a cut
    is stronger than least. A group holds one station's counts per date.
    """
    daily = _daily_starts(clean)
    totals = daily.groupBy("date").agg(F.sum("starts").alias("starts")).orderBy("date").collect()  # one row per date
    dates, every = np.array([r["date"] for r in totals], dtype=object), np.array([r["starts"] for r in totals])

    def cut(station: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(len(dates), np.int64)
        own[np.searchsorted(dates, station["date"].to_numpy(dtype=object))] = station["starts"]
        rows = []
        for first, last in steady_periods(own, every, least):
            starts = int(own[first : last + 1].sum())
            rows.append((station["station_id"].iloc[0], dates[first], dates[last], starts, starts / every[first : last + 1].sum()))
        return pd.DataFrame(rows)

    schema = "station_id string, first_date date, last_date date, starts bigint, share double"
    return spread_groups(daily, "station_id").groupBy("station_id").applyInPandas(cut, schema)


def station_day_forecast(
    clean: DataFrame, first: dt.date = FORECAST_FROM, last: dt.date = FORECAST_TO, ahead: int = DAYS_AHEAD
) -> DataFrame:
    """Rides that start at each station on each date, and those expected from what was known ahead days before.

    The forecast is the city's rides per day in the two latest weeks known, times
    the station's share of the twelve latest, times how the weekday compares with
    the others in the eight latest. A station has rows from ahead days after its
    first ride on, with 0 rides where none start.
    """
    daily = _daily_starts(clean)
    day = F.datediff("date", F.lit(dt.date(1970, 1, 1)))
    known = lambda window, days: window.orderBy("day").rangeBetween(-ahead - days + 1, -ahead)
    every_date = F.explode(F.sequence(F.col("first"), F.lit(last))).alias("date")

    # One row per date, so that windows over the whole calendar are small.
    city = daily.where(F.col("date") <= F.lit(last)).agg(F.min("date").alias("first")).where("first IS NOT NULL").select(every_date)
    city = city.join(daily.groupBy("date").agg(F.sum("starts").alias("starts")), "date", "left").na.fill(0, ["starts"])
    city = city.withColumn("day", day).withColumn("weekday", F.dayofweek("date"))
    calendar, weekday = Window.partitionBy(F.lit(0)), Window.partitionBy("weekday")
    compared = F.try_divide(F.avg("starts").over(known(weekday, 56)), F.avg("starts").over(known(calendar, 56)))
    city = city.select(
        "date",
        (F.sum("starts").over(known(calendar, 14)) / 14 * F.coalesce(compared, F.lit(1.0))).alias("level"),
        F.sum("starts").over(known(calendar, 84)).alias("city_starts"),
    )

    stations = daily.groupBy("station_id").agg(F.min("date").alias("first")).where(F.col("first") <= F.lit(last))
    rows = stations.select("station_id", "first", every_date).join(daily, ["station_id", "date"], "left").na.fill(0, ["starts"])
    recent = F.sum("starts").over(known(Window.partitionBy("station_id"), 84))
    rows = rows.withColumn("day", day).withColumn("recent", recent)
    wanted = (F.col("date") >= F.lit(first)) & (F.date_add("first", ahead) <= F.col("date"))
    return rows.where(wanted).join(city, "date").select(
        "station_id",
        F.col("date").alias("ride_date"),
        F.col("starts").alias("rides"),
        F.coalesce(F.col("level") * F.try_divide("recent", "city_starts"), F.lit(0.0)).alias("expected_rides"),
    )
