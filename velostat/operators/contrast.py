"""Where and by how much casual riders ride differently from members."""

from __future__ import annotations

import zlib
from functools import reduce
from operator import and_, or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from velostat.functions.exprs import CASUAL, MEMBER, RIDER_TYPES, SEASONS, count_if, dow_label, dow_number, is_rider, is_season, month_label, month_number
from velostat.plans.io import spread_groups, write_and_read
from velostat.session import new_run_dir

GROUPS = 20

# Draws of days per figure. Its interval's ends are then within 2% of the interval's width, as a rule.
DRAWS = 4000


def _traits() -> dict[str, Column]:
    """What a group of rides can have in common, in the order in which ties are broken."""
    return {
        "season": F.col("season"),
        "dow": dow_number("started_at"),
        "hour": F.hour("started_at"),
        "rideable_type": F.col("rideable_type"),
        "ten_minutes": F.floor(F.col("duration_ride") / 10).cast("int"),
        "start_station_id": F.col("start_station_id"),
    }


def _in_group(group: Row) -> Column:
    given = [F.col(t) == group[t] for t in _traits() if group[t] is not None]
    return F.coalesce(reduce(and_, given), F.lit(False))


def rider_groups_that_differ(clean: DataFrame, groups: int = GROUPS) -> DataFrame:
    """The groups of rides in which casual riders stand out most, chosen one by one.

    A group is all rides with given values of one or more traits. Its surplus is
    how many more casual rides it has than the overall casual share lets expect.
    Each choice has the largest surplus among rides that no earlier choice has;
    on a tie the group with fewer traits comes first, then the one that gives an
    earlier trait, or a lower value of it.

    Rides are counted per combination of all traits, and from these per group.
    After a choice, only its rides are counted again and taken off the other
    groups. Only stations have so many values that the groups grow with them, and
    a group's surplus is at most its casual rides times the share of members. So
    stations and groups with too few casual rides to reach a bound are left out,
    and the bound is lowered only when no group reaches it.
    """
    spark, traits = clean.sparkSession, list(_traits())
    store = lambda df: write_and_read(spark, df, new_run_dir(spark, "rider_groups"))
    cells = clean.groupBy(*(c.alias(t) for t, c in _traits().items()))
    cells = store(cells.agg(F.count(F.lit(1)).alias("rides"), count_if(is_rider(CASUAL)).alias("casual_rides")))
    total, casual = (n or 0 for n in cells.agg(F.sum("rides"), F.sum("casual_rides")).first())
    sums = [F.sum(c).alias(c) for c in ("rides", "casual_rides")]
    # Whole numbers, so that ties are exact: the surplus times all rides.
    exact = lambda count: F.col(count).cast("decimal(19,0)")
    surplus = exact("casual_rides") * F.lit(total).cast("decimal(19,0)") - exact("rides") * F.lit(casual).cast("decimal(19,0)")
    given = sum(F.col(t).isNotNull().cast("int") for t in traits)
    order = [F.col("surplus").desc(), given, *(F.col(t).asc_nulls_last() for t in traits)]
    enough = lambda bound: F.col("casual_rides") >= -(-bound // max(total - casual, 1))

    def large_cells(bound: int) -> DataFrame:
        """The cells, without the stations in which no group can have a surplus of bound."""
        stations = cells.where("start_station_id IS NOT NULL").groupBy("start_station_id").agg(*sums).where(enough(bound))
        stations = stations.select(F.col("start_station_id").alias("large"))
        found = cells.join(stations, F.col("start_station_id") == F.col("large"), "left")
        return store(found.groupBy(*traits[:-1], F.col("large").alias("start_station_id")).agg(*sums))

    def counted(cells: DataFrame) -> DataFrame:
        """The rides of every group that the cells are in."""
        usable = reduce(and_, ((F.grouping(t) == 1) | F.col(t).isNotNull() for t in traits))
        every = cells.cube(*traits).agg(*sums, usable.alias("usable"), F.grouping_id().alias("left_out"))
        return every.where(F.col("usable") & (F.col("left_out") < 2 ** len(traits) - 1)).select(*traits, "rides", "casual_rides")

    # A group with a surplus of a five-hundredth of all casual rides is likely to be among the largest.
    bound, chosen, counts = max(1, casual * (total - casual) // 500), [], None
    while len(chosen) < groups:
        if counts is None:
            large = large_cells(bound)
            left = large.where(~reduce(or_, map(_in_group, chosen))) if chosen else large
            counts = store(counted(left).where(enough(bound)))
        best = counts.withColumn("surplus", surplus).where(F.col("surplus") >= bound).orderBy(*order).first()
        if best is not None:
            taken = large.where(reduce(and_, (~_in_group(g) for g in chosen), _in_group(best)))
            less = counted(taken).select(*traits, *((-F.col(c)).alias(c) for c in ("rides", "casual_rides")))
            counts = store(counts.unionByName(less).groupBy(*traits).agg(*sums).where(enough(bound)))
            chosen.append(best)
        elif bound > 1:
            bound, counts = max(1, bound // 4), None
        else:
            break
    rows = [(i, *(g[t] for t in traits), g.rides, g.casual_rides) for i, g in enumerate(chosen, 1)]
    types = "rank int, season string, dow int, hour int, rideable_type string, ten_minutes int, start_station_id string"
    return spark.createDataFrame(rows, f"{types}, rides bigint, casual_rides bigint")


def matched_length_difference(clean: DataFrame) -> DataFrame:
    """How much longer casual rides are than member rides, plainly and among like rides, per season in minutes.

    A casual ride is like the member rides of its season, start station, bike
    type and hour of the day. Each one that has any is held against their mean.
    One grouping by these traits counts both sides, so nothing is joined.
    """
    rides = clean.where(F.col("duration_ride").isNotNull() & F.col("member_casual").isin(*RIDER_TYPES))
    like = rides.groupBy("season", "start_station_id", "rideable_type", F.hour("started_at").alias("hour")).agg(
        *(count_if(is_rider(r)).alias(f"{r}_rides") for r in RIDER_TYPES),
        *(F.coalesce(F.sum(F.when(is_rider(r), F.col("duration_ride"))), F.lit(0)).alias(f"{r}_minutes") for r in RIDER_TYPES),
    )
    known = reduce(and_, (F.col(c).isNotNull() for c in ("season", "start_station_id", "rideable_type", "hour")))
    matched = F.when(known & (F.col("member_rides") > 0), F.col("casual_rides"))
    beyond = F.col("casual_minutes") - F.col("casual_rides") * (F.col("member_minutes") / F.col("member_rides"))
    mean = lambda r: F.try_divide(F.sum(f"{r}_minutes"), F.sum(f"{r}_rides"))
    return like.groupBy("season").agg(
        F.sum("casual_rides").alias("casual_rides"),
        F.coalesce(F.sum(matched), F.lit(0)).cast("long").alias("matched_rides"),
        (mean(CASUAL) - mean(MEMBER)).alias("plain_difference"),
        F.try_divide(F.sum(F.when(matched > 0, beyond)), F.sum(matched)).alias("matched_difference"),
    )


def _interval(days: pd.DataFrame) -> pd.DataFrame:
    """The mean length of a group's rides, and the range of that mean over random draws of its days."""
    report, label, rider = days.iloc[0][["report", "row_label", "member_casual"]]
    days = days.sort_values("date")
    rides, minutes = days["rides"].to_numpy(float), days["minutes"].to_numpy(float)
    rng, means = np.random.default_rng(zlib.crc32(f"{report} {label} {rider}".encode())), []
    for _ in range(0, DRAWS, 100):  # a table of all draws would grow with the years
        times = rng.multinomial(len(days), np.full(len(days), 1 / len(days)), 100)
        means.append((times @ minutes) / (times @ rides))
    low, high = np.quantile(np.concatenate(means), [0.025, 0.975])
    return pd.DataFrame([[report, label, rider, minutes.sum() / rides.sum(), low, high]])


def average_length_intervals(clean: DataFrame) -> DataFrame:
    """Every figure of the average-length reports with a 95% interval.

    Rides of one day share its weather, so whole days are drawn again and again,
    with replacement, from those of the figure's rides. The rides are first
    summed per day; a figure then has one row a day, however many rides there
    are. Draws follow the figure's name, so reruns give the same values.
    """
    dow = dow_label(dow_number("started_at"))
    labels = [("avg_length_by_user", F.lit(None)), ("avg_length_by_season", F.col("season"))]
    labels.append(("avg_length_by_month", month_label(month_number("started_at"))))
    figures = [F.struct(F.lit(name).alias("report"), label.cast("string").alias("row_label")) for name, label in labels]
    for season in SEASONS:
        name = f"avg_length_by_dow_{season.lower()}"
        figures.append(F.when(is_season(season), F.struct(F.lit(name).alias("report"), dow.alias("row_label"))))
    rides = clean.where(F.col("duration_ride").isNotNull() & F.col("member_casual").isin(*RIDER_TYPES))
    by_day = rides.groupBy("season", "member_casual", F.to_date("started_at").alias("started_at")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum("duration_ride").alias("minutes")
    )
    days = by_day.select(
        F.explode(F.array_compact(F.array(*figures))).alias("figure"), "member_casual", F.col("started_at").alias("date"), "rides", "minutes"
    ).select("figure.*", "member_casual", "date", "rides", "minutes")
    figure = ["report", "row_label", "member_casual"]
    schema = "report string, row_label string, member_casual string, average double, low double, high double"
    return spread_groups(days, *figure).groupBy(*figure).applyInPandas(_interval, schema)
