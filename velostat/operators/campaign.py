"""Whom a membership campaign should reach, and where."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.functions.exprs import BIKE_TYPES, CASUAL, MEMBER, RIDER_TYPES, count_if, dow_number, duration_seconds, is_rider, pct
from velostat.functions.places import cube_of, metres_between
from velostat.plans.io import write_and_read
from velostat.session import new_run_dir

REACH_M = 500
STATIONS = 20

# Rides before this instant teach how members ride; those from then on are scored.
SCORED_FROM = dt.datetime(2022, 10, 1)


def campaign_stations(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """The stations that together reach the most casual rides, chosen one by one.

    A station reaches the rides that start at most 500 metres away. Each choice is
    the station with the most rides that no earlier one reaches, on a tie the
    first station_id, until 20 are chosen or no ride is left. Stations count as
    the registry describes them last, and need coordinates and docks.

    Starts are counted per position and then per set of stations in reach, so
    the choices read a table that grows with the stations, not with the rides.
    """
    spark = clean.sparkSession
    starts = clean.where(is_rider(CASUAL) & F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())
    starts = starts.groupBy("start_lat", "start_lng").agg(F.count(F.lit(1)).alias("rides"))
    starts = write_and_read(spark, starts, new_run_dir(spark, "campaign_starts"))
    near = starts.select("*", *(c.alias(axis) for axis, c in zip("xyz", cube_of("start_lat", "start_lng", REACH_M))))
    latest = registry.groupBy("station_id").agg(F.max_by(F.struct("lat", "lng", "capacity"), "valid_from").alias("last"))
    stations = latest.select("station_id", "last.*").where("lat IS NOT NULL AND lng IS NOT NULL AND capacity > 0")
    for axis, cube in zip("xyz", cube_of("lat", "lng", REACH_M)):
        stations = stations.withColumn(axis, F.explode(F.sequence(cube - 1, cube + 1)))
    near = near.join(stations, ["x", "y", "z"]).where(metres_between("start_lat", "start_lng", "lat", "lng") <= REACH_M)
    in_reach = near.groupBy("start_lat", "start_lng").agg(
        F.first("rides").alias("rides"), F.array_sort(F.collect_set("station_id")).alias("stations")
    )
    reached = in_reach.groupBy("stations").agg(F.sum("rides").alias("rides"))
    left = reached = write_and_read(spark, reached, new_run_dir(spark, "campaign_reach"))

    chosen, total = [], 0
    while len(chosen) < STATIONS:
        sums = left.select(F.explode("stations").alias("station_id"), "rides").groupBy("station_id").agg(F.sum("rides").alias("rides"))
        best = sums.orderBy(F.col("rides").desc(), "station_id").first()
        if best is None:
            break
        total += best.rides
        chosen.append((len(chosen) + 1, best.station_id, best.rides, total))
        left = reached.where(~F.arrays_overlap("stations", F.array(*(F.lit(c[1]) for c in chosen))))
    found = spark.createDataFrame(chosen, "rank int, station_id string, new_rides bigint, reached_rides bigint")
    rides = starts.agg(F.sum("rides")).first()[0]
    return found.select("*", pct(F.col("reached_rides"), F.lit(rides)).alias("reached_percentage")).orderBy("rank")


def _traits() -> list[Column]:
    """What tells members from casual riders: the hour on workdays and weekends, the bike, and the length in five minutes."""
    weekend = F.when(dow_number("started_at").isin(0, 6), "weekend").otherwise("workday")
    bike = F.when(F.col("rideable_type").isin(*BIKE_TYPES.values()), F.col("rideable_type")).otherwise("other")
    length = F.coalesce(F.floor(duration_seconds() / 300).cast("string"), F.lit("unknown"))
    return [F.concat_ws(" ", weekend, F.hour("started_at")), F.concat_ws(" ", F.lit("bike"), bike), F.concat_ws(" ", F.lit("length"), length)]


def _member_odds(rides: DataFrame) -> dict[str, float]:
    """The logarithm of members to casual riders for each value of a trait, and for all rides under "all".

    The traits have fewer than 100 values together, however many rides there are.
    """
    members = count_if(is_rider(MEMBER))
    counted = rides.select("member_casual", F.explode(F.array(F.lit("all"), *_traits())).alias("trait"))
    counted = counted.groupBy("trait").agg(members.alias("members"), F.count(F.lit(1)).alias("rides"))
    odds = {r.trait: math.log((r.members + 1) / (r.rides - r.members + 1)) for r in counted.collect()}
    return {"all": 0.0} | odds


def score_member_likeness(clean: DataFrame, scored_from: dt.datetime = SCORED_FROM) -> DataFrame:
    """How likely a member rode, for every ride from scored_from on, by how members rode before.

    A naive Bayes estimate: each trait of a ride shifts the odds by as much as it
    did in the earlier rides. Rider type and ride id have no part in a score.
    """
    rides = clean.where(F.col("started_at").isNotNull() & F.col("member_casual").isin(*RIDER_TYPES))
    since = F.lit(scored_from.isoformat(" ")).cast("timestamp_ntz")
    odds = _member_odds(rides.where(F.col("started_at") < since))
    overall = odds["all"]
    shifts = F.create_map(*(F.lit(x) for trait, value in odds.items() for x in (trait, value - overall)))
    total = F.lit(overall)
    for trait in _traits():
        total += F.coalesce(F.try_element_at(shifts, trait), F.lit(0.0))
    scored = rides.where(F.col("started_at") >= since)
    return scored.select("ride_id", "started_at", "member_casual", (1 / (1 + F.exp(-total))).alias("member_score"))
