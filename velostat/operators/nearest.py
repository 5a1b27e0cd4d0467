"""The stations nearest to rides that began away from a dock."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostat.functions.places import EARTH_RADIUS_M, cube_of, metres_between
from velostat.plans.io import write_and_read
from velostat.session import new_run_dir

FIRST_RING_M = 1000


def has_place(lat: str, lng: str) -> Column:
    return F.col(lat).isNotNull() & F.col(lng).isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)


def open_stations(registry: DataFrame) -> DataFrame:
    """station_id, lat, lng and the time from valid_from up to valid_to for which a station was open there."""
    entries = registry.groupBy("station_id", "valid_from").agg(F.max(F.struct("lat", "lng", "capacity")).alias("entry"))
    following = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("valid_from"))
    entries = entries.select("station_id", "valid_from", following.alias("valid_to"), "entry.*")
    return entries.where(has_place("lat", "lng") & (F.col("capacity") > 0)).drop("capacity")


def nearest_docks(clean: DataFrame, registry: DataFrame, nearest: int = 3) -> DataFrame:
    """The nearest open stations for every ride that began away from a dock, with rank and distance in metres.

    A station counts as the registry describes it at the ride's start. Equally
    near ones stand in the order of their ids. Stations are looked for in a ring
    around each starting position, and again in a ring four times as wide for the
    rides that found too few, until all have enough or the ring is the globe. Each
    position is searched once, however many rides began there.
    """
    spark = clean.sparkSession
    store = lambda df: write_and_read(spark, df, new_run_dir(spark, "nearest_docks"))
    begun = F.col("started_at").isNotNull() & F.col("start_station_id").isNull() & has_place("start_lat", "start_lng")
    rides = store(clean.where(begun).select("ride_id", "started_at", "member_casual", "start_lat", "start_lng"))
    stations = store(open_stations(registry))
    found, ring = [], FIRST_RING_M
    while True:
        whole_globe = ring >= math.pi * EARTH_RADIUS_M
        places = rides.select("start_lat", "start_lng").distinct()
        near = stations
        for axis, here, there in zip("xyz", cube_of("start_lat", "start_lng", ring), cube_of("lat", "lng", ring)):
            places = places.withColumn(axis, here)
            near = near.withColumn(axis, F.explode(F.sequence(there - 1, there + 1)))  # points in reach lie in cubes that touch
        near = places.join(near, ["x", "y", "z"]).withColumn("metres", metres_between("start_lat", "start_lng", "lat", "lng"))
        near = near if whole_globe else near.where(F.col("metres") <= ring)
        lists = near.groupBy("start_lat", "start_lng").agg(
            F.sort_array(F.collect_list(F.struct("metres", "station_id", "valid_from", "valid_to"))).alias("near")
        )
        lists = store(lists.withColumnsRenamed({"start_lat": "near_lat", "start_lng": "near_lng"}))
        was_open = lambda x: (x["valid_from"] <= F.col("started_at")) & F.coalesce(F.col("started_at") < x["valid_to"], F.lit(True))
        here = (F.col("start_lat") == F.col("near_lat")) & (F.col("start_lng") == F.col("near_lng"))
        chosen = F.slice(F.filter(F.coalesce("near", F.array()), was_open), 1, nearest)
        placed = store(rides.join(lists, here, "left").select(*rides.columns, chosen.alias("docks")))
        enough = F.lit(True) if whole_globe else F.size("docks") == nearest
        found.append(placed.where(enough))
        rides, ring = placed.where(~enough).drop("docks"), 4 * ring
        if whole_globe or rides.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    every = every.select("ride_id", "started_at", "member_casual", F.posexplode("docks").alias("place", "dock"))
    return every.select("ride_id", "started_at", "member_casual", (F.col("place") + 1).alias("rank"), "dock.station_id", "dock.metres")
