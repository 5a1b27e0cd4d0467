"""A station directory derived from the trip rows.

The trips name a dock at each end of a ride (id, name and coordinates) but
no table lists the docks. This builds one: every start and end of a ride is a
sighting of its station, and each station id gets the name and the coordinate
pair it is seen with most often. Docked bikes report the dock's exact
position and electric bikes jitter around it, so the most frequent pair is
the dock. A few ids are seen with more than one name; ``names`` counts them.

Each ride gives both of its ends in one scan. They are counted by station, name
and position, and both votes start from these counts. All aggregates are partial
before their shuffle, so the busiest station, about a tenth of all rows, is never
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.operators.components import connected_components


def sightings(trips: DataFrame) -> DataFrame:
    """One row per ride end that names a station: id, name, coordinates, start or end."""

    def end(side: str) -> Column:
        return F.struct(
            F.col(f"{side}_station_id").alias("station_id"),
            F.col(f"{side}_station_name").alias("name"),
            F.col(f"{side}_lat").alias("lat"),
            F.col(f"{side}_lng").alias("lng"),
            F.lit(side == "start").alias("is_start"),
        )

    return trips.select(F.inline(F.array(end("start"), end("end")))).where(F.col("station_id").isNotNull())


def _most_frequent(value: list[str]) -> Column:
    """The value seen most often, ties to the smallest; one with a NULL in it never wins."""
    whole = F.lit(True)
    for c in value:
        whole = whole & F.col(c).isNotNull()
    return F.min_by(F.struct(*value), F.when(whole, F.struct(-(F.col("starts") + F.col("ends")), *value)))


def station_directory(trips: DataFrame) -> DataFrame:
    """One row per station id, by id: most frequent name and coordinates, names, starts and ends."""
    uses = [F.sum("starts").alias("starts"), F.sum("ends").alias("ends")]
    seen = (
        sightings(trips)
        .groupBy("station_id", "name", "lat", "lng")
        .agg(F.count_if("is_start").alias("starts"), F.count_if(~F.col("is_start")).alias("ends"))
    )
    names = (
        seen.groupBy("station_id", "name")
        .agg(*uses)
        .groupBy("station_id")
        .agg(_most_frequent(["name"]).alias("best"), F.count("name").alias("names"), *uses)
    )
    places = (
        seen.groupBy("station_id", "lat", "lng")
        .agg(*uses)
        .groupBy("station_id")
        .agg(_most_frequent(["lat", "lng"]).alias("at"))
    )
    # Both sides hold one row per station, so the join pairs rows one to one.
    return (
        names.join(places, "station_id")
        .select("station_id", F.col("best.name").alias("station_name"), "names", "at.lat", "at.lng", "starts", "ends")
        .orderBy("station_id")
    )


def resolve_stations(trips: DataFrame, registry: DataFrame) -> DataFrame:
    """Station ids that mean the same station, as they share a name, directly or over other ids.

    One row per id: main_id, the smallest id of its station, and how many ids and
    names the station has. Names are compared without blanks around them; a
    missing or blank name links nothing.
    """
    name = F.trim("name")
    known = registry.select("station_id", F.col("station_name").alias("name")).where("station_id IS NOT NULL")
    pairs = (
        sightings(trips)
        .select("station_id", "name")
        .unionByName(known)
        .select("station_id", F.when(name != "", name).alias("name"))
        .distinct()
    )
    # Each id is linked to the smallest one of the same name, which joins them all.
    smallest = pairs.where("name IS NOT NULL").groupBy("name").agg(F.min("station_id").alias("b"))
    links = pairs.join(smallest, "name").select(F.col("station_id").alias("a"), "b")
    found = connected_components(links)
    placed = pairs.join(found, pairs["station_id"] == found["node"], "left").select(
        "station_id", "name", F.coalesce("component", "station_id").alias("main_id")
    )
    size = placed.groupBy("main_id").agg(
        F.count_distinct("station_id").alias("ids"), F.count_distinct("name").alias("names")
    )
    return placed.select("station_id", "main_id").distinct().join(size, "main_id").select("station_id", "main_id", "ids", "names")
